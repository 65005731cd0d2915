"""Data quality checks on the class log and its inputs: missing, duplicate, late and invalid data."""
