"""Map clients' body measurements to their course timelines with PySpark."""

__version__ = "0.1.0"
