"""Reusable DataFrame transformations.

`enrolments`, `readings`, `documents`, `log_rows`, `scores`, `weekly` and `series` implement the
class log's business rules. `winners`, `periods`, `ranks`, `quantiles`, `skew` and `chains` provide
generic ranking, join and aggregation operators that are robust to key skew.
"""
