"""Sort keys for ordering conflicting readings by write time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def write_order() -> list[Column | str]:
    """Return sort keys that order entries from oldest to latest write.

    created_at takes precedence over updated_at. In both, a null timestamp sorts as the latest.
    """
    return [
        F.expr("created_at IS NULL AS created_unknown"),
        "created_at",
        F.expr("updated_at IS NULL AS updated_unknown"),
        "updated_at",
    ]


def reading_order() -> list[Column | str]:
    """Return `write_order` plus tie-breakers, so valid readings sort deterministically."""
    return [*write_order(), "by_measurements", "source", "value"]
