"""Staging of intermediate results, and joins that choose a strategy by the staged side's size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseline.operators.skew import salted_join
from courseline.sources.scratch import Scratch

MAX_BROADCAST_BYTES = 16 << 20
MAX_LITERALS = 2_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide a scratch directory for one operator's steps and delete it on exit.

    A step's shuffle files are no longer needed once its result is in the shared directory. Shuffle
    cleanup is enabled inside the block, so only one step's shuffle files are on disk at a time.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    row_bytes: int = 64,
) -> DataFrame:
    """Join `rows` to a staged lookup table with an estimated row size of `row_bytes`.

    Triggers a count of the lookup table. A small table is broadcast to avoid shuffling `rows`; a
    large one is joined with its hot keys salted. Both strategies give the same result.
    """
    if lookup.count() * row_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(rows, lookup, join_keys, how)


def with_membership(
    rows: DataFrame, members: DataFrame, key: str, name: str
) -> DataFrame:
    """Set boolean column `name` to whether each row's integer `key` is in `members`.

    `members` must be distinct and staged. A small set is inlined into the scan as an IN list; a
    large one is joined.
    """
    literals = [f"{value}L" for (value,) in members.select(key).take(MAX_LITERALS + 1)]
    if 0 < len(literals) <= MAX_LITERALS:
        return rows.withColumn(name, F.expr(f"{key} IN ({', '.join(literals)})"))
    member_flags = members.select(key, F.lit(True).alias(name))
    return lookup_join(rows.drop(name), member_flags, [key], "left").fillna(
        {name: False}
    )
