"""Repartition data in a single shuffle, with the partition count derived from the row count.

Spark runs a partial aggregation over each task's input, and a split of well-compressed files can
hold many millions of rows. When that would barely reduce the data, it is cheaper to shuffle first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000
# Small inputs use all cores, as long as each core gets at least this many rows.
_MIN_ROWS_PER_TASK = 20_000
# A shuffle into more than 200 partitions is sorted in memory, so prefer larger tasks up to a limit.
_UNSORTED_PARTITIONS = 200
_MAX_ROWS_PER_TASK = 4_000_000


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for `row_count` rows."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK),
        min(_UNSORTED_PARTITIONS, math.ceil(row_count / ROWS_PER_TASK)),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )


def compute_task_count_for_frames(*dfs: DataFrame) -> int:
    """Return `compute_task_count` for the total rows in `dfs`, which should be cheap to count."""
    return compute_task_count(dfs[0].sparkSession, sum(df.count() for df in dfs))


def deduplicate_and_range_partition(
    df: DataFrame,
    range_cols: Sequence[str],
    num_partitions: int | None = None,
    without: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct rows that are not in `without`, range-partitioned by `range_cols`.

    A single shuffle both deduplicates and partitions the rows for writing. Nulls compare as equal.
    """
    flagged = df.withColumn("_is_new", F.lit(True))
    if without is not None:
        flagged = flagged.union(without.select(*df.columns, F.lit(False)))
    return (
        flagged.repartitionByRange(
            *([num_partitions] if num_partitions else []), *range_cols
        )
        .groupBy(*df.columns)
        .agg(F.expr("bool_and(_is_new) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
