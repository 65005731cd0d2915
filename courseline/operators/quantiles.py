"""Compute exact quantiles without collecting a group's values in a single task.

Spark's `percentile` keeps every distinct value of a group in one aggregation buffer. This module
builds a histogram of narrow buckets instead. Only the buckets that contain the target ranks are
sorted, and each is split into equal-width slices in case the values are tightly clustered.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets are log-scaled: each spans about 0.1% of its values' magnitude, down to about 1e-9.
_BUCKETS_PER_E_FOLD = 1024
_MIN_SCALE = 1e-9
_NUM_SLICES = 4096

_BUCKET_KEY = ["_group", "_bucket"]


def _bucket(value: Column) -> Column:
    number = value.cast("double")
    log_magnitude = F.log1p(F.abs(number) / _MIN_SCALE)
    return F.coalesce(
        F.floor(F.signum(number) * log_magnitude * _BUCKETS_PER_E_FOLD), F.lit(0)
    )


def _exclusive_running_sum(size_col: str, keys: Sequence[str], order_by: str) -> Column:
    return F.sum(size_col).over(Window.partitionBy(*keys).orderBy(order_by)) - F.col(
        size_col
    )


def find_quantile_neighbours(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `value_count` and the two values that bracket each quantile, per group.

    The p-quantile lies at the zero-based position p * (n - 1). Each name in `quantiles` becomes a
    struct of `low` and `high`, the values around that position in their original type, and `share`,
    the interpolation weight between them. Null values are skipped; null keys form groups.
    The input is scanned twice.
    """
    values = (
        df.select(F.struct(*keys).alias("_group"), F.col(value_col).alias("_value"))
        .filter("_value IS NOT NULL")
        .withColumn("_bucket", _bucket(F.col("_value")))
    )
    counts = values.groupBy(*values.columns).agg(F.count("*").alias("_copies"))
    positions = {name: (F.col("value_count") - 1) * p for name, p in quantiles.items()}
    target_ranks = F.array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        )
    )
    offset = F.col("_offset")
    target_buckets = (
        values.groupBy(*_BUCKET_KEY)
        .agg(
            F.expr("count(*) AS _size"),
            F.expr("array(min(_value), max(_value)) AS _range"),
        )
        .withColumn("_offset", _exclusive_running_sum("_size", ["_group"], "_bucket"))
        .withColumn("value_count", F.sum("_size").over(Window.partitionBy("_group")))
        .filter(
            F.exists(
                target_ranks,
                lambda rank: (rank - offset).between(0, F.col("_size") - 1),
            )
        )
    )
    slice_sql = f"width_bucket(double(_value), double(_range[0]), double(_range[1]), {_NUM_SLICES})"
    sliced = counts.join(target_buckets, _BUCKET_KEY).withColumn(
        "_slice", F.expr(f"nvl({slice_sql}, 0)")
    )
    slice_offsets = (
        sliced.groupBy(*_BUCKET_KEY, "_slice")
        .agg(F.expr("sum(_copies) AS _in_slice"))
        .withColumn(
            "_slice_offset", _exclusive_running_sum("_in_slice", _BUCKET_KEY, "_slice")
        )
    )
    slice_window = Window.partitionBy(*_BUCKET_KEY, "_slice").orderBy("_value")
    ranked = sliced.join(slice_offsets, [*_BUCKET_KEY, "_slice"]).withColumn(
        "_values_through",
        offset + F.col("_slice_offset") + F.sum("_copies").over(slice_window),
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_values_through") > rank, F.col("_value")))

    neighbours = [
        F.struct(
            value_at(F.floor(position)).alias("low"),
            value_at(F.ceil(position)).alias("high"),
            (position - F.floor(position)).alias("share"),
        ).alias(name)
        for name, position in positions.items()
    ]
    return (
        ranked.groupBy("_group", "value_count")
        .agg(*neighbours)
        .select("_group.*", "value_count", *quantiles)
    )


def interpolate(neighbours: Column) -> Column:
    """Linearly interpolate a quantile, as a double, from a `find_quantile_neighbours` struct."""
    low = neighbours["low"].cast("double")
    high = neighbours["high"].cast("double")
    return low + (high - low) * neighbours["share"]


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return `value_count` and a linearly interpolated value for each of `quantiles`, per group."""
    neighbours = find_quantile_neighbours(df, keys, value_col, quantiles)
    return neighbours.withColumns(
        {name: interpolate(F.col(name)) for name in quantiles}
    )
