"""Compute plausible ranges for arbitrary metrics by sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.operators.skew import salted_join
from courseline.sources.scratch import Scratch

MAX_BROADCAST_BYTES = 8 << 20
_BYTES_PER_RANGE = 100

# Keep values exactly on the limit, even if floating-point error puts them slightly beyond it.
_ROUNDING_ALLOWANCE = 1 + 1e-12


def compute_sigma_clipped_ranges(
    entries: DataFrame,
    num_sigmas: float = 3.0,
    max_passes: int = 20,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return summary statistics per metric after iteratively removing outliers.

    Entries are scanned once and aggregated to counts per distinct value. Each pass uses those
    counts and processes only metrics that have not converged. `rounds` is the number of passes
    that removed values.
    """
    scratch = Scratch(entries.sparkSession)
    value_counts = scratch.stage(
        entries.filter("key IS NOT NULL AND number_value IS NOT NULL")
        .groupBy("key", "number_value")
        .count()
        .selectExpr("key", "double(number_value) AS number", "count AS copies")
    )
    limit = f"{num_sigmas * _ROUNDING_ALLOWANCE}D * sd_value"
    is_converged = (
        f"greatest(mean_value - low_value, high_value - mean_value) <= {limit}"
    )
    is_inlier = f"number BETWEEN low_value AND high_value AND abs(number - mean_value) <= {limit}"

    ranges = scratch.stage(
        _compute_weighted_stats(value_counts, ["key"]).selectExpr(
            "*", "kept_count AS value_count"
        )
    )
    results, passes = [], 0
    while passes < max_passes:
        unconverged = ranges.filter(f"NOT ({is_converged})")
        (estimated_bytes,) = unconverged.selectExpr(
            f"sum(octet_length(key) + {_BYTES_PER_RANGE})"
        ).first()
        if estimated_bytes is None:
            break
        results.append(ranges.filter(is_converged).withColumn("rounds", F.lit(passes)))
        if estimated_bytes <= max_broadcast_bytes:
            joined = value_counts.join(F.broadcast(unconverged), "key")
        else:
            joined = salted_join(value_counts, unconverged, ["key"])
        ranges = scratch.stage(
            _compute_weighted_stats(joined.filter(is_inlier), ["key", "value_count"])
        )
        passes += 1
    results.append(ranges.withColumn("rounds", F.lit(passes)))
    return reduce(DataFrame.unionByName, results).select(
        "key",
        "value_count",
        "kept_count",
        "rounds",
        "mean_value",
        "sd_value",
        "low_value",
        "high_value",
    )


def _compute_weighted_stats(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute count, mean, population standard deviation, min and max, weighted by `copies`.

    Spark's numerically stable variance does not support weights, so it is computed per group of
    equally weighted values and then pooled around the overall mean.
    """
    metric_window = Window.partitionBy(*keys)
    return (
        value_counts.groupBy(*keys, "copies")
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr("avg(number) AS part_mean"),
            F.expr("var_pop(number) AS part_variance"),
            F.expr("min(number) AS low"),
            F.expr("max(number) AS high"),
        )
        .withColumn(
            "mean",
            F.expr("sum(n * part_mean)").over(metric_window)
            / F.sum("n").over(metric_window),
        )
        .withColumn("squares", F.expr("n * (part_variance + pow(part_mean - mean, 2))"))
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS kept_count"),
            F.expr("if(min(low) = max(high), min(low), max(mean)) AS mean_value"),
            F.expr(
                "if(min(low) = max(high), 0D, sqrt(sum(squares) / sum(n))) AS sd_value"
            ),
            F.expr("min(low) AS low_value"),
            F.expr("max(high) AS high_value"),
        )
    )
