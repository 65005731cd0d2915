"""Approximate usage metrics from fixed-size sketches that can be merged across tasks and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.functions.metrics import source_or_unknown
from courseline.operators.readings import has_client_and_date
from courseline.sources.scratch import stage

# The Theta sketch retains the 2^14 smallest hashes, giving a standard error below 1%. Unlike
# HyperLogLog, its estimate does not depend on row order or duplicates.
_LOG2_NOMINAL_ENTRIES = 14

# The relative rank error of each percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# This many counters keep the error in a client's count below 0.1% of its source's row count.
_MAX_TRACKED_CLIENTS = 4_096


def _with_source(entries: DataFrame) -> DataFrame:
    return entries.withColumn("source", source_or_unknown())


def build_daily_client_sketches(entries: DataFrame) -> DataFrame:
    """Compute the entry count and a Theta sketch of client IDs per source and day."""
    return (
        _with_source(entries.filter(has_client_and_date()))
        .groupBy("source", "date")
        .agg(
            F.count("*").alias("entry_count"),
            F.theta_sketch_agg("client_id", _LOG2_NOMINAL_ENTRIES).alias("clients"),
        )
    )


def estimate_active_clients(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per source by day, week and month without rescanning entries."""
    periods = "'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month')"
    merged_sketch = F.theta_union_agg("clients", _LOG2_NOMINAL_ENTRIES)
    return (
        daily_sketches.selectExpr("*", f"stack(3, {periods}) AS (period, period_start)")
        .groupBy("source", "period", "period_start")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            F.theta_sketch_estimate(merged_sketch).alias("client_estimate"),
        )
    )


def estimate_metric_percentiles(entries: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact count, min and max per metric and source."""
    fractions = list(_PERCENTILES.values())
    return (
        _with_source(entries.filter("key IS NOT NULL AND number_value IS NOT NULL"))
        .withColumn("number", F.expr("double(number_value)"))
        .groupBy("key", "source")
        .agg(
            F.count("*").alias("value_count"),
            F.min("number").alias("min_value"),
            F.percentile_approx("number", fractions, _PERCENTILE_ACCURACY).alias(
                "found"
            ),
            F.max("number").alias("max_value"),
        )
        .selectExpr(
            "key",
            "source",
            "value_count",
            "min_value",
            *(f"found[{index}] AS {name}" for index, name in enumerate(_PERCENTILES)),
            "max_value",
        )
    )


def find_heavy_hitters(entries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find clients with at least `min_share` of a source's entries using a frequent-items sketch.

    The threshold is lowered to 75% of `min_share` so that sketch error causes no false negatives.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / min_share)
    max_items_tracked = max(_MAX_TRACKED_CLIENTS, 20 * top_k)
    return (
        _with_source(entries.filter("client_id IS NOT NULL"))
        .groupBy("source")
        .agg(
            F.expr("count(*) AS source_entries"),
            F.expr(f"approx_top_k(client_id, {top_k}, {max_items_tracked}) AS busiest"),
        )
        .selectExpr(
            "source", "source_entries", "inline(busiest) AS (client_id, entry_estimate)"
        )
        .filter(F.col("entry_estimate") >= threshold * F.col("source_entries"))
        .select("source", "client_id", "source_entries", "entry_estimate")
    )


def estimate_source_overlap(entries: DataFrame) -> DataFrame:
    """Estimate the client union and intersection sizes for each pair of sources.

    Entries are scanned once to build one Theta sketch per source. Pairs are then generated from
    the source codes alone.
    """
    sketches = stage(
        _with_source(entries.filter("client_id IS NOT NULL"))
        .groupBy("source")
        .agg(F.theta_sketch_agg("client_id", _LOG2_NOMINAL_ENTRIES).alias("clients"))
    )
    source_pairs = (
        sketches.agg(F.expr("sort_array(collect_list(source)) AS codes"))
        .selectExpr("codes", "posexplode(codes) AS (place, source_a)")
        .selectExpr(
            "source_a", "explode(slice(codes, place + 2, size(codes))) AS source_b"
        )
    )
    union_estimate = F.theta_sketch_estimate(
        F.theta_union("a", "b", _LOG2_NOMINAL_ENTRIES)
    )
    intersection_estimate = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        source_pairs.join(sketches.toDF("source_a", "a"), "source_a")
        .join(sketches.toDF("source_b", "b"), "source_b")
        .select(
            "source_a",
            "source_b",
            union_estimate.alias("either_estimate"),
            F.least(intersection_estimate, union_estimate).alias("both_estimate"),
        )
    )
