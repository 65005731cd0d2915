"""Reading quality audits: differences between sources and weight outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.metrics import WEIGHT
from courseline.functions.values import exceeds_midpoint_distance
from courseline.operators.quantiles import (
    compute_exact_quantiles,
    interpolate,
    find_quantile_neighbours,
)
from courseline.operators.series import last_number, filter_positive_entries
from courseline.operators.skew import salted_join
from courseline.sources.scratch import stage

_CLIENT_DAY = ["client_id", "date"]


def compute_source_differences(entries: DataFrame) -> DataFrame:
    """Summarize differences between same-client, same-day readings per metric and source pair.

    Readings are first deduplicated to one per source and day, so the number of daily comparisons
    depends on the number of source codes rather than the number of entries.
    """
    reading_keys = [*_CLIENT_DAY, "key"]
    pair_keys = ["key", "source_a", "source_b"]
    valid_entries = filter_positive_entries(entries).filter("source IS NOT NULL")
    differences = stage(
        valid_entries.groupBy(*reading_keys, "source")
        .agg(last_number().alias("number_value"))
        .groupBy(*reading_keys)
        .agg(
            F.expr("sort_array(collect_list(struct(source, number_value))) AS readings")
        )
        .filter("size(readings) > 1")
        .selectExpr("key", "readings", "posexplode(readings) AS (place, a)")
        .selectExpr(
            "key", "a", "explode(slice(readings, place + 2, size(readings))) AS b"
        )
        .selectExpr(
            "key",
            "a.source AS source_a",
            "b.source AS source_b",
            "double(b.number_value - a.number_value) AS difference",
        )
    )
    moments = differences.groupBy(*pair_keys).agg(
        F.expr("avg(difference) AS mean_diff"),
        F.expr("stddev_samp(difference) AS sd_diff"),
    )
    medians = compute_exact_quantiles(
        differences, pair_keys, "difference", {"median_diff": 0.5}
    )
    return moments.join(medians, pair_keys).selectExpr(
        *pair_keys, "value_count AS pair_count", "mean_diff", "median_diff", "sd_diff"
    )


def find_weight_outliers(
    entries: DataFrame,
    radius_days: int = 7,
    min_neighbours: int = 5,
    tolerance_kg: int = 10,
) -> DataFrame:
    """Find weights more than `tolerance_kg` from the client's rolling median (+/- `radius_days`).

    The median is bounded by the window's min and max, so daily min/max values prune most days and
    exact medians are computed only for the remaining candidates. Candidates grow with the input and
    compress very well, so they are never broadcast, regardless of their size on disk.
    """
    weights = stage(
        entries.filter(F.col("key") == WEIGHT)
        .selectExpr(*_CLIENT_DAY, "number_value AS weight")
        .dropna()
        .distinct()
    )
    rolling_window = (
        Window.partitionBy("client_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-radius_days, radius_days)
    )
    daily_min, daily_max, rolling_min, rolling_max = map(
        F.col, ("low", "high", "lowest", "highest")
    )
    candidate_days = stage(
        weights.groupBy(*_CLIENT_DAY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(weight) AS low"),
            F.expr("max(weight) AS high"),
        )
        .withColumn("neighbours", F.sum("n").over(rolling_window))
        .withColumns(
            {
                "lowest": F.min(daily_min).over(rolling_window),
                "highest": F.max(daily_max).over(rolling_window),
            }
        )
        .filter(F.col("neighbours") >= min_neighbours)
        .filter(
            exceeds_midpoint_distance(daily_max, rolling_min, rolling_min, tolerance_kg)
            | exceeds_midpoint_distance(
                daily_min, rolling_max, rolling_max, tolerance_kg
            )
        )
        .select(*_CLIENT_DAY)
    )
    window_dates = candidate_days.selectExpr(
        "client_id",
        "date AS centre",
        f"explode(sequence(date - {radius_days}, date + {radius_days})) AS date",
    )
    window_weights = salted_join(
        weights, window_dates, _CLIENT_DAY, may_broadcast=False
    )
    medians = find_quantile_neighbours(
        window_weights, ["client_id", "centre"], "weight", {"mid": 0.5}
    )
    medians = medians.withColumnRenamed("centre", "date")
    median_bounds = F.col("mid")
    return (
        salted_join(weights, medians, _CLIENT_DAY, may_broadcast=False)
        .filter(
            exceeds_midpoint_distance(
                F.col("weight"),
                median_bounds["low"],
                median_bounds["high"],
                tolerance_kg,
            )
        )
        .select(
            *weights.columns,
            interpolate(median_bounds).alias("median_weight"),
            F.col("value_count").alias("neighbour_count"),
        )
    )
