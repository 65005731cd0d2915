"""Enrolment outcome reports: metric changes, their correlations and weight regain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.operators.enrolments import ENROLMENT_KEY
from courseline.operators.ranks import id_block, with_previous
from courseline.operators.series import (
    SERIES_KEY,
    course_weights,
    parse_log_numbers,
    get_series_endpoints,
)
from courseline.operators.skew import salted_join
from courseline.sources.scratch import stage


def compute_metric_changes(logs: DataFrame) -> DataFrame:
    """Compute the change from baseline to last reading for each enrolment and numeric metric."""
    return get_series_endpoints(parse_log_numbers(logs), SERIES_KEY).selectExpr(
        *SERIES_KEY,
        "baseline AS baseline_value",
        "final AS final_value",
        "last_day",
        "measured_days",
        "final - baseline AS value_change",
        "try_divide(100 * double(final - baseline), double(baseline)) AS change_pct",
    )


def compute_change_correlations(logs: DataFrame, min_enrolments: int = 5) -> DataFrame:
    """Compute the Pearson correlation of changes per metric pair, over enrolments that have both.

    Each enrolment contributes one change per metric. Metrics below `min_enrolments` are dropped
    before pairing, so one-off keys add no cost, and pairs are partially aggregated map-side.
    """
    changes = stage(
        compute_metric_changes(logs)
        .filter("value_change IS NOT NULL")
        .selectExpr(*SERIES_KEY, "value_change AS change")
    )
    frequent_metrics = (
        changes.groupBy("key")
        .count()
        .filter(F.col("count") >= min_enrolments)
        .select("key")
    )
    return (
        salted_join(changes, frequent_metrics, ["key"], "left_semi")
        .groupBy(*ENROLMENT_KEY)
        .agg(F.expr("sort_array(collect_list(struct(key, change))) AS changes"))
        .selectExpr("changes", "posexplode(changes) AS (place, a)")
        .selectExpr("a", "explode(slice(changes, place + 2, size(changes))) AS b")
        .selectExpr(
            "a.key AS key_a", "b.key AS key_b", "a.change AS x", "b.change AS y"
        )
        .groupBy("key_a", "key_b")
        .agg(
            F.expr("count(*) AS enrolment_count"),
            F.when(
                F.expr("min(x) < max(x) AND min(y) < max(y)"),
                F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"),
            ).alias("correlation"),
        )
        .filter(F.col("enrolment_count") >= min_enrolments)
    )


def compute_weight_regain(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute the weight regained between consecutive courses of each returning client."""
    courses = stage(
        course_weights(logs, classes)
        .filter("started_at IS NOT NULL")
        .select(*ENROLMENT_KEY, "started_at", "baseline", "final", "last_day")
    )
    bucket = F.struct("started_at", id_block("class_id").alias("ids"))
    return (
        with_previous(courses, ["client_id"], ["started_at", "class_id"], bucket)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "client_id",
            "class_id",
            "previous.class_id AS previous_class_id",
            "datediff(started_at, previous.started_at) - previous.last_day + 1 AS gap_days",
            "CAST(previous.baseline - previous.final AS DECIMAL(18, 6)) AS previous_loss",
            "CAST(baseline - previous.final AS DECIMAL(18, 6)) AS regain",
        )
        .withColumn(
            "regain_share",
            F.expr(
                "if(previous_loss > 0, double(regain) / double(previous_loss), NULL)"
            ),
        )
    )
