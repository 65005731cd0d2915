"""Daily numeric time series used by the reports and models.

Rows are pre-aggregated by day or by series before the shuffle. Downstream group sizes are therefore
bounded by the course length, however many log rows a client or class has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.functions.metrics import PLAUSIBLE_WEIGHT, WEIGHT
from courseline.functions.recency import write_order
from courseline.functions.values import numeric_value
from courseline.operators.enrolments import ENROLMENT_KEY, select_class_details
from courseline.operators.readings import has_client_and_date

SERIES_KEY = [*ENROLMENT_KEY, "key"]

# A client has reached the goal of the course at this percentage of their baseline weight.
GOAL_PERCENT = 95


def parse_log_numbers(logs: DataFrame) -> DataFrame:
    """Keep log rows from day 0 onwards and parse `value` into `number` (null for free text)."""
    return logs.filter("which_day >= 0").withColumn(
        "number", numeric_value(F.col("value"))
    )


def _get_weight_readings(logs: DataFrame) -> DataFrame:
    valid_weight = F.when(F.col("number").between(*PLAUSIBLE_WEIGHT), F.col("number"))
    return parse_log_numbers(logs.filter(F.col("key") == WEIGHT)).withColumn(
        "number", valid_weight
    )


def get_daily_weights(logs: DataFrame) -> DataFrame:
    """Return the maximum plausible `weight` per enrolment and course day, from day 0 onwards."""
    return (
        _get_weight_readings(logs)
        .groupBy(*ENROLMENT_KEY, "which_day")
        .agg(F.max("number").alias("weight"))
        .filter("weight IS NOT NULL")
    )


def get_series_endpoints(
    parsed_logs: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Return `baseline`, `final`, `last_day` and `measured_days` per series with data after day 0.

    If a day has several values, the maximum is used.
    """
    course_filter = "FILTER (WHERE which_day > 0 AND number IS NOT NULL)"
    return (
        parsed_logs.groupBy(*series_key)
        .agg(
            F.expr("max(number) FILTER (WHERE which_day = 0) AS baseline"),
            F.expr(
                f"max(struct(which_day AS last_day, number AS final)) {course_filter} AS last"
            ),
            F.expr(
                f"bigint(size(collect_set(which_day) {course_filter})) AS measured_days"
            ),
        )
        .filter("last IS NOT NULL")
        .select(*series_key, "baseline", "last.*", "measured_days")
    )


def course_weights(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return enrolments with a `baseline` and a `final` weight, joined to current class details."""
    endpoints = get_series_endpoints(_get_weight_readings(logs), ENROLMENT_KEY).filter(
        "baseline IS NOT NULL"
    )
    return endpoints.drop("measured_days").join(
        select_class_details(classes), "class_id"
    )


def meets_goal(weight_col: str) -> Column:
    """Check that a weight is at or below the goal for its `baseline`, using exact arithmetic."""
    return F.expr(f"100 * {weight_col} <= {GOAL_PERCENT} * baseline")


def compute_weight_losses(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute `loss_pct` and `goal_met` per enrolment whose class has a program and a dietitian."""
    return (
        course_weights(logs, classes)
        .filter("program_id IS NOT NULL AND user_id IS NOT NULL")
        .select(
            "program_id",
            "user_id",
            *ENROLMENT_KEY,
            F.expr("100 * double(baseline - final) / double(baseline) AS loss_pct"),
            meets_goal("final").alias("goal_met"),
        )
    )


def median_weight(first_day: int, last_day: int) -> Column:
    """Aggregate `get_daily_weights` rows to their median over an inclusive range of course days."""
    return F.expr(
        f"median(weight) FILTER (WHERE which_day BETWEEN {first_day} AND {last_day})"
    )


def filter_positive_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that have a client, a date, a key and a positive numeric value."""
    return entries.filter(has_client_and_date()).filter(
        "key IS NOT NULL AND number_value > 0"
    )


def last_number(metric: str | None = None) -> Column:
    """Aggregate entries to the most recently written number, optionally for a single metric.

    Ties resolve to the largest value.
    """
    sort_key = F.struct(*write_order(), "number_value")
    if metric is not None:
        sort_key = F.when(F.col("key") == metric, sort_key)
    return F.max(sort_key)["number_value"]


def pivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str], value_col: str
) -> DataFrame:
    """Pivot metrics into columns of the maximum `value_col` per group, in a single aggregation."""
    agg_exprs = (
        F.expr(f"max({value_col}) FILTER (WHERE key = '{name}') AS {name}")
        for name in metrics
    )
    return df.filter(F.col("key").isin(*metrics)).groupBy(*keys).agg(*agg_exprs)
