"""Body composition reports: muscle, fat, circumference and weight."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.metrics import LIMB_MUSCLES, WEIGHT
from courseline.functions.values import numeric_value
from courseline.operators.enrolments import ENROLMENT_KEY
from courseline.operators.series import (
    last_number,
    pivot_metrics,
    filter_positive_entries,
)
from courseline.operators.winners import get_max_row_per_group

_SCAN_METRICS = (WEIGHT, *LIMB_MUSCLES)
_BASIC_METRICS = (WEIGHT, "body_fat", "waist", "hip")
_LIMB_SUM_EXPR = " + ".join(LIMB_MUSCLES)


def _pivot_positive_metrics(
    logs: DataFrame, keys: list[str], metrics: tuple[str, ...]
) -> DataFrame:
    parsed_logs = logs.withColumn("number", numeric_value(F.col("value")))
    return pivot_metrics(parsed_logs, keys, metrics, "if(number > 0, number, NULL)")


def build_daily_composition(logs: DataFrame) -> DataFrame:
    """Return one wide row per enrolment and course day, without filling from other days."""
    day_key = [*ENROLMENT_KEY, "which_day"]
    metrics = _BASIC_METRICS + LIMB_MUSCLES
    return (
        _pivot_positive_metrics(logs, day_key, metrics)
        .dropna(how="all", subset=list(metrics))
        .selectExpr(
            *day_key,
            *_BASIC_METRICS,
            f"double({_LIMB_SUM_EXPR}) AS limb_muscle",
            "double(weight * body_fat) / 100 AS fat_mass",
            "double(waist) / double(hip) AS waist_hip_ratio",
        )
    )


def compute_muscle_progress(logs: DataFrame) -> DataFrame:
    """Compare each enrolment's first and last complete scans (weight and all four limbs)."""
    day_key = [*ENROLMENT_KEY, "date"]
    source_cols = ["by_measurements", "source"]
    complete_scans = (
        _pivot_positive_metrics(logs, day_key + source_cols, _SCAN_METRICS)
        .selectExpr(*day_key, *source_cols, "weight", f"{_LIMB_SUM_EXPR} AS muscle")
        .filter("weight IS NOT NULL AND muscle IS NOT NULL")
    )
    return (
        get_max_row_per_group(complete_scans, day_key, source_cols)
        .withColumn("score", F.expr("100 * double(muscle) / double(weight)"))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.expr("count(*) AS scan_days"),
            F.expr("min(struct(date, score, weight, muscle)) AS earliest"),
            F.expr("max(struct(date, score, weight, muscle)) AS latest"),
        )
        .filter("scan_days > 1")
        .selectExpr(
            *ENROLMENT_KEY,
            "scan_days",
            "earliest.date AS first_date",
            "latest.date AS last_date",
            "earliest.score AS first_score",
            "latest.score AS last_score",
            "double(latest.weight - earliest.weight) AS weight_change",
            "double(latest.muscle - earliest.muscle) AS muscle_change",
        )
    )


def compute_scores_as_of(entries: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Score each day with all four limbs using the client's latest weight within `max_age_days`."""
    day_key = ["client_id", "date"]
    client_window = Window.partitionBy("client_id").orderBy(F.unix_date("date"))
    latest_weight = F.expr("max(if(weight IS NULL, NULL, struct(date, weight)))")
    return (
        filter_positive_entries(entries)
        .filter(F.col("key").isin(*_SCAN_METRICS))
        .groupBy(*day_key)
        .agg(
            *(
                last_number(metric).cast("double").alias(metric)
                for metric in _SCAN_METRICS
            )
        )
        .withColumn(
            "weighing", latest_weight.over(client_window.rangeBetween(-max_age_days, 0))
        )
        .selectExpr(
            *day_key,
            f"{_LIMB_SUM_EXPR} AS limb_muscle",
            "weighing.date AS weight_date",
            "weighing.weight",
        )
        .filter("limb_muscle IS NOT NULL")
        .withColumn("score", F.expr("100 * limb_muscle / weight"))
    )
