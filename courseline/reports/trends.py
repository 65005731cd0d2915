"""Per-enrolment weight trends for progress charts.

An enrolment has at most one weight per course day, so window partitions stay small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.dates import DAYS_PER_WEEK
from courseline.operators.enrolments import ENROLMENT_KEY
from courseline.operators.series import get_daily_weights


def _get_post_baseline_weights(logs: DataFrame) -> DataFrame:
    return get_daily_weights(logs).filter("which_day > 0")


def fill_weight_gaps(logs: DataFrame) -> DataFrame:
    """Forward-fill and interpolate daily weights between weigh-ins, and add a seven-day mean."""
    day_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("which_day")
    next_reading = F.lead(F.struct("which_day", "weight")).over(day_window)
    return (
        _get_post_baseline_weights(logs)
        .withColumn("next", next_reading)
        .withColumn("gap", F.expr("coalesce(next.which_day - which_day, 1)"))
        .withColumn("rise", F.expr("coalesce(double(next.weight - weight), 0)"))
        .withColumn("days_since", F.expr("explode(sequence(0, gap - 1))"))
        .selectExpr(
            *ENROLMENT_KEY,
            "which_day + days_since AS which_day",
            "days_since = 0 AS measured",
            "weight AS carried_weight",
            "days_since",
            "weight + rise * days_since / gap AS filled_weight",
        )
        .withColumn(
            "week_mean",
            F.avg("filled_weight").over(day_window.rowsBetween(1 - DAYS_PER_WEEK, 0)),
        )
    )


def fit_trend_lines(logs: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares regression line to each enrolment's weights."""
    return (
        _get_post_baseline_weights(logs)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.expr("count(*) AS weighed_days"),
            F.expr(f"{DAYS_PER_WEEK} * regr_slope(weight, which_day) AS kg_per_week"),
            F.expr("regr_intercept(weight, which_day - 1) AS start_weight"),
            F.expr("regr_r2(weight, which_day) AS r_squared"),
            F.expr("min(weight) = max(weight) AS is_flat"),
        )
        .filter(F.col("weighed_days") >= min_days)
        .withColumn("kg_per_week", F.expr("if(is_flat, 0D, kg_per_week)"))
        .withColumn("r_squared", F.expr("if(is_flat, NULL, r_squared)"))
        .drop("is_flat")
    )


def compute_weight_ema(
    logs: DataFrame, daily_decay: float = 0.8, max_residual: float = 5
) -> DataFrame:
    """Compute a time-weighted exponential moving average of weight with outlier clipping.

    A longer gap before a reading increases its smoothing factor, and its deviation from the trend
    is clipped to `max_residual` kg. Clipping makes each step depend on the previous result, which
    a window frame cannot express, so `aggregate` folds over each enrolment's days in order.
    """
    prev_ema = "element_at(trends, -1)"
    residual = f"greatest(-{max_residual}D, least({max_residual}D, days[i].weight - {prev_ema}))"
    alpha = f"1 - pow({daily_decay}D, days[i].which_day - days[i - 1].which_day)"
    ema_expr = f"""aggregate(
        slice(sequence(0, size(days) - 1), 2, size(days)),
        array(double(days[0].weight)),
        (trends, i) -> concat(trends, array({prev_ema} + {residual} * ({alpha}))))"""
    return (
        _get_post_baseline_weights(logs)
        .groupBy(*ENROLMENT_KEY)
        .agg(F.expr("sort_array(collect_list(struct(which_day, weight))) AS days"))
        .withColumn("trend_weight", F.expr(ema_expr))
        .selectExpr(*ENROLMENT_KEY, "inline(arrays_zip(days, trend_weight))")
        .select(*ENROLMENT_KEY, "days.*", "trend_weight")
    )
