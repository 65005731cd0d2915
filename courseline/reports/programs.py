"""Outcomes by class, dietitian and program."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.dates import course_week
from courseline.operators import series
from courseline.operators.enrolments import ENROLMENT_KEY, select_class_details
from courseline.operators.quantiles import compute_exact_quantiles
from courseline.operators.ranks import with_rank
from courseline.sources.scratch import stage

# Rollup levels. Level n, counting from zero, groups by the first n ID columns.
_SCOPES = ("all", "program", "dietitian", "class")
_SCOPE_IDS = ("program_id", "user_id", "class_id")

_QUARTILES = {"p25_pct": 0.25, "median_pct": 0.5, "p75_pct": 0.75}


def build_outcome_rollup(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Aggregate weight loss per class, with dietitian and program subtotals and a grand total.

    The levels are expanded explicitly because a median under `rollup` would collect every client's
    loss in the single task that computes the grand total.
    """
    id_exprs = (
        f"if(level > {i}, {id_col}, NULL) AS {id_col}"
        for i, id_col in enumerate(_SCOPE_IDS)
    )
    losses = (
        stage(series.compute_weight_losses(logs, classes))
        .select("*", F.posexplode(F.lit(list(_SCOPES))).alias("level", "scope"))
        .selectExpr(
            f"struct(scope, {', '.join(id_exprs)}) AS unit",
            "client_id",
            "loss_pct",
            "goal_met",
        )
    )
    totals = losses.groupBy("unit").agg(
        F.expr("count(*) AS enrolment_count"),
        F.expr("count(DISTINCT client_id) AS client_count"),
        F.expr("count_if(goal_met) AS goal_count"),
        F.expr("avg(loss_pct) AS mean_loss_pct"),
    )
    medians = compute_exact_quantiles(
        losses, ["unit"], "loss_pct", {"median_loss_pct": 0.5}
    )
    return totals.join(medians, "unit").select(
        "unit.*", *totals.columns[1:], "median_loss_pct"
    )


def rank_dietitians_by_goal_rate(
    logs: DataFrame, classes: DataFrame, min_enrolments: int = 5
) -> DataFrame:
    """Rank each program's dietitians by the share of their enrolments that reach the weight goal."""
    dietitian_stats = stage(
        stage(series.compute_weight_losses(logs, classes))
        .groupBy("program_id", "user_id")
        .agg(
            F.expr("count(*) AS enrolment_count"),
            F.expr("count(DISTINCT class_id) AS class_count"),
            F.expr("count_if(goal_met) AS goal_count"),
        )
        .filter(F.col("enrolment_count") >= min_enrolments)
        .withColumn("goal_share", F.expr("goal_count / enrolment_count"))
    )
    goal_share_bucket = F.expr("floor(-1000 * goal_share)")
    return with_rank(
        dietitian_stats,
        "place",
        ["program_id"],
        F.desc("goal_share"),
        goal_share_bucket,
    )


def compute_progress_curves(logs: DataFrame) -> DataFrame:
    """Compute quartiles of the percentage change from baseline per program, metric and course week."""
    series_key = ["program_id", *series.SERIES_KEY]
    day_value_expr = "if(number IS NULL, NULL, struct(which_day, number))"
    baseline = F.expr("max(if(course_week = 0, number, NULL))")
    changes = stage(
        series.parse_log_numbers(logs)
        .groupBy(*series_key, course_week(F.col("which_day")).alias("course_week"))
        .agg(F.expr(f"max({day_value_expr}).number AS number"))
        .withColumn("baseline", baseline.over(Window.partitionBy(*series_key)))
        .filter("baseline > 0 AND course_week > 0")
        .selectExpr(
            "program_id",
            "key",
            "course_week",
            "100 * double(number - baseline) / double(baseline) AS change",
        )
    )
    curves = compute_exact_quantiles(
        changes, ["program_id", "key", "course_week"], "change", _QUARTILES
    )
    return curves.withColumnRenamed("value_count", "series_count")


def goal_survival(logs: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute each program's Kaplan-Meier curve of days until a client reaches the weight goal.

    Clients who never reach the goal are right-censored on the day of their last weight reading.
    """
    baseline = F.expr("max(if(which_day = 0, weight, NULL))")
    event_times = (
        series.get_daily_weights(logs)
        .withColumn("baseline", baseline.over(Window.partitionBy(*ENROLMENT_KEY)))
        .filter("baseline IS NOT NULL AND which_day > 0")
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.min(F.when(series.meets_goal("weight"), F.col("which_day"))).alias(
                "goal_day"
            ),
            F.max("which_day").alias("last_day"),
        )
    )
    daily_counts = (
        event_times.join(
            select_class_details(classes).filter("program_id IS NOT NULL"), "class_id"
        )
        .groupBy("program_id", F.expr("coalesce(goal_day, last_day) AS which_day"))
        .agg(
            F.expr("count(goal_day) AS reached"),
            F.expr("count_if(goal_day IS NULL) AS censored"),
        )
    )
    program_window = Window.partitionBy("program_id")
    at_risk = F.expr("sum(reached + censored)").over(
        program_window.orderBy(F.desc("which_day"))
    )
    # ln(0) is undefined, but a zero factor empties the risk set, so it only occurs on the last day.
    log_survival = F.expr("sum(ln(1 - reached / at_risk))").over(
        program_window.orderBy("which_day")
    )
    survival = F.when(F.expr("reached < at_risk"), F.exp(log_survival)).otherwise(0.0)
    return daily_counts.select(
        "program_id", "which_day", at_risk.alias("at_risk"), "reached", "censored"
    ).withColumn("not_reached_share", survival)
