"""Audit the stored log for conflicts, incomplete body scans, missing baselines and invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.functions.dates import BASELINE_DAY, baseline_week, course_day, iso_week
from courseline.functions.metrics import SCORE, is_range_bound
from courseline.functions.values import numeric_value
from courseline.operators.enrolments import (
    ENROLMENT_KEY,
    compute_leave_extensions,
    with_effective_end,
)
from courseline.operators.quantiles import compute_exact_quantiles
from courseline.operators.readings import timeline_period
from courseline.operators.scores import SCORE_GROUP, score_inputs
from courseline.operators.series import SERIES_KEY
from courseline.schemas import LOG_COLUMNS
from courseline.sources.scratch import stage


def find_value_conflicts(logs: DataFrame) -> DataFrame:
    """Find days on which a metric is logged with conflicting values, excluding baselines.

    Sources have low cardinality, so use `collect_set`: a second distinct count would triple the shuffle.
    """
    return (
        logs.filter("which_day != 0")
        .withColumn("number", numeric_value(F.col("value")))
        .groupBy(*SERIES_KEY, "date")
        .agg(
            F.expr("count(*) AS log_rows"),
            F.expr("count(DISTINCT value) AS value_count"),
            F.expr("bigint(size(collect_set(source))) AS source_count"),
            F.expr("if(count(number) > 1, max(number) - min(number), NULL) AS spread"),
        )
        .filter("value_count > 1")
    )


def summarize_limb_coverage(logs: DataFrame) -> DataFrame:
    """Compute body scan counts and median scores by source, limb count and duplicate-limb flag."""
    group_keys = ["source", "limbs", "repeated_limb"]
    scans = stage(
        score_inputs(logs)
        .groupBy(*SCORE_GROUP)
        .agg(
            F.expr("int(count(DISTINCT if(muscle IS NULL, NULL, key))) AS limbs"),
            F.expr("count(muscle) AS limb_rows"),
            F.expr(
                "try_divide(100 * double(sum(muscle)), double(max(weight))) AS score"
            ),
        )
        .filter("limb_rows > 0")
        .selectExpr("source", "limbs", "limb_rows > limbs AS repeated_limb", "score")
    )
    counts = scans.groupBy(*group_keys).agg(
        F.expr("count(*) AS group_count"), F.expr("count(score) AS scored_count")
    )
    medians = compute_exact_quantiles(
        scans, group_keys, "score", {"median_score": 0.5}
    ).drop("value_count")
    return counts.join(medians, group_keys, "left")


def summarize_baseline_coverage(logs: DataFrame) -> DataFrame:
    """Summarize baseline coverage of series measured during a course, per program and metric.

    Series without a baseline are excluded from outcome reports, and a baseline taken after the
    start hides early changes. Scores are excluded because their course day is based on their date.
    """
    return (
        logs.filter(F.col("key") != SCORE)
        .groupBy("program_id", *SERIES_KEY)
        .agg(
            F.expr("max(which_day) AS last_day"),
            F.expr(
                "min(datediff(date, started_at)) FILTER (WHERE which_day = 0) AS offset"
            ),
        )
        .filter("last_day > 0")
        .groupBy("program_id", "key")
        .agg(
            F.expr("count(*) AS series_count"),
            F.expr("count(offset) AS baseline_count"),
            F.expr("count_if(offset > 0) AS late_baseline_count"),
            F.expr("count(offset) / count(*) AS baseline_share"),
        )
    )


def count_invalid_log_rows(logs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Count stored rows that are not valid baseline or daily readings, per class and failed check.

    These rows come from backfills, leaves modified after the load, or other writers. A row can
    fail multiple checks.
    """
    date, (start, end) = F.col("date"), timeline_period()
    failure_conditions = {
        "before_baseline": date < start,
        "after_course": date >= end,
        "wrong_day": ~F.col("which_day").isin(
            BASELINE_DAY, course_day(date, "started_at")
        ),
        "wrong_week": ~F.col("week").isin(iso_week(date), baseline_week("started_at")),
        "range_bound": F.col("is_bound"),
    }
    failed_checks = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    group_keys = [
        *ENROLMENT_KEY,
        "started_at",
        "finished_at",
        "date",
        "week",
        "which_day",
    ]
    row_counts = logs.groupBy(
        *group_keys, is_range_bound(F.col("key")).alias("is_bound")
    ).count()
    return (
        with_effective_end(row_counts, compute_leave_extensions(leaves))
        .withColumn("finding", F.explode(failed_checks))
        .groupBy("class_id", "finding")
        .agg(
            F.expr("sum(count) AS log_rows"),
            F.expr("count(DISTINCT client_id) AS client_count"),
        )
    )


def compare_logs(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count matching, stored-only and rebuilt-only log rows per class and finish date.

    `missing_rows` counts rows that a load would add. `stored_only_rows` counts rows that were later
    corrected or purged at the source, or were written under different rules.
    """
    combined_logs = stored.selectExpr(*LOG_COLUMNS, "true AS is_stored").unionByName(
        rebuilt.selectExpr(*LOG_COLUMNS, "false AS is_stored")
    )
    return (
        combined_logs.groupBy(*LOG_COLUMNS)
        .agg(
            F.expr("bool_or(is_stored) AS stored"),
            F.expr("bool_or(NOT is_stored) AS rebuilt"),
        )
        .groupBy("class_id", "finished_at")
        .agg(
            F.expr("count_if(stored AND rebuilt) AS matching_rows"),
            F.expr("count_if(NOT stored) AS missing_rows"),
            F.expr("count_if(NOT rebuilt) AS stored_only_rows"),
        )
    )
