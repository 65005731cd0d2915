"""Report entry points. Each report reads full tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from courseline.operators.enrolments import due_enrolments
from courseline.operators.queries import enrolment_windows
from courseline.reports import (
    body,
    engagement,
    outcomes,
    programs,
    sheets,
    sketches,
    trends,
)
from courseline.sources.scratch import new_scratch_path, stage
from courseline.sources.tables import scan_source, scan_sources


def course_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's change in every numeric metric from baseline to course end."""
    return outcomes.compute_metric_changes(scan_source(spark, data_dir, "class_logs"))


def metric_change_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between metric changes over a course."""
    return outcomes.compute_change_correlations(
        scan_source(spark, data_dir, "class_logs")
    )


def regain_between_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight that returning clients regain between consecutive courses."""
    return outcomes.compute_weight_regain(
        *scan_sources(spark, data_dir, "class_logs", "classes")
    )


def program_outcome_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weight loss by class, dietitian and program, with a grand total."""
    return programs.build_outcome_rollup(
        *scan_sources(spark, data_dir, "class_logs", "classes")
    )


def dietitian_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each program's dietitians by the share of clients who reach 5% weight loss."""
    return programs.rank_dietitians_by_goal_rate(
        *scan_sources(spark, data_dir, "class_logs", "classes")
    )


def weekly_progress_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize change from baseline per program, metric and course week, with quartiles."""
    return programs.compute_progress_curves(scan_source(spark, data_dir, "class_logs"))


def time_to_weight_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to 5% weight loss per program, censoring clients who stop weighing in."""
    return programs.goal_survival(
        *scan_sources(spark, data_dir, "class_logs", "classes")
    )


def body_composition_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the log to one row per client and course day, with derived body metrics."""
    return body.build_daily_composition(scan_source(spark, data_dir, "class_logs"))


def score_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether clients retained muscle while losing weight."""
    return body.compute_muscle_progress(scan_source(spark, data_dir, "class_logs"))


def scores_with_recent_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute muscle scores for four-limb scans, using the latest weight in the preceding week."""
    return body.compute_scores_as_of(scan_source(spark, data_dir, "client_entries"))


def daily_weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's gap-filled daily weight with a seven-day moving average."""
    return trends.fill_weight_gaps(scan_source(spark, data_dir, "class_logs"))


def weight_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each client's rate of weight change over the course."""
    return trends.fit_trend_lines(scan_source(spark, data_dir, "class_logs"))


def smoothed_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each client's weight, accounting for gaps and clipping outliers."""
    return trends.compute_weight_ema(scan_source(spark, data_dir, "class_logs"))


def eight_week_sheet(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Return each client's metrics from baseline through week eight and export CSVs per program."""
    sheet_df = stage(
        sheets.build_sheet_rows(scan_source(spark, data_dir, "class_logs"))
    )
    sheets.export_sheets(sheet_df, export_dir or new_scratch_path(spark, "sheets"))
    return sheet_df


def logging_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how regularly each enrolled client logs readings."""
    activity_dfs = scan_sources(spark, data_dir, "client_entries", "class_logs")
    return engagement.compute_adherence(
        enrolment_windows(spark, data_dir), *activity_dfs
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logging retention by start-month cohort and course week."""
    enrolments = due_enrolments(
        *scan_sources(spark, data_dir, "classes", "class_orders")
    )
    activity_dfs = scan_sources(spark, data_dir, "client_entries", "class_logs")
    return engagement.compute_retention(enrolments, *activity_dfs)


def daily_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classes and clients per dietitian and day, with leave and extension counts."""
    leaves = scan_source(spark, data_dir, "service_leaves")
    return engagement.compute_caseload(enrolment_windows(spark, data_dir), leaves)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's back-to-back courses into renewal chains with a cumulative day count."""
    enrolments = due_enrolments(
        *scan_sources(spark, data_dir, "classes", "class_orders")
    )
    return engagement.build_renewal_chains(enrolments)


def approx_active_clients(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Persist daily sketches and estimate daily, weekly and monthly active clients per source."""
    sketch_dir = sketch_dir or new_scratch_path(spark, "client-sketches")
    daily_df = sketches.build_daily_client_sketches(
        scan_source(spark, data_dir, "client_entries")
    )
    daily_df.write.parquet(sketch_dir)
    return sketches.estimate_active_clients(
        spark.read.schema(daily_df.schema).parquet(sketch_dir)
    )


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of every numeric metric per source."""
    return sketches.estimate_metric_percentiles(
        scan_source(spark, data_dir, "client_entries")
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible shared or runaway accounts that send about 1% or more of a source's entries."""
    return sketches.find_heavy_hitters(scan_source(spark, data_dir, "client_entries"))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate client overlap for each pair of sources to show which devices are used together."""
    return sketches.estimate_source_overlap(
        scan_source(spark, data_dir, "client_entries")
    )
