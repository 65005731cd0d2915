"""Audit raw entries for log eligibility and late arrival."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.dates import format_run_date
from courseline.functions.metrics import is_range_bound, source_or_unknown
from courseline.operators import readings
from courseline.operators.periods import prepare_block_join, join_blocks
from courseline.operators.spreading import compute_task_count_for_frames
from courseline.sources.scratch import stage

LAG_PERCENTILES = (50, 95, 99)


def count_entries_by_eligibility(windows: DataFrame, entries: DataFrame) -> DataFrame:
    """Count entries and clients per source by log eligibility status or exclusion reason.

    Entries are pre-aggregated per client and day before the join to courses. A day that matches
    several class timelines takes the highest-priority status, so every entry is counted once.
    The join and status aggregation share one shuffle, with a partition count based on entry volume.
    """
    exclusion_reason = (
        F.when(~readings.has_value(), "no_value")
        .when(F.col("key").isNull() | is_range_bound(F.col("key")), "dropped_key")
        .when(~readings.has_client_and_date(), "unplaced")
    )
    timeline_status = F.expr(
        """CASE WHEN bool_or(in_period AND date < finished_at) THEN 'in_course'
                WHEN bool_or(in_period) THEN 'in_extension'
                WHEN count(started_at) > 0 THEN 'baseline_only' END"""
    )
    daily_counts = entries.groupBy(
        "client_id",
        "date",
        source_or_unknown().alias("source"),
        exclusion_reason.alias("flaw"),
    ).count()
    courses = stage(
        windows.select(
            "client_id", "started_at", "finished_at", "course_end"
        ).distinct()
    )
    enrolled_clients = (
        courses.select("client_id").distinct().withColumn("otherwise", F.lit("outside"))
    )
    period = readings.timeline_period()
    num_partitions = compute_task_count_for_frames(entries)
    entry_blocks, course_blocks, join_keys = prepare_block_join(
        daily_counts, courses, ["client_id"], *period
    )
    entry_blocks, course_blocks = (
        df.repartition(num_partitions, *join_keys)
        for df in (entry_blocks, course_blocks)
    )
    return (
        join_blocks(
            entry_blocks, course_blocks.hint("merge"), join_keys, *period, how="left"
        )
        .withColumn("in_period", F.expr("started_at <= date AND date < course_end"))
        .groupBy(*entry_blocks.columns)
        .agg(F.coalesce("flaw", timeline_status).alias("known_fate"))
        .groupBy("client_id", "source", "known_fate")
        .agg(F.sum("count").alias("count"))
        .join(enrolled_clients.hint("merge"), "client_id", "left")
        .groupBy(
            "source", F.expr("coalesce(known_fate, otherwise, 'not_enrolled') AS fate")
        )
        .agg(
            F.sum("count").alias("entry_count"),
            F.count("client_id").alias("client_count"),
        )
    )


def compute_arrival_lag_percentiles(entries: DataFrame) -> DataFrame:
    """Compute exact percentiles of measurement-to-arrival lag per source and arrival month.

    Lags are whole days, so each group is reduced to a small histogram before sorting.
    """
    histogram = (
        entries.filter("date IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(
            source_or_unknown().alias("source"),
            F.expr("trunc(date(created_at), 'month') AS month_start"),
            F.expr("datediff(date(created_at), date) AS lag_days"),
        )
        .count()
    )
    month_window = Window.partitionBy("source", "month_start")
    percentiles = (
        F.expr(f"min(lag_days) FILTER (WHERE 100 * so_far >= {p} * total) AS p{p}_days")
        for p in LAG_PERCENTILES
    )
    return (
        histogram.withColumn(
            "so_far", F.sum("count").over(month_window.orderBy("lag_days"))
        )
        .withColumn("total", F.sum("count").over(month_window))
        .groupBy("source", "month_start")
        .agg(
            F.expr("sum(count) AS entry_count"),
            F.expr("sum(if(lag_days >= 1, count, 0)) AS late_count"),
            *percentiles,
            F.expr("max(lag_days) AS max_days"),
        )
    )


def missed_readings(windows: DataFrame, entries: DataFrame) -> DataFrame:
    """Find classes with readings written after their initial run (the night after they finished)."""
    counts_by_write_date = (
        readings.clean_readings(entries)
        .withColumn("written", F.greatest("created_at", "updated_at"))
        .groupBy("client_id", "date", F.expr("date(written) AS day_written"))
        .agg(F.expr("count(*) AS readings"), F.expr("max(written) AS written"))
    )
    baseline_start, _ = readings.baseline_period()
    return (
        readings.join_readings_to_enrolments(
            windows, counts_by_write_date, baseline_start, F.col("course_end")
        )
        .filter("day_written > finished_at")
        .groupBy("class_id", format_run_date("finished_at").alias("run_date"))
        .agg(
            F.expr("sum(readings) AS missed_readings"),
            F.expr("sum(if(date >= finished_at, readings, 0)) AS extension_readings"),
            F.expr("count(DISTINCT client_id) AS client_count"),
            F.expr("max(written) AS last_written"),
        )
    )
