"""Detect overlapping leaves and courses that cause double counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.operators.enrolments import ENROLMENT_KEY, key_by_enrolment
from courseline.operators.periods import (
    join_within_periods,
    get_latest_as_of,
    merge_periods,
)
from courseline.operators.readings import has_client_and_date
from courseline.sources.scratch import stage


def merge_leave_intervals(leaves: DataFrame) -> DataFrame:
    """Merge overlapping leaves per enrolment and report the overcounted days in each interval."""
    periods = key_by_enrolment(leaves).selectExpr(
        *ENROLMENT_KEY,
        "start_date AS start",
        "finish_date AS end",
        "1 AS leave_count",
        "datediff(finish_date, start_date) AS recorded_days",
    )
    return merge_periods(
        periods, ENROLMENT_KEY, ["leave_count", "recorded_days"]
    ).selectExpr(
        *ENROLMENT_KEY,
        "start AS span_start",
        "end AS span_end",
        "leave_count",
        "datediff(end, start) AS span_days",
        "recorded_days - datediff(end, start) AS overcounted_days",
    )


def find_course_overlaps(windows: DataFrame) -> DataFrame:
    """Return each client's pairs of overlapping courses with the start and end of the overlap.

    Two periods overlap if and only if the later start falls within the other period. A range join
    on start dates finds each overlap once and avoids comparing disjoint courses.
    """
    courses = windows.filter("started_at < course_end")
    later_courses = courses.selectExpr(
        "client_id",
        "class_id AS later_id",
        "started_at AS later_start",
        "course_end AS later_end",
    )
    start = F.col("started_at")
    end = F.col("course_end")
    return (
        join_within_periods(
            later_courses, courses, ["client_id"], start, end, date="later_start"
        )
        .filter("started_at < later_start OR class_id < later_id")
        .selectExpr(
            "client_id",
            "least(class_id, later_id) AS class_a",
            "greatest(class_id, later_id) AS class_b",
            "later_start AS overlap_start",
            "least(course_end, later_end) AS overlap_end",
        )
    )


def count_overlap_entries(windows: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `find_course_overlaps` with each overlap's length and number of shared entries.

    The count is the difference between the client's cumulative entry counts at the overlap
    boundaries, so entries are aggregated once regardless of how many overlaps contain them.
    """
    overlaps = stage(find_course_overlaps(windows))
    cumulative_window = Window.partitionBy("client_id").orderBy("date")
    cumulative_counts = (
        entries.filter(has_client_and_date())
        .groupBy("client_id", F.expr("date_add(date, 1) AS date"))
        .count()
        .join(overlaps.select("client_id").distinct(), "client_id", "left_semi")
        .select(
            "client_id", "date", F.sum("count").over(cumulative_window).alias("entries")
        )
    )
    boundaries = overlaps.selectExpr(
        "client_id", "explode(array(overlap_start, overlap_end)) AS date"
    )
    boundary_counts = stage(
        get_latest_as_of(boundaries, cumulative_counts, ["client_id"])
    )

    def get_counts_at(boundary: str) -> DataFrame:
        return boundary_counts.selectExpr(
            "client_id",
            f"date AS overlap_{boundary}",
            f"coalesce(latest.entries, 0) AS before_{boundary}",
        )

    return (
        overlaps.join(get_counts_at("start"), ["client_id", "overlap_start"])
        .join(get_counts_at("end"), ["client_id", "overlap_end"])
        .selectExpr(
            *overlaps.columns,
            "datediff(overlap_end, overlap_start) AS overlap_days",
            "before_end - before_start AS shared_entries",
        )
    )
