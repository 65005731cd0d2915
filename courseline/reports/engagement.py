"""Engagement reports: adherence, retention, renewals and dietitian caseloads."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.dates import (
    COURSE_DAYS,
    COURSE_WEEKS,
    course_day,
    course_week,
)
from courseline.operators.chains import find_chain_roots
from courseline.operators.enrolments import ENROLMENT_KEY, key_by_enrolment
from courseline.operators.periods import (
    join_within_periods,
    get_latest_as_of,
    merge_periods,
)
from courseline.sources.scratch import Scratch, stage

_CASELOAD_COUNTS = ("enrolment", "class", "client", "extension", "on_leave")


def get_active_days(
    periods: DataFrame, entries: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return enrolment `periods` [started_at, course_end) with each `which_day` that has activity.

    Raw entries are eventually purged, so the enrolment's log rows also count and a day may appear
    twice. Each period also appears once with a null day, to preserve inactive enrolments.
    """
    start = F.col("started_at")
    end = F.col("course_end")
    entry_days, log_days = (
        join_within_periods(
            df.select(*join_keys, "date").distinct(), periods, join_keys, start, end
        ).select(*periods.columns, course_day("date", start).alias("which_day"))
        for df, join_keys in ((entries, ["client_id"]), (logs, ENROLMENT_KEY))
    )
    return entry_days.unionByName(log_days).unionByName(
        periods, allowMissingColumns=True
    )


def compute_adherence(
    windows: DataFrame, entries: DataFrame, logs: DataFrame
) -> DataFrame:
    """Compute each enrolment's share of course days logged, longest streak and longest gap."""
    periods = stage(
        windows.filter("started_at < course_end").select(
            *ENROLMENT_KEY, "started_at", "course_end"
        )
    )
    enrolment_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("which_day")
    gap_days = (
        F.col("which_day")
        - F.coalesce(F.lag("which_day").over(enrolment_window), F.lit(0))
        - 1
    )
    streak_start = F.expr("max(if(silence > 0, which_day, 1))").over(enrolment_window)
    return (
        get_active_days(periods, entries, logs)
        .selectExpr(
            *ENROLMENT_KEY,
            "datediff(course_end, started_at) AS course_days",
            "which_day",
        )
        .withColumn("silence", gap_days)
        .withColumn("streak", F.col("which_day") - streak_start + 1)
        .groupBy(*ENROLMENT_KEY, "course_days")
        .agg(
            F.expr("int(count_if(silence >= 0)) AS logged_days"),
            F.expr("count_if(silence >= 0) / course_days AS logged_share"),
            F.expr("coalesce(max(streak), 0) AS longest_streak"),
            F.expr(
                "greatest(max(silence), course_days - coalesce(max(which_day), 0))"
            ).alias("longest_gap"),
        )
    )


def compute_retention(
    enrolments: DataFrame, entries: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count active and retained enrolments per start-month cohort and course week.

    An enrolment is retained if it is active in that week or later. Active weeks are encoded as a
    bitmask, so each cohort aggregates to at most 256 rows.
    """
    periods = stage(
        enrolments.withColumn("course_end", F.date_add("started_at", COURSE_DAYS))
        .filter("course_end <= finished_at")
        .select(*ENROLMENT_KEY, "started_at", "course_end")
    )
    return (
        get_active_days(periods, entries, logs)
        .withColumn("course_week", course_week(F.col("which_day")))
        .groupBy(*ENROLMENT_KEY, F.expr("trunc(started_at, 'month') AS cohort_month"))
        .agg(F.expr("coalesce(bit_or(shiftleft(1, course_week)), 0) AS weeks"))
        .groupBy("cohort_month", "weeks")
        .count()
        .withColumn("course_week", F.expr(f"explode(sequence(1, {COURSE_WEEKS}))"))
        .groupBy("cohort_month", "course_week")
        .agg(
            F.expr("sum(count) AS enrolment_count"),
            F.expr("sum(count * getbit(weeks, course_week)) AS active_count"),
            F.expr(
                "sum(if(shiftright(weeks, course_week) > 0, count, 0)) AS retained_count"
            ),
        )
        .withColumn("retained_share", F.expr("retained_count / enrolment_count"))
    )


def compute_caseload(windows: DataFrame, leaves: DataFrame) -> DataFrame:
    """Count active enrolments, classes and clients per dietitian and day.

    Periods are exploded into daily rows only in the last step. Periods for the same class, client
    or absence are merged, each contributes +1 at its start and -1 at its end, and a running sum of
    those deltas gives all five counts.
    """
    deltas = (
        _build_caseload_periods(windows, leaves)
        .selectExpr(
            "user_id", "counted", "stack(2, start, 1, end, -1) AS (since, step)"
        )
        .groupBy("user_id", "since")
        .agg(
            *(
                F.expr(f"sum(if(counted = '{category}', step, 0)) AS {category}")
                for category in _CASELOAD_COUNTS
            )
        )
    )
    dietitian_window = Window.partitionBy("user_id").orderBy("since")
    running_totals = deltas.select(
        "user_id",
        "since",
        F.lead("since").over(dietitian_window).alias("until"),
        *(
            F.sum(category).over(dietitian_window).alias(f"{category}_count")
            for category in _CASELOAD_COUNTS
        ),
    )
    return running_totals.filter("enrolment_count > 0").selectExpr(
        "user_id",
        "explode(sequence(since, until - 1)) AS date",
        *(f"{category}_count" for category in _CASELOAD_COUNTS),
    )


def _build_caseload_periods(windows: DataFrame, leaves: DataFrame) -> DataFrame:
    """Build periods that each add one to a dietitian's count for the category in `counted`."""
    assigned_enrolments = stage(
        windows.filter("user_id IS NOT NULL AND started_at < course_end")
    )
    absences = key_by_enrolment(leaves).filter("start_date < finish_date").distinct()

    def select_periods(
        df: DataFrame, category: str, start: str, end: str, *keys: str
    ) -> DataFrame:
        return df.selectExpr(
            "user_id",
            f"'{category}' AS counted",
            f"{start} AS start",
            f"{end} AS end",
            *keys,
        ).filter("start < end")

    def union_all(*dfs: DataFrame) -> DataFrame:
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    overlapping = union_all(
        select_periods(
            assigned_enrolments, "class", "started_at", "course_end", "class_id"
        ),
        select_periods(
            assigned_enrolments, "client", "started_at", "course_end", "client_id"
        ),
        select_periods(
            assigned_enrolments.join(absences, ENROLMENT_KEY),
            "on_leave",
            "greatest(started_at, start_date)",
            "least(course_end, finish_date)",
            *ENROLMENT_KEY,
        ),
    )
    return union_all(
        merge_periods(overlapping, ["user_id", "counted", *ENROLMENT_KEY]),
        select_periods(assigned_enrolments, "enrolment", "started_at", "course_end"),
        select_periods(
            assigned_enrolments,
            "extension",
            "greatest(started_at, finished_at)",
            "course_end",
        ),
    )


def build_renewal_chains(enrolments: DataFrame, max_gap_days: int = 28) -> DataFrame:
    """Link each enrolment to the course it renews and count days from the start of the chain.

    The predecessor is the client's most recently ended course, if it ended at most `max_gap_days`
    before the enrolment starts.
    """
    scratch = Scratch(enrolments.sparkSession)
    courses = scratch.stage(enrolments.filter("started_at < finished_at"))
    course_ends = courses.groupBy("client_id", F.expr("finished_at AS date")).agg(
        F.expr("max(struct(class_id, started_at)) AS course")
    )
    course_starts = courses.selectExpr("client_id", "started_at AS date")
    renewals = scratch.stage(
        get_latest_as_of(course_starts, course_ends, ["client_id"])
        .filter(F.datediff("date", "latest.date") <= max_gap_days)
        .selectExpr("client_id", "date AS started_at", "latest.course AS parent")
    )
    edges = courses.join(renewals, ["client_id", "started_at"], "left").selectExpr(
        "client_id", "struct(class_id, started_at) AS node", "parent"
    )
    roots = find_chain_roots(edges.filter("parent IS NOT NULL"), ["client_id"], scratch)
    return (
        edges.join(roots, ["client_id", "node"], "left")
        .withColumn("root", F.coalesce("root", "node"))
        .select(
            "client_id",
            "node.class_id",
            F.expr("parent.class_id AS previous_class_id"),
            F.expr("root.class_id AS first_class_id"),
            F.expr("coalesce(depth, 0) + 1 AS course_number"),
            course_day("node.started_at", "root.started_at").alias("journey_day"),
        )
    )
