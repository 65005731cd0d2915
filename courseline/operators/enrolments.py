"""Select the classes due for logging, their enrolments and their course periods."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.functions.dates import DAYS_PER_WEEK, format_run_date
from courseline.operators.ranks import id_block, with_rank

# The class kinds, class state and order state that qualify an enrolment for the log.
LOGGED_KINDS = (0, 2)
FINISHED = "finished"
REGISTERED = "registered"

ENROLMENT_KEY = ["class_id", "client_id"]
CLASS_DETAIL_COLUMNS = ["program_id", "user_id", "started_at", "finished_at"]


def select_class_details(classes: DataFrame) -> DataFrame:
    """Select the class columns copied onto every log row, keyed by `class_id`."""
    return classes.selectExpr("id AS class_id", *CLASS_DETAIL_COLUMNS)


def key_by_enrolment(df: DataFrame) -> DataFrame:
    """Rename `group_class_id` to `class_id` and drop rows with a null class or client id."""
    renamed = df.withColumnRenamed("group_class_id", "class_id")
    return renamed.filter("class_id IS NOT NULL AND client_id IS NOT NULL")


def filter_due_classes(
    classes: DataFrame,
    run_date: datetime.date | None = None,
    kinds: Sequence[int] = LOGGED_KINDS,
) -> DataFrame:
    """Return finished classes of the given kinds that end on `run_date` (any date if None)."""
    end_date = F.col("finished_at")
    is_due = end_date.isNotNull() if run_date is None else end_date == run_date
    return select_class_details(
        classes.filter(
            F.col("kind").isin(*kinds) & (F.col("aasm_state") == FINISHED) & is_due
        )
    )


def rank_due_classes(due_classes: DataFrame) -> DataFrame:
    """Rank the due classes within each run date by ascending id, starting at 1."""
    ranked = with_rank(
        due_classes,
        "run_order",
        ["finished_at"],
        F.col("class_id"),
        id_block("class_id"),
    )
    return ranked.select(
        format_run_date("finished_at").alias("run_date"),
        "run_order",
        "class_id",
        "program_id",
        "user_id",
        "started_at",
    )


def get_registered_enrolments(orders: DataFrame) -> DataFrame:
    """Return the distinct (class, client) pairs that have a registered order."""
    registered = key_by_enrolment(orders).filter(F.col("aasm_state") == REGISTERED)
    return registered.select(*ENROLMENT_KEY).distinct()


def get_withdrawn_enrolments(orders: DataFrame) -> DataFrame:
    """Return the (class, client) pairs that have orders, none of which is registered."""
    return (
        key_by_enrolment(orders)
        .groupBy(*ENROLMENT_KEY)
        .agg(F.count_if(F.col("aasm_state") == REGISTERED).alias("registered_orders"))
        .filter(F.col("registered_orders") == 0)
        .select(*ENROLMENT_KEY)
    )


def due_enrolments(classes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per registered client of each due class, with the class details."""
    return get_registered_enrolments(orders).join(
        filter_due_classes(classes), "class_id"
    )


def compute_leave_extensions(
    leaves: DataFrame, unit_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute each enrolment's total leave and its course extension, rounded down to whole weeks.

    Leaves are summed before rounding, so leaves of 4 and 5 days give a one-week extension.
    Open-ended leaves count as zero, reversed ones as negative, and overlapping ones in full.
    """
    leave_days = F.coalesce(F.sum(F.datediff("finish_date", "start_date")), F.lit(0))
    return (
        key_by_enrolment(leaves)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            leave_days.cast("int").alias("leave_days"),
            (F.floor(leave_days / unit_days) * unit_days)
            .cast("int")
            .alias("extension_days"),
        )
    )


def with_effective_end(enrolments: DataFrame, extensions: DataFrame) -> DataFrame:
    """Add each enrolment's leave totals and `course_end`, the exclusive end after extension."""
    return (
        enrolments.join(extensions, ENROLMENT_KEY, "left")
        .fillna(0, ["leave_days", "extension_days"])
        .withColumn("course_end", F.date_add("finished_at", "extension_days"))
    )


def build_course_windows(
    classes: DataFrame, orders: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return every due enrolment with its course period, [started_at, course_end)."""
    return with_effective_end(
        due_enrolments(classes, orders), compute_leave_extensions(leaves)
    )
