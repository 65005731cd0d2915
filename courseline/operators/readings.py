"""Transform raw entries into the baseline and daily rows of the log.

Readings are deduplicated to one per client, metric and day before they are joined to enrolments.
The latest reading of a day is the same for every class, and deduplicating first limits skew: even
an account that sends a third of all entries is left with one row per day and metric.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.functions.dates import BASELINE_DAY, baseline_week, abs_day_diff
from courseline.functions.metrics import NO_DOCUMENT, is_range_bound, source_or_unknown
from courseline.functions.recency import reading_order
from courseline.functions.values import value_text
from courseline.operators.enrolments import ENROLMENT_KEY
from courseline.operators.periods import (
    prepare_block_join,
    join_blocks,
    join_within_periods,
)
from courseline.operators.winners import get_max_row_per_group
from courseline.schemas import LOG_COLUMNS

# A baseline is dated in [start - 7 days, start + 3 days).
BASELINE_DAYS_BEFORE = 7
BASELINE_DAYS_AFTER = 3


def has_value() -> Column:
    """Check that an entry has a numeric or string value. An empty string counts as a value."""
    return F.expr("number_value IS NOT NULL OR string_value IS NOT NULL")


def has_client_and_date() -> Column:
    """Check that `client_id` and `date` are both non-null."""
    return F.expr("client_id IS NOT NULL AND date IS NOT NULL")


def baseline_period(
    days_before: int = BASELINE_DAYS_BEFORE, days_after: int = BASELINE_DAYS_AFTER
) -> tuple[Column, Column]:
    """Return the start and exclusive end of an enrolment's baseline period."""
    return F.date_sub("started_at", days_before), F.date_add("started_at", days_after)


def drop_null_values(entries: DataFrame) -> DataFrame:
    """Drop entries that have neither a numeric nor a string value."""
    return entries.filter(has_value())


def drop_bound_keys(entries: DataFrame) -> DataFrame:
    """Drop entries whose key is null or denotes the bound of a normal range."""
    return entries.filter(~is_range_bound(F.col("key")))


def clean_readings(entries: DataFrame) -> DataFrame:
    """Filter to valid entries and normalise value, source and document id to the log format."""
    return drop_bound_keys(drop_null_values(entries)).select(
        "client_id",
        "date",
        "key",
        value_text(F.col("number_value"), F.col("string_value")).alias("value"),
        source_or_unknown().alias("source"),
        F.coalesce("measurement_id", F.lit(NO_DOCUMENT)).alias("by_measurements"),
        "created_at",
        "updated_at",
    )


def get_latest_daily_readings(
    readings: DataFrame, client_keys: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Return the most recently written reading per client, day and metric, across all sources.

    `client_keys` may include extra partitioning columns, provided they do not split these groups.
    """
    valid_readings = readings.filter(has_client_and_date())
    return get_max_row_per_group(
        valid_readings, [*client_keys, "date", "key"], reading_order()
    )


def join_readings_to_enrolments(
    enrolments: DataFrame,
    readings: DataFrame,
    start: Column,
    end: Column,
    salt_like: DataFrame | None = None,
) -> DataFrame:
    """Join each reading to every enrolment of its client whose [start, end) contains its date."""
    return join_within_periods(
        readings, enrolments, ["client_id"], start, end, salt_like=salt_like
    )


def get_baseline_candidates(
    enrolments: DataFrame,
    readings: DataFrame,
    days_before: int = BASELINE_DAYS_BEFORE,
    days_after: int = BASELINE_DAYS_AFTER,
) -> DataFrame:
    """Return the readings taken in the baseline period around each enrolment's class start."""
    return join_readings_to_enrolments(
        enrolments,
        readings,
        *baseline_period(days_before, days_after),
        salt_like=readings
    )


def course_period() -> tuple[Column, Column]:
    """Return the start and exclusive end of a leave-extended course."""
    return F.col("started_at"), F.col("course_end")


def get_course_candidates(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings taken during each leave-extended course, including days on leave."""
    return join_readings_to_enrolments(
        windows, readings, *course_period(), salt_like=readings
    )


def timeline_period() -> tuple[Column, Column]:
    """Return the period that covers both an enrolment's baseline period and its course."""
    baseline_start, baseline_end = baseline_period()
    return baseline_start, F.greatest(baseline_end, "course_end")


def get_timeline_candidates(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Return baseline and course candidates from a single join; `split_timeline` separates them."""
    return join_readings_to_enrolments(windows, readings, *timeline_period())


def get_latest_timeline_readings(windows: DataFrame, readings: DataFrame) -> DataFrame:
    """Combine `get_latest_daily_readings` and `get_timeline_candidates`, sharing one shuffle.

    Hot accounts are salted by day and metric, so duplicate readings stay in the same partition.
    """
    valid_readings = readings.filter(has_client_and_date())
    period = timeline_period()
    salted_readings, period_blocks, join_keys = prepare_block_join(
        valid_readings,
        windows,
        ["client_id"],
        *period,
        salt_like=valid_readings,
        together=["date", "key"]
    )
    latest_readings = get_latest_daily_readings(
        salted_readings.repartition(*join_keys), join_keys
    )
    return join_blocks(
        latest_readings, period_blocks.hint("merge"), join_keys, *period
    ).drop(*join_keys[1:])


def split_timeline(timeline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a timeline into baseline and course candidates. The first three days are in both."""
    _, baseline_end = baseline_period()
    course_candidates = timeline.filter("started_at <= date AND date < course_end")
    return timeline.filter(F.col("date") < baseline_end), course_candidates


def nearness() -> Column:
    """Return a sort key that is highest nearest the class start, with ties to the earlier date."""
    is_after_start = F.expr("int(date > started_at)")
    return (-2 * abs_day_diff("date", "started_at") - is_after_start).alias("nearness")


def baseline_position() -> dict[str, Column]:
    """Return columns that assign any baseline to day 0 and the week before the start week."""
    return {"week": baseline_week("started_at"), "which_day": F.lit(BASELINE_DAY)}


def baseline(
    candidates: DataFrame, tiebreakers: Sequence[Column | str] = ()
) -> DataFrame:
    """Build a log row from the candidate nearest the class start, per enrolment and metric.

    `tiebreakers` orders candidates from the same day.
    """
    nearest = get_max_row_per_group(
        candidates, [*ENROLMENT_KEY, "key"], [nearness(), *tiebreakers]
    )
    return nearest.withColumns(baseline_position()).selectExpr(*LOG_COLUMNS)
