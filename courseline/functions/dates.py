"""Date helpers for the log's two time axes: ISO calendar weeks and days since the class start."""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BASELINE_DAY = 0
DAYS_PER_WEEK = 7
COURSE_WEEKS = 8
COURSE_DAYS = COURSE_WEEKS * DAYS_PER_WEEK

RunDate = str | datetime.date | None


def parse_run_date(run_date: RunDate = None) -> datetime.date:
    """Parse a YYYYMMDD run date, defaulting to yesterday."""
    if run_date is None:
        return datetime.date.today() - datetime.timedelta(days=1)
    if isinstance(run_date, datetime.date):
        return datetime.date(run_date.year, run_date.month, run_date.day)
    if not re.fullmatch(r"[0-9]{8}", run_date):
        raise ValueError(f"a run date is written as YYYYMMDD, not {run_date!r}")
    return datetime.datetime.strptime(run_date, "%Y%m%d").date()


def format_run_date(date: Column | str) -> Column:
    """Format a date as YYYYMMDD, the format the daily job expects."""
    return F.date_format(date, "yyyyMMdd")


def course_day(date: Column | str, start: Column | str) -> Column:
    """Return the course day, where the start date is day 1."""
    return F.datediff(date, start) + 1


def course_week(day: Column) -> Column:
    """Return the course week: 1 for days 1 to 7, 2 for days 8 to 14, and 0 for the baseline."""
    return F.ceil(day / DAYS_PER_WEEK).cast("int")


def abs_day_diff(date: Column | str, start: Column | str) -> Column:
    """Return the absolute number of days between `date` and `start`."""
    return F.abs(F.datediff(date, start))


def iso_week(date: Column | str) -> Column:
    """Return the ISO 8601 week number. It has no year, so order rows by date, never by week."""
    return F.weekofyear(date)


def baseline_week(start: Column | str) -> Column:
    """Return the week assigned to baselines: the start date's ISO week minus 1, which may be 0."""
    return iso_week(start) - 1
