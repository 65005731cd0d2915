"""Weekly results: the latest record per client, metric and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.operators.winners import get_max_row_per_group
from courseline.schemas import CLASS_LOGS

WEEKLY_KEY = ["class_id", "client_id", "key", "week"]

# Each week keeps the row that sorts last by these columns. All but the first two are tiebreakers.
WEEKLY_ORDER = [
    "date",
    "which_day",
    "by_measurements",
    "source",
    "value",
    "user_id",
    "program_id",
    "started_at",
    "finished_at",
]


def get_latest_weekly_records(logs: DataFrame) -> DataFrame:
    """Return the latest log row per class, client, metric and stored week."""
    return get_max_row_per_group(logs, WEEKLY_KEY, WEEKLY_ORDER)


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string, with integers as plain digits and dates as YYYY-MM-DD."""
    return df.select(*(F.col(name).cast("string") for name in df.columns))


def cast_to_log_types(results: DataFrame) -> DataFrame:
    """Reverse `cast_to_strings` so that stored results compare as numbers and dates again."""
    return results.select(
        *(F.col(field.name).cast(field.dataType) for field in CLASS_LOGS)
    )


def build_class_results(logs: DataFrame) -> DataFrame:
    """Build a log's weekly results in their all-string storage format."""
    return cast_to_strings(get_latest_weekly_records(logs))
