"""Maintenance jobs that score, refresh and summarise a stored log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.functions.dates import BASELINE_DAY
from courseline.functions.metrics import SCORE
from courseline.operators.enrolments import ENROLMENT_KEY, get_withdrawn_enrolments
from courseline.operators.scores import so_score
from courseline.operators.skew import salted_join
from courseline.sources.scratch import Scratch, stage
from courseline.sources.warehouse import FinishDates, WarehouseTable, finish_dates

# Enrolment-level columns, denormalised onto each of the enrolment's log rows.
_HEADER_COLUMNS = [*ENROLMENT_KEY, "program_id", "user_id", "finished_at"]


def score_stored_log(
    log_table: WarehouseTable, dates: FinishDates | None = None
) -> DataFrame:
    """Append missing scores to a log and return all its scores, optionally by finish date."""
    scores = stage(so_score(log_table.read(dates)))
    log_table.append_new(scores, dates, among=F.col("key") == SCORE)
    return scores


def find_stale_headers(
    logs: DataFrame, classes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find logged enrolments whose client has withdrawn or whose class was reassigned.

    A deleted class, or a null program or dietitian, does not make the logged value stale.
    """
    current_classes = classes.select(
        F.col("id").alias("class_id"),
        F.col("program_id").alias("new_program_id"),
        F.col("user_id").alias("new_user_id"),
    )
    withdrawn = get_withdrawn_enrolments(orders).withColumn("withdrawn", F.lit(True))
    return (
        logs.select(*_HEADER_COLUMNS)
        .distinct()
        .join(current_classes, "class_id", "left")
        .join(withdrawn, ENROLMENT_KEY, "left")
        .filter(
            F.col("withdrawn")
            | (F.col("new_program_id") != F.col("program_id"))
            | (F.col("new_user_id") != F.col("user_id"))
        )
    )


def refresh_log(
    log_table: WarehouseTable, classes: DataFrame, orders: DataFrame
) -> None:
    """Delete withdrawn enrolments and update rows to their class's current program and dietitian.

    Stale rows are detected from five narrow columns, and only the finish date partitions that
    contain them are rewritten.
    """
    with Scratch(log_table.spark) as scratch:
        stale_headers = scratch.stage(
            find_stale_headers(log_table.read(), classes, orders)
        )
        dates = finish_dates(stale_headers)
        refreshed = (
            salted_join(log_table.read(dates), stale_headers, _HEADER_COLUMNS, "left")
            .filter(F.col("withdrawn").isNull())
            .withColumn("program_id", F.coalesce("new_program_id", "program_id"))
            .withColumn("user_id", F.coalesce("new_user_id", "user_id"))
        )
        log_table.replace_partitions(refreshed, dates, distinct=True)


def summarise_log(logs: DataFrame) -> DataFrame:
    """Compute counts and date ranges per class and finish date, for validating a load."""
    series_stats = logs.groupBy("class_id", "finished_at", "client_id", "key").agg(
        F.count("*").alias("log_rows"),
        F.count_if(F.col("key") == SCORE).alias("score_rows"),
        F.count_if(F.col("which_day") == BASELINE_DAY).alias("day_zero_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return series_stats.groupBy("class_id", "finished_at").agg(
        *(
            F.sum(name).alias(name)
            for name in ("log_rows", "score_rows", "day_zero_rows")
        ),
        F.count_distinct("client_id").alias("client_count"),
        F.count_distinct("key").alias("key_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
