"""Build and export the eight-week sheet that dietitians hand out: one row per client and metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.functions.dates import (
    BASELINE_DAY,
    COURSE_DAYS,
    COURSE_WEEKS,
    course_week,
)
from courseline.operators.series import SERIES_KEY

VALUE_COLUMNS = ("baseline", *(f"week_{week}" for week in range(1, COURSE_WEEKS + 1)))

# RFC 4180, without trimming values. Empty strings are written as "" and nulls as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_sheet_rows(logs: DataFrame) -> DataFrame:
    """Pivot each series into string columns for its baseline and latest value per course week."""
    record_expr = "struct(date, which_day, by_measurements, source, value)"
    weekly_aggs = (
        F.expr(
            f"(max({record_expr}) FILTER (WHERE course_week = {week})).value AS {name}"
        )
        for week, name in enumerate(VALUE_COLUMNS)
    )
    return (
        logs.filter(F.col("which_day").between(BASELINE_DAY, COURSE_DAYS))
        .withColumn("course_week", course_week(F.col("which_day")))
        .groupBy(*SERIES_KEY)
        .agg(F.max("program_id").alias("program_id"), *weekly_aggs)
    )


def export_sheets(sheet_df: DataFrame, export_dir: str) -> None:
    """Write the sheet rows as CSV to a new directory, partitioned by program.

    Range partitioning spreads classes across files, so a large program is written by many tasks.
    """
    sort_columns = ["program_id", *SERIES_KEY]
    sorted_df = sheet_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.write.partitionBy("program_id").options(**CSV_OPTIONS).csv(export_dir)
