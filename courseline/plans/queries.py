"""Run each batch job from a data directory into a new warehouse and return its stored output.

These are trial runs: jobs that claim to be idempotent or restartable are rerun or restarted here.
In production, call the jobs directly or use the CLI.
"""

import datetime
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courseline.functions.dates import BASELINE_DAY, RunDate, parse_run_date
from courseline.functions.metrics import HAND_TYPED_SOURCES
from courseline.operators.weekly import WEEKLY_KEY, cast_to_strings
from courseline.plans import export, log_upkeep, reading_archive, restatement, snapshot
from courseline.plans.weekly_results import (
    merge_late_rows,
    rebuild_results,
    run_nightly,
)
from courseline.schemas import LOG_COLUMNS
from courseline.sources.scratch import Scratch, new_scratch_path, stage
from courseline.sources.tables import Source, TableSource
from courseline.sources.warehouse import Warehouse

# A run date on which eight-week classes that span a year boundary end.
DEFAULT_RUN_DATE = "20250113"
# The start of the retention period for raw readings, and the exclusive cutoff for archiving them.
RETENTION_START_DATE = "20240701"
ARCHIVE_CUTOFF = "20250101"


def _open_source_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Source, Warehouse]:
    return TableSource(spark, data_dir), Warehouse(
        spark, new_scratch_path(spark, "warehouse")
    )


def _open_with_log(spark: SparkSession, data_dir: str) -> tuple[Source, Warehouse]:
    source, warehouse = _open_source_and_warehouse(spark, data_dir)
    warehouse.log.append_new(source.table("class_logs"))
    return source, warehouse


def stored_log_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append muscle scores to a copy of the stored log and return the scores."""
    source, warehouse = _open_source_and_warehouse(spark, data_dir)
    warehouse.log.append(source.table("class_logs"))
    log_upkeep.score_stored_log(warehouse.log)
    return log_upkeep.score_stored_log(warehouse.log)


def log_class_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with programs and dietitians refreshed and withdrawn clients removed."""
    source, warehouse = _open_with_log(spark, data_dir)
    for _ in range(2):
        log_upkeep.refresh_log(warehouse.log, *source.tables("classes", "class_orders"))
    return warehouse.log.read()


def source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the sources and return row, null, distinct and duplicate counts per column."""
    staging_dir = new_scratch_path(spark, "snapshot")
    snapshot.take_snapshot(TableSource(spark, data_dir), staging_dir)
    return snapshot.profile_sources(TableSource(spark, staging_dir))


def weekly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per client, class, metric and week, with all columns as strings."""
    source, warehouse = _open_source_and_warehouse(spark, data_dir)
    for _ in range(2):
        rebuild_results(source.table("class_logs"), warehouse.results)
    return warehouse.results.read()


def weekly_results_nightly(
    spark: SparkSession, data_dir: str, run_date: RunDate = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the nightly pipeline for one date on an existing log and return the weekly results."""
    source, warehouse = _open_with_log(spark, data_dir)
    rebuild_results(warehouse.log.read(), warehouse.results)
    for _ in range(2):
        run_nightly(source, warehouse, run_date)
    return warehouse.results.read()


def weekly_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late device rows into manual-entry results and return each record with its outcome."""
    source, warehouse = _open_source_and_warehouse(spark, data_dir)
    logs = source.table("class_logs")
    is_manual_entry = F.col("source").isin(*HAND_TYPED_SOURCES)
    rebuild_results(logs.filter(is_manual_entry), warehouse.results)
    changes = merge_late_rows(warehouse.results, logs.filter(~is_manual_entry))
    merge_late_rows(warehouse.results, logs.filter(~is_manual_entry))
    return (
        warehouse.results.read()
        .join(cast_to_strings(changes), WEEKLY_KEY, "left")
        .select(*LOG_COLUMNS, F.coalesce("outcome", F.lit("kept")).alias("outcome"))
    )


def class_log_restatement(
    spark: SparkSession, data_dir: str, retention_start: RunDate = RETENTION_START_DATE
) -> DataFrame:
    """Restate an unreliably loaded log from its sources and return the changed weekly results."""
    source, warehouse = _open_source_and_warehouse(spark, data_dir)
    warehouse.log.append_new(
        source.table("class_logs").unionByName(source.table("recent_logs"))
    )
    rebuild_results(warehouse.log.read(), warehouse.results)
    changes = restatement.restate_log(source, warehouse, retention_start)
    return changes.unionByName(
        restatement.restate_log(source, warehouse, retention_start)
    )


def pseudonymous_log_export(
    spark: SparkSession, data_dir: str, secret: bytes | None = None
) -> DataFrame:
    """Return the analyst export: pseudonymised numeric log values with small cohorts suppressed."""
    export_path = new_scratch_path(spark, "export")
    logs = TableSource(spark, data_dir).table("class_logs")
    export.export_log(logs, export_path, secret or secrets.token_bytes())
    return spark.read.parquet(export_path)


def raw_reading_archive(
    spark: SparkSession, data_dir: str, cutoff: RunDate = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old readings that no class needs and return live and archived counts per month."""
    source, warehouse = _open_source_and_warehouse(spark, data_dir)
    store = reading_archive.ReadingStore(warehouse)
    store.load(source)
    for _ in range(2):
        store.archive(*source.tables("classes", "class_orders"), cutoff)
    return store.summary()
