"""Replay the tables of a data folder through each streaming job, and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courseline.operators.enrolments import due_enrolments
from courseline.operators.queries import enrolment_windows
from courseline.sources.tables import scan_source, scan_sources
from courseline.streaming import class_log, clients, monitors
from courseline.streaming.live import replay


def stream_class_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid baseline and daily log rows, upserted as entries stream in."""
    job = partial(class_log.live_class_log, windows=enrolment_windows(spark, data_dir))
    return replay(spark, data_dir, ["client_entries"], job)


def stream_document_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid log rows backfilled from the stream of device documents."""
    job = partial(
        class_log.live_backfill,
        enrolments=due_enrolments(
            *scan_sources(spark, data_dir, "classes", "class_orders")
        ),
        entries=scan_source(spark, data_dir, "client_entries"),
    )
    return replay(spark, data_dir, ["measurements"], job)


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the muscle scores, updated as the log rows of each body scan arrive."""
    return replay(spark, data_dir, ["class_logs"], class_log.live_scores)


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per client and metric, for the dietitian's live view."""
    return replay(spark, data_dir, ["client_entries"], clients.live_latest_readings)


def stream_weight_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts on sudden weight changes that remain active after all readings arrive."""
    return replay(spark, data_dir, ["client_entries"], clients.live_weight_jumps)


def stream_measuring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's measuring sessions, including entries not linked to a document."""
    return replay(spark, data_dir, ["client_entries"], clients.live_sessions)


def stream_orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device documents that have no matching entries yet."""
    return replay(
        spark, data_dir, ["measurements", "client_entries"], monitors.live_orphans
    )


def stream_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of distinct, late and empty entries per source and hour of arrival."""
    return replay(spark, data_dir, ["client_entries"], monitors.live_source_volume)
