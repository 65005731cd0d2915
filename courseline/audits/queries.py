"""Named audit queries that run over the full tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from courseline.audits import devices, documents, enrolments, entries, stored_log
from courseline.audits.integrity import build_integrity_report
from courseline.operators.documents import as_documents
from courseline.operators.queries import enrolment_windows
from courseline.sources.tables import TableSource, scan_source, scan_sources


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_source(spark, data_dir, "client_entries")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_documents(scan_source(spark, data_dir, "measurements"))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows that reference a missing class, order or document."""
    return build_integrity_report(TableSource(spark, data_dir))


def entry_fate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw entries by log eligibility status or exclusion reason."""
    return entries.count_entries_by_eligibility(
        enrolment_windows(spark, data_dir), _read_entries(spark, data_dir)
    )


def entry_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize entry arrival lag per source and month to help schedule reruns."""
    return entries.compute_arrival_lag_percentiles(_read_entries(spark, data_dir))


def rerun_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List classes whose daily job must be rerun because of late-arriving readings."""
    return entries.missed_readings(
        enrolment_windows(spark, data_dir), _read_entries(spark, data_dir)
    )


def merged_leave_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping leaves and report the days double-counted in the course extension."""
    return enrolments.merge_leave_intervals(
        scan_source(spark, data_dir, "service_leaves")
    )


def overlapping_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients in two overlapping courses, whose readings are logged under both."""
    windows = enrolment_windows(spark, data_dir)
    return enrolments.count_overlap_entries(windows, _read_entries(spark, data_dir))


def provider_sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsynced and unparseable documents per provider and day to detect outages."""
    return documents.summarize_sync_health(
        _read_documents(spark, data_dir), _read_entries(spark, data_dir)
    )


def provider_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each provider's fields and JSON types with their first and last seen dates."""
    return documents.build_field_catalog(_read_documents(spark, data_dir))


def document_entry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with missing or mismatched entries in documents the backfill treats as synced."""
    return documents.find_entry_mismatches(
        _read_documents(spark, data_dir), _read_entries(spark, data_dir)
    )


def resent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents resent under a new id, which the backfill would treat as new readings."""
    return documents.find_duplicate_documents(
        _read_documents(spark, data_dir), _read_entries(spark, data_dir)
    )


def device_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize differences between pairs of sources for the same client, metric and day."""
    return devices.compute_source_differences(_read_entries(spark, data_dir))


def weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weights far from the client's rolling median (typos, device errors, wrong person)."""
    return devices.find_weight_outliers(_read_entries(spark, data_dir))


def log_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where reruns or backfills left conflicting values for a client and metric."""
    return stored_log.find_value_conflicts(scan_source(spark, data_dir, "class_logs"))


def score_limb_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count muscle scores with missing or duplicate limb readings and show the effect on scores."""
    return stored_log.summarize_limb_coverage(
        scan_source(spark, data_dir, "class_logs")
    )


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many measured series have the baseline required by outcome reports."""
    return stored_log.summarize_baseline_coverage(
        scan_source(spark, data_dir, "class_logs")
    )


def log_stray_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log rows with an out-of-range date, an incorrect day or week, or a range-bound key."""
    return stored_log.count_invalid_log_rows(
        *scan_sources(spark, data_dir, "class_logs", "service_leaves")
    )
