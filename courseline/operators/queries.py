"""Standalone queries for each step of the class log, over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from courseline.functions.recency import reading_order
from courseline.operators import documents, enrolments, readings
from courseline.sources.tables import scan_source, scan_sources

_CLASS_DOCUMENT_COLUMNS = [
    "class_id",
    "client_id",
    "measurement_id",
    "date",
    "provider",
]


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.as_documents(scan_source(spark, data_dir, "measurements"))


def _load_orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.find_orphan_documents(
        due_enrolments(spark, data_dir),
        _load_documents(spark, data_dir),
        scan_source(spark, data_dir, "client_entries"),
    )


def due_class_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes due on each run date, ranked by id."""
    classes = scan_source(spark, data_dir, "classes")
    return enrolments.rank_due_classes(enrolments.filter_due_classes(classes))


def due_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered clients of each finished class of a logged kind, with class details."""
    return enrolments.due_enrolments(
        *scan_sources(spark, data_dir, "classes", "class_orders")
    )


def leave_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolment's total leave and whole-week extension, including ongoing classes."""
    return enrolments.compute_leave_extensions(
        scan_source(spark, data_dir, "service_leaves")
    )


def enrolment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered client's course period, extended by their whole weeks of leave."""
    tables = scan_sources(spark, data_dir, "classes", "class_orders", "service_leaves")
    return enrolments.build_course_windows(*tables)


def usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that are valid for logging, with their values as strings."""
    return readings.clean_readings(scan_source(spark, data_dir, "client_entries"))


def baseline_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all baseline candidates, to help trace why a reading was selected."""
    cleaned = usable_readings(spark, data_dir)
    candidates = readings.get_baseline_candidates(
        due_enrolments(spark, data_dir), cleaned
    )
    return candidates.select("class_id", "started_at", *cleaned.columns)


def baseline_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolment's baseline per metric: the reading nearest the class start."""
    enrolled = due_enrolments(spark, data_dir)
    cleaned = usable_readings(spark, data_dir)
    return readings.baseline(
        readings.get_baseline_candidates(enrolled, cleaned), reading_order()
    )


def course_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in each leave-extended course, including superseded ones."""
    cleaned = usable_readings(spark, data_dir)
    candidates = readings.get_course_candidates(
        enrolment_windows(spark, data_dir), cleaned
    )
    return candidates.select("class_id", "started_at", *cleaned.columns)


def course_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device documents sent during each client's class, whether synced or not."""
    device_docs = documents.drop_file_uploads(_load_documents(spark, data_dir))
    course_docs = documents.get_course_measurements(
        due_enrolments(spark, data_dir), device_docs
    )
    return course_docs.select(*_CLASS_DOCUMENT_COLUMNS)


def orphan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device documents from a client's class that are missing from the entries table."""
    return _load_orphan_documents(spark, data_dir).select(*_CLASS_DOCUMENT_COLUMNS)


def measurement_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill requests that can be fulfilled, each with its document and class."""
    tables = scan_sources(
        spark, data_dir, "backfill_requests", "classes", "class_orders"
    )
    requested_docs = documents.measurement_context(
        *tables, _load_documents(spark, data_dir)
    )
    return requested_docs.select(
        *_CLASS_DOCUMENT_COLUMNS, *enrolments.CLASS_DETAIL_COLUMNS
    )


def measurement_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each device document into one row per field, with its provider's source code."""
    fields = documents.explode_measurement(_load_documents(spark, data_dir))
    return fields.select(*documents.DOCUMENT_JOIN_KEY, "source", "key", "value")


def orphan_backfill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build class timeline rows for the readings that exist only in device documents."""
    return documents.build_backfill_rows(_load_orphan_documents(spark, data_dir))
