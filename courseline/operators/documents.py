"""Find device documents with no matching entries and explode their fields into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.functions import json_fields
from courseline.functions.metrics import FILE_UPLOAD, provider_code
from courseline.operators.enrolments import (
    ENROLMENT_KEY,
    key_by_enrolment,
    select_class_details,
)
from courseline.operators.log_rows import to_log_rows
from courseline.operators.readings import (
    join_readings_to_enrolments,
    has_client_and_date,
)

# An entry belongs to a document only if all three columns match.
DOCUMENT_JOIN_KEY = ["measurement_id", "client_id", "date"]

# A fixed number of hash buckets bounds the broadcast size, however many documents are requested.
_REQUEST_SLOTS = 1 << 21


def as_documents(measurements: DataFrame) -> DataFrame:
    """Rename the id and client columns to match entries, as the other operators here expect."""
    return measurements.withColumnsRenamed(
        {"id": "measurement_id", "member_id": "client_id"}
    )


def drop_file_uploads(documents: DataFrame) -> DataFrame:
    """Keep only device documents, dropping file uploads and documents with a null provider."""
    return documents.filter(F.col("provider") != FILE_UPLOAD)


def filter_linked_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that have a measurement id, client and date, regardless of key or value."""
    return entries.filter(F.col("measurement_id").isNotNull() & has_client_and_date())


def get_linked_document_keys(entries: DataFrame) -> DataFrame:
    """Return the distinct document keys referenced by entries."""
    return filter_linked_entries(entries).select(*DOCUMENT_JOIN_KEY).distinct()


def with_entry_flag(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `has_entries`: whether any entry matches the document's id, client and date."""
    linked_keys = get_linked_document_keys(entries).withColumn(
        "has_entries", F.lit(True)
    )
    return documents.join(linked_keys, DOCUMENT_JOIN_KEY, "left").fillna(
        False, ["has_entries"]
    )


def without_entries(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Return documents with no matching entry. A single match excludes the whole document."""
    return documents.join(
        get_linked_document_keys(entries), DOCUMENT_JOIN_KEY, "left_anti"
    )


def class_period() -> tuple[Column, Column]:
    """Return the inclusive start and exclusive end of an enrolment's class, ignoring leave."""
    return F.col("started_at"), F.col("finished_at")


def get_course_measurements(enrolments: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each enrolment's documents within its class period, which leave does not extend."""
    return join_readings_to_enrolments(
        enrolments, documents, *class_period(), salt_like=documents
    )


def find_orphan_documents(
    enrolments: DataFrame, documents: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return device documents in each enrolment's class period that have no matching entries."""
    orphans = without_entries(drop_file_uploads(documents), entries)
    return join_readings_to_enrolments(
        enrolments, orphans, *class_period(), salt_like=documents
    )


def measurement_context(
    requests: DataFrame, classes: DataFrame, orders: DataFrame, documents: DataFrame
) -> DataFrame:
    """Resolve (class_id, measurement_id) requests to their documents and class details.

    The document's client must have an order for the class, in any state. No other checks apply,
    because staff specifically request documents that the daily job skips.
    """
    enrolment_keys = key_by_enrolment(orders).select(*ENROLMENT_KEY).distinct()
    bucket = F.pmod(F.xxhash64("measurement_id"), _REQUEST_SLOTS)
    requested_buckets = F.broadcast(requests.select(bucket.alias("slot")).distinct())
    candidate_documents = documents.join(
        requested_buckets, bucket == F.col("slot"), "left_semi"
    )
    return (
        requests.select("class_id", "measurement_id")
        .distinct()
        .join(candidate_documents, "measurement_id")
        .join(enrolment_keys, ENROLMENT_KEY, "left_semi")
        .join(select_class_details(classes), "class_id")
    )


def with_parsed_fields(documents: DataFrame) -> DataFrame:
    """Replace `data` with its tagged top-level `fields`, or null if it is not a JSON object.

    Fields are deduplicated by name, keeping the last. Duplicates are rare, so the sort runs only
    for documents that contain them.
    """
    sorted_fields = """if(size(array_distinct(fields.key)) < size(fields),
        sort_array(transform(fields, (field, at) -> struct(field.key, at, field))), NULL)"""
    deduplicated = (
        "filter(_by_name, (item, at) -> NOT item.key <=> get(_by_name, at + 1).key)"
    )
    return (
        documents.withColumn("_parsed", json_fields.parse_tagged(F.col("data")))
        .withColumn("fields", json_fields.object_fields(F.col("_parsed")))
        .withColumn("_by_name", F.expr(sorted_fields))
        .withColumn("fields", F.expr(f"coalesce({deduplicated}.field, fields)"))
        .drop("data", "_parsed", "_by_name")
    )


def explode_fields(documents: DataFrame) -> DataFrame:
    """Explode top-level fields into rows with `key`, `value`, `json_type` and 0-based `position`.

    A document without fields yields one row with these columns null. `is_object` distinguishes an
    empty object from non-object data.
    """
    metadata_cols = [name for name in documents.columns if name != "data"]
    is_field = F.expr("position IS NOT NULL")
    tagged_value = F.col("field.value")
    return (
        with_parsed_fields(documents)
        .selectExpr("*", "fields IS NOT NULL AS is_object")
        .selectExpr(
            *metadata_cols, "is_object", "posexplode_outer(fields) AS (position, field)"
        )
        .withColumns(
            {
                "key": json_fields.field_name(F.col("field.key")),
                "value": F.when(is_field, json_fields.field_text(tagged_value)),
                "json_type": F.when(is_field, json_fields.field_type(tagged_value)),
            }
        )
        .drop("field")
    )


def explode_measurement(documents: DataFrame) -> DataFrame:
    """Unpivot documents into readings: `key`, `value` and the provider's `source` code.

    An empty object yields no rows. Data that is not a JSON object yields one row with a null key
    and value, so it is reported as a reject rather than silently dropped.
    """
    return (
        explode_fields(documents.withColumn("source", provider_code(F.col("provider"))))
        .filter("position IS NOT NULL OR NOT is_object")
        .drop("is_object", "position", "json_type")
    )


def build_backfill_rows(class_documents: DataFrame) -> DataFrame:
    """Build log rows for every field of documents already joined to their class details.

    Unlike entries, fields retain range bounds and are not deduplicated per day. Upstream joins
    partition documents by client or class, so they are repartitioned before the expensive parsing.
    """
    readings = explode_measurement(
        class_documents.repartition("class_id", "measurement_id")
    )
    return to_log_rows(readings.withColumnRenamed("measurement_id", "by_measurements"))
