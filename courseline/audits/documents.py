"""Profile provider documents and check that they sync to entries without loss or duplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.values import numeric_value
from courseline.operators import documents as operators
from courseline.operators.documents import DOCUMENT_JOIN_KEY
from courseline.schemas import LOG_NUMBER
from courseline.sources.scratch import stage

# Salt each duplicate group to avoid skew when a device keeps resending the same document.
_DUPLICATE_SALT_BUCKETS = 1_024


def summarize_sync_health(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Count unsynced and unparseable documents per provider and day."""
    parse_status = operators.with_parsed_fields(
        documents.filter("date IS NOT NULL")
    ).selectExpr(*DOCUMENT_JOIN_KEY, "provider", "fields IS NULL AS unreadable")
    return (
        operators.with_entry_flag(parse_status, entries)
        .groupBy("provider", "date")
        .agg(
            F.expr("count(*) AS document_count"),
            F.expr("count_if(NOT has_entries) AS unsynced_count"),
            F.expr("count_if(unreadable) AS unreadable_count"),
        )
        .withColumn("unsynced_share", F.expr("unsynced_count / document_count"))
    )


def build_field_catalog(documents: DataFrame) -> DataFrame:
    """List each provider's fields and JSON types with their frequency and first and last dates.

    Document totals are derived by counting first fields, which avoids a second pass over the JSON.
    """
    field_stats = stage(
        operators.explode_fields(documents.select("provider", "date", "data"))
        .groupBy("provider", "key", "json_type")
        .agg(
            F.expr("count(*) AS document_count"),
            F.expr(
                "count_if(is_object AND coalesce(position, 0) = 0) AS documents_opened"
            ),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )
    )
    provider_totals = field_stats.groupBy(F.expr("provider AS sender")).agg(
        F.expr("sum(documents_opened) AS objects")
    )
    return (
        field_stats.filter("key IS NOT NULL")
        .join(provider_totals, F.expr("provider <=> sender"))
        .selectExpr(
            "provider",
            "key",
            "json_type",
            "document_count",
            "document_count / objects AS document_share",
            "first_date",
            "last_date",
        )
    )


def find_entry_mismatches(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Find numeric fields of linked documents that are missing or different in their entries.

    Fields and entries are unioned and aggregated instead of joined, so a document with a very
    large number of entries is reduced by map-side aggregation.
    """
    fields = operators.explode_fields(documents.select(*DOCUMENT_JOIN_KEY, "data"))
    document_values = fields.filter("json_type = 'number'").select(
        *DOCUMENT_JOIN_KEY,
        "key",
        numeric_value(F.col("value")).alias("number"),
        F.expr("true AS in_document"),
    )
    entry_values = operators.filter_linked_entries(entries).select(
        *DOCUMENT_JOIN_KEY,
        "key",
        F.col("number_value").try_cast(LOG_NUMBER).alias("number"),
        F.expr("false AS in_document"),
    )
    return (
        document_values.unionByName(entry_values)
        .groupBy(*DOCUMENT_JOIN_KEY, "key", "number")
        .agg(
            F.expr("bool_or(in_document) AS in_document"),
            F.expr("count_if(NOT in_document) AS entries"),
        )
        .filter("NOT (in_document AND entries > 0)")
        .groupBy(*DOCUMENT_JOIN_KEY, "key")
        .agg(
            F.expr("max(number) FILTER (WHERE in_document) AS document_value"),
            F.expr("sum(entries) AS entry_count"),
        )
        .filter("document_value IS NOT NULL")
        .join(operators.get_linked_document_keys(entries), DOCUMENT_JOIN_KEY)
        .selectExpr(
            "measurement_id",
            "key",
            "document_value",
            "entry_count",
            "if(entry_count = 0, 'missing', 'different') AS status",
        )
    )


def find_duplicate_documents(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Find exact duplicates of an earlier document with the same client, date and provider.

    Only a SHA-256 digest of the payload is shuffled. Each duplicate is paired only with the
    original, so the output grows linearly with the input.
    """
    dedup_keys = ["client_id", "date", "provider", "digest"]
    digests = documents.dropna().selectExpr(
        *DOCUMENT_JOIN_KEY,
        "provider",
        "unhex(sha2(data, 256)) AS digest",
        f"pmod(xxhash64(measurement_id), {_DUPLICATE_SALT_BUCKETS}) AS salt",
    )
    dedup_window = Window.partitionBy(*dedup_keys)
    duplicate_groups = (
        digests.groupBy(*dedup_keys, "salt")
        .agg(
            F.expr("min(measurement_id) AS original_id"),
            F.expr("count(*) AS copy_count"),
        )
        .withColumn("original_id", F.min("original_id").over(dedup_window))
        .withColumn("copy_count", F.sum("copy_count").over(dedup_window))
        .filter("copy_count > 1")
    )
    duplicates = digests.join(duplicate_groups, [*dedup_keys, "salt"]).filter(
        "measurement_id != original_id"
    )
    return operators.with_entry_flag(duplicates, entries).select(
        "measurement_id",
        "original_id",
        "client_id",
        "date",
        "provider",
        "copy_count",
        "has_entries",
    )
