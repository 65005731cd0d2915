"""Streaming ingestion monitors: documents without matching entries, and hourly entry volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.functions.metrics import source_or_unknown
from courseline.operators import documents
from courseline.operators.documents import DOCUMENT_JOIN_KEY
from courseline.operators.spreading import (
    deduplicate_and_range_partition,
    compute_task_count_for_frames,
)
from courseline.schemas import CLIENT_ENTRIES
from courseline.streaming.keyed_table import KeyedTable
from courseline.streaming.live import (
    LiveTable,
    id_bucket,
    prefilter_by_batch_keys,
    week_index,
)

_DOCUMENTS_PER_PARTITION = 1 << 22

_SOURCE_HOUR_KEY = ["source", "hour_start"]
_VOLUME_COUNTS = ["entry_count", "late_count", "empty_count"]


def live_orphans(
    measurements: DataFrame, entries: DataFrame, location: str
) -> LiveTable:
    """Track the device documents that have no matching entry, and remove them when one arrives.

    A stream-stream outer join would need a watermark that limits how late an entry may be.
    Aggregating the union of both streams needs none, and keeps one small state row per document.
    """
    device_documents = documents.drop_file_uploads(documents.as_documents(measurements))
    device_documents = device_documents.select(*DOCUMENT_JOIN_KEY, "provider")
    entry_keys = documents.filter_linked_entries(entries).select(*DOCUMENT_JOIN_KEY)
    match_status = (
        device_documents.unionByName(entry_keys, allowMissingColumns=True)
        .groupBy(*DOCUMENT_JOIN_KEY)
        .agg(
            F.expr("max(provider) AS provider"),
            F.expr("bool_or(provider IS NULL) AS has_entries"),
        )
        .filter("provider IS NOT NULL")
    )
    keys = ["measurement_id"]
    partition = id_bucket("measurement_id", _DOCUMENTS_PER_PARTITION)
    table = KeyedTable(
        device_documents.sparkSession,
        f"{location}/orphans",
        device_documents.schema,
        keys,
        partition=partition,
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, present=F.expr("NOT has_entries"))

    return LiveTable(match_status, store_batch, table.read, location)


def live_source_volume(entries: DataFrame, location: str) -> LiveTable:
    """Count deduplicated entries per source and hour of arrival.

    A digest of every entry is stored in a table rather than in streaming state, which could never be
    evicted. A duplicate falls in the same hour as its original, so a batch reads only the partitions
    of its own weeks. A single shuffle finds the new entries, which are added to the counts.
    """
    spark = entries.sparkSession
    digests = _extract_monitoring_fields(entries)
    week = week_index("hour_start")
    dedup_keys = [*_SOURCE_HOUR_KEY, "digest"]
    seen_table = KeyedTable(
        spark, f"{location}/seen", digests.schema, dedup_keys, partition=week
    )
    volume_schema = _aggregate_hourly_counts(digests).schema
    volume_table = KeyedTable(
        spark, f"{location}/volume", volume_schema, _SOURCE_HOUR_KEY, partition=week
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = _extract_monitoring_fields(batch)
        stored = seen_table.changes(batch_id, seen_table.partitions_of(incoming))
        stored = prefilter_by_batch_keys(stored, incoming, _SOURCE_HOUR_KEY)
        order_by = ["hour_start", "source", "digest"]
        num_partitions = compute_task_count_for_frames(incoming, stored)
        new_entries = deduplicate_and_range_partition(
            incoming, order_by, num_partitions, without=stored
        )
        changed_partitions = seen_table.upsert(new_entries, batch_id, gathered=True)
        new_counts = _aggregate_hourly_counts(
            seen_table.stored_by(batch_id, changed_partitions)
        ).withColumn("is_new", F.lit(True))
        totals = (
            new_counts.unionByName(
                volume_table.read(batch_id, changed_partitions),
                allowMissingColumns=True,
            )
            .groupBy(*_SOURCE_HOUR_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in _VOLUME_COUNTS),
                F.expr("max(is_new) AS is_new"),
            )
        )
        volume_table.upsert(totals.filter("is_new"), batch_id)

    return LiveTable(entries, store_batch, volume_table.read, location)


def _extract_monitoring_fields(entries: DataFrame) -> DataFrame:
    all_columns_sql = ", ".join(f"string({name})" for name in CLIENT_ENTRIES.names)
    return entries.filter("created_at IS NOT NULL").select(
        source_or_unknown().alias("source"),
        # date_trunc would convert via the session time zone and shift the hour that DST skips.
        F.expr(
            "CAST(date(created_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(created_at))"
        ).alias("hour_start"),
        F.expr(f"unhex(sha2(to_json(array({all_columns_sql})), 256)) AS digest"),
        F.expr("date < date(created_at) AS is_late"),
        F.expr("number_value IS NULL AND string_value IS NULL AS is_empty"),
    )


def _aggregate_hourly_counts(digests: DataFrame) -> DataFrame:
    return digests.groupBy(*_SOURCE_HOUR_KEY).agg(
        F.expr("count(*) AS entry_count"),
        F.expr("count_if(is_late) AS late_count"),
        F.expr("count_if(is_empty) AS empty_count"),
    )
