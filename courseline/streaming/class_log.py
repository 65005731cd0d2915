"""Streaming jobs for the class log: baseline and daily rows, document backfill, and scores."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.functions.recency import reading_order
from courseline.operators import documents, readings, scores
from courseline.operators.enrolments import ENROLMENT_KEY
from courseline.operators.log_rows import is_storable, timeline_position
from courseline.operators.spreading import compute_task_count_for_frames
from courseline.operators.winners import get_max_row_per_group
from courseline.plans.class_log import append_logs
from courseline.schemas import CLASS_LOGS, LOG_COLUMNS
from courseline.sources.scratch import Scratch
from courseline.sources.warehouse import Warehouse
from courseline.streaming.keyed_table import KeyedTable
from courseline.streaming.live import (
    LiveTable,
    PeriodLookup,
    contains_any_date,
    id_bucket,
    prefilter_by_batch_keys,
)

# Readings are deduplicated to one row per enrolment, metric and day, where day 0 is the baseline.
_SERIES_KEY = [*ENROLMENT_KEY, "key"]
_SERIES_DAY_KEY = [*_SERIES_KEY, "which_day"]

CLASSES_PER_PARTITION = 256


def _build_candidate_rows(timeline: DataFrame) -> DataFrame:
    """Convert timeline readings to candidate baseline and daily log rows, keeping timestamps."""
    near_start, in_course = readings.split_timeline(timeline)
    return (
        near_start.withColumns(readings.baseline_position())
        .unionByName(in_course.withColumns(timeline_position()))
        .select(*LOG_COLUMNS, "created_at", "updated_at")
    )


def live_class_log(
    entries: DataFrame,
    windows: DataFrame,
    location: str,
    classes_per_partition: int = CLASSES_PER_PARTITION,
) -> LiveTable:
    """Upsert the baseline and daily rows of the enrolments in `windows` as entries arrive.

    A reading that ranks above the stored one replaces it. The top-ranked reading per key is kept in
    a separate table, because one that fails log validation must still suppress lower-ranked
    readings. Both tables are partitioned by class id range, and a batch reads only the partitions
    of its own classes.
    """
    spark = entries.sparkSession
    window_lookup = PeriodLookup(windows, *readings.timeline_period())

    def build_timeline(df: DataFrame, dates: list[datetime.date]) -> DataFrame:
        return readings.get_latest_timeline_readings(
            window_lookup.holding(dates), readings.clean_readings(df)
        )

    candidate_schema = _build_candidate_rows(build_timeline(entries, [])).schema
    partition = id_bucket("class_id", classes_per_partition)
    best_readings = KeyedTable(
        spark,
        f"{location}/winners",
        candidate_schema,
        _SERIES_DAY_KEY,
        partition=partition,
    )
    log = KeyedTable(
        spark,
        f"{location}/log",
        CLASS_LOGS,
        _SERIES_DAY_KEY,
        partition=partition,
        cluster_by=_SERIES_KEY,
    )
    order_by = [readings.nearness(), *reading_order(), "is_stored"]
    storable = is_storable()

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        (dates,) = batch.selectExpr("collect_set(date)").first()
        with Scratch(spark) as scratch:
            timeline = scratch.stage(build_timeline(batch, dates))
            incoming = _build_candidate_rows(timeline).withColumn(
                "is_stored", F.lit(False)
            )
            # Each stored version outranks the earlier ones, so stale versions are never selected.
            stored = best_readings.changes(
                batch_id, best_readings.partitions_of(timeline)
            )
            existing = prefilter_by_batch_keys(
                stored, timeline, _SERIES_KEY
            ).withColumn("is_stored", F.lit(True))
            candidates = incoming.unionByName(existing.select(*incoming.columns))
            candidates = candidates.repartitionByRange(
                compute_task_count_for_frames(candidates), *_SERIES_KEY
            )
            updates = get_max_row_per_group(
                candidates, _SERIES_DAY_KEY, order_by
            ).filter("NOT is_stored")
            changed_partitions = best_readings.upsert(updates, batch_id, gathered=True)
            log.upsert(
                best_readings.stored_by(batch_id, changed_partitions),
                batch_id,
                storable,
                gathered=True,
            )

    return LiveTable(entries, store_batch, log.read, location)


def live_backfill(
    measurements: DataFrame, enrolments: DataFrame, entries: DataFrame, location: str
) -> LiveTable:
    """Append the fields of incoming documents that have no entries to the warehouse at `location`.

    Fields that fail log validation and documents that cannot be parsed go to its reject table.
    """
    spark = measurements.sparkSession
    enrolment_lookup = PeriodLookup(enrolments, *documents.class_period())
    warehouse = Warehouse(spark, location)
    log, rejects = warehouse.log, warehouse.rejects

    def store_batch(batch: DataFrame, _: int) -> None:
        dates, *id_bounds = batch.selectExpr(
            "collect_set(date)", "min(measurement_id)", "max(measurement_id)"
        ).first()
        entry_filter = contains_any_date("date", "date", dates) & F.col(
            "measurement_id"
        ).between(*id_bounds)
        orphans = documents.find_orphan_documents(
            enrolment_lookup.holding(dates), batch, entries.filter(entry_filter)
        )
        with Scratch(spark) as scratch:
            append_logs(
                scratch.stage(documents.build_backfill_rows(orphans)), log, rejects
            )

    return LiveTable(
        documents.as_documents(measurements), store_batch, log.read, location
    )


def live_scores(logs: DataFrame, location: str) -> LiveTable:
    """Upsert one score per scoring group as its limb muscle and weight readings arrive.

    Each batch's partial sums are stored in a table rather than in streaming state, which could never
    be evicted and is held on the heap by default. A batch aggregates the partial sums of its own
    groups, reading only their partitions.
    """
    spark = logs.sparkSession
    partition = id_bucket("class_id", CLASSES_PER_PARTITION)
    group_keys = scores.SCORE_GROUP
    schema = _compute_batch_sums(logs, 0).schema
    sums_table = KeyedTable(
        spark, f"{location}/sums", schema, [*group_keys, "batch"], partition=partition
    )
    scores_table = KeyedTable(
        spark, f"{location}/scores", CLASS_LOGS, group_keys, partition=partition
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        changed_partitions = sums_table.upsert(
            _compute_batch_sums(batch, batch_id), batch_id
        )
        incoming = sums_table.stored_by(batch_id, changed_partitions)
        partial_sums = prefilter_by_batch_keys(
            sums_table.changes(batch_id + 1, changed_partitions),
            incoming,
            ENROLMENT_KEY,
        )
        updated_totals = (
            partial_sums.repartition(
                compute_task_count_for_frames(partial_sums), *group_keys
            )
            .groupBy(*group_keys)
            .agg(
                F.sum("muscle").cast(schema["muscle"].dataType).alias("muscle"),
                F.max("weight").alias("weight"),
                F.max("batch").alias("batch"),
            )
            .filter(f"batch = {batch_id} AND muscle IS NOT NULL AND weight IS NOT NULL")
        )
        scores_table.upsert(
            scores.to_score_rows(updated_totals),
            batch_id,
            present=F.expr("value IS NOT NULL"),
        )

    return LiveTable(logs, store_batch, scores_table.read, location)


def _compute_batch_sums(logs: DataFrame, batch_id: int) -> DataFrame:
    return scores.muscle_and_weight(logs).withColumn(
        "batch", F.lit(batch_id).cast("long")
    )
