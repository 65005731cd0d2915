"""Per-client streaming views: latest readings, sudden weight changes and measuring sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.functions.metrics import WEIGHT
from courseline.functions.recency import reading_order, write_order
from courseline.functions.values import exceeds_midpoint_distance
from courseline.operators.periods import with_span_id
from courseline.operators.readings import clean_readings, has_client_and_date
from courseline.operators.series import filter_positive_entries
from courseline.operators.spreading import compute_task_count_for_frames
from courseline.operators.winners import get_max_row_per_group
from courseline.streaming.keyed_table import KeyedTable
from courseline.streaming.live import (
    LiveTable,
    id_bucket,
    prefilter_by_batch_keys,
    week_index,
)

_CLIENTS_PER_PARTITION = 1 << 16
_BLOCKS_PER_PARTITION = 4

_SESSION_KEY = ["client_id", "session_start", "session_end"]
_SESSION_COUNTS = ["entry_count", "weight_count", "linked_count"]


def live_latest_readings(entries: DataFrame, location: str) -> LiveTable:
    """Maintain the latest reading per client and metric: the last one on the most recent date."""
    keys = ["client_id", "key"]
    latest = (
        clean_readings(entries)
        .filter(has_client_and_date())
        .groupBy(*keys)
        .agg(
            F.max(F.struct("date", *reading_order())).alias("last"),
            F.count("*").alias("reading_count"),
            F.min("date").alias("first_date"),
        )
        .select(
            *keys,
            "last.date",
            "last.value",
            "last.source",
            "reading_count",
            "first_date",
        )
    )
    spark = entries.sparkSession
    partition = id_bucket("client_id", _CLIENTS_PER_PARTITION)
    table = KeyedTable(
        spark, f"{location}/latest", latest.schema, keys, partition=partition
    )
    return LiveTable(latest, table.upsert, table.read, location)


def live_weight_jumps(
    entries: DataFrame, location: str, threshold_kg: int = 3, max_gap_days: int = 7
) -> LiveTable:
    """Alert when a client's daily weight differs from the previous one by more than `threshold_kg`.

    Dates are bucketed into blocks of `max_gap_days`. The state for each client and block holds the
    daily weights of that block and the previous one, which is all that its alerts depend on. When a
    reading changes the state, all of the block's alerts are overwritten, which removes stale ones.
    """
    keys = ["client_id", "block"]
    daily_reading_exprs = (
        f"max(reading) FILTER (WHERE slot = {slot})"
        for slot in range(-max_gap_days, max_gap_days)
    )
    consecutive_pairs_sql = f"""filter(
        transform(slice(days, 2, size(days)), (day, at) -> struct(day, days[at] AS previous)),
        step -> unix_date(step.day.date) >= block * {max_gap_days}
            AND datediff(step.day.date, step.previous.date) <= {max_gap_days})"""

    def is_jump(pair: Column) -> Column:
        previous_weight = pair["previous"]["number_value"]
        return exceeds_midpoint_distance(
            pair["day"]["number_value"], previous_weight, previous_weight, threshold_kg
        )

    block_alerts = (
        filter_positive_entries(entries)
        .filter(F.col("key") == WEIGHT)
        .withColumn("reading", F.struct(*write_order(), "number_value", "date"))
        .withColumn("own_block", F.expr(f"floor(unix_date(date) / {max_gap_days})"))
        .withColumn("block", F.expr("explode(array(own_block, own_block + 1))"))
        .withColumn("slot", F.expr(f"unix_date(date) - block * {max_gap_days}"))
        .groupBy(*keys)
        .agg(F.expr(f"array_compact(array({', '.join(daily_reading_exprs)})) AS days"))
        .select(*keys, F.filter(F.expr(consecutive_pairs_sql), is_jump).alias("alerts"))
    )
    spark = entries.sparkSession
    partition = id_bucket("block", _BLOCKS_PER_PARTITION)
    table = KeyedTable(
        spark, f"{location}/alerts", block_alerts.schema, keys, partition=partition
    )

    def read_alerts() -> DataFrame:
        alerts = table.read().select("client_id", F.inline("alerts"))
        return alerts.selectExpr(
            "client_id",
            "day.date",
            "double(day.number_value) AS weight",
            "previous.date AS previous_date",
            "double(previous.number_value) AS previous_weight",
            "double(day.number_value - previous.number_value) AS jump",
        )

    return LiveTable(block_alerts, table.upsert, read_alerts, location)


def live_sessions(
    entries: DataFrame, location: str, gap_minutes: int = 10
) -> LiveTable:
    """Sessionize each client's entries, ending a session at a gap of more than `gap_minutes`.

    Spark's session windows need a watermark and would drop late rows. Each batch is merged with the
    adjacent stored sessions instead, so a late row can extend a session or merge two. Sessions are
    partitioned by start and end week, and a batch reads only the partitions that it can affect.
    """
    spark = entries.sparkSession
    gap = f"INTERVAL {gap_minutes} MINUTES"
    schema = _build_partial_sessions(entries, gap_minutes).schema
    partition = F.concat_ws("_", week_index("session_start"), week_index("session_end"))
    path = f"{location}/sessions"
    client_key = ["client_id"]
    table = KeyedTable(
        spark, path, schema, _SESSION_KEY, partition=partition, cluster_by=client_key
    )
    weeks_within_gap = F.sequence(
        week_index(f"created_at - {gap}"), week_index(f"created_at + {gap}")
    )

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        weeks = {
            week
            for (week,) in batch.select(F.explode(weeks_within_gap))
            .distinct()
            .collect()
        }
        overlapping_partitions = [
            name for name in table.partitions() if _overlaps_any_week(name, weeks)
        ]
        stored = prefilter_by_batch_keys(
            table.changes(batch_id, overlapping_partitions), batch, client_key
        )
        sessions = _union_sessions_by_client(
            stored,
            _build_partial_sessions(batch, gap_minutes),
            compute_task_count_for_frames(stored, batch),
        )
        table.upsert(
            _merge_sessions(sessions, gap), batch_id, present=F.col("is_merged")
        )

    return LiveTable(entries, store_batch, table.read, location)


def _overlaps_any_week(partition: str, weeks: set[int]) -> bool:
    start_week, end_week = map(int, partition.split("_"))
    return not weeks.isdisjoint(range(start_week, end_week + 1))


def _build_partial_sessions(entries: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each client's entries into time buckets too short to contain a session gap."""
    time_bucket = F.expr(
        f"(60 * hour(created_at) + minute(created_at)) DIV {gap_minutes}"
    )
    return (
        entries.filter("client_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("client_id", F.expr("date(created_at)"), time_bucket)
        .agg(
            F.expr("min(created_at) AS session_start"),
            F.expr("max(created_at) AS session_end"),
            F.expr("count(*) AS entry_count"),
            F.expr(f"count_if(key = '{WEIGHT}') AS weight_count"),
            F.expr("count(measurement_id) AS linked_count"),
        )
        .select(*_SESSION_KEY, *_SESSION_COUNTS)
    )


def _union_sessions_by_client(
    changes: DataFrame, partial_sessions: DataFrame, num_partitions: int
) -> DataFrame:
    """Union new partial sessions with the current sessions in `changes`, using a single shuffle."""
    combined = partial_sessions.selectExpr(
        "*", "false AS is_stored", "true AS _present"
    ).unionByName(
        changes.selectExpr("*", "true AS is_stored"), allowMissingColumns=True
    )
    combined = combined.repartition(num_partitions, "client_id")
    return (
        get_max_row_per_group(combined, [*_SESSION_KEY, "is_stored"], ["_batch"])
        .filter("_present")
        .withColumn(
            "stored_as",
            F.expr("if(is_stored, struct(session_start, session_end), NULL)"),
        )
    )


def _merge_sessions(sessions: DataFrame, gap: str) -> DataFrame:
    """Return merged sessions with new entries (`is_merged`) and the stored ones they replace."""
    return (
        with_span_id(
            sessions,
            ["client_id"],
            F.col("session_start"),
            F.expr(f"session_end + {gap}"),
        )
        .groupBy("client_id", "span")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            *(F.sum(name).alias(name) for name in _SESSION_COUNTS),
            F.expr("collect_list(stored_as) AS absorbed"),
            F.expr("bool_or(stored_as IS NULL) AS has_news"),
        )
        .filter("has_news")
        .withColumn("merged", F.expr("struct(session_start, session_end)"))
        .withColumn(
            "period", F.expr("explode(array_remove(absorbed, merged) || array(merged))")
        )
        .selectExpr(
            "client_id", "period.*", *_SESSION_COUNTS, "period = merged AS is_merged"
        )
    )
