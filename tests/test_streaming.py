"""Test the incremental output and crash recovery of streaming jobs."""

import dataclasses
import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from courseline.cli import main
from courseline.sources.warehouse import Warehouse
from courseline.streaming import class_log, clients, monitors
from courseline.streaming.keyed_table import KeyedTable
from courseline.streaming.live import stream_table
from tests.building import (
    START,
    a_class,
    make_arrow_table,
    at,
    day,
    document,
    entry,
    make_df,
    log_row,
    order,
    source,
    write_tables,
)
from tests.comparing import collect_row_counts


class LandingZone:
    """A streaming source directory for one table, to which tests write one file at a time."""

    def __init__(self, spark, root, name):
        self._name = name
        self._folder = root / "landing" / name
        self._folder.mkdir(parents=True)
        self.stream = stream_table(spark, str(self._folder), name)

    def deliver(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._name, list(rows)),
            self._folder / f"{file_index}.parquet",
        )


@pytest.fixture
def entries(spark, tmp_path):
    return LandingZone(spark, tmp_path, "client_entries")


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "live")


def process_and_collect(job, *columns):
    job.catch_up()
    return sorted(collect_row_counts(job.read(), *columns).elements())


def crash_before_commit(job):
    """Write the next micro-batch, then fail before Spark commits it to force a replay."""

    def write_and_fail(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        dataclasses.replace(job, store_batch=write_and_fail).catch_up()


def test_session_uses_rocksdb_state_store(spark):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_keyed_table_handles_upserts_deletes_replays_and_snapshots(spark, tmp_path):
    def make_changes_df(values):
        return make_df(spark, "k string, v long", values.items())

    batches = [dict(a=1, b=1), dict(a=0, c=2), dict(b=3), dict(a=4, c=0), dict(d=5)]
    table = KeyedTable(
        spark, str(tmp_path / "all"), make_changes_df(batches[0]).schema, ["k"], 3
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.upsert(
            make_changes_df(batches[batch_id]), batch_id, present=F.col("v") > 0
        )

    assert collect_row_counts(table.read(before=2)) == Counter(dict(b=1, c=2).items())
    superseded_names = [path.rpartition("/")[2] for path in table.superseded_paths()]
    assert len(superseded_names) == 5
    shutil.copytree(
        tmp_path / "all",
        tmp_path / "kept",
        ignore=shutil.ignore_patterns(*superseded_names),
    )
    vacuumed_table = KeyedTable(
        spark, str(tmp_path / "kept"), make_changes_df(batches[0]).schema, ["k"]
    )
    assert collect_row_counts(vacuumed_table.read()) == Counter(
        dict(a=4, b=3, d=5).items()
    )


def test_backfill_stream_quarantines_invalid_records(spark, tmp_path, location):
    documents = LandingZone(spark, tmp_path, "measurements")
    # The second document intentionally contains malformed JSON.
    for _ in range(2):
        documents.deliver(
            document(1, START, '{"weight":80}'), document(2, START, '{"weight":')
        )
    data_dir = write_tables(
        tmp_path / "data", classes=[a_class()], class_orders=[order()]
    )
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--location",
        location,
        "--data",
        data_dir,
    ]
    main(["stream", "backfill", "--files", "1", *path_args])

    warehouse = Warehouse(spark, location)
    assert collect_row_counts(
        warehouse.log.read(), "by_measurements", "value"
    ) == Counter([(1, "80")])
    assert collect_row_counts(
        warehouse.rejects.read(), "by_measurements", "value"
    ) == Counter([(2, None)])


def test_new_readings_update_or_retract_scores(spark, tmp_path, location):
    logs = LandingZone(spark, tmp_path, "class_logs")
    job = class_log.live_scores(logs.stream, location)
    leg_rows = [log_row(which_day, "left_leg_muscle", 8) for which_day in (1, 2)]
    logs.deliver(*leg_rows, log_row(1, "weight", 80), log_row(2, "weight", -80))
    assert process_and_collect(job, "which_day", "value") == [
        (1, "10.00"),
        (2, "-10.00"),
    ]

    logs.deliver(log_row(1, "right_leg_muscle", 12), log_row(2, "weight", 0))
    crash_before_commit(job)
    assert process_and_collect(job, "which_day", "value") == [(1, "25.00")]


def test_late_reading_is_counted_without_replacing_latest_value(entries, location):
    job = clients.live_latest_readings(entries.stream, location)
    entries.deliver(entry(day(5), "weight", 79))
    crash_before_commit(job)
    entries.deliver(entry(day(1), "weight", 81, created_at=at(day(30), "08:00")))
    assert process_and_collect(job, "value", "reading_count", "first_date") == [
        ("79", 2, day(1))
    ]


def test_out_of_order_reading_retracts_weight_jump_alert(entries, location):
    job = clients.live_weight_jumps(entries.stream, location)
    entries.deliver(
        *(entry(day(n), "weight", kg) for n, kg in [(0, 80), (7, 85), (15, 95)])
    )
    assert process_and_collect(job, "date", "jump") == [(day(7), 5.0)]

    entries.deliver(entry(day(3), "weight", 83), entry(day(8), "weight", 85))
    assert process_and_collect(job, "date", "jump") == [(day(15), 10.0)]


def test_late_entry_merges_two_sessions(entries, location):
    def make_entries_at(*event_times):
        return (
            entry(START, created_at=at(START, event_time)) for event_time in event_times
        )

    job = clients.live_sessions(entries.stream, location)
    entries.deliver(
        *make_entries_at("08:00", "08:20", "08:30:00.000001", "09:00", "09:05")
    )
    assert process_and_collect(job, "entry_count") == [(1,), (1,), (1,), (2,)]

    entries.deliver(*make_entries_at("08:10", "09:02"))
    crash_before_commit(job)
    assert process_and_collect(job, "session_start", "entry_count") == [
        (at(START, "08:00"), 3),
        (at(START, "08:30:00.000001"), 1),
        (at(START, "09:00"), 3),
    ]


def test_matching_entry_resolves_orphan_document_in_either_arrival_order(
    spark, tmp_path, entries, location
):
    documents = LandingZone(spark, tmp_path, "measurements")
    job = monitors.live_orphans(documents.stream, entries.stream, location)
    documents.deliver(document(1, START, "{}"), document(3, None, "{}"))
    entries.deliver(entry(START, measurement_id=2), entry(None, measurement_id=3))
    assert process_and_collect(job, "measurement_id") == [(1,), (3,)]

    documents.deliver(document(2, START, "{}"))
    entries.deliver(entry(START, None, measurement_id=1))
    assert process_and_collect(job, "measurement_id") == [(3,)]


def test_source_volume_deduplicates_redelivered_entries(entries, location):
    job = monitors.live_source_volume(entries.stream, location)
    entries.deliver(entry(START, source=None), entry(START, source=None))
    crash_before_commit(job)
    entries.deliver(entry(START, source=None), entry(START, source=-1))
    assert process_and_collect(job) == [(-1, at(START, "08:00"), 2, 0, 2)]


def test_partitions_are_compacted_independently_and_can_become_empty(spark, tmp_path):
    def make_changes_df(**values):
        return make_df(spark, "k string, v long", values.items())

    table = KeyedTable(
        spark, str(tmp_path), make_changes_df().schema, ["k"], 1, partition=F.col("k")
    )
    table.upsert(make_changes_df(a=1, b=1, c=1), 0)
    assert table.upsert(make_changes_df(a=2, b=0), 1, present=F.col("v") > 0) == [
        "a",
        "b",
    ]

    assert {path.name for path in tmp_path.glob("*/snapshot/part=*")} == {
        "part=a",
        "part=b",
    }
    assert collect_row_counts(table.read()) == Counter(dict(a=2, c=1).items())
    assert collect_row_counts(table.read(partitions=["c", "unused"])) == Counter(
        [("c", 1)]
    )
