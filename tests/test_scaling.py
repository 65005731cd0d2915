"""Test that large jobs limit shuffles and per-task memory use.

All readings are synthetic.
"""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from courseline.audits.devices import find_weight_outliers
from courseline.audits.entries import count_entries_by_eligibility
from courseline.models.metric_names import match_names
from courseline.models.shared_accounts import split_accounts
from courseline.operators import readings
from courseline.operators.documents import as_documents
from courseline.plans.log_upkeep import refresh_log
from courseline.plans.reading_archive import ReadingStore
from courseline.plans.restatement import find_discrepancies
from courseline.plans.snapshot import profile_table
from courseline.plans.weekly_results import rebuild_results
from courseline.sources.warehouse import Warehouse, WarehouseTable
from courseline.streaming.class_log import live_class_log, live_scores
from courseline.streaming.clients import live_sessions
from courseline.streaming.monitors import live_source_volume
from tests.building import START, at, day, entry, make_table_df, log_row, order, source
from tests.comparing import get_physical_plan, collect_row_counts
from tests.test_streaming import LandingZone, process_and_collect, crash_before_commit


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame that is written."""
    captured_plans = []
    original_write = DataFrameWriter.parquet
    original_arrange = WarehouseTable._arranged

    def spy_write(writer, path, **options):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    def spy_arrange(table, df):
        captured_plans.append(get_physical_plan(original_arrange(table, df)))
        return original_arrange(table, df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(WarehouseTable, "_arranged", spy_arrange)
    return captured_plans


def count_shuffles(plan, *columns):
    """Count the shuffles in a plan whose input includes all the given columns."""
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", attributes))
        for attributes in exchange_inputs
    )


def steps(plan):
    """Return a plan's exchange, sort and aggregate operators in execution order."""
    return re.findall(r"^\(\d+\) (Exchange|Sort|\w+Aggregate)$", plan, re.MULTILINE)


def test_weight_outlier_salted_join_is_not_broadcast(spark):
    weights = [
        entry(day(n), "weight", kg) for n, kg in enumerate([80, 81, 160, 79, 78])
    ]
    outliers_df = find_weight_outliers(make_table_df(spark, "client_entries", weights))
    assert [(row.weight, row.median_weight) for row in outliers_df.collect()] == [
        (160, 80)
    ]
    joins = re.findall(r"(\w+Join).*\nLeft keys.*_salt", get_physical_plan(outliers_df))
    assert set(joins) == {"SortMergeJoin"}


def test_log_reconciliation_uses_one_shuffle(spark):
    purged_row = log_row(-40, "hip")
    stored_df = make_table_df(
        spark, "class_logs", [log_row(1), log_row(2), log_row(3), purged_row]
    )
    rebuilt_df = make_table_df(
        spark, "class_logs", [log_row(1), log_row(2, value=79)] * 2
    )
    discrepancies_df = find_discrepancies(stored_df, rebuilt_df, day(-30))
    assert collect_row_counts(
        discrepancies_df, "which_day", "value", "status"
    ) == Counter(
        [(2, "80", "outdated"), (2, "79", "missing"), (3, "80", "unsupported")]
    )
    assert count_shuffles(get_physical_plan(discrepancies_df)) == 1


def test_log_is_shuffled_once_before_deduplication(spark, tmp_path, plans):
    log_table = Warehouse(spark, str(tmp_path)).log
    log_table.append_new(
        make_table_df(spark, "class_logs", [log_row(1), log_row(1, user_id=901)] * 2)
    )
    assert steps(plans[-1])[0] == "Exchange" and count_shuffles(plans[-1]) == 1

    refresh_log(log_table, *source(spark).tables("classes", "class_orders"))
    assert collect_row_counts(log_table.read(), "user_id") == Counter([(900,)])
    assert steps(plans[-1])[-4:] == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
        "Sort",
    ]


@pytest.mark.parametrize("few_names", [True, False])
def test_name_matching_shuffles_usage_per_pair_only_above_broadcast_limit(
    spark, plans, monkeypatch, few_names
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    if not few_names:
        monkeypatch.setattr("courseline.operators.skew.MAX_BROADCAST_ROWS", 0)
    entries = [
        entry(
            START,
            name,
            50 + client_id,
            client_id=client_id,
            measurement_id=10 * client_id + id_offset,
        )
        for client_id in range(30)
        for name, id_offset in [
            ("weight", 0),
            ("target", 0),
            ("weight", 1),
            ("gewicht", 2),
        ]
    ]
    documents_df = as_documents(make_table_df(spark, "measurements", []))
    matches_df = match_names(
        make_table_df(spark, "client_entries", entries), documents_df
    )
    assert collect_row_counts(matches_df, "name", "status") == Counter(
        [("weight", "no match"), ("target", "kept apart"), ("gewicht", "matched")]
    )
    assert (
        any(count_shuffles(plan, "matched_name", "month") for plan in plans)
        != few_names
    )


def test_account_splitting_shuffles_readings_once(spark, plans):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    entries = [
        entry(day(n), key, value, measurement_id=10 * n + person)
        for person, kg, day_count in [(1, 60, 4), (2, 95, 3)]
        for n in range(day_count)
        for key, value in [("weight", kg), ("pulse", person)]
    ]
    documents_df = as_documents(make_table_df(spark, "measurements", []))
    result_df = split_accounts(
        make_table_df(spark, "client_entries", entries), documents_df
    )
    pulses_df = result_df.filter("key = 'pulse'")
    assert collect_row_counts(pulses_df, "value", "person") == Counter(
        {("1", 1): 4, ("2", 2): 3}
    )
    assert (
        sum(
            count_shuffles(plan, "origin")
            for plan in [*plans, get_physical_plan(result_df)]
        )
        == 1
    )


def test_weekly_results_do_not_sort_whole_input_splits(spark, tmp_path, plans):
    results_table = Warehouse(spark, str(tmp_path)).results
    rebuild_results(
        make_table_df(spark, "class_logs", [log_row(1), log_row(2)]), results_table
    )
    assert collect_row_counts(results_table.read(), "which_day") == Counter([("2",)])
    assert steps(plans[-1])[0] == "Exchange"


def test_scores_are_updated_without_streaming_state(spark, tmp_path):
    logs = LandingZone(spark, tmp_path, "class_logs")
    job = live_scores(logs.stream, str(tmp_path / "live"))
    logs.deliver(log_row(1, "left_leg_muscle", 8, client_id=None))
    crash_before_commit(job)
    logs.deliver(
        *(log_row(1, key, 16, client_id=None) for key in ("right_leg_muscle", "weight"))
    )
    assert process_and_collect(job, "value") == [("150.00",)]
    assert not (tmp_path / "live/progress/state").exists()


def test_redelivered_entry_digest_is_stored_once(spark, tmp_path):
    entries = LandingZone(spark, tmp_path, "client_entries")
    job = live_source_volume(entries.stream, str(tmp_path / "live"))
    for count in (1, 2, 2):
        entries.deliver(*(entry(START, "weight", kg) for kg in range(count)))
        assert process_and_collect(job, "entry_count") == [(count,)]
    digest_files = tmp_path.glob("live/seen/**/*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in digest_files) == 2


def test_stored_sessions_are_shuffled_once_per_batch_merge(spark, tmp_path, plans):
    entries = LandingZone(spark, tmp_path, "client_entries")
    job = live_sessions(entries.stream, str(tmp_path / "live"))
    for count, event_time in enumerate(["08:00", "08:05", "08:00"], 1):
        entries.deliver(entry(START, created_at=at(START, event_time)))
        assert process_and_collect(job, "entry_count") == [(count,)]
    assert (
        count_shuffles(plans[-1], "session_start") - count_shuffles(plans[-1], "part")
        == 1
    )


def test_profiling_does_not_buffer_whole_input_splits(spark):
    entries_df = make_table_df(
        spark, "client_entries", [entry(START, key) for key in ("hip", "hip", "waist")]
    )
    profile_df = profile_table(entries_df, "client_entries")
    key_profile_df = profile_df.filter("column_name = 'key'")
    assert collect_row_counts(
        key_profile_df, "row_count", "distinct_count", "repeated_rows"
    ) == Counter([(3, 2, 1)])
    assert steps(get_physical_plan(profile_df))[0] == "Exchange"
    assert not re.search(
        r"hashpartitioning.*ENSURE_REQUIREMENTS", get_physical_plan(profile_df)
    )


def test_archive_verification_detects_altered_row_without_extra_shuffle(
    spark, tmp_path, plans, monkeypatch
):
    data_source = source(spark, client_entries=[entry(day(-99), created_at=None)])
    store = ReadingStore(Warehouse(spark, str(tmp_path)))
    original_append = WarehouseTable.append
    store.load(data_source)
    swapped_columns = {
        "created_at": F.col("updated_at"),
        "updated_at": F.col("created_at"),
    }
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="archive lacks rows"
    ):
        patch.setattr(
            WarehouseTable,
            "append",
            lambda table, df: original_append(table, df.withColumns(swapped_columns)),
        )
        store.archive(*data_source.tables("classes", "class_orders"), START)
    assert count_shuffles(plans[-1], "key") == 1
    assert store.live["client_entries"].read().count() == 1
