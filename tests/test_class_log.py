"""Test the rules that transform source rows into class log rows."""

import datetime
import random
import re
from collections import Counter

import pytest

from courseline.operators import documents, enrolments, readings, series
from courseline.reports import programs
from tests.building import (
    START,
    a_class,
    at,
    day,
    document,
    entry,
    make_table_df,
    make_leave,
    log_row,
    order,
    source,
)
from tests.comparing import get_physical_plan, collect_row_counts


def get_daily_last_readings(spark, entries):
    return readings.get_latest_daily_readings(
        readings.clean_readings(make_table_df(spark, "client_entries", entries))
    )


def make_single_enrolment_df(spark):
    return enrolments.due_enrolments(
        make_table_df(spark, "classes", [a_class()]),
        make_table_df(spark, "class_orders", [order()]),
    )


@pytest.mark.parametrize(
    "join, tables",
    [
        (enrolments.due_enrolments, ["classes", "class_orders"]),
        (series.course_weights, ["class_logs", "classes"]),
        (programs.goal_survival, ["class_logs", "classes"]),
        (
            documents.measurement_context,
            ["backfill_requests", "classes", "class_orders", "measurements"],
        ),
    ],
)
def test_aqe_splits_skewed_class_without_forced_skew_optimization(spark, join, tables):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    members = [
        dict(class_id=max(1, client - 4950), client_id=client) for client in range(5000)
    ]
    skewed_source = source(
        session,
        classes=list(map(a_class, range(50))),
        class_orders=[order(**member) for member in members],
        class_logs=[
            log_row(n, **member)
            for member in members
            for n in (0, 1 + member["client_id"])
        ],
        measurements=[
            document(client, START, "{}", member_id=client) for client in range(5000)
        ],
        backfill_requests=[
            member | {"measurement_id": member["client_id"]} for member in members
        ],
    )
    inputs = [skewed_source.table(name) for name in tables]
    if join is documents.measurement_context:
        inputs[-1] = documents.as_documents(inputs[-1])

    joined = join(*inputs)

    assert sum(row.asDict().get("censored", 1) for row in joined.collect()) == len(
        members
    )
    assert re.search(
        r"skew=true\).*\nLeft keys \[1\]: \[class_id", get_physical_plan(joined)
    )


def test_leave_is_summed_and_then_rounded_down_to_weeks(spark):
    durations_by_client = {
        1: [6],
        2: [7],
        3: [13],
        4: [14],
        5: [-1],
        6: [4, 4],
        7: [None],
    }
    leaves = [
        make_leave(START, None if days is None else day(days), client_id=client)
        for client, durations in durations_by_client.items()
        for days in durations
    ]
    actual = enrolments.compute_leave_extensions(
        make_table_df(spark, "service_leaves", leaves)
    )
    expected = zip(durations_by_client, [0, 7, 7, 14, -7, 7, 0])
    assert collect_row_counts(actual, "client_id", "extension_days") == Counter(
        expected
    )


def test_same_day_ties_are_broken_deterministically(spark):
    noon = at(START, "12:00")
    entries = [
        entry(START, "unknown time", 1, created_at=None),
        entry(START, "unknown time", 2, created_at=noon),
        entry(START, "document", 1, measurement_id=10, source=1),
        entry(START, "document", 2, measurement_id=9),
        entry(START, "source", 1, source=10),
        entry(START, "source", 2, source=9),
        entry(START, "text", 9),
        entry(START, "text", 10),
    ]
    assert collect_row_counts(
        get_daily_last_readings(spark, entries), "key", "value"
    ) == Counter(
        [("unknown time", "1"), ("document", "1"), ("source", "1"), ("text", "9")]
    )


def test_baseline_is_nearest_reading_in_window_and_prefers_earlier_on_ties(spark):
    offsets_by_key = {"a": [-8, 3], "b": [-7], "c": [2, -3], "d": [-2, 2], "e": [0, -1]}
    entries = [
        entry(day(offset), key, 1)
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    candidates = readings.get_baseline_candidates(
        make_single_enrolment_df(spark), get_daily_last_readings(spark, entries)
    )
    assert collect_row_counts(readings.baseline(candidates), "key", "date") == Counter(
        [("b", day(-7)), ("c", day(2)), ("d", day(-2)), ("e", START)]
    )


def test_document_is_orphaned_without_an_entry_for_the_same_client_and_day(spark):
    measurements = make_table_df(
        spark, "measurements", [document(doc_id, START, "{}") for doc_id in (1, 2, 3)]
    )
    entries = [
        entry(day(1), measurement_id=1),
        entry(START, measurement_id=2, client_id=12),
        entry(START, "weight_max", measurement_id=3),
    ]
    orphans = documents.find_orphan_documents(
        make_single_enrolment_df(spark),
        documents.as_documents(measurements),
        make_table_df(spark, "client_entries", entries),
    )
    assert collect_row_counts(orphans, "measurement_id") == Counter([(1,), (2,)])
