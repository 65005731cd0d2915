"""Test sketch estimates against exact results, using enough clients to force approximation."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from courseline.reports import queries
from courseline.reports.sketches import (
    estimate_active_clients,
    build_daily_client_sketches,
)
from courseline.sources.tables import scan_source
from tests.building import day, entry, write_tables
from tests.comparing import collect_row_counts

ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def exact():
    rng = np.random.default_rng(0)
    client_ids = rng.integers(10, 90_000, ROW_COUNT)
    for client_id, share in [(1, 0.3), (2, 0.012), (3, 0.004)]:
        client_ids[rng.random(ROW_COUNT) < share] = client_id
    return pd.DataFrame(
        {
            "client_id": [*client_ids.tolist(), -5],
            "source": [*rng.choice([-1, 1, 1, 1, 2, 2], ROW_COUNT).tolist(), 99],
            "date": [
                day(offset) for offset in rng.integers(38, 50, ROW_COUNT + 1).tolist()
            ],
            "number": rng.lognormal(4, 1, ROW_COUNT + 1).round(2),
        }
    )


@pytest.fixture(scope="module")
def data_dir(exact, tmp_path_factory):
    entries = [
        entry(
            date,
            "weight",
            value,
            client_id=client_id,
            source=None if source == -1 else source,
        )
        for client_id, source, date, value in exact.itertuples(index=False)
    ]
    null_entry = entry(None, None, client_id=None, source=7)
    return write_tables(
        tmp_path_factory.mktemp("tables"), client_entries=[*entries, null_entry]
    )


def test_active_clients(spark, data_dir, exact):
    actual = {
        tuple(r[:3]): r
        for r in queries.approx_active_clients(spark, data_dir).collect()
    }
    for period, frequency in {"day": "D", "week": "W", "month": "M"}.items():
        period_starts = (
            pd.to_datetime(exact.date).dt.to_period(frequency).dt.start_time.dt.date
        )
        for (source, period_start), client_ids in exact.groupby(
            ["source", period_starts]
        ).client_id:
            row = actual.pop((source, period, period_start))
            assert row.entry_count == len(client_ids)
            assert row.client_estimate == pytest.approx(client_ids.nunique(), rel=0.05)
    assert not actual


def test_client_estimates_ignore_duplicates_and_row_order(spark, data_dir):
    def collect_estimates(df):
        estimates_df = estimate_active_clients(build_daily_client_sketches(df))
        return collect_row_counts(estimates_df.drop("entry_count"))

    entries_df = scan_source(spark, data_dir, "client_entries")
    assert collect_estimates(
        entries_df.union(entries_df).repartition(5)
    ) == collect_estimates(entries_df)


def test_metric_percentiles(spark, data_dir, exact):
    actual = {
        r.source: r
        for r in queries.approx_metric_percentiles(spark, data_dir).collect()
    }
    for source, values in exact.groupby("source").number:
        row, count = actual.pop(source), len(values)
        assert row.value_count == count
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for percentile in (5, 25, 50, 75, 95):
            estimate = row[f"p{percentile:02}"]
            assert estimate in values.values
            assert (values <= estimate).sum() >= (percentile - 1) / 100 * count - 1
            assert (values < estimate).sum() <= (percentile + 1) / 100 * count + 1
    assert not actual


def test_heavy_hitter_clients(spark, data_dir, exact):
    actual = {
        tuple(row[:2]): row
        for row in queries.approx_heavy_clients(spark, data_dir).collect()
    }
    source_totals = Counter(exact.source)
    entry_counts = Counter(zip(exact.source, exact.client_id))
    assert {
        key
        for key, count in entry_counts.items()
        if count >= 0.01 * source_totals[key[0]]
    } <= set(actual)
    for key, row in actual.items():
        assert row.source_entries == source_totals[row.source]
        assert entry_counts[key] >= 0.005 * row.source_entries
        assert abs(row.entry_estimate - entry_counts[key]) <= 0.005 * row.source_entries


def test_source_overlap(spark, data_dir, exact):
    actual = {
        tuple(r[:2]): r
        for r in queries.approx_source_overlap(spark, data_dir).collect()
    }
    client_sets = exact.groupby("source").client_id.agg(set)
    for a, b in itertools.combinations(client_sets.index, 2):
        row = actual.pop((a, b))
        union_size = len(client_sets[a] | client_sets[b])
        assert row.either_estimate == pytest.approx(union_size, rel=0.05)
        assert row.both_estimate == pytest.approx(
            len(client_sets[a] & client_sets[b]), abs=0.05 * union_size
        )
    assert not actual
