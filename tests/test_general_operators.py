"""Check the skew-resistant operators against plain Python reference implementations."""

import datetime
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courseline.operators.chains import find_chain_roots
from courseline.operators.periods import (
    join_within_periods,
    get_latest_as_of,
    merge_periods,
)
from courseline.operators.quantiles import compute_exact_quantiles
from courseline.operators.ranks import id_block, with_previous, with_rank
from courseline.operators.skew import salted_join
from courseline.operators.winners import get_max_row_per_group
from courseline.sources.scratch import Scratch
from tests.building import day, make_df
from tests.comparing import collect_row_counts


@pytest.fixture
def rng():
    return random.Random(0)


def test_max_row_per_group_is_independent_of_row_order(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, "y"),
        ("a", 2, "z"),
        (None, None, "n"),
        (None, 0, "m"),
    ]
    for ordering in (rows, rows[::-1]):
        df = make_df(spark, "k string, rank int, other string", ordering)
        assert collect_row_counts(
            get_max_row_per_group(df, ["k"], ["rank"])
        ) == Counter([rows[2], rows[4]])


def test_quantiles_are_exact(spark, rng):
    groups = {
        "spread": [rng.gauss(0, 50) for _ in range(3001)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(500)],
        "tied": [rng.choice([-1.0, 0.0, 0.0, 2.0]) for _ in range(400)],
        "extreme": [-1e300, -1e-300, 0.0, 1e-300, 5.0, 1e300],
        None: [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {
        "least": 0.0,
        "low": 0.25,
        "middle": 0.5,
        "high": 0.99,
        "greatest": 1.0,
    }
    actual = compute_exact_quantiles(
        make_df(spark, "k string, v double", rows), ["k"], "v", probabilities
    )

    by_key = {key: stats for key, *stats in actual.collect()}
    assert by_key.keys() == groups.keys()
    for key, values in groups.items():
        expected = [len(values), *np.quantile(values, list(probabilities.values()))]
        assert by_key[key] == pytest.approx(expected, rel=1e-13, abs=0)


def test_rank_and_lag_are_correct_across_block_boundaries(spark, rng):
    rows = [(rng.choice("aab"), rng.randrange(-20, 20) * 1000, n) for n in range(120)]
    df = make_df(spark, "k string, id long, n long", rows)

    ranked = with_rank(df, "rank", ["k"], F.col("id"), id_block("id"))
    assert collect_row_counts(ranked) == Counter(
        (*row, 1 + sum(k == row[0] and other_id < row[1] for k, other_id, _ in rows))
        for row in rows
    )
    lagged = with_previous(df, ["k"], ["id", "n"], id_block("id"))
    assert collect_row_counts(lagged) == Counter(
        (
            *row,
            max(
                (other[1:] for other in rows if other[0] == row[0] and other < row),
                default=None,
            ),
        )
        for row in rows
    )


def test_period_join_matches_nested_loop_join(spark, rng):
    def random_date():
        distant_dates = [day(-20_060), day(1024 + rng.randrange(70)), datetime.date.max]
        return rng.choice(
            [None, *distant_dates, *(day(rng.randrange(70)) for _ in range(12))]
        )

    events = [(rng.choice([1, 1, 2, None]), random_date()) for _ in range(200)]
    periods = [
        (rng.choice([1, 2, None]), random_date(), random_date()) for _ in range(60)
    ]
    joined = join_within_periods(
        make_df(spark, "k long, date date", events),
        make_df(spark, "k long, start date, end date", periods),
        ["k"],
        F.col("start"),
        F.col("end"),
    )
    assert collect_row_counts(joined) == Counter(
        (key, date, start, end)
        for key, date in events
        for period_key, start, end in periods
        if None not in (key, date, start, end)
        and key == period_key
        and start <= date < end
    )


def test_merges_adjacent_and_nested_periods(spark):
    offsets = [(0, 10), (2, 3), (2, 3), (5, 6), (10, 12), (13, 14), (20, 20), (30, 25)]
    rows = [(1, day(start), day(end), 1) for start, end in offsets]
    periods = make_df(spark, "k int, start date, end date, n int", rows)
    merged = merge_periods(periods, ["k"], ["n"])
    assert collect_row_counts(merged) == Counter(
        [(1, day(0), day(12), 5), (1, day(13), day(14), 1)]
    )


def test_as_of_lookup_includes_same_day_and_excludes_later_dates(spark):
    history = make_df(
        spark, "k int, date date, v string", [(1, day(1), "a"), (1, day(5), "b")]
    )
    probe_rows = [(1, day(offset)) for offset in (0, 4, 4, 5)] + [(2, day(9))]
    probes = make_df(spark, "k int, date date", probe_rows)
    assert collect_row_counts(
        get_latest_as_of(probes, history, ["k"]), "k", "date", "latest.v"
    ) == Counter(
        [(1, day(0), None), (1, day(4), "a"), (1, day(5), "b"), (2, day(9), None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, how):
    facts = [(rng.choice([1, 1, 1, 2, 2, n, None]), n // 2) for n in range(300)]
    facts_df = make_df(spark, "k long, n long", facts)
    lookup_df = make_df(
        spark, "k long, v string", [(1, "a"), (1, "b"), (None, "c"), (7, "d")]
    )
    joined = salted_join(facts_df, lookup_df, ["k"], how, rows_per_salt=10)
    assert collect_row_counts(joined) == collect_row_counts(
        facts_df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize(
    "payload", ["id", "struct(map('id', id))", "parse_json(string(id))"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, payload):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(8000).selectExpr("1L AS k", f"{payload} AS payload")
    joined = salted_join(skewed_df, session.range(2).toDF("k"), ["k"], rows_per_salt=50)
    assert (
        max(collect_row_counts(joined.select(F.spark_partition_id())).values()) < 2000
    )


def test_chains_are_followed_to_their_root(spark):
    edges = [(1, node, node - 1) for node in range(1, 10)] + [(1, 50, 3), (2, 5, 4)]
    edges_df = make_df(spark, "k long, node long, parent long", edges)
    with Scratch(spark) as scratch:
        assert collect_row_counts(
            find_chain_roots(edges_df, ["k"], scratch)
        ) == Counter(
            [(1, node, 0, node) for node in range(1, 10)]
            + [(1, 50, 0, 4), (2, 5, 4, 1)]
        )
