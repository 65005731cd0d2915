"""Tests that SimHash clusters match an all-pairs comparison regardless of partitioning."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from courseline.llm import staging
from courseline.llm.bk_tree import BKForest
from courseline.llm.components import connected_components
from courseline.llm.simhash import block_masks, drop_near_duplicates, cluster_by_simhash
from courseline.sources.scratch import Scratch
from tests.building import make_df
from tests.comparing import collect_row_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    find_connected_components,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles if shingle]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_bk_forest_finds_same_bucket_fingerprints_within_radius():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1 << 11, 900).astype(np.uint64)
    buckets = rng.integers(0, 4, 900)
    forest = BKForest.build(buckets[:600] % 3, values[:600])
    actual = [pair for hits in forest.search(buckets, values, 2) for pair in zip(*hits)]
    in_radius = np.bitwise_count(values[:, None] ^ values[:600]) <= 2
    assert sorted(actual) == list(
        zip(*np.nonzero(in_radius & (buckets[:, None] == forest.buckets)))
    )


@pytest.mark.parametrize("count, masks", [(10, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bit_flips_leave_at_least_one_block_unchanged(count, masks):
    actual = block_masks(3, count)
    assert len(actual) == masks
    for bits in combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in actual)


def test_connected_components_resolves_long_paths_and_hubs_across_partitions(
    spark, rng
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = rng.sample(range(-50, 250), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    with Scratch(session) as scratch:
        actual = connected_components(
            make_df(session, "node long, parent long", edges), scratch
        )
        actual = dict(actual.collect())
    expected = find_connected_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


@pytest.mark.parametrize("broadcast_bytes", [staging.MAX_BROADCAST_BYTES, 0])
def test_clusters_match_brute_force_when_shards_are_split(
    spark, rng, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", broadcast_bytes)
    mutated_words = generate_text(rng, 300).split()
    texts = [*EDGE_CASE_TEXTS, "one two"]
    for _ in range(120):
        mutated_words[rng.randrange(300)] = generate_text(rng, 1)
        texts.append(" ".join(mutated_words))
    texts += [generate_text(rng, 30) for _ in range(40)] + [generate_text(rng, 20)] * 60
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    result_df = cluster_by_simhash(
        documents(spark, [*rows, rows[9], (None, "one")]), tree_size=16
    )

    hashes = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    roots = find_connected_components(hashes, edges)
    assert len(set(roots.values())) < len(set(hashes.values())) - 30
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in result_df.collect()
    ]
    assert sorted(unsigned_rows) == [
        (key, hashes[key], roots[key]) for key in sorted(hashes)
    ]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A b  c"),
        (1, "A b  c"),
        (3, None),
        (4, ""),
        (None, "a b c"),
        (5, "d"),
    ]
    docs_df = documents(spark, rows)
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        [rows[1], rows[3], rows[5], rows[6]]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
