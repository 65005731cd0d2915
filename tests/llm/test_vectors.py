"""Check embedding deduplication and top-k inner product search against brute force."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from courseline.llm import cover_tree, embedding_dedup, nearest
from courseline.llm.cover_tree import CoverTree, find_similar_node_pairs
from courseline.llm.embedding_dedup import cluster_embeddings
from tests.building import make_df
from tests.llm.corpora import find_connected_components, with_clashing_columns

INVALID_VECTORS = [None, [1.0, None, 0.0], [math.nan, 1.0, 0.0], [math.inf, 1.0, 0.0]]


def embeddings(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    return with_clashing_columns(df.repartition(3))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(count, dimensions, noise_std):
    rng = np.random.default_rng(0)
    centres = unit(rng.normal(size=(12, dimensions)))
    return centres[rng.integers(12, size=count)] + noise_std * rng.normal(
        size=(count, dimensions)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(unit(generate_clustered_vectors(400, 4, 0.1)))
    centres = tree.points[tree.centres()]
    assert sorted(tree.centres()[tree.size == 1]) == list(range(400))
    for node in np.flatnonzero(tree.size > 1):
        children = tree.first_child[node] + np.arange(tree.children[node])
        child_scale = 2.0 ** math.ceil(math.log2(tree.radius[node])) / 2
        distances = np.linalg.norm(centres[children, None] - centres[children], axis=2)
        assert tree.centres()[children[0]] == tree.centres()[node]
        assert tree.size[children].sum() == tree.size[node]
        assert (
            tree.radius[children].max() <= child_scale < distances[distances > 0].min()
        )


def test_traversal_prunes_distant_clusters_and_bulk_accepts_tight_clusters(monkeypatch):
    points = unit(generate_clustered_vectors(2000, 16, 0.003))
    batch_sizes = []
    cosines = cover_tree._cosines
    monkeypatch.setattr(
        cover_tree,
        "_cosines",
        lambda *args: batch_sizes.append(len(args[1])) or cosines(*args),
    )
    tree = CoverTree.build(points)
    pair_count = sum(
        tree.size[a] @ tree.size[b]
        for a, b in find_similar_node_pairs(tree, tree, 0.98)
    )
    assert pair_count == (points @ points.T >= 0.98).sum() and sum(batch_sizes) < 500


def test_clusters_match_brute_force_when_labels_are_split_into_cells(spark, rng):
    vectors = generate_clustered_vectors(500, 3, 0.25)
    vectors[:100] = vectors[0] * np.arange(1, 101)[:, None]
    vectors[100:150] = vectors[100]
    labels = np.array(rng.choices([0, 0, 0, 1], k=500))
    ids = rng.sample(range(-300, 300), 500)
    rows = list(zip(ids, vectors.tolist(), labels.tolist()))
    singletons = [(vector, 0) for vector in [*INVALID_VECTORS, [], [0.0] * 3] * 2]
    singletons += [
        ([1.0, 2.0], 0),
        ([1e300, 1e300, 0.0, 1.0], 0),
        *[(rows[0][1], None)] * 2,
    ]
    singleton_rows = [
        (1000 + n, vector, label) for n, (vector, label) in enumerate(singletons)
    ]

    df = embeddings(spark, [*rows, *singleton_rows, rows[200], (None, *rows[0][1:])])
    actual = cluster_embeddings(df, cell_size=16).collect()

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)))
    )
    expected = [
        (i, n - 1, roots[i], roots[i] == i) for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    assert sorted(actual) == sorted(
        expected + [(row[0], 0, row[0], True) for row in singleton_rows]
    )


def test_tiles_cover_each_cell_pair_once_and_reuse_trees(spark):
    cells = [
        "3:30/0",
        *(f"3:30/{parent}/{child}" for parent in (1, 2) for child in range(32)),
    ]
    pairs = [("3:31", "3:31"), *combinations_with_replacement(sorted(cells), 2)]
    pairs_df = make_df(spark, "left string, right string", pairs)

    tile_rows = embedding_dedup._build_tiles(pairs_df, 8).collect()

    assert sorted(
        (row.cell, right) for row in tile_rows for right in row.partners
    ) == sorted(pairs)
    assert (
        max(Counter((row.left_band, row.right_band) for row in tile_rows).values())
        <= 16
    )
    assert len(tile_rows) < len(pairs) / 3


def top_k_by_brute_force(rows, k):
    vectors = {i: [math.floor(1024 * x) for x in vector] for i, vector in rows}
    for query in sorted(i for i in vectors if i % 5 == 0):
        scores = {
            i: sum(x * y for x, y in zip(vectors[query], vec))
            for i, vec in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query}, key=lambda i: (-scores[i], i))[:k]
        yield from ((query, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1))


def top_k_by_join(spark, rows, **options):
    invalid_rows = [
        (-5 * n, vector) for n, vector in enumerate([*INVALID_VECTORS, [1e30]], 1)
    ]
    vectors = nearest.quantize_embeddings(
        embeddings(spark, [*rows, *rows[:1], *invalid_rows, (None, [9.0])])
    )
    return sorted(
        nearest.top_inner_products(
            vectors.filter("vec_id % 5 = 0"), vectors, **options
        ).collect()
    )


def test_top_k_matches_brute_force_with_most_routes_pruned(spark, monkeypatch):
    route_plan, plan_routes = [], nearest.plan_routes
    monkeypatch.setattr(
        nearest,
        "plan_routes",
        lambda *args: route_plan.extend(plan_routes(*args)) or route_plan,
    )
    vectors = unit(generate_clustered_vectors(900, 8, 0.01))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))

    actual = top_k_by_join(spark, rows, tile_queries=8, tile_vectors=64)

    assert actual == list(top_k_by_brute_force(rows, 10))
    group_count, cell_count = (
        len(route_plan[1][name].unique()) for name in ("group", "cell")
    )
    assert len(route_plan[1]) < group_count * cell_count / 3


@pytest.mark.parametrize("count", [0, 1, 6, 40])
def test_top_k_handles_small_inputs_with_zero_short_tied_and_huge_vectors(spark, count):
    edge_cases = [
        [0.0, 0.0],
        [1.0, -0.3],
        [],
        [2e6 + 1e-3, 1.0, 5.0],
        [-1e-9],
        [1.0, -0.3],
        [2e6],
    ]
    rows = [(n, edge_cases[n % len(edge_cases)]) for n in range(count)]
    assert top_k_by_join(spark, rows) == list(top_k_by_brute_force(rows, 10))


def test_large_norm_vectors_rank_exactly_and_only_overflowing_scores_are_null(spark):
    outliers = [
        [1e7, 0.0],
        [2e7, 1.0],
        [2e7, 1.001],
        [-3e7, 0.0],
        [4e15, -4e15],
        [4e15, 4e15],
    ]
    rows = list(
        enumerate([*outliers, *unit(generate_clustered_vectors(30, 2, 0.3)).tolist()])
    )
    expected = [
        (*rank_fields, score if -(2**63) <= score < 2**63 else None)
        for *rank_fields, score in top_k_by_brute_force(rows, 34)
    ]
    assert top_k_by_join(spark, rows, k=34, tile_queries=4, tile_vectors=8) == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()
