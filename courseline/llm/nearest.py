"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi 2012).

An extra coordinate lifts the data onto the unit sphere, where a query's nearest neighbors are
those with the highest inner product. Queries and data are assigned to the cell of their nearest
pivot. Per-cell statistics bound the search radius of each query group, only the data within that
radius is replicated to the group, and tiles of bounded size are scored exactly in integers.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courseline.llm.arrays import to_matrix
from courseline.llm.staging import workspace
from courseline.llm.vectors import is_finite, norm, deduplicate_by_id
from courseline.sources.scratch import stage

MAX_PIVOTS = 512

_DISTANCE_TOLERANCE = 1e-6
_SCORES_PER_BATCH = 1 << 21
_INT64_RANGE = range(-(2**63), 2**63)
# Wide enough for a sum of 2**31 products of longs.
_SORT_KEY_BYTES = 20
_MATCH_SCHEMA = "query_id long, vec_id long, score long, sort_key binary"


class CellStats(NamedTuple):
    """Per-cell vector count and maximum distance to the pivot."""

    size: np.ndarray
    radius: np.ndarray


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize embeddings to floor(scale * component) and stage `vec_id` and `vector` for search.

    Drops rows with a null id or vector, or with a component that is null, non-finite or overflows
    a long once scaled. Rows are deduplicated by id, keeping the greatest.
    """
    quantized = F.transform("embedding", lambda x: F.floor(scale * x))
    fits_int64 = F.forall(
        "embedding", lambda x: F.abs(scale * x) < float(_INT64_RANGE.stop)
    )
    return stage(
        deduplicate_by_id(embeddings)
        .filter(is_finite("embedding") & fits_int64)
        .select("vec_id", quantized.alias("vector"))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    tile_queries: int = 1024,
    tile_vectors: int = 8192,
) -> DataFrame:
    """Find the `k` data vectors with the highest inner product for each query.

    Both inputs come from `quantize_embeddings`. Returns `query_id`, a 1-based `rank`, `vec_id` and
    `score`.

    Each query gets up to `k` matches, excluding the row with its own id. Ties go to the smaller
    `vec_id`, so a zero query gets the smallest ids. Shorter vectors are zero-padded. If either
    input is empty, the result is empty. A task holds about `tile_queries` by `tile_vectors` vectors
    at a time, regardless of cell skew.

    A pair whose inner product overflows a long keeps its exact rank, and its `score` is null.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = data.sparkSession
    agg_exprs = [F.count("*"), F.max(F.size("vector")), F.max(norm("vector"))]
    (n_vectors, data_dim, max_norm), (n_queries, query_dim, _) = (
        df.agg(*agg_exprs).first() for df in (data, queries)
    )
    if not n_vectors or not n_queries:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    padding = F.array_repeat(F.lit(0), max(data_dim, query_dim, 1) - F.size("vector"))
    padded = F.concat("vector", padding).alias("vector")
    data, queries = data.select("vec_id", padded), queries.select("vec_id", padded)
    sample = data.orderBy(F.xxhash64("vec_id")).limit(
        min(MAX_PIVOTS, math.isqrt(n_vectors))
    )
    radius = max(max_norm, 1.0)
    pivots = _lift_to_unit_sphere(to_matrix(sample.toArrow()["vector"]), radius)

    with workspace(spark) as scratch:
        data = scratch.stage(_assign_cells(data, pivots, radius))
        queries = scratch.stage(_assign_cells(queries, pivots, None))
        # Safe to broadcast: both routing tables have at most one row per pair of pivots.
        query_routes, data_routes = (
            F.broadcast(spark.createDataFrame(routes))
            for routes in plan_routes(
                _pairwise_distances(pivots, pivots),
                _summarize_cells(queries, len(pivots)),
                _summarize_cells(data, len(pivots)),
                _smallest_pivot_distances(data, k + 1, len(pivots)),
                tile_queries,
                tile_vectors,
            )
        )
        tiled_queries = queries.join(query_routes, "cell").selectExpr(
            "group",
            "pmod(xxhash64(vec_id), query_parts) AS query_part",
            "explode(sequence(0L, data_parts - 1)) AS data_part",
            "vec_id",
            "vector",
        )
        candidates = data.join(data_routes, "cell").filter("gap >= least_gap")
        tiled_candidates = candidates.selectExpr(
            "group",
            "explode(sequence(0L, query_parts - 1)) AS query_part",
            "pmod(xxhash64(vec_id), data_parts) AS data_part",
            "vec_id",
            "vector",
        )
        tile_keys = ["group", "query_part", "data_part"]
        rank_window = Window.partitionBy("query_id").orderBy(
            F.desc("sort_key"), "vec_id"
        )
        return stage(
            tiled_queries.groupBy(*tile_keys)
            .cogroup(tiled_candidates.groupBy(*tile_keys))
            .applyInArrow(partial(_top_k_in_tile, k), _MATCH_SCHEMA)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )


def plan_routes(
    pivot_dists: np.ndarray,
    queries: CellStats,
    data: CellStats,
    nearest_dists: np.ndarray,
    tile_queries: int,
    tile_vectors: int,
) -> tuple[pa.Table, pa.Table]:
    """Build routing tables that map query cells to groups and groups to candidate data cells.

    `pivot_dists` holds the pairwise pivot distances, and row j of `nearest_dists` the k + 1
    smallest distances to the pivot in data cell j. By the triangle inequality, every query in cell
    i has k + 1 vectors within `search_radius[i]`. A vector closer to its own pivot than `least_gap`
    is outside the search radius of every query in the group and can be pruned.
    """
    n = nearest_dists.shape[1]
    bounds = (
        np.partition((row[:, None] + nearest_dists).ravel(), n - 1)
        for row in pivot_dists
    )
    search_radius = queries.radius + np.array([bound[n - 1] for bound in bounds])
    min_dists = (
        pivot_dists - (queries.radius + search_radius + _DISTANCE_TOLERANCE)[:, None]
    )

    query_routes, data_routes = [], []
    pending = np.flatnonzero(queries.size)
    while len(pending):
        pending = pending[np.argsort(pivot_dists[pending[0], pending], kind="stable")]
        n_cells = max(
            1, np.searchsorted(np.cumsum(queries.size[pending]), tile_queries, "right")
        )
        query_cells, pending = pending[:n_cells], pending[n_cells:]
        min_dist = min_dists[query_cells].min(axis=0)
        data_cells = np.flatnonzero((data.size > 0) & (data.radius >= min_dist))
        tiling = {
            "group": int(query_cells[0]),
            "query_parts": math.ceil(queries.size[query_cells].sum() / tile_queries),
            "data_parts": math.ceil(data.size[data_cells].sum() / tile_vectors),
        }
        query_routes += [{"cell": cell} | tiling for cell in query_cells.tolist()]
        data_routes += [
            {"cell": j, "least_gap": min_dist[j]} | tiling for j in data_cells.tolist()
        ]
    return pa.Table.from_pylist(query_routes), pa.Table.from_pylist(data_routes)


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float | None) -> np.ndarray:
    """Map vectors onto the unit sphere by scaling them and appending a coordinate.

    For data, `radius` is an upper bound on the norms. For queries it is None, and the vectors are
    normalized with an extra coordinate of zero.
    """
    sq_norms = np.square(vectors, dtype=float).sum(axis=1, keepdims=True)
    if radius is None:
        return np.hstack(
            [vectors / np.sqrt(np.maximum(sq_norms, 1)), np.zeros_like(sq_norms)]
        )
    return np.hstack([vectors, np.sqrt(np.maximum(radius**2 - sq_norms, 0))]) / radius


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(
        axis=1
    )
    return np.sqrt(np.maximum(sq_norm_sums - 2 * points @ pivots.T, 0))


def _assign_cells(
    vectors: DataFrame, pivots: np.ndarray, radius: float | None
) -> DataFrame:
    """Add each vector's nearest pivot as `cell` and its distance to that pivot as `gap`."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dists = _pairwise_distances(
                _lift_to_unit_sphere(to_matrix(batch["vector"]), radius), pivots
            )
            assigned = batch.append_column("cell", pa.array(dists.argmin(axis=1)))
            yield assigned.append_column("gap", pa.array(dists.min(axis=1)))

    return vectors.mapInArrow(
        assign, "vec_id long, vector array<long>, cell long, gap double"
    )


def _summarize_cells(assigned: DataFrame, n_pivots: int) -> CellStats:
    stats = CellStats(np.zeros(n_pivots, np.int64), np.zeros(n_pivots))
    for cell, size, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("gap")).collect()
    ):
        stats.size[cell], stats.radius[cell] = size, radius
    return stats


def _smallest_pivot_distances(
    assigned: DataFrame, count: int, n_pivots: int
) -> np.ndarray:
    """Return the `count` smallest distances to the pivot in each cell, padded with infinity."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("gap"))
    ranked = assigned.select("cell", rank.alias("place"), "gap").filter(
        F.col("place") <= count
    )
    nearest_dists = np.full((n_pivots, count), np.inf)
    for cell, position, dist in ranked.collect():
        nearest_dists[cell, position - 1] = dist
    return nearest_dists


def _top_k_in_tile(k: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    """Return each query's top `k` matches in a tile, with a binary key that sorts by exact score."""
    matches = [np.empty((3, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        ids = data["vec_id"].to_numpy()
        vectors = to_matrix(data["vector"])
        for batch in queries.to_batches(max(1, _SCORES_PER_BATCH // len(data))):
            query_ids = batch["vec_id"].to_numpy()
            scores = _inner_products(to_matrix(batch["vector"]), vectors)
            sentinel = scores.min() - 1
            scores[query_ids[:, None] == ids] = sentinel
            cutoff_index = max(0, len(ids) - k)
            cutoff = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
            above = scores > cutoff
            tied = (scores == cutoff) & (cutoff > sentinel)
            remaining_slots = k - above.sum(axis=1, keepdims=True)
            rows, columns = np.nonzero(
                above | (tied & (tied.cumsum(axis=1) <= remaining_slots))
            )
            matches.append(
                np.stack([query_ids[rows], ids[columns], scores[rows, columns]])
            )
    match_query_ids, match_vec_ids, exact_scores = np.hstack(matches).tolist()
    int64_scores = [score if score in _INT64_RANGE else None for score in exact_scores]
    offset = 1 << (8 * _SORT_KEY_BYTES - 1)
    sort_keys = [
        (score + offset).to_bytes(_SORT_KEY_BYTES, "big") for score in exact_scores
    ]
    arrays = [
        pa.array(col, pa.int64())
        for col in (match_query_ids, match_vec_ids, int64_scores)
    ]
    return pa.table(
        [*arrays, pa.array(sort_keys, pa.binary())],
        ["query_id", "vec_id", "score", "sort_key"],
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer vectors.

    Doubles multiply much faster than integers, and are exact while sums stay under 2**53. Only the
    sums that could overflow a long fall back to Python's arbitrary-precision integers.
    """
    if (
        int(np.abs(queries).max()) * int(np.abs(vectors).max()) * vectors.shape[1]
        < 2**53
    ):
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    scores = queries @ vectors.T
    may_overflow = (
        np.abs(queries).astype(float) @ np.abs(vectors).astype(float).T >= 2.0**62
    )
    if may_overflow.any():
        scores = scores.astype(object)
        vectors = vectors.astype(object)
        for i in np.flatnonzero(may_overflow.any(axis=1)):
            scores[i, may_overflow[i]] = vectors[may_overflow[i]] @ queries[i].astype(
                object
            )
    return scores
