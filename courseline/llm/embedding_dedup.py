"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

The upper levels of each label's tree are stored as DataFrames. Spark recursively partitions each
node around sampled centres until every *cell* (leaf partition) fits in a task, pruning node pairs
whose bounding balls are too far apart at each level. A cover tree is then built for each cell, and
tasks continue the traversal within the remaining candidate cell pairs. If the vectors have no
cluster structure, few pairs are pruned and the cost is quadratic per label, but the work remains
evenly distributed and memory-bounded.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.llm.arrays import to_matrix, merge_roots, pack, unpack
from courseline.llm.components import connected_components
from courseline.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_node_pairs,
)
from courseline.llm.staging import lookup_join, workspace
from courseline.llm.vectors import distance, is_finite, norm, deduplicate_by_id
from courseline.sources.scratch import Scratch, stage

MAX_CHILDREN = 32


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    cell_size: int = 2048,
    tile_cells: int = 8,
) -> DataFrame:
    """Cluster vectors by linking all pairs with equal `label` and cosine similarity >= `threshold`.

    Returns one row per `vec_id` with `n_links` (number of direct neighbours), `component_id` (the
    smallest id in its connected component) and `kept` (whether it has that id). A task holds at
    most 2 * `tile_cells` trees of up to `cell_size` vectors at a time; neither setting affects the
    result.

    A vector has no links if its label is null, or if it is null, empty, zero or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Identical vectors are
    searched once, but every occurrence is counted. Rows with the same id are deduplicated by
    keeping the greatest, and rows with a null id are dropped. Empty input returns an empty result.
    """
    if not -1 < threshold < 1 or min(cell_size, tile_cells) < 1:
        raise ValueError(
            "threshold must lie strictly between -1 and 1, and the sizes be positive"
        )
    with workspace(embeddings.sparkSession) as scratch:
        vectors = scratch.stage(_normalize_embeddings(embeddings))
        points = scratch.stage(
            vectors.filter("unit IS NOT NULL")
            .groupBy("direction", "cell", "unit")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        edges = scratch.stage(
            _traverse_cells(points, threshold, cell_size, tile_cells, scratch)
        )
        neighbour_counts = edges.groupBy("node").agg(
            F.sum("neighbours").alias("neighbours")
        )
        node_results = scratch.stage(
            points.select("direction", "node")
            .join(neighbour_counts, "node")
            .join(connected_components(edges, scratch), "node", "left")
        )
        members = vectors.select("vec_id", "direction")
        clusters = lookup_join(members, node_results, ["direction"], "left").selectExpr(
            "vec_id",
            "coalesce(neighbours - 1, 0) AS n_links",
            "coalesce(component_id, node, vec_id) AS component_id",
        )
        return stage(clusters.withColumn("kept", F.expr("vec_id = component_id")))


def _normalize_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return each embedding's `unit` vector (null if invalid), root `cell` and a hash of both."""
    max_abs = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    is_valid = is_finite("embedding") & F.expr("largest > 0 AND label IS NOT NULL")
    scaled = F.transform("embedding", lambda x: x / F.col("largest"))
    dedup_key = F.struct("cell", "unit", F.when(F.isnull("unit"), F.col("vec_id")))
    return (
        deduplicate_by_id(embeddings, "label")
        .withColumn("largest", max_abs)
        .withColumn("scaled", F.when(is_valid, scaled))
        .withColumn("length", norm("scaled"))
        .selectExpr(
            "vec_id",
            "concat(size(scaled), ':', hex(string(label))) AS cell",
            "if(length > 0, transform(scaled, x -> x / length), NULL) AS unit",
        )
        .withColumn("direction", F.unhex(F.md5(F.to_json(dedup_key))))
    )


def _traverse_cells(
    points: DataFrame,
    threshold: float,
    cell_size: int,
    tile_cells: int,
    scratch: Scratch,
) -> DataFrame:
    """Return `node`-`parent` edges, each with a partial count of the node's `neighbours`."""
    points = points.select("cell", "node", "copies", "unit", F.lit(0.0).alias("gap"))
    pairs = points.selectExpr("cell AS left", "cell AS right").distinct()
    while True:
        oversized_cells = scratch.stage(
            points.groupBy("cell")
            .agg(F.count("*").alias("size"), F.max(F.size("unit")).alias("dimensions"))
            .filter(F.col("size") > cell_size)
        )
        dimensions = oversized_cells.agg(F.max("dimensions")).first()[0]
        if dimensions is None:
            break
        points = scratch.stage(
            _split_oversized_cells(
                points, oversized_cells, cell_size, dimensions, scratch
            )
        )
        pairs = scratch.stage(_expand_child_pairs(pairs, points, threshold))

    trees = scratch.stage(
        points.groupBy("cell").applyInArrow(
            _build_cover_tree, "cell string, tree binary"
        )
    )
    return (
        _build_tiles(pairs, tile_cells)
        .join(trees.hint("merge"), "cell")
        .groupBy("left_band", "right_band")
        .applyInArrow(
            lambda tile: _traverse_tile(tile, threshold),
            "node long, neighbours long, parent long",
        )
    )


def _build_tiles(pairs: DataFrame, tile_cells: int) -> DataFrame:
    """Return one row per tile and `cell`, listing the `partners` to compare that cell with.

    A *band* is a group of up to `tile_cells` sibling cells, and a *tile* is the set of candidate
    pairs between two bands. Each tree is shuffled once per tile, regardless of its partner count.
    """

    def band_key(cell_col: str) -> Column:
        child = F.regexp_extract(cell_col, r"/(\d+)$", 1).try_cast("int")
        parent = F.regexp_replace(cell_col, r"/\d+$", "")
        return F.concat_ws("#", parent, F.floor(child / tile_cells).cast("string"))

    return (
        pairs.withColumns(
            {"left_band": band_key("left"), "right_band": band_key("right")}
        )
        .withColumn("cell", F.explode(F.array("left", "right")))
        .groupBy("left_band", "right_band", "cell")
        .agg(F.expr("collect_set(right) FILTER (WHERE cell = left) AS partners"))
    )


def _split_oversized_cells(
    points: DataFrame,
    oversized_cells: DataFrame,
    cell_size: int,
    dimensions: int,
    scratch: Scratch,
) -> DataFrame:
    """Reassign each point in an oversized cell to the child cell with the nearest centre."""
    point_hash = F.xxhash64("cell", "node")
    n_children = F.least(F.ceil(2 * F.col("size") / cell_size), F.lit(MAX_CHILDREN))
    centres = scratch.stage(
        lookup_join(points, oversized_cells, ["cell"])
        .groupBy("cell", F.pmod(point_hash, n_children))
        .agg(F.min_by("unit", point_hash).alias("centre"))
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list("centre")).alias("centres"))
    )
    candidates = F.transform(
        "centres",
        lambda centre, child: F.struct(
            distance("unit", centre).alias("gap"),
            F.xxhash64(point_hash, child),
            child.alias("child"),
        ),
    )
    return (
        lookup_join(
            points, centres, ["cell"], "left", row_bytes=8 * dimensions * MAX_CHILDREN
        )
        .withColumn("nearest", F.array_min(candidates))
        .selectExpr(
            "cell AS parent",
            "concat_ws('/', cell, string(nearest.child)) AS cell",
            "node",
            "copies",
            "unit",
            "coalesce(nearest.gap, gap) AS gap",
        )
    )


def _expand_child_pairs(
    pairs: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Expand cell pairs by one level and prune distant ones. An unsplit cell is its own child."""
    balls = points.groupBy("parent", "cell").agg(F.min_by("unit", "gap"), F.max("gap"))
    left = balls.toDF("left", "left_child", "left_centre", "left_radius")
    right = balls.toDF("right", "right_child", "right_centre", "right_radius")
    min_distance = distance("left_centre", "right_centre") - F.expr(
        "left_radius + right_radius"
    )
    return (
        pairs.join(left, "left")
        .join(right, "right")
        .filter("left != right OR left_child <= right_child")
        .filter(
            F.expr("left_child = right_child")
            | (min_distance <= float(chord_distance(threshold)) + DISTANCE_TOLERANCE)
        )
        .selectExpr("left_child AS left", "right_child AS right")
    )


def _build_cover_tree(points: pa.Table) -> pa.Table:
    tree = CoverTree.build(to_matrix(points["unit"]))
    payload = pack(points["node"].to_numpy(), points["copies"].to_numpy(), *tree)
    return (
        points.select(["cell"]).slice(0, 1).append_column("tree", pa.array([payload]))
    )


def _traverse_tile(tile: pa.Table, threshold: float) -> pa.Table:
    trees = dict(zip(tile["cell"].to_pylist(), tile["tree"]))
    return pa.Table.from_batches(
        _link_cells(trees[left].as_py(), trees[right].as_py(), left == right, threshold)
        for left, partners in zip(trees, tile["partners"].to_pylist())
        for right in partners
    )


def _link_cells(
    left: bytes, right: bytes, is_self_join: bool, threshold: float
) -> pa.RecordBatch:
    """Count neighbours and link whole tree nodes to avoid enumerating pairs in dense clusters."""
    sides = [
        (ids, copies, CoverTree(*tree_arrays))
        for ids, copies, *tree_arrays in map(unpack, (left, right))
    ]
    ids, inverse = np.unique(
        np.concatenate([side[0] for side in sides]), return_inverse=True
    )
    id_indices = np.split(inverse, [len(sides[0][0])])
    trees = [tree for _, _, tree in sides]
    centres = [indices[tree.centres()] for indices, tree in zip(id_indices, trees)]
    weights = [_node_weights(tree, copies) for _, copies, tree in sides]
    match_counts = [np.zeros_like(weight) for weight in weights]

    roots = np.arange(len(ids))
    for a, b in find_similar_node_pairs(*trees, threshold):
        np.add.at(match_counts[0], a, weights[1][b])
        np.add.at(match_counts[1], b, weights[0][a])
        roots = merge_roots(roots, centres[0][a], centres[1][b])

    # A self-join visits every pair in both directions, so one side already has the full count.
    neighbours = np.zeros(len(ids), np.int64)
    for side in range(1 if is_self_join else 2):
        members, nodes = trees[side].members(np.flatnonzero(match_counts[side]))
        np.add.at(neighbours, id_indices[side][members], match_counts[side][nodes])
        roots = merge_roots(roots, id_indices[side][members], centres[side][nodes])
    edges = {"node": ids, "neighbours": neighbours, "parent": ids[roots]}
    return pa.record_batch(edges).filter(neighbours > 0)


def _node_weights(tree: CoverTree, copies: np.ndarray) -> np.ndarray:
    """Return the number of vectors in each node's subtree, including duplicates."""
    prefix_sums = np.r_[0, np.cumsum(copies[tree.order])]
    return prefix_sums[tree.first + tree.size] - prefix_sums[tree.first]
