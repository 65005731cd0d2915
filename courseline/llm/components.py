"""Distributed connected components, for graphs that need not fit on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.llm.arrays import coalesce_chunks, merge_roots
from courseline.llm.staging import lookup_join
from courseline.sources.scratch import Scratch

EDGES_PER_MERGE = 2_000_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` with its `component_id`, given edges between `node` and `parent` ids.

    A component is identified by its smallest id, which has no output row. Edges point from the
    larger id to the smaller. Each iteration merges every node's parents within a task, then
    replaces each parent with its own smallest parent, until every component is a star. Skew on
    `parent` is tolerated: any number of nodes may share one. A node's parents are collected into
    one row, so each upstream task should emit one edge per node, as every iteration here does.
    """
    edges = scratch.stage(
        edges.filter("node != parent").selectExpr(
            "greatest(node, parent) AS node", "least(node, parent) AS parent"
        )
    )
    while True:
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        parent_sets = scratch.stage(
            lookup_join(edges, scratch.stage(grandparents), ["parent"], "left")
            .groupBy("node")
            .agg(
                F.collect_set(F.coalesce("grandparent", "parent")).alias("parents"),
                (F.count("grandparent") > 0).alias("moved"),
            )
        )
        if parent_sets.filter("moved OR size(parents) > 1").isEmpty():
            return parent_sets.selectExpr("node", "parents[0] AS component_id")
        edges = scratch.stage(
            parent_sets.mapInArrow(_contract_edges, "node long, parent long")
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node only to the smallest node reachable in its chunk, preserving connectivity."""
    for endpoints in coalesce_chunks(map(_flatten_edges, batches), EDGES_PER_MERGE):
        ids, node_idx = np.unique(np.concatenate(endpoints), return_inverse=True)
        parents = ids[merge_roots(np.arange(len(ids)), *node_idx.reshape(2, -1))]
        yield pa.record_batch({"node": ids, "parent": parents}).filter(parents != ids)


def _flatten_edges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    parents = batch["parents"]
    nodes = np.repeat(batch["node"].to_numpy(), parents.value_lengths().to_numpy())
    return nodes, parents.flatten().to_numpy()
