"""Traverse child-to-parent chains of arbitrary depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courseline.operators.skew import salted_join
from courseline.sources.scratch import Scratch


def find_chain_roots(
    edges: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return each node's `root` and `depth`, given acyclic edges (`keys`, `node`, `parent`).

    Uses pointer jumping: each pass doubles the distance covered, so a chain of a thousand edges
    takes ten passes. Every pass is staged to truncate the query plan.
    """
    ancestors = scratch.stage(
        edges.selectExpr(*keys, "node", "parent AS root", "1 AS depth")
    )
    max_depth = 1
    while not ancestors.filter(f"depth >= {max_depth}").isEmpty():
        next_hops = ancestors.selectExpr(
            *keys, "node AS root", "root AS next_root", "depth AS next_depth"
        )
        ancestors = scratch.stage(
            salted_join(ancestors, next_hops, [*keys, "root"], "left").selectExpr(
                *keys,
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
            )
        )
        max_depth *= 2
    return ancestors
