"""BK-trees over 64-bit fingerprints: a child is keyed by its Hamming distance to its parent."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from courseline.llm.arrays import expand_ranges

_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 1 << 17


class BKForest(NamedTuple):
    """One BK-tree per bucket, stored in flat arrays for vectorized traversal of all trees."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    # Sorted edge keys (parent * 65 + distance), and the child node of each edge.
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Build all trees level by level. The first fingerprint on an edge becomes its child."""
        _, roots, tree_idx = np.unique(buckets, return_index=True, return_inverse=True)
        pending = np.delete(np.arange(len(buckets)), roots)
        parents = roots[tree_idx[pending]]
        edges, children = [pending[:0]], [pending[:0]]
        while len(pending):
            distances = np.bitwise_count(fingerprints[pending] ^ fingerprints[parents])
            new_edges, first, edge_idx = np.unique(
                parents * _NUM_DISTANCES + distances,
                return_index=True,
                return_inverse=True,
            )
            edges.append(new_edges)
            children.append(pending[first])
            parents = np.delete(pending[first][edge_idx], first)
            pending = np.delete(pending, first)
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(buckets, fingerprints, edges[order], children[order])

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe, node) indices within `radius`, searching the tree of each probe's bucket.

        By the triangle inequality, a probe at distance d from a node can only match in subtrees
        whose edge distance is between d - radius and d + radius.
        """
        known_buckets, roots = np.unique(self.buckets, return_index=True)
        probes = np.flatnonzero(np.isin(buckets, known_buckets))
        stack = [(probes, roots[np.searchsorted(known_buckets, buckets[probes])])]
        while stack:
            probes, nodes = stack.pop()
            distances = np.bitwise_count(
                fingerprints[probes] ^ self.fingerprints[nodes]
            )
            distances = distances.astype(np.int64)
            yield probes[distances <= radius], nodes[distances <= radius]
            min_keys = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_keys = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            first = np.searchsorted(self.edges, min_keys)
            probe_idx, edge_idx = expand_ranges(
                first, np.searchsorted(self.edges, max_keys + 1) - first
            )
            for start in range(0, len(edge_idx), _VISITS_PER_BATCH):
                batch = slice(start, start + _VISITS_PER_BATCH)
                stack.append((probes[probe_idx[batch]], self.children[edge_idx[batch]]))
