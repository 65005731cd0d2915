"""Cover trees over unit vectors, with a dual-tree traversal to find all similar pairs."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from courseline.llm.arrays import bounded_slices, expand_ranges, run_starts

# Bounds are relaxed by more than a distance's rounding error, so bound checks are always safe.
DISTANCE_TOLERANCE = 1e-6

_PAIRS_PER_BATCH = 1 << 15


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """Node i covers the points `order[first[i] : first[i] + size[i]]` within `radius[i]`.

    The first point is the centre of both the node and its first child, so levels are nested. The
    children cover their parent's points within half its level's radius (a power of two) and are
    separated by more than that distance. Levels with no splits are skipped.
    """

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        order = np.arange(len(points))
        ranges, node_attrs = [(0, len(points))], []
        for first, size in ranges:
            if size == 1:
                node_attrs.append((0.0, 0, 0))
                continue
            members = order[first : first + size]
            radius, assignments = _next_level(points[members] - points[members[0]])
            member_order = np.lexsort((assignments != np.arange(size), assignments))
            members[:] = members[member_order]
            starts = run_starts(assignments[member_order])
            node_attrs.append((radius, len(ranges), len(starts)))
            ranges.extend(
                zip((first + starts).tolist(), np.diff(starts, append=size).tolist())
            )
        return cls(
            points,
            order,
            *map(np.array, zip(*ranges)),
            *map(np.array, zip(*node_attrs)),
        )

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, node) indices for all points covered by `nodes`."""
        node_idx, positions = expand_ranges(self.first[nodes], self.size[nodes])
        return self.order[positions], nodes[node_idx]

    def centres(self) -> np.ndarray:
        """Return the index of each node's centre point."""
        return self.order[self.first]


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find node pairs whose point pairs all meet the cosine `threshold`, without duplicates.

    Starting at the roots, a node pair is pruned if its covering balls are too far apart, and is
    accepted if even their maximum distance is in range. Otherwise the wider node is expanded.
    """
    max_distance = chord_distance(threshold)
    left_centres = left.points[left.centres()]
    right_centres = right.points[right.centres()]

    def visit(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cosines = _cosines(left_centres, a, right_centres, b)
        distances = chord_distance(cosines)
        radius_sums = left.radius[a] + right.radius[b]
        candidates = np.flatnonzero(
            distances - radius_sums <= max_distance + DISTANCE_TOLERANCE
        )
        a, b = a[candidates], b[candidates]
        both_leaves = (left.size[a] == 1) & (right.size[b] == 1)
        all_match = (
            distances[candidates] + radius_sums[candidates]
            <= max_distance - DISTANCE_TOLERANCE
        )
        accepted = np.where(both_leaves, cosines[candidates] >= threshold, all_match)
        if accepted.any():
            yield a[accepted], b[accepted]
        a = a[~both_leaves & ~accepted]
        b = b[~both_leaves & ~accepted]
        expand_left = (left.radius[a] >= right.radius[b]) & (left.size[a] > 1)
        for children, paired_nodes in _opened(left, a[expand_left], b[expand_left]):
            yield from visit(children, paired_nodes)
        for children, paired_nodes in _opened(right, b[~expand_left], a[~expand_left]):
            yield from visit(paired_nodes, children)

    return visit(np.zeros(1, np.int64), np.zeros(1, np.int64))


def _next_level(offsets: np.ndarray) -> tuple[float, np.ndarray]:
    """Given offsets from a node's centre, return its radius and each point's child centre."""
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    radius = math.sqrt(sq_norms.max())
    if radius < DISTANCE_TOLERANCE:
        return radius, np.arange(len(offsets))
    child_radius = 2.0 ** (math.ceil(math.log2(radius)) - 1)
    min_sq_dists = sq_norms.copy()
    assignments = np.zeros(len(offsets), np.int64)
    while min_sq_dists[farthest := min_sq_dists.argmax()] > child_radius**2:
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (offsets @ offsets[farthest])
        assignments[sq_dists < min_sq_dists] = farthest
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
    return radius, assignments


def _opened(
    tree: CoverTree, nodes: np.ndarray, paired_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in bounded_slices(tree.children[nodes], _PAIRS_PER_BATCH):
        parent_idx, children = expand_ranges(
            tree.first_child[nodes[batch]], tree.children[nodes[batch]]
        )
        yield children, paired_nodes[batch][parent_idx]


def _cosines(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine. Siblings are contiguous, so one matrix product often suffices."""
    rows = left[a.min() : a.max() + 1]
    columns = right[b.min() : b.max() + 1]
    if len(rows) * len(columns) <= 16 * len(a):
        return (rows @ columns.T)[a - a.min(), b - b.min()]
    return np.einsum("ij,ij->i", left[a], right[b])
