"""Cover trees and dual-tree traversal over unit vectors, using angular distance."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tramlake.llm.arrays import ranges

# Well above the rounding error of any angle here. Bounds this close to the threshold are inconclusive.
TOLERANCE = 1e-6
_PAIR_BATCH_SIZE = 1 << 19


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def greedy_net(
    points: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select centres by farthest-first traversal from the first point, until all points are within ``radius`` of one.

    Return at most ``max_centres`` centres and, for each point, the index of its nearest centre and the angle to it.
    """
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    cosine = points @ points[0]
    while len(centres) < max_centres and cosine[farthest := cosine.argmin()] < math.cos(
        radius
    ):
        new_cosine = points @ points[farthest]
        nearest[new_cosine > cosine] = len(centres)
        np.maximum(cosine, new_cosine, out=cosine)
        centres.append(farthest)
    return centres, nearest, angles(cosine)


class CoverTree(NamedTuple):
    """A cover tree where node ``n`` spans ``size[n]`` points from ``start[n]``, all within ``radius[n]`` of the first.

    Level ``i`` has covering radius ``pi / 2**i``, and siblings are separated by more than that. The first child
    inherits its parent's centre, levels with no split are skipped, and a leaf holds one point and is its own child.
    Node 0 is the root. ``order`` maps each point to its input row.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return ranges(self.first_child[nodes], self.child_count[nodes])[1]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-point ``values`` over each node's subtree."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self.start + self.size] - prefix_sums[self.start]


def _split_node(
    points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a node, returning the point order (grouped by child, centre first) and the child sizes and radii."""
    if radius <= TOLERANCE:
        return (
            np.arange(len(points)),
            np.ones(len(points), np.int64),
            np.zeros(len(points)),
        )
    level = math.floor(math.log2(math.pi / radius) + 0.01) + 1
    centres, nearest, angle = greedy_net(points, math.pi / 2**level, len(points))
    if len(centres) == 1:
        return _split_node(points, 0)
    angle[centres] = -1
    order = np.lexsort((angle, nearest))
    sizes = np.bincount(nearest)
    return order, sizes, np.maximum(angle[order[np.cumsum(sizes) - 1]], 0)


def build_tree(points: np.ndarray) -> CoverTree:
    order = np.arange(len(points))
    nodes = [(0, len(points), float(angles(points[1:] @ points[0]).max(initial=0)))]
    child_ranges = []
    for node, (start, size, radius) in enumerate(nodes):
        if size == 1:
            child_ranges.append((node, 1))
            continue
        point_ids = order[start : start + size]
        child_order, sizes, radii = _split_node(points[point_ids], radius)
        point_ids[:] = point_ids[child_order]
        child_ranges.append((len(nodes), len(sizes)))
        nodes.extend(
            zip(
                (start + np.cumsum(sizes) - sizes).tolist(),
                sizes.tolist(),
                radii.tolist(),
            )
        )
    return CoverTree(
        points[order],
        order,
        *map(np.array, zip(*nodes)),
        *map(np.array, zip(*child_ranges)),
    )


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys[:, None], np.split(values[order], starts[1:]))


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all have cosine similarity of at least ``min_cosine``.

    Each matching point pair is covered exactly once. The dual-tree traversal prunes a node pair if the distance
    between its centres exceeds the threshold plus both covering radii, and accepts it without descending further
    if the distance is below the threshold minus both radii.
    """
    max_angle = math.acos(min_cosine)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        rows, columns = stack.pop()
        if len(rows) > 1 and len(rows) * len(columns) > _PAIR_BATCH_SIZE:
            stack += [(half, columns) for half in np.array_split(rows, 2)]
            continue
        cosines = left.points[left.start[rows]] @ right.points[right.start[columns]].T
        upper_bound = (
            max_angle + TOLERANCE + left.radius[rows] + right.radius[columns].max()
        )
        in_range = np.flatnonzero(
            cosines >= np.where(upper_bound < math.pi, np.cos(upper_bound), -2)[:, None]
        )
        a, b, cosine = (
            rows[in_range // len(columns)],
            columns[in_range % len(columns)],
            cosines.ravel()[in_range],
        )

        distance = angles(cosine)
        radii = left.radius[a] + right.radius[b]
        a_is_leaf = left.size[a] == 1
        both_leaves = a_is_leaf & (right.size[b] == 1)
        is_close = np.where(
            both_leaves, cosine >= min_cosine, distance + radii <= max_angle - TOLERANCE
        )
        if is_close.any():
            yield a[is_close], b[is_close]

        undecided = (
            ~is_close & ~both_leaves & (distance - radii <= max_angle + TOLERANCE)
        )
        split_both, split_right = undecided & ~a_is_leaf, undecided & a_is_leaf
        stack += [
            (left.children(node), right.children(others))
            for node, others in _group_by_key(a[split_both], b[split_both])
        ]
        stack += [
            (others, right.children(node))
            for node, others in _group_by_key(b[split_right], a[split_right])
        ]
