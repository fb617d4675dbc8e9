"""A balanced k-d tree that processes a batch of queries one level at a time. Points are arrays of shape (2, n)."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from planara.kernels.arrays import expand_ranges, mark_run_starts

_MIN_LEAF_SIZE = 6


class PointTree(NamedTuple):
    """The splitting line and bounding box of each node. The root is node 1; node n has children 2n and 2n + 1."""

    depth: int
    axis: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def n_leaves(self) -> int:
        return 1 << self.depth

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> tuple["PointTree", np.ndarray]:
        """Build ``depth`` levels of median splits on each node's longer axis. Also return the point order by leaf."""
        n_points = points.shape[1]
        axis, split, order = (
            np.zeros(1 << depth, int),
            np.zeros(1 << depth),
            np.arange(n_points),
        )

        def compute_boxes(level: int) -> list[np.ndarray]:
            starts = _get_node_offsets(n_points, level)[:-1]
            return [
                ufunc.reduceat(points[:, order], starts, axis=1)
                for ufunc in (np.minimum, np.maximum)
            ]

        for level in range(depth):
            nodes, (low, high) = np.arange(1 << level, 2 << level), compute_boxes(level)
            axis[nodes] = np.argmax(high - low, axis=0)
            node = np.repeat(nodes, np.diff(_get_node_offsets(n_points, level)))
            order = order[np.lexsort((points[axis[node], order], node))]
            split[nodes] = points[
                axis[nodes], order[_get_node_offsets(n_points, level + 1)[1::2]]
            ]
        return cls(depth, axis, split, *_build_node_boxes(*compute_boxes(depth))), order

    @classmethod
    def of_boxes(
        cls, n_leaves: int, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "PointTree":
        """Build a tree from the given leaves' boxes, with all others empty. It only supports :meth:`leaves_within`."""
        depth = (n_leaves - 1).bit_length()
        all_low = np.full((2, 1 << depth), np.inf)
        all_high = np.full((2, 1 << depth), -np.inf)
        all_low[:, leaves], all_high[:, leaves] = low, high
        return cls(
            depth, np.empty(0, int), np.empty(0), *_build_node_boxes(all_low, all_high)
        )

    def home(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each query point."""
        node = np.ones(queries.shape[1], int)
        query_idx = np.arange(queries.shape[1])
        for _ in range(self.depth):
            node = 2 * node + (queries[self.axis[node], query_idx] >= self.split[node])
        return node - self.n_leaves

    def leaves_within(
        self,
        queries: np.ndarray,
        sq_radius: np.ndarray,
        any_leaf_suffices: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) pairs where the leaf's box is within the query's squared search radius.

        If any single leaf has enough points to answer a query, set ``any_leaf_suffices`` to tighten the radius to the
        farthest corner of each visited box.
        """
        query = np.arange(queries.shape[1])
        node = np.ones(queries.shape[1], int)
        sq_radius = sq_radius.copy()
        for _ in range(self.depth):
            query = np.repeat(query, 2)
            node = np.add.outer(2 * node, [0, 1]).ravel()
            coords = queries.take(query, axis=1)
            below = self.low.take(node, axis=1) - coords
            above = coords - self.high.take(node, axis=1)
            if any_leaf_suffices:
                np.minimum.at(sq_radius, query, _squared_norm(np.minimum(below, above)))
            in_range = (
                _squared_norm(np.maximum(below, above).clip(min=0)) <= sq_radius[query]
            )
            query, node = query[in_range], node[in_range]
        return query, node - self.n_leaves


def build_knn_search(
    points: np.ndarray, k: int
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build a k-nearest-neighbor search function that breaks ties by lowest point index.

    The function returns the query index, point index and squared distance of each match, sorted by query and rank.
    """
    if not points.size:
        return lambda queries: (np.empty(0, int), np.empty(0, int), np.empty(0))
    tree, order = PointTree.build(
        points, max(points.shape[1] // max(k, _MIN_LEAF_SIZE), 1).bit_length() - 1
    )
    starts = _get_node_offsets(len(order), tree.depth)
    sizes = np.diff(starts)

    def search(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        leaf_points = order[
            np.add.outer(starts[tree.home(queries)], np.arange(sizes.min()))
        ]
        sq_radius = np.sort(
            _squared_norm(points[:, leaf_points] - queries[:, :, None]), axis=1
        )[:, :k][:, -1]
        query, leaf = tree.leaves_within(queries, sq_radius, any_leaf_suffices=True)
        pair, sorted_idx = expand_ranges(starts[leaf], sizes[leaf])
        query, point = query[pair], order[sorted_idx]
        sq_distance = _squared_norm(
            points.take(point, axis=1) - queries.take(query, axis=1)
        )
        candidates = np.flatnonzero(sq_distance <= sq_radius[query])
        candidates = candidates[
            np.lexsort((point[candidates], sq_distance[candidates], query[candidates]))
        ]
        top_k = candidates[
            np.arange(len(candidates))
            - np.flatnonzero(mark_run_starts(query[candidates]))[query[candidates]]
            < k
        ]
        return query[top_k], point[top_k], sq_distance[top_k]

    return search


def _get_node_offsets(n_points: int, level: int) -> np.ndarray:
    """Return the start offset of each node's points at a level, followed by the end offset of the last node."""
    return np.arange((1 << level) + 1) * n_points >> level


def _build_node_boxes(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the bounding box corners of all nodes bottom-up from those of the leaves."""
    low, high = np.tile(low, 2), np.tile(high, 2)
    for level in reversed(range(low.shape[1].bit_length() - 2)):
        nodes = np.arange(1 << level, 2 << level)
        low[:, nodes] = np.minimum(low[:, 2 * nodes], low[:, 2 * nodes + 1])
        high[:, nodes] = np.maximum(high[:, 2 * nodes], high[:, 2 * nodes + 1])
    return low, high


def _squared_norm(offsets: np.ndarray) -> np.ndarray:
    return offsets[0] * offsets[0] + offsets[1] * offsets[1]
