"""Assemble the boundary segments of a region into valid polygons."""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from planara.kernels.arrays import (
    Segments,
    cross,
    make_list_array,
    expand_ranges,
    mark_run_starts,
    make_struct_array,
    sum_by_row,
)
from planara.kernels.cutting import FIRST, SECOND, split_segments
from planara.kernels.exact import side

REGION_TYPE = (
    "struct<polygons: array<array<array<struct<x: double, y: double>>>>, area: double>"
)

# Nearly all rows converge immediately. Slivers near an axis, where doubles are very dense, can take dozens of passes.
_MAX_NODING_PASSES = 1000
_ANGLE_ERROR = 1e-12


class _Rings(NamedTuple):
    """The ordered ``edges`` of all rings, each edge's ``ring``, and each ring's ``first`` and ``last`` edge index."""

    edges: Segments
    ring: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def edges_of(self, ring: int) -> Segments:
        return self.edges.take(np.arange(self.first[ring], self.last[ring] + 1))


def trace(boundary: Segments, n_rows: int) -> pa.StructArray:
    """Build each row's ``polygons`` and ``area`` from boundary segments that have the interior on their left.

    The resulting rings never touch themselves, and collinear vertices are removed.
    """
    rings = _trace_rings(_node_segments(boundary))
    (row, vertex, next_vertex), ring, first, last = rings
    prev_vertex = np.roll(vertex, 1)
    prev_vertex[first] = vertex[last]
    turns = side(prev_vertex, vertex, next_vertex)
    # The turn at a ring's leftmost vertex gives its orientation: a left turn (counterclockwise) indicates a shell.
    orientation = turns[np.lexsort((vertex.imag, vertex.real, ring))[first]]
    area = np.abs(
        sum_by_row(
            ring,
            cross(vertex - vertex[first][ring], next_vertex - vertex[first][ring]) / 2,
            len(first),
        )
    )
    shell = _assign_shells(rings, orientation, area)

    ring_order = np.lexsort((orientation < 0, shell))
    ring_order = ring_order[shell[ring_order] >= 0]
    n_corners = np.bincount(ring[turns != 0], minlength=len(first))
    range_ids, offset = expand_ranges(
        np.zeros(len(ring_order), int), n_corners[ring_order] + 1
    )
    corners = vertex[turns != 0][
        (np.cumsum(n_corners) - n_corners)[ring_order][range_ids]
        + offset % n_corners[ring_order][range_ids]
    ]
    closed_rings = make_list_array(
        make_struct_array(x=corners.real, y=corners.imag), range_ids, len(ring_order)
    )
    is_shell = orientation[ring_order] > 0
    row = row[first[ring_order]]
    polygons = make_list_array(closed_rings, np.cumsum(is_shell) - 1, is_shell.sum())
    return make_struct_array(
        polygons=make_list_array(polygons, row[is_shell], n_rows),
        area=sum_by_row(row, (orientation * area)[ring_order], n_rows),
    )


def _node_segments(boundary: Segments) -> Segments:
    """Node the boundary so that its segments intersect only at their endpoints.

    Rounding an intersection to the nearest doubles slightly shifts an edge that is not axis-aligned, which can move
    it across a nearby vertex. Such rows are split repeatedly until they converge.
    """
    direction = boundary.end - boundary.start
    converged = []
    pending_rows = boundary.row[(direction.real != 0) & (direction.imag != 0)]
    for _ in range(_MAX_NODING_PASSES):
        if not len(pending_rows):
            break
        is_pending = np.isin(boundary.row, pending_rows)
        converged.append(boundary.take(~is_pending))
        sub_edges = split_segments(boundary.take(is_pending))
        boundary = sub_edges.border_of(FIRST)
        pending_rows = sub_edges.row[sub_edges.start != sub_edges.edge_low]
    if len(pending_rows):
        raise ArithmeticError(
            f"a border still crosses itself after {_MAX_NODING_PASSES} cuts"
        )
    return Segments(*map(np.concatenate, zip(boundary, *converged)))


def _trace_rings(boundary: Segments) -> _Rings:
    """Trace rings by linking each segment to the outgoing segment that makes the sharpest left turn."""
    row, start, end = boundary
    outgoing = _argsort_by_node_and_angle(boundary)
    incoming = _argsort_by_node_and_angle(Segments(row, end, start))
    node = np.cumsum(mark_run_starts(row[outgoing], start[outgoing])) - 1
    first = np.searchsorted(node, node)
    degree = np.bincount(node)[node]
    # Incoming and outgoing segments alternate around a node, so it is enough to know which kind comes first.
    is_incoming_first = _has_smaller_angle(
        start[outgoing], start[incoming[first]], end[outgoing[first]]
    )
    successors = np.empty(len(row), int)
    successors[np.argsort(outgoing)[incoming]] = (
        first + (np.arange(len(row)) - first - is_incoming_first) % degree
    )

    cycles = list(_iter_cycles(successors.tolist(), node.tolist()))
    sizes = np.array([len(cycle) for cycle in cycles], int)
    edges = boundary.take(outgoing[np.fromiter(chain.from_iterable(cycles), int)])
    return _Rings(
        edges,
        np.repeat(np.arange(len(cycles)), sizes),
        np.cumsum(sizes) - sizes,
        np.cumsum(sizes) - 1,
    )


def _argsort_by_node_and_angle(segments: Segments) -> np.ndarray:
    """Return the indices that sort segments by row, then start point, then counterclockwise angle."""
    row, start, end = segments
    order = np.lexsort((np.angle(end - start), start.imag, start.real, row))
    non_first = np.flatnonzero(~mark_run_starts(row[order], start[order]))
    while len(
        inversions := non_first[
            _has_smaller_angle(
                start[order[non_first]],
                end[order[non_first]],
                end[order[non_first - 1]],
            )
        ]
    ):
        swap_idx = inversions[np.diff(inversions, prepend=-2) > 1]
        order[swap_idx], order[swap_idx - 1] = order[swap_idx - 1], order[swap_idx]
    return order


def _has_smaller_angle(origin: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether ``a`` has a smaller polar angle than ``b`` around ``origin``."""
    angle_diff = np.angle(b - origin) - np.angle(a - origin)
    return (
        np.where(np.abs(angle_diff) < _ANGLE_ERROR, side(origin, a, b), angle_diff) > 0
    )


def _iter_cycles(successors: list[int], start_nodes: list[int]) -> Iterator[list[int]]:
    """Traverse the successor links and yield a cycle whenever the path revisits a node."""
    unvisited = [True] * len(successors)
    for segment in range(len(successors)):
        path, path_index_by_node = [], {}
        while unvisited[segment]:
            unvisited[segment] = False
            path_index_by_node[start_nodes[segment]] = len(path)
            path.append(segment)
            segment = successors[segment]
            if (
                cycle_start := path_index_by_node.get(start_nodes[segment])
            ) is not None:
                yield path[cycle_start:]
                while len(path) > cycle_start:
                    del path_index_by_node[start_nodes[path.pop()]]


def _assign_shells(
    rings: _Rings, orientation: np.ndarray, area: np.ndarray
) -> np.ndarray:
    """Return each ring's shell: itself if counterclockwise, else the smallest enclosing one; -1 if it has no area."""
    shell = np.where(orientation > 0, np.arange(len(orientation)), -1)
    holes = np.flatnonzero(orientation < 0)
    if not len(holes):
        return shell
    row = rings.edges.row[rings.first]
    vertices = rings.edges.start
    extents = np.maximum.reduceat(
        [vertices.real, vertices.imag, -vertices.real, -vertices.imag],
        rings.first,
        axis=1,
    )

    def contains_hole(ring: int, hole: int) -> bool:
        sub_edges = split_segments(rings.edges_of(ring), rings.edges_of(hole))
        return (sub_edges.left[sub_edges.along == SECOND] & FIRST).any()

    for hole, low, high in zip(
        holes,
        np.searchsorted(row, row[holes]),
        np.searchsorted(row, row[holes], "right"),
    ):
        box_contains_hole = (extents[:, low:high] >= extents[:, [hole]]).all(axis=0)
        candidates = sorted(
            low + np.flatnonzero(box_contains_hole & (orientation[low:high] > 0)),
            key=area.__getitem__,
        )
        if not candidates:
            raise ArithmeticError(
                f"the hole at {vertices[rings.first[hole]]} lies in no shell"
            )
        shell[hole] = next(
            ring
            for ring in candidates
            if ring == candidates[-1] or contains_hole(ring, hole)
        )
    return shell
