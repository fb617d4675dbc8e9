"""Split the edges of two shapes at every intersection and label each sub-edge with the shapes on either side.

The left label at an edge's lower endpoint is computed by ray casting. From there it changes only where another
edge crosses. Both steps use exact orientation tests, so shared boundaries and touching vertices need no special
handling.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from planara.kernels.arrays import (
    Segments,
    expand_ranges,
    mark_run_starts,
    sum_by_row,
    unpack_edges,
)
from planara.kernels.exact import intersection_point, side

FIRST, SECOND, BOTH = 1, 2, 3

_PAIR_BATCH_SIZE = 1 << 18
_AT_LOW_END, _BETWEEN_ENDS, _AT_HIGH_END = range(3)


class SubEdges(NamedTuple):
    """Edges split at intersections. ``left``, ``right`` and ``along`` are bitmasks of the shapes FIRST and SECOND."""

    row: np.ndarray
    edge_low: np.ndarray
    edge_high: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: (
        np.ndarray
    )  # shapes whose interior is immediately left of the sub-edge when it is directed upward
    right: np.ndarray
    along: np.ndarray  # shapes with an edge that overlaps the sub-edge
    n_in_first: (
        np.ndarray
    )  # number of occurrences of the parent edge in the first shape
    leading: (
        np.ndarray
    )  # true for exactly one sub-edge in each group of coincident sub-edges
    touched: (
        np.ndarray
    )  # whether the sub-edge starts where an edge of the other shape intersects its parent edge

    def held_by(self) -> np.ndarray:
        return self.left | self.right | self.along

    def border_of(self, shape_mask: int) -> Segments:
        """Return the sub-edges labeled ``shape_mask`` on exactly one side, oriented with that side on the left."""
        upward = self.left == shape_mask
        start = np.where(upward, self.start, self.end)
        end = np.where(upward, self.end, self.start)
        return Segments(self.row, start, end).take(
            self.leading & (upward != (self.right == shape_mask)) & (start != end)
        )


class _Edges(NamedTuple):
    row: np.ndarray
    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    is_distinct: np.ndarray  # false for a duplicate of the previous edge


class _Events(NamedTuple):
    """State changes at positions along edges. Fields that are constant across all events may be scalars."""

    edge: np.ndarray
    position: np.ndarray
    place: np.ndarray | int
    flips: np.ndarray | int = 0
    n_first: np.ndarray | int = 0
    n_second: np.ndarray | int = 0
    n_earlier: np.ndarray | int = 0
    touches: np.ndarray | int = 0


def split_edges(*shapes: pa.Array) -> SubEdges:
    """Split each row's one or two shapes, given as lists of runs, into sub-edges."""
    return split_segments(*map(unpack_edges, shapes))


def split_segments(*shapes: Segments) -> SubEdges:
    """Split each row's one or two shapes into sub-edges. Identical edges within a row are deduplicated.

    The first and last sub-edge of an edge are kept even if rounding reduces them to zero length.
    """
    edges = _sort_edges(shapes)
    # A ray cast from just left of an edge crosses the edge itself, unless the edge is horizontal.
    left_at_low = edges.shape * (edges.low.imag < edges.high.imag)
    intersections = [
        events
        for pairs in _sweep_candidate_pairs(edges, left_at_low)
        for events in _find_intersection_events(edges, *pairs, left_at_low)
    ]
    subjects = np.flatnonzero(edges.is_distinct)
    start_events, end_events = _find_overlap_events(edges, subjects, subjects)
    return _build_sub_edges(
        edges,
        [
            start_events._replace(flips=left_at_low[subjects]),
            end_events,
            *intersections,
        ],
    )


def contains_degenerate_edges(polygons: pa.Array, shapes: pa.Array) -> np.ndarray:
    """Return whether each polygon covers all zero-length edges of its shape, which :func:`split_edges` drops."""
    point_row, points, ends = _orient_upward(unpack_edges(shapes))
    point_row = point_row[points == ends]
    points = points[points == ends]
    row, low, high = _orient_upward(unpack_edges(polygons))
    first_edge = np.searchsorted(row, point_row)
    point_idx, edge_idx = expand_ranges(
        first_edge, np.searchsorted(row, point_row, "right") - first_edge
    )
    point = points[point_idx]
    low = low[edge_idx]
    high = high[edge_idx]
    sides = side(low, high, point)
    on_edge = (sides == 0) & ~_is_lower(point, low) & ~_is_lower(high, point)
    ray_hit = (sides > 0) & (low.imag <= point.imag) & (point.imag < high.imag)
    is_covered = (sum_by_row(point_idx, on_edge, len(points)) > 0) | (
        sum_by_row(point_idx, ray_hit, len(points)) % 2 == 1
    )
    return sum_by_row(point_row, ~is_covered, len(polygons)) == 0


def _orient_upward(edges: Segments) -> Segments:
    row, start, end = edges
    is_upward = _is_lower(start, end)
    return Segments(
        row, np.where(is_upward, start, end), np.where(is_upward, end, start)
    )


def _sort_edges(shapes: tuple[Segments, ...]) -> _Edges:
    oriented = list(map(_orient_upward, shapes))
    row, low, high = (np.concatenate(parts) for parts in zip(*oriented))
    shape = np.repeat(
        np.array([FIRST, SECOND][: len(shapes)], np.int8),
        [len(part[0]) for part in oriented],
    )
    order = np.lexsort((high.real, high.imag, low.real, low.imag, row))
    order = order[low[order] != high[order]]
    row = row[order]
    low = low[order]
    high = high[order]
    return _Edges(row, shape[order], low, high, mark_run_starts(row, low, high))


def _sweep_candidate_pairs(
    edges: _Edges, left_at_low: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sweep edge pairs with overlapping y-ranges in bounded batches, and yield those whose bounding boxes intersect.

    An edge entirely to the right of another only affects that edge's ray cast, so ``left_at_low`` is updated in place.
    """
    min_y = edges.low.imag.copy()
    max_y = edges.high.imag.copy()
    min_x = np.minimum(edges.low.real, edges.high.real)
    max_x = np.maximum(edges.low.real, edges.high.real)
    next_idx = np.arange(len(min_y)) + 1
    n_candidates = (
        np.searchsorted(edges.row + 1j * min_y, edges.row + 1j * max_y, "right")
        - next_idx
    )
    batch_starts = np.flatnonzero(
        mark_run_starts(np.cumsum(n_candidates) // _PAIR_BATCH_SIZE)
    )
    for batch in np.split(next_idx - 1, batch_starts[1:]):
        range_ids, upper = expand_ranges(next_idx[batch], n_candidates[batch])
        subject = np.append(batch[range_ids], upper)
        other = np.append(upper, batch[range_ids])
        is_right = min_x[other] > max_x[subject]
        ray_hit = (
            is_right
            & (min_y[other] <= min_y[subject])
            & (min_y[subject] < max_y[other])
        )
        np.bitwise_xor.at(left_at_low, subject[ray_hit], edges.shape[other[ray_hit]])
        is_left = np.roll(is_right, len(upper))
        candidates = np.flatnonzero(~is_right & ~is_left & edges.is_distinct[subject])
        yield subject[candidates], other[candidates]


def _find_intersection_events(
    edges: _Edges, subject: np.ndarray, other: np.ndarray, left_at_low: np.ndarray
) -> list[_Events]:
    """Return the events that candidate edges cause on each subject, and record their ray hits in ``left_at_low``."""
    a, b, c, d = (
        edges.low[subject],
        edges.high[subject],
        edges.low[other],
        edges.high[other],
    )
    side_a, side_b = side(c, d, a), side(c, d, b)
    ray_hit = (
        (c.imag <= a.imag)
        & (a.imag < d.imag)
        & (np.where(side_a == 0, side_b, side_a) >= 0)
    )
    np.bitwise_xor.at(left_at_low, subject[ray_hit], edges.shape[other[ray_hit]])
    collinear = (side_a == 0) & (side_b == 0)
    overlaps = _find_overlap_events(edges, subject[collinear], other[collinear])

    straddling = np.flatnonzero(side_a * side_b < 0)
    subject, other, a, b, c, d = (
        values[straddling] for values in (subject, other, a, b, c, d)
    )
    side_c, side_d = side(a, b, c), side(a, b, d)
    position = np.where(side_c == 0, c, d)
    crosses = side_c * side_d < 0
    intersects = side_c * side_d <= 0
    position[crosses] = intersection_point(
        a[crosses], b[crosses], c[crosses], d[crosses]
    )
    flips = edges.shape[other] * ((side_c > 0) != (side_d > 0))
    touches = edges.shape[other] != edges.shape[subject]
    return [
        *overlaps,
        _Events(
            subject[intersects],
            position[intersects],
            _BETWEEN_ENDS,
            flips[intersects],
            touches=touches[intersects],
        ),
    ]


def _find_overlap_events(
    edges: _Edges, subject: np.ndarray, other: np.ndarray
) -> list[_Events]:
    """Return the events where collinear edges start and stop overlapping each subject edge."""
    low, high = edges.low[subject], edges.high[subject]
    start = np.where(_is_lower(low, edges.low[other]), edges.low[other], low)
    end = np.where(_is_lower(edges.high[other], high), edges.high[other], high)
    overlap = np.flatnonzero(_is_lower(start, end))
    subject, other, low, high, start, end = (
        values[overlap] for values in (subject, other, low, high, start, end)
    )
    counts = np.array(
        [edges.shape[other] == FIRST, edges.shape[other] == SECOND, other < subject],
        np.int8,
    )
    return [
        _Events(
            subject,
            start,
            np.where(start == low, _AT_LOW_END, _BETWEEN_ENDS),
            0,
            *counts
        ),
        _Events(
            subject,
            end,
            np.where(end == high, _AT_HIGH_END, _BETWEEN_ENDS),
            0,
            *-counts
        ),
    ]


def _is_lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.where(a.imag == b.imag, a.real < b.real, a.imag < b.imag)


def _argsort_events(edges: _Edges, events: _Events) -> np.ndarray:
    """Return the event order along each edge. Most events are at endpoints, so only the rest are sorted by position."""
    order = np.arange(len(events.edge))
    interior = np.flatnonzero(events.place == _BETWEEN_ENDS)
    edge = events.edge[interior]
    position = events.position[interior]
    x_direction = np.where(edges.high[edge].real < edges.low[edge].real, -1, 1)
    order[interior] = interior[np.lexsort((position.real * x_direction, position.imag))]
    return order[np.argsort((3 * events.edge + events.place)[order], kind="stable")]


def _build_sub_edges(edges: _Edges, batches: list[_Events]) -> SubEdges:
    """Build labeled sub-edges by sorting the events along each edge and accumulating their state changes."""
    events = _Events(
        *(
            np.concatenate(field)
            for field in zip(*(np.broadcast_arrays(*batch) for batch in batches))
        )
    )
    order = _argsort_events(edges, events)
    events = _Events(*(field[order] for field in events))

    is_edge_start = mark_run_starts(events.edge)
    start_idx = np.flatnonzero(
        (mark_run_starts(events.position, events.place) & ~is_edge_start)[1:]
    )
    parity = np.bitwise_xor.accumulate(events.flips)
    parity_before_edge = (parity ^ events.flips)[is_edge_start][
        np.cumsum(is_edge_start) - 1
    ]
    left = (parity ^ parity_before_edge)[start_idx]
    n_first, n_second, n_earlier, touches = (
        np.cumsum(field)[start_idx] for field in events[-4:]
    )
    edge = events.edge[start_idx]
    distinct_ids = np.cumsum(edges.is_distinct)
    return SubEdges(
        row=edges.row[edge],
        edge_low=edges.low[edge],
        edge_high=edges.high[edge],
        start=events.position[start_idx],
        end=events.position[start_idx + 1],
        left=left,
        right=left ^ (FIRST * (n_first % 2) + SECOND * (n_second % 2)),
        along=FIRST * (n_first > 0) + SECOND * (n_second > 0),
        n_in_first=np.bincount(distinct_ids, edges.shape == FIRST)[distinct_ids[edge]],
        leading=n_earlier == 0,
        touched=np.diff(touches, prepend=0) > 0,
    )
