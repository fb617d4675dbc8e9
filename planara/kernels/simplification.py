"""Douglas-Peucker (1973) line simplification, vectorized over one recursion level at a time."""

import numpy as np
import pyarrow as pa

from planara.kernels.arrays import (
    make_list_array,
    expand_ranges,
    mark_run_starts,
    unpack,
)


def find_retained_vertices(paths: pa.Array, tolerance: float) -> pa.ListArray:
    """Return the vertex indices to retain per path so that all others are within ``tolerance`` of their segment."""
    row, vertices = unpack(paths, ("x", "y"))
    is_path_start = mark_run_starts(row)
    is_path_end = np.roll(is_path_start, -1)
    is_retained = is_path_start | is_path_end
    first = np.flatnonzero(is_path_start)
    last = np.flatnonzero(is_path_end)
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        span, interior = expand_ranges(first + 1, last - first - 1)
        distance = _distance_to_segment(
            vertices[interior], vertices[first][span], vertices[last][span]
        )
        max_distance = np.maximum.reduceat(
            distance, np.flatnonzero(mark_run_starts(span))
        )
        max_idx = np.flatnonzero(distance == max_distance[span])
        farthest = interior[max_idx[mark_run_starts(span[max_idx])]]
        needs_split = max_distance > tolerance * (1 - 1e-9)
        is_retained[farthest[needs_split]] = True
        first = np.append(first[needs_split], farthest[needs_split])
        last = np.append(farthest[needs_split], last[needs_split])
    indices = np.flatnonzero(is_retained) - np.searchsorted(row, row[is_retained])
    return make_list_array(
        pa.array(indices.astype(np.int32)), row[is_retained], len(paths)
    )


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    direction, offset = end - start, point - start
    t = np.divide(
        offset, direction, out=np.zeros_like(offset), where=direction != 0
    ).real
    return np.nan_to_num(np.abs(offset - t.clip(0, 1) * direction), nan=np.inf)
