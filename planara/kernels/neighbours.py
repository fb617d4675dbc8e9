"""Find polygon pairs with intersecting bounding boxes in each row, pruning each polygon to the edges near the other."""

import numpy as np
import pyarrow as pa

from planara.kernels.arrays import (
    make_list_array,
    expand_ranges,
    make_struct_array,
    unpack,
)


def find_candidate_pairs(groups: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return each pair's row index and the runs of both polygons, given lists of polygons that are lists of runs.

    As in ``simplify_runs_for_box``, a run disjoint from the other polygon's bounding box is reduced to its endpoints.
    All boxes in a row are compared pairwise, so rows should contain few polygons.
    """
    polygons = groups.flatten()
    runs = polygons.flatten()
    (row,), (polygon_of_run,), (run_of_vertex,) = map(
        unpack, (groups, polygons, runs.field("xs"))
    )
    xs, ys = (runs.field(axis).flatten().to_numpy() for axis in ("xs", "ys"))
    run_boxes = _compute_bounding_boxes(run_of_vertex, xs, ys, len(runs))
    boxes = _compute_bounding_boxes(
        polygon_of_run[run_of_vertex], xs, ys, len(polygons)
    )
    first_run, n_runs = _get_group_ranges(polygon_of_run, len(polygons))
    first_vertex, n_vertices = _get_group_ranges(run_of_vertex, len(runs))

    def simplify_runs(subject: np.ndarray, other: np.ndarray) -> pa.Array:
        pair, run = expand_ranges(first_run[subject], n_runs[subject])
        intersects_box = _boxes_intersect(run_boxes[:, run], boxes[:, other[pair]])
        range_ids, offset = expand_ranges(
            np.zeros(len(run), int), np.where(intersects_box, n_vertices[run], 2)
        )
        vertex = (
            first_vertex[run][range_ids]
            + offset * np.where(intersects_box, 1, n_vertices[run] - 1)[range_ids]
        )
        simplified_xs, simplified_ys = (
            make_list_array(pa.array(values[vertex]), range_ids, len(run))
            for values in (xs, ys)
        )
        return make_list_array(
            make_struct_array(xs=simplified_xs, ys=simplified_ys), pair, len(subject)
        )

    next_idx = np.arange(len(row)) + 1
    left, right = expand_ranges(next_idx, np.searchsorted(row, row, "right") - next_idx)
    intersects = _boxes_intersect(boxes[:, left], boxes[:, right])
    left, right = left[intersects], right[intersects]
    return row[left], simplify_runs(left, right), simplify_runs(right, left)


def _get_group_ranges(
    group_ids: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each group."""
    counts = np.bincount(group_ids, minlength=n_groups)
    return np.cumsum(counts) - counts, counts


def _compute_bounding_boxes(
    group_ids: np.ndarray, xs: np.ndarray, ys: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return an array with rows ``minx, miny, maxx, maxy`` and one column per group of vertices."""
    low = np.full((2, n_groups), np.inf)
    high = np.full((2, n_groups), -np.inf)
    for axis, values in enumerate((xs, ys)):
        np.minimum.at(low[axis], group_ids, values)
        np.maximum.at(high[axis], group_ids, values)
    return np.concatenate([low, high])


def _boxes_intersect(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a[:2] <= b[2:]) & (b[:2] <= a[2:])).all(axis=0)
