"""Ragged array helpers for converting between Arrow lists and flat NumPy arrays with a row index per element."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Segments(NamedTuple):
    """Directed line segments, each with its row index."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, selection: np.ndarray) -> "Segments":
        return Segments(*(values[selection] for values in self))


def unpack(lists: pa.Array, *corners: tuple[str, str]) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into each struct's row index and one point array per (x, y) pair of field names."""
    items = lists.flatten()
    points = (
        items.field(x).to_numpy() + 1j * items.field(y).to_numpy() for x, y in corners
    )
    return _get_parent_indices(lists), *points


def unpack_edges(outlines: pa.Array) -> Segments:
    """Extract the edges from an array of lists of runs, where each run is a struct of ``xs`` and ``ys``."""
    runs = outlines.flatten()
    run_ids = _get_parent_indices(runs.field("xs"))
    vertices = (
        runs.field("xs").flatten().to_numpy()
        + 1j * runs.field("ys").flatten().to_numpy()
    )
    starts = np.flatnonzero(run_ids[:-1] == run_ids[1:])
    return Segments(
        _get_parent_indices(outlines)[run_ids[starts]],
        vertices[starts],
        vertices[starts + 1],
    )


def _get_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], names=list(fields)
    )


def make_list_array(items: pa.Array, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group items into one list per row. The items must be sorted by row."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), items
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of every element."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def sum_by_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum the values by row, returning 0 for empty rows."""
    return np.bincount(rows, values, n_rows).astype(float)


def exclusive_cumsum_by_row(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum per sorted row. Normalizing stops a huge row from degrading others' precision."""
    totals = np.bincount(rows, values)[rows]
    normalized = np.divide(
        values,
        totals,
        out=np.zeros(len(rows)),
        where=(totals > 0) & np.isfinite(totals),
    )
    prefix_sums = np.cumsum(normalized) - normalized
    return (prefix_sums - prefix_sums[np.searchsorted(rows, rows)]) * totals


def cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the 2D cross product: twice the signed area of the triangle spanned by two vectors."""
    return u.real * v.imag - u.imag * v.real
