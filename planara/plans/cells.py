"""Bounding-box joins, implemented as equi-joins on the cells of a hierarchical grid.

Shapes differ in size by many orders of magnitude, so no single grid suits them all. Each box is indexed in a grid
whose cells are about its size; these boxes are the indexed side (``hosts``). Points and smaller boxes are the probe
side (``guests``): they look up their own cell in every grid in use. A pair of boxes is kept only in the cell that
contains the lower left corner of their intersection (the reference point method, Dittrich and Seeger, ICDE 2000),
so no deduplication is needed afterwards.

Grids measured to be small are broadcast, which avoids shuffling the probe side for them. For the remaining grids
the probe side is broadcast if it is small. Otherwise both sides are shuffled, and skewed cells are salted.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.functions.boxes import Box
from planara.functions.literals import Sql, double
from planara.plans.frames import union_all
from planara.plans.shares import (
    repartition_by_size,
    ensure_partitioned,
    measure_unprojected,
    partition_count,
)
from planara.plans.sizes import row_bytes
from planara.plans.skew import SALTS, Measured, lookup, salted_join
from planara.plans.staging import mark_recomputable, stage, stage_measured
from planara.session import broadcast_limit

LEFT = Box.named("left_")
RIGHT = Box.named("right_")

# Cells of grid n are 4^n times as wide as the finest. Coordinates beyond the widest are clamped to the outermost cells.
_GRID_LEVELS = range(24)
_FINEST_CELL_SIZE = 2.0**-20
_CELL_KEY = ["_grid", "_cell_x", "_cell_y"]
_PARTITION_KEYS = [*_CELL_KEY, *SALTS]
_MIN_GRID_FRACTION = 0.05
# Adding the cell key grows even the narrowest point row by at most this factor.
_KEYED_POINT_GROWTH = 2
# Keyed row sizes assume worst-case replication and key width, so a task can process this many partitions' worth.
_KEYED_PARTITIONS_PER_TASK = 2


@dataclass(frozen=True)
class CellIndex:
    """A reusable spatial index of staged rows, each with a bounding box, an ``entry`` ID and a ``grid`` level.

    ``grid_bytes`` is an upper bound on the size of each grid's rows after replication to all of their cells.
    ``screen`` is a prefilter small enough to broadcast, holding only the bounding boxes of some grids, keyed by cell.
    """

    rows: DataFrame
    grid_bytes: dict[int, int]
    prefix: str = ""
    screen: "CellIndex | None" = None

    @classmethod
    def build(
        cls, boxes: DataFrame, entry: Sql | None = None, extra_bytes: Sql = "0"
    ) -> "CellIndex":
        """Stage the rows and measure their size. Already staged rows that come with an ``entry`` are not copied again."""
        extent = f"greatest(maxx - minx, maxy - miny, {double(_FINEST_CELL_SIZE)}) / {double(_FINEST_CELL_SIZE)}"
        best_fit_grid = f"int(ceil(least(log2({extent}) / 2, {_GRID_LEVELS[-1]})))"
        entries = boxes.selectExpr(
            "*", f"{entry or 'monotonically_increasing_id()'} AS entry"
        )
        n_bytes = f"{row_bytes(entries.schema)} + {extra_bytes} + 32L"
        with_sizes = entries.selectExpr(
            "*", f"{best_fit_grid} AS _fitting", f"{n_bytes} AS _bytes"
        )
        staged, grid_stats = stage_measured(
            mark_recomputable(with_sizes) if entry else with_sizes,
            counts=f"array({', '.join(f'sum(IF(_fitting = {n}, 1L, 0L))' for n in _GRID_LEVELS)})",
            sizes=f"array({', '.join(f'sum(IF(_fitting = {n}, _bytes, 0L))' for n in _GRID_LEVELS)})",
        )
        assigned_grids, grid_bytes = _choose_grids(
            *([n or 0 for n in grid_stats[name]] for name in ("counts", "sizes"))
        )
        return cls(
            staged.selectExpr(
                "* EXCEPT (_fitting, _bytes)",
                f"{_grid_array_expr(assigned_grids)}[_fitting] AS grid",
            ),
            grid_bytes,
        )

    def n_bytes(self) -> int:
        return sum(self.grid_bytes.values())

    def own_bytes(self) -> float:
        """Return an upper bound on the size before replication; ``grid_bytes`` assumes at least four copies per row."""
        return self.n_bytes() / 4

    def finest_cell(self) -> float:
        """Return the width of the smallest cells in use, which approximates the width of the smaller boxes."""
        return _FINEST_CELL_SIZE * 4 ** min(self.grid_bytes)

    def fits_broadcast(self) -> bool:
        return self.n_bytes() <= broadcast_limit(self.rows.sparkSession)

    def screened(self) -> "CellIndex":
        """Return this index with a bounding-box prefilter for grids whose shapes are few but too large to broadcast.

        A point is shuffled for such a grid only if it lies in one of the grid's boxes.
        """
        limit = broadcast_limit(self.rows.sparkSession)
        if not (
            large_grids := [
                grid for grid, n_bytes in self.grid_bytes.items() if n_bytes > limit
            ]
        ):
            return self
        boxes = _explode_cells(
            self.rows.selectExpr("grid AS _grid", *Box.named()), Box.named()
        )
        sizes = dict(
            boxes.groupBy("_grid")
            .agg(F.expr(f"sum({row_bytes(boxes.schema)})"))
            .collect()
        )
        grids_by_size = sorted(sizes.keys() & large_grids, key=sizes.get)
        prefilter_grids = [
            grid
            for grid, total in zip(
                grids_by_size, accumulate(map(sizes.get, grids_by_size))
            )
            if total <= limit
        ]
        if not prefilter_grids:
            return self
        prefilter_boxes = stage(
            boxes.filter(f"array_contains({_grid_array_expr(prefilter_grids)}, _grid)")
        )
        return replace(
            self,
            screen=CellIndex(
                prefilter_boxes, {grid: sizes[grid] for grid in prefilter_grids}
            ),
        )

    def prefixed(self, prefix: str, extra_cols: Sequence[str]) -> "CellIndex":
        """Return this index with ``prefix`` added to the names of the index columns and ``extra_cols``."""
        renames = {
            name: prefix + name for name in ("entry", "grid", *Box.named(), *extra_cols)
        }
        return replace(self, rows=self.rows.withColumnsRenamed(renames), prefix=prefix)


def _choose_grids(
    counts: list[int], sizes: list[int]
) -> tuple[list[int], dict[int, int]]:
    """Return the grid assigned to each best-fit level, and an upper bound on the bytes in each grid in use.

    Every grid in use adds a lookup per probe row. The few smallest boxes are therefore moved up to the first
    well-populated grid, and larger ones are moved down to a finer grid as long as the extra replication stays cheap.
    """
    min_count = _MIN_GRID_FRACTION * sum(counts)
    current_grid = next(
        grid
        for grid, cumulative_count in zip(_GRID_LEVELS, accumulate(counts))
        if cumulative_count >= min_count
    )
    assigned_grids, grid_bytes = [], {}

    def replication_factor(best_fit_grid: int) -> int:
        return (4 ** max(best_fit_grid - current_grid, 0) + 1) ** 2

    for best_fit_grid, size in zip(_GRID_LEVELS, sizes):
        if best_fit_grid > current_grid and size * replication_factor(
            best_fit_grid
        ) > sum(sizes):
            current_grid = best_fit_grid
        assigned_grids.append(current_grid)
        grid_bytes[current_grid] = grid_bytes.get(
            current_grid, 0
        ) + size * replication_factor(best_fit_grid)
    return assigned_grids, grid_bytes


def join_points(
    points: DataFrame,
    index: CellIndex,
    x: Sql = "x",
    y: Sql = "y",
    refine: Callable[[DataFrame], DataFrame] | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the indexed rows whose bounding box covers it and that match on the join keys ``on``.

    ``refine`` runs in the partitions that produce the pairs, and may group by all their scalar columns. Unless the
    points are small enough to broadcast, they are split into size-bounded partitions for it, so each task holds the
    pairs of only one partition.
    """
    points, n_bytes = (
        (points, math.inf) if index.fits_broadcast() else measure_unprojected(points)
    )
    keyed_bytes = _KEYED_POINT_GROWTH * n_bytes
    in_box = Box.named().holds(x, y)

    def with_cell_keys(df: DataFrame, grids: list[int]) -> DataFrame:
        return _explode_cells(
            df.selectExpr("*", f"explode({_grid_array_expr(grids)}) AS _grid"),
            Box.point(x, y),
        )

    def build_probe_side(df: DataFrame, grids: list[int]) -> DataFrame:
        prefilter_grids = [
            grid for grid in grids if index.screen and grid in index.screen.grid_bytes
        ]
        if not prefilter_grids:
            return with_cell_keys(df, grids)
        boxes = Measured(index.screen.rows, index.screen.n_bytes())
        prefiltered = lookup(
            with_cell_keys(df, prefilter_grids), boxes, _CELL_KEY, "left_semi", in_box
        )
        other_grids = [grid for grid in grids if grid not in prefilter_grids]
        return (
            prefiltered.unionByName(with_cell_keys(df, other_grids))
            if other_grids
            else prefiltered
        )

    probe = partial(
        _probe_grids,
        partial(build_probe_side, points),
        keyed_bytes,
        index,
        list(index.grid_bytes),
        in_box,
        on,
    )
    if not refine:
        return union_all(pairs.drop(*_PARTITION_KEYS) for pairs in probe())
    partitioned_points = (
        ensure_partitioned(points)
        if index.fits_broadcast()
        else repartition_by_size(points, points.columns, n_bytes)
    )
    return union_all(
        refine(pairs).drop(*_PARTITION_KEYS)
        for pairs in probe(dealt_guests=partial(build_probe_side, partitioned_points))
    )


def join_boxes(
    left: CellIndex, right: CellIndex, shared: Sequence[str] = ()
) -> DataFrame:
    """Join the rows of two indexes whose bounding boxes intersect.

    The index columns, and any others named in ``shared``, get the prefixes ``left_`` and ``right_``.
    """
    sides = [left.prefixed("left_", shared), right.prefixed("right_", shared)]
    smaller, larger = sorted(sides, key=CellIndex.n_bytes)
    # When both boxes are in the same grid, the smaller collection is the indexed side.
    return union_all(
        _cross_grid_pairs(larger, smaller, on_tie="true")
        + _cross_grid_pairs(smaller, larger, on_tie=None)
    )


def join_own_boxes(index: CellIndex, on: Sequence[str] = ()) -> DataFrame:
    """Self-join an index on intersecting boxes and the join keys ``on``, returning each pair once, in either order.

    All columns except those in ``on`` get the prefixes ``left_`` and ``right_``.
    """
    columns = [name for name in index.rows.columns if name not in on]
    left = index.prefixed("left_", columns)
    right = index.prefixed("right_", columns)
    return union_all(
        _cross_grid_pairs(left, right, on_tie="left_entry < right_entry", on=on)
    )


def _cross_grid_pairs(
    guests: CellIndex, hosts: CellIndex, on_tie: Sql | None, on: Sequence[str] = ()
) -> list[DataFrame]:
    """Return pairs whose indexed row is in a coarser grid than the probe row, or the same grid if ``on_tie`` is true."""
    finest_grid = min(guests.grid_bytes)
    probe_grid_col = f"{guests.prefix}grid"
    overlap = LEFT.common(RIGHT)
    candidate_grids = [
        grid
        for grid in hosts.grid_bytes
        if grid > finest_grid or (on_tie and grid == finest_grid)
    ]
    condition = (
        f"{LEFT.meets(RIGHT)} AND ({probe_grid_col} < _grid OR {on_tie or 'false'})"
        f" AND _cell_x = {_cell_index_expr(overlap.minx)} AND _cell_y = {_cell_index_expr(overlap.miny)}"
    )

    def build_probe_side(grids: list[int]) -> DataFrame:
        df = guests.rows.selectExpr(
            "*", f"explode({_grid_array_expr(grids)}) AS _grid"
        ).filter(f"{probe_grid_col} <= _grid")
        return _explode_cells(df, Box.named(guests.prefix))

    joined_dfs = _probe_grids(
        build_probe_side, guests.n_bytes(), hosts, candidate_grids, condition, on
    )
    return [pairs.drop(*_PARTITION_KEYS, probe_grid_col) for pairs in joined_dfs]


def _probe_grids(
    guests: Callable[[list[int]], DataFrame],
    guest_bytes_per_grid: float,
    hosts: CellIndex,
    grids: list[int],
    condition: Sql,
    on: Sequence[str] = (),
    dealt_guests: Callable[[list[int]], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Join probe rows to indexed rows by cell, yielding one join for the broadcastable grids and one for the rest.

    ``dealt_guests`` builds the same probe rows in size-bounded partitions. If it is given, the partitions of the
    shuffle join are size-bounded too.
    """
    grids_by_size = sorted(grids, key=hosts.grid_bytes.get)
    limit = broadcast_limit(hosts.rows.sparkSession)
    n_small = sum(
        total <= limit
        for total in accumulate(hosts.grid_bytes[grid] for grid in grids_by_size)
    )
    small_grids = grids_by_size[:n_small]
    large_grids = grids_by_size[n_small:]
    join_keys = [*_CELL_KEY, *on]

    def build_indexed_side(selected_grids: list[int]) -> DataFrame:
        df = hosts.rows.withColumnRenamed(f"{hosts.prefix}grid", "_grid")
        return _explode_cells(
            df.filter(f"array_contains({_grid_array_expr(selected_grids)}, _grid)"),
            Box.named(hosts.prefix),
        )

    if small_grids:
        streamed = (dealt_guests or guests)(small_grids)
        yield streamed.join(
            F.broadcast(build_indexed_side(small_grids)), join_keys
        ).filter(condition).drop(*_CELL_KEY)
    if large_grids and guest_bytes_per_grid * len(large_grids) <= limit:
        yield build_indexed_side(large_grids).join(
            F.broadcast(guests(large_grids)), join_keys
        ).filter(condition).drop(*_CELL_KEY)
    elif large_grids:
        n_bytes = sum(
            guest_bytes_per_grid + hosts.grid_bytes[grid] for grid in large_grids
        )
        n_tasks = (
            partition_count(
                hosts.rows.sparkSession, n_bytes / _KEYED_PARTITIONS_PER_TASK
            )
            if dealt_guests
            else None
        )
        yield salted_join(
            guests(large_grids),
            build_indexed_side(large_grids),
            join_keys,
            n_tasks=n_tasks,
        ).filter(condition)


def _grid_array_expr(grids: Sequence[int]) -> Sql:
    return f"array({', '.join(map(str, grids))})"


def _cell_index_expr(coordinate: Sql) -> Sql:
    max_coordinate = _FINEST_CELL_SIZE * 4 ** _GRID_LEVELS[-1]
    finest_cell_index = f"floor(least(greatest({coordinate}, {double(-max_coordinate)}), {double(max_coordinate)}) * {double(1 / _FINEST_CELL_SIZE)})"
    return f"shiftright({finest_cell_index}, 2 * _grid)"


def _explode_cells(df: DataFrame, box: Box) -> DataFrame:
    """Explode each row into one row per cell that its box intersects."""
    for name, low, high in (
        ("_cell_x", box.minx, box.maxx),
        ("_cell_y", box.miny, box.maxy),
    ):
        cell_expr = (
            _cell_index_expr(low)
            if low == high
            else f"explode(sequence({_cell_index_expr(low)}, {_cell_index_expr(high)}))"
        )
        df = df.selectExpr("*", f"{cell_expr} AS {name}")
    return df
