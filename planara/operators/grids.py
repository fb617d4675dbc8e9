"""Spatial partitioning schemes: a regular grid, a balanced (equal-count) grid and a quadtree."""

from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from planara.functions.literals import double, doubles
from planara.functions.quantiles import approx_quantile_boundaries, interval
from planara.geometry import BBOX_COLUMNS
from planara.operators.collections import bounding_box
from planara.plans.frames import named, union_all
from planara.plans.sizes import row_bytes
from planara.plans.skew import Measured, lookup
from planara.plans.staging import mark_recomputable, stage_measured, store

_GRID_SCHEMA = pa.schema(
    [
        ("strip", pa.int32()),
        ("cell", pa.int32()),
        *((bound, pa.float64()) for bound in BBOX_COLUMNS),
    ]
)

# Each quadtree pass keeps at most 4^3 counts per dense (over-capacity) cell.
_DEPTHS_PER_PASS = 3
# There is at most one dense cell per ``capacity`` points.
_DENSE_CELL_TABLE_BYTES = 64 << 20


def regular_cells(shapes: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per shape and square cell ``cx, cy`` its bounding box touches. ``is_first`` marks the lowest cell.

    Intersecting shapes always share a cell, so the cell can serve as a partition key to co-locate datasets.
    """
    min_cx, min_cy, max_cx, max_cy = (
        f"floor({bound} / {double(cell_size)})" for bound in bounding_box(shapes)
    )
    return (
        shapes.selectExpr("*", f"explode(sequence({min_cx}, {max_cx})) AS cx")
        .selectExpr("*", f"explode(sequence({min_cy}, {max_cy})) AS cy")
        .selectExpr("*", f"cx = {min_cx} AND cy = {min_cy} AS is_first")
    )


@dataclass(frozen=True)
class BalancedGrid:
    """A grid of vertical strips, each split into cells with roughly equal point counts.

    This is the sort-tile-recursive packing of Leutenegger, Lopez and Edgington (1997), with approximate quantiles
    in place of sorting. A cell includes its lower bounds only, and the outermost cells are unbounded, so the grid
    covers the plane and can be applied to any other dataset.
    """

    x_cuts: list[float]
    y_cuts: list[list[float]]

    @classmethod
    def fit(
        cls, shapes: DataFrame, n_strips: int = 8, n_cells: int = 8
    ) -> "BalancedGrid":
        """Fit a grid to the shapes' bounding box centres, in two scans that shuffle only quantile summaries."""
        if min(n_strips, n_cells) < 1:
            raise ValueError("a grid needs at least one strip of one cell")
        box, x_cuts, y_cuts = bounding_box(shapes), [], {}
        centres = shapes.selectExpr(
            f"{box.minx} / 2 + {box.maxx} / 2 AS x",
            f"{box.miny} / 2 + {box.maxy} / 2 AS y",
        )
        if n_strips > 1:
            x_cuts = centres.selectExpr(
                approx_quantile_boundaries("x", n_strips)
            ).first()[0] or [0.0] * (n_strips - 1)
        if n_cells > 1:
            strips = centres.groupBy(
                *named(strip=interval(doubles(x_cuts), "x", n_strips))
            )
            y_cuts = dict(
                strips.agg(
                    *named(cuts=approx_quantile_boundaries("y", n_cells))
                ).collect()
            )
        return cls(
            x_cuts,
            [y_cuts.get(strip, [0.0] * (n_cells - 1)) for strip in range(n_strips)],
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "BalancedGrid":
        """Rebuild a grid from the output of :meth:`table`."""
        cells = sorted(table.select("strip", "cell", "minx", "miny").collect())
        x_cuts = [row.minx for row in cells if row.strip > 0 and row.cell == 0]
        y_cuts = [[] for _ in range(len(x_cuts) + 1)]
        for row in cells:
            if row.cell > 0:
                y_cuts[row.strip].append(row.miny)
        return cls(x_cuts, y_cuts)

    @property
    def cells_per_strip(self) -> int:
        return len(self.y_cuts[0]) + 1

    def numbered(self, df: DataFrame, name: str = "cell_id") -> DataFrame:
        """Replace ``strip`` and ``cell`` with a single zero-based cell ID, ordered by strip."""
        return df.selectExpr(
            "* EXCEPT (strip, cell)", f"strip * {self.cells_per_strip} + cell AS {name}"
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``strip`` and ``cell`` with its bounds, which are null on unbounded sides."""
        cells = [
            dict(zip(_GRID_SCHEMA.names, (strip, cell, minx, miny, maxx, maxy)))
            for strip, (minx, maxx) in enumerate(pairwise([None, *self.x_cuts, None]))
            for cell, (miny, maxy) in enumerate(
                pairwise([None, *self.y_cuts[strip], None])
            )
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(cells, _GRID_SCHEMA)
        ).coalesce(1)

    def assign(self, shapes: DataFrame) -> DataFrame:
        """Return one row per shape for each ``strip`` and ``cell`` that its bounding box intersects."""
        box = bounding_box(shapes)
        y_cuts = f"array({', '.join(map(doubles, self.y_cuts))})[strip]"
        axes = (
            ("strip", doubles(self.x_cuts), len(self.y_cuts), box.minx, box.maxx),
            ("cell", y_cuts, self.cells_per_strip, box.miny, box.maxy),
        )
        for name, cuts, n_parts, low, high in axes:
            first = interval(cuts, low, n_parts)
            last = interval(cuts, high, n_parts)
            if low == high:
                shapes = shapes.selectExpr("*", f"{first} AS {name}")
            else:
                has_width = (
                    f"(get({cuts}, {name} - 1) = get({cuts}, {name})) IS NOT TRUE"
                )
                shapes = shapes.selectExpr(
                    "*", f"explode(sequence({first}, {last})) AS {name}"
                ).filter(has_width)
        return shapes


def quadtree_cells(
    points: DataFrame, capacity: int = 500, max_depth: int = 20, root_size: float = 256
) -> DataFrame:
    """Return quadtree leaves ``depth, cx, cy`` with their ``n_points``, splitting cells that exceed ``capacity``.

    Points are counted top-down, a few levels per pass, and only within cells that were over capacity in the previous
    pass. The number of counts therefore scales with the size of the tree, not with the number of distinct positions.
    """
    min_cell_size = double(root_size / 2**max_depth)
    positions = store(
        points.selectExpr(
            *(f"floor({axis} / {min_cell_size}) AS finest_{axis}" for axis in "xy")
        )
    )

    def cell_columns(depth: int) -> list[Column]:
        return named(
            **{
                f"c{axis}": f"shiftright(finest_{axis}, {max_depth - depth})"
                for axis in "xy"
            }
        )

    pass_counts = []
    remaining = positions
    is_dense = f"count > {capacity}"
    for start_depth in range(0, max_depth + 1, _DEPTHS_PER_PASS):
        end_depth = min(start_depth + _DEPTHS_PER_PASS - 1, max_depth)
        counts = remaining.groupBy(*cell_columns(end_depth)).count()
        counts, metrics = stage_measured(
            counts, n_bytes=f"sum(IF({is_dense}, {row_bytes(counts.schema)}, 0))"
        )
        pass_counts.append(
            counts.selectExpr("*", f"{start_depth} AS top", f"{end_depth} AS bottom")
        )
        if end_depth == max_depth or not metrics["n_bytes"]:
            break
        dense_cells = Measured(counts.filter(is_dense), metrics["n_bytes"])
        keyed_positions = positions.select("*", *cell_columns(end_depth))
        remaining = lookup(
            mark_recomputable(keyed_positions),
            dense_cells,
            ["cx", "cy"],
            "left_semi",
            most_bytes=_DENSE_CELL_TABLE_BYTES,
        )
    return _quadtree_leaves(union_all(pass_counts), capacity, max_depth)


def _quadtree_leaves(
    cell_counts: DataFrame, capacity: int, max_depth: int
) -> DataFrame:
    """Find the quadtree leaves by rolling up cell counts at depth ``bottom`` to each depth from ``top`` to ``bottom``.

    A cell is a leaf if its parent is split but the cell itself is not. Counting the quadrants of every non-empty cell,
    at all depths in one aggregation, therefore determines the whole tree.
    """
    quadrants = [(dx, dy) for dx in (0, 1) for dy in (0, 1)]
    quadrant_counts = ", ".join(
        f"struct({dx} AS dx, {dy} AS dy, sum(IF(cx & 1 = {dx} AND cy & 1 = {dy}, count, 0)) AS n_points)"
        for dx, dy in quadrants
    )
    return (
        cell_counts.selectExpr("*", "explode(sequence(top, bottom)) AS depth")
        .selectExpr(
            "depth",
            *(f"shiftright({axis}, bottom - depth) AS {axis}" for axis in ("cx", "cy")),
            "count",
        )
        .groupBy(
            "depth", *named(parent_x="shiftright(cx, 1)", parent_y="shiftright(cy, 1)")
        )
        .agg(*named(in_parent="sum(count)", quarters=f"array({quadrant_counts})"))
        .filter(f"in_parent > {capacity} OR depth = 0")
        .selectExpr("*", "inline(quarters)")
        .filter(f"n_points > 0 AND (n_points <= {capacity} OR depth = {max_depth})")
        .selectExpr(
            "depth", "2 * parent_x + dx AS cx", "2 * parent_y + dy AS cy", "n_points"
        )
    )
