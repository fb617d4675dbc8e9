"""Jobs that spatially partition points and store datasets derived from them."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planara.analysis.temperature import find_temperature_regions
from planara.functions.literals import double, is_in
from planara.functions.wkt import polygon_text
from planara.geometry import Envelope
from planara.models.centres import Centres
from planara.operators.candidates import index_shapes
from planara.operators.collections import filter_to_view, select_attributes
from planara.operators.grids import BalancedGrid
from planara.operators.points import locate_points
from planara.operators.sampling import merge_sketches, sketch_cells
from planara.plans.frames import named
from planara.plans.staging import mark_recomputable, stage
from planara.sinks.incremental import MergedTable
from planara.sinks.tables import (
    read_table,
    write_without_shuffle,
    write_table,
    write_wkt_files,
)

# Points are partitioned into 16-degree blocks and sorted by progressively finer grid cells within each partition, so
# the Parquet min/max statistics for x and y cover a compact area in each row group.
_BLOCK_SIZE = 16
_BLOCK_COLUMNS = ["block_x", "block_y"]
_GRID_CELL_SIZES = (2, 1 / 4, 1 / 32, 1 / 256)

SKETCHES_PER_DEGREE = 16


def store_by_place(
    spark: SparkSession, points: DataFrame, output: str, key: str = "point_id"
) -> DataFrame:
    """Write the ``points`` table, partitioned and sorted by location. Hotspots are split across files by ``key``."""
    sort_keys = [
        *_BLOCK_COLUMNS,
        *(
            F.expr(f"floor({axis} / {double(size)})")
            for size in _GRID_CELL_SIZES
            for axis in "xy"
        ),
        key,
    ]
    with_blocks_df = points.selectExpr(
        "*", *(f"floor({axis} / {_BLOCK_SIZE}) AS block_{axis}" for axis in "xy")
    )
    return write_without_shuffle(
        with_blocks_df.orderBy(*sort_keys), f"{output}/points", _BLOCK_COLUMNS
    )


def filter_points_in_window(points: DataFrame, window: Envelope) -> DataFrame:
    """Filter a table written by :func:`store_by_place` to a window (boundary included), using partition pruning."""
    west, south, east, north = (int(bound // _BLOCK_SIZE) for bound in window)
    pruned_df = points.filter(
        f"block_x >= {west} AND block_x <= {east} AND block_y >= {south} AND block_y <= {north}"
    )
    return filter_to_view(pruned_df, window).drop(*_BLOCK_COLUMNS)


def balance_grid(
    spark: SparkSession,
    points: DataFrame,
    windows: DataFrame,
    output: str,
    n_strips: int = 8,
    n_cells: int = 8,
) -> DataFrame:
    """Fit a grid that balances the point count across cells and save it as the ``grid`` table.

    Returns each cell with exact counts of its points and of the windows whose bounding box intersects it.
    """
    points = stage(select_attributes(points))
    grid = BalancedGrid.fit(points, n_strips, n_cells)
    assigned_df = grid.assign(points).selectExpr("strip", "cell", "true AS is_point")
    assigned_df = assigned_df.unionByName(
        grid.assign(windows).selectExpr("strip", "cell", "false AS is_point")
    )
    count_exprs = {
        "n_points": "count_if(is_point)",
        "n_windows": "count_if(NOT is_point)",
    }
    counts_df = assigned_df.groupBy("strip", "cell").agg(*named(**count_exprs))
    cells = write_table(grid.table(spark), f"{output}/grid")
    return cells.join(counts_df, ["strip", "cell"], "left").fillna(0, list(count_exprs))


def save_on_grid(
    spark: SparkSession, points: DataFrame, output: str, n_cells: int = 64
) -> DataFrame:
    """Fit a balanced grid to the points, then save and return its cells as the ``grid`` table.

    Also writes the ``points`` table partitioned by ``cell_id``, for reuse across calls to :func:`join_on_grid`.
    """
    n_strips = max(
        (n for n in range(1, math.isqrt(n_cells) + 1) if n_cells % n == 0), default=1
    )
    points = stage(points)
    grid = BalancedGrid.fit(points, n_strips, n_cells // n_strips)
    write_table(
        grid.numbered(grid.assign(points)),
        f"{output}/points",
        folders=["cell_id"],
        order=["x"],
    )
    return write_table(grid.table(spark), f"{output}/grid")


def join_on_grid(spark: SparkSession, windows: DataFrame, input_dir: str) -> DataFrame:
    """Join windows to the points they contain, read from the output of :func:`save_on_grid`, with each point's cell.

    Windows are assigned to the saved grid cells and joined to the points within each cell. Partitions without windows
    are pruned. Each point belongs to one cell, so the join produces no duplicate pairs.
    """
    cells = spark.read.parquet(f"{input_dir}/grid")
    grid = BalancedGrid.from_table(cells)
    window_index = index_shapes(grid.numbered(grid.assign(windows)))
    window_cell_ids = [
        row.cell_id
        for row in window_index.attribute_rows().select("cell_id").distinct().collect()
    ]
    points = read_table(spark, f"{input_dir}/points").filter(
        is_in("cell_id", window_cell_ids)
    )
    matches_df = locate_points(
        window_index, mark_recomputable(points), on=["cell_id"]
    ).drop("on_border")
    # The broadcast size is bounded by the number of cells the caller requested.
    return matches_df.join(F.broadcast(grid.numbered(cells)), "cell_id")


def learn_regions(
    spark: SparkSession, points: DataFrame, output: str, per_side: int = 4
) -> DataFrame:
    """Cluster points by nearest centre, save the ``centres`` table, and return each point with its region."""
    centres = Centres.fit(points, per_side)
    write_table(centres.table(spark), f"{output}/centres")
    return centres.assign(points)


def sketch_devices(spark: SparkSession, probes: DataFrame, output: str) -> DataFrame:
    """Merge sketches of the distinct devices per grid cell into the ``sketches`` table and return the full table."""
    partition_expr = "shiftright(cx, 10) * 100 + shiftright(cy, 10)"
    table = MergedTable(
        spark,
        f"{output}/sketches",
        "cx bigint, cy bigint, sketch binary",
        partition_expr,
    )
    table.merge(sketch_cells(probes, "device_id", SKETCHES_PER_DEGREE), merge_sketches)
    return table.read()


def trace_temperature(
    spark: SparkSession,
    cells: DataFrame,
    granules: DataFrame,
    output: str,
    class_width: int = 250,
) -> DataFrame:
    """Polygonize regions of equal temperature class and write them to ``regions`` as text files in the WKT layout."""
    regions_df = find_temperature_regions(cells, granules, class_width)
    regions_df = stage(
        regions_df.selectExpr("* EXCEPT (rings)", f"{polygon_text()} AS wkt")
    )
    write_wkt_files(regions_df, f"{output}/regions")
    return regions_df
