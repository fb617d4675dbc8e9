"""Count points per window without materializing every window-point pair.

Where windows and points are both dense, the number of pairs grows with the product of the two. Points are therefore
pre-aggregated by position, and again by patch (a small grid tile) where they are dense. A rectangle that covers a whole
dense patch uses the patch total; individual positions are tested only when its boundary crosses the patch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.functions.literals import double
from planara.geometry import GeometryKind
from planara.operators.candidates import ShapeIndex
from planara.operators.collections import group_by_geometry
from planara.operators.joins import Predicate, spatial_join
from planara.plans.cells import LEFT, RIGHT, CellIndex, join_boxes
from planara.plans.frames import named, union_all
from planara.plans.skew import lookup, measure
from planara.plans.staging import stage

_PATCHES_PER_CELL_AXIS = 16
_MIN_DENSE_POINTS = 16


def partial_counts(
    windows: ShapeIndex, points: DataFrame, predicate: Predicate, by: Sequence[str]
) -> DataFrame:
    """Return partial counts whose ``n_copies`` sum to the number of matching points per window and ``by`` group."""
    columns = [*windows.attributes, *by, "n_copies"]
    positions = group_by_geometry(
        points.filter("abs(x) < double('inf') AND abs(y) < double('inf')"), by
    )
    if windows.kind is not GeometryKind.RECTANGLE or predicate == "interior":
        return spatial_join(windows, positions, predicate).select(*columns)

    patch_size = double(windows.cells.finest_cell() / _PATCHES_PER_CELL_AXIS)
    # Wrap the patch fields in a struct to get a null-safe join key.
    patch_fields = ", ".join(
        [*by, f"rint(x / {patch_size}) AS _column", f"rint(y / {patch_size}) AS _row"]
    )
    positions = stage(positions.selectExpr("*", f"struct({patch_fields}) AS _patch"))
    patches = positions.groupBy("_patch").agg(
        *named(n_sites="count(*)", n_copies="sum(n_copies)", **Box.point().overall())
    )
    dense_patches = measure(
        patches.filter(f"n_sites >= {_MIN_DENSE_POINTS}").drop("n_sites")
    )
    sparse_positions = lookup(positions, dense_patches, ["_patch"], "left_anti").drop(
        "_patch"
    )
    pairs = stage(join_boxes(windows.cells, CellIndex.build(dense_patches.rows)))
    partial_overlaps = pairs.filter(f"NOT {LEFT.covers(RIGHT)}").selectExpr(
        *windows.attributes, "_patch", *LEFT.columns()
    )
    counts = (
        spatial_join(windows, sparse_positions, predicate),
        pairs.filter(LEFT.covers(RIGHT)).select("*", "_patch.*"),
        lookup(positions, partial_overlaps, ["_patch"], condition=Box.named().holds()),
    )
    return union_all(df.select(*columns) for df in counts)
