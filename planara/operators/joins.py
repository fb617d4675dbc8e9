"""Spatial joins using filter and refine: a grid join on bounding boxes, followed by exact edge tests on each pair."""

from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.functions.literals import Sql
from planara.functions.outlines import simplify_runs_for_box
from planara.geometry import (
    BBOX_COLUMNS,
    GeometryKind,
    get_attribute_columns,
    infer_geometry_kind,
)
from planara.kernels.arrays import sum_by_row
from planara.kernels.cutting import (
    FIRST,
    SECOND,
    split_edges,
    contains_degenerate_edges,
)
from planara.kernels.udf import as_udf
from planara.operators.candidates import (
    ShapeIndex,
    Shapes,
    candidate_pairs,
    index_join_sides,
    index_shapes,
    outline_expr,
    require_polygonal,
    require_disjoint_columns,
)
from planara.operators.edges import RAY_CROSSES, intersecting_edges
from planara.operators.points import locate_points
from planara.plans.cells import RIGHT, join_own_boxes, join_points
from planara.plans.frames import named

Predicate = Literal["intersects", "covers", "interior"]


def spatial_join(
    windows: Shapes, objects: Shapes, predicate: Predicate = "intersects"
) -> DataFrame:
    """Return one row per matching window and object, with the attributes of both. Points also keep their coordinates.

    * ``intersects``: they share at least one point; touching counts.
    * ``covers``: every point of the object is inside the window or on its boundary.
    * ``interior``: the object is a point inside the window and not on any of its rings.

    Skewed cells are salted with a hash of the attributes, so rows should include an ID column.
    """
    if predicate not in ("intersects", "covers", "interior"):
        raise ValueError(f"unknown predicate {predicate!r}")
    if (
        isinstance(objects, DataFrame)
        and infer_geometry_kind(objects) is GeometryKind.POINT
    ):
        matches = locate_points(windows, objects)
        return (
            matches.filter("NOT on_border") if predicate == "interior" else matches
        ).drop("on_border")
    if predicate == "interior":
        raise ValueError("only points can be joined by 'interior'")
    if predicate == "covers":
        return _covers_join(index_shapes(windows), objects)
    left, right = index_join_sides(windows, objects)
    return _filter_intersecting(
        candidate_pairs(left, right),
        left.kind,
        right.kind,
        left.attributes + right.attributes,
    )


def self_join(shapes: Shapes, prefilter: Sql = "true") -> DataFrame:
    """Return each pair of intersecting shapes in a dataset once, in arbitrary left/right order.

    Attribute columns are prefixed with ``left_`` and ``right_``. Pairs that fail ``prefilter``, a condition on those
    columns, are dropped before the exact intersection test.
    """
    index = index_shapes(shapes)
    attributes = [
        side + name for side in ("left_", "right_") for name in index.attributes
    ]
    return _filter_intersecting(
        join_own_boxes(index.cells).filter(prefilter),
        index.kind,
        index.kind,
        attributes,
    )


def _filter_intersecting(
    pairs: DataFrame,
    left_kind: GeometryKind,
    right_kind: GeometryKind,
    attributes: list[str],
) -> DataFrame:
    """Keep pairs whose edges intersect, or where a ring or path of one shape starts inside the other."""
    if left_kind is right_kind is GeometryKind.RECTANGLE:
        return pairs.select(*attributes)
    pair_columns = ["left_entry", "right_entry", *attributes]
    outlines = [
        (
            f"{side}outline"
            if other_kind is GeometryKind.PATH
            else f"concat({side}outline, {side}rays) AS {side}outline"
        )
        for side, other_kind in (("left_", right_kind), ("right_", left_kind))
    ]
    # Parity check: a ray's 64-bit hash cancels out under XOR unless the ray crosses an odd number of edges.
    ray_hash = "xxhash64(left_is_ray, IF(left_is_ray, left_line, right_line))"
    is_match = f"any(NOT (left_is_ray OR right_is_ray)) OR bit_xor(IF({RAY_CROSSES}, {ray_hash}, 0)) != 0"
    tested_pairs = (
        intersecting_edges(pairs.selectExpr(*pair_columns, *outlines), pair_columns)
        .groupBy(*pair_columns)
        .agg(*named(_matches=is_match))
    )
    return tested_pairs.filter("_matches").select(*attributes)


def _covers_join(windows: ShapeIndex, objects: Shapes) -> DataFrame:
    """Join windows to the objects they cover. Bounding boxes must nest, so one corner suffices to find candidates."""
    require_polygonal(windows)
    if isinstance(objects, ShapeIndex):
        raise ValueError("'covers' takes its objects without an index")
    require_disjoint_columns(windows.attributes, get_attribute_columns(objects))
    attributes = windows.attributes + get_attribute_columns(objects)
    has_interior = infer_geometry_kind(objects) is not GeometryKind.PATH

    def covers_shape(window: pa.Array, shape: pa.Array) -> pa.Array:
        """Check that none of a shape's sub-edges, and none of its interior next to any edge, is outside the window."""
        sub_edges = split_edges(window, shape)
        edge_outside = (sub_edges.along == SECOND) & (sub_edges.held_by() & FIRST == 0)
        interior_outside = has_interior & (
            (sub_edges.left == SECOND) | (sub_edges.right == SECOND)
        )
        return pa.array(
            (
                sum_by_row(sub_edges.row, edge_outside | interior_outside, len(window))
                == 0
            )
            & contains_degenerate_edges(window, shape)
        )

    bbox_columns = [f"{bound} AS right_{bound}" for bound in BBOX_COLUMNS]
    probe_df = objects.selectExpr(
        *get_attribute_columns(objects),
        *bbox_columns,
        f"{outline_expr(objects)} AS right_outline",
    )
    pairs = join_points(probe_df, windows.cells, RIGHT.minx, RIGHT.miny).filter(
        Box.named().covers(RIGHT)
    )
    if windows.kind is GeometryKind.POLYGON:
        pairs = pairs.selectExpr(
            *attributes,
            f"{simplify_runs_for_box('outline', RIGHT)} AS left_outline",
            "right_outline",
        )
        pairs = pairs.filter(
            as_udf(covers_shape, "boolean")("left_outline", "right_outline")
        )
    return pairs.select(*attributes)
