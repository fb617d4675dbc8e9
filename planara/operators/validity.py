"""Per-polygon measurement, validation and repair."""

from pyspark.sql import DataFrame

from planara.functions import measures, wkt
from planara.functions.edges import Edge
from planara.functions.literals import Sql, double
from planara.functions.orientation import orientation_sign
from planara.functions.outlines import build_outline, build_rays
from planara.geometry import BBOX_COLUMNS, get_attribute_columns
from planara.operators.collections import select_attributes
from planara.operators.dissolve import dissolve
from planara.operators.edges import (
    LEFT_EDGE,
    RAY_CROSSES,
    RIGHT_EDGE,
    intersecting_edges,
)
from planara.operators.overlay import polygon_regions
from planara.plans.frames import with_column_once, named
from planara.sources.wkt import from_wkt


def measure_polygons(polygons: DataFrame) -> DataFrame:
    """Return each polygon's bounding box, ``area``, ``perimeter`` and centroid (null for zero-area polygons)."""
    has_area = f"moments.area >= {double(measures.MIN_AREA)}"
    centroid_exprs = {
        f"centroid_{axis}": f"rings[0][0].{axis} + moments.{axis} / moments.area"
        for axis in "xy"
    }
    return with_column_once(
        polygons, "moments", measures.area_moments("rings")
    ).selectExpr(
        *get_attribute_columns(polygons),
        *BBOX_COLUMNS,
        f"IF({has_area}, moments.area, 0D) AS area",
        f"{measures.perimeter('rings')} AS perimeter",
        *(
            f"IF({has_area}, {expr}, NULL) AS {name}"
            for name, expr in centroid_exprs.items()
        ),
    )


def audit_polygons(polygons: DataFrame) -> DataFrame:
    """Return each polygon's attributes, which must be a unique key, with its first defect as ``status``, or ``valid``.

    * ``flat``: all vertices of some ring are collinear.
    * ``self_contact``: a ring touches or crosses itself.
    * ``rings_meet``: two rings share a point.
    * ``hole_outside``: a hole is not inside the shell.
    * ``nested_holes``: a hole lies inside another.
    """
    group_cols = [*get_attribute_columns(polygons), "_is_flat", "_n_holes"]
    prepared = polygons.selectExpr(
        *get_attribute_columns(polygons),
        f"exists(rings, _ring -> {_is_collinear('_ring')}) AS _is_flat",
        "size(rings) - 1 AS _n_holes",
        f"{build_outline('rings')} AS right_outline",
        f"slice({build_rays('rings')}, 2, size(rings)) AS hole_rays",
    )
    self_pairs = prepared.selectExpr(
        *group_cols, "concat(right_outline, hole_rays) AS left_outline", "right_outline"
    )
    both_have_length = f"{LEFT_EDGE.has_length()} AND {RIGHT_EDGE.has_length()}"
    agg_exprs = named(
        n_meetings=f"count_if({both_have_length} AND NOT left_is_ray)",
        n_edges=f"count_if({both_have_length} AND left_chain_no = right_chain_no AND left_edge_no = right_edge_no)",
        is_inside=f"count_if({RAY_CROSSES}) % 2 = 1 AND left_line != right_line",
    )
    ring_pairs = (
        intersecting_edges(self_pairs, group_cols)
        .groupBy(*group_cols, "left_line", "right_line")
        .agg(*agg_exprs)
    )
    # In a simple ring, each edge intersects only itself and its two neighbours.
    status = """CASE
        WHEN _is_flat THEN 'flat'
        WHEN any(left_line = right_line AND n_meetings > 3 * n_edges) THEN 'self_contact'
        WHEN any(left_line != right_line AND n_meetings > 0) THEN 'rings_meet'
        WHEN count_if(is_inside AND right_line = 0) < _n_holes THEN 'hole_outside'
        WHEN any(is_inside AND right_line > 0) THEN 'nested_holes'
        ELSE 'valid' END"""
    return (
        ring_pairs.groupBy(*group_cols)
        .agg(*named(status=status))
        .drop("_is_flat", "_n_holes")
    )


def repair_shapes(shapes: DataFrame) -> DataFrame:
    """Rewrite each parseable ``wkt`` value as valid WKT for the same region, and add its ``area``.

    Both loops of a figure eight are kept, and a hole outside its shell becomes a polygon. Zero-area shapes get a null
    ``wkt``. Only multipolygons are shuffled, to dissolve their parts; the other columns must uniquely identify them.
    """
    attributes = shapes.drop("wkt").columns
    is_polygon = f"{wkt.geometry_type('wkt')} = 'POLYGON'"
    repaired_polygons = polygon_regions(
        select_attributes(from_wkt(shapes.filter(is_polygon)), *attributes)
    )
    repaired_multipolygons = dissolve(
        from_wkt(shapes.filter(f"NOT {is_polygon}")), attributes
    ).drop("n_pieces")
    has_area = f"area >= {double(measures.MIN_AREA)}"
    return repaired_polygons.unionByName(repaired_multipolygons).selectExpr(
        *attributes,
        f"IF({has_area}, {wkt.to_polygonal_wkt('polygons')}, NULL) AS wkt",
        f"IF({has_area}, area, 0D) AS area",
    )


def _is_collinear(ring: Sql) -> Sql:
    extreme_vertices = (
        f"array(struct(array_min({ring}) AS low, array_max({ring}) AS high))"
    )
    is_on_line = f"{orientation_sign(Edge.between('_span.low', '_span.high'), '_vertex.x', '_vertex.y')} = 0"
    return (
        f"forall({extreme_vertices}, _span -> forall({ring}, _vertex -> {is_on_line}))"
    )
