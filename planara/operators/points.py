"""Point-in-polygon tests and other spatial relationships between points and shapes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.functions.edges import Edge
from planara.functions.literals import Sql
from planara.functions.orientation import orientation_sign
from planara.functions.outlines import RAY_END_X
from planara.geometry import BBOX_COLUMNS, GeometryKind
from planara.operators.candidates import (
    ShapeIndex,
    Shapes,
    index_shapes,
    require_polygonal,
    require_disjoint_columns,
)
from planara.operators.edges import explode_chains, explode_chain_edges
from planara.plans.cells import join_points
from planara.plans.frames import named

# The edge columns available to extra aggregates passed to relate_points.
NEAR_EDGE = Edge.named("_")


def locate_points(
    windows: Shapes, points: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each query window to the points it covers, flagging points on its boundary with ``on_border``.

    ``on`` lists additional equi-join keys, such as a grid cell that both sides were assigned to.
    """
    windows = index_shapes(windows)
    windows = replace(
        windows, attributes=[name for name in windows.attributes if name not in on]
    )
    require_polygonal(windows)
    require_disjoint_columns(windows.attributes, points.columns)
    if windows.kind is GeometryKind.POLYGON:
        return relate_points(windows, points, on=on).filter("is_held").drop("is_held")
    on_boundary_expr = "x IN (minx, maxx) OR y IN (miny, maxy) AS on_border"
    return join_points(points, windows.cells, on=on).selectExpr(
        *windows.attributes, *points.columns, on_boundary_expr
    )


def relate_points(
    shapes: ShapeIndex,
    points: DataFrame,
    search_radius: float = 0.0,
    on: Sequence[str] = (),
    **aggregates: Sql,
) -> DataFrame:
    """Join each shape to the points in its indexed box, adding ``is_held`` (covered) and ``on_border`` flags.

    Containment uses ray casting: a point is inside a polygon if a ray to its right crosses an odd number of edges.
    Extra aggregates are evaluated over at least the edges within ``search_radius`` of the point.
    """
    edge, search_box, is_polygon = (
        NEAR_EDGE,
        Box.point().grown(search_radius),
        shapes.kind is GeometryKind.POLYGON,
    )
    if is_polygon:
        search_box = search_box._replace(maxx=RAY_END_X)
    # Always keep a shape's first edge, so duplicate point rows can be counted and restored after the aggregation.
    is_first_edge = "(_chain_no = 0 AND _edge_no = 0)"
    agg_exprs = named(
        _n_rows="count_if(_is_first)",
        _n_crossings="count_if((_y1 > y) != (_y2 > y) AND IF(_y1 < _y2, _side, -_side) > 0)",
        on_border=f"any(_side = 0 AND {edge.box().holds()})",
        **aggregates,
    )

    def aggregate_edges(candidates: DataFrame) -> DataFrame:
        pair_cols = [
            name
            for name in candidates.columns
            if name not in (*BBOX_COLUMNS, "outline", "rays")
        ]
        chains = explode_chains(
            candidates.selectExpr(*pair_cols, "outline AS _outline"), "_"
        )
        edges = explode_chain_edges(
            chains.filter(f"_chain_no = 0 OR {Box.named('_chain.').meets(search_box)}"),
            "_",
        )
        edges = edges.filter(f"{edge.box().meets(search_box)} OR {is_first_edge}")
        edges = edges.selectExpr(*pair_cols, *edge, f"{is_first_edge} AS _is_first")
        return (
            edges.selectExpr("*", f"{orientation_sign(edge, 'x', 'y')} AS _side")
            .groupBy(*pair_cols)
            .agg(*agg_exprs)
        )

    pairs = join_points(points, shapes.cells, refine=aggregate_edges, on=on)
    pairs = pairs.selectExpr("*", "explode(sequence(1, _n_rows)) AS _row")
    is_covered_expr = (
        f"on_border OR {is_polygon} AND _n_crossings div _n_rows % 2 = 1 AS is_held"
    )
    return pairs.selectExpr(
        *shapes.attributes, *points.columns, is_covered_expr, "on_border", *aggregates
    )
