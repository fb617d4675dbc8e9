"""Explode shapes into their edges.

Spark compiles a series of explodes and filters into nested loops that materialize no intermediate rows. Iterating over
edges this way and then grouping is several times faster than higher-order array functions, which are interpreted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.functions.edges import Edge
from planara.functions.literals import Sql
from planara.functions.orientation import classify_edge_intersection
from planara.geometry import GeometryKind, get_attribute_columns, infer_geometry_kind
from planara.operators.collections import as_polygons
from planara.plans.frames import with_column_once

LEFT_EDGE = Edge.named("left_")
RIGHT_EDGE = Edge.named("right_")

# Whether an intersection counts as a crossing for ray casting: exactly one endpoint of the edge is above the ray.
RAY_CROSSES: Sql = """(left_is_ray AND (right_y1 > left_y1) != (right_y2 > left_y1)
    OR right_is_ray AND (left_y1 > right_y1) != (left_y2 > right_y1))"""


def explode_vertices(polygons: DataFrame) -> DataFrame:
    """Return one row per stored vertex ``x, y`` of each polygon, with zero-based ``ring`` and ``seq`` indices."""
    return (
        polygons.selectExpr("*", "posexplode(rings) AS (ring, _vertices)")
        .selectExpr("*", "posexplode(_vertices) AS (seq, _vertex)")
        .select(
            *get_attribute_columns(polygons), "ring", "seq", "_vertex.x", "_vertex.y"
        )
    )


def explode_edges(shapes: DataFrame) -> DataFrame:
    """Return one row per edge ``x1, y1, x2, y2`` of each path, rectangle or polygon, with the shape's attributes."""
    shapes = as_polygons(shapes)
    attributes = get_attribute_columns(shapes)
    return (
        shapes.selectExpr(
            *attributes,
            f"{'explode(rings)' if infer_geometry_kind(shapes) is GeometryKind.POLYGON else 'path'} AS _line",
        )
        .selectExpr("*", "explode(sequence(0, greatest(size(_line) - 2, 0))) AS _at")
        .selectExpr(
            *attributes,
            *Edge.between(
                "_line[_at]", "_line[least(_at + 1, size(_line) - 1)]"
            ).columns(),
        )
    )


def explode_chains(df: DataFrame, prefix: str = "") -> DataFrame:
    """Explode ``outline`` into one row per ``chain``, indexed by ``chain_no``. ``prefix`` applies to all three."""
    # Outlines are never empty. With an inner explode, Spark would evaluate each one again just to check for that.
    return df.selectExpr(
        "*", f"posexplode_outer({prefix}outline) AS ({prefix}chain_no, {prefix}chain)"
    )


def explode_chain_edges(df: DataFrame, prefix: str = "") -> DataFrame:
    """Explode ``chain`` into edges ``x1, y1, x2, y2``, indexed by ``edge_no``. ``prefix`` applies to all of these."""
    xs = f"_{prefix}xs"
    ys = f"_{prefix}ys"
    edge_no = f"{prefix}edge_no"
    edge = Edge(
        f"{xs}[{edge_no}]",
        f"{ys}[{edge_no}]",
        f"{xs}[{edge_no} + 1]",
        f"{ys}[{edge_no} + 1]",
    )
    return (
        df.selectExpr("*", f"{prefix}chain.xs AS {xs}", f"{prefix}chain.ys AS {ys}")
        .selectExpr("*", f"explode(sequence(0, size({xs}) - 2)) AS {edge_no}")
        .selectExpr("*", *edge.columns(prefix))
    )


def intersecting_edges(pairs: DataFrame, columns: Sequence[Sql]) -> DataFrame:
    """Return one row per pair of intersecting edges from ``left_outline`` and ``right_outline``.

    Each row has the given columns plus, for each side, the edge, its chain and edge indices, ``line`` and ``is_ray``.
    ``is_crossing`` is true if the edges intersect at a single point that is not an endpoint of either.
    Rays are clipped to the bounding box of the chain they are tested against.
    """
    left_bbox = Box.named("left_chain.")
    right_bbox = Box.named("right_chain.")
    chains = explode_chains(explode_chains(pairs, "left_"), "right_")
    chains = chains.filter(
        f"{left_bbox.meets(right_bbox)} AND NOT (left_chain.is_ray AND right_chain.is_ray)"
    )
    candidates = explode_chain_edges(chains, "left_").filter(
        LEFT_EDGE.box().meets(right_bbox)
    )
    candidates = explode_chain_edges(candidates, "right_").filter(
        LEFT_EDGE.box().meets(RIGHT_EDGE.box())
    )
    column_templates = [
        "{0}chain_no",
        "{0}edge_no",
        "{0}chain.line AS {0}line",
        "{0}chain.is_ray AS {0}is_ray",
    ]
    metadata_columns = [
        template.format(side)
        for side in ("left_", "right_")
        for template in column_templates
    ]
    candidates = candidates.selectExpr(
        *columns,
        *_clipped_edge_columns("left_", right_bbox),
        *_clipped_edge_columns("right_", left_bbox),
        *metadata_columns,
    )
    intersections = with_column_once(
        candidates, "_straddle", classify_edge_intersection(LEFT_EDGE, RIGHT_EDGE)
    ).filter("_straddle <= 0")
    return intersections.selectExpr(
        "* EXCEPT (_straddle)", "_straddle < 0 AS is_crossing"
    )


def _clipped_edge_columns(side: str, other_bbox: Box) -> list[Sql]:
    edge = Edge.named(side)
    return edge._replace(
        x2=f"IF({side}chain.is_ray, {other_bbox.maxx}, {edge.x2})"
    ).columns(side)
