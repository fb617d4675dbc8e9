"""Joins by planar distance."""

from pyspark.sql import DataFrame

from planara.functions import measures
from planara.functions.literals import double
from planara.geometry import GeometryKind, get_attribute_columns, infer_geometry_kind
from planara.operators.candidates import index_shapes, require_disjoint_columns
from planara.operators.collections import (
    as_polygons,
    bounding_box,
    group_by_geometry,
    select_attributes,
)
from planara.operators.points import NEAR_EDGE, relate_points
from planara.plans.cells import CellIndex, join_points
from planara.plans.frames import named
from planara.plans.shares import store_and_repartition
from planara.plans.skew import lookup


def distance_join(shapes: DataFrame, points: DataFrame, limit: float) -> DataFrame:
    """One row per shape and point at a ``distance`` of at most ``limit``, with the shape's attributes and the point.

    Shapes may be of any kind. A point that a polygon holds is at distance 0 from it.
    """
    if not limit >= 0:
        raise ValueError("the distance must not be negative")
    attributes = get_attribute_columns(shapes)
    require_disjoint_columns(attributes, points.columns)
    if infer_geometry_kind(shapes) is GeometryKind.POINT:
        reach = bounding_box(shapes).grown(limit).columns()
        index = CellIndex.build(
            shapes.selectExpr(*attributes, "x AS _centre_x", "y AS _centre_y", *reach)
        )
        squared = measures.squared_distance("x", "y", "_centre_x", "_centre_y")
        pairs = join_points(points, index).filter(
            f"{squared} <= {double(limit * limit)}"
        )
        return pairs.selectExpr(
            *attributes, *points.columns, f"sqrt({squared}) AS distance"
        )

    index = index_shapes(as_polygons(shapes), margin=limit)
    pairs = relate_points(
        index, points, limit, _gap=f"min({measures.distance_to_edge(NEAR_EDGE)})"
    )
    distance = (
        f"IF(is_held OR _gap < {double(measures.MIN_DISTANCE)}, 0D, _gap) AS distance"
    )
    return pairs.filter(f"is_held OR _gap <= {double(limit)}").selectExpr(
        *attributes, *points.columns, distance
    )


def nearest_shape(
    points: DataFrame, shapes: DataFrame, key: str, limit: float
) -> DataFrame:
    """Add to each point the ``key`` of the nearest shape within ``limit`` and its ``distance``; nulls without one.

    Among shapes that are equally near but for rounding, as roads at a junction, the lowest key wins.
    """
    distinct = select_attributes(group_by_geometry(shapes, **{key: f"min({key})"}), key)
    pairs = distance_join(distinct, points.select("x", "y").distinct(), limit)
    # A window normalises doubles, and would not recognise a partitioning by the coordinates themselves.
    nearest = (
        store_and_repartition(pairs.selectExpr("*", "hash(x, y) AS _place"), ["_place"])
        .selectExpr("*", "min(distance) OVER (PARTITION BY _place, x, y) AS shortest")
        .filter(f"distance <= shortest + {double(measures.MIN_DISTANCE)}")
        .groupBy("_place", "x", "y")
        .agg(*named(**{key: f"min({key})"}, distance="min(distance)"))
        .drop("_place")
    )
    return lookup(points, nearest, ["x", "y"], "left")
