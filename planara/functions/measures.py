"""Planar lengths, areas, centroids and distances, in coordinate units."""

from planara.functions.boxes import Box
from planara.functions.edges import Edge
from planara.functions.literals import Sql
from planara.functions.vertices import map_edges

# Areas and distances below these thresholds are floating-point noise for degree coordinates and are reported as 0.
MIN_AREA = 1e-14
MIN_DISTANCE = 1e-12


def array_sum(values: Sql) -> Sql:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (_total, _value) -> _total + _value)"


def squared_distance(x1: Sql, y1: Sql, x2: Sql, y2: Sql) -> Sql:
    """Return ``dx * dx + dy * dy``. All point-to-point distance comparisons use this same formula."""
    return f"(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}))"


def length(vertices: Sql) -> Sql:
    """Return the length of a path or ring."""
    return array_sum(map_edges(vertices, "hypot(_to.x - _from.x, _to.y - _from.y)"))


def perimeter(rings: Sql = "rings") -> Sql:
    """Return the total length of a polygon's rings, including holes."""
    return array_sum(f"transform({rings}, _ring -> {length('_ring')})")


def covered_length(intervals: Sql) -> Sql:
    """Return the length of the union of intervals (structs of ``start`` and ``length``), ignoring any part below 0."""
    added_length = (
        "greatest(_span.length - greatest(_so_far.reach - _span.start, 0D), 0D)"
    )
    max_end = "greatest(_so_far.reach, _span.start + _span.length)"
    next_acc = (
        f"struct(_so_far.covered + {added_length} AS covered, {max_end} AS reach)"
    )
    return f"aggregate(sort_array({intervals}), struct(0D AS covered, 0D AS reach), (_so_far, _span) -> {next_acc}).covered"


def area_moments(rings: Sql = "rings") -> Sql:
    """Return a struct of a polygon's ``area`` and its first moments ``x`` and ``y`` about its first vertex.

    The shell is added and holes are subtracted, regardless of winding order. Each ring is summed relative to its
    own first vertex to preserve precision for small polygons far from the origin.
    """
    x1, y1, x2, y2 = (
        f"({end}.{axis} - _ring[0].{axis})" for end in ("_from", "_to") for axis in "xy"
    )
    triangle = f"struct(({x1} * {y2} - {x2} * {y1}) / 2 AS area, ({x1} + {x2}) / 3 AS x, ({y1} + {y2}) / 3 AS y)"
    zero_moments = "struct(0D AS area, 0D AS x, 0D AS y)"
    sign = "IF(_number = 0, 1, -1) * sign(_sum.area)"
    ring_moments = f"""aggregate({map_edges("_ring", triangle)}, {zero_moments},
        (_sum, _fan) -> struct(
            _sum.area + _fan.area AS area, _sum.x + _fan.area * _fan.x AS x, _sum.y + _fan.area * _fan.y AS y),
        _sum -> struct(
            {sign} * _sum.area AS area,
            {sign} * (_sum.x + _sum.area * (_ring[0].x - {rings}[0][0].x)) AS x,
            {sign} * (_sum.y + _sum.area * (_ring[0].y - {rings}[0][0].y)) AS y))"""
    return f"""aggregate(transform({rings}, (_ring, _number) -> {ring_moments}), {zero_moments},
        (_all, _one) -> struct(_all.area + _one.area AS area, _all.x + _one.x AS x, _all.y + _one.y AS y))"""


def distance_to_edge(edge: Edge, x: Sql = "x", y: Sql = "y") -> Sql:
    """Return the minimum distance from a point to an edge."""
    x1, y1, x2, y2 = edge
    dx, dy = f"({x2} - {x1})", f"({y2} - {y1})"
    abs_cross_product = f"abs(({x} - {x1}) * {dy} - ({y} - {y1}) * {dx})"
    return f"""CASE
        WHEN ({x} - {x1}) * {dx} + ({y} - {y1}) * {dy} <= 0 THEN sqrt({squared_distance(x, y, x1, y1)})
        WHEN ({x} - {x2}) * {dx} + ({y} - {y2}) * {dy} >= 0 THEN sqrt({squared_distance(x, y, x2, y2)})
        ELSE try_divide({abs_cross_product}, sqrt({squared_distance(*edge)})) END"""


def squared_box_distance(left: Box, right: Box) -> Sql:
    """Return the squared distance between the closest points of two boxes."""
    dx = f"greatest({left.minx} - {right.maxx}, {right.minx} - {left.maxx}, 0D)"
    dy = f"greatest({left.miny} - {right.maxy}, {right.miny} - {left.maxy}, 0D)"
    return f"({dx} * {dx} + {dy} * {dy})"
