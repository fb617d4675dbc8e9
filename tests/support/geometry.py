"""Brute-force geometry. A vertex is a pair of floats, a ring a closed list of vertices, a polygon a list of rings."""

import json
import math
import re
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import numpy as np


def orientation(a, b, c) -> int:
    """Return the sign of the turn a, b, c, using exact arithmetic when the points are nearly collinear."""
    left = (b[0] - a[0]) * (c[1] - a[1])
    right = (b[1] - a[1]) * (c[0] - a[0])
    if c in (a, b):
        return 0
    if isinstance(c[0], Fraction) or not abs(left - right) > 1e-9 * (
        abs(left) + abs(right)
    ):
        (ax, ay), (bx, by), (cx, cy) = map(_to_fractions, (a, b, c))
        left = (bx - ax) * (cy - ay)
        right = (by - ay) * (cx - ax)
    return (left > right) - (left < right)


def _to_fractions(point):
    return Fraction(point[0]), Fraction(point[1])


def edges(lines) -> list:
    return [edge for line in lines for edge in pairwise(line)]


def box(lines) -> tuple:
    xs, ys = zip(*(vertex for line in lines for vertex in line))
    return min(xs), min(ys), max(xs), max(ys)


def make_rectangle(minx, miny, maxx, maxy) -> list:
    return [[(minx, miny), (maxx, miny), (maxx, maxy), (minx, maxy), (minx, miny)]]


def find_intersecting_boxes(
    left: list, right: list, margin: float = 0.0
) -> Iterator[tuple[int, int]]:
    """Yield the (left, right) index pairs of all boxes that intersect within the margin."""
    west, south, east, north = np.array(right, float).reshape(-1, 4).T.copy()
    for i, (minx, miny, maxx, maxy) in enumerate(left):
        mask = (
            (west <= maxx + margin)
            & (east >= minx - margin)
            & (south <= maxy + margin)
            & (north >= miny - margin)
        )
        yield from ((i, j) for j in np.flatnonzero(mask).tolist())


def find_candidate_edge_pairs(left: list, right: list) -> Iterator[tuple[int, int]]:
    if len(left) > len(right):
        return ((i, j) for j, i in find_candidate_edge_pairs(right, left))
    endpoints = [np.array(side, float).reshape(-1, 2, 2) for side in (left, right)]
    return find_intersecting_boxes(
        *(np.hstack([side.min(axis=1), side.max(axis=1)]) for side in endpoints)
    )


def is_on_edge(point, edge) -> bool:
    return min(edge) <= point <= max(edge) and orientation(*edge, point) == 0


def is_on_boundary(polygon, point) -> bool:
    return any(is_on_edge(point, edge) for edge in edges(polygon))


def holds(polygon, point) -> bool:
    """Return whether the point is inside or on the polygon, using the even-odd rule with an upward ray."""
    x = point[0]
    spanning_edges = [
        (min(a, b), max(a, b))
        for ring in polygon
        for a, b in pairwise(ring)
        if (a[0] <= x <= b[0] or b[0] <= x <= a[0])
    ]
    if any(is_on_edge(point, edge) for edge in spanning_edges):
        return True
    return (
        sum(x < b[0] and orientation(a, b, point) < 0 for a, b in spanning_edges) % 2
        == 1
    )


def edges_cross_properly(edge_a, edge_b) -> bool:
    return (
        orientation(*edge_a, edge_b[0]) * orientation(*edge_a, edge_b[1]) < 0
        and orientation(*edge_b, edge_a[0]) * orientation(*edge_b, edge_a[1]) < 0
    )


def find_touching_endpoints(edge_a, edge_b) -> list:
    """Return the sorted endpoints of either edge that lie on both edges."""
    return sorted(
        {
            end
            for end in (*edge_a, *edge_b)
            if is_on_edge(end, edge_a) and is_on_edge(end, edge_b)
        }
    )


def edges_intersect(edge_a, edge_b) -> bool:
    return edges_cross_properly(edge_a, edge_b) or bool(
        find_touching_endpoints(edge_a, edge_b)
    )


def boundaries_intersect(left, right) -> bool:
    left, right = edges(left), edges(right)
    return any(
        edges_intersect(left[i], right[j])
        for i, j in find_candidate_edge_pairs(left, right)
    )


def intersect(left, right, left_filled=True) -> bool:
    has_vertex_inside = any(holds(right, ring[0]) for ring in left) or (
        left_filled and any(holds(left, ring[0]) for ring in right)
    )
    return has_vertex_inside or boundaries_intersect(left, right)


def _intersection_point(edge_a, edge_b):
    (ax, ay), (bx, by), (cx, cy), (dx, dy) = map(_to_fractions, (*edge_a, *edge_b))
    t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / (
        (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    )
    return ax + t * (bx - ax), ay + t * (by - ay)


def split_edges(lines, splitters) -> Iterator[tuple]:
    """Split the edges of ``lines`` at ``splitters`` and yield each segment's exact start, midpoint and end."""
    line_edges = edges(lines)
    splitter_edges = edges(splitters)
    split_points = [set(map(_to_fractions, edge)) for edge in line_edges]
    for i, j in find_candidate_edge_pairs(line_edges, splitter_edges):
        crosses = edges_cross_properly(line_edges[i], splitter_edges[j])
        split_points[i].update(
            [_intersection_point(line_edges[i], splitter_edges[j])]
            if crosses
            else map(
                _to_fractions, find_touching_endpoints(line_edges[i], splitter_edges[j])
            )
        )
    for points in split_points:
        for start, end in pairwise(sorted(points)):
            yield start, ((start[0] + end[0]) / 2, (start[1] + end[1]) / 2), end


def _edges_in_x_range(polygon, minx: float, maxx: float) -> list:
    """Return the polygon's edges that overlap the x range, each as a separate line."""
    return [
        (a, b)
        for a, b in edges(polygon)
        if (a[0] <= maxx or b[0] <= maxx) and (a[0] >= minx or b[0] >= minx)
    ]


def covers(window, shape, filled=True) -> bool:
    """Return whether the window covers the shape, testing every vertex, split edge and face of their arrangement."""
    west, _, east, _ = box(shape)
    window = _edges_in_x_range(window, west, east)
    if not all(holds(window, vertex) for ring in shape for vertex in ring):
        return False
    if not any(find_intersecting_boxes([box(shape)], [box([edge]) for edge in window])):
        return True
    if not all(
        holds(window, midpoint) for _, midpoint, _ in split_edges(shape, window)
    ):
        return False
    all_lines = [*window, *shape]
    slab_bounds = sorted(
        {
            end[0]
            for segment in split_edges(all_lines, all_lines)
            for end in segment[::2]
            if west <= end[0] <= east
        }
    )
    for x in ((low + high) / 2 for low, high in pairwise(slab_bounds) if filled):
        spanning_edges = [
            (_to_fractions(a), _to_fractions(b))
            for a, b in edges(all_lines)
            if (a[0] < x) != (b[0] < x)
        ]
        crossing_ys = sorted(
            {
                a[1] + (x - a[0]) / (b[0] - a[0]) * (b[1] - a[1])
                for a, b in spanning_edges
            }
        )
        face_points = [(x, (low + high) / 2) for low, high in pairwise(crossing_ys)]
        if any(
            holds(shape, point) and not holds(window, point) for point in face_points
        ):
            return False
    return True


def clipped_length(path, polygons) -> float:
    total = 0.0
    path_edges = edges([path])
    for i in sorted(
        {
            j
            for _, j in find_intersecting_boxes(
                list(map(box, polygons)), [box([path_edge]) for path_edge in path_edges]
            )
        }
    ):
        edge = path_edges[i]
        candidate_edges = [
            _edges_in_x_range(polygon, min(edge)[0], max(edge)[0])
            for polygon in polygons
        ]
        segments = split_edges(
            [edge], [line for lines in candidate_edges for line in lines]
        )
        total += sum(
            _segment_length(start, end)
            for start, midpoint, end in segments
            if any(holds(lines, midpoint) for lines in candidate_edges)
        )
    return total


def shared_boundary_length(left, right) -> float:
    left_edges = edges(left)
    right_edges = edges(right)
    overlaps = [
        endpoints
        for i, j in find_candidate_edge_pairs(left_edges, right_edges)
        if len(endpoints := find_touching_endpoints(left_edges[i], right_edges[j])) == 2
    ]
    return sum(
        _segment_length(start, end)
        for start, _, end in set(split_edges(overlaps, overlaps))
    )


def _segment_length(start, end) -> float:
    return math.hypot(end[0] - start[0], end[1] - start[1])


def distance_to_lines(lines, point) -> float:
    endpoints = np.array(edges(lines)) - point
    start = endpoints[:, 0]
    direction = endpoints[:, 1] - endpoints[:, 0]
    t = np.clip(
        -(start * direction).sum(axis=1)
        / np.maximum((direction * direction).sum(axis=1), 1e-300),
        0,
        1,
    )
    return float(np.hypot(*(start + t[:, None] * direction).T).min())


def area_where(
    polygons,
    predicate: Callable[[np.ndarray], np.ndarray],
    x_range=(-math.inf, math.inf),
) -> float:
    """Return the area where the polygon membership mask satisfies the predicate, summed over vertical slabs."""
    indexed_edges = [
        (n, edge)
        for n, polygon in enumerate(polygons)
        for edge in _edges_in_x_range(polygon, *x_range)
    ]
    lines = [edge for _, edge in indexed_edges]
    oblique_edges = [(a, b) for a, b in lines if a[0] != b[0] and a[1] != b[1]]
    crossings = [
        (oblique_edges[i], lines[j])
        for i, j in find_candidate_edge_pairs(oblique_edges, lines)
        if edges_cross_properly(oblique_edges[i], lines[j])
    ]
    slab_bounds = {end[0] for edge in lines for end in edge} | {
        float(_intersection_point(*pair)[0]) for pair in crossings
    }
    polygon_ids, (x1, y1, x2, y2) = (
        np.array([n for n, _ in indexed_edges], int),
        np.array(lines, float).reshape(-1, 4).T,
    )
    slab_bounds = np.unique(np.clip(sorted(slab_bounds), *x_range))
    slab, i = np.nonzero(
        (np.minimum(x1, x2) <= slab_bounds[:-1, None])
        & (np.maximum(x1, x2) >= slab_bounds[1:, None])
    )
    low = slab_bounds[slab]
    high = slab_bounds[slab + 1]
    heights = (
        y1[i]
        - y1[:1]
        + ((low - x1[i]) + (high - x1[i])) / 2 / (x2[i] - x1[i]) * (y2[i] - y1[i])
    )
    order = np.lexsort((heights, slab))
    inside = np.logical_xor.accumulate(
        polygon_ids[i[order], None] == np.arange(len(polygons))
    )[:-1]
    return float(
        ((high - low)[order][:-1] * np.diff(heights[order]))[predicate(inside)].sum()
    )


def intersection_area(left, right) -> float:
    min_xs, _, max_xs, _ = zip(box(left), box(right))
    return area_where(
        [left, right], lambda inside: inside.all(axis=1), (max(min_xs), min(max_xs))
    )


def union_area(polygons) -> float:
    return area_where(polygons, lambda inside: inside.any(axis=1))


def symmetric_difference_area(left: list, right: list) -> float:
    """Return the area covered by exactly one of the two lists of polygons."""
    return area_where(
        [*left, *right],
        lambda inside: inside[:, : len(left)].any(axis=1)
        != inside[:, len(left) :].any(axis=1),
    )


def drop_consecutive_duplicates(ring) -> list:
    return [vertex for vertex, _ in groupby(ring)]


def meets_itself(ring) -> bool:
    ring_edges = edges([ring])
    for i, j in find_candidate_edge_pairs(ring_edges, ring_edges):
        are_adjacent = j - i in (1, len(ring_edges) - 1)
        if i < j and (
            len(find_touching_endpoints(ring_edges[i], ring_edges[j])) > 1
            if are_adjacent
            else edges_intersect(ring_edges[i], ring_edges[j])
        ):
            return True
    return False


def defect(polygon) -> str:
    shell, *holes = rings = [drop_consecutive_duplicates(ring) for ring in polygon]
    if any(
        len(ring) < 2 or all(orientation(*ring[:2], vertex) == 0 for vertex in ring)
        for ring in rings
    ):
        return "flat"
    if any(map(meets_itself, rings)):
        return "self_contact"
    if any(
        boundaries_intersect([ring_a], [ring_b])
        for ring_a, ring_b in combinations(rings, 2)
    ):
        return "rings_meet"
    if not all(holds([shell], hole[0]) for hole in holes):
        return "hole_outside"
    if any(
        holds([hole_a], hole_b[0]) or holds([hole_b], hole_a[0])
        for hole_a, hole_b in combinations(holes, 2)
    ):
        return "nested_holes"
    return "valid"


def ring_moments(ring) -> tuple[Fraction, Fraction, Fraction]:
    """Return the ring's unsigned area and its centroid coordinates multiplied by that area."""
    shoelace_terms = [
        (a[0] * b[1] - a[1] * b[0], a[0] + b[0], a[1] + b[1])
        for a, b in pairwise(map(_to_fractions, ring))
    ]
    area = sum(cross for cross, _, _ in shoelace_terms) / 2
    sign = (area > 0) - (area < 0)
    return (
        sign * area,
        sign * sum(cross * x for cross, x, _ in shoelace_terms) / 6,
        sign * sum(cross * y for cross, _, y in shoelace_terms) / 6,
    )


def is_valid_region(polygons) -> bool:
    """Check that rings are simple and touch only at points, holes are in their shells, and polygons do not overlap."""
    rings = [ring for polygon in polygons for ring in polygon]
    ring_edges = edges(rings)
    edges_cross_or_overlap = any(
        i < j
        and (
            edges_cross_properly(ring_edges[i], ring_edges[j])
            or len(find_touching_endpoints(ring_edges[i], ring_edges[j])) > 1
        )
        for i, j in find_candidate_edge_pairs(ring_edges, ring_edges)
    )
    net_ring_area = sum(
        ring_moments(ring)[0] * (-1 if n else 1)
        for polygon in polygons
        for n, ring in enumerate(polygon)
    )
    rings_are_simple = all(
        len(ring) > 3 and ring[0] == ring[-1] and not meets_itself(ring)
        for ring in rings
    )
    return (
        rings_are_simple
        and not edges_cross_or_overlap
        and math.isclose(
            net_ring_area, union_area(polygons), rel_tol=1e-7, abs_tol=1e-16
        )
    )


def parse_wkt(wkt: str | None) -> list:
    """Parse well-formed WKT into nested lists of vertices. A POLYGON is wrapped in a single-element list."""
    if wkt is None:
        return []
    geometry_type, body = wkt.split(" ", 1)
    vertices_json = (
        re.sub(r"([^ (),]+) ([^ (),]+)", r'{"x": "\1", "y": "\2"}', body)
        .replace("(", "[")
        .replace(")", "]")
    )
    coordinates = json.loads(
        vertices_json,
        object_hook=lambda vertex: (float(vertex["x"]), float(vertex["y"])),
    )
    return [coordinates] if geometry_type == "POLYGON" else coordinates


def to_text(polygon) -> str:
    return (
        "POLYGON ("
        + ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in polygon
        )
        + ")"
    )


def components(nodes, links) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for link in links:
        low, high = sorted(map(find_root, link))
        parent[high] = low
    return {node: find_root(node) for node in parent}
