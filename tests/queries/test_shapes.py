import math
from collections import Counter
from itertools import product

import pytest

from planara.queries import shapes
from tests.support import geometry, simplifying
from tests.support.comparing import assert_rows_equal, covers_queries
from tests.support.tables import (
    box_of,
    group_by,
    point_in_polygon_join,
    intersects_join,
    bbox_join,
)


def find_candidate_line_pairs(rows: list) -> list[tuple]:
    return [
        (left, right)
        for left, right in bbox_join(rows, rows)
        if left.line_id < right.line_id
    ]


def assert_is_union(wkt: str | None, area: float, pieces: list) -> None:
    polygons = geometry.parse_wkt(wkt)
    assert area == pytest.approx(geometry.union_area(pieces), rel=1e-8, abs=1e-14)
    assert (wkt is None) == (area == 0)
    assert geometry.is_valid_region(polygons), wkt
    assert geometry.symmetric_difference_area(polygons, pieces) <= 1e-8 * area + 1e-14


@covers_queries(shapes.polygon_measures)
def test_polygon_measures(rows, plain):
    def compute_measures(rings):
        moments = [
            [moment * (-1 if i else 1) for moment in geometry.ring_moments(ring)]
            for i, ring in enumerate(rings)
        ]
        area, x, y = map(sum, zip(*moments))
        perimeter = sum(math.dist(*edge) for edge in geometry.edges(rings))
        return (
            (0.0, perimeter, None, None)
            if area < 1e-14
            else (
                float(area),
                perimeter,
                float(x / area),
                float(y / area),
            )
        )

    expected = [
        (shape.id, shape.piece, *box_of(shape), *compute_measures(shape.rings))
        for shape in plain.shapes
    ]
    assert_rows_equal(rows, expected, tolerance=1e-10)


@covers_queries(shapes.polygon_validity)
def test_polygon_validity(rows, plain):
    expected = [
        (shape.id, shape.piece, geometry.defect(shape.rings)) for shape in plain.shapes
    ]
    assert_rows_equal(rows, expected)


@covers_queries(shapes.polygon_repair)
def test_polygon_repair(rows, plain):
    pieces = group_by(
        plain.shapes, lambda shape: (shape.id, shape.payload), lambda shape: shape.rings
    )
    assert_rows_equal([(shape_id, payload) for shape_id, _, _, payload in rows], pieces)
    for shape_id, wkt, area, payload in rows:
        assert_is_union(wkt, area, pieces[shape_id, payload])


@covers_queries(shapes.coverage_dissolve)
def test_coverage_dissolve(rows, plain):
    pieces = group_by(
        plain.coverage,
        lambda window: (window.file_name, window.payload),
        lambda window: window.rings,
    )
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in pieces.items()]
    )
    for file_name, payload, _, area, wkt in rows:
        assert wkt is None or wkt.startswith("MULTIPOLYGON")
        assert_is_union(wkt, area, pieces[file_name, payload])


@covers_queries(shapes.vector_tile_clip)
def test_vector_tile_clip(rows, plain):
    zone_tile_pairs = {}
    for zone in plain.zones:
        west, south, east, north = (math.floor(bound * 4) for bound in box_of(zone))
        for cx, cy in product(range(west, east + 1), range(south, north + 1)):
            zone_tile_pairs[zone.line_id, cx, cy] = [
                zone.rings,
                geometry.make_rectangle(cx / 4, cy / 4, (cx + 1) / 4, (cy + 1) / 4),
            ]
    areas = [
        (*key, geometry.intersection_area(*pair))
        for key, pair in zone_tile_pairs.items()
    ]
    assert_rows_equal(
        [row[:4] for row in rows],
        [row for row in areas if row[3] > 1e-10],
        tolerance=1e-8,
    )
    for *key, area, wkt in rows:
        polygons, (zone, tile) = geometry.parse_wkt(wkt), zone_tile_pairs[tuple(key)]
        assert geometry.is_valid_region(polygons)
        assert all(
            geometry.holds(tile, vertex)
            for polygon in polygons
            for vertex in polygon[0]
        )
        assert geometry.union_area(polygons) == pytest.approx(area, rel=1e-6)
        assert sum(
            geometry.intersection_area(zone, polygon) for polygon in polygons
        ) == pytest.approx(area, rel=1e-6)


@covers_queries(shapes.duplicate_geometries)
def test_duplicate_geometries(rows, plain):
    def canonicalize(zone):
        vertices = (
            geometry.drop_consecutive_duplicates(zone.rings[0])[:-1]
            or zone.rings[0][:1]
        )
        rotations = (
            ring[i:] + ring[:i]
            for ring in (vertices, vertices[::-1])
            for i in range(len(ring))
        )
        return tuple(min(rotations))

    groups = group_by(plain.zones, canonicalize, lambda zone: zone.line_id).values()
    expected = [
        (line_id, min(group), len(group)) for group in groups for line_id in group
    ]
    assert_rows_equal(rows, expected)


@covers_queries(shapes.zone_adjacency)
def test_zone_adjacency(rows, plain):
    expected = [
        (
            left.line_id,
            right.line_id,
            geometry.shared_boundary_length(left.rings, right.rings),
        )
        for left, right in find_candidate_line_pairs(plain.zones)
        if geometry.boundaries_intersect(left.rings, right.rings)
    ]
    assert_rows_equal(rows, expected, tolerance=1e-9)


@covers_queries(shapes.zone_components)
def test_zone_components(rows, plain):
    edges = [
        (left.line_id, right.line_id)
        for left, right in intersects_join(plain.zones, plain.zones)
    ]
    component_by_zone = geometry.components(
        [zone.line_id for zone in plain.zones], edges
    )
    sizes = Counter(component_by_zone.values())
    assert_rows_equal(
        rows,
        [
            (zone_id, component_id, sizes[component_id])
            for zone_id, component_id in component_by_zone.items()
        ],
    )


@covers_queries(shapes.road_crossings)
def test_road_crossings(rows, plain):
    def crosses(left, right):
        left, right = geometry.edges([left]), geometry.edges([right])
        return any(
            geometry.edges_cross_properly(left[i], right[j])
            for i, j in geometry.find_candidate_edge_pairs(left, right)
        )

    expected = [
        (
            left.line_id,
            right.line_id,
            len(set(left.path) & set(right.path)),
            crosses(left.path, right.path),
        )
        for left, right in find_candidate_line_pairs(plain.roads)
        if geometry.boundaries_intersect([left.path], [right.path])
    ]
    assert_rows_equal(rows, expected)


@covers_queries(shapes.simplify_roads)
def test_simplify_roads_reduces_vertices_within_tolerance(rows, plain):
    paths = {road.line_id: road.path for road in plain.roads}
    assert_rows_equal(
        [row[:2] for row in rows],
        [(road_id, len(path)) for road_id, path in paths.items()],
    )
    for road_id, _, n_after, wkt in rows:
        simplified = geometry.parse_wkt(wkt)
        assert len(simplified) == n_after and simplifying.is_within_tolerance(
            paths[road_id], simplified, 0.001
        )
    reference_vertex_count = sum(
        simplifying.douglas_peucker_size(path, 0.001) for path in paths.values()
    )
    assert sum(row[2] for row in rows) <= 1.01 * reference_vertex_count


@covers_queries(shapes.zone_border_simplify)
def test_zone_border_simplify_preserves_topology(rows, plain):
    simplified = {zone_id: geometry.parse_wkt(wkt)[0] for zone_id, _, _, wkt in rows}
    simplifying.assert_same_topology(
        {zone.line_id: zone.rings for zone in plain.zones}, simplified, 0.001
    )
    assert sum(row[2] for row in rows) <= 0.9 * sum(row[1] for row in rows)


@covers_queries(shapes.join_count_refresh)
def test_join_count_refresh(rows, plain):
    def count_landmarks(pieces):
        counts = Counter(
            shape
            for shape, _ in {
                (piece.id, point.line_id)
                for piece, point in point_in_polygon_join(pieces, plain.landmarks)
            }
        )
        return {piece.id: counts[piece.id] for piece in pieces}

    old_counts = count_landmarks(plain.shapes)
    edit_counts = count_landmarks(
        plain.select("FROM wkt_polygons WHERE source = 'shape_edits'")
    )
    new_counts = {
        shape: old_counts.get(shape) if edit is None else edit_counts[edit]
        for shape, _, _, edit in plain.stated("shape_upsert")
    }
    expected = [
        (shape, old_counts.get(shape), new_counts.get(shape))
        for shape in old_counts | new_counts
        if old_counts.get(shape) != new_counts.get(shape)
    ]
    assert_rows_equal(rows, expected)


@covers_queries(shapes.shape_overlay_job)
def test_shape_overlay_job(rows, plain):
    windows_by_shape, expected = (
        group_by(
            bbox_join(plain.coverage, plain.shapes),
            lambda pair: pair[1].id,
            lambda pair: pair[0],
        ),
        [],
    )
    for shape_id, pieces in group_by(plain.shapes, lambda piece: piece.id).items():
        shape_polygons, candidates = [piece.rings for piece in pieces], {
            (window.id, window.piece): window for window in windows_by_shape[shape_id]
        }
        west, _, east, _ = geometry.box(
            [ring for rings in shape_polygons for ring in rings]
        )

        def compute_overlay_area(windows: list, is_covered: bool) -> float:
            def is_in_overlay(inside):
                return inside[:, : len(shape_polygons)].any(axis=1) & (
                    inside[:, len(shape_polygons) :].any(axis=1) == is_covered
                )

            return geometry.area_where(
                shape_polygons + [window.rings for window in windows],
                is_in_overlay,
                (west, east),
            )

        expected += [
            (
                shape_id,
                *window_key,
                pieces[0].payload,
                window.payload,
                compute_overlay_area([window], True),
            )
            for window_key, window in candidates.items()
        ]
        expected.append(
            (
                shape_id,
                None,
                None,
                pieces[0].payload,
                None,
                compute_overlay_area(candidates.values(), False),
            )
        )
    assert_rows_equal(
        [row[:-1] for row in rows],
        [row for row in expected if row[-1] > 1e-10],
        tolerance=1e-6,
    )
    for *_, area, wkt in rows:
        polygons = geometry.parse_wkt(wkt)
        assert geometry.is_valid_region(polygons) and geometry.union_area(
            polygons
        ) == pytest.approx(area, rel=1e-6)
