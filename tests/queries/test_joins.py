import math

import numpy as np

from planara.queries import joins
from tests.support import geometry
from tests.support.comparing import assert_rows_equal, covers_queries
from tests.support.tables import (
    box_of,
    group_by,
    point_in_polygon_join,
    intersects_join,
    bbox_join,
)


def listed(values) -> str:
    return ",".join(map(str, sorted(values)))


def snap_to_zero(distance: float) -> float:
    return distance if distance >= 1e-12 else 0.0


@covers_queries(joins.polygon_join_job)
def test_polygon_join_job(rows, plain):
    pairs_by_window = group_by(
        plain.coverage_with_zones,
        lambda pair: (pair[0].line_id, pair[0].piece, pair[0].payload),
    )
    expected = [
        (*window, len(pairs), listed(zone.line_id for _, zone in pairs))
        for window, pairs in pairs_by_window.items()
    ]
    assert_rows_equal(rows, expected)


@covers_queries(joins.windows_per_object)
def test_windows_per_object(rows, plain):
    payloads_by_zone = group_by(
        plain.coverage_with_zones,
        lambda pair: pair[1].line_id,
        lambda pair: pair[0].payload,
    )
    expected = [
        (
            zone.line_id,
            len(payloads_by_zone[zone.line_id]),
            listed(set(payloads_by_zone[zone.line_id])) or None,
        )
        for zone in plain.zones
    ]
    assert_rows_equal(rows, expected)


@covers_queries(joins.point_in_polygon_join)
def test_point_in_polygon_join(rows, plain):
    expected = [
        (zone.line_id, probe.point_id, probe.payload)
        for zone, probe in plain.zones_with_probes
    ]
    assert_rows_equal(rows, expected)


@covers_queries(joins.polygon_polygon_join)
def test_polygon_polygon_join(rows, plain):
    pairs = intersects_join(plain.coverage, plain.shapes)
    expected = [
        (window.id, window.piece, shape.id, shape.piece, window.payload, shape.payload)
        for window, shape in pairs
    ]
    assert_rows_equal(rows, expected)


@covers_queries(joins.polygon_covers_join)
def test_polygon_covers_join(rows, plain):
    expected = [
        (window.id, window.piece, shape.id, shape.piece)
        for window, shape in bbox_join(plain.coverage, plain.shapes)
        if geometry.covers(window.rings, shape.rings)
    ]
    assert_rows_equal(rows, expected)


@covers_queries(joins.window_covers_rect)
def test_window_covers_rect(rows, plain):
    expected = [
        (zone.line_id, box.line_id)
        for zone, box in bbox_join(plain.zones, plain.boxes)
        if geometry.covers(zone.rings, geometry.make_rectangle(*box_of(box)))
    ]
    assert_rows_equal(rows, expected)


@covers_queries(joins.road_zone_join)
def test_road_zone_join(rows, plain):
    expected = [
        (road.line_id, zone.line_id)
        for road, zone in bbox_join(plain.roads, plain.zones)
        if geometry.intersect([road.path], zone.rings, left_filled=False)
    ]
    assert_rows_equal(rows, expected)


@covers_queries(joins.join_result_size)
def test_join_result_size(rows, plain):
    def summarize_matches(matches):
        pairs = [(zone.line_id, point.line_id) for zone, point in matches]
        min_pair = min(pairs, default=(None, None))
        return (
            len(pairs),
            len({zone for zone, _ in pairs}),
            len({point for _, point in pairs}),
            *min_pair,
        )

    covers_matches = plain.zones_with_landmarks
    interior_matches = [
        (zone, point)
        for zone, point in covers_matches
        if not geometry.is_on_boundary(zone.rings, (point.x, point.y))
    ]
    assert_rows_equal(
        rows,
        [
            ("covers", *summarize_matches(covers_matches)),
            ("interior", *summarize_matches(interior_matches)),
        ],
    )


@covers_queries(joins.join_size_estimate)
def test_join_size_estimates_are_within_ten_percent(rows, plain):
    true_sizes = {
        "zones_probes": len(plain.zones_with_probes),
        "coverage_zones": len(plain.coverage_with_zones),
        "landmarks_probes": len(plain.stated("distance_join")),
    }
    estimates = dict(rows)
    assert estimates.keys() == true_sizes.keys()
    for name, size in true_sizes.items():
        assert abs(estimates[name] - size) <= 0.1 * size


@covers_queries(joins.shape_distance_join)
def test_shape_distance_join(rows, plain):
    def compute_distance(pair):
        rings = pair[0].rings
        point = (pair[1].x, pair[1].y)
        return (
            0.0
            if geometry.holds(rings, point)
            else geometry.distance_to_lines(rings, point)
        )

    distances_by_pair = group_by(
        bbox_join(plain.shapes, plain.landmarks, 0.011),
        lambda pair: (pair[0].id, pair[1].line_id),
        compute_distance,
    )
    expected = [
        (*pair, snap_to_zero(min(distances)))
        for pair, distances in distances_by_pair.items()
        if min(distances) <= 0.01
    ]
    assert_rows_equal(rows, expected, tolerance=1e-8)


@covers_queries(joins.nearest_road)
def test_nearest_road(rows, plain):
    road_distances = [
        (
            point.line_id,
            geometry.distance_to_lines([road.path], (point.x, point.y)),
            road.line_id,
        )
        for road, point in bbox_join(plain.roads, plain.landmarks, 0.011)
    ]
    candidates = group_by(
        [row for row in road_distances if row[1] <= 0.01],
        lambda row: row[0],
        lambda row: row[1:],
    )

    def find_nearest(roads):
        if not roads:
            return None, None
        min_distance = min(roads)[0]
        return min(
            road_id for distance, road_id in roads if distance <= min_distance + 1e-12
        ), snap_to_zero(min_distance)

    expected = [
        (point.line_id, *find_nearest(candidates[point.line_id]))
        for point in plain.landmarks
    ]
    assert_rows_equal(rows, expected, tolerance=1e-8)


@covers_queries(joins.knn_join)
def test_knn_join(rows, plain):
    landmarks = sorted(plain.landmarks)
    xs = np.array([point.x for point in landmarks])
    ys = np.array([point.y for point in landmarks])
    expected = []
    for probe in plain.probes:
        squared_distances = (xs - probe.x) * (xs - probe.x) + (ys - probe.y) * (
            ys - probe.y
        )
        for rank in range(1, min(3, len(landmarks)) + 1):
            nearest_idx = squared_distances.argmin()
            expected.append(
                (
                    probe.point_id,
                    rank,
                    landmarks[nearest_idx].line_id,
                    math.sqrt(squared_distances[nearest_idx]),
                )
            )
            squared_distances[nearest_idx] = np.inf
    assert_rows_equal(rows, expected)


@covers_queries(joins.mapper_join_job)
def test_mapper_join_job(rows, plain):
    lines = dict(plain.select("SELECT line_id, line_text FROM box_lines"))
    labels = {
        line_id: ",".join(text.rstrip(",").split(",")[4:]) or None
        for line_id, text in lines.items()
    }
    expected = [
        (window.line_id, window.piece, box.line_id, window.payload, labels[box.line_id])
        for window, box in bbox_join(plain.coverage, plain.boxes)
        if geometry.intersect(window.rings, geometry.make_rectangle(*box_of(box)))
    ]
    assert_rows_equal(rows, expected)


@covers_queries(joins.saved_grid_join)
def test_saved_grid_join(rows, plain):
    expected = [
        ("zone_lines", zone.line_id, 0, probe.point_id)
        for zone, probe in plain.zones_with_probes
    ]
    coverage_matches = point_in_polygon_join(plain.coverage, plain.probes)
    expected += [
        ("coverage_lines", window.line_id, window.piece, probe.point_id)
        for window, probe in coverage_matches
    ]
    assert_rows_equal([row[:4] for row in rows], expected)

    ids, xs, ys = map(
        np.array, zip(*((probe.point_id, probe.x, probe.y) for probe in plain.probes))
    )
    max_ties = max(
        np.unique(values, return_counts=True)[1].max() for values in (xs, ys)
    )
    ids_by_cell = group_by(rows, lambda row: row[4:], lambda row: row[3])
    assert len({cell[0] for cell in ids_by_cell} & set(range(64))) == len(ids_by_cell)
    for (_, *bounds), assigned_ids in ids_by_cell.items():
        west, south, east, north = np.array(bounds, float)
        ids_in_bounds = ids[
            ~((xs < west) | (xs >= east) | (ys < south) | (ys >= north))
        ]
        assert (
            set(assigned_ids) <= set(ids_in_bounds)
            and len(ids_in_bounds) <= 1.25 * len(ids) / 64 + 2 * max_ties
        )
