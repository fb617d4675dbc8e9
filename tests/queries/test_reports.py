import math
from bisect import bisect_left, bisect_right
from itertools import pairwise, product
from statistics import fmean

import pytest

from planara.queries import reports
from tests.support import geometry
from tests.support.comparing import assert_rows_equal, covers_queries
from tests.support.tables import (
    group_by,
    point_in_polygon_join,
    intersects_join,
    bbox_join,
)


@covers_queries(reports.best_coverage_at_point)
def test_best_coverage_at_point(rows, plain):
    windows_by_probe = group_by(
        point_in_polygon_join(plain.coverage, plain.probes),
        lambda pair: pair[1],
        lambda pair: pair[0],
    )

    def find_best_coverage(probe):
        if not windows_by_probe[probe]:
            return None, None, None, None
        window = min(
            windows_by_probe[probe],
            key=lambda window: (-window.payload, window.line_id, window.piece),
        )
        difference = None if probe.payload is None else probe.payload - window.payload
        return window.line_id, window.piece, window.payload, difference

    expected = [
        (probe.point_id, len(windows_by_probe[probe]), *find_best_coverage(probe))
        for probe in plain.probes
    ]
    assert_rows_equal(rows, expected)


@covers_queries(reports.coverage_gaps_by_district)
def test_coverage_gaps_by_district(rows, plain):
    covered = {
        point for _, point in point_in_polygon_join(plain.coverage, plain.landmarks)
    }
    points_by_district = group_by(
        point_in_polygon_join(plain.districts, plain.landmarks),
        lambda pair: pair[0].id,
        lambda pair: pair[1],
    )
    counts = {
        (
            piece.id,
            len(set(points_by_district[piece.id])),
            len(set(points_by_district[piece.id]) - covered),
        )
        for piece in plain.districts
    }
    expected = [
        (district, total, uncovered, uncovered / total if total else None)
        for district, total, uncovered in counts
    ]
    assert_rows_equal(rows, expected)


@covers_queries(reports.area_weighted_payload)
def test_area_weighted_payload(rows, plain):
    overlaps = [
        (
            zone.line_id,
            window.payload,
            geometry.intersection_area(window.rings, zone.rings),
        )
        for window, zone in plain.coverage_with_zones
    ]
    expected = []
    for zone_id, zone_overlaps in group_by(
        [row for row in overlaps if row[2] > 1e-10], lambda row: row[0]
    ).items():
        _, payloads, areas = zip(*zone_overlaps)
        expected.append(
            (zone_id, len(zone_overlaps), sum(areas), fmean(payloads, areas))
        )
    assert_rows_equal(rows, expected, tolerance=1e-8)


@covers_queries(reports.zone_coverage_share)
def test_zone_coverage_share(rows, plain):
    def is_covered(inside):
        return inside[:, 0] & inside[:, 1:].any(axis=1)

    usable_pairs = [
        pair for pair in plain.coverage_with_zones if pair[0].payload >= -95
    ]
    windows_by_zone = group_by(
        usable_pairs, lambda pair: pair[1].line_id, lambda pair: pair[0].rings
    )
    for (zone_id, *actual), zone in zip(sorted(rows), sorted(plain.zones), strict=True):
        area = geometry.union_area([zone.rings])
        covered_area = geometry.area_where(
            [zone.rings, *windows_by_zone[zone_id]], is_covered, (zone.minx, zone.maxx)
        )
        assert zone_id == zone.line_id
        assert actual == pytest.approx(
            [area, covered_area, covered_area / area if area else None],
            rel=1e-8,
            abs=1e-11,
        )


@covers_queries(reports.district_lookup)
def test_district_lookup(rows, plain):
    names = dict(plain.select("SELECT district_id, district_name FROM districts"))
    districts_by_point = group_by(
        plain.district_ids_with_probes,
        lambda pair: pair[1].point_id,
        lambda pair: pair[0],
    )
    min_district_ids = {
        point: min(districts_by_point[point], default=None)
        for (point,) in plain.select("SELECT point_id FROM probe_points")
    }
    expected = [
        (point, district, names.get(district), len(districts_by_point[point]))
        for point, district in min_district_ids.items()
    ]
    assert_rows_equal(rows, expected)


@covers_queries(reports.road_length_by_district)
def test_road_length_by_district(rows, plain):
    lengths_by_district = {district.id: [] for district in plain.districts}
    for (district, _), pairs in group_by(
        bbox_join(plain.districts, plain.roads),
        lambda pair: (pair[0].id, pair[1].line_id),
    ).items():
        length = geometry.clipped_length(
            pairs[0][1].path, [piece.rings for piece, _ in pairs]
        )
        lengths_by_district[district] += [length] if length > 1e-9 else []
    expected = [
        (district, len(lengths), sum(lengths))
        for district, lengths in lengths_by_district.items()
    ]
    assert_rows_equal(rows, expected, tolerance=1e-9)


@covers_queries(reports.top_zones_per_district)
def test_top_zones_per_district(rows, plain):
    devices_by_zone = group_by(
        plain.zones_with_probes,
        lambda pair: pair[0].line_id,
        lambda pair: pair[1].device_id,
    )
    counts = {
        zone: (len(set(device_ids) - {None}), len(device_ids))
        for zone, device_ids in devices_by_zone.items()
    }
    district_zone_pairs = {
        (district.id, zone.line_id)
        for district, zone in intersects_join(plain.districts, plain.zones)
    }
    ranked = sorted(
        (district, -counts[zone][0], -counts[zone][1], zone)
        for district, zone in district_zone_pairs
        if zone in counts
    )
    expected = [
        (district, rank, zone, *counts[zone])
        for district, zones in group_by(
            ranked, lambda row: row[0], lambda row: row[3]
        ).items()
        for rank, zone in enumerate(zones[:3], 1)
    ]
    assert_rows_equal(rows, expected)


@covers_queries(reports.zonal_temperature)
def test_zonal_temperature(rows, plain):
    pairs = point_in_polygon_join(
        plain.zones, [cell for cell in plain.readings if cell.acquired_at]
    )
    expected = []
    for key, cells in group_by(
        pairs,
        lambda pair: (pair[0].line_id, pair[1].acquired_at.date()),
        lambda pair: pair[1],
    ).items():
        values = [cell.lst for cell in cells]
        expected.append(
            (
                *key,
                len(cells),
                len({cell.granule_id for cell in cells}),
                min(values),
                max(values),
                fmean(values),
            )
        )
    assert_rows_equal(rows, expected, tolerance=1e-12)


@covers_queries(reports.swath_polygonize)
def test_swath_polygonize(rows, plain):
    readings = group_by(
        plain.readings,
        lambda cell: (math.floor(cell.x * 64), math.floor(cell.y * 64)),
        lambda cell: cell.lst,
    )
    classes = {square: max(values) // 250 for square, values in readings.items()}

    def get_same_class_neighbours(square):
        x, y = square
        return [
            neighbour
            for neighbour in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1))
            if classes.get(neighbour) == classes[square]
        ]

    regions = group_by(
        classes,
        geometry.components(
            classes,
            [
                (square, neighbour)
                for square in classes
                for neighbour in get_same_class_neighbours(square)
            ],
        ).get,
    )
    assert_rows_equal(
        [row[:5] for row in rows],
        [
            (
                *root,
                classes[root],
                len(squares),
                sum(4 - len(get_same_class_neighbours(square)) for square in squares),
            )
            for root, squares in regions.items()
        ],
    )
    for cx, cy, _, n_squares, _, wkt in rows:
        (polygon,) = geometry.parse_wkt(wkt)
        assert geometry.is_valid_region([polygon])
        assert geometry.union_area([polygon]) == pytest.approx(n_squares / 64**2)
        assert all(
            geometry.holds(polygon, ((x + 0.5) / 64, (y + 0.5) / 64))
            for x, y in regions[cx, cy]
        )


@covers_queries(reports.colour_class_breaks)
def test_colour_class_breaks_approximate_quantiles(rows, plain):
    breaks = group_by(sorted(rows), lambda row: row[0], lambda row: row[1:])
    for variable in ("lst", "error_lst", "emis_31", "emis_32"):
        values = sorted(
            value
            for (value,) in plain.select(
                f"SELECT {variable} FROM located_cells WHERE {variable} > 0"
            )
        )
        assert [break_number for break_number, _ in breaks[variable]] == (
            list(range(1, 16)) if values else []
        )
        for break_number, value in breaks[variable]:
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert (
                lower_rank < upper_rank
                and lower_rank / len(values) - 0.001
                <= break_number / 16
                <= upper_rank / len(values) + 0.001
            )
    assert len(breaks) == 4


@covers_queries(reports.road_signal_profile)
def test_road_signal_profile(rows, plain):
    windows_by_road = group_by(
        bbox_join(plain.coverage, plain.roads),
        lambda pair: pair[1].line_id,
        lambda pair: pair[0],
    )
    expected = []
    for road in plain.roads:
        candidates, total_length, cumulative_length = (
            windows_by_road[road.line_id],
            sum(math.dist(*edge) for edge in pairwise(road.path)),
            0.0,
        )
        for level in [
            *sorted({window.payload for window in candidates}, reverse=True),
            None,
        ]:
            coverage_polygons = level is not None and [
                window.rings for window in candidates if window.payload >= level
            ]
            length = (
                geometry.clipped_length(road.path, coverage_polygons)
                if coverage_polygons
                else total_length
            ) - cumulative_length
            expected += (
                [(road.line_id, level, length, length / total_length)]
                if length > 1e-9
                else []
            )
            cumulative_length += length
    assert_rows_equal(rows, expected, tolerance=1e-6)


@covers_queries(reports.zone_trip_flows)
def test_zone_trip_flows(rows, plain):
    zones_by_point = group_by(
        plain.zones_with_probes,
        lambda pair: pair[1].point_id,
        lambda pair: pair[0].line_id,
    )
    valid_probes, trips = [
        probe
        for probe in plain.probes
        if None not in (probe.device_id, probe.observed_at)
    ], []
    for probe in sorted(
        valid_probes,
        key=lambda probe: (probe.device_id, probe.observed_at, probe.point_id),
    ):
        previous = trips[-1][-1] if trips else None
        same_device = previous and previous.device_id == probe.device_id
        if (
            not same_device
            or (probe.observed_at - previous.observed_at).total_seconds() > 1800
        ):
            trips.append([])
        trips[-1].append(probe)
    trips = [trip for trip in trips if len(trip) > 1]
    flows = [
        (zone_pair, trip)
        for trip in trips
        for zone_pair in product(
            zones_by_point[trip[0].point_id], zones_by_point[trip[-1].point_id]
        )
    ]
    expected = [
        (
            *zone_pair,
            len(flow_trips),
            len({trip[0].device_id for trip in flow_trips}),
            fmean(
                (trip[-1].observed_at - trip[0].observed_at).total_seconds()
                for trip in flow_trips
            ),
            fmean(
                sum(math.hypot(b.x - a.x, b.y - a.y) for a, b in pairwise(trip))
                for trip in flow_trips
            ),
        )
        for zone_pair, flow_trips in group_by(
            flows, lambda flow: flow[0], lambda flow: flow[1]
        ).items()
    ]
    assert_rows_equal(rows, expected, tolerance=1e-9)
