"""Test the analysis reports against hand-computed results. All polygons are strips between y = 0 and y = 1."""

import math
from datetime import date, datetime

import pytest

from planara.analysis import coverage, districts, temperature
from planara.sources import swaths
from planara.sources.wkt import from_wkt
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal

format_probe_schema = "point_id bigint, x double, y double, {}".format


def strip(minx: float, maxx: float) -> list:
    return geometry.make_rectangle(minx, 0, maxx, 1)


def make_strips_wkt(*x_ranges: tuple[float, float]) -> str:
    return f"MULTIPOLYGON ({', '.join(geometry.to_text(strip(*x_range)).removeprefix('POLYGON ') for x_range in x_ranges)})"


@pytest.fixture
def windows(spark):
    rows = [
        (7, make_strips_wkt((0, 2)), -80),
        (5, make_strips_wkt((0, 2)), -80),
        (9, make_strips_wkt((30, 31), (1, 3)), -100),
    ]
    return from_wkt(
        frames.create_df(spark, rows, "window_id bigint, wkt string, payload int")
    )


@pytest.fixture
def zones(spark):
    """Return a zone, its duplicate, one that only touches the coverage, one disjoint from it, and one of zero area."""
    return frames.polygons(
        spark,
        [strip(0, 4), strip(0, 4), strip(3, 5), strip(8, 9), strip(1, 1)],
        "zone_id",
    )


@pytest.fixture
def regions(spark):
    rows = [
        (2, None, make_strips_wkt((0, 1), (1, 4))),
        (3, "East", make_strips_wkt((4, 9))),
        (4, "Far", make_strips_wkt((50, 51))),
    ]
    districts_df = frames.create_df(
        spark,
        [*rows, (1, "Lost", None)],
        "district_id bigint, district_name string, wkt string",
    )
    return from_wkt(districts_df).drop("piece")


def test_best_coverage(spark, windows):
    rows = [(1, 2.0, 1.0, 2**31 - 1), (2, 2.5, 0.5, None), (3, 7.0, 0.5, -90)]
    expected = [
        (1, 3, 5, 0, -80, 2**31 + 79),
        (2, 1, 9, 1, -100, None),
        (3, 0, None, None, None, None),
    ]
    assert_rows_equal(
        coverage.find_best_coverage(
            windows, frames.create_df(spark, rows, format_probe_schema("payload int"))
        ),
        expected,
    )


def test_touching_windows_count_in_levels_but_not_in_area_weights(windows, zones):
    expected = [
        (0, 3, "-100,-80"),
        (1, 3, "-100,-80"),
        (2, 1, "-100"),
        (3, 0, None),
        (4, 3, "-100,-80"),
    ]
    assert_rows_equal(coverage.collect_levels_per_zone(windows, zones), expected)
    assert_rows_equal(
        coverage.compute_area_weighted_levels(windows, zones),
        [(0, 3, 6.0, -520 / 6), (1, 3, 6.0, -520 / 6)],
    )


def test_coverage_ratio_does_not_double_count_overlapping_windows(windows, zones):
    expected = [
        (0, 4.0, 3.0, 0.75),
        (1, 4.0, 3.0, 0.75),
        (2, 2.0, 0.0, 0.0),
        (3, 1.0, 0.0, 0.0),
        (4, 0.0, 0.0, None),
    ]
    assert_rows_equal(coverage.compute_coverage_ratio(windows, zones), expected)


def test_coverage_gaps(spark, windows, regions):
    points = frames.points(
        spark, [(1.0, 0.5), (1.0, 0.5), (3.0, 0.0), (4.0, 0.5), (20.0, 0.5)]
    )
    gaps = coverage.count_coverage_gaps(windows, regions, points)
    assert_rows_equal(gaps, [(2, 4, 1, 0.25), (3, 1, 1, 1.0), (4, 0, 0, None)])


def test_district_tagging_returns_one_row_per_probe(spark, regions):
    probes = frames.points(
        spark,
        [
            (1.0, 0.5),
            (4.0, 0.5),
            (5.0, 0.5),
            (20.0, 0.5),
            (None, None),
            (math.nan, 0.5),
        ],
    )
    expected = [
        (0, 2, None, 1),
        (1, 2, None, 2),
        (2, 3, "East", 1),
        *((n, None, None, 0) for n in (3, 4, 5)),
    ]
    assert_rows_equal(districts.tag_with_district(regions, probes), expected)


def test_roads_along_a_border_count_for_both_districts(spark, regions):
    backtracking_road = [(-1.0, 0.5), (5.0, 0.5), (3.0, 0.5)]
    internal_boundary_road = [(1.0, 0.0), (1.0, 1.0)]
    roads = frames.paths(
        spark,
        [
            backtracking_road,
            internal_boundary_road,
            [(4.0, -3.0), (4.0, 0.5)],
            [(50.0, 0.5)] * 2,
        ],
        "road_id",
    )
    assert_rows_equal(
        districts.compute_road_lengths(regions, roads),
        [(2, 3, 6.5), (3, 2, 2.5), (4, 0, 0.0)],
        tolerance=1e-12,
    )


def test_zones_are_ranked_by_devices_then_probes_then_id(spark, regions, zones):
    rows = [
        (1, 0.5, 0.5, 10),
        (2, 0.5, 0.5, 10),
        (3, 0.5, 0.5, None),
        (4, 4.5, 0.5, 10),
        (5, 4.5, 0.5, 11),
    ]
    ranked = districts.find_busiest_zones(
        regions,
        zones,
        frames.create_df(spark, rows, format_probe_schema("device_id bigint")),
        limit=2,
    )
    # Zone 0 only touches district 3, but is still ranked there using all of its probes.
    assert_rows_equal(
        ranked, [(2, 1, 2, 2, 2), (2, 2, 0, 1, 3), (3, 1, 2, 2, 2), (3, 2, 0, 1, 3)]
    )


def test_daily_temperature_skips_cloudy_cells_duplicates_and_granules_without_timestamp(
    spark,
):
    timestamps = {
        1: datetime(2024, 3, 4, 0, 0),
        2: datetime(2024, 3, 4, 23, 59),
        3: datetime(2024, 3, 5),
        4: None,
    }
    granules = frames.create_df(
        spark,
        [
            (granule_id, "scene", timestamp)
            for granule_id, timestamp in timestamps.items()
        ]
        * 2,
        swaths.GRANULE_SCHEMA,
    )
    readings = [
        (1, 0, 100),
        (1, 0, 100),
        (1, 1, 0),
        (1, 2, None),
        (2, 0, 301),
        (3, 0, 50),
        (4, 0, 9),
        (5, 0, 9),
    ]
    rows = [
        (granule_id, 0, scan_col, 1.0, 2.0, lst, 0, 0, 0, 0)
        for granule_id, scan_col, lst in readings
    ]
    zone = frames.polygons(spark, [strip(0, 4)])
    cells = frames.create_df(spark, rows, swaths.CELL_SCHEMA)
    expected = [
        (0, date(2024, 3, 4), 2, 2, 100, 301, 200.5),
        (0, date(2024, 3, 5), 1, 1, 50, 50, 50.0),
    ]
    assert_rows_equal(
        temperature.compute_daily_zone_temperature(zone, cells, granules), expected
    )
