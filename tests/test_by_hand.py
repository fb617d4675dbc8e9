"""Test the built-in queries against hand-computed results. All input lines, including malformed ones, are synthetic."""

import pyarrow.parquet as pq
import pytest

from planara.queries import joins, loading
from planara.queries.tables import SCHEMAS
from planara.sources.lines import LINE_SCHEMA
from tests.support import frames
from tests.support.comparing import assert_rows_equal

SOURCE_LINES = {
    "coverage_lines": [
        "WKT;DN",
        "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 7, 5 5)));-70",
    ],
    "zone_lines": ["-100,30,-90,30,-90,40", "-70,50,-60,50,-60,55", "0,0,1,0,1,1"],
    "landmark_lines": ["3,4,shop", "-1,9", "999,x"],
    "box_lines": ["0,0,2,2", "3,3,1,1", "3,0,3,1", "9,9,9"],
    "road_lines": ["1,2"],
}


@pytest.fixture
def tiny(tmp_path) -> str:
    rows_by_table = {
        name: [(n, "file", text) for n, text in enumerate(lines)]
        for name, lines in SOURCE_LINES.items()
    }
    rows_by_table["stored_shapes"] = [
        (7, "POLYGON ((0 0, 4 0, 4 4, 0 0), (2 1, 3 1, 3 2, 2 1))", None),
        (8, "POINT (1 1)", 1),
    ]
    rows_by_table["probe_points"] = [
        (n, 1, None, None, x, 2.0, 0)
        for n, x in ((1, 5.0), (1, 5.0), (2, -5.0), (3, 500.0))
    ]
    for name, rows in rows_by_table.items():
        pq.write_table(
            frames.table(rows, SCHEMAS.get(name, LINE_SCHEMA)),
            tmp_path / f"{name}.parquet",
        )
    return str(tmp_path)


def test_rect_join_matches_overlapping_and_touching_boxes(spark, tiny):
    assert_rows_equal(
        joins.rect_intersects_join(spark, tiny),
        [(0, 1, 1, 1, 2, 2), (1, 2, 3, 1, 3, 1)],
    )


def test_envelopes_exclude_malformed_lines_and_duplicate_probes(spark, tiny):
    expected = [
        ("coverage_lines", 2, 0, 0, 6, 7),
        ("zone_lines", 3, -100, 0, 1, 55),
        ("landmark_lines", 2, -1, 4, 3, 9),
        ("box_lines", 3, 0, 0, 3, 3),
        ("road_lines", 0, None, None, None, None),
        ("probe_points", 2, -5, 2, 5, 2),
    ]
    assert_rows_equal(loading.boundary_envelope(spark, tiny), expected)


def test_viewport_filter_includes_shapes_touching_the_boundary(spark, tiny):
    expected = [
        ("zone_lines", 0, -100, 30, -90, 40, True),
        ("zone_lines", 1, -70, 50, -60, 55, False),
    ]
    assert_rows_equal(loading.viewport_filter(spark, tiny), expected)


def test_polygons_from_all_formats_share_one_schema(spark, tiny):
    expected = [
        ("coverage_lines", 1, 0, "file", -70, 4, 0, 0, 1, 1),
        ("coverage_lines", 1, 1, "file", -70, 4, 5, 5, 6, 7),
        ("stored_shapes", 7, 0, None, None, 8, 0, 0, 4, 4),
        ("zone_lines", 0, 0, "file", None, 4, -100, 30, -90, 40),
        ("zone_lines", 1, 0, "file", None, 4, -70, 50, -60, 55),
        ("zone_lines", 2, 0, "file", None, 4, 0, 0, 1, 1),
        ("box_lines", 0, 0, "file", None, 5, 0, 0, 2, 2),
        ("box_lines", 1, 0, "file", None, 5, 1, 1, 3, 3),
        ("box_lines", 2, 0, "file", None, 5, 3, 0, 3, 1),
    ]
    assert_rows_equal(loading.load_union(spark, tiny), expected)
