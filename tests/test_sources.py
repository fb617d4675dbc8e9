"""Tests for reading and parsing text sources. The malformed lines in this file are synthetic."""

import gzip

import pytest
from pyspark import StorageLevel
from pyspark.errors import PySparkException

from planara.operators.collections import to_wkt
from planara.sources import swaths
from planara.sources.lines import LINE_SCHEMA, Source, read_lines
from planara.sources.loading import LAYOUTS, load
from planara.sources.mappers import python_mapper, read_mapped, segment_mapper
from planara.sources.wkt import check_wkt, from_wkt
from tests.support import frames
from tests.support.comparing import assert_rows_equal, collect_rows
from tests.support.frames import make_ring

TRIANGLE_WKT = "POLYGON ((0 0, 4 0, 4 4, 0 0))"

# Maps each input line to a (payload, ring count) pair per polygon, or to its rejection reason.
WKT_LINE_CASES = {
    f"{TRIANGLE_WKT};7": [(7, 1)],
    f"{TRIANGLE_WKT};ignored;-7": [(-7, 1)],
    f"{TRIANGLE_WKT}; \t+007 ;;": [(7, 1)],
    f"{TRIANGLE_WKT};-2147483648": [(-(2**31), 1)],
    "POLYGON ((0 0,9 0,9 9,0 9,0 0),(3 3,6 3,6 6,3 3));1": [(1, 2)],
    "MULTIPOLYGON (((0 0,9 0,9 9,0 0),(3 1,6 1,6 2,3 1)) , ((5 5,6 5,6 6,5 5)));3": [
        (3, 2),
        (3, 1),
    ],
    "\t polygon(( 0\t0 ,1e1 0,+1. -.25E+1,0.0 -0 ) ) ;4": [(4, 1)],
    "WKT;DN": "header",
    "WKTish": "header",
    "": "blank",
    " \t": "blank",
    " WKT;DN": "payload",
    ";": "payload",
    TRIANGLE_WKT: "payload",
    f"{TRIANGLE_WKT};": "payload",
    f"{TRIANGLE_WKT};7; ": "payload",
    f"{TRIANGLE_WKT};7.0": "payload",
    f"{TRIANGLE_WKT};2147483648": "payload",
    f"{TRIANGLE_WKT};٧": "payload",
    ";2": "type",
    "POINT (1 1);2": "type",
    "POLYGONZ ((0 0 1, 4 0 1, 4 4 1, 0 0 1));2": "type",
    "POLYGON Z ((0 0 1, 4 0 1, 4 4 1, 0 0 1));2": "geometry",
    "POLYGON EMPTY;2": "geometry",
    "POLYGON ((0 0, 1 0, 0 0));2": "geometry",
    "POLYGON ((0 0, 4 0, 4 4, 0 4));2": "geometry",
    "POLYGON ((0 0, 4 0, 4 1e999, 0 0));2": "geometry",
    "POLYGON ((0 0, 4 0, 4 1.2.3, 0 0));2": "geometry",
    "POLYGON ((0 0, 4 0, 4 NaN, 0 0));2": "geometry",
    "POLYGON ((0 0, 4 0, 4 4, 0 0);2": "geometry",
    f"{TRIANGLE_WKT} x;2": "geometry",
    f"MULTI{TRIANGLE_WKT};2": "geometry",
    "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0)), ((0 0, 4 0, 4 4, 0 1)));2": "geometry",
}

# Per layout: the columns to check, and a mapping from each input line to its expected values or rejection reason.
DELIMITED_LINE_CASES = {
    "points": (
        ["x", "y", "rest"],
        {
            " +38.5\t,-975e-1": (38.5, -97.5, None),
            "1,2,,Zürich, North ,,": (1.0, 2.0, ",Zürich, North "),
            "1,": "short",
            "1;2": "short",
            **dict.fromkeys(
                [
                    "NaN,1",
                    "1,Infinity",
                    ",1",
                    "−1,1",
                    "1f,1",
                    "0x1p3,1",
                    "1e999,1",
                    "1 2,3",
                    "e,1",
                ],
                "not_number",
            ),
        },
    ),
    "rectangles": (
        ["minx", "miny", "maxx", "maxy"],
        {
            "3,1,-2,4,name": (-2.0, 1.0, 3.0, 4.0),
            "1,1,1,1": (1.0,) * 4,
            "": "short",
            "a,b,c,,": "short",
            "1,2,3, ": "not_number",
        },
    ),
    "paths": (
        ["size(path)", "maxx"],
        {
            "0,0,0,0,": (2, 0.0),
            "0,0,5,1,0,0": (3, 5.0),
            "0,0": "short",
            "0,0,1,1,2": "unpaired",
            "0,0,1,1,x,2": "not_number",
        },
    ),
    "polygons": (
        ["was_open", "size(rings[0])"],
        {
            "0,0,4,0,4,4": (True, 4),
            "0,0,4,0,4,4,-0.0,0e5": (False, 4),
            "0,0,4,0,0,0": "short",
            "0,0,4,0": "short",
        },
    ),
}


def create_lines_df(spark, lines):
    return frames.create_df(
        spark, [(n, "made-up.csv", text) for n, text in enumerate(lines)], LINE_SCHEMA
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(configure, request):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parses_wkt_lines(spark, either_sql_mode):
    expected = []
    for line, outcome in WKT_LINE_CASES.items():
        is_rejected = isinstance(outcome, str)
        expected += (
            [(line, outcome, None, None, None)]
            if is_rejected
            else [(line, None, n, *values) for n, values in enumerate(outcome)]
        )
    parsed_df = LAYOUTS["wkt"](create_lines_df(spark, WKT_LINE_CASES)).shapes(
        on_bad="keep"
    )
    assert_rows_equal(
        parsed_df.selectExpr(
            "line_text",
            "reason",
            "piece",
            "IF(reason IS NULL, payload, NULL)",
            "array_size(rings)",
        ),
        expected,
    )


@pytest.mark.parametrize("layout", DELIMITED_LINE_CASES)
def test_parses_delimited_lines(spark, either_sql_mode, layout):
    columns, outcomes = DELIMITED_LINE_CASES[layout]
    expected = [
        (
            (line, outcome, *[None] * len(columns))
            if isinstance(outcome, str)
            else (line, None, *outcome)
        )
        for line, outcome in outcomes.items()
    ]
    parsed_df = LAYOUTS[layout](create_lines_df(spark, outcomes)).shapes(on_bad="keep")
    assert_rows_equal(
        parsed_df.selectExpr(
            "line_text",
            "reason",
            *(f"IF(reason IS NULL, {column}, NULL)" for column in columns),
        ),
        expected,
    )


def test_fail_mode_reports_bad_line_and_ignores_headers(spark):
    valid_lines = ["WKT;DN", f"{TRIANGLE_WKT};1"]
    assert (
        LAYOUTS["wkt"](create_lines_df(spark, valid_lines))
        .shapes(on_bad="fail")
        .count()
        == 1
    )
    with pytest.raises(
        PySparkException, match=r"bad line 2 of made-up.csv \(type\): POINT \(1 1\);2"
    ):
        LAYOUTS["wkt"](create_lines_df(spark, [*valid_lines, "POINT (1 1);2"])).shapes(
            on_bad="fail"
        ).count()


def test_very_long_lines_are_not_truncated(spark):
    long_line = (
        f"POLYGON (({', '.join(f'{n} {n % 7}' for n in [*range(60_000), 0])}));1"
    )
    parsed = LAYOUTS["wkt"](
        create_lines_df(spark, [long_line, long_line.replace("59999 ", "59999x ")])
    )
    assert_rows_equal(
        parsed.rows.selectExpr("array_size(rings[0])", "maxx", "reason"),
        [(60_001, 59_999.0, None), (None, None, "geometry")],
    )


def test_coverage_file_loads_in_line_order(spark, tmp_path):
    format_cell = "POLYGON (({0} 48.02,{1} 48.02,{1} 48.01,{0} 48.01,{0} 48.02))".format
    (tmp_path / "cells.csv").write_text(
        f"WKT;DN\n{format_cell(16.31, 16.32)};-120\n{format_cell(16.33, 16.34)};-106\n{format_cell(16.34, 16.35)};-106"
    )
    polygons = load(
        spark,
        Source(str(tmp_path / "cells.csv")),
        "wkt",
        cache=StorageLevel.MEMORY_ONLY,
    )
    assert collect_rows(polygons.orderBy("line_id").select("payload")) == [
        (-120,),
        (-106,),
        (-106,),
    ]
    assert polygons.storageLevel == StorageLevel.MEMORY_ONLY
    polygons.unpersist()


def test_lines_are_numbered_across_files_and_splits(spark, configure, tmp_path):
    lines_by_file = {
        "a 1+1.csv": [f"first {n}" for n in range(700)],
        "b.csv.gz": ["", "packed"],
        "c.csv": [f"last {n}" for n in range(900)],
    }
    for name, lines in lines_by_file.items():
        content = "\r\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    lines_df = read_lines(
        spark, Source([str(tmp_path / "c.csv"), str(tmp_path / "[ab]*")], partitions=5)
    )
    ordered_lines = [
        (name, line) for name, lines in lines_by_file.items() for line in lines
    ]
    assert_rows_equal(lines_df, [(n, *line) for n, line in enumerate(ordered_lines)])
    assert lines_df.rdd.getNumPartitions() == 5


@pytest.mark.parametrize("separator", ["\t", "|", " ", "'"])
def test_separator_and_offset(spark, tmp_path, separator):
    (tmp_path / "points.txt").write_text(
        separator.join(["id", "", "1.5", "2", "a", "b", ""])
    )
    points = load(spark, Source(str(tmp_path), separator=separator, offset=2), "points")
    assert_rows_equal(points.select("x", "y", "rest"), [(1.5, 2.0, f"a{separator}b")])


def test_mappers_yield_zero_or_more_geometries_per_line(spark, tmp_path):
    (tmp_path / "tracks.txt").write_text("0,0,1,0,1,0,1,2\n5,5\nnonsense\n")
    source = Source(str(tmp_path))
    assert_rows_equal(
        read_mapped(spark, source, segment_mapper).drop("file_name"),
        [(0, 0, 0, 0, 1, 0), (0, 2, 1, 0, 1, 2)],
    )
    large_number_mapper = python_mapper(
        lambda line: [
            (float(field),) for field in line.split(",") if field in ("2", "5")
        ],
        "x double",
    )
    assert_rows_equal(
        read_mapped(spark, source, large_number_mapper).drop("file_name"),
        [(0, 2.0), (1, 5.0), (1, 5.0)],
    )


def test_wkt_round_trip_preserves_edge_case_doubles(spark):
    shapes = frames.polygons(
        spark,
        [
            [
                make_ring(
                    (0.1 + 0.2, -1e-7), (1e22, 5e-324), (-97.26130000000001, 2**53 + 2)
                )
            ]
        ],
    )
    assert_rows_equal(
        from_wkt(to_wkt(shapes)).select("rings"), collect_rows(shapes.select("rings"))
    )


def test_check_wkt_reports_geometry_type_and_status(spark):
    multipolygon_wkt = "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0)), ((5 5, 6 5, 6 6, 5 5)))"
    wkt_df = frames.create_df(
        spark,
        enumerate([TRIANGLE_WKT, None, " ", "42", "polygon empty", multipolygon_wkt]),
        "id int, wkt string",
    )
    common_rows = [
        (0, "POLYGON", "ok"),
        (1, None, "missing"),
        (2, None, "missing"),
        (3, None, "unsupported"),
        (4, "POLYGON", "malformed"),
    ]
    columns = ["id", "geom_type", "status"]
    assert_rows_equal(
        check_wkt(wkt_df).select(columns), common_rows + [(5, "MULTIPOLYGON", "ok")] * 2
    )
    assert_rows_equal(
        check_wkt(wkt_df, split_multipolygons=False).select(columns),
        [*common_rows, (5, "MULTIPOLYGON", "unsupported")],
    )
    with pytest.raises(PySparkException, match="unsupported geometry: 42"):
        check_wkt(wkt_df, fail_on_unsupported=True).collect()


def test_swath_sampling_respects_stride_and_axis_order(spark):
    cells = [
        (1, row, col, 10.0 + row, 20.0 + col, 100 * row + col, None, 0, 0, 0)
        for row in range(5)
        for col in range(3)
    ]
    fill_value_cell = (1, 7, 1, -999.0, -999.0, 5, 0, 0, 0, 0)
    orphan_cell = (2, 1, 1, 0.0, 0.0, 5, 0, 0, 0, 0)
    cells = frames.create_df(
        spark, [*cells, *cells, fill_value_cell, orphan_cell], swaths.CELL_SCHEMA
    )
    granules = frames.create_df(spark, [(1, "scene", None)] * 2, swaths.GRANULE_SCHEMA)
    points = swaths.sample_points(
        cells, granules, ["lst", "qc"], increment=3, offset=1, swap_axes=False
    )
    assert_rows_equal(
        points, [(1, 1, 1, "lst", 11.0, 21.0, 101), (1, 4, 1, "lst", 14.0, 21.0, 401)]
    )
