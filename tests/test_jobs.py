"""Tests for the output that each job writes. All input data, including the malformed lines, is synthetic."""

import json
from dataclasses import replace
from pathlib import Path
from xml.etree import ElementTree

import pytest

from planara import cli
from planara.files import HadoopFileSystem
from planara.geometry import Envelope
from planara.jobs import ingest, maps, places
from planara.jobs.join import join_files, join_with_mappers
from planara.jobs.suite import MapRenderError, map_suite
from planara.plans.staging import shared_folder
from planara.raster.canvas import Canvas
from planara.raster.colours import ChannelRamp
from planara.sources import swaths
from planara.sources.lines import Source
from planara.sources.mappers import (
    labelled_box_mapper,
    python_mapper,
    wkt_payload_mapper,
)
from planara.sources.wkt import from_wkt
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal, collect_rows
from tests.support.images import ReferenceRasterizer, pack_argb, read_png

CANVAS = Canvas(20, 10, Envelope(0, 0, 20, 10))
WINDOW_LINES = [
    "WKT;DN",
    "POLYGON ((50 50, 51 50, 51 51, 50 50));-70",
    "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0)), ((10 0, 14 0, 14 4, 10 0)));-90",
    "POLYGON ((0 0, 4 0;-80",
]
ZONE_LINES = ["x,y", "1,1,9,1,9,8,1,8", "4,0,10,0,7,-3"]


@pytest.fixture
def text_file(tmp_path):
    def write(name: str, lines: list[str]) -> Source:
        (tmp_path / name).write_text("\n".join(lines))
        return Source(str(tmp_path / name))

    return write


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def joining_file_system(spark):
    """Access local files through Hadoop's RawLocalFileSystem, which supports concat."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    for key, value in settings.items():
        hadoop_conf.set(key, value)
    yield
    for key in settings:
        hadoop_conf.unset(key)


def collect_pixel_colours(pixels_df) -> dict:
    return {
        (px, py): argb
        for px, py, argb in collect_rows(pixels_df.select("px", "py", "argb"))
    }


def test_join_writes_windows_pairs_counts_and_rejected_lines(spark, text_file, output):
    report = join_files(
        spark,
        text_file("windows.csv", WINDOW_LINES),
        text_file("zones.csv", ZONE_LINES),
        str(output),
    )
    assert (report.n_windows, report.first_window) == (
        2,
        {"window_id": 2, "piece": 0, "payload": -90},
    )
    assert_rows_equal(report.matches, [(2, 0, -90, 2, "1,2"), (2, 1, -90, 1, "2")])
    assert_rows_equal(
        spark.read.parquet(f"{output}/pairs"),
        [(2, 0, -90, 1), (2, 0, -90, 2), (2, 1, -90, 2)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/counts"), [(2, 0, -90, 2), (2, 1, -90, 1)]
    )
    reloaded_df = from_wkt(spark.read.parquet(f"{output}/windows").drop("piece"))
    assert_rows_equal(
        reloaded_df.select("payload", "maxx"), [(-70, 51.0), (-90, 4.0), (-90, 14.0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejected/windows").select("line_id", "reason"),
        [(0, "header"), (3, "geometry")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejected/objects"),
        [(0, "zones.csv", "x,y", "short")],
    )


def test_multipolygon_counts_as_one_object(spark, text_file, output):
    windows = text_file("wide.csv", ["POLYGON ((0 0, 20 0, 20 9, 0 9, 0 0));1"])
    report = join_files(
        spark,
        windows,
        text_file("objects.csv", WINDOW_LINES),
        str(output),
        object_layout="wkt",
    )
    assert_rows_equal(report.matches, [(0, 0, 1, 1, "2")])
    assert_rows_equal(
        spark.read.parquet(f"{output}/pairs").select("object_id", "object_piece"),
        [(2, 0), (2, 1)],
    )


@pytest.mark.parametrize("job", [join_files, maps.choropleth])
def test_input_geometry_is_staged_once_as_parquet(
    spark, text_file, output, monkeypatch, job
):
    df_class = type(spark.range(0))
    checkpointed_cols = []
    checkpoint = df_class.checkpoint
    staging_dir = Path(shared_folder(spark).removeprefix("file:"))
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_cols.extend(df.columns) or checkpoint(df),
    )
    existing_paths = set(staging_dir.glob("stored-*"))
    job(
        spark,
        text_file("windows.csv", WINDOW_LINES),
        text_file("zones.csv", ZONE_LINES),
        str(output),
        "wkt",
        "polygons",
    )
    assert len(set(staging_dir.glob("stored-*")) - existing_paths) == 2 and not {
        "rings",
        "rays",
    } & set(checkpointed_cols)


def test_join_with_mappers_returns_pairs_and_reports_rejected_lines(
    spark, text_file, output
):
    windows = text_file("windows.csv", WINDOW_LINES)
    boxes = text_file("boxes.csv", ["4,4,9,9, Ünter,b,,", "12,1,12,1", "1,2"])
    pairs_df = join_with_mappers(
        spark, windows, wkt_payload_mapper, boxes, labelled_box_mapper, str(output)
    )
    assert_rows_equal(
        pairs_df, [(2, 0, -90, 0, 0, " Ünter,b"), (2, 1, -90, 1, 0, None)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejected/*").select("line_text"),
        [(WINDOW_LINES[3],), ("1,2",)],
    )
    with pytest.raises(Exception, match="bad line 2 of boxes.csv"):
        join_with_mappers(
            spark,
            windows,
            wkt_payload_mapper,
            replace(boxes, on_bad="fail"),
            labelled_box_mapper,
            str(output),
        )


def test_geometries_from_one_mapped_line_are_joined_individually(
    spark, text_file, output
):
    def parse_posts(line: str) -> list[tuple]:
        return [([(float(x), 1.0), (float(x), 2.0)],) for x in line.split()]

    source = text_file("posts.txt", ["1 2", "none"])
    mapper = python_mapper(parse_posts, "path array<struct<x: double, y: double>>")
    report = join_files(
        spark,
        text_file("windows.csv", WINDOW_LINES),
        source,
        str(output),
        object_layout=mapper,
    )
    assert_rows_equal(report.matches, [(2, 0, -90, 1, "0")])
    assert_rows_equal(
        spark.read.parquet(f"{output}/pairs").select("object_piece"), [(0,), (1,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejected/objects").select("line_text"),
        [("none",)],
    )


@pytest.mark.parametrize("n_cells, n_points", [(1, 30), (7, 30), (12, 30), (4, 0)])
def test_join_on_saved_grid_is_independent_of_cell_count(
    spark, output, n_cells, n_points
):
    positions = [(n % 6 - 3.0, n // 6 - 2.0) for n in range(n_points)]
    shapes = frames.LatticeShapeGenerator(1).polygons(20)
    assert (
        places.save_on_grid(
            spark, frames.points(spark, positions), str(output), n_cells
        ).count()
        == n_cells
    )
    pairs_df = places.join_on_grid(
        spark, frames.polygons(spark, shapes, "window"), str(output)
    )
    expected = [
        (i, j)
        for i, shape in enumerate(shapes)
        for j, point in enumerate(positions)
        if geometry.holds(shape, point)
    ]
    assert_rows_equal(pairs_df.select("window", "id"), expected)


def test_framed_map_records_its_extent(spark, text_file, output):
    pixels_df = maps.framed_map(
        spark,
        text_file("points.csv", ["5,1", "5,3", "x"]),
        str(output),
        "points",
        size=(4, 2),
    )
    assert_rows_equal(
        pixels_df.select("px", "py", "minx", "miny", "maxx", "maxy"),
        [(3, 0, 5, 1, 5, 3), (3, 1, 5, 1, 5, 3)],
    )
    assert read_png(output / "map.png") == ((4, 2), collect_pixel_colours(pixels_df))


def test_layer_colours_and_order_are_preserved_in_png_and_svg(spark, text_file, output):
    background = maps.Layer(
        "zones", text_file("zones.csv", ZONE_LINES[:2]), "polygons", ChannelRamp("red")
    )
    foreground = maps.Layer(
        "points",
        text_file("points.csv", ["1,1"]),
        "points",
        ChannelRamp("blue", False, 1, 2, 3, 51),
    )
    pixels = collect_pixel_colours(
        maps.render_layered_map(spark, [background, foreground], str(output), CANVAS)
    )
    assert (pixels[1, 8], pixels[2, 8]) == (pack_argb(51, 1, 2, 255), pack_argb(red=0))
    assert read_png(output / "map.png") == ((20, 10), pixels)
    root = ElementTree.fromstring(
        "".join(
            part.read_text() for part in sorted((output / "fragments").glob("part-*"))
        )
    )
    assert [
        (element.get("stroke"), element.get("stroke-opacity")) for element in root
    ] == [("#00ffff", "1"), ("#0102ff", "0.2")]


def test_svg_can_be_written_as_fragments_only(spark, text_file, output):
    maps.vector_map(
        spark,
        text_file("zones.csv", ZONE_LINES),
        str(output),
        canvas=CANVAS,
        single_file=False,
    )
    assert (
        any((output / "fragments").glob("part-*")) and not (output / "map.svg").exists()
    )


def test_join_handles_empty_input(spark, text_file, output):
    report = join_files(
        spark,
        text_file("windows.csv", WINDOW_LINES[:2]),
        text_file("zones.csv", []),
        str(output),
    )
    assert (report.n_windows, report.first_window, report.matches.count()) == (
        0,
        None,
        0,
    )


def test_ingest_rerun_after_interruption_is_idempotent_and_keeps_unrelated_files(
    spark, text_file, output
):
    source = text_file("windows.csv", WINDOW_LINES)
    ingest.ingest(spark, source, str(output))
    (output / "shapes" / "_temporary").mkdir()
    (output / "notes.txt").write_text("not the job's")
    assert_rows_equal(
        ingest.ingest(spark, source, str(output)).select("line_id", "piece"),
        [(1, 0), (2, 0), (2, 1)],
    )
    assert (output / "notes.txt").exists() and not (
        output / "shapes" / "_temporary"
    ).exists()


def test_ingest_does_not_overwrite_directory_not_created_by_a_job(
    spark, text_file, output
):
    (output / "shapes").mkdir(parents=True)
    (output / "shapes" / "precious.txt").write_text("not the job's")
    with pytest.raises(FileExistsError, match="left alone"):
        ingest.ingest(spark, text_file("windows.csv", WINDOW_LINES), str(output))
    assert (output / "shapes" / "precious.txt").exists()


def test_tiles_match_stitched_image(spark, text_file, output):
    maps.heat_tiles(
        spark,
        text_file("earlier.csv", ["0,0,20,10"]),
        str(output),
        canvas=CANVAS,
        tiles=(4, 4),
    )
    pixels_df = maps.heat_tiles(
        spark,
        text_file("boxes.csv", ["8,8,12,9", "1,2"]),
        str(output),
        canvas=CANVAS,
        tiles=(2, 2),
        stitch=True,
    )
    assert read_png(output / "map-stitched.png") == (
        (20, 10),
        collect_pixel_colours(pixels_df),
    )
    tile_pixels = {}
    for x, y in [(0, 0), (0, 1), (1, 0), (1, 1)]:
        size, image = read_png(output / "tiles" / "_png" / f"{x}-{y}.png")
        assert size == (10, 5) and (
            output / "tiles" / f"tile_x={x}" / f"tile_y={y}"
        ).exists() == (y == 0)
        tile_pixels |= {
            (10 * x + px, 5 * y + py): argb for (px, py), argb in image.items()
        }
    assert (
        tile_pixels == collect_pixel_colours(pixels_df)
        and len(list(output.rglob("*.png"))) == 5
    )


def test_choropleth_draws_outlines_over_fills(spark, text_file, output):
    zones = text_file("zones.csv", ["1,1,9,1,9,8,1,8"] * 2 + ["12,1,18,1,18,8"])
    points = text_file("points.csv", ["2,2", "9,8", "2,2"])
    pixels_df = maps.choropleth(spark, zones, points, str(output), canvas=CANVAS)
    values = {(px, py): rest for px, py, *rest in collect_rows(pixels_df)}
    assert (values[5, 5], values[1, 5], values[18, 5]) == (
        [6, 0, pack_argb(red=0)],
        [6, 2, pack_argb(255, 0, 0, 0)],
        [0, 1, pack_argb(255, 0, 128, 0)],
    )
    assert (17, 6) not in values and read_png(output / "map.png") == (
        (20, 10),
        collect_pixel_colours(pixels_df),
    )


def test_svg_uses_native_file_system_concat_when_supported(
    spark, text_file, output, joining_file_system, monkeypatch
):
    monkeypatch.delattr(HadoopFileSystem, "concatenate")
    for n_lines in (1, 20_000):
        lines = [f"{n % 19},1,{n % 7},5,3,{n % 11}.5" for n in range(n_lines)]
        maps.vector_map(
            spark, text_file("zones.csv", lines), str(output), canvas=CANVAS
        )
        parts = [
            part.read_text() for part in sorted((output / "fragments").glob("part-*"))
        ]
        assert (output / "map.svg").read_text() == "".join(parts)
    assert len(parts) > 1


def test_svg_fragments_match_single_file(spark, text_file, output):
    lines = [f"{n % 19},1,{n % 7},5,3,{n % 11}.5" for n in range(3000)] + [
        "90,90,91,90,91,91"
    ]
    elements_df = maps.vector_map(
        spark, text_file("zones.csv", lines), str(output), canvas=CANVAS
    )
    document = (output / "map.svg").read_text()
    assert (
        "".join(
            part.read_text() for part in sorted((output / "fragments").glob("[!.]*"))
        )
        == document
    )
    root = ElementTree.fromstring(document)
    assert (root.get("width"), root.get("height"), len(root)) == ("20", "10", 3000)
    assert [element.get("points") for element in root] == [
        points for _, points, _ in sorted(collect_rows(elements_df))
    ]


def test_pyramid_tile_can_be_read_from_its_partition(spark, output):
    points_df = frames.points(
        spark, [(0.1, 0.1), (0.1, 0.1), (3.9, 0.1), (3.9, 3.9), (9.0, 9.0)]
    )
    summary_df = maps.density_pyramid(
        spark, points_df, str(output), deepest_zoom=1, view=Envelope(0, 0, 4, 4)
    )
    assert_rows_equal(
        summary_df,
        [
            (0, 0, 0, 4, 3, 2),
            (1, 0, 1, 2, 1, 2),
            (1, 1, 0, 1, 1, 1),
            (1, 1, 1, 1, 1, 1),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/pixels/zoom=1/tile_x=0").filter("tile_y = 1"),
        [(1, 12, 243, 2)],
    )


def test_map_suite_reports_failed_map_and_succeeds_on_rerun(
    spark, text_file, output, tmp_path
):
    zones = text_file("zones.csv", ["-100,30,-90,30,-90,40"])
    points = text_file("points.csv", [])
    swath_dfs = frames.create_df(spark, [], swaths.CELL_SCHEMA), frames.create_df(
        spark, [], swaths.GRANULE_SCHEMA
    )
    with pytest.raises(MapRenderError, match="map 2, heat_map,"):
        map_suite(
            spark,
            zones,
            Source(str(tmp_path / "boxes.csv")),
            points,
            *swath_dfs,
            str(output),
        )
    assert json.loads((output / "status.json").read_text()) == {
        "status": "failed",
        "finished": ["scatter_plot"],
        "failed": "heat_map",
    }
    assert not (output / "choropleth_map").exists()

    rows = sorted(
        collect_rows(
            map_suite(
                spark,
                zones,
                text_file("boxes.csv", ["-95,35,-95,35"]),
                points,
                *swath_dfs,
                str(output),
            )
        )
    )
    assert [row[4:] for row in rows[1:]] == [
        (25, 36),
        (rows[0][4], 0),
        (25, 36),
        (25, 36),
        (25, 36),
        (0, None),
    ]
    assert json.loads((output / "status.json").read_text())["status"] == "succeeded"
    assert (
        all(any((output / row[1]).rglob("*.png")) for row in rows)
        and (output / "scatter_plot" / "map.svg").exists()
    )
    assert not any(output.rglob("_temporary"))


def test_cli_reads_arguments_from_file(spark, text_file, output, tmp_path, capsys):
    boxes = text_file("boxes.txt", ["name|2|2|6|5"])
    (tmp_path / "boxes.args").write_text(
        f"--shapes {boxes.location}  # made up\n--shapes-separator '|' --shapes-offset 1\n--shapes-partitions 3"
    )
    canvas_args = [
        "--canvas-width",
        "20",
        "--canvas-height",
        "10",
        "--canvas-view",
        "0",
        "0",
        "20",
        "10",
    ]
    cli.main(
        [
            "heat",
            f"@{tmp_path}/boxes.args",
            "--output",
            str(output),
            "--radius",
            "1",
            *canvas_args,
        ]
    )
    rasterizer = ReferenceRasterizer(20, 10, 0, 0, 20, 10)
    expected = rasterizer.blurred(
        rasterizer.outlines([geometry.make_rectangle(2, 2, 6, 5)]), (1, 2, 1)
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/pixels").select("px", "py", "weight"),
        [(*pixel, weight) for pixel, weight in expected.items()],
    )
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_cli_runs_predefined_query(spark, folder, plain, output):
    cli.main(
        [
            "query",
            "--name",
            "read_rect_csv",
            "--folder",
            folder,
            "--output",
            str(output),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/result"), plain.stated("read_rect_csv")
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out
