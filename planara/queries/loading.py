"""Queries that load, validate and convert the text and WKT tables."""

from pyspark.sql import DataFrame, SparkSession

from planara.functions import measures
from planara.functions.boxes import Box
from planara.functions.vertices import is_closed, vertex_count
from planara.geometry import BBOX_COLUMNS
from planara.jobs import ingest
from planara.operators.collections import (
    union_collections,
    extent,
    filter_to_view,
    select_attributes,
    to_wkt,
)
from planara.operators.edges import explode_vertices
from planara.queries.tables import LINE_TABLES, Tables
from planara.raster.canvas import MAINLAND
from planara.sources.loading import parse, reporting_loader
from planara.sources.mappers import read_mapped, segment_mapper
from planara.sources.swaths import sample_points
from planara.sources.wkt import check_wkt, from_wkt

_N_RINGS = "array_size(rings) AS n_rings"
_N_VERTICES = f"{vertex_count()} AS n_vertices"


def wkt_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the coverage files into a polygon table and summarize each polygon written."""
    tables = Tables(spark, folder)
    polygons = ingest.ingest(
        spark, tables.source("coverage_lines"), tables.output("wkt_ingest")
    )
    return polygons.selectExpr(
        "line_id", "piece", "file_name", "payload", _N_RINGS, _N_VERTICES, *BBOX_COLUMNS
    )


def wkt_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the coverage polygons to a WKT table, parse it back into polygons, and serialize them to WKT again."""
    tables = Tables(spark, folder)
    exported_df = ingest.export_wkt(
        spark, tables.source("coverage_lines"), tables.output("wkt_table")
    )
    reloaded_df = from_wkt(exported_df.withColumnRenamed("piece", "stored_piece"))
    summary_df = select_attributes(
        reloaded_df,
        "line_id",
        "stored_piece AS piece",
        "payload",
        _N_RINGS,
        _N_VERTICES,
    )
    return to_wkt(summary_df).select(
        "line_id", "piece", "wkt", "payload", "n_rings", "n_vertices"
    )


def wkt_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coverage records that yield no polygon, with their rejection reasons."""
    return parse(
        spark, Tables(spark, folder).source("coverage_lines"), "wkt"
    ).rejected()


def wkt_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the coverage polygons into one row per input vertex, indexed by piece, ring and position."""
    polygons = Tables(spark, folder).collection(
        "coverage_lines", "line_id", "piece", "payload"
    )
    return explode_vertices(polygons).select(
        "line_id", "piece", "ring", "seq", "x", "y", "payload"
    )


def read_polygon_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the zones as closed polygons, with their bounding boxes and perimeters."""
    tables = Tables(spark, folder)
    with reporting_loader(spark, tables.output("zones")) as load:
        zones = load(tables.source("zone_lines"), "polygons")
    return zones.selectExpr(
        "line_id",
        "was_open",
        _N_VERTICES,
        *BBOX_COLUMNS,
        f"{measures.perimeter()} AS perimeter",
    )


def read_point_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landmarks and the second corner of each box as points, keeping the trailing fields."""
    tables = Tables(spark, folder)
    offsets = {"landmark_lines": 0, "box_lines": 2}
    with reporting_loader(spark, tables.output("points")) as load:
        points = {
            name: load(tables.source(name, offset), "points", name)
            for name, offset in offsets.items()
        }
    return union_collections(points).select("source", "line_id", "x", "y", "rest")


def read_rect_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each box record into normalized bounds, or report why it is invalid."""
    parsed_df = parse(
        spark, Tables(spark, folder).source("box_lines"), "rectangles"
    ).shapes(on_bad="keep")
    return parsed_df.selectExpr(
        "line_id", "coalesce(reason, 'ok') AS status", *BBOX_COLUMNS
    )


def read_line_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the roads as linestrings, with their lengths and bounding boxes."""
    tables = Tables(spark, folder)
    with reporting_loader(spark, tables.output("roads")) as load:
        roads = load(tables.source("road_lines"), "paths")
    summary_exprs = [
        "size(path) AS n_vertices",
        f"{is_closed('path')} AS is_closed",
        f"{measures.length('path')} AS path_length",
    ]
    return roads.selectExpr("line_id", *summary_exprs, *BBOX_COLUMNS)


def swath_sample_points(spark: SparkSession, folder: str) -> DataFrame:
    """Sample every fifth cell of the listed satellite scenes, returning one point per variable."""
    tables = Tables(spark, folder)
    return sample_points(*tables.scenes())


def custom_mapper_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the roads as individual line segments using a custom mapper."""
    return read_mapped(
        spark, Tables(spark, folder).source("road_lines"), segment_mapper
    ).drop("file_name")


def load_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union coverage, zones, boxes and stored shapes into one polygon table."""
    tables = Tables(spark, folder)
    stored_shapes = tables.shapes("piece", "payload").withColumnRenamed(
        "shape_id", "line_id"
    )
    inputs = tables.inputs("coverage_lines", "zone_lines", "box_lines") | {
        "stored_shapes": (stored_shapes, "wkt")
    }
    polygons = ingest.combine_polygons(spark, inputs, tables.output("all_polygons"))
    return polygons.selectExpr(
        "source",
        "source_id",
        "piece",
        "file_name",
        "payload",
        _N_VERTICES,
        *BBOX_COLUMNS,
    )


def stored_shape_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each stored shape parses as a single polygon, reporting the reason for any failure."""
    validated_df = check_wkt(
        Tables(spark, folder).shape_texts(), split_multipolygons=False
    )
    return validated_df.selectExpr(
        "shape_id", "geom_type", "status", "payload", _N_RINGS, _N_VERTICES
    )


def csv_to_wkt_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export landmarks, roads, boxes and zones to a single WKT table."""
    tables = Tables(spark, folder)
    inputs = tables.inputs("landmark_lines", "road_lines", "box_lines", "zone_lines")
    exported_df = ingest.export_all_as_wkt(spark, inputs, tables.output("wkt_export"))
    return exported_df.select("source", "line_id", "geom_type", "wkt", "n_vertices")


def boundary_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and extent of each collection, for setting a map's viewport."""
    tables = Tables(spark, folder)
    collections = {name: tables.collection(name) for name in LINE_TABLES} | {
        "probe_points": tables.probes()
    }
    return union_collections(
        {name: extent(shapes) for name, shapes in collections.items()}
    )


def viewport_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zones, boxes and roads that may be visible in the mainland viewport, flagging those fully inside."""
    tables = Tables(spark, folder)
    table_names = ("zone_lines", "box_lines", "road_lines")
    bboxes = union_collections(
        {
            name: tables.collection(name, "line_id").select("line_id", *BBOX_COLUMNS)
            for name in table_names
        }
    )
    return filter_to_view(bboxes, MAINLAND).selectExpr(
        "*", f"{Box.fixed(MAINLAND).covers(Box.named())} AS wholly_inside"
    )
