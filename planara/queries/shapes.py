"""Measurement, topology, cleaning and maintenance queries on the standard shape tables."""

from pyspark.sql import DataFrame, SparkSession

from planara.analysis.coverage import SLIVER_AREA
from planara.functions import wkt
from planara.functions.vertices import vertex_count
from planara.jobs import warehouse
from planara.jobs.overlay import overlay_shapes
from planara.operators import simplify, topology, validity
from planara.operators.collections import (
    find_duplicate_polygons,
    select_attributes,
    to_wkt,
)
from planara.operators.dissolve import dissolve
from planara.operators.overlay import clip_to_tiles
from planara.queries.tables import Tables

# Maximum distance, in degrees, between a simplified line and the vertices removed from it.
SIMPLIFY_TOLERANCE = 0.001


def polygon_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bounding box, area, perimeter and centroid of each stored polygon."""
    return validity.measure_polygons(Tables(spark, folder).shapes("piece"))


def polygon_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Report the first validity error of each stored polygon, or ``valid`` if it has none."""
    return validity.audit_polygons(Tables(spark, folder).shapes("piece"))


def polygon_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored shapes so that no ring crosses itself or another ring."""
    tables = Tables(spark, folder)
    return warehouse.repair_table(spark, tables.shape_texts(), tables.output("repair"))


def duplicate_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate zones, returning the record to keep and the number of copies for each geometry."""
    return find_duplicate_polygons(
        Tables(spark, folder).collection("zone_lines", "line_id"), "line_id"
    )


def coverage_dissolve(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve the coverage polygons into one shape per file and signal level."""
    dissolved = dissolve(
        Tables(spark, folder).coverage("file_name", "payload"), ["file_name", "payload"]
    )
    return dissolved.selectExpr(
        "file_name",
        "payload",
        "n_pieces",
        "area",
        f"{wkt.to_multipolygon_wkt('polygons')} AS wkt",
    )


def shape_overlay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split each stored shape into its intersection with each coverage window and the uncovered remainder."""
    tables = Tables(spark, folder)
    return overlay_shapes(
        spark,
        tables.shape_texts(),
        tables.source("coverage_lines"),
        tables.output("overlay"),
    )


def vector_tile_clip(
    spark: SparkSession, folder: str, tile_size: float = 0.25
) -> DataFrame:
    """Clip the zones to tile boundaries so that they can be served as vector tiles."""
    clipped = clip_to_tiles(
        Tables(spark, folder).zones(), tile_size, more_than=SLIVER_AREA
    )
    return clipped.selectExpr(
        "zone_id", "cx", "cy", "area", f"{wkt.to_polygonal_wkt('polygons')} AS wkt"
    )


def zone_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of adjacent zones and the length of their shared border."""
    return topology.adjacent_polygons(Tables(spark, folder).zones(), "zone_id")


def zone_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group the zones into connected components."""
    return topology.connected_shapes(
        Tables(spark, folder).zones(), "zone_id"
    ).withColumnRenamed("n_shapes", "n_zones")


def road_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of intersecting roads and flag those that cross without a shared vertex."""
    return topology.path_contacts(Tables(spark, folder).roads(), "road_id")


def simplify_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify the roads and report their vertex counts before and after."""
    roads = select_attributes(
        Tables(spark, folder).roads(), "road_id", "size(path) AS n_before"
    )
    simplified = simplify.simplify_paths(roads, SIMPLIFY_TOLERANCE)
    return to_wkt(
        select_attributes(simplified, "road_id", "n_before", "size(path) AS n_after")
    )


def zone_border_simplify(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify the zones while preserving the shared borders between neighbours."""
    zones = select_attributes(
        Tables(spark, folder).zones(), "zone_id", f"{vertex_count()} AS n_before"
    )
    simplified = simplify.simplify_borders(zones, "zone_id", SIMPLIFY_TOLERANCE)
    return to_wkt(
        select_attributes(
            simplified, "zone_id", "n_before", f"{vertex_count()} AS n_after"
        )
    )


def shape_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the edit feed into the stored shapes and return the updated table."""
    tables = Tables(spark, folder)
    shapes = tables.table("stored_shapes")
    edits = tables.edits()
    return warehouse.merge_edits(spark, shapes, edits, tables.output("warehouse"))


def join_count_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored landmark counts per shape after the edits, and report the changes."""
    tables = Tables(spark, folder)
    shapes = tables.shape_texts()
    edits = tables.edits()
    return warehouse.refresh_counts(
        spark, shapes, edits, tables.landmarks(), tables.output("landmark_counts")
    )
