"""Spatial joins and searches over the standard collections."""

from pyspark.sql import DataFrame, SparkSession

from planara.analysis.coverage import collect_levels_per_zone
from planara.geometry import BBOX_COLUMNS, Envelope
from planara.jobs import places
from planara.jobs.join import join_files, join_with_mappers
from planara.operators import distance, nearest, topology
from planara.operators.aggregation import count_per_window, point_join_stats
from planara.operators.collections import union_collections
from planara.operators.estimates import estimate_pairs
from planara.operators.joins import spatial_join
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import named
from planara.plans.shares import store_and_repartition
from planara.plans.staging import stage
from planara.queries.tables import Tables
from planara.sources.mappers import labelled_box_mapper, wkt_payload_mapper

# Distance threshold for proximity queries, in degrees.
NEAR_DISTANCE = 0.01


def polygon_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job, which joins each coverage window to the zones it intersects."""
    tables = Tables(spark, folder)
    windows = tables.source("coverage_lines")
    zones = tables.source("zone_lines")
    return join_files(spark, windows, zones, tables.output("join")).matches


def mapper_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join coverage windows to intersecting labelled boxes, reading both through mappers that add custom attributes."""
    tables = Tables(spark, folder)
    windows = tables.source("coverage_lines")
    boxes = tables.source("box_lines")
    output = tables.output("mapped_join")
    pairs = join_with_mappers(
        spark, windows, wkt_payload_mapper, boxes, labelled_box_mapper, output
    )
    return pairs.selectExpr(
        "window_id", "window_piece AS piece", "object_id", "payload", "label"
    )


def saved_grid_join(spark: SparkSession, folder: str, n_cells: int = 64) -> DataFrame:
    """Write the probes once, partitioned by their own grid, and reuse that grid to join both zones and coverage."""
    tables = Tables(spark, folder)
    grid_path = tables.output("probe_grid")
    places.save_on_grid(spark, tables.probes(), grid_path, n_cells)
    zones = tables.collection("zone_lines", "line_id AS window_id", "0 AS piece")
    windows = {"zone_lines": zones, "coverage_lines": tables.coverage("piece")}
    pairs = union_collections(
        {
            name: places.join_on_grid(spark, shapes, grid_path)
            for name, shapes in windows.items()
        }
    )
    return pairs.select(
        "source", "window_id", "piece", "point_id", "cell_id", *BBOX_COLUMNS
    )


def windows_per_object(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and levels of the windows intersecting each zone (the main join with its sides swapped)."""
    tables = Tables(spark, folder)
    return collect_levels_per_zone(tables.coverage("payload"), tables.zones())


def point_in_polygon_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each zone to the probes it contains."""
    tables = Tables(spark, folder)
    return spatial_join(tables.zones(), tables.probes("payload")).select(
        "zone_id", "point_id", "payload"
    )


def polygon_polygon_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join coverage polygons to the stored shape polygons they intersect, keeping both payloads."""
    tables = Tables(spark, folder)
    pairs = spatial_join(
        tables.coverage("piece AS window_piece", "payload AS window_payload"),
        tables.shapes("piece AS shape_piece", "payload AS shape_payload"),
    )
    return pairs.select(
        "window_id",
        "window_piece",
        "shape_id",
        "shape_piece",
        "window_payload",
        "shape_payload",
    )


def polygon_covers_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each coverage polygon to the stored shape polygons it fully covers."""
    tables = Tables(spark, folder)
    return spatial_join(
        tables.coverage("piece AS window_piece"),
        tables.shapes("piece AS shape_piece"),
        "covers",
    )


def window_covers_rect(spark: SparkSession, folder: str) -> DataFrame:
    """Join each zone to the boxes it fully covers."""
    tables = Tables(spark, folder)
    return spatial_join(tables.zones(), tables.boxes(), "covers")


def rect_intersects_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of intersecting boxes with their intersection rectangle."""
    return topology.rectangle_overlaps(Tables(spark, folder).boxes(), "box_id")


def road_zone_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each road to the zones it passes through or touches."""
    tables = Tables(spark, folder)
    return spatial_join(tables.roads(), tables.zones())


def count_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count probes and distinct devices per box, including empty boxes."""
    tables = Tables(spark, folder)
    counts = count_per_window(
        tables.boxes(), tables.probes("device_id"), distinct="device_id"
    )
    return counts.selectExpr(
        "box_id AS window_id", "n_objects AS n_points", "n_distinct AS n_devices"
    )


def join_result_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and first match of the zone-landmark join, with and without boundary matches."""
    tables = Tables(spark, folder)
    return point_join_stats(
        tables.zones(), tables.landmarks(), "zone_id", "landmark_id"
    )


def join_size_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of three joins without running them in full."""
    tables = Tables(spark, folder)
    zones, probes = run_concurrently(
        spark, lambda: stage(tables.zones()), lambda: stage(tables.probes())
    )
    estimators = {
        "zones_probes": lambda: estimate_pairs(zones, probes, "point_id"),
        "coverage_zones": lambda: estimate_pairs(tables.coverage(), zones, "zone_id"),
        "landmarks_probes": lambda: estimate_pairs(
            tables.landmarks(), probes, "point_id", distance=NEAR_DISTANCE
        ),
    }
    return union_collections(
        dict(zip(estimators, run_concurrently(spark, *estimators.values())))
    ).withColumnRenamed("source", "join_name")


def point_range_query(
    spark: SparkSession, folder: str, window: Envelope = Envelope(-100, 35, -90, 42)
) -> DataFrame:
    """Write the probes clustered by location and run a range query against the stored table."""
    tables = Tables(spark, folder)
    probes = tables.probes("device_id", "observed_at", "arrived_at", "payload")
    stored_df = places.store_by_place(spark, probes, tables.output("probes_by_place"))
    return places.filter_points_in_window(stored_df, window).select(
        "point_id", "device_id", "x", "y", "payload"
    )


def distance_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each landmark to the probes within ``NEAR_DISTANCE``."""
    tables = Tables(spark, folder)
    return distance.distance_join(
        tables.landmarks(), tables.probes(), NEAR_DISTANCE
    ).drop("x", "y")


def shape_distance_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored shape to the landmarks inside or within ``NEAR_DISTANCE`` of any of its polygons."""
    tables = Tables(spark, folder)
    matches = distance.distance_join(
        tables.shapes(), tables.landmarks(), NEAR_DISTANCE
    ).drop("x", "y")
    group_keys = ["shape_id", "landmark_id"]
    return (
        store_and_repartition(matches, group_keys)
        .groupBy(*group_keys)
        .agg(*named(distance="min(distance)"))
    )


def nearest_road(spark: SparkSession, folder: str) -> DataFrame:
    """Find each landmark's nearest road within ``NEAR_DISTANCE``, if any."""
    tables = Tables(spark, folder)
    return distance.nearest_shape(
        tables.landmarks(), tables.roads(), "road_id", NEAR_DISTANCE
    ).drop("x", "y")


def knn_query(
    spark: SparkSession, folder: str, x: float = -97.25, y: float = 38.6, k: int = 100
) -> DataFrame:
    """Return the ``k`` probes nearest to ``(x, y)``."""
    return nearest.nearest_to(
        Tables(spark, folder).deliveries().select("point_id", "x", "y"),
        x,
        y,
        k,
        "point_id",
    )


def knn_join(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Join each probe to its ``k`` nearest landmarks, with no distance limit."""
    tables = Tables(spark, folder)
    return nearest.nearest_neighbours(
        tables.probes(), tables.landmarks(), k, "point_id", "landmark_id"
    )
