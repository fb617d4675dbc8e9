"""Spatial partitioning, clustering and sampling queries over the standard collections."""

from pyspark.sql import DataFrame, SparkSession

from planara.jobs import places
from planara.operators import grids, sampling
from planara.operators.clusters import density_clusters
from planara.operators.collections import union_collections
from planara.queries.tables import Tables


def grid_cells(spark: SparkSession, folder: str, cell_size: float = 0.125) -> DataFrame:
    """Assign zones and coverage polygons to the cells of a shared regular grid."""
    tables = Tables(spark, folder)
    piece_exprs = {"zone_lines": "0 AS piece", "coverage_lines": "piece"}
    shapes = union_collections(
        {
            name: tables.collection(name, "line_id", expr)
            for name, expr in piece_exprs.items()
        }
    )
    return grids.regular_cells(shapes, cell_size).select(
        "source", "line_id", "piece", "cx", "cy", "is_first"
    )


def balanced_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build an 8x8 grid with roughly equal landmark counts per cell and apply it to the zones as well."""
    tables = Tables(spark, folder)
    return places.balance_grid(
        spark, tables.landmarks(), tables.zones(), tables.output("balanced_grid")
    )


def quadtree_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Bin probes into quadtree cells, with smaller cells in denser areas."""
    return grids.quadtree_cells(Tables(spark, folder).probes())


def voronoi_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Partition landmarks into 16 Voronoi regions around fitted centroids."""
    tables = Tables(spark, folder)
    return places.learn_regions(
        spark, tables.landmarks(), tables.output("regions")
    ).drop("x", "y")


def landmark_density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster landmarks by density, treating unclustered points as noise."""
    return density_clusters(
        Tables(spark, folder).landmarks(), "landmark_id", radius=0.01, min_points=5
    )


def approx_devices_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct devices per grid cell at three resolutions from stored sketches."""
    tables = Tables(spark, folder)
    sketches = places.sketch_devices(
        spark, tables.deliveries(), tables.output("device_sketches")
    )
    estimates = sampling.estimate_distinct_per_cell(
        sketches, places.SKETCHES_PER_DEGREE, resolutions=(1, 4, 16)
    )
    return estimates.selectExpr(
        "resolution AS cells_per_degree", "cx", "cy", "n_distinct AS n_devices"
    )


def thinned_point_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample at most 20 probes per 1/16-degree cell for interactive plots."""
    return sampling.thin_points(Tables(spark, folder).probes(), "point_id")
