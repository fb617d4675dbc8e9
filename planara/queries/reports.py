"""Coverage, district and temperature reports."""

from pyspark.sql import DataFrame, SparkSession

from planara.analysis import coverage, districts, temperature
from planara.jobs.places import trace_temperature
from planara.jobs.trips import save_trip_flows
from planara.operators.sampling import class_breaks
from planara.queries.tables import Tables
from planara.sources import probes, swaths


def best_coverage_at_point(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each measured signal level with the best predicted coverage level at its location."""
    tables = Tables(spark, folder)
    return coverage.find_best_coverage(
        tables.coverage("piece", "payload"), tables.probes("payload")
    )


def coverage_gaps_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Count the landmarks without coverage in each district."""
    tables = Tables(spark, folder)
    return coverage.count_coverage_gaps(
        tables.coverage(), tables.districts(), tables.landmarks()
    )


def area_weighted_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean signal level of each zone, weighted by its overlap area with each coverage polygon."""
    tables = Tables(spark, folder)
    return coverage.compute_area_weighted_levels(
        tables.coverage("payload"), tables.zones()
    )


def zone_coverage_share(
    spark: SparkSession, folder: str, weakest_level: int = -95
) -> DataFrame:
    """Compute the fraction of each zone's area with a predicted signal level of at least ``weakest_level``."""
    tables = Tables(spark, folder)
    return coverage.compute_coverage_ratio(
        tables.coverage("payload").filter(f"payload >= {weakest_level}"), tables.zones()
    )


def road_signal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each road's length by best predicted signal level, including the length without coverage."""
    tables = Tables(spark, folder)
    return coverage.compute_signal_profile(tables.coverage("payload"), tables.roads())


def zone_trip_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and save the origin-destination flows of device trips between zones."""
    tables = Tables(spark, folder)
    return save_trip_flows(
        spark,
        tables.table("probe_points"),
        tables.source("zone_lines"),
        tables.output("trips"),
    )


def district_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each deduplicated probe with its district, keeping probes that have no valid position."""
    tables = Tables(spark, folder)
    return districts.tag_with_district(
        tables.districts("district_name"),
        probes.deduplicate_probes(tables.table("probe_points")),
    )


def road_length_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the road length within each district."""
    tables = Tables(spark, folder)
    return districts.compute_road_lengths(tables.districts(), tables.roads())


def top_zones_per_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three zones in each district by number of visiting devices."""
    tables = Tables(spark, folder)
    return districts.find_busiest_zones(
        tables.districts(), tables.zones(), tables.probes("device_id")
    )


def zonal_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily surface temperature of each zone."""
    tables = Tables(spark, folder)
    return temperature.compute_daily_zone_temperature(tables.zones(), *tables.scenes())


def swath_polygonize(spark: SparkSession, folder: str) -> DataFrame:
    """Polygonize the temperature raster into 5 K classes and save the result in the coverage file format."""
    tables = Tables(spark, folder)
    return trace_temperature(
        spark, *tables.scenes(), tables.output("temperature_regions")
    )


def colour_class_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute legend breaks that split each measured variable into 16 classes of roughly equal frequency."""
    variables = [name for name in swaths.VARIABLES if name != "qc"]
    cells = Tables(spark, folder).listed_cells().filter(swaths.IS_LOCATED)
    return class_breaks(cells.dropDuplicates(swaths.CELL_KEY), variables)
