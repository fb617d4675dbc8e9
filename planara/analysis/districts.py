"""Reports by district. Districts are polygons with a ``district_id``; one district may have several polygons."""

from pyspark.sql import DataFrame

from planara.functions.literals import double
from planara.operators.aggregation import per_point
from planara.operators.candidates import index_join_sides
from planara.operators.collections import with_fingerprint
from planara.operators.joins import spatial_join
from planara.operators.overlay import lengths_within
from planara.plans.frames import named
from planara.plans.skew import top_per_group
from planara.sources.probes import GLOBE

# A road whose length within a district is at most this many degrees is treated as only touching it.
_MIN_OVERLAP_LENGTH = 1e-9


def tag_with_district(districts: DataFrame, probes: DataFrame) -> DataFrame:
    """Tag each probe with the number of districts containing it, and the id and name of the one with the lowest id."""
    tagged_probes = per_point(
        districts,
        probes,
        eligible=GLOBE.holds(),
        district_id="min(district_id)",
        district_name="min_by(district_name, district_id)",
        n_districts="size(collect_set(district_id))",
    )
    return tagged_probes.drop("x", "y")


def compute_road_lengths(districts: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the road count and total road length within each district, including districts with no roads."""
    lengths = lengths_within(roads, districts).filter(
        f"length > {double(_MIN_OVERLAP_LENGTH)}"
    )
    return (
        lengths.unionByName(districts.select("district_id"), allowMissingColumns=True)
        .groupBy("district_id")
        .agg(*named(n_roads="count(length)", road_length="coalesce(sum(length), 0D)"))
    )


def find_busiest_zones(
    districts: DataFrame, zones: DataFrame, probes: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top ``limit`` zones per district by distinct device count.

    A zone is ranked with its full counts in every district that it intersects.
    """
    # Zones with identical geometry tie on all counts, so only those with the lowest ids can make the top ``limit``.
    candidates = top_per_group(
        with_fingerprint(zones), ["fingerprint"], "zone_id", limit
    ).drop("fingerprint", "rank")
    districts, zones = index_join_sides(districts, candidates)
    visits = spatial_join(zones, probes).groupBy("zone_id", "device_id").count()
    zone_counts = visits.groupBy("zone_id").agg(
        *named(n_devices="count(device_id)", n_points="sum(count)")
    )
    district_zones = (
        spatial_join(districts, zones).join(zone_counts, "zone_id").distinct()
    )
    ranked_zones = top_per_group(
        district_zones, ["district_id"], "n_devices DESC, n_points DESC, zone_id", limit
    )
    return ranked_zones.select(
        "district_id", "rank", "zone_id", "n_devices", "n_points"
    )
