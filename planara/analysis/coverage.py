"""Signal coverage reports.

Coverage windows are polygons with ``window_id``, ``piece`` and a ``payload`` (the expected signal level).
"""

from pyspark.sql import DataFrame

from planara.functions import measures
from planara.functions.literals import double
from planara.operators.aggregation import per_point
from planara.operators.candidates import index_join_sides
from planara.operators.collections import (
    group_by_geometry,
    select_attributes,
    compute_per_geometry,
)
from planara.operators.dissolve import union_areas
from planara.operators.joins import spatial_join
from planara.operators.overlay import (
    polygon_areas,
    intersections,
    lengths_by_level,
    overlap_areas,
)
from planara.plans.frames import named, union_all
from planara.plans.staging import stage

# Overlaps up to this area (square degrees) are slivers between polygons that should only share a boundary.
SLIVER_AREA = 1e-10
# Intersections up to this total length (degrees) mean that a path only touches a polygon.
SLIVER_LENGTH = 1e-9


def _deduplicate_by_payload(windows: DataFrame) -> DataFrame:
    return select_attributes(
        group_by_geometry(windows, ["payload"]), "payload", "n_copies"
    )


def find_best_coverage(windows: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe, return the number of windows containing it, the one with the highest expected level, and the
    ``difference`` between the measured level and that expected level."""
    best_window_expr = (
        "min(struct(-bigint(payload) AS shortfall, window_id, piece, payload))"
    )
    distinct_windows = select_attributes(
        group_by_geometry(windows, best=best_window_expr), "best", "n_copies"
    )
    return per_point(
        distinct_windows,
        probes,
        n_windows="coalesce(sum(n_copies), 0)",
        best="min(best)",
    ).selectExpr(
        "point_id",
        "n_windows",
        "best.window_id",
        "best.piece",
        "best.payload AS best_payload",
        "bigint(payload) - best.payload AS difference",
    )


def collect_levels_per_zone(windows: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the windows intersecting each zone and list their distinct ``payloads``, sorted and comma-separated."""
    payloads_expr = (
        "array_join(CAST(sort_array(collect_set(payload)) AS ARRAY<STRING>), ',')"
    )

    def summarize(distinct_zones: DataFrame) -> DataFrame:
        matches = spatial_join(_deduplicate_by_payload(windows), distinct_zones)
        return matches.groupBy("fingerprint").agg(
            *named(n_windows="sum(n_copies)", payloads=payloads_expr)
        )

    return compute_per_geometry(zones, summarize, "left").fillna(0, ["n_windows"])


def compute_area_weighted_levels(windows: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean window payload, weighted by overlap area, for each zone that overlaps a window."""
    agg_exprs = named(
        n_windows="sum(n_copies)",
        overlap_area="sum(n_copies * area)",
        mean_payload="sum(n_copies * area * payload) / sum(n_copies * area)",
    )

    def summarize(distinct_zones: DataFrame) -> DataFrame:
        return (
            overlap_areas(_deduplicate_by_payload(windows), distinct_zones, SLIVER_AREA)
            .groupBy("fingerprint")
            .agg(*agg_exprs)
        )

    return compute_per_geometry(zones, summarize)


def compute_coverage_ratio(windows: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's ``area``, its ``covered_area`` (covered by at least one window), and their ratio."""

    def compute_areas(distinct_zones: DataFrame) -> DataFrame:
        overlaps = intersections(
            select_attributes(group_by_geometry(windows)), distinct_zones
        )
        covered_areas = union_areas(overlaps, ["fingerprint"]).withColumnRenamed(
            "area", "reached"
        )
        return polygon_areas(distinct_zones).join(covered_areas, "fingerprint", "left")

    return compute_per_geometry(zones, compute_areas).selectExpr(
        "* EXCEPT (reached)",
        "least(greatest(reached, 0D), area) AS covered_area",
        "try_divide(covered_area, area) AS covered_share",
    )


def compute_signal_profile(windows: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the length and ``share`` of each road per ``best_payload``, which is null for uncovered segments."""
    strongest_windows = group_by_geometry(windows, payload="max(payload)")

    def compute_profile(distinct_roads: DataFrame) -> DataFrame:
        distinct_roads = stage(distinct_roads)
        grouped_lengths = lengths_by_level(
            distinct_roads, strongest_windows, "payload"
        ).groupBy("fingerprint")
        coverage = grouped_lengths.agg(
            *named(
                levels="collect_list(struct(payload, length))", covered="sum(length)"
            )
        )
        gap_expr = (
            "struct(int(NULL) AS payload, whole - coalesce(covered, 0) AS length)"
        )
        return (
            distinct_roads.selectExpr(
                "fingerprint", f"{measures.length('path')} AS whole"
            )
            .join(coverage, "fingerprint", "left")
            .selectExpr(
                "fingerprint",
                "whole",
                f"inline(concat(coalesce(levels, array()), array({gap_expr})))",
            )
            .filter(f"length > {double(SLIVER_LENGTH)}")
            .selectExpr(
                "fingerprint",
                "payload AS best_payload",
                "length AS level_length",
                "length / whole AS share",
            )
        )

    return compute_per_geometry(roads, compute_profile)


def count_coverage_gaps(
    windows: DataFrame, districts: DataFrame, points: DataFrame
) -> DataFrame:
    """For each ``district_id``, count the points in the district and how many of them no window covers."""
    windows, districts = index_join_sides(
        select_attributes(group_by_geometry(windows), "true AS reaches"), districts
    )
    flagged_points = per_point(
        windows, group_by_geometry(points), is_covered="count(reaches) > 0"
    )
    district_points = spatial_join(districts, flagged_points).distinct()
    agg_exprs = named(
        n_landmarks="coalesce(sum(n_copies), 0)",
        n_uncovered="sum(IF(NOT is_covered, n_copies, 0))",
    )
    return (
        union_all([district_points, districts.attribute_rows()])
        .groupBy("district_id")
        .agg(*agg_exprs)
        .selectExpr("*", "try_divide(n_uncovered, n_landmarks) AS uncovered_share")
    )
