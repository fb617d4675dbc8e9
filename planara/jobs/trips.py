"""Sessionize device probes into trips and aggregate origin-destination flows between zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from planara.operators.aggregation import per_point
from planara.operators.collections import select_attributes, with_fingerprint
from planara.plans.frames import named
from planara.plans.ordering import in_runs
from planara.plans.skew import lookup, measure
from planara.plans.staging import stage
from planara.sinks.tables import write_table
from planara.sources.loading import Input, reporting_loader
from planara.sources.probes import filter_valid_positions, deduplicate_probes

_MICROS_PER_SECOND = 1_000_000


def split_trips(probes: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """Return each device's trips with their ``first`` and ``last`` probe, ``n_probes``, ``length`` and ``seconds``.

    A gap longer than ``gap_seconds`` starts a new trip, and single-probe trips are dropped. Tracks are split into runs
    of bounded size that are pre-aggregated in parallel, so only the resulting legs are merged per device.
    """
    valid_df = filter_valid_positions(probes).filter(
        "device_id IS NOT NULL AND observed_at IS NOT NULL"
    )
    deduplicated_df = deduplicate_probes(valid_df, "device_id", "observed_at")
    probe_struct = "struct(observed_at, point_id, x, y)"
    legs_df = in_runs(deduplicated_df, "device_id", ["observed_at", "point_id"])
    legs_df = legs_df.select(
        "device_id",
        "run",
        *named(first=probe_struct, last=probe_struct, n_probes="1L", length="0D"),
    )
    trips_df = _merge_consecutive_legs(
        _merge_consecutive_legs(legs_df, ["device_id", "run"], gap_seconds),
        ["device_id"],
        gap_seconds,
    )
    duration_expr = f"timestampdiff(MICROSECOND, first.observed_at, last.observed_at) / {_MICROS_PER_SECOND} AS seconds"
    return trips_df.filter("n_probes > 1").selectExpr("*", duration_expr)


def save_trip_flows(
    spark: SparkSession,
    probes: DataFrame,
    zones: Input,
    output: str,
    gap_seconds: float = 1800,
) -> DataFrame:
    """Write the ``flows`` table: trip count, device count, mean duration and mean length per origin-destination pair."""
    with reporting_loader(spark, output) as load:
        zones = with_fingerprint(
            select_attributes(load(zones, "polygons"), "line_id AS zone_id")
        )
        zone_id_lookup = measure(zones.select("fingerprint", "zone_id"))
    trip_cols = ["trip", "device_id", "seconds", "length"]
    endpoints_df = split_trips(probes, gap_seconds).selectExpr(
        "first.point_id AS trip",
        *trip_cols[1:],
        "stack(2, true, first.x, first.y, false, last.x, last.y) AS (is_first, x, y)",
    )
    distinct_zones_df = select_attributes(zones, "fingerprint").dropDuplicates(
        ["fingerprint"]
    )
    flows_df = (
        per_point(
            distinct_zones_df, stage(endpoints_df), zones="collect_list(fingerprint)"
        )
        .groupBy(*trip_cols)
        .agg(
            *named(
                origins="max_by(zones, is_first)",
                destinations="min_by(zones, is_first)",
            )
        )
        .selectExpr("*", "explode(origins) AS origin")
        .selectExpr("*", "explode(destinations) AS destination")
        .groupBy("origin", "destination")
        .agg(
            *named(
                n_trips="count(*)",
                n_devices="count(DISTINCT device_id)",
                mean_seconds="avg(seconds)",
                mean_length="avg(length)",
            )
        )
    )
    metric_cols = flows_df.columns[2:]
    for endpoint in ("origin", "destination"):
        flows_df = lookup(
            flows_df.withColumnRenamed(endpoint, "fingerprint"),
            zone_id_lookup,
            ["fingerprint"],
        )
        flows_df = flows_df.drop("fingerprint").withColumnRenamed(
            "zone_id", f"{endpoint}_id"
        )
    return write_table(
        flows_df.select("origin_id", "destination_id", *metric_cols), f"{output}/flows"
    )


def _merge_consecutive_legs(
    legs_df: DataFrame, partition_cols: Sequence[str], gap_seconds: float
) -> DataFrame:
    """Merge each leg into the previous one unless the gap between them exceeds ``gap_seconds``."""
    window_spec = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY first.observed_at, first.point_id)"
    gap_micros = "timestampdiff(MICROSECOND, before.observed_at, first.observed_at)"
    gap_distance = "IF(goes_on, hypot(first.x - before.x, first.y - before.y), 0)"
    return (
        legs_df.selectExpr("*", f"lag(last) {window_spec} AS before")
        .selectExpr(
            "*",
            f"coalesce({gap_micros} <= {gap_seconds * _MICROS_PER_SECOND}, false) AS goes_on",
        )
        .selectExpr("*", f"count_if(NOT goes_on) {window_spec} AS trip")
        .groupBy(*partition_cols, "trip")
        .agg(
            *named(
                first="min(first)",
                last="max(last)",
                n_probes="sum(n_probes)",
                length=f"sum(length + {gap_distance})",
            )
        )
        .drop("trip")
    )
