"""Streaming detection of devices entering and exiting zones.

A transition depends on a probe and its predecessor, so a late-arriving probe can retract transitions that were already
emitted. Each batch therefore stores its probes as visits, along with their containing zones, and recomputes the
affected track segments.

Visits are partitioned by day, and a compact calendar table lists each device's active days. A batch therefore reads
only its own days and each device's adjacent active days, regardless of the length of the history. Long tracks are split
by row count, so even the busiest device is spread over many tasks. Zones are deduplicated by geometry for tracking and
expanded back to individual zone IDs only in the result.
"""

from pyspark.sql import DataFrame, SparkSession

from planara.functions.literals import Sql
from planara.operators.aggregation import per_point
from planara.operators.candidates import index_shapes
from planara.operators.collections import select_attributes, with_fingerprint
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import named
from planara.plans.ordering import with_previous
from planara.plans.skew import lookup, measure
from planara.plans.staging import mark_recomputable, stage
from planara.sinks.incremental import DailyLog, MergedTable
from planara.sources.loading import Input, reporting_loader
from planara.sources.probes import (
    PROBE_SCHEMA,
    filter_valid_positions,
    deduplicate_probes,
)
from planara.streaming.feeds import Feed

_DAY = "unix_date(date(observed_at))"
_DEVICE_DAY_KEY = ["device_id", "day"]
_CALENDAR_PARTITIONS = 16
_VISIT_SCHEMA = (
    "device_id bigint, day int, observed_at timestamp_ntz, point_id bigint,"
    " zones array<struct<high: bigint, low: bigint>>"
)
_TRANSITION_SCHEMA = "point_id bigint, zone_id bigint, device_id bigint, observed_at timestamp_ntz, transition string"


def track_zone_transitions(
    spark: SparkSession, probes: Feed, zones: Input, output: str
) -> DataFrame:
    """Maintain a table with an ``enter`` or ``exit`` row per probe and zone where the device's membership changes."""
    with reporting_loader(spark, output) as load:
        zones = with_fingerprint(
            select_attributes(load(zones, "polygons"), "line_id AS zone_id")
        )
        index, zone_id_lookup = run_concurrently(
            spark,
            lambda: index_shapes(
                select_attributes(zones, "fingerprint").dropDuplicates(["fingerprint"])
            ).screened(),
            lambda: measure(zones.select("fingerprint", "zone_id")),
        )
    visits = DailyLog(spark, f"{output}/visits", _VISIT_SCHEMA)
    device_bucket = f"pmod(xxhash64(device_id), {_CALENDAR_PARTITIONS})"
    calendar = MergedTable(
        spark, f"{output}/calendar", "device_id bigint, days array<int>", device_bucket
    )
    transitions = MergedTable(
        spark, f"{output}/transitions", _TRANSITION_SCHEMA, part=_DAY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= transitions.version:
            return
        deduped_df = deduplicate_probes(batch_df, "device_id", "observed_at")
        new_visits = per_point(
            index, deduped_df, key="point_id", zones="collect_list(fingerprint)"
        )
        new_visits = stage(_with_day(new_visits.drop("x", "y")))
        new_days = stage(
            new_visits.groupBy("device_id").agg(*named(days="collect_set(day)"))
        )
        run_concurrently(
            spark,
            lambda: visits.append(new_visits, ["device_id"]),
            lambda: calendar.merge(new_days, _active_days_per_device, batch_id),
        )
        affected = measure(_affected_days(new_days, calendar.read()))
        all_days, stale_days = affected.rows.selectExpr(
            "collect_set(day)", "collect_set(IF(is_stale, day, NULL))"
        ).first()

        changes_df = _detect_transitions(
            lookup(mark_recomputable(visits.read(all_days)), affected, _DEVICE_DAY_KEY)
        )
        existing_df = mark_recomputable(_with_day(transitions.read(stale_days)))
        unchanged_df = lookup(
            existing_df, affected, _DEVICE_DAY_KEY, "left_anti", "is_stale"
        ).drop("day")
        recomputed_df = lookup(changes_df, zone_id_lookup, ["fingerprint"]).drop(
            "fingerprint"
        )
        transitions.replace(
            stale_days, unchanged_df.unionByName(recomputed_df), batch_id
        )

    stream = filter_valid_positions(probes.read(spark, PROBE_SCHEMA)).filter(
        "device_id IS NOT NULL AND observed_at IS NOT NULL"
    )
    probes.run(stream, output, process_batch)
    return transitions.read()


def _with_day(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{_DAY} AS day")


def _active_days_per_device(entries: DataFrame) -> DataFrame:
    return entries.groupBy("device_id").agg(
        *named(days="sort_array(array_distinct(flatten(collect_list(days))))")
    )


def _affected_days(new_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each device's days with new visits, plus the active days adjacent to them.

    A day that only precedes new visits is needed as context and is not marked stale.
    """

    def has_new_visits(offset: int) -> Sql:
        return f"coalesce(array_contains(new_days, get(days, at + {offset})), false)"

    return (
        calendar.join(new_days.withColumnRenamed("days", "new_days"), "device_id")
        .selectExpr("*", "posexplode(days) AS (at, day)")
        .filter(" OR ".join(map(has_new_visits, (-1, 0, 1))))
        .selectExpr(
            *_DEVICE_DAY_KEY, f"{has_new_visits(-1)} OR {has_new_visits(0)} AS is_stale"
        )
    )


def _detect_transitions(visits: DataFrame) -> DataFrame:
    """Compare each visit on a stale day with its predecessor to find zone entries and exits.

    A redelivered probe sorts directly after its duplicate, so it produces no transition.
    """
    entered = "array_except(zones, before)"
    exited = "array_except(before, zones)"
    return (
        with_previous(visits, "device_id", ["observed_at", "point_id"], "zones")
        .filter("is_stale")
        .selectExpr("*", "coalesce(previous, array()) AS before")
        .selectExpr(
            "*",
            f"stack(2, 'enter', {entered}, 'exit', {exited}) AS (transition, changed)",
        )
        .selectExpr(
            "point_id",
            "explode(changed) AS fingerprint",
            "device_id",
            "observed_at",
            "transition",
        )
    )
