"""Probes are position reports from moving devices. The same probe may be delivered more than once."""

from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.geometry import Envelope
from planara.plans.shares import distinct_by

PROBE_SCHEMA = (
    "point_id bigint, device_id bigint, observed_at timestamp_ntz, arrived_at timestamp_ntz,"
    " x double, y double, payload int"
)

GLOBE = Box.fixed(Envelope(-180, -90, 180, 90))


def filter_valid_positions(probes: DataFrame) -> DataFrame:
    """Keep rows within valid longitude and latitude bounds, which also excludes nulls and NaN."""
    return probes.filter(GLOBE.holds())


def deduplicate_probes(probes: DataFrame, *attribute_cols: str) -> DataFrame:
    """Return one row per ``point_id``, with its position and the given attribute columns."""
    return distinct_by(
        probes.select("point_id", "x", "y", *attribute_cols), ["point_id"]
    )
