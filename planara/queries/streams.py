"""Streaming queries on the standard tables. Each returns its stored result once all input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from planara.queries.tables import Tables
from planara.streaming import aggregates
from planara.streaming.feeds import Feed
from planara.streaming.ingest import ingest_wkt_stream
from planara.streaming.transitions import track_zone_transitions


def stream_wkt_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the coverage files as they arrive and report counts per file."""
    tables = Tables(spark, folder)
    return ingest_wkt_stream(
        spark, Feed(tables.path("coverage_lines")), tables.output("coverage_stream")
    )


def stream_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count probes per district and hour, as input to a live choropleth."""
    tables = Tables(spark, folder)
    probe_feed = Feed(tables.path("probe_points"))
    output = tables.output("district_counts")
    return aggregates.count_districts_hourly(
        spark, probe_feed, tables.table("districts"), output
    )


def stream_heat_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Update a tiled heat map as probes arrive."""
    tables = Tables(spark, folder)
    return aggregates.keep_heat_tiles(
        spark, Feed(tables.path("probe_points")), tables.output("live_heat")
    )


def stream_zone_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Track zone entry and exit events for each device."""
    tables = Tables(spark, folder)
    probe_feed = Feed(tables.path("probe_points"))
    output = tables.output("zone_transitions")
    return track_zone_transitions(
        spark, probe_feed, tables.source("zone_lines"), output
    )


def stream_swath_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest clear-sky temperature for each location from scenes that arrive out of order."""
    tables = Tables(spark, folder)
    cell_feed = Feed(tables.path("swath_cells"))
    output = tables.output("composite")
    return aggregates.keep_newest_temperature(
        spark, cell_feed, tables.table("swath_granules"), output
    )
