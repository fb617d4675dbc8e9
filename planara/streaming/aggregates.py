"""Streaming counts and rasters, updated by merging in each micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from planara.analysis.temperature import RASTER_CELLS_PER_DEGREE
from planara.operators.candidates import index_shapes
from planara.operators.collections import select_attributes
from planara.operators.joins import spatial_join
from planara.operators.sampling import with_grid_cell
from planara.plans.frames import named
from planara.raster.canvas import SCREEN, Canvas, Tiling
from planara.raster.drawing import draw
from planara.raster.filters import blur
from planara.sinks.incremental import MergedTable
from planara.sources import swaths
from planara.sources.probes import PROBE_SCHEMA, filter_valid_positions
from planara.sources.wkt import from_wkt
from planara.streaming.feeds import Feed, ProbeDeduplicator


def count_districts_hourly(
    spark: SparkSession, probes: Feed, districts: DataFrame, output: str
) -> DataFrame:
    """Maintain the probe count and mean payload per district and event-time hour.

    ``districts`` has the columns ``district_id`` and ``wkt``. Late probes count towards the hour they were observed in.
    """
    district_index = index_shapes(select_attributes(from_wkt(districts), "district_id"))
    deduplicator = ProbeDeduplicator(spark, output)
    key_cols = ["district_id", "hour_start"]
    aggregates = {
        "n_points": "count(*)",
        "n_payloads": "count(payload)",
        "payload_sum": "sum(payload)",
    }
    schema = "district_id bigint, hour_start timestamp_ntz, n_points bigint, n_payloads bigint, payload_sum bigint"
    counts_table = MergedTable(
        spark, f"{output}/counts", schema, part="unix_date(date(hour_start)) div 7"
    )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *named(**{name: f"sum({name})" for name in aggregates})
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = (
            spatial_join(district_index, deduplicator.admit(batch_df, batch_id))
            .select(*key_cols, "point_id", "payload")
            .distinct()
        )
        counts_table.merge(
            matched_df.groupBy(*key_cols).agg(*named(**aggregates)),
            merge_aggregates,
            batch_id,
        )

    hour_start_expr = "timestampadd(HOUR, hour(observed_at), CAST(date(observed_at) AS TIMESTAMP_NTZ)) AS hour_start"
    stream_df = filter_valid_positions(probes.read(spark, PROBE_SCHEMA)).filter(
        "observed_at IS NOT NULL"
    )
    probes.run(
        stream_df.selectExpr(
            "point_id", "arrived_at", "x", "y", "payload", hour_start_expr
        ),
        output,
        process_batch,
    )
    return counts_table.read().selectExpr(
        *key_cols, "n_points", "try_divide(payload_sum, n_payloads) AS mean_payload"
    )


def keep_heat_tiles(
    spark: SparkSession,
    probes: Feed,
    output: str,
    canvas: Canvas = SCREEN,
    tiles: tuple[int, int] = (4, 4),
    radius: int = 2,
) -> DataFrame:
    """Maintain a tiled, blurred heat map of the probes.

    Blurring is linear, so each micro-batch is blurred independently and added to only the affected tiles.
    """
    tiling = Tiling(canvas, *tiles)
    deduplicator = ProbeDeduplicator(spark, output)
    key_cols = ["tile_x", "tile_y", "local_x", "local_y"]
    schema = "tile_x int, tile_y int, local_x int, local_y int, weight bigint"
    tiles_table = MergedTable(
        spark, f"{output}/tiles", schema, part=f"tile_y * {tiling.across} + tile_x"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delta_df = tiling.split(
            blur(draw(deduplicator.admit(batch_df, batch_id), canvas), canvas, radius)
        )
        tiles_table.merge(
            delta_df,
            lambda df: df.groupBy(*key_cols).agg(*named(weight="sum(weight)")),
            batch_id,
        )

    probes.run(
        filter_valid_positions(probes.read(spark, PROBE_SCHEMA)).select(
            "point_id", "arrived_at", "x", "y"
        ),
        output,
        process_batch,
    )
    return tiling.stitch(tiles_table.read()).drop("local_x", "local_y")


def keep_newest_temperature(
    spark: SparkSession, cells: Feed, granules: DataFrame, output: str
) -> DataFrame:
    """Maintain a raster of the latest valid temperature reading per grid cell, regardless of arrival order."""
    schema = (
        "cx bigint, cy bigint, acquired_at timestamp_ntz, granule_id bigint, lst int"
    )
    raster_table = MergedTable(
        spark,
        f"{output}/raster",
        schema,
        part="shiftright(cx, 10) * 100 + shiftright(cy, 10)",
    )
    acquisition_times = swaths.pass_times(granules)

    def get_latest_readings(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("cx", "cy").agg(
            *named(winner="max(struct(acquired_at, granule_id, lst))")
        )
        return latest_df.select("cx", "cy", "winner.*")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        raster_table.merge(
            get_latest_readings(
                with_grid_cell(
                    swaths.with_pass_time(batch_df, acquisition_times),
                    RASTER_CELLS_PER_DEGREE,
                )
            ),
            get_latest_readings,
            batch_id,
        )

    cells.run(
        swaths.readings(cells.read(spark, swaths.CELL_SCHEMA)), output, process_batch
    )
    return raster_table.read()
