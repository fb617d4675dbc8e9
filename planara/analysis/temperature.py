"""Surface temperature reports from satellite granules. Values are in raw units of 0.02 K."""

from pyspark.sql import DataFrame

from planara.operators.collections import compute_per_geometry
from planara.operators.joins import spatial_join
from planara.operators.sampling import with_grid_cell
from planara.plans.frames import named
from planara.raster.polygonize import polygonize
from planara.sources import swaths

RASTER_CELLS_PER_DEGREE = 64


def compute_daily_zone_temperature(
    zones: DataFrame, cells: DataFrame, granules: DataFrame
) -> DataFrame:
    """Compute cell and granule counts and the min, max and mean reading per zone and ``pass_date``."""
    readings = swaths.readings(cells).dropDuplicates(swaths.CELL_KEY)
    readings = swaths.with_pass_time(readings, swaths.pass_times(granules))
    points = readings.selectExpr(
        *swaths.CELL_KEY, "date(acquired_at) AS pass_date", "lst", "x", "y"
    )

    def summarize(distinct_zones: DataFrame) -> DataFrame:
        matches = spatial_join(distinct_zones, points)
        granule_stats = matches.groupBy("fingerprint", "pass_date", "granule_id").agg(
            *named(n="count(*)", low="min(lst)", high="max(lst)", total="sum(lst)")
        )
        return granule_stats.groupBy("fingerprint", "pass_date").agg(
            *named(n_cells="sum(n)", n_granules="count(*)"),
            *named(
                min_lst="min(low)", max_lst="max(high)", mean_lst="sum(total) / sum(n)"
            ),
        )

    return compute_per_geometry(zones, summarize)


def find_temperature_regions(
    cells: DataFrame, granules: DataFrame, bin_width: int = 250
) -> DataFrame:
    """Polygonize connected raster cells whose maximum reading falls in the same bin, returned as ``payload``."""
    readings = with_grid_cell(
        swaths.listed(swaths.readings(cells), granules), RASTER_CELLS_PER_DEGREE
    )
    raster_cells = readings.groupBy("cx", "cy").agg(
        *named(payload=f"int(max(lst) div {bin_width})")
    )
    return polygonize(raster_cells, "payload", 1 / RASTER_CELLS_PER_DEGREE)
