"""Satellite swath data: a granule index and a table of decoded scan grid cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planara.functions.literals import Sql
from planara.plans.skew import Measured, lookup, measure
from planara.sources.probes import GLOBE

GRANULE_SCHEMA = "granule_id bigint, file_name string, acquired_at timestamp_ntz"
CELL_SCHEMA = (
    "granule_id bigint, scan_row int, scan_col int, lat double, lon double,"
    " lst int, qc int, error_lst int, emis_31 int, emis_32 int"
)
CELL_KEY = ["granule_id", "scan_row", "scan_col"]

# Measured variables: land surface temperature, its quality flag and error, and the emissivities of two bands.
VARIABLES = ("lst", "qc", "error_lst", "emis_31", "emis_32")

IS_LOCATED: Sql = GLOBE.holds("lon", "lat")
HAS_READING: Sql = "lst > 0"


def listed(cells: DataFrame, granules: DataFrame) -> DataFrame:
    """Keep the cells whose granule appears in the granule index."""
    return lookup(
        cells, granules.select("granule_id").distinct(), ["granule_id"], "left_semi"
    )


def pass_times(granules: DataFrame) -> Measured:
    """Build a reusable lookup table of granule acquisition times, excluding nulls."""
    return measure(
        granules.filter("acquired_at IS NOT NULL")
        .select("granule_id", "acquired_at")
        .distinct()
    )


def with_pass_time(cells: DataFrame, acquisition_times: Measured) -> DataFrame:
    """Add ``acquired_at`` by joining to the output of :func:`pass_times`. Unmatched cells are dropped."""
    return lookup(cells, acquisition_times, ["granule_id"])


def readings(cells: DataFrame) -> DataFrame:
    """Return the cells with valid coordinates and a temperature reading as points."""
    return cells.filter(f"{IS_LOCATED} AND {HAS_READING}").selectExpr(
        *CELL_KEY, "lon AS x", "lat AS y", "lst"
    )


def sample_points(
    cells: DataFrame,
    granules: DataFrame,
    variables: Sequence[str] = VARIABLES,
    increment: int = 5,
    offset: int = 2,
    swap_axes: bool = True,
) -> DataFrame:
    """Downsample the indexed granules to every ``increment``-th row and column, aligned to ``offset``.

    Each sampled cell is unpivoted to one point per ``variable`` with a non-null value ``z``. Coordinates are stored
    latitude first, so ``swap_axes`` makes x the longitude.
    """
    if increment < 1:
        raise ValueError("the increment must be at least 1")
    stride_filter = " AND ".join(
        f"pmod({axis} - ({offset}), {increment}) = 0"
        for axis in ("scan_row", "scan_col")
    )
    x_col, y_col = ("lon", "lat") if swap_axes else ("lat", "lon")
    sampled_df = listed(cells.filter(f"{IS_LOCATED} AND {stride_filter}"), granules)
    points_df = sampled_df.selectExpr(
        *CELL_KEY, f"{x_col} AS x", f"{y_col} AS y", *variables
    ).dropDuplicates(CELL_KEY)
    unpivoted_df = points_df.unpivot(
        [*CELL_KEY, "x", "y"], list(variables), "variable", "z"
    )
    return unpivoted_df.filter("z IS NOT NULL").select(
        *CELL_KEY, "variable", "x", "y", "z"
    )
