"""Compact summaries of large collections: point samples, distinct-count sketches and class breaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planara.functions.literals import doubles
from planara.plans.frames import named
from planara.plans.skew import top_per_group

# 2^14 registers: small sets are counted almost exactly, large ones with a standard error below 1%.
_SKETCH_BITS = 14


def with_grid_cell(points: DataFrame, cells_per_unit: int) -> DataFrame:
    """Add each point's grid cell ``cx, cy``, using ``cells_per_unit`` cells per coordinate unit."""
    return points.selectExpr(
        f"floor(x * {cells_per_unit}) AS cx", f"floor(y * {cells_per_unit}) AS cy", "*"
    )


def thin_points(
    points: DataFrame, key: str, cells_per_unit: int = 16, max_per_cell: int = 20
) -> DataFrame:
    """Uniformly sample up to ``max_per_cell`` points per cell, adding each point's rank (``slot``) and the cell's
    total count (``n_points``). Sampling is based on a hash of ``key``, so it is deterministic across runs.
    """
    with_cells = with_grid_cell(points, cells_per_unit)
    sample = top_per_group(
        with_cells, ["cx", "cy"], f"xxhash64({key}), {key}", max_per_cell, rank="slot"
    )
    counts = with_cells.groupBy("cx", "cy").agg(*named(n_points="count(*)"))
    return sample.join(counts, ["cx", "cy"]).select(
        "cx", "cy", "slot", *points.columns, "n_points"
    )


def sketch_cells(
    points: DataFrame, value_col: str, cells_per_unit: int = 16
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct values in each cell. Duplicate rows do not affect the result."""
    with_cells = with_grid_cell(
        points.filter(f"{value_col} IS NOT NULL"), cells_per_unit
    )
    return with_cells.groupBy("cx", "cy").agg(
        *named(sketch=f"hll_sketch_agg({value_col}, {_SKETCH_BITS})")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into one per cell."""
    return sketches.groupBy("cx", "cy").agg(*named(sketch="hll_union_agg(sketch)"))


def estimate_distinct_per_cell(
    sketches: DataFrame, cells_per_unit: int, resolutions: Sequence[int]
) -> DataFrame:
    """Roll up sketches built at ``cells_per_unit`` to estimate ``n_distinct`` per cell at each coarser ``resolution``."""
    if any(cells_per_unit % resolution for resolution in resolutions):
        raise ValueError(f"every resolution must divide {cells_per_unit}")
    coarse_cell_exprs = {
        axis: f"floor({axis} * resolution / {cells_per_unit})" for axis in ("cx", "cy")
    }
    return (
        sketches.selectExpr(
            "*", f"explode(array({', '.join(map(str, resolutions))})) AS resolution"
        )
        .groupBy("resolution", *named(**coarse_cell_exprs))
        .agg(*named(n_distinct="hll_sketch_estimate(hll_union_agg(sketch))"))
    )


def class_breaks(
    df: DataFrame, variables: Sequence[str], n_classes: int = 16
) -> DataFrame:
    """Compute approximate quantile class breaks over the positive values of each ``variable``.

    All variables are computed in one scan. Each ``break_value`` has a relative rank error of at most 1/10,000.
    """
    probabilities = doubles(i / n_classes for i in range(1, n_classes))
    quantiles = [
        f"percentile_approx(IF({name} > 0, {name}, NULL), {probabilities}, 10000) AS {name}"
        for name in variables
    ]
    return (
        df.selectExpr(*quantiles)
        .unpivot([], list(variables), "variable", "breaks")
        .selectExpr("variable", "posexplode(breaks) AS (place, break_value)")
        .selectExpr("variable", "place + 1 AS break_no", "break_value")
    )
