"""Impute surface temperature under clouds from the surrounding clear cells in the same scene.

Scenes are divided into blocks of 3 by 3 cells. For each block, a plane is fitted to the clear cells of the eight
adjacent blocks, and a mean is computed over the next ring of blocks. A regression, trained on the clear cells with
their own block masked, learns to extrapolate from the two. All statistics are aggregated per block, so this scales
to scenes of any size.
"""

from itertools import product

from pyspark.sql import DataFrame

from planara.functions.literals import Sql, double, inline_int_rows
from planara.models.linear import LinearModel
from planara.plans.frames import named
from planara.plans.skew import lookup
from planara.plans.staging import stage, stage_measured
from planara.sources.swaths import CELL_KEY, HAS_READING

_BLOCK_SIZE = 3
_BLOCK_COLUMNS = ["granule_id", "block_row", "block_col"]
# Fallback when there are no clear cells at all: 288 K in units of 0.02 K.
_BASELINE_LST = 14_400
# Regularizes the slope towards zero along any direction in which the cells have no variance.
_SLOPE_DAMPING = 0.5

# A block's sufficient statistics are its clear cell count n and the sums of row r, column c, reading z and their
# products. These expressions translate the sums to the origin of a block dr rows and dc columns before it.
_SHIFTED_SUMS = {
    "n": "n",
    "r": "r + dr * n",
    "c": "c + dc * n",
    "z": "z",
    "rr": "rr + 2 * dr * r + dr * dr * n",
    "rc": "rc + dr * c + dc * r + dr * dc * n",
    "cc": "cc + 2 * dc * c + dc * dc * n",
    "rz": "rz + dr * z",
    "cz": "cz + dc * z",
}


def fill_gaps(cells: DataFrame, held_out: Sql = "false") -> DataFrame:
    """Return the ``predicted`` temperature of each missing or held-out cell. ``lst`` is null for missing cells."""
    cells = cells.selectExpr(
        *CELL_KEY, f"IF({HAS_READING}, lst, NULL) AS lst"
    ).dropDuplicates(CELL_KEY)
    cells, global_stats = stage_measured(
        cells.selectExpr(
            "*",
            f"IF({held_out}, NULL, bigint(lst)) AS z",
            *(
                f"floor(scan_{axis} / {_BLOCK_SIZE}) AS block_{axis}"
                for axis in ("row", "col")
            ),
            f"pmod(scan_row, {_BLOCK_SIZE}) AS r",
            f"pmod(scan_col, {_BLOCK_SIZE}) AS c",
        ),
        mean="avg(z)",
    )
    clear_cells = cells.filter("z IS NOT NULL")
    with_scene_mean = lookup(
        cells,
        clear_cells.groupBy("granule_id").agg(*named(scene_mean="avg(z)")),
        ["granule_id"],
        "left",
    )
    fallback_lst = double(global_stats["mean"] or _BASELINE_LST)
    initial_estimate = f"coalesce(level + row_slope * r + col_slope * c, far_mean, scene_mean, {fallback_lst})"
    planes = _fit_planes(_neighbour_stats(clear_cells))
    examples = stage(
        with_scene_mean.join(planes, _BLOCK_COLUMNS, "left").selectExpr(
            "*", f"{initial_estimate} AS guess"
        )
    )

    features = [
        f"coalesce({mean_col} - guess, 0)"
        for mean_col in ("near_mean", "far_mean", "scene_mean")
    ]
    model = LinearModel.fit(examples.filter("z IS NOT NULL"), features, "z - guess")
    prediction_expr = f"greatest(guess + {model.prediction()}, 1D) AS predicted"
    return examples.filter("z IS NULL").selectExpr(*CELL_KEY, "lst", prediction_expr)


def _neighbour_stats(clear_cells: DataFrame) -> DataFrame:
    """Compute each block's :data:`_SHIFTED_SUMS` means over adjacent blocks, and ``far_mean`` over the outer ring."""
    sums = {name: f"sum({' * '.join(name)})" for name in _SHIFTED_SUMS} | {
        "n": "count(*)"
    }
    offsets = [
        (_BLOCK_SIZE * d_row, _BLOCK_SIZE * d_col)
        for d_row, d_col in product(range(-2, 3), repeat=2)
    ]
    is_near = f"greatest(abs(dr), abs(dc)) = {_BLOCK_SIZE}"
    near_filter = f"FILTER (WHERE {is_near})"
    far_filter = f"FILTER (WHERE NOT {is_near})"
    means = {
        name: f"sum({term}) {near_filter} / sum(n) {near_filter}"
        for name, term in _SHIFTED_SUMS.items()
    }
    target_block = named(
        block_row=f"block_row - dr div {_BLOCK_SIZE}",
        block_col=f"block_col - dc div {_BLOCK_SIZE}",
    )
    return (
        clear_cells.groupBy(*_BLOCK_COLUMNS)
        .agg(*named(**sums))
        .selectExpr("*", inline_int_rows(filter(any, offsets), "dr", "dc"))
        .groupBy("granule_id", *target_block)
        .agg(*named(**means, far_mean=f"sum(z) {far_filter} / sum(n) {far_filter}"))
    )


def _fit_planes(neighbour_stats: DataFrame) -> DataFrame:
    """Fit a least-squares plane to each block's neighbourhood from its variances and covariances."""
    covariances = neighbour_stats.selectExpr(
        "*",
        f"rr - r * r + {double(_SLOPE_DAMPING)} AS var_r",
        f"cc - c * c + {double(_SLOPE_DAMPING)} AS var_c",
        "rc - r * c AS cov_rc",
        "rz - r * z AS cov_rz",
        "cz - c * z AS cov_cz",
    )
    return covariances.selectExpr(
        *_BLOCK_COLUMNS,
        "z AS near_mean",
        "far_mean",
        "(cov_rz * var_c - cov_cz * cov_rc) / (var_r * var_c - cov_rc * cov_rc) AS row_slope",
        "(cov_cz * var_r - cov_rz * cov_rc) / (var_r * var_c - cov_rc * cov_rc) AS col_slope",
        "z - row_slope * r - col_slope * c AS level",
    )
