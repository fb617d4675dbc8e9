"""Predict the signal level at a position from nearby measurements and the levels advertised by coverage polygons."""

from pyspark.sql import DataFrame

from planara.functions.literals import Sql, double
from planara.models.linear import LinearModel
from planara.operators.aggregation import per_point
from planara.operators.collections import group_by_geometry, select_attributes
from planara.operators.sampling import with_grid_cell
from planara.plans.frames import named
from planara.plans.skew import lookup
from planara.plans.staging import stage_measured

# Measurements are averaged over nested grid cells that are 1, 1/8, 1/32 and 1/128 degree wide.
_FINEST_CELLS_PER_DEGREE = 128
_RESOLUTION_SHIFTS = (7, 4, 2, 0)
# Smoothing prior: the parent cell's mean counts as this many measurements in each child cell.
_PRIOR_WEIGHT = 3


def predict_signal(
    probes: DataFrame, coverage: DataFrame, held_out: Sql = "false"
) -> DataFrame:
    """Train on the probes that have a ``payload`` and are not held out, and return the rest with ``predicted``.

    A regression combines the local means with the maximum and average advertised level. Training uses leave-one-out
    means to avoid target leakage, so the weights reflect how reliable the means are for an unseen probe.
    """
    windows = select_attributes(
        group_by_geometry(coverage, ["payload"]), "payload AS level"
    )
    enriched = with_grid_cell(
        per_point(windows, probes, best="max(level)", typical="avg(level)"),
        _FINEST_CELLS_PER_DEGREE,
    )
    enriched, global_stats = stage_measured(
        enriched.selectExpr("*", f"IF({held_out}, NULL, payload) AS known"),
        mean="avg(known)",
    )
    examples = lookup(enriched, _local_sums(enriched), ["cx", "cy"])
    examples = examples.selectExpr(
        "*", f"{double(global_stats['mean'] or 0)} AS mean_overall"
    )
    mean_cols = ["mean_overall"]
    for shift in _RESOLUTION_SHIFTS:
        smoothed_sum = (
            f"(sum_{shift} - coalesce(known, 0) + {_PRIOR_WEIGHT} * {mean_cols[-1]})"
        )
        smoothed_count = f"(n_{shift} - int(known IS NOT NULL) + {_PRIOR_WEIGHT})"
        examples = examples.selectExpr(
            "*", f"{smoothed_sum} / {smoothed_count} AS mean_{shift}"
        )
        mean_cols.append(f"mean_{shift}")

    local_mean = mean_cols.pop()
    coverage_features = [
        f"coalesce({level} - {local_mean}, 0)" for level in ("best", "typical")
    ]
    features = [
        *coverage_features,
        "int(best IS NULL)",
        "int(best IS NOT NULL)",
        *(f"{mean} - {local_mean}" for mean in mean_cols),
    ]
    model = LinearModel.fit(
        examples.filter("known IS NOT NULL"), features, f"known - {local_mean}"
    )
    return examples.filter("known IS NULL").selectExpr(
        *probes.columns, f"{local_mean} + {model.prediction()} AS predicted"
    )


def _local_sums(probes: DataFrame) -> DataFrame:
    """Compute the count and sum of known levels for each finest-resolution cell and each of its ancestor cells."""
    cells = probes.groupBy("cx", "cy").agg(
        *named(n="count(known)", total="coalesce(sum(known), 0)")
    )
    partition_cols, sum_exprs = [], []
    for shift in _RESOLUTION_SHIFTS:
        cells = cells.selectExpr(
            "*",
            f"shiftright(cx, {shift}) AS cx_{shift}",
            f"shiftright(cy, {shift}) AS cy_{shift}",
        )
        partition_cols += [f"cx_{shift}", f"cy_{shift}"]
        over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)})"
        sum_exprs += [
            f"sum(n) {over_clause} AS n_{shift}",
            f"sum(total) {over_clause} AS sum_{shift}",
        ]
    return cells.selectExpr("cx", "cy", *sum_exprs)
