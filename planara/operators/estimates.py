"""Estimate the cardinality of a spatial join from a sample of its objects."""

from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.functions.literals import double
from planara.operators.collections import (
    bounding_box,
    group_by_geometry,
    select_attributes,
)
from planara.operators.distance import distance_join
from planara.operators.joins import spatial_join
from planara.plans.cells import CellIndex, join_boxes
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import named
from planara.plans.skew import lookup
from planara.plans.staging import stage, stage_measured


def estimate_pairs(
    windows: DataFrame,
    objects: DataFrame,
    key: str,
    distance: float | None = None,
    sample_size: int = 5000,
    stratum_size: float = 1 / 64,
) -> DataFrame:
    """Return one row with ``n_pairs``, the estimated window-object pairs that intersect or are within ``distance``.

    A stratified sample of the objects is joined to nearby windows, and each match is weighted by the inverse of its
    object's sampling probability. A uniform sample would miss the few objects in a hotspot, so the probability grows
    with the number of nearby windows. These are counted per stratum: a bounding box snapped to a grid of
    ``stratum_size``. Sampling uses a hash of ``key``, so the estimate is deterministic.
    """
    window_bbox = _snap_to_grid(
        bounding_box(windows).grown(distance or 0), stratum_size
    )
    object_bbox = _snap_to_grid(bounding_box(objects), stratum_size)
    (windows, window_strata), (objects, object_strata) = run_concurrently(
        windows.sparkSession,
        lambda: _stratify(windows, window_bbox, "crowd", "n_windows"),
        lambda: _stratify(objects, object_bbox, "stratum", "n_objects"),
    )
    stratum_pairs = stage(
        join_boxes(window_strata, object_strata).select(
            "crowd", "n_windows", "stratum", "n_objects"
        )
    )
    sampled_objects = lookup(
        objects, _sampling_strides(stratum_pairs, sample_size), ["stratum"]
    ).filter(f"xxhash64({key}) % stride = 0")
    sample = stage(select_attributes(sampled_objects, key, "stratum", "stride"))
    candidate_windows = lookup(
        windows,
        stratum_pairs.join(sample, "stratum", "left_semi").select("crowd"),
        ["crowd"],
        "left_semi",
    )
    windows = select_attributes(group_by_geometry(candidate_windows), "n_copies")
    matches = (
        spatial_join(windows, sample)
        if distance is None
        else distance_join(windows, sample, distance)
    )
    return matches.selectExpr("coalesce(sum(n_copies * stride), 0) AS n_pairs")


def _stratify(
    shapes: DataFrame, box: Box, stratum_col: str, count_col: str
) -> tuple[DataFrame, CellIndex]:
    """Return the shapes with a stratum column added, and an index of the strata with their row counts."""
    stratified = stage(shapes).selectExpr(
        "*", f"array({', '.join(box)}) AS {stratum_col}"
    )
    counts = stratified.groupBy(stratum_col).agg(*named(**{count_col: "count(*)"}))
    return stratified, CellIndex.build(
        counts.selectExpr(
            "*", *Box(*(f"double({stratum_col}[{i}])" for i in range(4))).columns()
        )
    )


def _sampling_strides(stratum_pairs: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``stride`` of each object ``stratum`` that may have a match. One in ``stride`` objects is sampled.

    Integer weights make the estimate independent of row order.
    """
    loads, totals = stage_measured(
        stratum_pairs.groupBy("stratum", "n_objects").agg(
            *named(load="sum(n_windows)")
        ),
        objects="sum(n_objects)",
        pairs="sum(CAST(n_objects AS DECIMAL(18)) * load)",
    )
    probability = f"{sample_size} * (1D / {totals['objects'] or 1} + load / {double(totals['pairs'] or 1)})"
    return loads.selectExpr(
        "stratum", f"greatest(floor(1 / ({probability})), 1) AS stride"
    )


def _snap_to_grid(box: Box, cell_size: float) -> Box:
    """Convert a box to integer grid coordinates. Intersecting boxes still intersect after snapping."""
    return Box(*(f"floor({bound} / {double(cell_size)})" for bound in box))
