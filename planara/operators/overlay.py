"""Overlay operations on single shapes and pairs of shapes, returning areas, lengths and polygons.

The grid join finds candidate pairs and trims each shape to the edges near the other shape. The edges of each pair
are then split at their intersections locally, within the task that processes the pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planara.functions.boxes import Box
from planara.functions.literals import double
from planara.functions.measures import covered_length
from planara.functions.outlines import (
    build_box_outline,
    build_outline,
    simplify_runs_for_box,
)
from planara.geometry import BBOX_COLUMNS, get_attribute_columns
from planara.kernels.arrays import (
    Segments,
    cross,
    make_list_array,
    make_struct_array,
    sum_by_row,
    exclusive_cumsum_by_row,
)
from planara.kernels.cutting import BOTH, FIRST, SECOND, split_edges
from planara.kernels.rings import REGION_TYPE, trace
from planara.kernels.udf import as_udf
from planara.operators.candidates import (
    Shapes,
    candidate_pairs,
    index_join_sides,
    index_path_sections,
    index_shapes,
    outline_expr,
)
from planara.operators.collections import select_attributes
from planara.operators.grids import regular_cells
from planara.plans.cells import LEFT, RIGHT
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import with_column_once, named

_SPANS_TYPE = "array<struct<start: double, length: double>>"


def polygon_areas(polygons: DataFrame) -> DataFrame:
    """Return each polygon's attributes and enclosed ``area``, even if its rings cross."""
    with_outline = with_column_once(polygons, "_outline", outline_expr(polygons))
    return with_outline.select(
        *get_attribute_columns(polygons),
        as_udf(_polygon_area, "double")("_outline").alias("area"),
    )


def polygon_regions(polygons: DataFrame) -> DataFrame:
    """Return each polygon's attributes, its enclosed region as valid ``polygons``, and their ``area``."""
    with_outline = with_column_once(polygons, "_outline", outline_expr(polygons))
    return with_outline.select(
        *get_attribute_columns(polygons),
        F.inline(F.array(as_udf(_polygon_region, REGION_TYPE)("_outline"))),
    )


def overlap_areas(left: Shapes, right: Shapes, more_than: float = 0.0) -> DataFrame:
    """Return the attributes of each polygon pair whose intersection ``area`` exceeds ``more_than``."""
    left, right = index_join_sides(left, right)
    attributes = left.attributes + right.attributes
    pairs = _overlay_pairs(
        candidate_pairs(left, right),
        attributes,
        "area",
        as_udf(_intersection_area, "double"),
    )
    return pairs.filter(f"area > {double(more_than)}")


def intersection_regions(
    left: Shapes, right: Shapes, candidates: DataFrame | None = None
) -> DataFrame:
    """Intersect each polygon pair whose bounding boxes intersect, returning attributes, valid ``polygons`` and ``area``.

    Precomputed pairs can be passed as ``candidates``, with the same schema as the output of ``candidate_pairs``.
    """
    left, right = index_join_sides(left, right)
    attributes = left.attributes + right.attributes
    candidates = candidate_pairs(left, right) if candidates is None else candidates
    pairs = _overlay_pairs(
        candidates, attributes, "region", as_udf(_intersection_region, REGION_TYPE)
    )
    return pairs.select(*attributes, "region.*")


def intersections(
    left: Shapes, right: Shapes, candidates: DataFrame | None = None
) -> DataFrame:
    """Return the pairwise intersections as a collection of valid polygons with the attributes of both sides."""
    regions = intersection_regions(left, right, candidates)
    polygons = regions.selectExpr(
        "* EXCEPT (polygons, area)", "explode(polygons) AS rings"
    )
    return polygons.selectExpr("*", *Box.around("rings[0]").columns())


def difference(df: DataFrame, rings_col: str, subtract_col: str) -> DataFrame:
    """Replace two ring columns with their difference (first minus second) as ``polygons`` and ``area``."""
    with_outlines = with_column_once(
        with_column_once(df, "_kept", build_outline(rings_col)),
        "_taken",
        build_outline(f"coalesce({subtract_col}, array())"),
    )
    differences = with_column_once(
        with_outlines.drop(rings_col, subtract_col),
        "_region",
        as_udf(_difference_region, REGION_TYPE)("_kept", "_taken"),
    )
    return differences.selectExpr("* EXCEPT (_kept, _taken, _region)", "_region.*")


def lengths_within(paths: DataFrame, polygons: Shapes) -> DataFrame:
    """Return the ``length`` of each path within each region, including its boundary. Zero lengths are omitted.

    The attributes of both sides identify the pair. Polygons with equal attributes form one region, and a segment
    covered by several of them is counted once.
    """
    section_spans = _spans_by_section(paths, polygons)
    attributes = section_spans.drop("left_entry", "spans").columns
    return (
        section_spans.groupBy(*attributes)
        .agg(*named(length=f"sum({covered_length('spans')})"))
        .filter("length > 0")
    )


def lengths_by_level(
    paths: DataFrame, polygons: DataFrame, level_col: str
) -> DataFrame:
    """For each path and level, return the ``length`` over which that level is the highest among covering polygons."""
    level_desc_window = f"OVER (PARTITION BY left_entry ORDER BY {level_col} DESC)"
    return (
        _spans_by_section(paths, select_attributes(polygons, level_col))
        .selectExpr(
            "*", f"flatten(collect_list(spans) {level_desc_window}) AS at_least"
        )
        .selectExpr("*", f"{covered_length('at_least')} AS reached")
        .selectExpr("*", f"reached - lag(reached, 1, 0D) {level_desc_window} AS gained")
        .groupBy(*get_attribute_columns(paths), level_col)
        .agg(*named(length="sum(gained)"))
    )


def clip_to_tiles(
    polygons: DataFrame, tile_size: float, more_than: float = 0.0
) -> DataFrame:
    """Clip polygons to a grid of square tiles.

    Returns one row per polygon and tile ``cx, cy`` with their intersection as valid ``polygons``, if its ``area``
    exceeds ``more_than``.
    """
    size = double(tile_size)
    attributes = get_attribute_columns(polygons)
    tile = Box(
        f"(cx * {size})",
        f"(cy * {size})",
        f"((cx + 1D) * {size})",
        f"((cy + 1D) * {size})",
    )
    with_outline = polygons.selectExpr(
        *attributes, *BBOX_COLUMNS, f"{outline_expr(polygons)} AS _outline"
    )
    tiled = regular_cells(with_outline, tile_size).selectExpr(
        *attributes,
        "cx",
        "cy",
        f"{simplify_runs_for_box('_outline', tile)} AS _runs",
        f"{build_box_outline(tile)} AS _frame",
    )
    clipped = with_column_once(
        tiled, "_region", as_udf(_intersection_region, REGION_TYPE)("_runs", "_frame")
    )
    return clipped.select(*attributes, "cx", "cy", "_region.*").filter(
        f"area > {double(more_than)}"
    )


def _spans_by_section(paths: DataFrame, polygons: Shapes) -> DataFrame:
    """Collect the covered ``spans`` of each path section (``left_entry``), grouped by polygon attributes."""
    sections, polygons = run_concurrently(
        paths.sparkSession,
        lambda: index_path_sections(paths),
        lambda: index_shapes(polygons),
    )
    group_cols = ["left_entry", *sections.attributes, *polygons.attributes]
    pair_spans = _overlay_pairs(
        candidate_pairs(sections, polygons),
        group_cols,
        "spans",
        as_udf(_covered_spans, _SPANS_TYPE),
    )
    return pair_spans.groupBy(*group_cols).agg(
        *named(spans="flatten(collect_set(spans))")
    )


def _overlay_pairs(
    pairs: DataFrame,
    attributes: list[str],
    output_col: str,
    overlay_udf: Callable[..., Column],
) -> DataFrame:
    """Return each candidate pair's attributes and ``overlay_udf`` applied to the runs of each shape near the other."""
    run_exprs = [
        f"{simplify_runs_for_box('left_outline', RIGHT)} AS _left_runs",
        f"{simplify_runs_for_box('right_outline', LEFT)} AS _right_runs",
    ]
    trimmed = pairs.selectExpr(*attributes, *run_exprs)
    return with_column_once(
        trimmed, output_col, overlay_udf("_left_runs", "_right_runs")
    ).select(*attributes, output_col)


def _enclosed_area(boundary: Segments, n_rows: int) -> pa.Array:
    row, start, end = boundary
    origin = start[np.searchsorted(row, row)]
    return pa.array(sum_by_row(row, cross(start - origin, end - origin) / 2, n_rows))


def _polygon_area(polygon: pa.Array) -> pa.Array:
    return _enclosed_area(split_edges(polygon).border_of(FIRST), len(polygon))


def _polygon_region(polygon: pa.Array) -> pa.Array:
    return trace(split_edges(polygon).border_of(FIRST), len(polygon))


def _intersection_area(first: pa.Array, second: pa.Array) -> pa.Array:
    return _enclosed_area(split_edges(first, second).border_of(BOTH), len(first))


def _intersection_region(first: pa.Array, second: pa.Array) -> pa.Array:
    return trace(split_edges(first, second).border_of(BOTH), len(first))


def _difference_region(first: pa.Array, second: pa.Array) -> pa.Array:
    return trace(split_edges(first, second).border_of(FIRST), len(first))


def _covered_spans(path: pa.Array, polygon: pa.Array) -> pa.Array:
    """Return the spans of a path covered by a polygon. Offsets along the path's edges are comparable across polygons."""
    segments = split_edges(path, polygon)
    row = segments.row
    lengths = segments.n_in_first * np.abs(segments.end - segments.start)
    is_covered = (segments.held_by() & SECOND > 0) & (lengths > 0)
    return make_list_array(
        make_struct_array(
            start=exclusive_cumsum_by_row(row, lengths)[is_covered],
            length=lengths[is_covered],
        ),
        row[is_covered],
        len(path),
    )
