"""Spatial overlay job: split warehouse shapes by windows and write the resulting geometries."""

from pyspark.sql import DataFrame, SparkSession

from planara.analysis.coverage import SLIVER_AREA
from planara.functions import measures, wkt
from planara.functions.boxes import Box
from planara.functions.literals import double
from planara.functions.outlines import build_box_outline, simplify_outline_for_box
from planara.operators.candidates import ShapeIndex, candidate_pairs, index_in_place
from planara.operators.collections import select_attributes
from planara.operators.dissolve import dissolve
from planara.operators.overlay import intersection_regions, difference, intersections
from planara.plans.cells import LEFT, RIGHT
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import with_column_once, union_all
from planara.plans.shares import partition_count
from planara.plans.skew import Measured, measure, salted_join
from planara.plans.staging import stage, store
from planara.sinks.tables import write_table
from planara.sources.loading import Input, reporting_loader
from planara.sources.wkt import check_wkt


def overlay_shapes(
    spark: SparkSession, shapes: DataFrame, windows: Input, output: str
) -> DataFrame:
    """Write the ``regions`` table: each shape's intersection with each window, and its remainder outside all windows.

    ``shapes`` has the columns ``shape_id``, ``wkt`` and ``payload``; windows use the WKT layout. Each region is written
    as WKT with its area and both payloads; the window columns are null for a remainder. Slivers are dropped. Shapes
    with unparseable WKT are listed in ``rejected/shapes``.
    """
    with reporting_loader(spark, output) as load:
        window_cols = (
            "line_id AS window_id",
            "piece AS window_piece",
            "payload AS window_payload",
        )
        windows, shapes = run_concurrently(
            spark,
            lambda: index_in_place(
                select_attributes(load(windows, "wkt", "windows"), *window_cols)
            ),
            lambda: _merge_shape_pieces(shapes, f"{output}/rejected/shapes"),
        )
    envelopes = _build_padded_envelopes(shapes)
    candidates = _join_windows_to_envelopes(windows, envelopes)
    regions_df = union_all(
        [
            _compute_intersections(windows, index_in_place(shapes), candidates),
            _compute_differences(shapes, windows, envelopes, candidates),
        ]
    )
    has_area = (
        f"{measures.area_moments('_polygon')}.area >= {double(measures.MIN_AREA)}"
    )
    filtered_df = with_column_once(
        regions_df.filter(f"area > {double(SLIVER_AREA)}"),
        "solid",
        f"filter(polygons, _polygon -> {has_area})",
    )
    output_cols = (
        "shape_id",
        "window_id",
        "window_piece",
        "shape_payload",
        "window_payload",
        "area",
    )
    return write_table(
        filtered_df.selectExpr(*output_cols, f"{wkt.to_polygonal_wkt('solid')} AS wkt"),
        f"{output}/regions",
    )


def _merge_shape_pieces(df: DataFrame, rejected_path: str) -> DataFrame:
    """Dissolve the parts of each shape into one polygon. ``shape_no`` is a surrogate key, unique even if IDs repeat."""
    validated_df = store(
        check_wkt(df.selectExpr("shape_id", "wkt", "payload AS shape_payload"))
    )
    write_table(
        validated_df.filter("status != 'ok'").select("shape_id", "status"),
        rejected_path,
    )
    valid_df = validated_df.filter("status = 'ok'")
    attribute_cols = ["shape_id", "shape_payload"]
    dissolved_df = dissolve(
        valid_df.filter("geom_type != 'POLYGON'"), attribute_cols, mostly_small=True
    ).filter("size(polygons) > 0")
    bbox = Box.around("flatten(flatten(polygons))")
    dissolved_df = dissolved_df.selectExpr(
        *attribute_cols, "flatten(polygons) AS rings", *bbox.columns()
    )
    polygons_df = select_attributes(
        valid_df.filter("geom_type = 'POLYGON'"), *attribute_cols
    ).unionByName(dissolved_df)
    return stage(
        polygons_df.selectExpr("*", "monotonically_increasing_id() AS shape_no")
    )


def _build_padded_envelopes(shapes: DataFrame) -> ShapeIndex:
    """Index each shape's bounding box, padded so that clipping to it does not cut the shape's edges."""
    padding = "(maxx - minx + maxy - miny) / 64"
    envelope = Box(
        f"minx - {padding}",
        f"miny - {padding}",
        f"maxx + {padding}",
        f"maxy + {padding}",
    )
    return index_in_place(
        shapes.selectExpr("shape_id", "shape_no", *envelope.columns())
    )


def _join_windows_to_envelopes(windows: ShapeIndex, envelopes: ShapeIndex) -> Measured:
    """Join windows to envelopes on bounding box overlap, trimming each window to its edges near the envelope."""
    simplified_outline = (
        f"{simplify_outline_for_box('left_outline', RIGHT)} AS left_outline"
    )
    pairs_df = candidate_pairs(windows, envelopes)
    return measure(
        pairs_df.selectExpr(
            *windows.attributes,
            *envelopes.attributes,
            *LEFT,
            *RIGHT,
            simplified_outline,
        )
    )


def _compute_intersections(
    windows: ShapeIndex, shapes: ShapeIndex, candidates: Measured
) -> DataFrame:
    """Compute the intersection of each shape with each window.

    A window that intersects a shape is already paired with its envelope in ``candidates``. Reusing those pairs avoids
    a second grid join that would shuffle both collections.
    """
    if windows.cells.fits_broadcast() or shapes.cells.fits_broadcast():
        return intersection_regions(windows, shapes)
    candidates_df = candidates.rows.select(
        "shape_no", *windows.attributes, *LEFT, "left_outline"
    )
    outlines_df = shapes.cells.prefixed("right_", ["outline"]).rows.select(
        *shapes.attributes, *RIGHT, "right_outline"
    )
    n_tasks = partition_count(
        candidates_df.sparkSession, candidates.n_bytes + shapes.cells.own_bytes()
    )
    pairs_df = salted_join(
        candidates_df,
        outlines_df,
        ["shape_no"],
        condition=LEFT.meets(RIGHT),
        n_tasks=n_tasks,
    )
    return intersection_regions(windows, shapes, pairs_df)


def _compute_differences(
    shapes: DataFrame, windows: ShapeIndex, envelopes: ShapeIndex, candidates: Measured
) -> DataFrame:
    """Subtract from each shape the union of the windows clipped to its envelope."""
    clipped_df = intersections(
        windows,
        envelopes,
        candidates.rows.selectExpr("*", f"{build_box_outline(RIGHT)} AS right_outline"),
    )
    coverage_df = dissolve(clipped_df, ["shape_id"], mostly_small=True).selectExpr(
        "shape_id", "flatten(polygons) AS cover"
    )
    joined_df = shapes.select("shape_id", "shape_payload", "rings").join(
        coverage_df, "shape_id", "left"
    )
    return difference(joined_df, "rings", "cover")
