"""Dissolve each group of polygons into valid polygons without internal boundaries.

A sub-edge is on the boundary of the union if the group covers exactly one of its sides. Coverage is computed per
polygon and per polygon pair, then summed along each edge. A small cluster of polygons is processed in a single task
with no further shuffle. A large cluster is paired with a grid join and summed with a window function, so no task ever
holds all of its polygons: only the final boundary segments are aggregated and assembled into rings.

Hotspots (many polygons at one location) are first merged iteratively in small batches to limit the number of pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.functions.boxes import Box
from planara.functions.edges import Edge
from planara.functions.outlines import simplify_runs_for_box
from planara.geometry import BBOX_COLUMNS
from planara.kernels.arrays import (
    Segments,
    make_list_array,
    mark_run_starts,
    make_struct_array,
    unpack,
    unpack_edges,
)
from planara.kernels.cutting import BOTH, SubEdges, split_edges
from planara.kernels.neighbours import find_candidate_pairs
from planara.kernels.rings import REGION_TYPE, trace
from planara.kernels.udf import as_udf, with_batching
from planara.operators.candidates import index_shapes
from planara.operators.collections import group_by_geometry, select_attributes
from planara.operators.components import connected_components
from planara.operators.piles import ANCHOR, find_hotspots
from planara.plans.cells import LEFT, RIGHT, CellIndex, join_own_boxes
from planara.plans.frames import named, union_all
from planara.plans.shares import repartition_by_size
from planara.plans.skew import lookup, measure
from planara.plans.staging import mark_recomputable, stage, stage_measured
from planara.session import broadcast_limit, task_rows

_POLYGONS_PER_BATCH = 8
# Small groups are batched together until their total work (polygon count times edge count) reaches this limit.
_MAX_WORK_PER_BATCH = 1 << 17

# Deltas at position x, y on the edge x1, y1, x2, y2: the change in the polygon count on each side, and in the
# number of coincident edges that take precedence for the same sub-edge.
_COVERAGE_DELTAS_TYPE = (
    "array<struct<x1: double, y1: double, x2: double, y2: double, x: double, y: double,"
    " on_left: tinyint, on_right: tinyint, hidden: tinyint>>"
)


def dissolve(
    polygons: DataFrame, by: Sequence[str], mostly_small: bool = False
) -> DataFrame:
    """Return one row per group, with ``n_pieces``, the merged ``polygons`` and their ``area``.

    Input rings may cross; each polygon is interpreted using the even-odd rule. Zero-area parts are dropped.
    With ``mostly_small``, group sizes are computed first and only the large groups are split into clusters.
    """
    aggregations = named(
        n_pieces="sum(n_pieces)",
        polygons="flatten(collect_list(polygons))",
        area="sum(area)",
    )
    return dissolve_clusters(polygons, by, mostly_small).groupBy(*by).agg(*aggregations)


def dissolve_clusters(
    polygons: DataFrame, by: Sequence[str], mostly_small: bool = False
) -> DataFrame:
    """Like :func:`dissolve`, but return one row per cluster of a group's polygons connected by their bounding boxes.

    With ``mostly_small``, a group that fits in a single task is treated as one cluster.
    """
    index = _index_groups(polygons, by)
    if not mostly_small:
        return _merge_clusters(index)
    merged, large_index = _merge_small_groups(index)
    return merged.select("_group.*", "n_pieces", "polygons", "area").unionByName(
        _merge_clusters(large_index)
    )


def union_areas(polygons: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's union ``area``, if nonzero. Summing over boundary segments avoids collecting geometries."""
    trapezoid_area = "(segment.x1 - segment.x2) * (segment.y1 + segment.y2) / 2"
    areas = (
        _border_segments(_index_groups(polygons, by))
        .groupBy("_group")
        .agg(*named(area=f"sum({trapezoid_area})"))
    )
    return areas.select("_group.*", "area")


def _trace_borders(regions: DataFrame) -> DataFrame:
    """Replace ``segments`` (directed edges with the region on their left) with ``polygons`` and their ``area``."""
    traced = regions.withColumn(
        "region", as_udf(_trace_segments, REGION_TYPE)("segments")
    )
    return traced.selectExpr("* EXCEPT (segments, region)", "region.*")


def _index_groups(polygons: DataFrame, by: Sequence[str]) -> CellIndex:
    """Deduplicate and index the polygons of each ``_group``, which is a struct so that the join key is null-safe."""
    grouped = select_attributes(polygons, f"struct({', '.join(by)}) AS _group")
    index = index_shapes(
        select_attributes(group_by_geometry(grouped, ["_group"]), "_group", "n_copies")
    ).cells
    prev_hotspot_rows = math.inf
    while (hotspots := find_hotspots(index.rows, ["_group"])).n_bytes:
        anchored = lookup(
            index.rows.selectExpr("*", f"{ANCHOR} AS _anchor"),
            hotspots,
            ["_group", "_anchor"],
            "left",
        )
        anchored, metrics = stage_measured(anchored, n_piled="count(_n_piled)")
        # Stop once a pass fails to halve the count: merging does not reduce co-located polygons that do not overlap.
        if 2 * metrics["n_piled"] > prev_hotspot_rows:
            break
        index = _merge_hotspot_batches(replace(index, rows=anchored))
        prev_hotspot_rows = metrics["n_piled"]
    return index


def _merge_hotspot_batches(index: CellIndex) -> CellIndex:
    """Replace hotspot polygons with the unions of small batches. A zero-area batch yields a single-vertex polygon."""
    batch_key = f"struct(_group AS whole, _anchor, pmod(xxhash64(outline), _n_piled div {_POLYGONS_PER_BATCH}) AS batch)"
    batches = index.rows.filter("_n_piled IS NOT NULL").selectExpr(
        "* EXCEPT (_group)", f"{batch_key} AS _group"
    )
    polygons = "IF(size(polygons) > 0, polygons, array(array(array_repeat(_group._anchor, 4))))"
    unions = (
        _merge_groups(replace(index, rows=batches))
        .selectExpr(
            "_group.whole AS _group",
            "n_pieces",
            f"posexplode({polygons}) AS (number, rings)",
        )
        .selectExpr(
            "_group",
            "IF(number = 0, n_pieces, 0) AS n_copies",
            "rings",
            *Box.around("rings[0]").columns(),
        )
    )
    parts = (index.rows.filter("_n_piled IS NULL"), index_shapes(unions).cells.rows)
    return CellIndex.build(
        union_all(
            df.select("_group", "n_copies", *BBOX_COLUMNS, "outline") for df in parts
        )
    )


def _merge_groups(index: CellIndex) -> DataFrame:
    merged, large_index = _merge_small_groups(index)
    members = union_all(
        [_border_segments(large_index), large_index.rows.select("_group", "n_copies")]
    )
    boundaries = members.groupBy("_group").agg(
        *named(n_pieces="sum(n_copies)", segments="collect_list(segment)")
    )
    return merged.unionByName(_trace_borders(boundaries))


def _merge_small_groups(index: CellIndex) -> tuple[DataFrame, CellIndex]:
    """Return the union of each group that fits in a single task, and an index of the remaining groups' polygons.

    Each vertex is visited at most once per polygon in its group, which bounds the work regardless of overlap.
    """
    spark = index.rows.sparkSession
    rows = mark_recomputable(
        index.rows.select("_group", "n_copies", *BBOX_COLUMNS, "outline")
    )
    n_vertices = "aggregate(outline, 0D, (_count, _chain) -> _count + size(_chain.xs))"
    group_work = rows.groupBy("_group").agg(
        *named(_work=f"count(*) * sum({n_vertices})")
    )
    large_groups = measure(group_work.filter(f"_work > {task_rows(spark)}"))
    flagged = lookup(rows, large_groups, ["_group"], "left")
    if large_groups.n_bytes > broadcast_limit(spark):
        flagged = stage(flagged)

    runs = "transform(outline, _chain -> struct(_chain.xs AS xs, _chain.ys AS ys))"
    small_groups = flagged.filter("_work IS NULL").selectExpr(
        "_group", "n_copies", f"{runs} AS runs"
    )
    merged = (
        repartition_by_size(small_groups, ["_group"], index.own_bytes())
        .groupBy("_group")
        .agg(*named(n_pieces="sum(n_copies)", members="collect_list(runs)"))
        .withColumn("region", as_udf(_union_groups, REGION_TYPE)("members"))
        .select("_group", "n_pieces", "region.*")
    )
    return merged, CellIndex.build(flagged.filter("_work IS NOT NULL").drop("_work"))


def _merge_clusters(index: CellIndex) -> DataFrame:
    links = join_own_boxes(index, on=["_group"]).selectExpr(
        "left_entry AS node", "right_entry AS other"
    )
    labelled = connected_components(index.rows.selectExpr("*", "entry AS node"), links)
    clusters = labelled.selectExpr(
        "* EXCEPT (_group, node, component)",
        "struct(_group AS whole, component) AS _group",
    )
    return _merge_groups(replace(index, rows=stage(clusters))).select(
        "_group.whole.*", "n_pieces", "polygons", "area"
    )


def _edge_coverage_deltas(index: CellIndex) -> DataFrame:
    pairs = join_own_boxes(index, on=["_group"]).selectExpr(
        "_group",
        f"{simplify_runs_for_box('left_outline', RIGHT)} AS one",
        f"{simplify_runs_for_box('right_outline', LEFT)} AS other",
    )
    self_deltas = index.rows.select(
        "_group", F.inline(as_udf(_own_changes, _COVERAGE_DELTAS_TYPE)("outline"))
    )
    return self_deltas.unionByName(
        pairs.select(
            "_group",
            F.inline(as_udf(_mutual_changes, _COVERAGE_DELTAS_TYPE)("one", "other")),
        )
    )


def _border_segments(index: CellIndex) -> DataFrame:
    """Return one row per boundary ``segment`` of each group, directed so that the interior is on its left."""
    edge_window = (
        "OVER (PARTITION BY x1, y1, x2, y2, _group ORDER BY y, IF(x2 < x1, -x, x)"
    )
    cumulative_window = f"{edge_window} ROWS UNBOUNDED PRECEDING)"
    sub_edges = _edge_coverage_deltas(index).selectExpr(
        "_group",
        "x",
        "y",
        f"lead(x) {edge_window}) AS next_x",
        f"lead(y) {edge_window}) AS next_y",
        *(
            f"sum({column}) {cumulative_window} > 0 AS {column}"
            for column in ("on_left", "on_right", "hidden")
        ),
    )
    segment = Edge("x", "y", "next_x", "next_y").turned_unless("on_left")
    boundary_edges = sub_edges.filter(
        "on_left != on_right AND NOT hidden AND (x != next_x OR y != next_y)"
    )
    return boundary_edges.selectExpr("_group", f"{segment.struct()} AS segment")


def _own_changes(outline: pa.Array) -> pa.Array:
    sub_edges = split_edges(outline)
    return _to_deltas(sub_edges, np.ones(len(sub_edges.row), bool), len(outline))


def _mutual_changes(one: pa.Array, other: pa.Array) -> pa.Array:
    """Compute coverage deltas for polygon pairs. Only sub-edges covered by both polygons add information."""
    sub_edges = split_edges(one, other)
    return _to_deltas(sub_edges, sub_edges.held_by() == BOTH, len(one))


def _to_deltas(sub_edges: SubEdges, is_counted: np.ndarray, n_rows: int) -> pa.Array:
    """Emit a start and an end delta per counted sub-edge. A touch alone emits a zero delta to mark the split point."""
    endpoint_idx = np.flatnonzero(
        np.column_stack([is_counted | sub_edges.touched, is_counted])
    )
    sub_edge_idx = endpoint_idx // 2
    is_end = endpoint_idx % 2 == 1
    step = (np.where(is_end, -1, 1) * is_counted[sub_edge_idx]).astype(np.int8)
    low = sub_edges.edge_low[sub_edge_idx]
    high = sub_edges.edge_high[sub_edge_idx]
    position = np.where(
        is_end, sub_edges.end[sub_edge_idx], sub_edges.start[sub_edge_idx]
    )
    deltas = make_struct_array(
        x1=low.real,
        y1=low.imag,
        x2=high.real,
        y2=high.imag,
        x=position.real,
        y=position.imag,
        on_left=step * (sub_edges.left[sub_edge_idx] > 0),
        on_right=step * (sub_edges.right[sub_edge_idx] > 0),
        hidden=step * ~sub_edges.leading[sub_edge_idx],
    )
    return make_list_array(deltas, sub_edges.row[sub_edge_idx], n_rows)


def _trace_segments(segments: pa.Array) -> pa.Array:
    return trace(Segments(*unpack(segments, ("x1", "y1"), ("x2", "y2"))), len(segments))


def _union_groups(groups: pa.Array) -> pa.Array:
    """Return the union of each list of polygons as a region."""
    (row,), edges = unpack(groups), unpack_edges(groups.flatten())
    work = np.bincount(row, minlength=len(groups)) * np.bincount(
        row[edges.row], minlength=len(groups)
    )
    batch_starts = np.flatnonzero(
        mark_run_starts(np.cumsum(work) // _MAX_WORK_PER_BATCH)
    )[1:]
    batches = (
        groups[start:end] for start, end in pairwise([0, *batch_starts, len(groups)])
    )
    return pa.concat_arrays(
        [trace(_union_border(batch), len(batch)) for batch in batches]
    )


def _union_border(groups: pa.Array) -> Segments:
    """Compute the same segments as :func:`_border_segments` in memory, with each group given as a list of polygons."""
    (self_row,), (pair_row, left, right) = unpack(groups), find_candidate_pairs(groups)
    deltas = pa.concat_arrays(
        [
            with_batching(_own_changes)(groups.flatten()),
            with_batching(_mutual_changes)(left, right),
        ]
    )
    source, low, high, position = unpack(deltas, ("x1", "y1"), ("x2", "y2"), ("x", "y"))
    row = np.append(self_row, pair_row)[source]
    directed_x = np.where(high.real < low.real, -position.real, position.real)
    order = np.lexsort(
        (directed_x, position.imag, high.imag, high.real, low.imag, low.real, row)
    )
    # The deltas along each edge sum to zero, so a single cumulative sum works across all edges.
    on_left, on_right, hidden = (
        np.cumsum(deltas.flatten().field(field_name).to_numpy()[order]) > 0
        for field_name in ("on_left", "on_right", "hidden")
    )
    start = position[order]
    end = np.roll(position[order], -1)
    segments = Segments(
        row[order], np.where(on_left, start, end), np.where(on_left, end, start)
    )
    return segments.take((on_left != on_right) & ~hidden & (start != end))
