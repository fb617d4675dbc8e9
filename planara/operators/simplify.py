"""Path and polygon simplification to reduce the size of vector maps."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from planara.functions import vertices
from planara.functions.boxes import Box
from planara.functions.edges import Edge
from planara.functions.literals import Sql
from planara.functions.orientation import classify_edge_intersection
from planara.geometry import BBOX_COLUMNS, get_attribute_columns
from planara.kernels.simplification import find_retained_vertices
from planara.kernels.udf import as_udf
from planara.operators.collections import select_attributes
from planara.operators.edges import (
    LEFT_EDGE,
    RIGHT_EDGE,
    explode_edges,
    explode_vertices,
)
from planara.operators.joins import spatial_join
from planara.plans.cells import CellIndex, join_own_boxes
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import with_column_once, named
from planara.plans.skew import lookup
from planara.plans.staging import stage


def simplify_paths(paths: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each path, preserving its endpoints. Removed vertices lie within ``tolerance`` of their new segment."""
    attributes = get_attribute_columns(paths)
    with_indices = paths.select(
        *attributes, "path", _retained_indices("path", tolerance).alias("_kept")
    )
    simplified = with_indices.selectExpr(
        *attributes, "transform(_kept, _at -> path[_at]) AS path"
    )
    return simplified.selectExpr("*", *Box.around("path").columns())


def simplify_borders(polygons: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Simplify polygons while preserving topology, so shared boundaries develop no gaps or overlaps.

    1. Pin the vertices where boundaries branch or cross.
    2. Split rings into arcs at the pinned vertices. Adjacent polygons share arcs, and each arc is simplified once.
    3. Accept a shortcut only if it sweeps over no other vertex and duplicates no other edge.
    4. Remove the vertices skipped by accepted shortcuts from every ring.
    """
    attributes = get_attribute_columns(polygons)
    deduplicated_rings = (
        f"transform(rings, _ring -> {vertices.remove_consecutive_duplicates('_ring')})"
    )
    polygons = stage(
        polygons.selectExpr(
            *attributes, f"{deduplicated_rings} AS rings", *BBOX_COLUMNS
        )
    )
    rings = polygons.selectExpr("explode(rings) AS ring")
    distinct_vertices, edge_index = run_concurrently(
        polygons.sparkSession,
        lambda: stage(_distinct_vertices(rings)),
        lambda: _build_edge_index(polygons),
    )
    pinned_vertices = (
        distinct_vertices.filter("is_fork")
        .select("x", "y")
        .unionByName(_intersecting_edge_endpoints(edge_index))
        .distinct()
    )
    shortcuts = stage(
        _candidate_shortcuts(
            _split_into_arcs(_mark_positions(polygons, key, pinned_vertices)), tolerance
        )
    )
    removed_vertices = _filter_safe_shortcuts(
        shortcuts, distinct_vertices, edge_index.rows
    ).selectExpr("inline(slice(detour, 2, size(detour) - 2))")

    # A degenerate out-and-back ring may collapse to a single edge. Pad it so it can still be read as a ring.
    open_ring = f"filter(_ring, (_vertex, _at) -> {_is_not_closing_vertex('_ring')} AND NOT array_contains(marks[_number], _at))"
    closed_ring = "concat(_open, array_repeat(_open[0], greatest(1, 4 - size(_open))))"
    rebuilt_rings = f"transform(transform(rings, (_ring, _number) -> {open_ring}), _open -> {closed_ring})"
    simplified = _mark_positions(polygons, key, removed_vertices).selectExpr(
        *attributes, f"{rebuilt_rings} AS rings"
    )
    return simplified.selectExpr("*", *Box.around("flatten(rings)").columns())


def _retained_indices(path_col: str, tolerance: float) -> Column:
    def find_indices(paths: pa.Array) -> pa.Array:
        return find_retained_vertices(paths, tolerance)

    return as_udf(find_indices, "array<int>")(path_col)


def _is_not_closing_vertex(ring: Sql) -> Sql:
    """Return a predicate that is true unless ``_at`` is the index of the ring's closing vertex."""
    return f"(_at = 0 OR _at < size({ring}) - 1)"


def _distinct_vertices(rings: DataFrame) -> DataFrame:
    """Deduplicate vertices, setting ``is_fork`` unless all occurrences have the same two distinct neighbours."""
    prev_vertex = "ring[IF(_at = 0, greatest(size(ring) - 2, 0), _at - 1)]"
    next_vertex = "ring[least(_at + 1, size(ring) - 1)]"
    neighbour_hash = f"xxhash64(sort_array(array({prev_vertex}, {next_vertex})))"
    occurrences = (
        rings.selectExpr("ring", "posexplode(ring) AS (_at, vertex)")
        .filter(_is_not_closing_vertex("ring"))
        .selectExpr(
            "vertex.*",
            f"{neighbour_hash} AS way",
            f"{prev_vertex} = {next_vertex} AS turns",
        )
    )
    return occurrences.groupBy("x", "y").agg(
        *named(is_fork="min(way) != max(way) OR any(turns)")
    )


def _build_edge_index(polygons: DataFrame) -> CellIndex:
    edges = (
        explode_edges(polygons).selectExpr(*Edge.named().upward().columns()).distinct()
    )
    return CellIndex.build(edges.selectExpr("*", *Edge.named().box().columns()))


def _intersecting_edge_endpoints(edge_index: CellIndex) -> DataFrame:
    """Return the endpoints of edge pairs that intersect without sharing an endpoint."""
    shares_endpoint = " OR ".join(
        LEFT_EDGE.has_end(*endpoint) for endpoint in RIGHT_EDGE.ends()
    )
    candidates = with_column_once(
        join_own_boxes(edge_index).filter(f"NOT ({shares_endpoint})"),
        "straddle",
        classify_edge_intersection(LEFT_EDGE, RIGHT_EDGE),
    )
    endpoints_expr = f"stack(4, {', '.join([*LEFT_EDGE, *RIGHT_EDGE])}) AS (x, y)"
    return candidates.filter("straddle <= 0").selectExpr(endpoints_expr)


def _mark_positions(polygons: DataFrame, key: str, positions: DataFrame) -> DataFrame:
    """Add ``marks``: for each ring, the sorted indices of the vertices that appear in ``positions``."""
    matched_vertices = lookup(
        explode_vertices(select_attributes(polygons, key)),
        positions,
        ["x", "y"],
        "left_semi",
    )
    marks = matched_vertices.groupBy(key).agg(
        *named(found="sort_array(collect_list(struct(ring, seq)))")
    )
    ring_indices = "coalesce(filter(found, _mark -> _mark.ring = _number).seq, array())"
    marked = polygons.join(marks, key, "left")
    return with_column_once(
        marked, "marks", f"transform(rings, (_ring, _number) -> {ring_indices})"
    ).drop("found")


def _split_into_arcs(marked: DataFrame) -> DataFrame:
    """Split rings at pinned vertices into distinct, canonically oriented arcs. A ring with no pins is a single arc."""
    fallback_pin = "array(int(array_position(ring, array_min(ring))) - 1)"
    start_indices = (
        f"IF(size(marks) = 0, {fallback_pin}, array_remove(marks, size(ring) - 1))"
    )
    end_indices = "concat(slice(pins, 2, size(pins)), array(pins[0] + size(ring) - 1))"
    return (
        marked.selectExpr("inline(arrays_zip(rings, marks)) AS (ring, marks)")
        .filter("size(ring) > 3")
        .selectExpr(
            "ring",
            f"{start_indices} AS pins",
            "concat(ring, slice(ring, 2, size(ring))) AS twice",
        )
        .selectExpr(
            f"explode(zip_with(pins, {end_indices}, (_from, _to) -> slice(twice, _from + 1, _to - _from + 1))) AS arc"
        )
        .filter("size(arc) > 2")
        .selectExpr("least(arc, reverse(arc)) AS arc")
        .distinct()
    )


def _candidate_shortcuts(arcs: DataFrame, tolerance: float) -> DataFrame:
    """Return each subpath (``detour``) of two or more edges that simplification would replace with one ``edge``."""
    subpaths = vertices.map_edges("kept", "slice(arc, _from + 1, _to - _from + 1)")
    return (
        arcs.withColumn("kept", _retained_indices("arc", tolerance))
        .selectExpr(f"explode({subpaths}) AS detour")
        .filter(f"size(detour) > 2 AND NOT {vertices.is_closed('detour')}")
        .selectExpr(
            "detour",
            f"{vertices.fingerprint('detour')} AS shortcut",
            f"{Edge.between('detour[0]', 'element_at(detour, -1)').upward().struct()} AS edge",
        )
    )


def _filter_safe_shortcuts(
    shortcuts: DataFrame, distinct_vertices: DataFrame, edges: DataFrame
) -> DataFrame:
    """Keep shortcuts whose edge is unique and whose swept area covers only the vertices of their own subpath."""
    sliver_expr = "array(concat(detour, slice(detour, 1, 1))) AS rings"
    slivers = shortcuts.selectExpr(
        "shortcut",
        "size(detour) AS n_own",
        sliver_expr,
        *Box.around("detour").columns(),
    )
    vertex_counts = (
        spatial_join(slivers, distinct_vertices.select("x", "y"))
        .groupBy("shortcut", "n_own")
        .count()
    )
    all_edges = shortcuts.select("edge").unionByName(
        edges.selectExpr(f"{Edge.named().struct()} AS edge")
    )
    unique_edges = all_edges.groupBy("edge").count().filter("count = 1")
    return shortcuts.join(
        vertex_counts.filter("count = n_own"), "shortcut", "left_semi"
    ).join(unique_edges, "edge", "left_semi")
