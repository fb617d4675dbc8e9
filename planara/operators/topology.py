"""Topological relationships within one collection of shapes. Pairs are reported as ``left_id < right_id``."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from planara.functions.literals import Sql
from planara.geometry import GeometryKind
from planara.kernels.arrays import sum_by_row
from planara.kernels.cutting import BOTH, split_edges
from planara.kernels.udf import as_udf
from planara.operators.candidates import ShapeIndex, index_shapes
from planara.operators.collections import (
    group_by_geometry,
    select_attributes,
    with_fingerprint,
)
from planara.operators.components import connected_components
from planara.operators.edges import LEFT_EDGE, RIGHT_EDGE, intersecting_edges
from planara.operators.joins import self_join, spatial_join
from planara.operators.piles import find_hotspots
from planara.plans.cells import LEFT, RIGHT, join_own_boxes
from planara.plans.frames import named
from planara.plans.skew import lookup
from planara.plans.staging import stage


def _self_candidate_pairs(shapes: DataFrame, key: str) -> tuple[DataFrame, list[Sql]]:
    """Return the pairs whose bounding boxes intersect, and the expressions that order each pair's keys."""
    id_exprs = [
        f"least(left_{key}, right_{key}) AS left_id",
        f"greatest(left_{key}, right_{key}) AS right_id",
    ]
    return join_own_boxes(index_shapes(select_attributes(shapes, key)).cells), id_exprs


def rectangle_overlaps(rectangles: DataFrame, key: str) -> DataFrame:
    """Return each pair of touching or overlapping rectangles with their intersection."""
    pairs, id_exprs = _self_candidate_pairs(rectangles, key)
    return pairs.selectExpr(*id_exprs, *LEFT.common(RIGHT).columns())


def adjacent_polygons(polygons: DataFrame, key: str) -> DataFrame:
    """Return each pair of polygons whose boundaries intersect, with the ``shared_length`` of their common boundary."""
    edge_aggs = {
        name: f"collect_set(struct(array({x1}, {x2}) AS xs, array({y1}, {y2}) AS ys))"
        for name, (x1, y1, x2, y2) in (("one", LEFT_EDGE), ("other", RIGHT_EDGE))
    }
    neighbours = (
        intersecting_edges(*_self_candidate_pairs(polygons, key))
        .groupBy("left_id", "right_id")
        .agg(*named(**edge_aggs))
    )
    length = as_udf(_shared_length, "double")("one", "other")
    return neighbours.select("left_id", "right_id", length.alias("shared_length"))


def _shared_length(one: pa.Array, other: pa.Array) -> pa.Array:
    segments = split_edges(one, other)
    is_shared = segments.leading & (segments.along == BOTH)
    return pa.array(
        sum_by_row(
            segments.row, is_shared * np.abs(segments.end - segments.start), len(one)
        )
    )


def path_contacts(paths: DataFrame, key: str) -> DataFrame:
    """Return each pair of intersecting paths.

    ``n_shared_vertices`` counts the positions that are a vertex of both. ``crosses_between_vertices`` flags a
    crossing that has no vertex on either path, which a routing graph would miss.
    """
    # Adding 0 normalizes -0 to 0, which collect_set would otherwise treat as distinct values.
    shared_starts, shared_ends = (
        f"collect_set(IF({RIGHT_EDGE.has_end(x, y)}, array({x} + 0, {y} + 0), NULL))"
        for x, y in LEFT_EDGE.ends()
    )
    agg_exprs = named(
        n_shared_vertices=f"size(array_union({shared_starts}, {shared_ends}))",
        crosses_between_vertices="any(is_crossing)",
    )
    return (
        intersecting_edges(*_self_candidate_pairs(paths, key))
        .groupBy("left_id", "right_id")
        .agg(*agg_exprs)
    )


def connected_shapes(shapes: DataFrame, key: str) -> DataFrame:
    """Group touching or overlapping shapes into connected components.

    Returns each ``key`` with its component's minimum key as ``component_id`` and its size as ``n_shapes``.
    """
    shapes = stage(select_attributes(shapes, key))
    distinct_shapes = index_shapes(group_by_geometry(shapes, node=f"min({key})"))
    links = connectivity_links(replace(distinct_shapes, attributes=["node"]))
    nodes = stage(connected_components(distinct_shapes.attribute_rows(), links))
    components = nodes.groupBy("component").agg(
        *named(component_id="min(node)", n_shapes="sum(n_copies)")
    )
    labelled = lookup(nodes, components, ["component"]).select(
        "fingerprint", "component_id", "n_shapes"
    )
    return lookup(
        with_fingerprint(shapes).select(key, "fingerprint"), labelled, ["fingerprint"]
    ).drop("fingerprint")


def connectivity_links(shapes: ShapeIndex) -> DataFrame:
    """Return ``node``-``other`` links that yield the same connected components as all intersecting pairs.

    Shapes covering a hotspot's anchor are linked first, so only pairs in different components need to be tested.
    """
    hotspots = find_hotspots(shapes.cells.rows)
    if shapes.kind is GeometryKind.PATH or not hotspots.n_bytes:
        return self_join(shapes).toDF("node", "other")
    anchor_matches = stage(spatial_join(shapes, hotspots.rows.select("_anchor.*")))
    star_links = lookup(
        anchor_matches,
        anchor_matches.groupBy("x", "y").agg(*named(other="min(node)")),
        ["x", "y"],
    )
    labelled = stage(connected_components(shapes.cells.rows, star_links))
    component_index = ShapeIndex(
        replace(shapes.cells, rows=labelled), shapes.kind, ["component"]
    )
    cross_component_links = self_join(
        component_index, "left_component != right_component"
    )
    return (
        labelled.select("node", "component")
        .union(cross_component_links)
        .toDF("node", "other")
    )
