"""Collection-level operations: conversion, extent, viewport filtering and deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from planara.functions import vertices, wkt
from planara.functions.boxes import Box
from planara.functions.literals import Sql, string
from planara.geometry import (
    Envelope,
    GeometryKind,
    get_attribute_columns,
    infer_geometry_kind,
)
from planara.plans.frames import with_column_once, named, union_all
from planara.plans.skew import lookup, measure
from planara.plans.staging import mark_recomputable, stage, store
from planara.session import broadcast_limit


def bounding_box(shapes: DataFrame) -> Box:
    """Return the bounding box expressions for each shape. A point has a zero-size box."""
    return (
        Box.point()
        if infer_geometry_kind(shapes) is GeometryKind.POINT
        else Box.named()
    )


def as_polygons(shapes: DataFrame) -> DataFrame:
    """Convert rectangles to polygons by adding ``rings``. Other shapes are returned unchanged."""
    return (
        shapes.selectExpr("*", f"{Box.named().rings()} AS rings")
        if infer_geometry_kind(shapes) is GeometryKind.RECTANGLE
        else shapes
    )


def select_attributes(shapes: DataFrame, *attributes: Sql) -> DataFrame:
    """Select the geometry columns and the given attributes, which may be aliased with ``AS``."""
    return shapes.selectExpr(*attributes, *infer_geometry_kind(shapes).value)


def union_collections(collections: dict[str, DataFrame]) -> DataFrame:
    """Union the collections and tag each row with its ``source``. Missing columns are filled with null."""
    return union_all(
        df.selectExpr(f"{string(name)} AS source", "*")
        for name, df in collections.items()
    )


def to_wkt(shapes: DataFrame) -> DataFrame:
    """Replace the geometry columns with a lossless ``wkt`` column."""
    shapes = as_polygons(shapes)
    format_wkt = {
        GeometryKind.POINT: wkt.point_text,
        GeometryKind.PATH: wkt.path_text,
        GeometryKind.POLYGON: wkt.polygon_text,
    }[infer_geometry_kind(shapes)]
    return shapes.selectExpr(*get_attribute_columns(shapes), f"{format_wkt()} AS wkt")


def extent(shapes: DataFrame) -> DataFrame:
    """Return one row with ``n_geometries`` and the overall bounding box, which is null for an empty collection."""
    return shapes.agg(*named(n_geometries="count(*)", **bounding_box(shapes).overall()))


def filter_to_view(shapes: DataFrame, view: Envelope) -> DataFrame:
    """Keep shapes whose bounding box intersects the view. On a stored collection, this is pushed down to the scan."""
    return shapes.filter(bounding_box(shapes).meets(Box.fixed(view)))


def swap_axes(shapes: DataFrame) -> DataFrame:
    """Swap x and y, for example to correct data written latitude first."""
    swap_template = "transform({}, _vertex -> struct(_vertex.y AS x, _vertex.x AS y))"
    swapped = {
        "x": "y",
        "y": "x",
        "minx": "miny",
        "miny": "minx",
        "maxx": "maxy",
        "maxy": "maxx",
    }
    swapped |= {
        "path": swap_template.format("path"),
        "rings": f"transform(rings, _ring -> {swap_template.format('_ring')})",
    }
    return shapes.selectExpr(
        *get_attribute_columns(shapes),
        *(f"{swapped[name]} AS {name}" for name in infer_geometry_kind(shapes).value),
    )


def with_fingerprint(shapes: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` that is equal for geometries with the same vertices in the same order."""
    kind = infer_geometry_kind(shapes)
    hash_inputs = {
        GeometryKind.POLYGON: ("rings", "transform(rings, _ring -> size(_ring))"),
        GeometryKind.PATH: ("path",),
    }
    return shapes.selectExpr(
        "*",
        f"{vertices.fingerprint(*hash_inputs.get(kind, kind.value))} AS fingerprint",
    )


def group_by_geometry(
    shapes: DataFrame, by: Sequence[str] = (), **aggregates: Sql
) -> DataFrame:
    """Group by geometry and the ``by`` columns, computing ``n_copies`` and the given aggregates.

    Joining the result keeps the cost linear when many rows share a geometry. Non-point shapes keep their
    ``fingerprint``.
    """
    kind = infer_geometry_kind(shapes)
    agg_exprs = named(n_copies="count(*)", **aggregates)
    if kind is GeometryKind.POINT:
        return shapes.groupBy(*by, *kind.value).agg(*agg_exprs)
    geometry_aggs = named(**{column: f"any_value({column})" for column in kind.value})
    return (
        with_fingerprint(shapes)
        .groupBy(*by, "fingerprint")
        .agg(*agg_exprs, *geometry_aggs)
    )


def deduplicate_geometries(shapes: DataFrame) -> DataFrame:
    """Keep the row with the lowest attribute values for each distinct geometry, and add ``n_copies``.

    The attributes must uniquely identify each row, and the input must be cheap to rescan. Only fingerprints are
    shuffled, unless there are too many duplicated geometries to broadcast.
    """
    row_key = f"struct({', '.join(get_attribute_columns(shapes))})"
    keyed = mark_recomputable(with_fingerprint(shapes))
    counts = keyed.groupBy("fingerprint").agg(
        *named(_n_copies="count(*)", _first=f"min({row_key})")
    )
    duplicates = measure(counts.filter("_n_copies > 1"))
    deduplicated = lookup(keyed, duplicates, ["fingerprint"], "left").filter(
        f"_first IS NULL OR _first = {row_key}"
    )
    deduplicated = deduplicated.selectExpr(
        *shapes.columns, "coalesce(_n_copies, 1) AS n_copies"
    )
    return (
        deduplicated
        if duplicates.n_bytes <= broadcast_limit(shapes.sparkSession)
        else store(deduplicated)
    )


def compute_per_geometry(
    shapes: DataFrame, compute: Callable[[DataFrame], DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply ``compute`` to the distinct geometries and join the results back to the attributes of the input rows.

    ``compute`` receives the geometries with their ``fingerprint`` and must preserve that join key. With
    ``how="left"``, shapes that have no result are kept.
    """
    shapes = stage(with_fingerprint(shapes))
    results = compute(
        select_attributes(shapes, "fingerprint").dropDuplicates(["fingerprint"])
    )
    return lookup(
        mark_recomputable(shapes.select(*get_attribute_columns(shapes))),
        results,
        ["fingerprint"],
        how,
    ).drop("fingerprint")


def find_duplicate_polygons(polygons: DataFrame, key: str) -> DataFrame:
    """Return each polygon's key with the minimum key (``keep_id``) and size (``n_copies``) of its duplicate group.

    Duplicates have the same vertices in the same cyclic order, regardless of start vertex or orientation.
    Consecutive repeated vertices and the order of holes are ignored.
    """
    cleaned = with_column_once(
        polygons,
        "merged",
        f"transform(rings, _ring -> {vertices.remove_consecutive_duplicates('_ring')})",
    )
    canonical = with_column_once(
        cleaned,
        "canonical",
        f"transform(merged, _ring -> {vertices.canonicalize_ring('_ring')})",
    )
    fingerprint_expr = vertices.fingerprint(
        "canonical[0]",
        "size(canonical)",
        "sort_array(slice(canonical, 2, size(canonical)))",
    )
    fingerprints = stage(canonical.selectExpr(key, f"{fingerprint_expr} AS form"))
    groups = fingerprints.groupBy("form").agg(
        *named(keep_id=f"min({key})", n_copies="count(*)")
    )
    return lookup(fingerprints, groups, ["form"]).drop("form")
