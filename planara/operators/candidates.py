"""Spatial indexing for joins, and generation of candidate pairs whose bounding boxes intersect."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.functions.literals import Sql
from planara.functions.outlines import (
    build_box_outline,
    build_box_rays,
    build_outline,
    build_rays,
)
from planara.geometry import (
    BBOX_COLUMNS,
    GeometryKind,
    get_attribute_columns,
    infer_geometry_kind,
)
from planara.plans.cells import LEFT, RIGHT, CellIndex, join_boxes
from planara.plans.concurrency import run_concurrently
from planara.plans.staging import mark_recomputable

_LINES_EXPR_BY_KIND = {GeometryKind.POLYGON: "rings", GeometryKind.PATH: "array(path)"}
# An outline is no larger than its vertices plus this overhead per ring or path.
_BYTES_PER_LINE = 400
_RESERVED_COLUMNS = {"entry", "grid", "outline", "rays"}


@dataclass(frozen=True)
class ShapeIndex:
    """A collection with precomputed outlines and grid assignments. Joins accept it in place of the collection."""

    cells: CellIndex
    kind: GeometryKind
    attributes: list[str]

    def attribute_rows(self) -> DataFrame:
        return self.cells.rows.select(*self.attributes)

    def screened(self) -> "ShapeIndex":
        """Return this index with a prefilter that drops distant points before the shuffle. Costs one extra scan."""
        return replace(self, cells=self.cells.screened())


Shapes = DataFrame | ShapeIndex


def outline_expr(shapes: DataFrame) -> Sql:
    """Return the SQL expression that builds the outline of each shape in a collection."""
    kind = infer_geometry_kind(shapes)
    return (
        build_box_outline(Box.named())
        if kind is GeometryKind.RECTANGLE
        else build_outline(_LINES_EXPR_BY_KIND[kind])
    )


def index_shapes(shapes: Shapes, margin: float = 0.0) -> ShapeIndex:
    """Build a reusable join index of polygons, paths or rectangles, expanding their bounding boxes by ``margin``."""
    if isinstance(shapes, ShapeIndex):
        return shapes
    kind = infer_geometry_kind(shapes)
    attributes = get_attribute_columns(shapes)
    if kind is GeometryKind.POINT:
        raise ValueError("points need no index: pass them as the objects of a join")
    require_disjoint_columns(attributes)
    geometry_exprs = (
        [
            f"{build_outline(_LINES_EXPR_BY_KIND[kind])} AS outline",
            f"{build_rays(_LINES_EXPR_BY_KIND[kind])} AS rays",
        ]
        if kind in _LINES_EXPR_BY_KIND
        else []
    )
    box = Box.named().grown(margin)
    return ShapeIndex(
        CellIndex.build(
            shapes.selectExpr(*attributes, *box.columns(), *geometry_exprs)
        ),
        kind,
        attributes,
    )


def index_in_place(shapes: DataFrame) -> Shapes:
    """Index a projection of staged rows without staging it again. The attributes must uniquely identify each shape.

    Outlines are computed on read. Points need no index and are returned unchanged.
    """
    kind = infer_geometry_kind(shapes)
    attributes = get_attribute_columns(shapes)
    if kind is GeometryKind.POINT:
        return mark_recomputable(shapes)
    require_disjoint_columns(attributes)
    entry_expr = f"xxhash64({', '.join(attributes)})"
    lines_expr = _LINES_EXPR_BY_KIND.get(kind)
    if not lines_expr:
        return ShapeIndex(CellIndex.build(shapes, entry_expr), kind, attributes)
    cells = CellIndex.build(
        shapes, entry_expr, f"size({lines_expr}) * {_BYTES_PER_LINE}L"
    )
    geometry_exprs = (
        f"{build_outline(lines_expr)} AS outline",
        f"{build_rays(lines_expr)} AS rays",
    )
    rows = cells.rows.selectExpr(
        *attributes, *BBOX_COLUMNS, *geometry_exprs, "entry", "grid"
    )
    return ShapeIndex(replace(cells, rows=rows), kind, attributes)


def index_join_sides(left: Shapes, right: Shapes) -> list[ShapeIndex]:
    """Index both sides of a join concurrently."""
    if isinstance(left, ShapeIndex):
        return [left, index_shapes(right)]
    return run_concurrently(
        left.sparkSession, partial(index_shapes, left), partial(index_shapes, right)
    )


def index_path_sections(paths: DataFrame) -> ShapeIndex:
    """Index each chain of a path separately, for additive measures. This distributes a long path across many tasks."""
    attributes = get_attribute_columns(paths)
    chains = paths.selectExpr(*attributes, f"explode({outline_expr(paths)}) AS chain")
    sections = chains.selectExpr(
        *attributes,
        *(f"chain.{bound}" for bound in BBOX_COLUMNS),
        "array(chain) AS outline",
    )
    return ShapeIndex(CellIndex.build(sections), GeometryKind.PATH, attributes)


def candidate_pairs(left: ShapeIndex, right: ShapeIndex) -> DataFrame:
    """Return the pairs whose bounding boxes intersect.

    Each row has the attributes of both sides, and their geometry in ``left_*`` and ``right_*`` columns.
    """
    require_disjoint_columns(left.attributes, right.attributes)
    pairs = join_boxes(left.cells, right.cells, shared=["outline", "rays"])
    for prefix, index, box in (("left_", left, LEFT), ("right_", right, RIGHT)):
        if index.kind is GeometryKind.RECTANGLE:
            pairs = pairs.selectExpr(
                "*",
                f"{build_box_outline(box)} AS {prefix}outline",
                f"{build_box_rays(box)} AS {prefix}rays",
            )
    return pairs


def require_disjoint_columns(left: Sequence[str], right: Sequence[str] = ()) -> None:
    """Raise ``ValueError`` if a column name is reserved by the index or appears on both sides of the join."""
    if reserved := sorted(_RESERVED_COLUMNS.intersection([*left, *right])):
        raise ValueError(
            f"joins use the column names {reserved} themselves; rename or drop these columns"
        )
    if duplicates := sorted(set(left) & set(right)):
        raise ValueError(
            f"both sides of the join have the columns {duplicates}; rename or drop them on one side"
        )


def require_polygonal(windows: ShapeIndex) -> None:
    """Raise ``ValueError`` if the containing side of a join consists of paths."""
    if windows.kind is GeometryKind.PATH:
        raise ValueError("only polygons and rectangles can hold other geometries")
