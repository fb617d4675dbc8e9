"""Jobs that render collections as scatter plots, heat maps and choropleth maps. Each returns the data it saved."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from planara.functions.boxes import Box
from planara.functions.literals import string
from planara.geometry import (
    Envelope,
    GeometryKind,
    get_attribute_columns,
    infer_geometry_kind,
)
from planara.operators.candidates import index_in_place
from planara.operators.collections import (
    bounding_box,
    group_by_geometry,
    deduplicate_geometries,
    filter_to_view,
    select_attributes,
)
from planara.operators.joins import spatial_join
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import named, union_all
from planara.plans.skew import lookup
from planara.plans.staging import mark_recomputable, stage, stage_measured
from planara.raster.canvas import MAINLAND, SCREEN, Canvas, Tiling
from planara.raster.colours import ChannelRamp, colourize, heat_ramp, overlay
from planara.raster.drawing import draw, draw_outlines, draw_points, fill_polygons
from planara.raster.filters import blur, build_pyramid
from planara.sinks.images import save_image, save_tiled_image, save_tiles
from planara.sinks.png import save_png
from planara.sinks.svg import save_svg, svg_elements
from planara.sinks.tables import write_table
from planara.sources.loading import Input, Layout, reporting_loader
from planara.sources.swaths import sample_points

# Default colour ramps: a white or black base, with one channel that decreases as the value increases.
SCATTER_RAMP = ChannelRamp("green")
FILL_RAMP = ChannelRamp("red")
OUTLINE_RAMP = ChannelRamp("green", red=0, blue=0)
SWATH_RAMP = ChannelRamp("blue")

VIEWER_TILE_PIXELS = 256


def _select_ids_and_geometry(shapes: DataFrame) -> DataFrame:
    """Prune loaded text to its geometry and key columns (``line_id``, ``piece``). Return other inputs unchanged."""
    if "line_id" not in shapes.columns:
        return shapes
    return select_attributes(
        shapes, *(name for name in ("line_id", "piece") if name in shapes.columns)
    )


def _with_copy_counts(shapes: DataFrame) -> DataFrame:
    """Deduplicate shapes and add ``n_copies``. Points keep their duplicates, which cost less to join than to remove."""
    if infer_geometry_kind(shapes) is GeometryKind.POINT:
        return _select_ids_and_geometry(shapes).selectExpr("*", "1L AS n_copies")
    return (
        deduplicate_geometries(_select_ids_and_geometry(shapes))
        if "line_id" in shapes.columns
        else stage(group_by_geometry(shapes))
    )


def _with_extent(shapes: DataFrame) -> tuple[DataFrame, Envelope]:
    shapes, extent = stage_measured(shapes, **bounding_box(shapes).overall())
    return shapes, Envelope(**{name: bound or 0.0 for name, bound in extent.items()})


def scatter_map(
    spark: SparkSession,
    shapes: Input,
    output: str,
    layout: Layout = "polygons",
    canvas: Canvas = SCREEN,
    ramp: ChannelRamp = SCATTER_RAMP,
) -> DataFrame:
    """Render points or outlines, coloured by the number of shapes drawn on each pixel."""
    with reporting_loader(spark, output) as load:
        return save_image(
            colourize(
                draw(_select_ids_and_geometry(load(shapes, layout)), canvas), ramp
            ),
            canvas,
            output,
        )


def framed_map(
    spark: SparkSession,
    shapes: Input,
    output: str,
    layout: Layout = "polygons",
    size: tuple[int, int] = (1000, 600),
    view: Envelope | None = None,
    ramp: ChannelRamp = SCATTER_RAMP,
) -> DataFrame:
    """Render a scatter plot of any collection. ``view`` defaults to the data extent and is added to each pixel row."""
    with reporting_loader(spark, output) as load:
        shapes_df = _select_ids_and_geometry(load(shapes, layout))
        if view is None:
            shapes_df, view = _with_extent(
                shapes_df
                if isinstance(shapes, DataFrame)
                else mark_recomputable(shapes_df)
            )
        canvas = Canvas(*size, view)
        pixels_df = colourize(draw(shapes_df, canvas), ramp).selectExpr(
            "*", *Box.fixed(view).columns()
        )
        return save_image(pixels_df, canvas, output)


class Layer(NamedTuple):
    """The input and colour ramp for one layer of a layered map."""

    name: str
    shapes: Input
    layout: Layout
    ramp: ChannelRamp


def render_layered_map(
    spark: SparkSession, layers: Sequence[Layer], output: str, canvas: Canvas = SCREEN
) -> DataFrame:
    """Composite layers from back to front and write ``pixels``, ``map.png`` and SVG ``fragments``.

    Each pixel shows the topmost ``layer`` drawn on it, scaled to that layer's full range. Colours are not blended.
    """

    def render_layer(depth: int, layer: Layer) -> tuple[DataFrame, DataFrame]:
        shapes = _select_ids_and_geometry(load(layer.shapes, layer.layout, layer.name))
        style_expr = f"struct({depth} AS depth, {string(layer.name)} AS layer, weight, shade, argb) AS look"
        sort_key_expr = (
            f"xxhash64({', '.join(['points', *get_attribute_columns(shapes)])}) AS lot"
        )
        elements_df = svg_elements(shapes, canvas, layer.ramp).selectExpr(
            f"{depth} AS depth", sort_key_expr, "element"
        )
        return (
            colourize(draw(shapes, canvas), layer.ramp).selectExpr(
                "px", "py", style_expr
            ),
            elements_df,
        )

    if not layers:
        raise ValueError("a map needs at least one layer")
    with reporting_loader(spark, output) as load:
        raster_dfs, svg_dfs = zip(
            *run_concurrently(
                spark, *(partial(render_layer, *args) for args in enumerate(layers))
            )
        )
    topmost_df = (
        union_all(raster_dfs)
        .groupBy("px", "py")
        .agg(*named(look="max(look)"))
        .select("px", "py", "look.*")
    )
    pixels_df, _ = run_concurrently(
        spark,
        lambda: save_image(stage(topmost_df.drop("depth")), canvas, output),
        lambda: save_svg(
            stage(union_all(svg_dfs)), ["depth", "lot"], canvas, f"{output}/fragments"
        ),
    )
    return pixels_df


def tiled_scatter_map(
    spark: SparkSession,
    shapes: Input,
    output: str,
    layout: Layout = "wkt",
    canvas: Canvas = SCREEN,
    tiles: tuple[int, int] = (2, 2),
    ramp: ChannelRamp = SCATTER_RAMP,
) -> DataFrame:
    """Render a scatter plot once and save it both as tiles and as a single PNG."""
    tiling = Tiling(canvas, *tiles)
    with reporting_loader(spark, output) as load:
        pixels_df = colourize(
            draw(_select_ids_and_geometry(load(shapes, layout)), canvas), ramp
        )
        tiles_df, _ = run_concurrently(
            spark,
            lambda: save_tiles(tiling.split(pixels_df), tiling, output),
            lambda: save_png(pixels_df, canvas, f"{output}/map.png"),
        )
    return tiles_df


def vector_map(
    spark: SparkSession,
    shapes: Input,
    output: str,
    layout: Layout = "polygons",
    canvas: Canvas = SCREEN,
    ramp: ChannelRamp = SCATTER_RAMP,
    single_file: bool = True,
) -> DataFrame:
    """Render shapes as SVG in input line order, to a ``fragments`` directory and optionally to ``map.svg``.

    Unless the file system supports concatenation, one process writes ``map.svg``; disable ``single_file`` for large
    collections.
    """
    with reporting_loader(spark, output) as load:
        shapes = _select_ids_and_geometry(load(shapes, layout))
        elements_df = stage(svg_elements(shapes, canvas, ramp))
        svg_path = f"{output}/map.svg" if single_file else None
        save_svg(
            elements_df,
            get_attribute_columns(shapes),
            canvas,
            f"{output}/fragments",
            svg_path,
        )
    return elements_df


def render_heat_map(shapes: DataFrame, canvas: Canvas, radius: int = 2) -> DataFrame:
    """Return the blurred and coloured pixels of a collection, reusable across output formats."""
    return colourize(
        blur(draw(_select_ids_and_geometry(shapes), canvas), canvas, radius), heat_ramp
    )


def heat_image(
    spark: SparkSession,
    shapes: Input,
    output: str,
    layout: Layout = "rectangles",
    canvas: Canvas = SCREEN,
    radius: int = 2,
) -> DataFrame:
    """Render a blurred heat map as a single image."""
    with reporting_loader(spark, output) as load:
        return save_image(
            render_heat_map(load(shapes, layout), canvas, radius), canvas, output
        )


def heat_tiles(
    spark: SparkSession,
    shapes: Input,
    output: str,
    layout: Layout = "rectangles",
    canvas: Canvas = SCREEN,
    radius: int = 2,
    tiles: tuple[int, int] = (4, 4),
    keep_tiles: bool = True,
    stitch: bool = False,
) -> DataFrame:
    """Render a blurred heat map as tiles. Save the tiles, the stitched image, or both."""
    with reporting_loader(spark, output) as load:
        pixels_df = render_heat_map(load(shapes, layout), canvas, radius)
    return save_tiled_image(
        pixels_df, Tiling(canvas, *tiles), output, keep_tiles, stitch
    )


def choropleth(
    spark: SparkSession,
    windows: Input,
    objects: Input,
    output: str,
    window_layout: Layout = "polygons",
    object_layout: Layout = "points",
    canvas: Canvas = SCREEN,
    outline_objects: bool = False,
    fill_ramp: ChannelRamp = FILL_RAMP,
    outline_ramp: ChannelRamp = OUTLINE_RAMP,
) -> DataFrame:
    """Colour each window by the number of objects it intersects, and overlay the window or object outlines."""
    with reporting_loader(spark, output) as load:
        windows, objects = run_concurrently(
            spark,
            lambda: _with_copy_counts(
                filter_to_view(load(windows, window_layout, "windows"), canvas.view)
            ),
            lambda: _with_copy_counts(load(objects, object_layout, "objects")),
        )

    def render_fills() -> DataFrame:
        visible_df = mark_recomputable(
            select_attributes(
                windows, f"struct({', '.join(get_attribute_columns(windows))}) AS shown"
            )
        )
        matches_df = spatial_join(
            *run_concurrently(
                spark,
                partial(index_in_place, visible_df),
                partial(index_in_place, objects),
            )
        )
        counts_df = lookup(
            visible_df,
            matches_df.groupBy("shown").agg(*named(n_objects="sum(n_copies)")),
            ["shown"],
        )
        filled_df = fill_polygons(
            counts_df, canvas, fill="sum(n_objects * shown.n_copies)"
        )
        return colourize(filled_df, fill_ramp, "fill").drop("shade")

    def render_outlines() -> DataFrame:
        pixels_df = draw_outlines(
            objects if outline_objects else windows, canvas, outline="sum(n_copies)"
        )
        return colourize(pixels_df, outline_ramp, "outline").drop("shade")

    pixels_df = (
        overlay(*run_concurrently(spark, render_outlines, render_fills))
        .fillna(0)
        .select("px", "py", "fill", "outline", "argb")
    )
    return save_image(stage(pixels_df), canvas, output)


def swath_map(
    spark: SparkSession,
    cells: DataFrame,
    granules: DataFrame,
    output: str,
    variable: str = "lst",
    increment: int = 5,
    offset: int = 2,
    swap_axes: bool = True,
    size: tuple[int, int] = (1000, 600),
    ramp: ChannelRamp = SWATH_RAMP,
) -> DataFrame:
    """Plot the positive values of subsampled satellite granules over their extent, taking the maximum per pixel."""
    points = sample_points(
        cells, granules, [variable], increment, offset, swap_axes
    ).filter("z > 0")
    points, extent = _with_extent(select_attributes(points, "z"))
    canvas = Canvas(*size, extent)
    return save_image(
        colourize(draw_points(points, canvas, z="max(z)"), ramp, "z"), canvas, output
    )


def density_pyramid(
    spark: SparkSession,
    points: Input,
    output: str,
    deepest_zoom: int = 6,
    view: Envelope = MAINLAND,
) -> DataFrame:
    """Count points per pixel at every zoom level of a tile pyramid and return per-tile statistics.

    The ``pixels`` table is partitioned by ``zoom`` and ``tile_x`` and sorted by ``tile_y`` within each partition, so a
    query for one tile skips most other data.
    """
    tiles_per_side = 2**deepest_zoom
    canvas = Canvas(
        tiles_per_side * VIEWER_TILE_PIXELS, tiles_per_side * VIEWER_TILE_PIXELS, view
    )
    with reporting_loader(spark, output) as load:
        max_zoom_df = draw(_select_ids_and_geometry(load(points, "points")), canvas)
        pixels_df = stage(
            Tiling(canvas, tiles_per_side, tiles_per_side).split(
                build_pyramid(max_zoom_df, deepest_zoom)
            )
        )
    write_table(
        pixels_df, f"{output}/pixels", folders=["zoom", "tile_x"], order=["tile_y"]
    )
    by_tile = pixels_df.groupBy("zoom", "tile_x", "tile_y")
    return by_tile.agg(
        *named(n_points="sum(weight)", n_pixels="count(*)", peak="max(weight)")
    )
