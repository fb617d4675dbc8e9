"""Queries that render maps of the standard collections in the mainland viewport."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planara.jobs import maps
from planara.jobs.suite import map_suite
from planara.operators.collections import union_collections
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import union_all
from planara.plans.staging import stage
from planara.queries.tables import LINE_TABLES, Tables
from planara.raster.canvas import DOUBLE_SCREEN, POSTER, SCREEN, Canvas, Tiling
from planara.raster.colours import ChannelRamp, colourize, overlay
from planara.raster.drawing import draw, fill_polygons


def scatter_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Render the zone outlines with a green colour ramp."""
    tables = Tables(spark, folder)
    return maps.scatter_map(
        spark, tables.source("zone_lines"), tables.output("scatter_plot")
    ).drop("shade")


def scatter_plot_svg(spark: SparkSession, folder: str) -> DataFrame:
    """Render the zones as an SVG image."""
    tables = Tables(spark, folder)
    return maps.vector_map(
        spark, tables.source("zone_lines"), tables.output("scatter_plot_svg")
    )


def scatter_plot_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Render the coverage window outlines, including holes, as 2x2 tiles."""
    tables = Tables(spark, folder)
    return maps.tiled_scatter_map(
        spark, tables.source("coverage_lines"), tables.output("scatter_tiles")
    ).drop("shade")


def choropleth_map(spark: SparkSession, folder: str) -> DataFrame:
    """Render a choropleth of landmark counts per zone, overlaid with the zone outlines."""
    tables = Tables(spark, folder)
    zones = tables.source("zone_lines")
    landmarks = tables.source("landmark_lines")
    return maps.choropleth(spark, zones, landmarks, tables.output("choropleth"))


def choropleth_poster(spark: SparkSession, folder: str) -> DataFrame:
    """Render a poster-size choropleth of zone counts per coverage window, overlaid with the zone outlines."""
    tables = Tables(spark, folder)
    windows = tables.source("coverage_lines")
    zones = tables.source("zone_lines")
    output = tables.output("choropleth")
    return maps.choropleth(
        spark, windows, zones, output, "wkt", "polygons", POSTER, outline_objects=True
    )


def swath_scatter_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Render the surface temperature of the listed scenes, with the viewport fitted to their extent."""
    tables = Tables(spark, folder)
    return maps.swath_map(spark, *tables.scenes(), tables.output("swath_plot")).drop(
        "shade"
    )


def heat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Render a blurred heat map of the boxes."""
    tables = Tables(spark, folder)
    return maps.heat_image(spark, tables.source("box_lines"), tables.output("heat_map"))


def heat_map_poster(spark: SparkSession, folder: str) -> DataFrame:
    """Render the heat map of the boxes at poster size."""
    tables = Tables(spark, folder)
    return maps.heat_image(
        spark, tables.source("box_lines"), tables.output("heat_poster"), canvas=POSTER
    )


def heat_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Render the heat map of the boxes as 4x4 tiles."""
    tables = Tables(spark, folder)
    return maps.heat_tiles(
        spark, tables.source("box_lines"), tables.output("heat_tiles")
    )


def heat_map_stitched(spark: SparkSession, folder: str) -> DataFrame:
    """Render the heat map of the boxes as one image stitched from 4x4 tiles."""
    tables = Tables(spark, folder)
    boxes = tables.source("box_lines")
    output = tables.output("heat_stitched")
    return maps.heat_tiles(spark, boxes, output, keep_tiles=False, stitch=True).drop(
        "local_x", "local_y"
    )


def heat_map_tiles_and_image(spark: SparkSession, folder: str) -> DataFrame:
    """Render the heat map of the boxes once at double size, saving both the tiles and the stitched image."""
    tables = Tables(spark, folder)
    boxes = tables.source("box_lines")
    output = tables.output("heat_tiles_and_image")
    return maps.heat_tiles(spark, boxes, output, canvas=DOUBLE_SCREEN, stitch=True)


def map_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    """Render the seven standard maps and report the size and maximum value of each."""
    tables = Tables(spark, folder)
    sources = map(tables.source, ("zone_lines", "box_lines", "landmark_lines"))
    return map_suite(spark, *sources, *tables.scenes(), tables.output("maps"))


def point_scatter_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Render probe density with normal and swapped axes, distinguished by the ``swapped`` column."""
    probes = Tables(spark, folder).probes()

    def rasterize(swapped: bool) -> DataFrame:
        return draw(probes, Canvas(swap_axes=swapped)).selectExpr(
            f"{swapped} AS swapped", "*"
        )

    # Rasterize both images in one query so they reuse the shuffle that deduplicates the probes.
    pixels = stage(union_all(map(rasterize, (False, True))))
    return union_all(
        colourize(pixels.filter(predicate), maps.SCATTER_RAMP)
        for predicate in ("NOT swapped", "swapped")
    ).drop("shade")


def point_heat_map(
    spark: SparkSession, folder: str, radius: int = 1, tiles: tuple[int, int] = (2, 2)
) -> DataFrame:
    """Render a tiled heat map of the probes at poster size."""
    tables = Tables(spark, folder)
    tile_pixels = maps.heat_tiles(
        spark,
        tables.probes(),
        tables.output("probe_heat"),
        "points",
        POSTER,
        radius,
        tiles,
    )
    return (
        Tiling(POSTER, *tiles)
        .stitch(tile_pixels)
        .select("px", "py", "tile_x", "tile_y", "weight", "shade")
    )


def own_extent_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Render one scatter plot per collection, with the viewport fitted to its extent."""
    tables = Tables(spark, folder)
    inputs = tables.inputs(*LINE_TABLES) | {"probe_points": (tables.probes(), "points")}
    jobs = (
        partial(maps.framed_map, spark, shapes, tables.output(name), layout)
        for name, (shapes, layout) in inputs.items()
    )
    return union_collections(dict(zip(inputs, run_concurrently(spark, *jobs)))).select(
        "source", "px", "py", "weight", "argb"
    )


def styled_layer_map(spark: SparkSession, folder: str) -> DataFrame:
    """Render zones, roads and landmarks as layers from bottom to top, each with its own colour ramp."""
    tables = Tables(spark, folder)
    styles = {
        "zone_lines": ChannelRamp("red"),
        "road_lines": ChannelRamp("green", red=0, green=0, blue=0),
        "landmark_lines": ChannelRamp(
            "blue", inverse=False, green=128, blue=0, alpha=192
        ),
    }
    layers = [
        maps.Layer(name, tables.source(name), LINE_TABLES[name], ramp)
        for name, ramp in styles.items()
    ]
    return maps.render_layered_map(spark, layers, tables.output("layered_map"))


def road_outline_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Count the roads passing through each pixel."""
    return draw(stage(Tables(spark, folder).roads()), DOUBLE_SCREEN)


def polygon_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Rasterize the coverage polygons, returning the polygon count and maximum level per pixel."""
    coverage = Tables(spark, folder).coverage("piece", "payload")
    return fill_polygons(
        coverage, DOUBLE_SCREEN, n_polygons="count(*)", max_payload="max(payload)"
    )


def raster_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Overlay the landmarks in semi-transparent red on the probes in blue."""
    tables = Tables(spark, folder)
    red = ChannelRamp("red", inverse=False, green=0, blue=0, alpha=128)
    blue = ChannelRamp("blue", inverse=False, red=0, green=0)

    def render_layer(points: DataFrame, ramp: ChannelRamp) -> DataFrame:
        return colourize(draw(points, SCREEN), ramp).select("px", "py", "argb")

    return overlay(
        *run_concurrently(
            spark,
            partial(render_layer, tables.landmarks(), red),
            partial(render_layer, tables.probes(), blue),
        )
    )


def tile_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Build probe density tiles for seven zoom levels, and summarize each tile."""
    tables = Tables(spark, folder)
    return maps.density_pyramid(spark, tables.probes(), tables.output("tile_pyramid"))
