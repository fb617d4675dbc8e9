"""Writers that save a coloured pixel table to an output folder, both as a table and as PNG."""

from pyspark.sql import DataFrame

from planara.plans.concurrency import run_concurrently
from planara.plans.staging import store
from planara.raster.canvas import Canvas, Tiling
from planara.sinks.png import save_png, save_png_tiles
from planara.sinks.tables import write_table


def save_image(
    pixels: DataFrame, canvas: Canvas, output: str, suffix: str = ""
) -> DataFrame:
    """Write the ``pixels`` table and ``map.png`` concurrently, and return the table."""
    table, _ = run_concurrently(
        pixels.sparkSession,
        lambda: write_table(pixels, f"{output}/pixels{suffix}"),
        lambda: save_png(pixels, canvas, f"{output}/map{suffix}.png"),
    )
    return table


def save_tiles(tiles: DataFrame, tiling: Tiling, output: str) -> DataFrame:
    """Write the ``tiles`` table, partitioned by tile, and the files ``tiles/_png/<x>-<y>.png``; return the table.

    Table readers ignore the ``_png`` folder, and overwriting the table removes it too, so no stale images remain.
    """
    table = write_table(tiles, f"{output}/tiles", folders=["tile_x", "tile_y"])
    save_png_tiles(tiles, tiling, lambda x, y: f"{output}/tiles/_png/{x}-{y}.png")
    return table


def save_tiled_image(
    pixels: DataFrame,
    tiling: Tiling,
    output: str,
    keep_tiles: bool = True,
    stitch: bool = False,
) -> DataFrame:
    """Split an image into tiles and save the tiles, the stitched image (with the suffix ``-stitched``), or both."""
    if not (keep_tiles or stitch):
        raise ValueError("neither the tiles nor the stitched image would be saved")
    tiles = (
        save_tiles(tiling.split(pixels), tiling, output)
        if keep_tiles
        else store(tiling.split(pixels))
    )
    return (
        save_image(tiling.stitch(tiles), tiling.canvas, output, "-stitched")
        if stitch
        else tiles
    )
