"""Transforms from world coordinates to pixels, and from pixels to tiles."""

import math
import sys
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from planara.functions.boxes import Box
from planara.functions.literals import Sql, double
from planara.geometry import Envelope
from planara.operators.collections import bounding_box, filter_to_view, swap_axes

# Extent of the contiguous United States, in degrees of longitude and latitude.
MAINLAND = Envelope(minx=-126.79018, miny=24.863836, maxx=-64.630926, maxy=50.0)

# Edges with vertices within this many pixels of the image can be rasterized without overflowing 64-bit integers.
_MAX_PIXEL_OFFSET = 2**29


@dataclass(frozen=True)
class Canvas:
    """An image of ``width`` by ``height`` pixels that covers the rectangle ``view``, boundary included.

    With ``swap_axes``, y is the horizontal axis and x is the vertical axis, increasing upwards.
    """

    width: int = 1000
    height: int = 600
    view: Envelope = MAINLAND
    swap_axes: bool = False

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or self.height < 1
            or self.view.maxx < self.view.minx
            or self.view.maxy < self.view.miny
        ):
            raise ValueError(f"{self} has no pixels or an inverted view")

    def orient(self, shapes: DataFrame) -> tuple[DataFrame, "Canvas"]:
        """Return equivalent shapes and a canvas with x as the horizontal axis, as the methods below assume."""
        if not self.swap_axes:
            return shapes, self
        return swap_axes(shapes), Canvas(self.width, self.height, self.view.swapped())

    def near_and_far(self, shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split potentially visible shapes into those safe for :meth:`near_pixel` and those that need :meth:`pixel`."""
        west, south, east, north = self.view
        pad_x = _MAX_PIXEL_OFFSET / self.width * (east - west)
        pad_y = _MAX_PIXEL_OFFSET / self.height * (north - south)
        bounds = (west - pad_x, south - pad_y, east + pad_x, north + pad_y)
        safe_extent = Envelope(
            *(
                min(max(bound, -sys.float_info.max), sys.float_info.max)
                for bound in bounds
            )
        )
        visible = filter_to_view(shapes, self.view)
        is_near = Box.fixed(safe_extent).covers(bounding_box(shapes))
        return visible.filter(is_near), visible.filter(f"NOT {is_near}")

    def near_pixel(self, x: Sql, y: Sql) -> tuple[Sql, Sql]:
        """Return a vertex's column and row, which may be out of bounds. The view's right and top edges are inclusive."""
        row_from_bottom = _pixel_expr(y, self.view.miny, self.view.maxy, self.height)
        return (
            _pixel_expr(x, self.view.minx, self.view.maxx, self.width),
            f"({self.height - 1} - {row_from_bottom})",
        )

    def pixel(self, x: float, y: float) -> tuple[int, int]:
        """Compute the same position as :meth:`near_pixel`, using arbitrary-precision Python integers."""
        row_from_bottom = _exact_pixel(y, self.view.miny, self.view.maxy, self.height)
        return (
            _exact_pixel(x, self.view.minx, self.view.maxx, self.width),
            self.height - 1 - row_from_bottom,
        )

    def column(self, x: Sql) -> Sql:
        """Return the pixel column of ``x``, clamped to -1 left of the image and to ``width`` right of it."""
        return f"least(greatest({_pixel_expr(x, self.view.minx, self.view.maxx, self.width)}, -1), {self.width})"

    def row(self, y: Sql) -> Sql:
        row_from_bottom = _pixel_expr(y, self.view.miny, self.view.maxy, self.height)
        return f"({self.height - 1} - least(greatest({row_from_bottom}, -1), {self.height}))"

    def centre_x(self, px: Sql) -> Sql:
        return f"({double(self.view.minx)} + ({px} + 0.5D) * {double(self.view.maxx - self.view.minx)} / {self.width})"

    def centre_y(self, py: Sql) -> Sql:
        return f"({double(self.view.maxy)} - ({py} + 0.5D) * {double(self.view.maxy - self.view.miny)} / {self.height})"

    def shows(self, px: Sql = "px", py: Sql = "py") -> Sql:
        return f"({px} >= 0 AND {px} < {self.width} AND {py} >= 0 AND {py} < {self.height})"


SCREEN = Canvas(1000, 600)
DOUBLE_SCREEN = Canvas(2000, 1200)
POSTER = Canvas(7000, 4900)


def _pixel_expr(coordinate: Sql, low: float, high: float, n_pixels: int) -> Sql:
    scaled = (
        f"floor(({coordinate} - {double(low)}) * {n_pixels} / {double(high - low)})"
    )
    if high == low:
        scaled = f"IF({coordinate} < {double(low)}, -1L, {n_pixels})"
    return f"least({scaled}, IF({coordinate} <= {double(high)}, {n_pixels - 1}, NULL))"


def _exact_pixel(coordinate: float, low: float, high: float, n_pixels: int) -> int:
    scaled = -1 if coordinate < low else n_pixels
    if high != low:
        scaled = math.floor((coordinate - low) * n_pixels / (high - low))
    return min(scaled, n_pixels - 1) if coordinate <= high else scaled


@dataclass(frozen=True)
class Tiling:
    """A grid of equal-sized tiles over a canvas. If its size does not divide evenly, the last tiles extend past it."""

    canvas: Canvas
    across: int
    down: int

    @property
    def tile_width(self) -> int:
        return -(-self.canvas.width // self.across)

    @property
    def tile_height(self) -> int:
        return -(-self.canvas.height // self.down)

    def tiles(self) -> list[tuple[int, int]]:
        return list(product(range(self.across), range(self.down)))

    def split(self, pixels: DataFrame) -> DataFrame:
        """Replace ``px, py`` with tile indices and tile-local coordinates."""
        return pixels.selectExpr(
            f"int(px div {self.tile_width}) AS tile_x",
            f"int(py div {self.tile_height}) AS tile_y",
            f"px % {self.tile_width} AS local_x",
            f"py % {self.tile_height} AS local_y",
            "* EXCEPT (px, py)",
        )

    def stitch(self, tiles: DataFrame) -> DataFrame:
        """Add the full-image coordinates ``px, py`` to tiled pixels."""
        return tiles.selectExpr(
            f"tile_x * {self.tile_width} + local_x AS px",
            f"tile_y * {self.tile_height} + local_y AS py",
            "*",
        )
