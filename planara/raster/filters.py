"""Image filters for pixel tables."""

from math import comb

from pyspark.sql import DataFrame

from planara.functions.literals import inline_int_rows
from planara.plans.frames import named
from planara.raster.canvas import Canvas


def blur(pixels: DataFrame, canvas: Canvas, radius: int = 2) -> DataFrame:
    """Convolve ``weight`` with an unnormalized binomial kernel, such as 1 4 6 4 1.

    Integer arithmetic keeps the result independent of summation order. The separable kernel is applied one axis at a
    time, generating ``2 (2r + 1)`` rows per pixel instead of ``(2r + 1)^2``. Tiling after the blur leaves no seams.
    """
    if radius < 0 or comb(2 * radius, radius) ** 2 >= 2**63:
        raise ValueError(
            f"the radius {radius} is negative, or its factors do not fit in 64 bits"
        )
    shifts = range(-radius, radius + 1)
    kernel = inline_int_rows(
        [(shift, comb(2 * radius, radius + shift)) for shift in shifts],
        "shift",
        "factor",
    )
    for shifted_coords in (
        ("int(px + shift) AS px", "py"),
        ("px", "int(py + shift) AS py"),
    ):
        weighted = pixels.selectExpr("*", kernel).selectExpr(
            *shifted_coords, "weight * factor AS weight"
        )
        pixels = (
            weighted.filter(canvas.shows())
            .groupBy("px", "py")
            .agg(*named(weight="sum(weight)"))
        )
    return pixels


def build_pyramid(pixels: DataFrame, max_zoom: int) -> DataFrame:
    """Build an image pyramid from ``max_zoom`` down to 0, halving the resolution and summing weights at each level."""
    shift_bits = f"{max_zoom} - zoom"
    return (
        pixels.selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *named(
                px=f"shiftright(px, {shift_bits})", py=f"shiftright(py, {shift_bits})"
            ),
        )
        .agg(*named(weight="sum(weight)"))
    )
