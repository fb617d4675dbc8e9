import random
from collections import Counter

import pytest

from planara.geometry import Envelope
from planara.raster.canvas import Canvas, Tiling
from planara.raster.colours import ChannelRamp, colourize, heat_ramp, overlay
from planara.raster.drawing import draw, fill_polygons
from planara.raster.filters import blur
from planara.sinks.png import save_png
from planara.sinks.svg import svg_elements
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal
from tests.support.frames import LatticeShapeGenerator
from tests.support.images import ReferenceRasterizer, pack_argb, read_png

# Viewports that clip the lattice. Lattice points fall on pixel centres in the first and on pixel borders in the second.
VIEWPORTS = [
    (6, 5, -2.5, -2.5, 3.5, 2.5),
    (10, 12, -2.0, -3.0, 3.0, 3.0),
    (37, 23, -3.3, -2.9, 4.1, 3.7),
]
format_pixel_schema = "px int, py int, {} bigint".format


@pytest.fixture(params=VIEWPORTS, ids=["on_centres", "on_borders", "uneven"])
def both(request) -> tuple[Canvas, ReferenceRasterizer]:
    width, height, *bounds = request.param
    return Canvas(width, height, Envelope(*bounds)), ReferenceRasterizer(*request.param)


def image_to_rows(image: dict) -> list[tuple]:
    return [(*pixel, value) for pixel, value in image.items()]


def test_draw_matches_reference_for_all_geometry_types(spark, both):
    (canvas, reference), lattice = both, LatticeShapeGenerator(1)
    shapes = lattice.polygons(40)
    boxes = lattice.boxes(60)
    positions = lattice.all_points()
    lines = [*lattice.paths(40), [(-4000.0, -3000.0), (2000.0, 1501.0)]]
    assert_rows_equal(
        draw(frames.points(spark, positions), canvas),
        image_to_rows(reference.points(positions)),
    )
    assert_rows_equal(
        draw(frames.polygons(spark, shapes), canvas),
        image_to_rows(reference.outlines(shapes)),
    )
    assert_rows_equal(
        draw(frames.paths(spark, lines), canvas),
        image_to_rows(reference.outlines([line] for line in lines)),
    )
    assert_rows_equal(
        draw(frames.create_rectangles_df(spark, boxes), canvas),
        image_to_rows(
            reference.outlines(geometry.make_rectangle(*box) for box in boxes)
        ),
    )


def test_fill_polygons_matches_reference(spark, both):
    (canvas, reference), shapes = both, LatticeShapeGenerator(2).polygons(120)
    expected = Counter(pixel for shape in shapes for pixel in reference.filled(shape))
    assert_rows_equal(
        fill_polygons(frames.polygons(spark, shapes), canvas, n="count(*)"),
        image_to_rows(expected),
    )


def test_huge_shapes_are_clipped_to_viewport(spark):
    canvas = Canvas(4, 3, Envelope(0, 0, 4, 3))
    huge_df = frames.create_rectangles_df(spark, [(-1e200, 1.2, 1e200, 1e200)])
    assert_rows_equal(draw(huge_df, canvas), [(px, 1, 1) for px in range(4)])
    assert_rows_equal(
        draw(frames.paths(spark, [[(-1e15, 1.2), (1e15, 1.2)]]), canvas),
        [(px, 1, 1) for px in range(4)],
    )
    wide_df = frames.create_rectangles_df(spark, [(-1e50, 1.2, 1e50, 1e50)])
    assert_rows_equal(
        fill_polygons(wide_df, canvas, n="count(*)"),
        [(px, py, 1) for px in range(4) for py in range(2)],
    )


@pytest.mark.parametrize("far", [1e7, 1e9, 1e15, 1e200])
def test_edges_with_distant_endpoints_preserve_slope(spark, far):
    lines = [
        [(-100.0, 30.0), (far, far / 10)],
        [(-far / 7, far), (-90.0, 40.0)],
        [(-100.0, 30.0), (-99.0, 31.0)],
    ]
    endpoints = [
        [ReferenceRasterizer().pixel(*vertex) for vertex in line] for line in lines
    ]
    expected = Counter()
    for a, b in endpoints:
        n = max(abs(a[0] - b[0]), abs(a[1] - b[1]))
        steps = {*range(min(n, 2000)), *range(max(n - 2000, 0), n + 1)}
        pixels = (
            tuple((a[i] * (n - k) + b[i] * k + n // 2) // n for i in (0, 1))
            for k in steps
        )
        expected.update(filter(ReferenceRasterizer().shows, pixels))
    assert_rows_equal(
        draw(frames.paths(spark, lines), Canvas()), image_to_rows(expected)
    )
    svg_df = svg_elements(
        frames.paths(spark, lines), Canvas(), ChannelRamp("red")
    ).select("id", "points")
    assert_rows_equal(
        svg_df,
        [(key, "{},{} {},{}".format(*a, *b)) for key, (a, b) in enumerate(endpoints)],
    )


def test_large_blur_radius_gives_exact_shades_and_overflow_raises(spark):
    pixels = frames.create_df(spark, [(0, 0, 1000)], format_pixel_schema("weight"))
    assert_rows_equal(
        colourize(blur(pixels, Canvas(2, 1), radius=14), heat_ramp).select(
            "px", "shade"
        ),
        [(0, 255), (1, 238)],
    )
    with pytest.raises(ValueError, match="do not fit"):
        blur(pixels, Canvas(2, 1), radius=18)


def test_zero_extent_viewport_maps_to_single_pixel(spark):
    assert_rows_equal(
        draw(
            frames.points(spark, [(1.0, 2.0), (1.0, 2.5)]),
            Canvas(9, 5, Envelope(1, 2, 1, 2)),
        ),
        [(8, 0, 1)],
    )


def test_swapped_axes(spark):
    shapes = LatticeShapeGenerator(3).polygons(10)
    transposed = [[[(y, x) for x, y in ring] for ring in shape] for shape in shapes]
    canvas = Canvas(9, 7, Envelope(-3, -1, 2, 5), swap_axes=True)
    reference = ReferenceRasterizer(9, 7, -1, -3, 5, 2)
    assert_rows_equal(
        draw(frames.polygons(spark, shapes), canvas),
        image_to_rows(reference.outlines(transposed)),
    )
    filled = Counter(pixel for shape in transposed for pixel in reference.filled(shape))
    assert_rows_equal(
        fill_polygons(frames.polygons(spark, shapes), canvas, n="count(*)"),
        image_to_rows(filled),
    )


@pytest.mark.parametrize("factors", [(1,), (1, 2, 1), (1, 6, 15, 20, 15, 6, 1)])
def test_blur_matches_reference(spark, factors):
    image = {(0, 0): 5, (9, 3): 2**40, (4, 4): 1, (5, 4): 7}
    blurred = blur(
        frames.create_df(spark, image_to_rows(image), format_pixel_schema("weight")),
        Canvas(10, 8),
        radius=len(factors) // 2,
    )
    assert_rows_equal(
        blurred, image_to_rows(ReferenceRasterizer(10, 8).blurred(image, factors))
    )


def test_colour_ramps(spark):
    pixels = frames.create_df(
        spark, [(0, 0, 1), (1, 0, 500), (2, 0, 1000)], format_pixel_schema("weight")
    )
    expected_green = [
        (0, pack_argb(9, 1, 255, 3)),
        (127, pack_argb(9, 1, 128, 3)),
        (255, pack_argb(9, 1, 0, 3)),
    ]
    assert_rows_equal(
        colourize(pixels, ChannelRamp("green", red=1, blue=3, alpha=9)).select(
            "shade", "argb"
        ),
        expected_green,
    )
    expected_heat = [
        (0, pack_argb(128, 0, 0, 255)),
        (127, pack_argb(255, 0, 255, 2)),
        (255, pack_argb(255, 255, 0, 0)),
    ]
    assert_rows_equal(
        colourize(pixels, heat_ramp).select("shade", "argb"), expected_heat
    )


def test_overlay_applies_alpha_blending(spark):
    foreground = [
        (0, 0, pack_argb(255, 9, 8, 7)),
        (1, 0, pack_argb(0, 9, 8, 7)),
        (2, 0, pack_argb(51, 255, 0, 0)),
        (3, 0, pack_argb(7, 1, 2, 3)),
    ]
    background = [(px, 0, pack_argb(255, 0, 0, 200)) for px in (0, 1, 2, 4)]
    blended = overlay(
        *(
            frames.create_df(spark, rows, format_pixel_schema("argb"))
            for rows in (foreground, background)
        )
    ).drop("py")
    blue = pack_argb(255, 0, 0, 200)
    expected = [
        (0, "both", foreground[0][2]),
        (1, "both", blue),
        (2, "both", pack_argb(255, 51, 0, 160)),
        (3, "front", foreground[3][2]),
        (4, "back", blue),
    ]
    assert_rows_equal(blended, expected)


def test_split_and_stitch_round_trip_with_uneven_tiles(spark):
    rows = [(px, py, px * py) for px in range(10) for py in range(7)]
    tiling = Tiling(Canvas(10, 7), 3, 2)
    tiles = tiling.split(frames.create_df(spark, rows, format_pixel_schema("weight")))
    assert_rows_equal(tiles.select("tile_x", "tile_y").distinct(), tiling.tiles())
    assert_rows_equal(tiling.stitch(tiles).select("px", "py", "weight"), rows)


@pytest.mark.parametrize("n_pixels, height", [(0, 1001), (500, 1001), (500, 20_001)])
def test_png_round_trip_with_multiple_row_bands(spark, tmp_path, n_pixels, height):
    choice = random.Random(1).choice
    image = {
        (choice(range(2001)), choice([0, 261, 262, 1000])): choice(range(1, 2**32))
        for _ in range(n_pixels)
    }
    save_png(
        frames.create_df(spark, image_to_rows(image), format_pixel_schema("argb")),
        Canvas(2001, height),
        str(tmp_path / "image.png"),
    )
    assert read_png(tmp_path / "image.png") == ((2001, height), image)
