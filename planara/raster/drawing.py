"""Geometry rasterization. Pixels are pre-aggregated within each task, which reduces shuffles to the image size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.functions.edges import Edge
from planara.functions.literals import Sql
from planara.functions.orientation import orientation_sign
from planara.geometry import GeometryKind, get_attribute_columns, infer_geometry_kind
from planara.operators.collections import filter_to_view
from planara.operators.edges import explode_edges
from planara.plans.frames import named
from planara.raster.canvas import Canvas


def draw(shapes: DataFrame, canvas: Canvas) -> DataFrame:
    """Rasterize points, paths, or the outlines of rectangles and polygons.

    ``weight`` is the number of shapes drawn on a pixel, each counted once. Paths and polygons must be uniquely
    identified by their attributes.
    """
    kind = infer_geometry_kind(shapes)
    if kind is GeometryKind.POINT:
        return draw_points(shapes, canvas, weight="count(*)")
    if kind is GeometryKind.RECTANGLE:
        return _draw_rectangles(shapes, canvas)
    return draw_outlines(shapes, canvas, weight="count(*)")


def draw_points(points: DataFrame, canvas: Canvas, **aggregates: Sql) -> DataFrame:
    """Aggregate the points within the view by pixel."""
    points, canvas = canvas.orient(points)
    px, py = canvas.near_pixel("x", "y")
    return _aggregate_by_pixel(
        filter_to_view(points, canvas.view).selectExpr(
            "*", f"{px} AS px", f"{py} AS py"
        ),
        aggregates,
    )


def draw_outlines(shapes: DataFrame, canvas: Canvas, **aggregates: Sql) -> DataFrame:
    """Rasterize the edges of paths or polygons and aggregate by pixel, counting each shape once per pixel."""
    shapes, canvas = canvas.orient(shapes)
    attributes = _identifying_attributes(shapes)

    def distance_to_image(endpoint: int) -> Sql:
        return f"greatest(0, -x{endpoint}, x{endpoint} - {canvas.width - 1}, -y{endpoint}, y{endpoint} - {canvas.height - 1})"

    def interpolate(axis: str) -> Sql:
        numerator = f"(({axis}2 - {axis}1) * _step + _n_steps div 2)"
        return f"{axis}1 + ({numerator} - pmod({numerator}, _n_steps)) div _n_steps"

    @F.udf("array<struct<px: bigint, py: bigint>>", useArrow=True)
    def rasterize_far_edge(
        x1: float, y1: float, x2: float, y2: float
    ) -> list[tuple[int, int]]:
        return _rasterize_edge(
            canvas.pixel(x1, y1), canvas.pixel(x2, y2), (canvas.width, canvas.height)
        )

    near_shapes, far_shapes = canvas.near_and_far(shapes)
    pixel_edge = Edge(*canvas.near_pixel("x1", "y1"), *canvas.near_pixel("x2", "y2"))
    # An endpoint n pixels outside the image needs at least n steps to reach it, so those steps can be skipped.
    first_step = distance_to_image(1)
    last_step = f"_n_steps - {distance_to_image(2)}"
    pixels = (
        explode_edges(near_shapes)
        .selectExpr(*attributes, *pixel_edge.columns())
        .selectExpr("*", "greatest(abs(x2 - x1), abs(y2 - y1), 1) AS _n_steps")
        .selectExpr("*", f"{_explode_range(first_step, last_step)} AS _step")
        .selectExpr(
            *attributes, f"{interpolate('x')} AS px", f"{interpolate('y')} AS py"
        )
        .filter(canvas.shows())
        .union(
            explode_edges(far_shapes).select(
                *attributes, F.inline(rasterize_far_edge(*Edge.named()))
            )
        )
    )
    return _aggregate_by_pixel(pixels.distinct(), aggregates)


def fill_polygons(polygons: DataFrame, canvas: Canvas, **aggregates: Sql) -> DataFrame:
    """Aggregate polygons by the pixels whose centre they contain. Their attributes must uniquely identify them.

    Only left and bottom edges count as inside, so adjacent polygons never both fill a centre on their shared border.
    This is an even-odd scanline fill: in every pixel row, each edge records the first centre at or to the right of
    its crossing, and the spans between alternate crossings are filled.
    """
    polygons, canvas = canvas.orient(polygons)
    attributes = _identifying_attributes(polygons)

    def last_row_at_or_above(y: Sql) -> Sql:
        return f"{canvas.row(y)} - int({canvas.centre_y(canvas.row(y))} < {y})"

    top_row = f"greatest({last_row_at_or_above('y2')} + 1, 0)"
    bottom_row = f"least({last_row_at_or_above('y1')}, {canvas.height - 1})"
    crossing_x = "x1 + (y - y1) / (y2 - y1) * (x2 - x1)"
    first_centre = f"_nearest + int({orientation_sign(Edge.named(), 'x', 'y')} > 0)"
    filled = (
        explode_edges(filter_to_view(polygons, canvas.view))
        .selectExpr(*attributes, *Edge.named().upward().columns())
        .selectExpr("*", f"{_explode_range(top_row, bottom_row)} AS py")
        .selectExpr("*", f"{canvas.centre_y('py')} AS y")
        .selectExpr("*", f"{canvas.column(f'({crossing_x})')} AS _nearest")
        .selectExpr("*", f"{canvas.centre_x('_nearest')} AS x")
        .groupBy(*attributes, "py")
        .agg(
            *named(
                _notes=f"sort_array(collect_list(least(greatest({first_centre}, 0), {canvas.width})))"
            )
        )
        .selectExpr("*", "explode(sequence(0, size(_notes) - 2, 2)) AS _run")
        .selectExpr(
            *attributes,
            "py",
            f"{_explode_range('_notes[_run]', '_notes[_run + 1] - 1')} AS px",
        )
    )
    return _aggregate_by_pixel(filled, aggregates)


def _rasterize_edge(
    start: tuple[int, int], end: tuple[int, int], size: tuple[int, int]
) -> list[tuple[int, int]]:
    """Rasterize an edge of any length. Steps are one pixel along the major axis, so the image size bounds the work."""
    lengths = [abs(b - a) for a, b in zip(start, end)]
    n_steps = max(*lengths, 1)
    axis = lengths.index(max(lengths))
    direction = -1 if end[axis] < start[axis] else 1
    steps = (
        step
        for position in range(size[axis])
        if 0 <= (step := (position - start[axis]) * direction) <= n_steps
    )
    pixels = (
        [
            (a * (n_steps - k) + b * k + n_steps // 2) // n_steps
            for a, b in zip(start, end)
        ]
        for k in steps
    )
    return [(px, py) for px, py in pixels if 0 <= px < size[0] and 0 <= py < size[1]]


def _draw_rectangles(rectangles: DataFrame, canvas: Canvas) -> DataFrame:
    """Rasterize rectangle outlines, grouping by pixel bounds first so that each distinct outline is drawn once."""
    rectangles, canvas = canvas.orient(rectangles)
    columns = list(map(canvas.column, ("minx", "maxx")))
    rows = list(map(canvas.row, ("maxy", "miny")))
    corners = named(
        x1="least({}, {})".format(*columns),
        y1="least({}, {})".format(*rows),
        x2="greatest({}, {})".format(*columns),
        y2="greatest({}, {})".format(*rows),
    )
    pixels = (
        rectangles.groupBy(*corners)
        .count()
        .selectExpr("*", "explode(sequence(y1, y2)) AS py")
        .selectExpr(
            "*",
            "explode(IF(py IN (y1, y2) OR x1 = x2, sequence(x1, x2), array(x1, x2))) AS px",
        )
    )
    return _aggregate_by_pixel(pixels.filter(canvas.shows()), {"weight": "sum(count)"})


def _identifying_attributes(shapes: DataFrame) -> list[str]:
    if not (attributes := get_attribute_columns(shapes)):
        raise ValueError(
            "shapes need a column that tells them apart, such as an id, to be drawn"
        )
    return attributes


def _explode_range(first: Sql, last: Sql) -> Sql:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if ``last < first``."""
    return f"explode(CASE WHEN {first} <= {last} THEN sequence({first}, {last}) END)"


def _aggregate_by_pixel(pixels: DataFrame, aggregates: dict[str, Sql]) -> DataFrame:
    return pixels.groupBy(*named(px="int(px)", py="int(py)")).agg(*named(**aggregates))
