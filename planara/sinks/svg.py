"""Write vector images with one SVG element per shape."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.files import HadoopFileSystem
from planara.functions.literals import string
from planara.geometry import GeometryKind, get_attribute_columns, infer_geometry_kind
from planara.operators.collections import as_polygons
from planara.raster.canvas import Canvas
from planara.raster.colours import ChannelRamp
from planara.sinks.tables import overwrite_writer

_STYLE = 'fill="none" stroke="#{red:02x}{green:02x}{blue:02x}" stroke-opacity="{opacity:.3g}" stroke-linecap="round"'


def svg_elements(shapes: DataFrame, canvas: Canvas, ramp: ChannelRamp) -> DataFrame:
    """Replace the geometry of each potentially visible shape with pixel ``points`` and an unfilled SVG ``element``.

    Polygons produce one row per ring. The stroke uses the ramp's colour at full intensity.
    """
    shapes, canvas = canvas.orient(shapes)
    shapes = as_polygons(shapes)
    tag, line_expr = {
        GeometryKind.POLYGON: ("polygon", "explode(rings)"),
        GeometryKind.PATH: ("polyline", "path"),
        GeometryKind.POINT: ("polyline", "array_repeat(struct(x, y), 2)"),
    }[infer_geometry_kind(shapes)]

    @F.udf("string", useArrow=True)
    def format_far_points(xs: list[float], ys: list[float]) -> str:
        return " ".join("{},{}".format(*canvas.pixel(x, y)) for x, y in zip(xs, ys))

    attribute_cols = get_attribute_columns(shapes)
    near_df, far_df = (
        df.selectExpr(*attribute_cols, f"{line_expr} AS line")
        for df in canvas.near_and_far(shapes)
    )
    pixel_expr = "concat(string({}), ',', string({}))".format(
        *canvas.near_pixel("_vertex.x", "_vertex.y")
    )
    style = _STYLE.format(opacity=ramp.alpha / 255, **ramp.at_full_shade())
    return (
        near_df.selectExpr(
            *attribute_cols,
            f"array_join(transform(line, _vertex -> {pixel_expr}), ' ') AS points",
        )
        .union(far_df.select(*attribute_cols, format_far_points("line.x", "line.y")))
        .selectExpr(
            "*", f"""concat('<{tag} points="', points, '" {style}/>') AS element"""
        )
    )


def save_svg(
    elements: DataFrame,
    sort_cols: Sequence[str],
    canvas: Canvas,
    output_dir: str,
    path: str | None = None,
) -> None:
    """Write part files in parallel that form one SVG document when concatenated in name order.

    If ``path`` is given, also write the complete document there. File systems with native concatenation build it from
    a second set of part files; otherwise the driver streams the copy.
    """
    size_attrs = f'width="{canvas.width}" height="{canvas.height}" viewBox="0 0 {canvas.width} {canvas.height}"'
    opening_tag = string(f'<svg xmlns="http://www.w3.org/2000/svg" {size_attrs}>')
    root_tags_df = elements.sparkSession.sql(
        f"VALUES (0, {opening_tag}), (2, '</svg>') AS frame(section, element)"
    )
    sections_df = elements.selectExpr(
        "1 AS section", *sort_cols, "element"
    ).unionByName(root_tags_df, allowMissingColumns=True)
    document_df = sections_df.orderBy("section", *sort_cols).select("element")
    fs = HadoopFileSystem(elements.sparkSession)
    overwrite_writer(document_df, output_dir).text(output_dir)
    if path and fs.can_splice(path):
        document_df.write.text(staging_dir := f"{output_dir}/_draft")
        fs.splice(_list_part_files(fs, staging_dir), path)
    elif path:
        fs.concatenate(_list_part_files(fs, output_dir), path)


def _list_part_files(fs: HadoopFileSystem, directory: str) -> list[str]:
    return [
        f"{directory}/{name}"
        for name in fs.names_in(directory)
        if name.startswith("part-")
    ]
