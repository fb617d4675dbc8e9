"""Parse custom layouts with a user-supplied mapper from a line to its geometries."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planara.functions import text, vertices, wkt
from planara.functions.boxes import Box
from planara.functions.edges import Edge
from planara.plans.frames import with_column_once, let
from planara.sources.lines import LINE_COLUMNS, Parsed, Source, read_lines
from planara.sources.wkt import HEADER_START

# A mapper takes the name of the text column and returns an array-of-structs column with the line's geometries and
# their attributes. An empty array skips the line (e.g. a header); null rejects it as malformed.
Mapper = Callable[[str], Column]


def parse_mapped(lines: DataFrame, mapper: Mapper, numbered: bool = True) -> Parsed:
    """Apply a mapper to every line, adding the bounding boxes that joins need to ``rings`` and ``path`` geometries.

    If ``numbered``, add each geometry's index within its line as ``piece``, unless the mapper provides that column.
    """
    mapped_df = with_column_once(lines, "_found", mapper("line_text")).filter(
        "_found IS NULL OR size(_found) > 0"
    )
    reason_expr = "IF(_found IS NULL, 'rejected', NULL) AS reason"
    df = mapped_df.selectExpr(
        *LINE_COLUMNS, reason_expr, "posexplode_outer(_found) AS (_piece, _one)"
    )
    df = df.selectExpr("* EXCEPT (_one)", "_one.*")
    if numbered and "piece" not in df.columns:
        df = df.withColumnRenamed("_piece", "piece")
    for column, vertices_expr in (("rings", "flatten(rings)"), ("path", "path")):
        if column in df.columns and "minx" not in df.columns:
            df = df.selectExpr("*", *Box.around(vertices_expr).columns())
    return Parsed(df.drop("_piece"))


def read_mapped(spark: SparkSession, source: Source, mapper: Mapper) -> DataFrame:
    """Return one row per mapped geometry, with the ``line_id`` and ``file_name`` of its input line."""
    return parse_mapped(read_lines(spark, source), mapper, numbered=False).shapes(
        source.on_bad
    )


def python_mapper(parse_fn: Callable[[str], Iterable[tuple]], schema: str) -> Mapper:
    """Wrap a Python function as a UDF mapper, for layouts that SQL expressions cannot parse.

    ``schema`` describes the tuples that ``parse_fn`` yields, e.g. ``"x double, y double"``. The function can reject a
    line by raising ``ValueError``.
    """

    def parse_or_none(line: str) -> list[tuple] | None:
        try:
            return list(parse_fn(line))
        except ValueError:
            return None

    return F.udf(parse_or_none, f"array<struct<{schema}>>", useArrow=True)


def wkt_payload_mapper(line: str) -> Column:
    """Map ``WKT;payload`` to its polygons, each with a ``piece`` index and the payload. Headers are skipped."""
    rings_expr = f"transform(_polygon, _ring -> {vertices.coords_to_vertices('_ring')})"
    polygons_expr = f"transform(_numbers, (_polygon, _at) -> struct(_at AS piece, _payload AS payload, {rings_expr} AS rings))"
    parse_expr = let(
        f"CASE WHEN _payload IS NOT NULL AND {wkt.has_valid_coordinates('_numbers')} THEN {polygons_expr} END",
        _fields=text.split_fields(line, ";"),
        _payload=text.parse_int("element_at(_fields, -1)"),
        _numbers=wkt.parse_coordinates("_fields[0]"),
    )
    return F.expr(f"IF(startswith({line}, '{HEADER_START}'), array(), {parse_expr})")


def labelled_box_mapper(line: str) -> Column:
    """Map ``x1,y1,x2,y2,...`` to a rectangle, using any trailing fields as its ``label``."""
    box_fields = ", ".join(Box.between(*(f"_numbers[{i}]" for i in range(4))).columns())
    labelled_box = f"array(struct(nullif(array_join(slice(_fields, 5, size(_fields)), ','), '') AS label, {box_fields}))"
    parse_expr = f"CASE WHEN size(_fields) >= 4 AND {text.all_finite('_numbers')} THEN {labelled_box} END"
    return F.expr(
        let(
            parse_expr,
            _fields=text.split_fields(line, ","),
            _numbers=text.parse_doubles("slice(_fields, 1, 4)"),
        )
    )


def segment_mapper(line: str) -> Column:
    """Map a comma-separated path to its edges of nonzero length, each with its start vertex index as ``seq``."""
    edge = Edge.named("_edge.")
    segment = f"struct(_at AS seq, {', '.join(edge.columns())})"
    segments = f"transform({vertices.edges('_path')}, (_edge, _at) -> {segment})"
    nonzero_segments = f"filter({segments}, _edge -> {edge.has_length()})"
    is_valid_path = f"{text.all_finite('_numbers')} AND size(_numbers) % 2 = 0 AND size(_numbers) >= 4"
    parse_expr = f"CASE WHEN {is_valid_path} THEN {let(nonzero_segments, _path=vertices.coords_to_vertices('_numbers'))} END"
    return F.expr(
        let(parse_expr, _numbers=text.parse_doubles(text.split_fields(line, ",")))
    )
