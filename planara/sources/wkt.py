"""Parse WKT polygons from delimited lines with a payload, or from a DataFrame column."""

from pyspark.sql import DataFrame

from planara.functions import text, wkt
from planara.functions.boxes import Box
from planara.functions.literals import Sql
from planara.functions.vertices import coords_to_vertices
from planara.plans.frames import with_column_once
from planara.sources.lines import LINE_COLUMNS, Parsed

# Any line with this prefix is treated as a header, regardless of its position in the file.
HEADER_START = "WKT"


def parse_wkt_lines(lines: DataFrame, separator: str = ";", offset: int = 0) -> Parsed:
    """Parse lines with a POLYGON or MULTIPOLYGON after ``offset`` fields and an integer ``payload`` in the last field.

    Each polygon produces one row with its ``piece`` index and the line's payload.
    """
    fields_df = lines.selectExpr(
        *LINE_COLUMNS, f"{text.split_fields('line_text', separator)} AS fields"
    ).selectExpr(
        *LINE_COLUMNS,
        f"get(fields, {offset}) AS wkt",
        f"CASE WHEN size(fields) > {offset + 1} THEN {text.parse_int('element_at(fields, -1)')} END AS payload",
    )
    reason_expr = f"""CASE
        WHEN startswith(line_text, '{HEADER_START}') THEN 'header'
        WHEN payload IS NULL THEN IF({text.is_blank("line_text")}, 'blank', 'payload')
        WHEN {wkt.has_valid_coordinates("coordinates")} THEN NULL
        WHEN {wkt.geometry_type("wkt")} IN ('POLYGON', 'MULTIPOLYGON') THEN 'geometry'
        ELSE 'type' END"""
    validated_df = with_column_once(
        with_column_once(fields_df, "coordinates", wkt.parse_coordinates("wkt")),
        "reason",
        reason_expr,
    )
    return Parsed(_explode_pieces(validated_df.drop("wkt"), "reason IS NULL"))


def check_wkt(
    df: DataFrame, split_multipolygons: bool = True, fail_on_unsupported: bool = False
) -> DataFrame:
    """Replace the ``wkt`` column with parsed polygons, adding a ``geom_type`` and validation ``status`` to every row.

    The status is ``missing``, ``unsupported``, ``malformed`` or ``ok``; only ``ok`` rows have a geometry.
    Multipolygons are exploded to one row per ``piece``, or treated as unsupported if ``split_multipolygons`` is false.
    """
    supported_types = (
        "'POLYGON', 'MULTIPOLYGON'" if split_multipolygons else "'POLYGON'"
    )
    unsupported_expr = (
        "raise_error(concat('unsupported geometry: ', wkt))"
        if fail_on_unsupported
        else "'unsupported'"
    )
    status_expr = f"""CASE
        WHEN geom_type IN ({supported_types}) THEN IF({wkt.has_valid_coordinates("coordinates")}, 'ok', 'malformed')
        WHEN wkt IS NULL OR {text.is_blank("wkt")} THEN 'missing'
        ELSE {unsupported_expr} END"""
    typed_df = df.selectExpr("*", f"{wkt.geometry_type('wkt')} AS geom_type")
    validated_df = with_column_once(
        with_column_once(typed_df, "coordinates", wkt.parse_coordinates("wkt")),
        "status",
        status_expr,
    )
    return _explode_pieces(validated_df.drop("wkt"), "status = 'ok'")


def from_wkt(df: DataFrame) -> DataFrame:
    """Replace the ``wkt`` column with one polygon row per ``piece``, dropping rows without a valid polygon."""
    valid_df = with_column_once(df, "coordinates", wkt.parse_coordinates("wkt")).filter(
        wkt.has_valid_coordinates("coordinates")
    )
    return _explode_pieces(valid_df.drop("wkt"), "true")


def _explode_pieces(df: DataFrame, is_valid: Sql) -> DataFrame:
    polygons_expr = f"transform(coordinates, _piece -> transform(_piece, _ring -> {coords_to_vertices('_ring')}))"
    exploded_df = df.selectExpr(
        "* EXCEPT (coordinates)",
        f"posexplode_outer(CASE WHEN {is_valid} THEN {polygons_expr} END) AS (piece, rings)",
    )
    return exploded_df.selectExpr("*", *Box.around("flatten(rings)").columns())
