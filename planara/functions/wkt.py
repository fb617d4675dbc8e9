"""SQL expressions for parsing and serializing well-known text (WKT)."""

from planara.functions.literals import Sql, string
from planara.functions.text import BLANKS, NUMBER_CHARACTERS, all_finite, matches

_NUMBER = f"[{NUMBER_CHARACTERS}]++"
_VERTEX = rf"{BLANKS}{_NUMBER}[ \t]++{_NUMBER}{BLANKS}"
_RING = rf"{BLANKS}\({_VERTEX}(?:,{_VERTEX}){{3,}}+\){BLANKS}"
_POLYGON = rf"{BLANKS}\({_RING}(?:,{_RING})*+\){BLANKS}"
_POLYGONAL = rf"{BLANKS}(?:(?i:POLYGON){_POLYGON}|(?i:MULTIPOLYGON){BLANKS}\({_POLYGON}(?:,{_POLYGON})*+\){BLANKS})"
_POLYGON_SEPARATOR = rf"\){BLANKS}\){BLANKS},"
_MULTI_PREFIX = f"^{BLANKS}[Mm]"


def geometry_type(wkt: Sql) -> Sql:
    """Extract the leading geometry type keyword in upper case, or null if there is none."""
    return (
        f"nullif(upper(regexp_extract({wkt}, {string(f'^{BLANKS}([A-Za-z]*+)')})), '')"
    )


def parse_coordinates(wkt: Sql) -> Sql:
    """Parse a POLYGON or MULTIPOLYGON into coordinate arrays nested by polygon and ring.

    Validate the result with :func:`has_valid_coordinates`.
    """
    # The regex validates the structure first, so splitting on single characters is enough from then on.
    space_delimited = (
        r"replace(replace(substring_index(_ring, '(', -1), ',', ' '), '\t', ' ')"
    )
    ring_coords = (
        f"try_cast(array_remove(split({space_delimited}, ' '), '') AS ARRAY<DOUBLE>)"
    )
    ring_texts = r"filter(split(_piece, '\\)'), _text -> contains(_text, '('))"
    polygon_texts = f"IF({wkt} RLIKE {string(_MULTI_PREFIX)}, split({wkt}, {string(_POLYGON_SEPARATOR)}), array({wkt}))"
    polygons = f"transform({polygon_texts}, _piece -> transform({ring_texts}, _ring -> {ring_coords}))"
    return f"CASE WHEN {matches(wkt, _POLYGONAL)} THEN {polygons} END"


def has_valid_coordinates(polygons: Sql) -> Sql:
    """Check that the output of :func:`parse_coordinates` contains only finite numbers and closed rings."""
    is_closed = "slice(_ring, 1, 2) = slice(_ring, -2, 2)"
    return f"(forall(flatten({polygons}), _ring -> {all_finite('_ring')} AND {is_closed}) IS TRUE)"


def _format_list(items: Sql, lambda_var: str, item_expr: Sql) -> Sql:
    return f"concat('(', array_join(transform({items}, {lambda_var} -> {item_expr}), ', '), ')')"


def _format_vertices(vertices: Sql) -> Sql:
    return _format_list(
        vertices, "_vertex", "concat(string(_vertex.x), ' ', string(_vertex.y))"
    )


def _format_rings(rings: Sql) -> Sql:
    return _format_list(rings, "_ring", _format_vertices("_ring"))


def point_text(x: Sql = "x", y: Sql = "y") -> Sql:
    """Serialize a point as POINT WKT. As with the other serializers, every double round-trips exactly."""
    return f"concat('POINT (', string({x}), ' ', string({y}), ')')"


def path_text(path: Sql = "path") -> Sql:
    """Serialize a path as LINESTRING WKT."""
    return f"concat('LINESTRING ', {_format_vertices(path)})"


def polygon_text(rings: Sql = "rings") -> Sql:
    """Serialize rings as POLYGON WKT, preserving ring and vertex order."""
    return f"concat('POLYGON ', {_format_rings(rings)})"


def to_multipolygon_wkt(polygons: Sql) -> Sql:
    """Serialize polygons as MULTIPOLYGON WKT, or null if there are none."""
    wkt = f"concat('MULTIPOLYGON ', {_format_list(polygons, '_piece', _format_rings('_piece'))})"
    return f"CASE WHEN size({polygons}) > 0 THEN {wkt} END"


def to_polygonal_wkt(polygons: Sql) -> Sql:
    """Serialize a single polygon as POLYGON WKT and several as MULTIPOLYGON WKT, or null if there are none."""
    return f"IF(size({polygons}) = 1, {polygon_text(f'{polygons}[0]')}, {to_multipolygon_wkt(polygons)})"
