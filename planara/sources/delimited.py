"""Parse points, rectangles, paths and polygons from delimited coordinates, one geometry per line."""

from pyspark.sql import DataFrame

from planara.functions import text
from planara.functions.boxes import Box
from planara.functions.literals import string
from planara.functions.vertices import is_closed, coords_to_vertices
from planara.plans.frames import with_column_once
from planara.sources.lines import LINE_COLUMNS, Parsed

_CHECKED_COLUMNS = (*LINE_COLUMNS, "reason")


def parse_points(lines: DataFrame, separator: str = ",", offset: int = 0) -> Parsed:
    """Parse ``x, y`` after skipping ``offset`` fields. Trailing fields are preserved in ``rest``."""
    rest_expr = f"nullif(array_join(slice(fields, {offset + 3}, size(fields)), {string(separator)}), '')"
    validated_df = _read_numbers(lines, separator, offset, fewest=2, whole_line=False)
    return Parsed(
        validated_df.selectExpr(
            *_CHECKED_COLUMNS,
            "numbers[0] AS x",
            "numbers[1] AS y",
            f"{rest_expr} AS rest",
        )
    )


def parse_rectangles(lines: DataFrame, separator: str = ",", offset: int = 0) -> Parsed:
    """Parse any two opposite corners after skipping ``offset`` fields. Trailing fields are ignored."""
    box = Box.between(*(f"numbers[{i}]" for i in range(4)))
    validated_df = _read_numbers(lines, separator, offset, fewest=4, whole_line=False)
    return Parsed(validated_df.selectExpr(*_CHECKED_COLUMNS, *box.columns()))


def parse_paths(lines: DataFrame, separator: str = ",", offset: int = 0) -> Parsed:
    """Parse ``x1, y1, x2, y2, ...`` as a linestring with at least two vertices."""
    validated_df = with_column_once(
        _read_numbers(lines, separator, offset, fewest=4, whole_line=True),
        "path",
        coords_to_vertices("numbers"),
    )
    return Parsed(
        validated_df.selectExpr(
            *_CHECKED_COLUMNS, "path", *Box.around("path").columns()
        )
    )


def parse_polygons(lines: DataFrame, separator: str = ",", offset: int = 0) -> Parsed:
    """Parse ``x1, y1, x2, y2, ...`` as a single ring.

    Open rings are closed and flagged with ``was_open``. A ring must have at least four vertices once closed.
    """
    min_fields_expr = "IF(slice(numbers, 1, 2) = slice(numbers, -2, 2), 8, 6)"
    validated_df = with_column_once(
        _read_numbers(lines, separator, offset, min_fields_expr, whole_line=True),
        "ring",
        coords_to_vertices("numbers"),
    )
    rings_expr = f"CASE WHEN reason IS NULL THEN array(IF({is_closed('ring')}, ring, concat(ring, slice(ring, 1, 1)))) END"
    columns = [
        f"NOT {is_closed('ring')} AS was_open",
        f"{rings_expr} AS rings",
        *Box.around("ring").columns(),
    ]
    return Parsed(validated_df.selectExpr(*_CHECKED_COLUMNS, *columns))


def _read_numbers(
    lines: DataFrame, separator: str, offset: int, fewest: int | str, whole_line: bool
) -> DataFrame:
    """Split each line into ``fields`` and add either its parsed ``numbers`` or a rejection ``reason``."""
    if offset < 0:
        raise ValueError("the offset must not be negative")
    fields_df = lines.selectExpr(
        *LINE_COLUMNS, f"{text.split_fields('line_text', separator)} AS fields"
    )
    coord_fields = (
        f"slice(fields, {offset + 1}, {'size(fields)' if whole_line else fewest})"
    )
    reason_expr = f"""CASE
        WHEN size(fields) - {offset} < {fewest} THEN 'short'
        WHEN NOT {text.all_finite("numbers")} THEN 'not_number'
        WHEN size(numbers) % 2 = 1 THEN 'unpaired' END"""
    validated_df = with_column_once(
        with_column_once(fields_df, "numbers", text.parse_doubles(coord_fields)),
        "reason",
        reason_expr,
    )
    return validated_df.selectExpr(
        *_CHECKED_COLUMNS,
        "fields",
        "CASE WHEN reason IS NULL THEN numbers END AS numbers",
    )
