"""Helpers for formatting Python values as SQL literals."""

from collections.abc import Iterable, Sequence

Sql = str


def double(value: float) -> Sql:
    """Format a finite value as a double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def doubles(values: Iterable[float]) -> Sql:
    """Format values as an ``ARRAY<DOUBLE>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(double, values))}) AS ARRAY<DOUBLE>)"


def inline_int_rows(rows: Iterable[Sequence[int]], *column_names: str) -> Sql:
    """Build an ``inline`` generator that cross joins each input row with the given rows of integer columns."""
    structs = (
        ", ".join(
            f"{value}L AS {name}" for value, name in zip(row, column_names, strict=True)
        )
        for row in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def is_in(value: Sql, integers: Iterable[int]) -> Sql:
    """Build an ``IN`` predicate that can be pushed down to Parquet scans. An empty list matches no rows."""
    return f"{value} IN ({', '.join(map(str, integers)) or 'NULL'})"


def string(value: str) -> Sql:
    """Format a string as a quoted SQL literal, escaping backslashes and single quotes."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
