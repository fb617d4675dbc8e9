"""Parse fields and numbers from delimited text. These expressions never raise on malformed input."""

import re

from planara.functions.literals import Sql, string

# Java regexes. Possessive quantifiers keep matching linear and avoid stack overflows, regardless of line length.
BLANKS = r"[ \t]*+"
NUMBER_CHARACTERS = r"-+.0-9eE"


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether the entire text matches a Java regex."""
    anchored_pattern = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {string(anchored_pattern)})"


def is_blank(text: Sql) -> Sql:
    """Check whether the text is empty or contains only spaces and tabs."""
    return matches(text, BLANKS)


def trim_blanks(text: Sql) -> Sql:
    """Remove spaces and tabs from both ends."""
    return rf"trim(BOTH ' \t' FROM {text})"


def split_fields(line: Sql, separator: str) -> Sql:
    """Split on every separator, with no quote handling, and drop trailing empty fields."""
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    sep_literal = string(separator)
    trimmed = f"IF(endswith({line}, {sep_literal}), trim(TRAILING {sep_literal} FROM {line}), {line})"
    return f"split({trimmed}, {string(re.escape(separator))})"


def parse_doubles(texts: Sql) -> Sql:
    """Parse an array of decimal strings; validate the result with :func:`all_finite`.

    Restricting the character set rejects the other formats that a cast would accept (``NaN``, ``1f``, hex).
    """
    has_valid_chars = matches(
        f"array_join({texts}, '')", rf"[{NUMBER_CHARACTERS} \t]*+"
    )
    return f"CASE WHEN {has_valid_chars} THEN try_cast({texts} AS ARRAY<DOUBLE>) END"


def all_finite(values: Sql) -> Sql:
    """Check that an array is not null and contains no nulls or infinities."""
    has_infinity = f"array_contains({values}, double('inf')) OR array_contains({values}, double('-inf'))"
    return f"(({has_infinity}) IS FALSE)"


def parse_int(text: Sql) -> Sql:
    """Parse a 32-bit integer with an optional sign and surrounding spaces or tabs; return null for anything else."""
    return f"CASE WHEN {matches(text, f'{BLANKS}[-+]?[0-9]++{BLANKS}')} THEN try_cast({text} AS INT) END"
