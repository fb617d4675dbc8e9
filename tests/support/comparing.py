"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def covers_queries(*queries: Callable) -> pytest.MarkDecorator:
    """Mark a test to run for each of the given queries, with the query's result in the ``rows`` fixture."""
    return pytest.mark.checks.with_args(*queries)


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 0.0,
) -> None:
    """Assert that the rows are equal, ignoring order.

    Floats may differ by the relative ``tolerance``; all other values must match exactly.
    """

    def sort_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    def values_match(left, right) -> bool:
        use_tolerance = tolerance and isinstance(left, float) and right is not None
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-6)
            if use_tolerance
            else left == right
        )

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row!r:.400}, expected {expected_row!r:.400}"
    assert len(actual) == len(expected)
