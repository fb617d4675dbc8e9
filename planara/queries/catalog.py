"""Registry of built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from planara.queries import (
    grids,
    joins,
    loading,
    maps,
    predictions,
    reports,
    shapes,
    streams,
)
from planara.sinks.tables import write_table


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            joins,
            maps,
            shapes,
            reports,
            grids,
            streams,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on the standard tables in ``folder``, optionally writing to ``<output>/result``."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, folder)
    return write_table(result, f"{output}/result") if output else result
