"""DuckDB reference SQL for selected queries, written independently of the Spark code in order to test it.

Each statement expects the standard tables to be registered as views with the same names.
"""

from importlib.resources import files


def with_collections(query: str) -> str:
    """Build a complete statement by prepending the definitions in ``collections.sql`` to a query."""
    return f"{_read_sql('collections')}\nSELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load the complete SQL statement for the named query."""
    return with_collections(_read_sql(name))


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
