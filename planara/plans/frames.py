"""Small helpers for composing DataFrames from SQL expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planara.functions.literals import Sql


def named(**expressions: Sql) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def with_column_once(df: DataFrame, name: str, value: Sql | Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row.

    Predicate pushdown moves a filter below a plain projection and inlines the expression at every column reference.
    An inlined lambda would also disable codegen for earlier filters. Wrapping the column in a generator prevents this.
    """
    computed_df = df.withColumn(
        "_bound", F.expr(value) if isinstance(value, str) else value
    )
    return computed_df.selectExpr(
        "* EXCEPT (_bound)", f"explode(array(_bound)) AS {name}"
    )


def let(result: Sql, **bindings: Sql) -> Sql:
    """Build a SQL let expression. Each binding is evaluated once per row and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
