"""Helpers for adding columns to DataFrames with arbitrary schemas, and builders for row-level SQL expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planara.functions.literals import Sql
from planara.plans.frames import let

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 256


def quote_identifier(name: str) -> Sql:
    return "`" + name.replace("`", "``") + "`"


def text_or_empty(col_name: str) -> Sql:
    """Build SQL that casts a column to string and replaces nulls with empty strings."""
    return f"coalesce(string({quote_identifier(col_name)}), '')"


def hash128(*values: Sql) -> Sql:
    """Build a null-safe 128-bit hash of the values for use as a join key."""
    parts = ", ".join(f"coalesce(md5(string({value})), '-')" for value in values)
    return f"unhex(md5(concat({parts})))"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. A generator ensures it is evaluated once, however often they are referenced."""
    generator = F.inline(F.array(struct_col))
    added_cols = docs.select(generator).columns
    return docs.select("*", generator).drop(
        *(
            docs[quote_identifier(name)]
            for name in docs.columns
            if name.lower() in added_cols
        )
    )


def stash_columns(docs: DataFrame, **working_cols: Sql) -> DataFrame:
    """Add working columns and give the input columns placeholder names until :func:`restore_columns` is called."""
    stashed_names = (f"_given_{i}" for i in range(len(docs.columns)))
    return docs.selectExpr(
        "*", *(f"({expr}) AS {name}" for name, expr in working_cols.items())
    ).toDF(*stashed_names, *working_cols)


def restore_columns(
    stashed_df: DataFrame, docs: DataFrame, *added_cols: str
) -> DataFrame:
    """Select the stashed columns of ``docs`` under their original names, followed by ``added_cols``."""
    original_cols = (
        F.col(f"_given_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    )
    return stashed_df.select(*original_cols, *added_cols)


def restore_columns_with_updates(
    stashed_df: DataFrame, docs: DataFrame, updates: Mapping[str, Sql]
) -> DataFrame:
    """Restore the stashed columns of ``docs``, overwriting each value with its update where that is not null."""
    exprs = (
        f"coalesce({updates.get(name, 'NULL')}, _given_{i})"
        for i, name in enumerate(docs.columns)
    )
    return stashed_df.selectExpr(*exprs).toDF(*docs.columns)


def array_scan(items: Sql, initial: Sql, merge: Sql) -> Sql:
    """Build a prefix scan over an array, returning ``initial`` and every intermediate result of the fold.

    ``merge`` combines the accumulator ``so_far`` with the element ``item``. Appending copies the array, so results are
    accumulated in blocks.
    """
    append_expr = (
        "array_append(results, " + let(merge, so_far="element_at(results, -1)") + ")"
    )
    block_scan = f"""aggregate(
        slice({items}, block * {_SCAN_BLOCK_SIZE} + 1, {_SCAN_BLOCK_SIZE}),
        array(element_at(element_at(blocks, -1), -1)),
        (results, item) -> {append_expr})"""
    return f"""flatten(aggregate(
        sequence(0, int(size({items}) div {_SCAN_BLOCK_SIZE})),
        array(array({initial})),
        (blocks, block) -> array_append(blocks, slice({block_scan}, 2, {_SCAN_BLOCK_SIZE}))))"""
