"""Joins and rankings that stay balanced under key skew."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from planara.functions.literals import Sql
from planara.plans.frames import named
from planara.plans.sizes import row_bytes
from planara.plans.staging import stage, stage_measured
from planara.session import broadcast_limit, task_rows

SALTS = ("_left_salt", "_right_salt")

# A skewed-key table up to this size is broadcast regardless of session settings. Larger ones use Spark's skew join.
_SPLIT_TABLE_BYTES = 16 << 20
_SAMPLED_ROWS_PER_TASK = 2_500
# Shuffling a row costs about as much as comparing this many pairs.
_COMPARISONS_PER_ROW = 40
# Splitting a key any further would replicate more rows without adding parallelism.
_SPLITS_PER_PARTITION = 16


class Measured(NamedTuple):
    """A staged table and an upper bound on its size in memory."""

    rows: DataFrame
    n_bytes: int


def measure(table: DataFrame) -> Measured:
    """Stage a table and estimate its size so it can be reused across lookups."""
    staged_df, metrics = stage_measured(
        table, n_bytes=f"sum({row_bytes(table.schema)})"
    )
    return Measured(staged_df, metrics["n_bytes"] or 0)


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    condition: Sql = "true",
    most_bytes: int | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if its measured size allows and a salted join otherwise.

    The broadcast threshold is ``most_bytes``, which defaults to the session's limit.
    """
    table = table if isinstance(table, Measured) else measure(table)
    if table.n_bytes <= (
        broadcast_limit(rows.sparkSession) if most_bytes is None else most_bytes
    ):
        return _join(rows, table.rows, keys, how, condition, "broadcast")
    return salted_join(stage(rows), table.rows, keys, how, condition).drop(*SALTS)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Sql = "true",
    n_tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts skewed keys to spread them across tasks.

    A skewed key's rows are split into salt buckets on each side, and each left bucket joins each right bucket once.
    Only inner joins split the right side; in left, semi and anti joins each left row sees all of its matches.
    Both sides are read twice, so they should be staged or cheap. Without ``n_tasks``, Spark picks the partition count.

    If any key was salted, the result keeps the :data:`SALTS`: grouping by them and the keys needs no further shuffle.
    """
    skewed_keys = _find_skewed_keys(left, right, keys, split_right=how == "inner")
    if skewed_keys is not None:
        left = _add_salt(left, skewed_keys, keys, "left", "right")
        right = _add_salt(right, skewed_keys, keys, "right", "left")
        keys = [*keys, *SALTS]
    if n_tasks:
        left = left.repartition(n_tasks, *keys)
        right = right.repartition(n_tasks, *keys)
    return _join(left, right, keys, how, condition, "merge")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sql, limit: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Spark also applies the limit before the shuffle."""
    ranked_df = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank}",
    )
    return ranked_df.filter(f"{rank} <= {limit}")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Sql,
    strategy: str,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    right = right.withColumnsRenamed(key_aliases).hint(strategy)
    return left.join(right, F.expr(f"{key_condition} AND ({condition})"), how).drop(
        *key_aliases.values()
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], split_right: bool
) -> DataFrame | None:
    """Return the keys with too many rows or pairs for one task and their bucket counts per side, or None if none.

    Counts are estimated from a sample. They affect only partitioning, never the join result.
    """
    spark = left.sparkSession
    max_rows = task_rows(spark)
    max_pairs = max_rows * _COMPARISONS_PER_ROW
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / max_rows)
    left_sample = (
        left.select(*keys).sample(fraction, seed=1).selectExpr("*", "true AS _is_left")
    )
    right_sample = (
        right.select(*keys)
        .sample(fraction, seed=2)
        .selectExpr("*", "false AS _is_left")
    )
    max_splits = _SPLITS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_splits = f"least(greatest(_left / {max_rows}, _right / {max_rows}, _left * _right / {max_pairs}), {max_splits})"
    # Equal bucket sizes on both sides minimize row replication.
    right_splits = "sqrt(_parts * _right / greatest(_left, 1))" if split_right else "1"
    skewed_keys = measure(
        left_sample.unionByName(right_sample)
        .groupBy(*keys)
        .agg(
            *named(
                _left=f"count_if(_is_left) / {fraction}D",
                _right=f"count_if(NOT _is_left) / {fraction}D",
            )
        )
        .selectExpr("*", f"{n_splits} AS _parts")
        .filter("_parts > 1")
        .selectExpr(
            "*",
            f"int(ceil(least(greatest({right_splits}, 1), _parts))) AS _right_parts",
        )
        .selectExpr(
            *keys, "int(ceil(_parts / _right_parts)) AS _left_parts", "_right_parts"
        )
    )
    if not skewed_keys.n_bytes:
        return None
    return skewed_keys.rows.hint(
        "broadcast" if skewed_keys.n_bytes <= _SPLIT_TABLE_BYTES else "merge"
    )


def _add_salt(
    rows: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    side: str,
    other_side: str,
) -> DataFrame:
    """Salt rows and replicate them for each of the other side's salts.

    The salt is a hash of the row's values, so it is deterministic across task retries.
    """
    hash_cols = ", ".join(
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    )
    return rows.join(skewed_keys, list(keys), "left").selectExpr(
        *(f"`{name}`" for name in rows.columns),
        f"int(pmod(xxhash64({hash_cols or 0}), coalesce(_{side}_parts, 1))) AS _{side}_salt",
        f"explode(sequence(0, coalesce(_{other_side}_parts, 1) - 1)) AS _{other_side}_salt",
    )
