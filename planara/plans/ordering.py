"""Ordered operations on skewed data, where one key may have too many rows to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.plans.frames import named
from planara.plans.shares import repartition_by_size, partition_count, ensure_measured
from planara.plans.sizes import row_bytes
from planara.plans.skew import lookup, measure
from planara.plans.staging import stage
from planara.session import broadcast_limit, task_bytes

# The boundary table has at most one row per boundary between range partitions.
_BOUNDARY_TABLE_BYTES = 64 << 20
# Keys no larger than this fraction of the target partition size are not split.
_SMALL_KEY_FRACTION = 1 / 8
# Hash partitioning unsplit keys is less even than range partitioning, so scale their size estimate by this factor.
_UNSPLIT_KEY_HEADROOM = 1.5


def in_runs(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``key`` and ``order_by`` into chunks of similar row count, numbered in the ``run`` column.

    The number of chunks grows with the input, so their size stays bounded. Large inputs are returned with one
    partition per chunk, so operations grouped by ``run`` need no further shuffle.
    """
    df, n_bytes = ensure_measured(df)
    n_chunks = partition_count(df.sparkSession, n_bytes)
    ranged_df = (
        df.repartitionByRange(n_chunks, key, *order_by)
        if n_chunks
        else df.repartitionByRange(key, *order_by)
    )
    chunked_df = stage(ranged_df.withColumn("run", F.spark_partition_id()))
    return chunked_df.repartitionById(n_chunks, "run") if n_chunks else chunked_df


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add a ``previous`` column with the lag of ``value_col`` within each key, null for the key's first row.

    Rows of small keys are shuffled once. Only skewed or null keys are split into chunks, which costs extra shuffles.
    """
    spark, (df, n_bytes) = df.sparkSession, ensure_measured(df)
    key_sizes = df.groupBy(key).agg(*named(_bytes=f"sum({row_bytes(df.schema)})"))
    skewed_keys = measure(
        key_sizes.filter(f"_bytes > {_SMALL_KEY_FRACTION * task_bytes(spark)}")
    )
    flagged_df = lookup(df, skewed_keys, [key], "left")
    is_skewed = f"(_bytes IS NOT NULL OR {key} IS NULL)"
    if skewed_keys.n_bytes > broadcast_limit(spark):
        flagged_df = stage(flagged_df)
    unskewed_df = repartition_by_size(
        flagged_df.filter(f"NOT {is_skewed}").drop("_bytes"),
        [key],
        _UNSPLIT_KEY_HEADROOM * n_bytes,
    )
    unskewed_df = unskewed_df.selectExpr(
        "*",
        f"lag({value_col}) OVER (PARTITION BY {key} ORDER BY {', '.join(order_by)}) AS previous",
    )
    return unskewed_df.unionByName(
        _with_previous_chunked(
            flagged_df.filter(is_skewed).drop("_bytes"), key, order_by, value_col
        )
    )


def _with_previous_chunked(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the lag within each chunk, carrying each key's last row over to the next chunk."""
    chunked_df = in_runs(df, key, order_by)
    row_struct = f"struct({', '.join(order_by)}, {value_col})"
    last_rows = chunked_df.groupBy(key, "run").agg(*named(last=f"max({row_struct})"))
    boundary_df = last_rows.selectExpr(
        key, "run", f"lag(last) OVER (PARTITION BY {key} ORDER BY run) AS _passed"
    )
    joined_df = lookup(
        chunked_df,
        boundary_df.filter("_passed IS NOT NULL"),
        [key, "run"],
        "left",
        most_bytes=_BOUNDARY_TABLE_BYTES,
    )
    lag_in_chunk = f"lag({row_struct}) OVER (PARTITION BY {key}, run ORDER BY {', '.join(order_by)})"
    return joined_df.selectExpr(
        *df.columns, f"coalesce({lag_in_chunk}, _passed).{value_col} AS previous"
    )
