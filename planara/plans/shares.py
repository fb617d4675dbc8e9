"""Size-based repartitioning that scales the partition count with the data to keep partition sizes bounded.

Spark never exceeds the session's shuffle partition count, and coalesces partitions by their compressed size. A task
that aggregates or sorts its partition would therefore need more and more memory as the input grows.
"""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from planara.plans.skew import Measured, measure
from planara.plans.staging import mark_recomputable, store
from planara.session import task_bytes

# Sizes of DataFrames already partitioned on some of their columns into bounded partitions, or small enough for one.
_partitioned_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
# Maps each projection of a staged table to the size of the full table.
_projection_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def partition_count(spark: SparkSession, n_bytes: float) -> int | None:
    """Return the partition count for ``n_bytes`` as a multiple of the core count, or None if one partition suffices."""
    min_partitions = n_bytes / task_bytes(spark)
    n_cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_partitions / n_cores) * n_cores if min_partitions > 1 else None


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], n_bytes: float
) -> DataFrame:
    """Repartition data of a known size by ``keys``. Grouping by the keys or a superset then reuses the partitioning."""
    n_partitions = partition_count(df.sparkSession, n_bytes)
    return df.repartition(n_partitions, *keys) if n_partitions else df


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` in bounded partitions. The input is read twice, so it should be staged or cheap."""
    if df.isStreaming:
        return df.dropDuplicates(list(keys))
    n_bytes = measure(mark_recomputable(df)).n_bytes
    deduplicated_df = repartition_by_size(df, keys, n_bytes).dropDuplicates(list(keys))
    _partitioned_sizes[deduplicated_df] = n_bytes
    return deduplicated_df


def ensure_measured(df: DataFrame) -> Measured:
    """Return the DataFrame with its size, staging and measuring it only if the size is not already known."""
    return (
        Measured(df, _partitioned_sizes[df])
        if df in _partitioned_sizes
        else measure(df)
    )


def project_columns(table: Measured, *columns: str) -> DataFrame:
    """Select columns but record the full table's size: join fan-out is unchanged, so parallelism should be too."""
    projected_df = table.rows.select(*columns)
    _projection_sizes[projected_df] = table.n_bytes
    return projected_df


def measure_unprojected(df: DataFrame) -> Measured:
    """Like :func:`measure`, but a result of :func:`project_columns` reports its source table's size without a scan."""
    return (
        Measured(df, _projection_sizes[df]) if df in _projection_sizes else measure(df)
    )


def ensure_partitioned(df: DataFrame) -> DataFrame:
    """Repartition into bounded partitions for grouping by all columns, unless already partitioned or streaming."""
    if df not in _partitioned_sizes and not df.isStreaming:
        staged_df, n_bytes = measure(df)
        df = repartition_by_size(staged_df, df.columns, n_bytes)
        _partitioned_sizes[df] = n_bytes
    return df


def store_and_repartition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize data of unpredictable size, such as join output, and repartition it by its measured size."""
    stored_df, n_bytes = measure(store(df))
    return repartition_by_size(stored_df, keys, n_bytes)
