"""Full-overwrite table writers. Rerunning a job replaces its output, so rows are never duplicated."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession

from planara.files import HadoopFileSystem
from planara.functions.literals import Sql
from planara.plans.frames import named

# Schema sidecar file: an empty partitioned table has no Parquet files to infer the schema from.
_COLUMNS_FILE = "_columns"


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites this library's previous output at ``path``, but never unrelated data."""
    HadoopFileSystem(df.sparkSession).claim(path)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    df: DataFrame, path: str, folders: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads the written files.

    If partition columns are given in ``folders``, each partition gets a few evenly sized files sorted by ``order``.
    """
    output_df = (
        df.hint("rebalance", *folders).sortWithinPartitions(*folders, *order)
        if folders
        else df
    )
    return write_without_shuffle(output_df, path, folders)


def write_without_shuffle(
    df: DataFrame, path: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`write_table`, but preserve the input's partitioning and row order."""
    overwrite_writer(df, path).partitionBy(*folders).parquet(path)
    if folders:
        HadoopFileSystem(df.sparkSession).write(
            f"{path}/{_COLUMNS_FILE}", [df.schema.toNullable().toDDL().encode()]
        )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned table using its stored schema, which also works for empty tables."""
    return spark.read.schema(
        HadoopFileSystem(spark).read(f"{path}/{_COLUMNS_FILE}").decode()
    ).parquet(path)


def write_with_metrics(df: DataFrame, path: str, **aggregates: Sql) -> dict[str, Any]:
    """Write a table and compute aggregates over it in the same pass."""
    observation = Observation()
    overwrite_writer(df.observe(observation, *named(**aggregates)), path).parquet(path)
    return observation.get


def write_wkt_files(df: DataFrame, output_dir: str) -> None:
    """Write ``wkt`` and ``payload`` as semicolon-delimited files with a header, readable with the WKT layout."""
    overwrite_writer(df.selectExpr("wkt AS WKT", "payload"), output_dir).csv(
        output_dir, sep=";", header=True
    )
