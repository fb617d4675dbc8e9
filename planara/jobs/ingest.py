"""Jobs that ingest text files into tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planara.functions.vertices import vertex_count
from planara.geometry import GeometryKind, infer_geometry_kind
from planara.operators.collections import (
    as_polygons,
    union_collections,
    select_attributes,
    to_wkt,
)
from planara.plans.concurrency import run_concurrently
from planara.sinks.tables import write_table
from planara.sources.loading import Input, reporting_loader

# Maps each collection name to its (input, layout) pair.
Inputs = dict[str, tuple[Input, str]]

_WKT_TYPES = {
    GeometryKind.POINT: ("POINT", "1"),
    GeometryKind.PATH: ("LINESTRING", "size(path)"),
    GeometryKind.POLYGON: ("POLYGON", vertex_count()),
}


def ingest(
    spark: SparkSession, lines: Input, output: str, layout: str = "wkt"
) -> DataFrame:
    """Load text into the ``shapes`` table and quarantine lines that do not yield a geometry."""
    with reporting_loader(spark, output) as load:
        return write_table(load(lines, layout), f"{output}/shapes")


def export_wkt(
    spark: SparkSession, lines: Input, output: str, layout: str = "wkt"
) -> DataFrame:
    """Load text into the ``wkt`` warehouse table, which preserves all attributes and can be reloaded losslessly."""
    with reporting_loader(spark, output) as load:
        return write_table(to_wkt(load(lines, layout)), f"{output}/wkt")


def export_all_as_wkt(spark: SparkSession, inputs: Inputs, output: str) -> DataFrame:
    """Export collections of any geometry kind to one ``wkt`` table with ``source`` and ``geom_type`` columns."""

    def convert_to_wkt(df: DataFrame) -> DataFrame:
        geom_type, n_vertices = _WKT_TYPES[infer_geometry_kind(df)]
        return to_wkt(
            select_attributes(
                df,
                "line_id",
                f"'{geom_type}' AS geom_type",
                f"{n_vertices} AS n_vertices",
            )
        )

    return _write_combined(spark, inputs, output, "wkt", convert_to_wkt)


def combine_polygons(spark: SparkSession, inputs: Inputs, output: str) -> DataFrame:
    """Union polygons and rectangles from several layouts into one ``shapes`` table.

    Rows are keyed by ``source``, ``source_id`` and ``piece``. If a layout lacks a column, ``piece`` defaults to 0 and
    the others to null.
    """

    def normalize_schema(df: DataFrame) -> DataFrame:
        defaults = {"piece": "0", "file_name": "string(NULL)", "payload": "int(NULL)"}
        columns = [
            name if name in df.columns else f"{default} AS {name}"
            for name, default in defaults.items()
        ]
        return select_attributes(df, "line_id AS source_id", *columns)

    return _write_combined(spark, inputs, output, "shapes", normalize_schema)


def _write_combined(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    with reporting_loader(spark, output) as load:
        loaded_dfs = run_concurrently(
            spark,
            *(
                partial(load, source, layout, name)
                for name, (source, layout) in inputs.items()
            ),
        )
        dfs_by_source = {
            name: transform(as_polygons(df)) for name, df in zip(inputs, loaded_dfs)
        }
        return write_table(union_collections(dfs_by_source), f"{output}/{table_name}")
