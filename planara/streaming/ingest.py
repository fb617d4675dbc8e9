"""Streaming ingestion of WKT files."""

from pyspark.sql import DataFrame, SparkSession

from planara.functions.boxes import Box
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import named
from planara.sinks.incremental import BatchLog
from planara.sources.lines import (
    LINE_SCHEMA,
    number_lines,
    ensure_parallelism,
    with_file_split,
)
from planara.sources.wkt import parse_wkt_lines
from planara.streaming.feeds import Feed

_BOX_SCHEMA = "minx double, miny double, maxx double, maxy double"
_POLYGON_SCHEMA = (
    "line_id bigint, file_name string, payload int, piece int,"
    f" rings array<array<struct<x: double, y: double>>>, {_BOX_SCHEMA}"
)
_COUNT_AGGREGATES = {
    "n_lines": "count_if(piece IS NULL OR piece = 0)",
    "n_headers": "count_if(reason = 'header')",
    "n_bad": "count_if(reason != 'header')",
    "n_polygons": "count(piece)",
}
_FILE_STATS_SCHEMA = f"file_name string, {', '.join(f'{name} bigint' for name in _COUNT_AGGREGATES)}, {_BOX_SCHEMA}"


def ingest_wkt_stream(spark: SparkSession, lines: Feed, output: str) -> DataFrame:
    """Append incoming WKT lines to the ``polygons`` and ``rejected`` tables, and return per-file statistics.

    Lines from text files are numbered in ingestion order.
    """
    polygons = BatchLog(spark, f"{output}/polygons", _POLYGON_SCHEMA)
    rejected = BatchLog(spark, f"{output}/rejected", f"{LINE_SCHEMA}, reason string")
    file_stats = BatchLog(spark, f"{output}/tallies", _FILE_STATS_SCHEMA)
    is_text = lines.format == "text"
    extent = Box.named().overall()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_text:
            batch_df = number_lines(
                batch_df,
                file_stats.read(before=batch_id).selectExpr("sum(n_lines)").first()[0]
                or 0,
            )
        parsed = parse_wkt_lines(ensure_parallelism(batch_df, "line_id")).staged()
        run_concurrently(
            spark,
            lambda: polygons.append(parsed.shapes(), batch_id),
            lambda: rejected.append(parsed.rejected(), batch_id),
            lambda: file_stats.append(
                parsed.rows.groupBy("file_name").agg(
                    *named(**_COUNT_AGGREGATES, **extent)
                ),
                batch_id,
            ),
        )

    stream = (
        with_file_split(lines.read(spark, "value string"))
        if is_text
        else lines.read(spark, LINE_SCHEMA)
    )
    lines.run(stream, output, process_batch)
    return (
        file_stats.read()
        .groupBy("file_name")
        .agg(*named(**{name: f"sum({name})" for name in _COUNT_AGGREGATES}, **extent))
    )
