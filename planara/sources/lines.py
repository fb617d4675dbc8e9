"""Read text lines with their ID and file name, from text files or from a table with one line per row."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planara.files import HadoopFileSystem
from planara.plans.frames import named
from planara.plans.skew import lookup
from planara.plans.staging import stage, store

LINE_SCHEMA = "line_id bigint, file_name string, line_text string"
LINE_COLUMNS = ("line_id", "file_name", "line_text")

OnBad = Literal["drop", "keep", "fail"]

# Parsing costs far more per byte than scanning, so inputs too small for Spark to split are repartitioned explicitly.
_MIN_BYTES_PER_TASK = 96 << 10


@dataclass(frozen=True)
class Source:
    """The input location and read options for a geometry collection.

    ``location`` is one or more files, directories or globs containing plain text or, with ``format="parquet"``, a table
    of ``line_id, file_name, line_text``. ``separator`` defaults to the layout's delimiter. ``offset`` is the number
    of fields before the geometry, and ``partitions`` is the number of parsing tasks.
    """

    location: Sequence[str] | str
    format: Literal["text", "parquet"] = "text"
    separator: str | None = None
    offset: int = 0
    partitions: int | None = None
    on_bad: OnBad = "drop"


@dataclass(frozen=True)
class Parsed:
    """A parse result holding every input line with either its geometry or a rejection ``reason``."""

    rows: DataFrame

    def shapes(self, on_bad: OnBad = "drop") -> DataFrame:
        """Return the geometries. Malformed lines are dropped, kept with their text and reason, or fail the job.

        Header lines never fail the job.
        """
        if on_bad == "keep":
            return self.rows
        error_message = "format_string('bad line %d of %s (%s): %s', line_id, file_name, reason, line_text)"
        predicates = {
            "drop": "reason IS NULL",
            "fail": f"IF(reason != 'header', boolean(raise_error({error_message})), reason IS NULL)",
        }
        if on_bad not in predicates:
            raise ValueError(f"on_bad must be 'drop', 'keep' or 'fail', not {on_bad!r}")
        return self.rows.filter(predicates[on_bad]).drop("line_text", "reason")

    def staged(self) -> "Parsed":
        """Materialize the result so the input is parsed only once. Only rejected lines retain their text."""
        rejected_text = "IF(reason IS NULL, NULL, line_text)"
        return Parsed(store(self.rows.withColumn("line_text", F.expr(rejected_text))))

    def rejected(self) -> DataFrame:
        """Return the rejected lines, including headers."""
        return self.rows.filter("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source as ``line_id``, ``file_name`` and ``line_text``, with one row per line."""
    paths = (
        [source.location] if isinstance(source.location, str) else list(source.location)
    )
    if source.format == "parquet":
        lines = spark.read.schema(LINE_SCHEMA).parquet(*paths)
    elif source.format == "text":
        lines = number_lines(with_file_split(spark.read.text(paths)))
    else:
        raise ValueError(f"format must be 'text' or 'parquet', not {source.format!r}")
    return (
        lines.repartition(source.partitions, "line_id")
        if source.partitions
        else ensure_parallelism(lines, "line_id")
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by ``key`` if it has too few input splits to use the available cores."""
    n_splits = df.rdd.getNumPartitions()
    n_tasks = df.sparkSession.sparkContext.defaultParallelism
    if n_splits < n_tasks and (paths := df.inputFiles()):
        fs = HadoopFileSystem(df.sparkSession)
        n_tasks = min(
            n_tasks,
            sum(fs.size(unquote(path)) for path in paths) // _MIN_BYTES_PER_TASK,
        )
    return df.repartition(n_tasks, key) if n_splits < n_tasks else df


def with_file_split(text_df: DataFrame) -> DataFrame:
    """Add the source file and input split offset to each row of a text scan."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line_text",
    )


def number_lines(text_df: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign consecutive IDs to the output of :func:`with_file_split`, ordered by file path and position in the file.

    The lines are not shuffled: the driver collects one count per split, sorts them and takes their cumulative sum.
    """
    split_key = ["file_path", "split_start"]
    scanned_df = stage(
        text_df.withColumn("scan_order", F.monotonically_increasing_id())
    )
    split_stats = (
        scanned_df.groupBy(*split_key)
        .agg(*named(n_lines="count(*)", last_scanned="max(scan_order)"))
        .toArrow()
    )
    split_stats = split_stats.sort_by([(column, "ascending") for column in split_key])
    last_ids = first_id - 1 + np.cumsum(split_stats["n_lines"].to_numpy())
    id_offsets = split_stats.select(split_key).append_column(
        "shift", [last_ids - split_stats["last_scanned"].to_numpy()]
    )
    joined_df = lookup(
        scanned_df, text_df.sparkSession.createDataFrame(id_offsets), split_key
    )
    return joined_df.selectExpr(
        "scan_order + shift AS line_id", "file_name", "line_text"
    )
