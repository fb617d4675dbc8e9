"""Load a geometry collection from a source using a given layout."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from planara.sinks.tables import write_with_metrics
from planara.sources.delimited import (
    parse_paths,
    parse_points,
    parse_polygons,
    parse_rectangles,
)
from planara.sources.lines import Parsed, Source, read_lines
from planara.sources.mappers import Mapper, parse_mapped
from planara.sources.wkt import parse_wkt_lines

log = logging.getLogger(__name__)

LAYOUTS: dict[str, Callable[..., Parsed]] = {
    "points": parse_points,
    "rectangles": parse_rectangles,
    "paths": parse_paths,
    "polygons": parse_polygons,
    "wkt": parse_wkt_lines,
}

# The name of a built-in layout, or a custom mapper.
Layout = str | Mapper

# A job input: either a source to parse or a DataFrame of already loaded geometries.
Input = Source | DataFrame


def parse(spark: SparkSession, source: Source, layout: Layout) -> Parsed:
    """Parse every line of a source using one of the :data:`LAYOUTS` or a custom mapper."""
    if callable(layout):
        return parse_mapped(read_lines(spark, source), layout)
    if layout not in LAYOUTS:
        raise ValueError(f"the layout must be one of {sorted(LAYOUTS)}, not {layout!r}")
    options = {"separator": source.separator} if source.separator else {}
    return LAYOUTS[layout](read_lines(spark, source), offset=source.offset, **options)


def load(
    spark: SparkSession,
    source: Source,
    layout: Layout,
    cache: StorageLevel | None = None,
) -> DataFrame:
    """Load the geometries of a source, each with the ``line_id`` and ``file_name`` of its input line."""
    shapes = parse(spark, source, layout).shapes(source.on_bad)
    return shapes.persist(cache) if cache else shapes


@contextmanager
def reporting_loader(
    spark: SparkSession, output: str
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``load(source, layout, name=layout)`` that also writes rejected lines to ``<output>/rejected/<name>``.

    Each source is parsed once. Rejected lines are written in the background, and exiting the context waits for them.
    """
    futures = []

    @inheritable_thread_target(spark)
    def write_rejected(parsed: Parsed, path: str) -> None:
        metrics = write_with_metrics(parsed.rejected(), path, n_lines="count(*)")
        log.info(
            "%d lines gave no geometry; they are listed in %s", metrics["n_lines"], path
        )

    with ThreadPoolExecutor() as pool:

        def load_and_report(
            source: Input, layout: Layout, name: str | None = None
        ) -> DataFrame:
            if isinstance(source, DataFrame):
                return source
            parsed = parse(spark, source, layout).staged()
            name = name or (layout if isinstance(layout, str) else "mapped")
            futures.append(
                pool.submit(write_rejected, parsed, f"{output}/rejected/{name}")
            )
            return parsed.shapes("fail" if source.on_bad == "fail" else "drop")

        yield load_and_report
    for future in futures:
        future.result()
