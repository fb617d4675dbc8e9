"""The main job: a spatial join between query window files and object files."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from planara.geometry import get_attribute_columns
from planara.operators.aggregation import collect_matches
from planara.operators.candidates import index_in_place
from planara.operators.collections import select_attributes, to_wkt
from planara.operators.joins import Predicate, spatial_join
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import named
from planara.sinks.tables import write_with_metrics, write_table
from planara.sources.loading import Input, Layout, reporting_loader

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JoinReport:
    """Join result: the objects per matched window, the matched window count, and the first window by key, if any."""

    matches: DataFrame
    n_windows: int
    first_window: dict | None


def join_files(
    spark: SparkSession,
    windows: Input,
    objects: Input,
    output: str,
    window_layout: Layout = "wkt",
    object_layout: Layout = "polygons",
    predicate: Predicate = "intersects",
) -> JoinReport:
    """Spatially join windows with objects and write three tables.

    ``windows`` contains every window as WKT with its payload, ``pairs`` one row per matching window and object, and
    ``counts`` the number of objects per matched window. Each part of a multipolygon is joined separately, identified by
    ``object_piece``, but the parts are counted and listed as one object.
    """
    with reporting_loader(spark, output) as load:
        windows, objects = run_concurrently(
            spark,
            partial(load, windows, window_layout, "windows"),
            partial(load, objects, object_layout, "objects"),
        )
        window_attrs = [
            name for name in ("piece", "payload") if name in windows.columns
        ]
        windows = select_attributes(windows, "line_id AS window_id", *window_attrs)
        piece_cols = ["piece AS object_piece"] if "piece" in objects.columns else []
        objects = select_attributes(objects, "line_id AS object_id", *piece_cols)
        _, pairs_df = run_concurrently(
            spark,
            lambda: write_table(to_wkt(windows), f"{output}/windows"),
            lambda: write_table(
                _join_loaded(windows, objects, predicate), f"{output}/pairs"
            ),
        )
    window_keys = ["window_id", *window_attrs]
    pairs_df = (
        pairs_df.select(*window_keys, "object_id").distinct()
        if piece_cols
        else pairs_df
    )
    counts_df = pairs_df.groupBy(*window_keys).agg(*named(n_objects="count(*)"))
    min_key_expr = f"min(struct({', '.join(window_keys)}))"
    metrics = write_with_metrics(
        counts_df,
        f"{output}/counts",
        n="count(*)",
        first=min_key_expr,
        longest="max(n_objects)",
    )
    first_window = dict(zip(window_keys, metrics["first"])) if metrics["n"] else None
    log.info("%d windows have a match; the first is %s", metrics["n"], first_window)
    return JoinReport(
        collect_matches(pairs_df, window_keys, "object_id", metrics["longest"] or 0),
        metrics["n"],
        first_window,
    )


def join_with_mappers(
    spark: SparkSession,
    windows: Input,
    window_mapper: Layout,
    objects: Input,
    object_mapper: Layout,
    output: str,
    predicate: Predicate = "intersects",
) -> DataFrame:
    """Join the geometries parsed by two mappers and write the ``pairs`` table with attributes from both sides.

    Line IDs become ``window_id`` and ``object_id``. Attribute names present on both sides get the same prefixes.
    """
    with reporting_loader(spark, output) as load:
        loaded_dfs = run_concurrently(
            spark,
            partial(load, windows, window_mapper, "windows"),
            partial(load, objects, object_mapper, "objects"),
        )
        windows, objects = (df.drop("file_name") for df in loaded_dfs)
        common_cols = set(get_attribute_columns(windows)) & set(
            get_attribute_columns(objects)
        )
        windows, objects = (
            df.withColumnsRenamed(
                {name: f"{prefix}_{name}" for name in common_cols}
                | {"line_id": f"{prefix}_id"}
            )
            for prefix, df in (("window", windows), ("object", objects))
        )
        return write_table(spatial_join(windows, objects, predicate), f"{output}/pairs")


def _join_loaded(
    windows: DataFrame, objects: DataFrame, predicate: Predicate
) -> DataFrame:
    """Join two collections directly from the tables materialized during loading."""
    if predicate != "intersects":
        return spatial_join(index_in_place(windows), objects, predicate)
    index_tasks = (partial(index_in_place, df) for df in (windows, objects))
    return spatial_join(*run_concurrently(windows.sparkSession, *index_tasks))
