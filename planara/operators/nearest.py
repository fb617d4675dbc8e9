"""Exact k-nearest-neighbour (kNN) search over points, with no distance limit.

Points are ranked by squared distance, ``dx * dx + dy * dy`` in double precision. Ties are broken by the lowest key.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from planara.functions.boxes import Box
from planara.functions.literals import double
from planara.functions.measures import squared_distance
from planara.kernels.arrays import make_list_array, make_struct_array
from planara.kernels.point_tree import PointTree, build_knn_search
from planara.kernels.udf import with_batching
from planara.operators.grids import BalancedGrid
from planara.plans.concurrency import run_concurrently
from planara.plans.frames import named, union_all
from planara.plans.skew import lookup, measure, top_per_group
from planara.plans.staging import mark_recomputable, stage, stage_measured
from planara.session import task_rows

_BUCKETS_PER_NEIGHBOUR = 16
# Each query batch builds its own search tree, which only pays off with at least this ratio of queries to targets.
_QUERIES_PER_TARGET = 0.5


def nearest_to(points: DataFrame, x: float, y: float, k: int, key: str) -> DataFrame:
    """Return the k points nearest to ``x, y``, with ``rank`` and ``distance``. Rows are deduplicated by ``key``.

    A first scan finds an upper bound on the distance, since the nearest points of k different hash buckets are k
    distinct points. Only the few rows within that bound are then shuffled.
    """
    with_distance = points.selectExpr(
        "*", f"{squared_distance('x', 'y', double(x), double(y))} AS _squared"
    )
    buckets = with_distance.groupBy(
        F.expr(f"pmod(xxhash64({key}), {k * _BUCKETS_PER_NEIGHBOUR})")
    )
    bucket_minima = (
        buckets.agg(*named(closest="min(_squared)")).orderBy("closest").limit(k)
    )
    upper_bound = bucket_minima.selectExpr(
        f"IF(count(*) = {k}, max(closest), double('inf'))"
    ).scalar()
    nearest = (
        with_distance.where(F.col("_squared") <= upper_bound)
        .dropDuplicates([key])
        .orderBy("_squared", key)
        .limit(k)
    )
    rank = f"row_number() OVER (ORDER BY _squared, {key}) AS rank"
    return nearest.selectExpr(rank, *points.columns, "sqrt(_squared) AS distance")


def nearest_neighbours(
    queries: DataFrame, targets: DataFrame, k: int, query_key: str, target_key: str
) -> DataFrame:
    """Return the k nearest targets for each query point, with both keys, a one-based ``rank`` and the ``distance``.

    Targets are partitioned by quantiles into regions that each fit in a task. A query searches its own region first,
    then only those regions whose target bounding box is no farther than its k-th local match. Only the partition
    boundaries and these bounding boxes are collected to the driver.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among targets at the same position, only those with the k lowest keys can be selected.
    eligible_targets = top_per_group(
        targets.selectExpr(f"{target_key} AS target", "x", "y"), ["x", "y"], "target", k
    )
    query_points = queries.selectExpr(f"{query_key} AS query", "x", "y")
    spark = queries.sparkSession
    (targets, target_metrics), (queries, query_metrics) = run_concurrently(
        spark,
        lambda: stage_measured(eligible_targets.drop("rank"), n="count(*)"),
        lambda: stage_measured(query_points, n="count(*)"),
    )
    max_task_rows = task_rows(spark)
    n_strips = math.isqrt(target_metrics["n"] // max_task_rows) + 1
    grid = BalancedGrid.fit(targets, n_strips, n_strips)
    targets, queries = (
        mark_recomputable(grid.numbered(grid.assign(points), "region"))
        for points in (targets, queries)
    )
    queries_per_core = query_metrics["n"] / spark.sparkContext.defaultParallelism
    batch_size = min(
        int(max(queries_per_core, _QUERIES_PER_TARGET * target_metrics["n"])) + 1,
        max_task_rows,
    )

    local_matches = _search_regions(queries, targets, k, batch_size)
    ranked = _rank_matches(local_matches)
    if n_strips > 1:
        local_matches = _with_candidate_regions(local_matches, targets, k, n_strips**2)
        resolved = local_matches.where("size(others) = 0")
        unresolved = local_matches.where("size(others) > 0")
        cross_region_queries = mark_recomputable(
            unresolved.selectExpr("query", "x", "y", "explode(others) AS region")
        )
        cross_region_matches = _search_regions(
            cross_region_queries, targets, k, batch_size
        )
        candidates = union_all([unresolved, cross_region_matches]).selectExpr(
            "query", "inline(matches)"
        )
        ranked = _rank_matches(resolved).unionByName(
            top_per_group(candidates, ["query"], "squared, target", k)
        )
    return ranked.selectExpr(
        f"query AS {query_key}",
        "rank",
        f"target AS {target_key}",
        "sqrt(squared) AS distance",
    )


def _rank_matches(queries: DataFrame) -> DataFrame:
    return queries.select("query", F.posexplode("matches")).selectExpr(
        "query", "col.*", "pos + 1 AS rank"
    )


def _with_candidate_regions(
    local_matches: DataFrame, targets: DataFrame, k: int, n_regions: int
) -> DataFrame:
    """Add ``others``, the other regions that may contain better matches for each query, and stage the result."""
    boxes = targets.groupBy("region").agg(*named(**Box.point().overall())).toArrow()
    corners = _to_coordinate_array(boxes["minx"], boxes["miny"]), _to_coordinate_array(
        boxes["maxx"], boxes["maxy"]
    )
    region_tree = PointTree.of_boxes(n_regions, boxes["region"].to_numpy(), *corners)

    @F.arrow_udf("array<int>")
    def find_regions_within(
        x: pa.Array, y: pa.Array, squared_radius: pa.Array
    ) -> pa.Array:
        query_idx, region_ids = region_tree.leaves_within(
            _to_coordinate_array(x, y), squared_radius.to_numpy()
        )
        return make_list_array(pa.array(region_ids, pa.int32()), query_idx, len(x))

    squared_radius = F.expr(f"coalesce(get(matches, {k - 1}).squared, double('inf'))")
    return stage(
        local_matches.withColumn(
            "others",
            F.array_remove(
                find_regions_within("x", "y", squared_radius), F.col("region")
            ),
        )
    )


def _search_regions(
    queries: DataFrame, targets: DataFrame, k: int, batch_size: int
) -> DataFrame:
    """Add ``matches``, the k nearest targets within each query's ``region``.

    Queries in a skewed region are salted into batches of bounded size, and its targets are replicated to each batch.
    """
    batch_counts = measure(
        queries.groupBy("region").agg(
            *named(n_batches=f"ceil(count(*) / {batch_size})")
        )
    )
    salted_queries = lookup(queries, batch_counts, ["region"]).selectExpr(
        "*", "pmod(xxhash64(query), n_batches) AS batch"
    )
    replicated_targets = lookup(targets, batch_counts, ["region"]).selectExpr(
        "region AS own_region",
        "explode(sequence(0L, n_batches - 1)) AS for_batch",
        "struct(target, x, y) AS point",
    )
    match_type = (
        StructType()
        .add("target", targets.schema["target"].dataType)
        .add("squared", "double")
    )
    schema = (
        StructType(list(queries.schema))
        .add("matches", ArrayType(match_type))
        .toNullable()
    )

    def search_batch(query_batch: pa.Table, candidates: pa.Table) -> pa.Table:
        points = pa.Table.from_struct_array(
            candidates["point"].combine_chunks()
        ).sort_by("target")
        keys = points["target"].combine_chunks()
        knn_search = build_knn_search(_to_coordinate_array(points["x"], points["y"]), k)

        def find_matches(x: pa.Array, y: pa.Array) -> pa.Array:
            query_idx, target_idx, squared_dist = knn_search(_to_coordinate_array(x, y))
            return make_list_array(
                make_struct_array(target=keys.take(target_idx), squared=squared_dist),
                query_idx,
                len(x),
            )

        matches = with_batching(find_matches)(
            query_batch["x"].combine_chunks(), query_batch["y"].combine_chunks()
        )
        return (
            query_batch.append_column("matches", matches)
            .select(schema.names)
            .cast(to_arrow_schema(schema))
        )

    cogrouped = salted_queries.groupBy("region", "batch").cogroup(
        replicated_targets.groupBy("own_region", "for_batch")
    )
    return cogrouped.applyInArrow(search_batch, schema)


def _to_coordinate_array(x: pa.Array, y: pa.Array) -> np.ndarray:
    return np.array([x.to_numpy(), y.to_numpy()], float)
