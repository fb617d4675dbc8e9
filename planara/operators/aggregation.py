"""Aggregations over spatial joins: per window, per point and global."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planara.functions.literals import Sql
from planara.functions.quantiles import approx_quantile_boundaries, interval
from planara.geometry import GeometryKind, infer_geometry_kind
from planara.operators.candidates import (
    ShapeIndex,
    Shapes,
    index_shapes,
    require_disjoint_columns,
)
from planara.operators.collections import (
    group_by_geometry,
    select_attributes,
    compute_per_geometry,
)
from planara.operators.crowds import partial_counts
from planara.operators.joins import Predicate, spatial_join
from planara.operators.points import locate_points
from planara.plans.frames import named, union_all
from planara.plans.shares import (
    repartition_by_size,
    ensure_partitioned,
    project_columns,
)
from planara.plans.skew import lookup, measure
from planara.plans.staging import mark_recomputable
from planara.session import task_rows


def count_per_window(
    windows: DataFrame,
    objects: DataFrame,
    predicate: Predicate = "intersects",
    distinct: str | None = None,
) -> DataFrame:
    """Return every window with its match count ``n_objects``, plus ``n_distinct`` for the ``distinct`` column if set.

    Uses a broadcast join if the windows are small enough. Otherwise points need a shuffle and are pre-aggregated.
    """
    distinct_cols = [distinct] if distinct else []
    count_exprs = {"n_objects": "sum(n_copies)"} | {
        "n_distinct": f"count({column})" for column in distinct_cols
    }

    def count_matches(distinct_windows: DataFrame) -> DataFrame:
        index = index_shapes(distinct_windows)
        if (
            infer_geometry_kind(objects) is GeometryKind.POINT
            and not index.cells.fits_broadcast()
        ):
            matches = partial_counts(index, objects, predicate, distinct_cols)
        else:
            matches = spatial_join(index, objects, predicate).selectExpr(
                "fingerprint", *distinct_cols, "1L AS n_copies"
            )
        value_counts = matches.groupBy("fingerprint", *distinct_cols).agg(
            *named(n_copies="sum(n_copies)")
        )
        return value_counts.groupBy("fingerprint").agg(*named(**count_exprs))

    return compute_per_geometry(windows, count_matches, "left").fillna(
        0, list(count_exprs)
    )


def per_point(
    windows: Shapes,
    points: DataFrame,
    eligible: Sql = "true",
    key: str | None = None,
    **aggregates: Sql,
) -> DataFrame:
    """Return every point with aggregates over the windows covering it. Point attributes must be unique per row.

    Each point is also unioned in once with null window columns, which preserves unmatched points without an outer
    join. Points that are not ``eligible`` match nothing.

    If a unique ``key`` column is given, the other point attributes are not shuffled through the join. ``eligible``
    may then reference only a point's key and coordinates, and the aggregates only its key.
    """
    windows = index_shapes(windows)

    def union_with_matches(df: DataFrame) -> DataFrame:
        return union_all([spatial_join(windows, df).filter(eligible), df])

    if windows.cells.fits_broadcast():
        # Matches stay in their point's partition, and a union of co-partitioned DataFrames preserves that partitioning.
        matches = union_with_matches(ensure_partitioned(points))
    elif key:
        return _aggregate_by_key(windows, points, eligible, key, aggregates)
    else:
        staged, n_bytes = measure(points)
        matches = repartition_by_size(
            union_with_matches(staged), points.columns, n_bytes
        )
    return matches.groupBy(*points.columns).agg(*named(**aggregates))


def _aggregate_by_key(
    windows: ShapeIndex,
    points: DataFrame,
    eligible: Sql,
    key: str,
    aggregates: dict[str, Sql],
) -> DataFrame:
    """Join only keys and coordinates, then recover the other columns from each point's unioned original row."""
    require_disjoint_columns(windows.attributes, points.columns)
    staged = measure(points)
    joined = (
        spatial_join(windows, project_columns(staged, key, "x", "y"))
        .filter(eligible)
        .drop("x", "y")
    )
    passthrough_aggs = {
        name: f"any_value({name}, true)" for name in points.columns if name != key
    }
    matches = repartition_by_size(
        union_all([joined, staged.rows]), [key], staged.n_bytes
    )
    return (
        matches.groupBy(key)
        .agg(*named(**passthrough_aggs, **aggregates))
        .select(*points.columns, *aggregates)
    )


def collect_matches(
    pairs: DataFrame, window_cols: Sequence[str], object_key: str, longest: int
) -> DataFrame:
    """Return each matched window with ``n_objects`` and its comma-separated ``object_ids`` in ascending order.

    If the ``longest`` list is too large for one task, ids are first split into quantile ranges that are sorted and
    formatted in parallel. Each list still ends up as a single value, so use this for display and export only, and
    run further computations on the pairs.
    """
    id_list_expr = f"array_join(CAST(sort_array(collect_list({object_key})) AS ARRAY<STRING>), ',')"
    aggregates = named(n_objects="count(*)", object_ids=id_list_expr)
    if longest <= (ids_per_range := task_rows(pairs.sparkSession)):
        return pairs.groupBy(*window_cols).agg(*aggregates)
    n_ranges = longest // ids_per_range + 1
    keyed = pairs.selectExpr("*", f"xxhash64({', '.join(window_cols)}) AS _window")
    skewed_windows = keyed.groupBy("_window").count().filter(f"count > {ids_per_range}")
    skewed_groups = lookup(
        mark_recomputable(keyed), skewed_windows, ["_window"], "left_semi"
    ).groupBy("_window")
    with_boundaries = lookup(
        keyed,
        skewed_groups.agg(
            *named(_cuts=approx_quantile_boundaries(object_key, n_ranges))
        ),
        ["_window"],
        "left",
    )
    ranges = with_boundaries.groupBy(
        *window_cols, *named(id_range=interval("_cuts", object_key, n_ranges))
    ).agg(*aggregates)
    concat_expr = "array_join(sort_array(collect_list(struct(id_range, object_ids))).object_ids, ',')"
    return ranges.groupBy(*window_cols).agg(
        *named(n_objects="sum(n_objects)", object_ids=concat_expr)
    )


def point_join_stats(
    windows: DataFrame, points: DataFrame, window_key: str, point_key: str
) -> DataFrame:
    """Summarize a point-in-polygon join with one row per ``predicate``: ``covers`` and ``interior``.

    Each row has the counts of pairs, matched windows and matched points, and the keys of the first pair.
    """
    windows = select_attributes(
        group_by_geometry(windows, window=f"min({window_key})"),
        "window",
        "n_copies AS n_windows",
    )
    points = select_attributes(
        group_by_geometry(points, point=f"min({point_key})"),
        "point",
        "n_copies AS n_points",
    )
    member_stats = (
        locate_points(windows, points)
        .selectExpr(
            "*",
            "explode(IF(on_border, array('covers'), array('covers', 'interior'))) AS predicate",
        )
        .selectExpr(
            "*",
            "stack(2, true, window, n_windows, false, point, n_points) AS (is_window, member, n_members)",
        )
        .groupBy("predicate", "is_window", "member", "n_members")
        .agg(*named(n_pairs="sum(n_windows * n_points)", first_point="min(point)"))
    )

    def stats_expr(predicate: str) -> Sql:
        window_filter = f"FILTER (WHERE predicate = '{predicate}' AND is_window)"
        point_filter = f"FILTER (WHERE predicate = '{predicate}' AND NOT is_window)"
        return f"""struct(
            '{predicate}' AS predicate,
            coalesce(sum(n_pairs) {window_filter}, 0) AS n_pairs,
            coalesce(sum(n_members) {window_filter}, 0) AS n_windows,
            coalesce(sum(n_members) {point_filter}, 0) AS n_objects,
            min(member) {window_filter} AS first_window_id,
            min_by(first_point, member) {window_filter} AS first_object_id)"""

    return member_stats.selectExpr(
        f"array({stats_expr('covers')}, {stats_expr('interior')}) AS sizes"
    ).selectExpr("inline(sizes)")
