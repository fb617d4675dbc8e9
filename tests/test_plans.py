"""Tests for physical plan properties that matter when running on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from planara.geometry import Envelope
from planara.jobs.places import filter_points_in_window, store_by_place
from planara.operators.aggregation import collect_matches
from planara.operators.joins import spatial_join
from planara.plans.ordering import in_runs, with_previous
from planara.plans.sizes import row_bytes
from planara.plans.skew import SALTS, lookup, salted_join, top_per_group
from planara.plans.staging import shared_folder, stage
from planara.queries import joins
from planara.session import BROADCAST_BYTES, broadcast_limit
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal, collect_rows
from tests.support.frames import LatticeShapeGenerator


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_broadcast_polygon_join_shuffles_points_only_to_deduplicate(
    spark, folder, plan_of
):
    joined_df = joins.point_in_polygon_join(spark, folder)
    plan = plan_of(joined_df)
    formatted_plan = plan_of(joined_df, "formatted")
    assert (
        "BroadcastHashJoin" in plan
        and count_shuffles(plan) == 1
        and "Python" not in plan
    )
    assert (
        "ReadSchema: struct<point_id:bigint,x:double,y:double,payload:int>"
        in formatted_plan
    )
    assert "GreaterThanOrEqual(x,-180.0)" in formatted_plan


def test_large_polygon_join_shuffles_each_side_once(spark, as_if_huge, plan_of):
    generator = LatticeShapeGenerator(1)
    plan = plan_of(
        spatial_join(
            frames.polygons(spark, generator.polygons(50), "window"),
            frames.points(spark, generator.all_points()),
        )
    )
    assert (
        "SortMergeJoin" in plan and "_left_salt" in plan and count_shuffles(plan) == 2
    )


def test_small_point_table_is_broadcast_to_large_polygon_table(
    spark, configure, plan_of
):
    configure({BROADCAST_BYTES: 2000})
    shapes = LatticeShapeGenerator(1).polygons(50)
    positions = [(0.0, 0.0), (1.5, 2.0)]
    joined_df = spatial_join(
        frames.polygons(spark, shapes, "window"), frames.points(spark, positions)
    )
    assert "SortMergeJoin" not in plan_of(joined_df)
    expected = [
        (n, *point)
        for n, shape in enumerate(shapes)
        for point in positions
        if geometry.holds(shape, point)
    ]
    assert_rows_equal(joined_df.drop("id"), expected)


def test_polygon_joins_avoid_nested_loops_and_python_udfs(spark, at_any_size, plan_of):
    shapes = LatticeShapeGenerator(1).polygons(50)
    plan = plan_of(
        spatial_join(
            frames.polygons(spark, shapes, "window"), frames.polygons(spark, shapes)
        )
    )
    assert not re.search("NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id % 40 END AS key"
    )
    lookup_df = spark.range(90).selectExpr(
        "IF(id < 60, 7, id - 60) AS key", "id AS value"
    )
    expected_df = df.join(
        lookup_df.toDF("other", "value"),
        F.expr("key = other AND id % 5 != value % 7"),
        how,
    ).drop("other")
    assert_rows_equal(
        lookup(df, lookup_df, ["key"], how, "id % 5 != value % 7"),
        collect_rows(expected_df),
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_huge, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    joined_df = lookup(
        spark.range(3000).selectExpr("id", "7L AS key"),
        spark.range(10).toDF("key"),
        ["key"],
    )
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 3000 / 4


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(
            top_per_group(
                spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], "id", 3
            )
        ),
    )


def test_row_size_estimate_is_upper_bound(spark):
    df = spark.sql(
        "SELECT repeat('é', 500) AS text, array_repeat(struct(array(1D, 2D) AS xs), 10) AS runs, map(1, 'a') AS tags"
    )
    assert 1000 + 10 * 56 <= df.selectExpr(row_bytes(df.schema)).first()[0] <= 2000


def test_window_query_prunes_partitions(spark, tmp_path, plan_of):
    positions = [(x * 4.0, y * 4.0) for x in range(-8, 8) for y in range(-4, 4)]
    result_df = filter_points_in_window(
        store_by_place(spark, frames.points(spark, positions), str(tmp_path), "id"),
        Envelope(-16, 0, -12, 5),
    )
    assert_rows_equal(
        result_df.select("x", "y"), [(-16, 0), (-16, 4), (-12, 0), (-12, 4)]
    )
    formatted_plan = plan_of(result_df, "formatted")
    assert (
        re.search(r"PartitionFilters: .*block_x.*block_y", formatted_plan)
        and "LessThanOrEqual(y,5.0)" in formatted_plan
    )


def test_staging_uses_checkpoint_dir_and_is_idempotent(spark):
    staged_df = stage(spark.range(3))
    assert stage(staged_df) is staged_df and spark.conf.get(
        "spark.checkpoint.dir"
    ) in shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(yarn_session)


def test_every_hot_key_is_salted(spark, as_if_huge):
    df = spark.range(12_000 * 30).selectExpr("id", "id % 12000 AS key")
    joined_df = salted_join(df, spark.range(12_000).toDF("key"), ["key"])
    assert joined_df.select("key", *SALTS).distinct().count() == 2 * 12_000


@pytest.mark.parametrize(
    "threshold, limit",
    [("256k", 256 << 10), ("10MB", 10 << 20), ("500", 500), ("-1", 0)],
)
def test_broadcast_limit_respects_session_threshold(spark, configure, threshold, limit):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": threshold})
    assert broadcast_limit(spark) == limit


def test_large_group_is_split_into_runs_with_lag_across_boundaries(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(2000).selectExpr(
        "int(id >= 1900) AS key", "id AS time", "-id AS value"
    )
    assert (
        max(
            n
            for _, n in collect_rows(
                in_runs(df, "key", ["time"]).groupBy("run").count()
            )
        )
        < 500
    )
    expected = [(n, None if n in (0, 1900) else 1 - n) for n in range(2000)]
    assert_rows_equal(
        with_previous(df, "key", ["time"], "value").select("time", "previous"), expected
    )


def test_collect_matches_concatenates_long_sparse_id_lists_in_order(spark, as_if_huge):
    pairs_df = spark.range(-100, 100).selectExpr(
        "int(id = 7) AS window", "id * id * id * 1000003 AS object"
    )
    ids = [str(n**3 * 1000003) for n in range(-100, 100) if n != 7]
    assert_rows_equal(
        collect_matches(pairs_df, ["window"], "object", 199),
        [(0, 199, ",".join(ids)), (1, 1, "343001029")],
    )
