"""Tests for merging edits into the warehouse, using a synthetic change feed that includes invalid records."""

from datetime import datetime

import pytest

from planara.files import HadoopFileSystem
from planara.jobs.warehouse import (
    EDIT_SCHEMA,
    get_count_table,
    merge_edits,
    get_quarantine_table,
    refresh_counts,
    get_shape_table,
)
from planara.sinks.incremental import MergedTable
from tests.support import frames
from tests.support.comparing import assert_rows_equal

SMALL = "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"
LARGE = "polygon((0 0,9 0,9 9,0 9,0 0))"
DUPLICATE_PARTS_WKT = (
    "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((0 0, 2 0, 2 2, 0 2, 0 0)))"
)
SHAPE_ROWS = [
    (1, SMALL, 10),
    (2, SMALL, 20),
    (3, "broken", None),
    (4, LARGE, 40),
    (5, SMALL, 50),
]
EARLY = datetime(2024, 3, 1)
LATE = datetime(2024, 3, 2)
EDIT_ROWS = [
    (100, 1, LATE, "delete", None, None),
    (101, 2, LATE, "upsert", SMALL, 21),
    (102, 6, EARLY, "upsert", DUPLICATE_PARTS_WKT, 60),
    (103, 4, LATE, "upsert", "POLYGON ((0 0", 41),
    (104, None, LATE, "delete", None, None),
    (105, 1, EARLY, "upsert", LARGE, 11),
    (106, 2, LATE, "upsert", LARGE, None),
    (107, 5, None, "delete", None, None),
    (108, 5, LATE, "DELETE", None, None),
    (109, 7, LATE, "delete", None, None),
]
EXPECTED_MERGED_ROWS = [
    (2, LARGE, None, 106),
    (3, "broken", None, None),
    (4, LARGE, 40, None),
    (5, SMALL, 50, None),
    (6, DUPLICATE_PARTS_WKT, 60, 102),
]


@pytest.fixture
def shapes(spark):
    return frames.create_df(
        spark, SHAPE_ROWS, "shape_id bigint, wkt string, payload int"
    )


@pytest.mark.parametrize(
    "batches",
    [
        [EDIT_ROWS * 2],
        [EDIT_ROWS[:5], EDIT_ROWS[3:], []],
        [EDIT_ROWS[5:], EDIT_ROWS[:5]],
    ],
    ids=["once", "late", "reversed"],
)
def test_merge_is_independent_of_batching_and_order(spark, shapes, tmp_path, batches):
    for edit_rows in batches:
        merged_df = merge_edits(
            spark,
            shapes,
            frames.create_df(spark, edit_rows, EDIT_SCHEMA),
            str(tmp_path),
        )
    assert_rows_equal(merged_df, EXPECTED_MERGED_ROWS)
    quarantined_df = (
        get_quarantine_table(spark, str(tmp_path)).read().select("edit_id", "reason")
    )
    assert_rows_equal(
        quarantined_df,
        [(103, "geometry"), (104, "no_shape"), (107, "no_time"), (108, "unknown_kind")],
    )


def test_merge_failure_before_publish_leaves_table_unchanged(
    spark, shapes, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped")

    merge_edits(spark, shapes, frames.create_df(spark, [], EDIT_SCHEMA), str(tmp_path))
    edits_df = frames.create_df(spark, EDIT_ROWS, EDIT_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(HadoopFileSystem, "publish", fail_publish)
        merge_edits(spark, shapes, edits_df, str(tmp_path))
    assert_rows_equal(
        get_shape_table(spark, str(tmp_path)).read().select(shapes.columns), SHAPE_ROWS
    )
    assert_rows_equal(
        merge_edits(spark, shapes, edits_df, str(tmp_path)), EXPECTED_MERGED_ROWS
    )


def test_small_merge_writes_only_changed_rows_and_does_not_shuffle_base(
    spark, tmp_path, capsys
):
    base_df = spark.range(10_000).selectExpr(
        "id AS shape_id", f"'{SMALL}' AS wkt", "1 AS payload"
    )
    edits_df = frames.create_df(
        spark, [(i, i * 7, LATE, "upsert", LARGE, 2) for i in range(50)], EDIT_SCHEMA
    )
    merged_df = merge_edits(spark, base_df, edits_df, str(tmp_path))
    assert [
        spark.read.parquet(str(path)).count()
        for path in sorted(tmp_path.glob("shapes/version-*"))
    ] == [10_000, 50]
    merged_df.explain()
    plan_above_base_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert (
        "BroadcastHashJoin" in plan_above_base_scan
        and "Exchange" not in plan_above_base_scan
    )
    assert_rows_equal(merged_df.groupBy("payload").count(), [(1, 9950), (2, 50)])


def test_compacted_delete_takes_precedence_over_late_arriving_upsert(
    spark, shapes, tmp_path
):
    for edit_rows in (EDIT_ROWS[:3], [], EDIT_ROWS[5:6]):
        merged_df = merge_edits(
            spark,
            shapes,
            frames.create_df(spark, edit_rows, EDIT_SCHEMA),
            str(tmp_path),
        )
    assert not any("version-0000000000" in path for path in merged_df.inputFiles())
    assert merged_df.filter("shape_id = 1").isEmpty()


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "key int, n bigint", part="key div 10")
    for version, rows in (
        (0, [(1, 1), (11, 1)]),
        (1, [(11, 5), (-25, 1)]),
        (1, [(11, 5), (-25, 1)]),
    ):
        table.merge(
            frames.create_df(spark, rows, "key int, n bigint"),
            lambda combined_df: combined_df.groupBy("key").sum("n").toDF("key", "n"),
            version,
        )
    assert_rows_equal(table.read(), [(-25, 1), (1, 1), (11, 6)])
    assert_rows_equal(table.read(version=0), [(1, 1), (11, 1)])
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("version-*1/part=*")
    ) == ["part=-2", "part=1"]
    with pytest.raises(ValueError, match="is divided by"):
        MergedTable(spark, str(tmp_path), "key int, n bigint", part="key div 5").read()


def test_incremental_count_refresh_matches_full_recompute(spark, shapes, tmp_path):
    points_df = frames.points(spark, [(1.0, 1.0), (1.0, 1.0), (2.0, 0.0), (5.0, 5.0)])

    def run_refresh(edit_rows):
        return refresh_counts(
            spark,
            shapes,
            frames.create_df(spark, edit_rows, EDIT_SCHEMA),
            points_df,
            str(tmp_path),
        )

    assert_rows_equal(run_refresh(EDIT_ROWS[:5]), [(1, 3, None), (6, None, 3)])
    assert_rows_equal(run_refresh(EDIT_ROWS), [(2, 3, 4)])
    counts_df = (
        get_count_table(spark, str(tmp_path)).read().filter("n_points IS NOT NULL")
    )
    assert_rows_equal(
        counts_df.select("shape_id", "n_points"), [(2, 4), (4, 4), (5, 3), (6, 3)]
    )
