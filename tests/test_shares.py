"""Tests that larger inputs increase the number of partitions while partition size stays bounded."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planara.analysis.coverage import find_best_coverage
from planara.analysis.districts import tag_with_district
from planara.jobs.places import join_on_grid, save_on_grid
from planara.jobs.trips import split_trips
from planara.operators import distance
from planara.operators.aggregation import per_point
from planara.operators.grids import quadtree_cells
from planara.plans.ordering import in_runs, with_previous
from planara.queries.joins import shape_distance_join
from planara.session import BROADCAST_BYTES, TASK_BYTES
from planara.sources.lines import LINE_SCHEMA
from planara.sources.probes import deduplicate_probes
from tests.support import frames
from tests.support.comparing import assert_rows_equal, collect_rows

# Points lie along the x-axis, with id equal to x. About 100 of them fit in one partition.
N_POINTS, SHARE_BYTES, MOST_ROWS = 3000, 4000, 200
IDS, EAST = range(N_POINTS), 2499
STRIP = [frames.make_ring((0, -1), (EAST, -1), (EAST, 1), (0, 1))]


@pytest.fixture
def points(spark, configure) -> DataFrame:
    configure({TASK_BYTES: SHARE_BYTES})
    return spark.range(N_POINTS).selectExpr(
        "id AS point_id", "double(id) AS x", "0D AS y"
    )


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    return max(
        Counter(
            row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
        ).values()
    )


def test_district_tagging_has_bounded_partitions(spark, points):
    districts = frames.polygons(spark, [STRIP], "district_id").selectExpr(
        "*", "'strip' AS district_name"
    )
    tagged = tag_with_district(
        districts, deduplicate_probes(points.union(points.filter("point_id % 7 = 0")))
    )
    assert_rows_equal(
        tagged, [(n, 0, "strip", 1) if n <= 180 else (n, None, None, 0) for n in IDS]
    )
    assert max_partition_size(tagged) <= MOST_ROWS


def test_long_track_is_sorted_in_bounded_runs(points):
    timestamp_expr = "to_timestamp_ntz(timestamp_seconds(point_id + 2000 * (point_id div 1000))) AS observed_at"
    track = points.selectExpr(
        "point_id", "x / 32 AS x", "y", "1L AS device_id", timestamp_expr
    )
    trips = split_trips(track).select("first.point_id", "n_probes", "length", "seconds")
    assert_rows_equal(
        trips, [(first_id, 1000, 999 / 32, 999) for first_id in IDS[::1000]]
    )
    previous = with_previous(track, "device_id", ["observed_at"], "point_id").select(
        "point_id", "previous"
    )
    assert_rows_equal(previous, [(n, n - 1 if n else None) for n in IDS])
    runs = in_runs(track, "device_id", ["observed_at"])
    assert (
        max_partition_size(
            runs.selectExpr("rank() OVER (PARTITION BY device_id, run ORDER BY x)")
        )
        <= MOST_ROWS
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 64 << 20])
def test_only_long_tracks_are_split_into_runs(
    points, configure, monkeypatch, broadcast_bytes
):
    split_row_counts = []

    def spy_in_runs(df, *args):
        split_row_counts.append(df.count())
        return in_runs(df, *args)

    monkeypatch.setattr("planara.plans.ordering.in_runs", spy_in_runs)
    configure({BROADCAST_BYTES: broadcast_bytes})
    # Skewed key: one device has a fifth of all rows, and the others have five rows each.
    tracks = points.selectExpr(
        "point_id", "x", "IF(point_id < 600, 0, point_id div 5) AS device_id"
    )
    previous = with_previous(tracks, "device_id", ["x"], "point_id").select(
        "point_id", "previous"
    )
    assert_rows_equal(
        previous, [(n, n - 1 if n % 5 or 0 < n < 600 else None) for n in IDS]
    )
    assert split_row_counts == [600] and max_partition_size(previous) <= MOST_ROWS


def test_with_previous_handles_null_keys_null_values_and_duplicates(spark):
    rows = [(None, 1, 7), (1, None, 3), (1, 1, None), (1, 2, 5), (1, 2, 5)]
    tracks = frames.create_df(spark, rows, "device_id bigint, x int, level int")
    expected = [
        (*row, previous) for row, previous in zip(rows, [None, None, 3, None, 5])
    ]
    assert_rows_equal(with_previous(tracks, "device_id", ["x"], "level"), expected)
    assert_rows_equal(
        with_previous(tracks.filter("x > 9"), "device_id", ["x"], "level"), []
    )


def test_per_point_with_key_preserves_nulls(spark, as_if_huge):
    rows = [
        (None, 1.0, 0.0, "a"),
        (1, 1.0, 0.0, None),
        (2, None, 0.0, ""),
        (3, -5.0, 0.0, "b"),
    ]
    points = frames.create_df(
        spark, rows, "point_id bigint, x double, y double, name string"
    )
    counts = per_point(
        frames.polygons(spark, [STRIP, STRIP]),
        points,
        key="point_id",
        n_windows="count(id)",
    )
    assert_rows_equal(counts, [(*row, n) for row, n in zip(rows, [2, 2, 0, 0])])


@pytest.mark.parametrize("broadcast_bytes", [0, 64 << 20])
def test_join_on_saved_grid_has_bounded_partitions(
    spark, points, configure, tmp_path, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    triangles = [[frames.make_ring((n, 0), (n + 1, 0), (n, 1))] for n in IDS[::2]]
    save_on_grid(spark, points, str(tmp_path), 4)
    joined = join_on_grid(
        spark, frames.polygons(spark, triangles, "window"), str(tmp_path)
    )
    assert_rows_equal(joined.select("window", "point_id"), [(n // 2, n) for n in IDS])
    assert max_partition_size(joined) <= MOST_ROWS


def test_multipolygon_distance_join_has_bounded_partitions(spark, points, tmp_path):
    part_wkt = f"((0 -1, {EAST} -1, {EAST} 1, 0 1, 0 -1))"
    shapes = frames.create_df(
        spark,
        [(7, f"MULTIPOLYGON({part_wkt}, {part_wkt})")],
        "shape_id bigint, wkt string",
    )
    shapes.write.parquet(f"{tmp_path}/stored_shapes.parquet")
    landmarks = frames.create_df(
        spark, [(n, "landmarks.csv", f"{n},0") for n in IDS], LINE_SCHEMA
    )
    landmarks.write.parquet(f"{tmp_path}/landmark_lines.parquet")
    pairs = shape_distance_join(spark, str(tmp_path))
    assert_rows_equal(pairs, [(7, n, 0.0) for n in IDS if n <= EAST])
    assert max_partition_size(pairs) <= MOST_ROWS


def test_best_coverage_has_bounded_partitions(spark, points, at_any_size):
    windows = frames.polygons(spark, [STRIP, STRIP], "window_id")
    windows = windows.selectExpr("*", "0 AS piece", "int(window_id - 90) AS payload")
    best = find_best_coverage(windows, points.selectExpr("*", "-80 AS payload"))
    assert_rows_equal(
        best,
        [
            (n, 2, 1, 0, -89, 9) if n <= EAST else (n, 0, None, None, None, None)
            for n in IDS
        ],
    )
    assert max_partition_size(best) <= MOST_ROWS


def build_quadtree_leaves(
    positions: list, capacity: int, max_depth: int, depth: int = 0
) -> list[tuple]:
    points_by_cell = defaultdict(list)
    cell_size = 256 / 2**depth
    leaves = []
    for x, y in positions:
        points_by_cell[math.floor(x / cell_size), math.floor(y / cell_size)].append(
            (x, y)
        )
    for cell, cell_points in points_by_cell.items():
        should_split = len(cell_points) > capacity and depth < max_depth
        leaves += (
            build_quadtree_leaves(cell_points, capacity, max_depth, depth + 1)
            if should_split
            else [(depth, *cell, len(cell_points))]
        )
    return leaves


def test_quadtree_aggregates_into_far_fewer_groups_than_points(spark, monkeypatch):
    positions = [(n % 60 / 7 - 4, n // 60 / 7 - 4) for n in IDS]
    points_df = frames.points(spark, positions)
    groupings = []
    original_group_by = type(points_df).groupBy

    def spy_group_by(df, *keys):
        groupings.append(original_group_by(df, *keys))
        return groupings[-1]

    monkeypatch.setattr(type(points_df), "groupBy", spy_group_by)
    assert_rows_equal(
        quadtree_cells(points_df), build_quadtree_leaves(positions, 500, 20)
    )
    assert max(grouped.count().count() for grouped in groupings) <= N_POINTS / 4


@pytest.mark.parametrize("max_depth", [0, 7, 20])
def test_quadtree_subdivides_to_max_depth_for_coincident_points(spark, max_depth):
    positions = [(-3.3, 1.7)] * 9 + [(n * n / 40 - 9, n / 3) for n in range(40)]
    leaves = quadtree_cells(
        frames.points(spark, positions), capacity=4, max_depth=max_depth
    )
    assert_rows_equal(leaves, build_quadtree_leaves(positions, 4, max_depth))


def test_quadtree_of_empty_input_has_no_cells(spark):
    assert_rows_equal(quadtree_cells(frames.points(spark, [])), [])


def test_nearest_shape_has_bounded_partitions(spark, points, monkeypatch):
    lookup_tables = []
    original_lookup = distance.lookup

    def spy_lookup(df, table, *args):
        lookup_tables.append(table)
        return original_lookup(df, table, *args)

    monkeypatch.setattr(distance, "lookup", spy_lookup)
    roads = frames.paths(
        spark, [[(0.0, y), (float(EAST), y)] for y in (0.5, 0.25, -0.25)], "road_id"
    )
    nearest = distance.nearest_shape(points, roads, "road_id", 0.5).drop("x", "y")
    assert_rows_equal(
        nearest, [(n, 1, 0.25) if n <= EAST else (n, None, None) for n in IDS]
    )
    assert max_partition_size(lookup_tables[0]) <= MOST_ROWS
