import math
import random

import pytest

from planara.operators.clusters import _links_by_points, density_clusters
from planara.operators.components import connected_components
from planara.operators.nearest import nearest_neighbours, nearest_to
from planara.session import TASK_ROWS
from tests.support import clustering, frames, geometry
from tests.support.comparing import assert_rows_equal, collect_rows
from tests.support.tables import group_by


def make_skewed_points(seed: int, n: int) -> list[tuple[float, float]]:
    """Generate two clusters on a coarse lattice with many distance ties, a hotspot of duplicates, and a few outliers."""
    rng = random.Random(seed)
    clustered = [
        (rng.choice([0, 30]) + rng.randint(-9, 9) / 2, rng.randint(-9, 9) / 2)
        for _ in range(n)
    ]
    return (
        clustered
        + [(1.0, 1.0)] * (n // 3)
        + [(rng.uniform(-900, 900), rng.uniform(-900, 900)) for _ in range(4)]
    )


def brute_force_knn(position, targets, k: int) -> list[tuple[int, int, float]]:
    offsets = [(x - position[0], y - position[1]) for x, y in targets]
    ranked = sorted((dx * dx + dy * dy, key) for key, (dx, dy) in enumerate(offsets))
    return [
        (rank, key, math.sqrt(squared_distance))
        for rank, (squared_distance, key) in enumerate(ranked[:k], 1)
    ]


@pytest.mark.parametrize("k", [3, 30])
def test_nearest_neighbours(spark, at_any_size, k):
    queries = [*make_skewed_points(1, 90), (0.0, 0.0)]
    targets = make_skewed_points(2, 150)
    result_df = nearest_neighbours(
        frames.points(spark, queries),
        frames.points(spark, targets, "other"),
        k,
        "id",
        "other",
    )
    assert_rows_equal(
        result_df,
        [
            (key, *match)
            for key, position in enumerate(queries)
            for match in brute_force_knn(position, targets, k)
        ],
    )


@pytest.mark.parametrize("targets", [[], [(3.0, 4.0), (3.0, 4.0)]])
def test_nearest_neighbours_with_fewer_than_k_targets(spark, targets):
    result_df = nearest_neighbours(
        frames.points(spark, [(0.0, 0.0)]),
        frames.points(spark, targets, "other"),
        3,
        "id",
        "other",
    )
    assert_rows_equal(
        result_df, [(0, *match) for match in brute_force_knn((0, 0), targets, 3)]
    )


@pytest.mark.parametrize("k", [1, 20, 1000])
def test_nearest_to_deduplicates_rows(spark, k):
    positions = make_skewed_points(3, 200)
    points_df = frames.points(spark, positions)
    result_df = nearest_to(points_df.union(points_df), 1.2, 0.9, k, "id")
    assert_rows_equal(
        result_df.select("rank", "id", "distance"),
        brute_force_knn((1.2, 0.9), positions, k),
    )


def test_connected_components_of_chains_stars_and_isolated_nodes(spark, at_any_size):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 300)]
        + [(-5, 310), (310, -5), (320, 320)]
    )
    random.Random(1).shuffle(edges)
    nodes = range(-5, 330)
    labelled_df = connected_components(
        frames.create_df(spark, zip(nodes), "node bigint"),
        frames.create_df(spark, edges, "node bigint, other bigint"),
    )
    groups = group_by(
        collect_rows(labelled_df), lambda row: row[1], lambda row: row[0]
    ).values()
    assert {
        node: min(group) for group in groups for node in group
    } == geometry.components(nodes, edges)


def test_density_clusters(spark, at_any_size):
    rng = random.Random(6)
    scattered = [(rng.uniform(-12, 12), rng.uniform(-12, 12)) for _ in range(700)]
    # Two dense groups that are connected only through points that are not the extreme points of their grid cells.
    west = [(49.01, 0.01), (49.69, 0.02), (49.02, 0.69), (49.6, 0.6)] * 3
    east = [(51.09, 1.39), (50.41, 1.38), (51.08, 0.71), (50.5, 0.8)] * 3
    east += [(50.9 + n / 1000, 1.2) for n in range(50)]
    distant = (
        [(n * 1e17, 30.0) for n in range(1, 6)]
        + [(1e100, n / 3) for n in range(9)]
        + [(-1e19, 0.0)] * 5
    )
    distant += [(0.7 * 2**40 + n / 4, 0.0) for n in range(-9, 9)]
    positions = (
        scattered
        + west
        + east
        + distant
        + [(30.0, 30.0)] * 200
        + [(31.0, 30.0), (32.0, 30.0)]
    )
    expected = clustering.dbscan(
        [(key, *position) for key, position in enumerate(positions)], 1, 5
    )
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_rows_equal(
        density_clusters(frames.points(spark, positions), "id", 1, 5), expected
    )


def test_dense_groups_just_beyond_radius_avoid_all_pairs_comparison(
    spark, configure, monkeypatch
):
    comparison_counts = []

    def spy_links_by_points(pairs, members, within):
        comparison_counts.append(
            pairs.selectExpr("sum(summary.n_sites * other_summary.n_sites)").first()[0]
            or 0
        )
        return _links_by_points(pairs, members, within)

    monkeypatch.setattr(
        "planara.operators.clusters._links_by_points", spy_links_by_points
    )
    configure({TASK_ROWS: 2000})
    # Two pairs of diagonal lines of points, each just over one radius apart. One extra point connects the second pair.
    diagonal = [(0.05 + n / 1000, 0.65 - n / 1000) for n in range(600)]
    positions = [
        (start + shift + x, shift + y)
        for start in (0, 7)
        for shift in (0, 0.708)
        for x, y in diagonal
    ]
    positions.append((7.351, 0.351))
    expected = clustering.dbscan(
        [(key, *position) for key, position in enumerate(positions)], 1, 5
    )
    assert len({cluster for _, _, cluster in expected}) == 3
    assert_rows_equal(
        density_clusters(frames.points(spark, positions), "id", 1, 5), expected
    )
    assert sum(comparison_counts) < len(diagonal) ** 2
