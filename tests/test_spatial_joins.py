import math
import random
from itertools import combinations, product

import pytest

from planara.operators.aggregation import (
    count_per_window,
    collect_matches,
    per_point,
    point_join_stats,
)
from planara.operators.distance import distance_join, nearest_shape
from planara.operators.estimates import estimate_pairs
from planara.operators.joins import self_join, spatial_join
from planara.operators.topology import adjacent_polygons, path_contacts
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal, collect_rows
from tests.support.frames import LATTICE_CONFIGS, LatticeShapeGenerator, make_ring

SQUARE = [make_ring((0, 0), (4, 0), (4, 4), (0, 4))]


@pytest.fixture(params=LATTICE_CONFIGS)
def lattice(request) -> LatticeShapeGenerator:
    return LatticeShapeGenerator(7, **LATTICE_CONFIGS[request.param])


def nested_loop_join(left, right, predicate) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in product(enumerate(left), enumerate(right))
        if predicate(a, b)
    ]


def test_point_in_polygon_join(spark, lattice):
    shapes = lattice.polygons(50)
    positions = lattice.all_points()
    windows = frames.polygons(spark, shapes, "window")
    points = frames.points(spark, positions)
    covered_pairs = nested_loop_join(shapes, positions, geometry.holds)
    assert_rows_equal(
        spatial_join(windows, points).select("window", "id"), covered_pairs
    )
    interior_pairs = [
        (i, j)
        for i, j in covered_pairs
        if not geometry.is_on_boundary(shapes[i], positions[j])
    ]
    assert_rows_equal(
        spatial_join(windows, points, "interior").select("window", "id"), interior_pairs
    )


def test_polygon_intersects_join(spark, lattice):
    left = lattice.polygons(60)
    right = lattice.polygons(60)
    joined = spatial_join(
        frames.polygons(spark, left, "window"), frames.polygons(spark, right)
    )
    assert_rows_equal(joined, nested_loop_join(left, right, geometry.intersect))


@pytest.mark.parametrize("step", [1e120, 1e290])
def test_join_handles_huge_coordinates(spark, step):
    lattice = LatticeShapeGenerator(8, step, origin=-step)
    left = lattice.polygons(30)
    right = lattice.polygons(30)
    positions = lattice.all_points()[::3]
    windows = frames.polygons(spark, left, "window")
    assert_rows_equal(
        spatial_join(windows, frames.polygons(spark, right)),
        nested_loop_join(left, right, geometry.intersect),
    )
    joined = spatial_join(windows, frames.points(spark, positions)).select(
        "window", "id"
    )
    assert_rows_equal(joined, nested_loop_join(left, positions, geometry.holds))


def test_polygon_covers_join(spark, lattice):
    left = lattice.polygons(60)
    right = left + lattice.polygons(60)
    joined = spatial_join(
        frames.polygons(spark, left, "window"), frames.polygons(spark, right), "covers"
    )
    assert_rows_equal(joined, nested_loop_join(left, right, geometry.covers))


def test_paths_and_rectangles_join_with_polygons(spark):
    lattice = LatticeShapeGenerator(3)
    shapes = lattice.polygons(40)
    lines = lattice.paths(40)
    boxes = lattice.boxes(40)
    windows = frames.polygons(spark, shapes, "window")
    paths = frames.paths(spark, lines, "path_id")
    rectangles = frames.create_rectangles_df(spark, boxes)
    box_polygons = [geometry.make_rectangle(*box) for box in boxes]
    assert_rows_equal(
        spatial_join(paths, windows),
        nested_loop_join(lines, shapes, lambda a, b: geometry.intersect([a], b, False)),
    )
    assert_rows_equal(
        spatial_join(windows, paths, "covers"),
        nested_loop_join(shapes, lines, lambda a, b: geometry.covers(a, [b], False)),
    )
    assert_rows_equal(
        spatial_join(windows, rectangles),
        nested_loop_join(shapes, box_polygons, geometry.intersect),
    )
    assert_rows_equal(
        spatial_join(windows, rectangles, "covers"),
        nested_loop_join(shapes, box_polygons, geometry.covers),
    )
    assert_rows_equal(
        spatial_join(rectangles, windows, "covers"),
        nested_loop_join(box_polygons, shapes, geometry.covers),
    )


def test_join_handles_holes_and_concave_polygons(spark):
    hole = make_ring((1, 1), (3, 1), (3, 3), (1, 3))
    windows = frames.polygons(
        spark,
        [[*SQUARE, hole], [make_ring((0, 0), (4, 0), (4, 4), (2, 2), (0, 4))]],
        "window",
    )
    in_hole = [make_ring((1.5, 1.2), (2.5, 1.2), (2, 1.8))]
    over_notch = [make_ring((0, 4), (2, 0), (4, 4))]
    objects = frames.polygons(spark, [[hole], in_hole, over_notch])
    assert_rows_equal(
        spatial_join(windows, objects), [(0, 0), (0, 2), (1, 0), (1, 1), (1, 2)]
    )
    assert_rows_equal(spatial_join(windows, objects, "covers"), [(1, 1)])


def test_join_handles_widely_varying_box_sizes(spark, at_any_size):
    rng = random.Random(5)

    def make_random_box():
        x = rng.gauss(0, 0.1)
        y = rng.gauss(0, 0.1)
        size = rng.choice([0, 1e-9, 1e-3, 0.01, 0.01, 0.01, 0.3, 40, 1e30])
        return (
            x - size * rng.random(),
            y - size * rng.random(),
            x + size * rng.random(),
            y + size * rng.random(),
        )

    left = [make_random_box() for _ in range(150)]
    right = [make_random_box() for _ in range(100)] + [(0.0, 0.0, 0.01, 0.01)] * 50
    joined = spatial_join(
        frames.create_rectangles_df(spark, left, "window"),
        frames.create_rectangles_df(spark, right),
    )
    assert_rows_equal(joined, geometry.find_intersecting_boxes(left, right))
    self_join_pairs = [
        tuple(sorted(pair))
        for pair in collect_rows(self_join(frames.create_rectangles_df(spark, right)))
    ]
    assert_rows_equal(
        self_join_pairs,
        [(i, j) for i, j in geometry.find_intersecting_boxes(right, right) if i < j],
    )


def test_splitting_skewed_cells_preserves_join_result(spark, as_if_huge):
    lattice = LatticeShapeGenerator(11)
    shapes = lattice.polygons(40) + [SQUARE] * 25
    positions = lattice.all_points() + [(2.0, 2.0)] * 200
    windows = frames.polygons(spark, shapes, "window")
    points = frames.points(spark, positions)
    covered_pairs = nested_loop_join(shapes, positions, geometry.holds)
    assert_rows_equal(
        spatial_join(windows, points).select("window", "id"), covered_pairs
    )
    counts = [
        (j, *position, sum(j == point_id for _, point_id in covered_pairs))
        for j, position in enumerate(positions)
    ]
    assert_rows_equal(per_point(windows, points, n="count(window)"), counts)
    assert_rows_equal(
        spatial_join(windows, frames.polygons(spark, shapes)),
        nested_loop_join(shapes, shapes, geometry.intersect),
    )


def test_join_preserves_duplicate_rows(spark):
    windows = frames.polygons(spark, [SQUARE] * 2).drop("id")
    points = frames.points(spark, [(1.0, 1.0)] * 2 + [(4.0, 2.0)] * 3).drop("id")
    assert_rows_equal(
        spatial_join(windows, points), [(1.0, 1.0)] * 4 + [(4.0, 2.0)] * 6
    )


def test_null_and_non_finite_coordinates_do_not_match(spark):
    points = frames.points(
        spark, [(None, 1.0), (math.nan, 1.0), (1.0, math.inf), (-0.0, 0.0)]
    )
    assert_rows_equal(
        spatial_join(frames.polygons(spark, [SQUARE], "window"), points).select("id"),
        [(3,)],
    )


def test_joins_with_one_empty_side(spark):
    windows = frames.polygons(spark, [SQUARE], "window")
    empty_df = frames.polygons(spark, [])
    assert (
        spatial_join(windows, empty_df).isEmpty()
        and spatial_join(empty_df, windows, "covers").isEmpty()
    )
    assert_rows_equal(count_per_window(windows, frames.points(spark, [])), [(0, 0)])
    stats = point_join_stats(windows, frames.points(spark, []), "window", "id")
    assert_rows_equal(
        stats, [("covers", 0, 0, 0, None, None), ("interior", 0, 0, 0, None, None)]
    )


def test_collect_matches_sorts_numerically(spark, at_any_size):
    pairs = spark.range(-70, 130).selectExpr("id = 5 AS window", "id").repartition(3)
    expected_ids = ",".join(str(n) for n in range(-70, 130) if n != 5)
    assert_rows_equal(
        collect_matches(pairs, ["window"], "id", longest=199),
        [(False, 199, expected_ids), (True, 1, "5")],
    )


def test_invalid_join_arguments_raise(spark):
    windows = frames.polygons(spark, [SQUARE])
    with pytest.raises(ValueError, match="both sides"):
        spatial_join(windows, frames.points(spark, []))
    with pytest.raises(ValueError, match=r"use the column names \['grid'\]"):
        spatial_join(windows, frames.points(spark, [], "grid"))
    with pytest.raises(ValueError, match="unknown predicate"):
        spatial_join(windows, windows, "near")
    with pytest.raises(ValueError, match="no geometry"):
        spatial_join(windows, spark.range(1))


def test_adjacent_polygons_count_retraced_borders_once(spark, lattice):
    shapes = lattice.polygons(50)
    neighbours = [
        (i, j)
        for i, j in combinations(range(len(shapes)), 2)
        if geometry.boundaries_intersect(shapes[i], shapes[j])
    ]
    expected = [
        (i, j, geometry.shared_boundary_length(shapes[i], shapes[j]))
        for i, j in neighbours
    ]
    assert_rows_equal(
        adjacent_polygons(frames.polygons(spark, shapes), "id"),
        expected,
        tolerance=1e-9,
    )


def test_path_contacts(spark, lattice):
    lines = [
        *lattice.paths(60),
        [(0.0, 0.0), (0.0, 9.0), (-0.0, -0.0)],
        [(-0.0, 0.0), (9.0, 0.0)],
    ]

    def crosses(path_a, path_b):
        return any(
            geometry.edges_cross_properly(*pair)
            for pair in product(geometry.edges([path_a]), geometry.edges([path_b]))
        )

    expected = [
        (i, j, len(set(path_a) & set(path_b)), crosses(path_a, path_b))
        for (i, path_a), (j, path_b) in combinations(enumerate(lines), 2)
        if geometry.boundaries_intersect([path_a], [path_b])
    ]
    assert_rows_equal(path_contacts(frames.paths(spark, lines), "id"), expected)


def test_polygon_to_point_distance_join(spark):
    lattice = LatticeShapeGenerator(2)
    shapes = lattice.polygons(20)
    positions = lattice.all_points()
    distances = [
        (
            i,
            j,
            (
                0.0
                if geometry.holds(shape, point)
                else geometry.distance_to_lines(shape, point)
            ),
        )
        for (i, shape), (j, point) in product(enumerate(shapes), enumerate(positions))
    ]
    joined = distance_join(
        frames.polygons(spark, shapes, "shape"), frames.points(spark, positions), 1.03
    )
    assert_rows_equal(
        joined.drop("x", "y"),
        [row for row in distances if row[2] <= 1.03],
        tolerance=1e-12,
    )


def test_distance_threshold_is_inclusive(spark):
    centres = frames.points(spark, [(0.0, 0.0)], "centre")
    points = frames.points(spark, [(3.0, -4.0), (5.0, 1e-6), (-5.0, 0.0)])
    assert_rows_equal(
        distance_join(centres, points, 5).select("id", "distance"), [(0, 5.0), (2, 5.0)]
    )


def test_nearest_shape_breaks_ties_by_lowest_key(spark):
    roads = frames.paths(
        spark,
        [[(9.0, 9.0), (9.0, 9.0)], [(0.0, 0.0), (-3.0, 0.0)], [(0.0, -3.0), (0.0, 0.0)]]
        * 2,
        "road",
    )
    points = frames.points(
        spark, [(0.6, 0.8), (0.5, -1.0), (9.0, 8.0), (5.0, 5.0), (0.6, 0.8)]
    )
    expected = [(0, 1, 1.0), (1, 2, 0.5), (2, 0, 1.0), (3, None, None), (4, 1, 1.0)]
    assert_rows_equal(
        nearest_shape(points, roads, "road", 2).select("id", "road", "distance"),
        expected,
        tolerance=1e-12,
    )


def test_pair_estimate_accounts_for_hotspot_with_few_points(spark):
    rng = random.Random(4)
    boxes = [(i, j, i + 0.6, j + 0.6) for i in range(10) for j in range(10)] + [
        (20.0, 20.0, 20.1, 20.1)
    ] * 5000
    positions = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(20000)] + [
        (20.05, 20.05)
    ] * 2
    windows = frames.create_rectangles_df(spark, boxes, "window")
    points = frames.points(spark, positions)
    (estimate,) = estimate_pairs(
        windows, points, "id", sample_size=500, stratum_size=0.5
    ).first()
    assert estimate == pytest.approx(0.36 * 20000 + 10000, rel=0.1)
