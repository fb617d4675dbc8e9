import math
import random

import pytest

from planara.jobs import places
from planara.models.centres import Centres
from planara.models.gap_fill import fill_gaps
from planara.models.labels import predict_labels
from planara.models.signal import predict_signal
from planara.operators.grids import BalancedGrid, quadtree_cells, regular_cells
from planara.operators.sampling import (
    class_breaks,
    estimate_distinct_per_cell,
    thin_points,
)
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal, collect_rows

PROBE_SCHEMA = "point_id bigint, x double, y double, payload int"
CELL_SCHEMA = "granule_id bigint, scan_row int, scan_col int, lst int"


def make_random_points(n: int) -> list[tuple[float, float]]:
    rng = random.Random(n)
    return [(rng.gauss(0, 1) ** 3, rng.gauss(5, 2)) for _ in range(n)]


def test_cell_indices_round_down_and_include_lower_bound(spark):
    cells = regular_cells(
        frames.create_rectangles_df(spark, [(-0.1, 0.0, 0.0, 0.4)]), 0.5
    )
    assert_rows_equal(
        cells.select("cx", "cy", "is_first"), [(-1, 0, True), (0, 0, False)]
    )


def test_saved_grid_can_be_applied_to_other_datasets(spark, tmp_path):
    full_extent = frames.create_rectangles_df(spark, [(-1e9, -1e9, 1e9, 1e9)])
    cells = collect_rows(
        places.balance_grid(
            spark,
            frames.points(spark, make_random_points(600)),
            full_extent,
            str(tmp_path),
            3,
            4,
        )
    )
    assert all(
        abs(n_points - 50) <= 2 and n_windows == 1 for *_, n_points, n_windows in cells
    )
    grid = BalancedGrid.from_table(spark.read.parquet(f"{tmp_path}/grid"))
    assert_rows_equal(grid.table(spark), [cell[:6] for cell in cells])
    assert_rows_equal(
        grid.assign(frames.points(spark, [(1e9, -1e9)])).select("strip", "cell"),
        [(2, 0)],
    )


@pytest.mark.parametrize("positions", [[], [(1.0, 1.0)] * 9])
def test_degenerate_grid_has_empty_cells_that_match_no_windows(
    spark, tmp_path, positions
):
    full_extent = frames.create_rectangles_df(spark, [(-9.0, -9.0, 9.0, 9.0)])
    cells = places.balance_grid(
        spark, frames.points(spark, positions), full_extent, str(tmp_path), 3, 3
    )
    assert_rows_equal(
        cells.selectExpr("count(*)", "sum(n_points)", "sum(n_windows)"),
        [(9, len(positions), 4)],
    )


def test_quadtree_stops_at_max_depth(spark):
    points = frames.points(
        spark, [(0.1, 0.1)] * 5 + [(3.0, 0.1), (-1.0, -1.0), (-2.0, -3.0)]
    )
    assert_rows_equal(
        quadtree_cells(points, capacity=2, max_depth=3, root_size=4),
        [(0, -1, -1, 2), (1, 1, 0, 1), (3, 0, 0, 5)],
    )


def test_thinning_and_centres_do_not_depend_on_row_order(spark):
    points = frames.points(spark, make_random_points(500))
    reordered = points.repartition(3).sortWithinPartitions("y")
    assert_rows_equal(
        thin_points(reordered, "id", 1, 3),
        collect_rows(thin_points(points, "id", 1, 3)),
    )
    assert Centres.fit(reordered, per_side=2) == Centres.fit(points, per_side=2)


@pytest.mark.parametrize(
    "positions",
    [
        [],
        [(0.1, 0.1)] * 3,
        [(0.1, 0.1), (0.1, 0.1), (0.2, 0.1), (0.3, 0.1), (90.0, 7.0)],
    ],
)
def test_small_input_yields_one_centre_per_distinct_position(
    spark, tmp_path, positions
):
    assigned = places.learn_regions(
        spark, frames.points(spark, positions), str(tmp_path)
    )
    assert_rows_equal(assigned.select("centre_x", "centre_y"), positions)
    assert sorted(
        Centres.from_table(spark.read.parquet(f"{tmp_path}/centres")).positions
    ) == sorted(set(positions))


def test_new_probe_batches_merge_into_stored_sketches(spark, tmp_path):
    for devices, x in (
        (range(3000), -0.01),
        (range(2000, 5000), -0.01),
        ([1, 9000, None], -0.9),
    ):
        probes = frames.create_df(
            spark,
            [(device, x, 0.0) for device in devices],
            "device_id bigint, x double, y double",
        )
        sketches = places.sketch_devices(spark, probes, str(tmp_path))
    counts = {
        row[:3]: row[3]
        for row in collect_rows(estimate_distinct_per_cell(sketches, 16, [1, 16]))
    }
    assert counts == pytest.approx(
        {(1, -1, 0): 5001, (16, -1, 0): 5000, (16, -15, 0): 2}, rel=0.02
    )


def test_class_breaks_skip_zeros_nulls_and_empty_variables(spark):
    df = frames.create_df(
        spark, [(n, 0) for n in (0, 0, 0, None, 1, 2, 3, 4)], "filled int, empty int"
    )
    assert_rows_equal(
        class_breaks(df, ["filled", "empty"], 4), [("filled", n, n) for n in (1, 2, 3)]
    )


def test_signal_model_uses_coverage_without_leaking_held_out_levels(spark):
    rng = random.Random(1)
    levels = [rng.randint(-120, -60) for _ in range(200)]
    coverage = frames.polygons(
        spark, [geometry.make_rectangle(n / 2, 0, n / 2 + 0.4, 1) for n in range(200)]
    )
    coverage = coverage.join(
        frames.create_df(spark, enumerate(levels), "id bigint, payload int"), "id"
    )

    def get_predictions(held_out_level):
        rows = [
            (n, n / 2 + 0.2, 0.5, level - 4 if n % 5 else held_out_level)
            for n, level in enumerate(levels)
        ]
        predicted = predict_signal(
            frames.create_df(spark, [*rows, (201, -170.0, 0.0, None)], PROBE_SCHEMA),
            coverage,
            "point_id % 5 = 0",
        )
        return dict(collect_rows(predicted.select("point_id", "predicted")))

    actual = get_predictions(0)
    assert actual == pytest.approx(get_predictions(-999)) and math.isfinite(
        actual.pop(201)
    )
    assert actual == pytest.approx(
        {n: levels[n] - 4 for n in range(0, 200, 5)}, abs=0.5
    )


def test_gap_fill_interpolates_linear_gradient_without_leaking_held_out_readings(spark):
    def get_predictions(held_out_value):
        gradient_rows = [
            (
                1,
                r,
                c,
                (
                    held_out_value
                    if (r // 3, c // 3) == (2, 2)
                    else 14000 + 20 * r - 7 * c
                ),
            )
            for r in range(15)
            for c in range(15)
        ]
        cells = frames.create_df(
            spark, [*gradient_rows, *gradient_rows[:40], (2, 0, 0, None)], CELL_SCHEMA
        )
        return {
            row[:3]: row[4]
            for row in collect_rows(
                fill_gaps(cells, "scan_row div 3 = 2 AND scan_col div 3 = 2")
            )
        }

    actual = get_predictions(0)
    assert actual == pytest.approx(get_predictions(30000)) and actual.pop((2, 0, 0)) > 0
    assert actual == pytest.approx(
        {(1, r, c): 14000 + 20 * r - 7 * c for r in (6, 7, 8) for c in (6, 7, 8)}, abs=5
    )


def test_models_handle_empty_training_data(spark):
    unlabelled_probe = frames.create_df(spark, [(1, 0.0, 0.0, None)], PROBE_SCHEMA)
    assert_rows_equal(
        predict_signal(
            unlabelled_probe, frames.polygons(spark, []).selectExpr("*", "0 AS payload")
        ).select("predicted"),
        [(0.0,)],
    )
    assert_rows_equal(
        predict_labels(
            unlabelled_probe, unlabelled_probe.limit(0), "point_id", "payload"
        ).select("predicted"),
        [(None,)],
    )
    assert (
        fill_gaps(frames.create_df(spark, [(1, 0, 0, 0)], CELL_SCHEMA))
        .first()
        .predicted
        > 0
    )


def test_predicts_majority_label_of_nearest_neighbours(spark):
    training_df = frames.points(
        spark, [(n / 10, 0.0) for n in range(-20, 21)]
    ).selectExpr("*", "IF(x < 0 OR id = 35, 'park', 'shop') AS kind")
    predicted = predict_labels(
        frames.points(spark, [(-50.0, 3.0), (1.5, 0.0)]), training_df, "id", "kind", k=5
    )
    assert_rows_equal(predicted.select("id", "predicted"), [(0, "park"), (1, "shop")])


def test_fit_raises_when_centres_do_not_converge(spark):
    with pytest.raises(ArithmeticError, match="not settled"):
        Centres.fit(frames.points(spark, make_random_points(300)), most_passes=1)
