import math
import random

from planara.operators.aggregation import count_per_window
from planara.operators.candidates import index_shapes
from planara.operators.crowds import partial_counts
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal

POINT_SCHEMA = "x double, y double, device int"


def make_dense_points(n: int) -> list[tuple]:
    """Generate points on a small set of positions near (1, 1), each with device 1, 2 or null."""
    rng = random.Random(n)
    return [
        (*(1 + rng.randrange(12) / 512 for _ in "xy"), rng.choice([1, 2, None]))
        for _ in range(n)
    ]


def test_counts_for_boxes_that_cover_overlap_touch_or_miss_a_dense_cluster(
    spark, at_any_size
):
    boxes = [(0.0, 0.0, 1 + n / 512, 2.0) for n in range(-1, 14)] + [
        (1.0, 1.0, 1.0, 1.0),
        (5.0, 5.0, 7.0, 7.0),
    ] * 2
    points = [
        *make_dense_points(600),
        (0.5, 0.5, 1),
        (-0.0, 2.0, 3),
        (0.0, 2.0, 3),
        (3.0, 3.0, 4),
    ]
    devices_per_box = [
        [
            row[2]
            for row in points
            if geometry.holds(geometry.make_rectangle(*box), row[:2])
        ]
        for box in boxes
    ]
    invalid_points = [(None, 1.0, 5), (math.nan, 1.0, 5), (1.0, math.inf, 5)]
    windows = frames.create_rectangles_df(spark, boxes)
    points_df = frames.create_df(spark, points + invalid_points, POINT_SCHEMA)
    expected = [
        (n, len(devices), len(set(devices) - {None}))
        for n, devices in enumerate(devices_per_box)
    ]
    assert_rows_equal(count_per_window(windows, points_df, distinct="device"), expected)


def test_fully_covered_cluster_uses_preaggregated_count(spark):
    boxes = index_shapes(
        frames.create_rectangles_df(
            spark, [(0.0, 0.0, 2 + n / 64, 2.0) for n in range(50)]
        )
    )
    counts = partial_counts(
        boxes,
        frames.create_df(spark, make_dense_points(2000), POINT_SCHEMA),
        "intersects",
        [],
    )
    assert_rows_equal(counts, [(n, 2000) for n in range(50)])


def test_coincident_points_are_evaluated_once(spark):
    zones = index_shapes(frames.polygons(spark, [geometry.make_rectangle(0, 0, 2, 2)]))
    points = frames.points(spark, [(1.0, 1.0)] * 30 + [(2.0, 1.0)] * 5)
    assert_rows_equal(partial_counts(zones, points, "interior", []), [(0, 30)])
