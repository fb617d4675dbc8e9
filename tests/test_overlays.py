import math
import random
from itertools import product

import numpy as np
import pytest

from planara.functions.wkt import to_polygonal_wkt
from planara.jobs.overlay import overlay_shapes
from planara.kernels.arrays import Segments
from planara.kernels.rings import trace
from planara.operators.candidates import index_shapes
from planara.operators.collections import find_duplicate_polygons
from planara.operators.dissolve import _border_segments, dissolve, dissolve_clusters
from planara.operators.overlay import clip_to_tiles, lengths_within, overlap_areas
from planara.operators.topology import connected_shapes, connectivity_links
from planara.operators.validity import audit_polygons, measure_polygons, repair_shapes
from planara.plans.cells import join_boxes, join_own_boxes
from planara.raster.polygonize import polygonize
from planara.session import BROADCAST_BYTES, TASK_ROWS
from tests.support import frames, geometry
from tests.support.comparing import assert_rows_equal, collect_rows
from tests.support.frames import LATTICE_CONFIGS, LatticeShapeGenerator, make_ring


def make_square(x: float, y: float, size: float = 1) -> list:
    return make_ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


def make_wavy_disc(center_x: float, radius: float, n_vertices: int) -> list:
    polar_coords = [
        (2 * math.pi * k / n_vertices, radius * (1 + 0.05 * (k % 3)))
        for k in range(n_vertices)
    ]
    return make_ring(
        *(
            (center_x + r * math.cos(angle), r * math.sin(angle))
            for angle, r in polar_coords
        )
    )


@pytest.mark.parametrize("grain", LATTICE_CONFIGS)
def test_overlap_areas(spark, grain):
    generator = LatticeShapeGenerator(1, **LATTICE_CONFIGS[grain])
    left = generator.polygons(30)
    right = generator.polygons(30)
    areas = [
        (i, j, geometry.intersection_area(left[i], right[j]))
        for i, j in product(range(30), repeat=2)
        if geometry.intersect(left[i], right[j])
    ]
    result_df = overlap_areas(
        frames.polygons(spark, left, "window"),
        frames.polygons(spark, right),
        more_than=1e-10,
    )
    assert_rows_equal(
        result_df, [row for row in areas if row[2] > 1e-10], tolerance=1e-8
    )


@pytest.mark.parametrize("grain", LATTICE_CONFIGS)
def test_lengths_within(spark, grain):
    generator = LatticeShapeGenerator(2, **LATTICE_CONFIGS[grain])
    lines = generator.paths(25)
    shapes = generator.polygons(25)
    lengths = [
        (i, j, geometry.clipped_length(lines[i], [shapes[j]]))
        for i, j in product(range(25), repeat=2)
    ]
    result_df = lengths_within(
        frames.paths(spark, lines, "path_id"), frames.polygons(spark, shapes)
    )
    assert_rows_equal(
        result_df.filter("length > 1e-9"),
        [row for row in lengths if row[2] > 1e-9],
        tolerance=1e-9,
    )


def test_lengths_within_does_not_double_count_overlapping_region_parts(spark):
    generator = LatticeShapeGenerator(6)
    lines = generator.paths(15)
    shapes = generator.polygons(24)
    regions_df = frames.polygons(spark, shapes).selectExpr(
        "id % 3 AS region", "* EXCEPT (id)"
    )
    lengths = [
        (i, j, geometry.clipped_length(lines[i], shapes[j::3]))
        for i, j in product(range(15), range(3))
    ]
    result_df = lengths_within(frames.paths(spark, lines), regions_df)
    assert_rows_equal(result_df, [row for row in lengths if row[2] > 0], tolerance=1e-9)


@pytest.mark.parametrize("grain", LATTICE_CONFIGS)
def test_dissolve_returns_union_of_each_group(spark, grain):
    shapes = LatticeShapeGenerator(3, size=5, **LATTICE_CONFIGS[grain]).polygons(160)
    dissolved_df = dissolve(
        frames.polygons(spark, shapes).selectExpr("*", "id % 40 AS batch"), ["batch"]
    )
    rows = collect_rows(
        dissolved_df.selectExpr(
            "batch", "n_pieces", "area", to_polygonal_wkt("polygons")
        )
    )
    assert_rows_equal(
        [row[:3] for row in rows],
        [(n, 4, geometry.union_area(shapes[n::40])) for n in range(40)],
        tolerance=1e-8,
    )
    for batch, _, _, wkt in rows:
        assert (
            geometry.symmetric_difference_area(
                geometry.parse_wkt(wkt), shapes[batch::40]
            )
            < 1e-12
        )
        assert geometry.is_valid_region(geometry.parse_wkt(wkt)), wkt


def test_dissolve_large_polygons_with_holes_and_islands(spark, at_any_size):
    annulus = [make_wavy_disc(0, 10, 400), make_wavy_disc(0, 6, 90)]
    shapes = [
        annulus,
        annulus,
        [make_wavy_disc(0, 3, 50), make_wavy_disc(0, 1, 20)],
        [make_wavy_disc(12, 4, 200)],
        [make_square(30, 0)],
        [make_square(31, 1)],
    ]
    dissolved_df = dissolve(
        frames.polygons(spark, shapes).selectExpr("*", "int(NULL) AS batch"), ["batch"]
    )
    ((batch, n_pieces, area, wkt),) = collect_rows(
        dissolved_df.selectExpr(
            "batch", "n_pieces", "area", to_polygonal_wkt("polygons")
        )
    )
    assert (batch, n_pieces, area) == (
        None,
        6,
        pytest.approx(geometry.union_area(shapes)),
    )
    # Besides the hole in the annulus, the jagged edges of the two overlapping discs enclose five small holes.
    assert sorted(map(len, geometry.parse_wkt(wkt))) == [1, 1, 2, 7]
    assert geometry.symmetric_difference_area(geometry.parse_wkt(wkt), shapes) < 1e-11
    assert geometry.is_valid_region(geometry.parse_wkt(wkt))


def test_dissolve_clusters_returns_one_row_per_cluster(spark):
    shapes_df = frames.polygons(
        spark, [[make_square(x, 0)] for x in (0, 1, 2, 2, 7, 8, 20)]
    ).selectExpr("*", "'a' AS batch")
    clusters_df = dissolve_clusters(shapes_df, ["batch"]).selectExpr(
        "batch", "n_pieces", "area", "size(polygons[0][0])"
    )
    assert_rows_equal(
        clusters_df, [("a", 4, 3.0, 5), ("a", 2, 2.0, 5), ("a", 1, 1.0, 5)]
    )


def test_only_large_clusters_are_shuffled_by_edge(spark, configure, monkeypatch):
    row_counts = []

    def spy_border_segments(index):
        row_counts.append(index.rows.count())
        return _border_segments(index)

    monkeypatch.setattr(
        "planara.operators.dissolve._border_segments", spy_border_segments
    )
    configure({TASK_ROWS: 1000})
    large_cluster = [[make_square(x, 0)] for x in range(30)]
    small_clusters = [[make_square(3 * x, y)] for x in range(50) for y in (5, 6)]
    dissolved_df = dissolve(
        frames.polygons(spark, large_cluster + small_clusters).selectExpr(
            "*", "1 AS batch"
        ),
        ["batch"],
    )
    assert_rows_equal(
        dissolved_df.selectExpr("n_pieces", "area", "size(polygons)"),
        [(130, 130.0, 51)],
    )
    assert row_counts == [len(large_cluster)]


def edge_case_groups(spark):
    """Build groups with a null key, duplicate rows, self-intersecting and degenerate rings, large rings, and null geometry."""
    shapes = [
        shape
        for config in LATTICE_CONFIGS.values()
        for shape in LatticeShapeGenerator(7, size=5, **config).polygons(60)
    ]
    shapes += [
        [make_wavy_disc(0, 10, 400), make_wavy_disc(0, 6, 90)],
        [make_wavy_disc(12, 4, 200)],
        [make_square(7, 0)],
        [make_square(0, 0)],
    ]
    df = frames.polygons(spark, [*shapes, [make_ring((1, 1), (1, 1), (1, 1))]])
    df = df.union(df.filter("id % 9 = 0")).unionByName(
        spark.range(999, 1000), allowMissingColumns=True
    )
    return df.selectExpr("*", "nullif(id div 4, 0) AS batch")


def test_single_task_and_distributed_dissolve_produce_same_vertices(spark, configure):
    def collect_dissolved():
        clusters_df = dissolve_clusters(edge_case_groups(spark), ["batch"])
        return collect_rows(
            clusters_df.selectExpr(
                "batch", "n_pieces", "area", to_polygonal_wkt("polygons")
            )
        )

    single_task_rows = collect_dissolved()
    assert {(46, 1, 0.0, None), (249, 1, 0.0, None)} < set(single_task_rows)
    configure({TASK_ROWS: 20, BROADCAST_BYTES: 0})
    assert_rows_equal(single_task_rows, collect_dissolved())


def test_small_groups_skip_cluster_detection(spark, configure, monkeypatch):
    row_counts = []

    def spy_join_own_boxes(index, on):
        row_counts.append(index.rows.count())
        return join_own_boxes(index, on)

    def collect_dissolved(**options):
        dissolved_df = dissolve(edge_case_groups(spark), ["batch"], **options)
        return collect_rows(
            dissolved_df.selectExpr(
                "batch", "n_pieces", "area", to_polygonal_wkt("sort_array(polygons)")
            )
        )

    expected = collect_dissolved()
    configure({TASK_ROWS: 1000})
    monkeypatch.setattr("planara.operators.dissolve.join_own_boxes", spy_join_own_boxes)
    assert_rows_equal(collect_dissolved(mostly_small=True), expected, tolerance=1e-12)
    assert max(row_counts) == 4


def run_overlay(spark, shapes: list, windows: list, output_dir) -> list[tuple]:
    shapes_df = frames.create_df(
        spark, shapes, "shape_id bigint, wkt string, payload int"
    )
    windows_df = frames.polygons(spark, windows, "line_id").selectExpr(
        "*", "0 AS piece", "-70 AS payload"
    )
    regions_df = overlay_shapes(spark, shapes_df, windows_df, str(output_dir))
    return collect_rows(
        regions_df.select("shape_id", "window_id", "shape_payload", "area")
    )


def test_overlay_of_large_tables_uses_single_grid_join(
    spark, configure, monkeypatch, tmp_path
):
    join_calls = []

    def spy_join_boxes(*args, **kwargs):
        join_calls.append(args)
        return join_boxes(*args, **kwargs)

    monkeypatch.setattr("planara.operators.candidates.join_boxes", spy_join_boxes)
    configure({BROADCAST_BYTES: 0})
    disc = [make_wavy_disc(100, 10, 400)]
    duplicate = make_square(0, 0, 4)
    degenerate = make_ring((0, 0), (1, 1), (2, 2))
    rings = [
        duplicate,
        duplicate,
        make_square(2, 2, 4),
        make_square(20, 0),
        make_square(30, 0, 2),
        degenerate,
        make_square(109, 0, 3),
    ]
    shapes = [
        (key, geometry.to_text([ring]), None)
        for key, ring in zip([1, 1, None, 2, 2, 3, 4], rings)
    ]
    # The malformed WKT is synthetic. The third window narrowly misses the adjacent shape.
    shapes += [(5, None, 0), (6, "POLYGON ((0 0", 0)]
    windows = [
        [make_square(3, 3, 2)],
        [make_square(3, 3, 2)],
        [make_square(21 + 2**-7, 0)],
        disc,
    ]
    disc_overlap_area = geometry.intersection_area(disc, [rings[-1]])
    expected = [(1, 0, 1.0), (1, 1, 1.0), (1, None, 15.0)] * 2 + [
        (None, 0, 4.0),
        (None, 1, 4.0),
        (None, None, 16.0),
    ]
    expected += [
        (2, None, 1.0),
        (2, None, 4.0),
        (4, 3, disc_overlap_area),
        (4, None, 9 - disc_overlap_area),
    ]
    actual = run_overlay(spark, shapes, windows, tmp_path)
    assert_rows_equal(
        actual,
        [(key, window, None, area) for key, window, area in expected],
        tolerance=1e-9,
    )
    assert len(join_calls) == 1


def test_overlay_handles_empty_windows_or_shapes(spark, as_if_huge, tmp_path):
    assert run_overlay(
        spark, [(1, geometry.to_text([make_square(0, 0)]), 5)], [], tmp_path
    ) == [(1, None, 5, 1.0)]
    assert run_overlay(spark, [], [[make_square(0, 0)]], tmp_path) == []


def test_repair_splits_bowtie_and_promotes_exterior_hole_to_shell(spark):
    bowtie = [make_ring((0, 0), (2, 2), (2, 0), (0, 2))]
    degenerate = [make_ring((0, 0), (1, 1), (2, 2))]
    self_touching = [
        make_ring((0, 0), (2, 0), (1, 1), (3, 1), (2, 0), (4, 0), (4, 4), (0, 4))
    ]
    invalid_shapes = [
        bowtie,
        [make_square(0, 0), make_square(5, 5)],
        degenerate,
        self_touching,
        [make_ring((1, 1), (1, 1), (1, 1))],
    ]
    shared_edge_wkt = "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((0 0, 1 1, 0 1, 0 0)))"
    shapes_df = frames.create_df(
        spark,
        enumerate([*map(geometry.to_text, invalid_shapes), shared_edge_wkt, None]),
        "id int, wkt string",
    )
    rows = [
        (key, [len(polygon) for polygon in geometry.parse_wkt(wkt)], area)
        for key, wkt, area in collect_rows(repair_shapes(shapes_df))
    ]
    assert_rows_equal(
        rows,
        [
            (0, [1, 1], 2.0),
            (1, [1, 1], 2.0),
            (2, [], 0.0),
            (3, [2], 15.0),
            (4, [], 0.0),
            (5, [1], 1.0),
        ],
    )


def test_union_of_clipped_tiles_equals_original_polygon(spark):
    shapes = [
        *LatticeShapeGenerator(4).polygons(40),
        [make_wavy_disc(0, 5, 300), make_wavy_disc(0, 1.5, 40)],
    ]
    rows = collect_rows(
        clip_to_tiles(frames.polygons(spark, shapes), 2).selectExpr(
            "id", "area", to_polygonal_wkt("polygons")
        )
    )
    for key, shape in enumerate(shapes):
        parts = [
            geometry.parse_wkt(wkt) for shape_id, _, wkt in rows if shape_id == key
        ]
        assert sum(
            area for shape_id, area, _ in rows if shape_id == key
        ) == pytest.approx(geometry.union_area([shape]))
        assert (
            geometry.symmetric_difference_area(
                [polygon for part in parts for polygon in part], [shape]
            )
            < 1e-12
        )
        assert all(map(geometry.is_valid_region, parts))


def test_audit_detects_every_defect_type(spark):
    large_square = make_square(0, 0, 9)
    shapes = [
        [large_square, make_square(1, 1), make_square(4, 1)],
        [large_square, make_square(20, 1)],
        [make_square(1, 1), large_square],
        [large_square, make_square(1, 1, 5), make_square(2, 2)],
        [large_square, make_square(1, 1), make_square(2, 2)],
        [make_wavy_disc(0, 5, 300), make_wavy_disc(0, 2, 40)],
        [make_ring((0, 0), (0, 0), (4, 0), (4, 0), (0, 3))],
        [make_ring((0, 0), (4, 0), (6, 0), (4, 0), (0, 3))],
        *(
            shape
            for config in LATTICE_CONFIGS.values()
            for shape in LatticeShapeGenerator(5, **config).polygons(100)
        ),
    ]
    expected = list(enumerate(map(geometry.defect, shapes)))
    assert len({status for _, status in expected}) == 6
    assert_rows_equal(audit_polygons(frames.polygons(spark, shapes)), expected)


def test_measure_preserves_precision_for_tiny_polygons_far_from_origin(spark):
    tiny_square = make_square(-120.5, 45.25, 2**-20)
    metrics_df = measure_polygons(
        frames.polygons(
            spark,
            [
                [tiny_square],
                [tiny_square[::-1]],
                [make_square(0, 0, 4), make_square(0, 0, 2)],
                [tiny_square, tiny_square],
            ],
        )
    )
    tiny_metrics = (2.0**-40, 2.0**-18, -120.5 + 2**-21, 45.25 + 2**-21)
    expected = [
        (0, *tiny_metrics),
        (1, *tiny_metrics),
        (2, 12.0, 24.0, 7 / 3, 7 / 3),
        (3, 0.0, 2.0**-17, None, None),
    ]
    assert_rows_equal(
        metrics_df.select("id", "area", "perimeter", "centroid_x", "centroid_y"),
        expected,
        tolerance=1e-14,
    )


def test_finds_duplicate_polygons_regardless_of_ring_representation(spark, at_any_size):
    vertices = [(0, 0), (1, 1), (1, 2), (0, 0), (2, 1), (3, 0)]
    shapes = [
        [make_ring(*vertices)],
        [make_ring(*vertices[3:], *vertices[:3])],
        [make_ring(*vertices[::-1])],
        [make_ring((-0.0, 0), *vertices)],
        [make_ring(*vertices, (1, 0))],
        [make_ring((5, 5), (5, 5), (5, 5))],
    ]
    expected = [(0, 0, 4), (1, 0, 4), (2, 0, 4), (3, 0, 4), (4, 4, 1), (5, 5, 1)]
    assert_rows_equal(
        find_duplicate_polygons(frames.polygons(spark, shapes), "id"), expected
    )


def test_polygonize_uses_four_connectivity(spark):
    raster = ["aaab", "a.ab", "aa.b", "..a."]
    rows = [
        (x - 2, -y, label)
        for y, line in enumerate(raster)
        for x, label in enumerate(line)
        if label != "."
    ]
    regions_df = polygonize(
        frames.create_df(spark, rows, "cx bigint, cy bigint, mark string"), "mark", 0.5
    )
    result_df = regions_df.selectExpr(
        "cx",
        "cy",
        "mark",
        "n_squares",
        "n_sides",
        "transform(rings, ring -> size(ring))",
    )
    assert_rows_equal(
        result_df,
        [
            (-2, -2, "a", 7, 16, [7, 5]),
            (0, -3, "a", 1, 4, [5]),
            (1, -2, "b", 3, 8, [5]),
        ],
    )


def test_polygonize_traces_region_with_many_holes_across_blocks(spark):
    cells_df = spark.range(3 * 5001).selectExpr(
        "id div 3 - 2000 AS cx", "id % 3 AS cy", "1 AS mark"
    )
    (region,) = polygonize(
        cells_df.filter("cy != 1 OR cx % 2 = 0"), "mark", 1
    ).collect()
    shell, *holes = ([tuple(vertex) for vertex in ring] for ring in region.rings)
    assert shell == make_ring((-2000, 0), (3001, 0), (3001, 3), (-2000, 3))
    assert holes == [make_square(x, 1)[::-1] for x in range(-1999, 3000, 2)]


def make_overlapping_squares(n: int) -> list:
    rng = random.Random(n)
    return [
        [make_square(rng.randrange(512) / 64, rng.randrange(512) / 64, 16)]
        for _ in range(n)
    ]


def test_batched_dissolve_of_overlapping_polygons_keeps_pair_count_linear(
    spark, monkeypatch
):
    pair_counts = []

    def spy_join_own_boxes(index, on):
        pair_counts.append((pairs_df := join_own_boxes(index, on)).count())
        return pairs_df

    monkeypatch.setattr("planara.operators.dissolve.join_own_boxes", spy_join_own_boxes)
    degenerate = [[make_ring((50, 0), (58 + n / 64, 0), (50, 0))] for n in range(40)]
    (dissolved,) = dissolve(
        frames.polygons(spark, make_overlapping_squares(400) + degenerate).selectExpr(
            "*", "1 AS batch"
        ),
        ["batch"],
    ).collect()
    coverage_mask = np.zeros((24 * 64, 24 * 64), bool)
    for (((x, y), *_),) in make_overlapping_squares(400):
        coverage_mask[int(x * 64) :, int(y * 64) :][: 16 * 64, : 16 * 64] = True
    assert (dissolved.n_pieces, dissolved.area) == (
        440,
        coverage_mask.sum() / 64**2,
    ) and sum(pair_counts) < 10 * 440


def test_overlapping_polygons_are_linked_through_shared_anchor(spark):
    shapes_df = frames.polygons(
        spark,
        [
            *make_overlapping_squares(400),
            [make_square(23, 12, 3)],
            [make_square(90, 0)],
        ],
        "node",
    )
    assert connectivity_links(index_shapes(shapes_df)).count() < 2 * 400
    assert_rows_equal(
        connected_shapes(shapes_df, "node").drop("node").distinct(),
        [(0, 401), (401, 1)],
    )


def test_trace_raises_on_hole_without_shell():
    clockwise_ring = np.array([0, 1j, 1 + 1j, 1])
    with pytest.raises(ArithmeticError, match="no shell"):
        trace(
            Segments(np.zeros(4, int), clockwise_ring, np.roll(clockwise_ring, -1)), 1
        )
