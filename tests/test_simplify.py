import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from planara.functions.wkt import polygon_text
from planara.kernels.simplification import find_retained_vertices
from planara.operators.simplify import simplify_borders
from tests.support import frames, geometry, simplifying
from tests.support.comparing import collect_rows
from tests.support.frames import LatticeShapeGenerator, make_ring

vertices = st.tuples(*[st.integers(-8, 8).map(float)] * 2)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.lists(vertices, min_size=2, max_size=25), min_size=1, max_size=5))
def test_dropped_vertices_stay_within_tolerance(paths):
    path_array = pa.array([[{"x": x, "y": y} for x, y in path] for path in paths])
    for path, retained_indices in zip(
        paths, find_retained_vertices(path_array, 2.1).to_pylist(), strict=True
    ):
        assert simplifying.is_within_tolerance(
            path, [path[index] for index in retained_indices], 2.1
        )


def run_simplify(spark, shapes: list, tolerance: float) -> list:
    rows = collect_rows(
        simplify_borders(frames.polygons(spark, shapes), "id", tolerance).selectExpr(
            "id", polygon_text()
        )
    )
    simplified = {key: geometry.parse_wkt(wkt)[0] for key, wkt in rows}
    simplifying.assert_same_topology(dict(enumerate(shapes)), simplified, tolerance)
    return [simplified[key] for key in sorted(simplified)]


def test_borders_are_simplified_only_where_topology_is_preserved(spark):
    border = [(5, 0), (5.2, 2), (4.8, 4), (5.2, 6), (5, 8)]
    west = [make_ring((0, 0), *border, (0, 8))]
    east = [make_ring((9, 0), (9, 8), *border[::-1])]
    bay = [make_ring((20, 0), (25, 0.4), (30, 0), (30, 9), (20, 9))]
    islet = [make_ring((25, 0.1), (25.1, 0.1), (25, 0.2))]
    lens = [make_ring((40, 0), (45, -0.2), (50, 0), (45, 0.2))]
    circle = make_ring(
        *((70 + 5 * math.cos(k / 10), 5 * math.sin(k / 10)) for k in range(62))
    )
    enclosing_polygon = [
        *geometry.make_rectangle(60, -10, 80, 10),
        make_ring(*circle[20:-1], *circle[:20])[::-1],
    ]
    simplified = run_simplify(
        spark, [west, east, bay, islet, lens, [circle], enclosing_polygon], 0.5
    )
    assert [len(shape[0]) for shape in simplified[:2]] == [5, 5] and simplified[
        2:5
    ] == [bay, islet, lens]
    assert len(simplified[5][0]) < 15 and set(simplified[5][0]) == set(simplified[6][1])


def test_preserves_topology_of_overlapping_polygons(spark):
    run_simplify(spark, LatticeShapeGenerator(1, size=30).polygons(60), 1.5)
