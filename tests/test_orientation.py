import math
import random

import numpy as np
import pytest

from planara.functions.edges import Edge
from planara.functions.orientation import orientation_sign
from planara.kernels import exact
from tests.support import frames, geometry
from tests.support.comparing import collect_rows


@pytest.fixture(scope="module")
def near_misses() -> list[tuple]:
    """Return point triples that are collinear up to rounding, or one ULP off, across a wide range of magnitudes."""
    rng, cases = random.Random(1), []
    for _ in range(3000):
        a, b = (
            [rng.uniform(-1, 1) * 10 ** rng.choice([-9, -2, 0, 2, 7]) for _ in "xy"]
            for _ in "ab"
        )
        t = rng.choice([0, 0.5, 1, 2, rng.random()])
        x, y = (start + t * (end - start) for start, end in zip(a, b))
        cases.append(
            (
                tuple(a),
                tuple(b),
                (x, rng.choice([y, math.nextafter(y, 1e9)]) if y else y),
            )
        )
    return cases + [((0.1, 0.1), (97.3, 97.3), (k / 7, k / 7)) for k in range(20)]


def test_orientation_expression_is_exact(spark, near_misses):
    schema = "n int, x1 double, y1 double, x2 double, y2 double, x double, y double"
    cases_df = frames.create_df(
        spark,
        [(n, *a, *b, *point) for n, (a, b, point) in enumerate(near_misses)],
        schema,
    )
    expected = [geometry.orientation(*case) for case in near_misses]
    assert sorted(
        collect_rows(cases_df.selectExpr("n", orientation_sign(Edge.named(), "x", "y")))
    ) == list(enumerate(expected))
    assert set(expected) == {-1, 0, 1}


def test_orientation_kernel_is_exact(near_misses):
    a, b, point = (
        np.array([complex(*case[n]) for case in near_misses]) for n in range(3)
    )
    assert exact.side(a, b, point).tolist() == [
        geometry.orientation(*case) for case in near_misses
    ]


def test_naive_floating_point_misclassifies_nearly_collinear_points(near_misses):
    def naive_orientation(a, b, c):
        return np.sign((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]))

    assert (
        sum(
            naive_orientation(*case) != geometry.orientation(*case)
            for case in near_misses
        )
        > 100
    )


def test_concurrent_edges_yield_identical_intersection_point():
    edge_a = (0j, 1 + 1j)
    edge_b = (1j, 1 - 1j)
    edge_c = (1 + 0j, -1 + 1j)
    endpoints = np.array([(*edge_a, *edge_b), (*edge_c, *edge_a), (*edge_b, *edge_c)]).T
    assert exact.intersection_point(*endpoints).tolist() == [complex(1 / 3, 1 / 3)] * 3
