"""Exact orientation test for a point relative to an edge. All geometric predicates are built on this test.

Double-precision arithmetic decides nearly all cases. When rounding error could change the sign, the determinant is
recomputed exactly (Shewchuk, "Adaptive precision floating-point arithmetic and fast robust geometric
predicates", 1997). The result is exact if all nonzero coordinates are between 1e-100 and 1e300 in magnitude, and
none is more than 1e280 times as large as another.
"""

from planara.functions.edges import Edge
from planara.functions.literals import Sql, double

_RELATIVE_ERROR = double(1e-15)
_SPLITTER = double(2**27 + 1)
_SCALED_BITS = 500


def orientation_sign(edge: Edge, x: Sql, y: Sql) -> Sql:
    """Return 1 if the point is left of the line through an edge, -1 if it is right, and 0 if it is collinear."""
    return f"nanvl({_fast_orientation(edge, x, y)}, {_exact_orientation(edge, x, y)})"


def classify_edge_intersection(first: Edge, second: Edge) -> Sql:
    """Classify two edges whose bounding boxes intersect: -1 if they cross in their interiors, 0 if they otherwise
    touch or overlap, and 1 if they are disjoint."""
    tests = [
        (edge, *end)
        for edge, other in ((first, second), (second, first))
        for end in other.ends()
    ]
    combine_signs = "greatest({} * {}, {} * {})".format
    test_structs = ", ".join(
        f"struct({', '.join(edge.columns())}, {x} AS x, {y} AS y)"
        for edge, x, y in tests
    )
    signs = f"transform(array({test_structs}), _test -> {_exact_orientation(Edge.named('_test.'), '_test.x', '_test.y')})"
    exact_result = f"transform(array({signs}), _sides -> {combine_signs(*(f'_sides[{i}]' for i in range(4)))})[0]"
    return f"nanvl({combine_signs(*(_fast_orientation(*test) for test in tests))}, {exact_result})"


def _fast_orientation(edge: Edge, x: Sql, y: Sql) -> Sql:
    """Return the orientation sign in double precision, or NaN if rounding error could have changed it."""
    x1, y1, x2, y2 = edge
    det_left = f"({x2} - {x1}) * ({y} - {y1})"
    det_right = f"({y2} - {y1}) * ({x} - {x1})"
    return f"""CASE
        WHEN abs({det_left} - {det_right}) >= {_RELATIVE_ERROR} * abs({det_left}) THEN sign({det_left} - {det_right})
        WHEN {x} = {x2} AND {y} = {y2} THEN 0D
        ELSE double('NaN') END"""


def _exact_orientation(edge: Edge, x: Sql, y: Sql) -> Sql:
    x1, y1, x2, y2 = edge
    xs = _scale_to_safe_range(
        [x1, f"-({x1})", x2, f"-({x2})", x, f"-({x})"], [x1, x2, x]
    )
    return _sign_of_sum(
        _exact_products(xs, _scale_to_safe_range([y2, y, y, y1, y1, y2], [y1, y2, y]))
    )


def _scale_to_safe_range(values: list[Sql], axis_coords: list[Sql]) -> Sql:
    """Scale values by a power of two, derived from ``axis_coords``, so that products neither overflow nor underflow."""
    max_abs = (
        f"greatest({', '.join(f'abs({coordinate})' for coordinate in axis_coords)}, 1D)"
    )
    return f"transform(array({', '.join(values)}), _c -> _c * pow(2, {_SCALED_BITS} - rint(log2({max_abs}))))"


def _split_double(value: Sql) -> tuple[Sql, Sql]:
    """Split a double into 26-bit high and low parts (Veltkamp splitting), so that products of parts are exact."""
    high = f"({_SPLITTER} * {value} - ({_SPLITTER} * {value} - {value}))"
    return high, f"({value} - {high})"


def _exact_products(left: Sql, right: Sql) -> Sql:
    """Return an array of doubles whose exact sum is the dot product of two arrays."""
    partial_products = ", ".join(
        f"{a} * {b}" for a in _split_double("_u") for b in _split_double("_v")
    )
    return f"flatten(zip_with({left}, {right}, (_u, _v) -> array({partial_products})))"


def _sign_of_sum(terms: Sql) -> Sql:
    """Return the exact sign of a sum of doubles.

    The running sum is a floating-point expansion: non-overlapping components of increasing magnitude, so the last
    component determines the sign.
    """
    total = "(_sum.top + _part)"
    roundoff = f"IF(abs(_sum.top) >= abs(_part), _part - ({total} - _sum.top), _sum.top - ({total} - _part))"
    next_expansion = f"""aggregate(
        _parts,
        struct(array(0D) AS rest, _term AS top),
        (_sum, _part) -> struct(concat(_sum.rest, array({roundoff})) AS rest, {total} AS top),
        _sum -> array_remove(concat(_sum.rest, array(_sum.top)), 0D))"""
    sign = "coalesce(sign(get(_parts, size(_parts) - 1)), 0D)"
    return f"aggregate({terms}, array(0D), (_parts, _term) -> {next_expansion}, _parts -> {sign})"
