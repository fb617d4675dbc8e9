"""Outlines: an index over a geometry's edges that lets predicates skip most of them.

An outline is an array of chains. A chain is a run of consecutive vertices ``xs, ys`` with their bounding box and
the index of the ring or path (``line``) that it belongs to. Predicates scan only the chains near the query
location, so their cost grows roughly with the square root of the vertex count.
"""

import sys

from planara.functions.boxes import Box
from planara.functions.literals import Sql, double

_MIN_CHAIN_LENGTH = 16

# Upper bound on all x coordinates. Use it only in comparisons: arithmetic with it would overflow.
RAY_END_X = double(sys.float_info.max)


def _build_chain(
    box: Box, line_index: Sql, xs: Sql, ys: Sql, is_ray: bool = False
) -> Sql:
    return f"struct({', '.join(box.columns())}, {line_index} AS line, {is_ray} AS is_ray, {xs} AS xs, {ys} AS ys)"


def _build_ray(x: Sql, y: Sql, line_index: Sql) -> Sql:
    return _build_chain(
        Box(x, y, RAY_END_X, y),
        line_index,
        f"array({x}, {RAY_END_X})",
        f"array({y}, {y})",
        is_ray=True,
    )


def build_outline(lines: Sql) -> Sql:
    """Build the outline of an array of rings or paths."""
    chain_length = f"greatest({_MIN_CHAIN_LENGTH}, int(sqrt(size(_line))))"
    slices = f"transform(sequence(1, size(_line) - 1, {chain_length}), _start -> slice(_line, _start, {chain_length} + 1))"
    runs = f"transform({slices}, _slice -> struct(_slice.x AS x, _slice.y AS y))"
    chain = _build_chain(Box.around("_run"), "_number", "_run.x", "_run.y")
    return f"flatten(transform({lines}, (_line, _number) -> transform({runs}, _run -> {chain})))"


def build_rays(lines: Sql) -> Sql:
    """For each ring or path, build a chain for the horizontal ray extending right from its first vertex.

    Used for ray casting: the polygon edges that a ray crosses determine whether the vertex is inside that polygon.
    """
    return f"transform({lines}, (_line, _number) -> {_build_ray('_line[0].x', '_line[0].y', '_number')})"


def build_box_outline(box: Box) -> Sql:
    """Build the outline of a box without using a SQL lambda."""
    west, south, east, north = box
    xs = f"array({west}, {east}, {east}, {west}, {west})"
    ys = f"array({south}, {south}, {north}, {north}, {south})"
    return f"array({_build_chain(box, '0', xs, ys)})"


def build_box_rays(box: Box) -> Sql:
    """Build an array containing the single ray of a box."""
    return f"array({_build_ray(box.minx, box.miny, '0')})"


def simplify_runs_for_box(chains: Sql, box: Box) -> Sql:
    """Return the vertex runs ``xs, ys`` of a simplified geometry that is identical to the original within ``box``.

    Outside its own bounding box, a chain divides the plane the same way as its chord, so chains that do not
    intersect ``box`` are reduced to their two endpoints.
    """
    chord = ", ".join(
        f"array(_chain.{axis}[0], element_at(_chain.{axis}, -1)) AS {axis}"
        for axis in ("xs", "ys")
    )
    full_run = "_chain.xs AS xs, _chain.ys AS ys"
    return f"transform({chains}, _chain -> IF({Box.named('_chain.').meets(box)}, struct({full_run}), struct({chord})))"


def simplify_outline_for_box(chains: Sql, box: Box) -> Sql:
    """Simplify an outline, preserving the result of :func:`simplify_runs_for_box` for ``box`` and any box within it."""
    chord = (
        f"array(_chain.{axis}[0], element_at(_chain.{axis}, -1))"
        for axis in ("xs", "ys")
    )
    chain_box = Box.named("_chain.")
    return f"transform({chains}, _chain -> IF({chain_box.meets(box)}, _chain, {_build_chain(chain_box, '_chain.line', *chord)}))"
