"""Robust orientation tests and intersection points. Numerically uncertain cases fall back to integer arithmetic."""

import numpy as np

from planara.kernels.arrays import cross

_RELATIVE_ERROR = 1e-15


def side(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return 1 where the point is left of the line from start to end, -1 where it is right, and 0 where collinear."""
    direction, to_point = end - start, point - start
    det = cross(direction, to_point)
    signs = (det > 0).astype(np.int8) - (det < 0)
    is_certain = (
        np.abs(det)
        > _RELATIVE_ERROR * _cross_error_scale(direction, to_point)
        + np.finfo(float).tiny
    )
    is_trivially_zero = ((direction.real == 0) | (to_point.imag == 0)) & (
        (direction.imag == 0) | (to_point.real == 0)
    )
    for i in np.flatnonzero(~(is_certain | is_trivially_zero | (point == end))):
        (ax, ay, bx, by, px, py), _ = _scale_to_integers(start[i], end[i], point[i])
        exact_det = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        signs[i] = (exact_det > 0) - (exact_det < 0)
    return signs


def intersection_point(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return the correctly rounded intersection of edges ab and cd, so all edges through one point agree on it."""
    with np.errstate(all="ignore"):
        det = cross(b - a, d - c)
        t = cross(c - a, d - c) / det
        error = (
            _RELATIVE_ERROR
            * (_cross_error_scale(c - a, d - c) + _cross_error_scale(b - a, d - c))
            / np.abs(det)
        )
        points = a + (t - error) * (b - a)
        upper_bounds = a + (t + error) * (b - a)
    for i in np.flatnonzero(points != upper_bounds):
        (ax, ay, bx, by, cx, cy, dx, dy), scale = _scale_to_integers(
            a[i], b[i], c[i], d[i]
        )
        denominator = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
        numerator = (cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)
        x = ax * denominator + numerator * (bx - ax)
        y = ay * denominator + numerator * (by - ay)
        points[i] = complex(x / (denominator * scale), y / (denominator * scale))
    return points


def _cross_error_scale(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.abs(u.real * v.imag) + np.abs(u.imag * v.real)


def _scale_to_integers(*points: complex) -> tuple[list[int], int]:
    """Return the coordinates scaled to integers, and the power-of-two scale factor."""
    ratios = [
        float(value).as_integer_ratio()
        for point in points
        for value in (point.real, point.imag)
    ]
    scale = max(denominator for _, denominator in ratios)
    return [
        numerator * (scale // denominator) for numerator, denominator in ratios
    ], scale
