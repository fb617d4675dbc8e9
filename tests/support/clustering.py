"""Brute-force DBSCAN reference implementation that compares all pairs of points."""

import numpy as np

from tests.support.geometry import components


def dbscan(points: list[tuple], radius: float, min_points: int) -> list[tuple]:
    """Return ``(key, role, cluster_id)`` for each ``(key, x, y)`` point, where role is core, border or noise."""
    keys, xs, ys = (np.array([point[i] for point in points]) for i in range(3))
    neighbours = {
        key: keys[(xs - x) * (xs - x) + (ys - y) * (ys - y) <= radius * radius].tolist()
        for key, x, y in points
    }
    core_keys = {
        key
        for key, neighbour_keys in neighbours.items()
        if len(neighbour_keys) >= min_points
    }
    core_clusters = components(
        core_keys,
        [
            (key, other)
            for key in core_keys
            for other in neighbours[key]
            if other in core_keys
        ],
    )
    assignments = {
        key: min(
            (core_clusters[other] for other in neighbour_keys if other in core_keys),
            default=None,
        )
        for key, neighbour_keys in neighbours.items()
    }
    return [
        (
            key,
            "core" if key in core_keys else "noise" if cluster_id is None else "border",
            cluster_id,
        )
        for key, cluster_id in assignments.items()
    ]
