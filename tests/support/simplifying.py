"""Invariant checks for simplified lines and polygon boundaries."""

from itertools import pairwise

from tests.support import geometry


def douglas_peucker_size(path: list, tolerance: float) -> int:
    distances = [
        geometry.distance_to_lines([[path[0], path[-1]]], vertex)
        for vertex in path[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return 2
    split = distances.index(max(distances)) + 1
    return (
        douglas_peucker_size(path[: split + 1], tolerance)
        + douglas_peucker_size(path[split:], tolerance)
        - 1
    )


def is_within_tolerance(path: list, simplified: list, tolerance: float) -> bool:
    """Check that vertex order and endpoints are preserved and each dropped vertex is near the segment replacing it."""
    reachable = {0} if path[0] == simplified[0] else set()
    for segment in pairwise(simplified):
        starts, reachable = reachable, set()
        for start in starts:
            for index in range(start + 1, len(path)):
                if path[index] == segment[1]:
                    reachable.add(index)
                elif geometry.distance_to_lines([segment], path[index]) > tolerance:
                    break
    return len(path) - 1 in reachable


def get_topological_relation(left: list, right: list) -> tuple[bool, bool, bool]:
    """Return whether two polygons intersect, share a boundary segment, and overlap in area."""
    if not geometry.intersect(left, right):
        return False, False, False
    return (
        True,
        geometry.shared_boundary_length(left, right) > 0,
        geometry.intersection_area(left, right) > 1e-14,
    )


def assert_same_topology(before: dict, after: dict, tolerance: float) -> None:
    assert before.keys() == after.keys()
    retained_vertices = {
        vertex for polygon in after.values() for ring in polygon for vertex in ring
    }
    for key, polygon in before.items():
        for old_ring, new_ring in zip(polygon, after[key], strict=True):
            assert set(new_ring) == retained_vertices.intersection(
                old_ring
            ), "a vertex must be dropped from all rings or from none"
            assert all(
                geometry.distance_to_lines([new_ring], vertex) <= tolerance
                for vertex in set(old_ring) - retained_vertices
            )
        assert geometry.defect(after[key]) == geometry.defect(polygon)
    keys = list(before)
    boxes = [geometry.box(polygon) for polygon in before.values()]
    for key_a, key_b in (
        (keys[i], keys[j])
        for i, j in geometry.find_intersecting_boxes(boxes, boxes)
        if i < j
    ):
        assert get_topological_relation(
            after[key_a], after[key_b]
        ) == get_topological_relation(before[key_a], before[key_b]), (key_a, key_b)
