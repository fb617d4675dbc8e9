"""Functions on vertex arrays (rings and paths)."""

from planara.functions.edges import Edge
from planara.functions.literals import Sql


def coords_to_vertices(coords: Sql) -> Sql:
    """Convert a flat array ``x1, y1, x2, y2, ...`` to an array of vertices."""
    vertex = f"struct({coords}[_at] AS x, {coords}[_at + 1] AS y)"
    return f"transform(sequence(0, array_size({coords}) - 2, 2), _at -> {vertex})"


def map_edges(vertices: Sql, edge_expr: Sql) -> Sql:
    """Evaluate ``edge_expr`` for each edge; it refers to the edge's endpoints as ``_from`` and ``_to``."""
    n_edges = f"size({vertices}) - 1"
    return f"zip_with(slice({vertices}, 1, {n_edges}), slice({vertices}, 2, {n_edges}), (_from, _to) -> {edge_expr})"


def edges(vertices: Sql) -> Sql:
    """Return the edges in vertex order, each as a struct of ``x1, y1, x2, y2``."""
    return map_edges(vertices, Edge.between("_from", "_to").struct())


def remove_consecutive_duplicates(vertices: Sql) -> Sql:
    """Remove consecutive duplicate vertices."""
    return f"filter({vertices}, (_vertex, _at) -> _at = 0 OR _vertex != {vertices}[_at - 1])"


def is_closed(vertices: Sql) -> Sql:
    """Check whether the first and last vertices have equal coordinates."""
    return f"({vertices}[0] = element_at({vertices}, -1))"


def vertex_count(rings: Sql = "rings") -> Sql:
    """Count a polygon's vertices, including closing and duplicate vertices."""
    return f"aggregate({rings}, 0, (_count, _ring) -> _count + size(_ring))"


def rotate_ring(ring: Sql, start_index: Sql) -> Sql:
    """Rotate a closed ring so that it starts at the zero-based ``start_index``."""
    return f"concat(slice({ring}, {start_index} + 1, size({ring})), slice({ring}, 2, {start_index}))"


def canonicalize_ring(ring: Sql) -> Sql:
    """Return the lexicographically smallest rotation of a closed ring, over both directions.

    The ring must have no consecutive duplicate vertices.
    """
    start_indices = (
        f"filter(sequence(0, size({ring}) - 1), _at -> {ring}[_at] = _lowest)"
    )
    rotations = f"transform({start_indices}, _start -> {rotate_ring(ring, '_start')})"
    min_rotation = (
        f"array_min(transform({rotations}, _turn -> least(_turn, reverse(_turn))))"
    )
    return f"transform(array(array_min({ring})), _lowest -> {min_rotation})[0]"


def fingerprint(*values: Sql) -> Sql:
    """Compute a 128-bit hash to use as a grouping or join key in place of large geometries."""
    hash_args = ", ".join(values)
    return f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
