"""Load the standard tables into plain Python values with DuckDB."""

from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import duckdb

from planara.queries.sql import with_collections, load_statement
from tests.support import geometry


def group_by(
    items: Iterable, key: Callable, value: Callable = lambda item: item
) -> defaultdict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(value(item))
    return groups


def box_of(row) -> tuple:
    return (
        (row.x, row.y, row.x, row.y)
        if hasattr(row, "x")
        else (row.minx, row.miny, row.maxx, row.maxy)
    )


def bbox_join(left: list, right: list, margin: float = 0.0) -> list[tuple]:
    """Return the pairs of rows whose bounding boxes intersect within the margin."""
    pairs = geometry.find_intersecting_boxes(
        list(map(box_of, left)), list(map(box_of, right)), margin
    )
    return [(left[i], right[j]) for i, j in pairs]


def point_in_polygon_join(polygons: list, points: list) -> list[tuple]:
    return [
        (polygon, point)
        for polygon, point in bbox_join(polygons, points)
        if geometry.holds(polygon.rings, (point.x, point.y))
    ]


def intersects_join(left: list, right: list) -> list[tuple]:
    return [
        (left_row, right_row)
        for left_row, right_row in bbox_join(left, right)
        if geometry.intersect(left_row.rings, right_row.rings)
    ]


def _to_vertex_tuples(value):
    if not isinstance(value, list):
        return value
    return (
        tuple(value)
        if isinstance(value[0], float)
        else [_to_vertex_tuples(item) for item in value]
    )


def _cached_table(query: str) -> cached_property:
    return cached_property(lambda tables: tables.select(query))


class ReferenceTables:
    coverage = _cached_table("FROM coverage")
    zones = _cached_table("FROM zones")
    roads = _cached_table("FROM roads")
    boxes = _cached_table("FROM boxes")
    landmarks = _cached_table("FROM landmarks")
    probes = _cached_table("FROM probes")
    readings = _cached_table("FROM located_cells WHERE lst > 0")
    shapes = _cached_table("FROM wkt_polygons WHERE source = 'stored_shapes'")
    districts = _cached_table("FROM wkt_polygons WHERE source = 'districts'")

    def __init__(self, folder: str):
        self._database = duckdb.connect()
        for table_path in Path(folder).glob("*.parquet"):
            self._database.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)

    def select(self, query: str) -> list:
        result = self._database.sql(with_collections(query))
        row_cls = namedtuple("row", result.columns)
        return [
            row_cls(*map(_to_vertex_tuples, values)) for values in result.fetchall()
        ]

    def stated(self, query_name: str) -> list[tuple]:
        return self._database.sql(load_statement(query_name)).fetchall()

    @cached_property
    def zones_with_probes(self) -> list[tuple]:
        return point_in_polygon_join(self.zones, self.probes)

    @cached_property
    def zones_with_landmarks(self) -> list[tuple]:
        return point_in_polygon_join(self.zones, self.landmarks)

    @cached_property
    def coverage_with_zones(self) -> list[tuple]:
        return intersects_join(self.coverage, self.zones)

    @cached_property
    def district_ids_with_probes(self) -> set[tuple]:
        return {
            (district.id, probe)
            for district, probe in point_in_polygon_join(self.districts, self.probes)
        }
