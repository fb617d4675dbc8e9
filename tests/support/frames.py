"""Builders for small test DataFrames. Each shape's id is its index in the input list."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.geometry import box

_BBOX_SCHEMA = "minx double, miny double, maxx double, maxy double"
_VERTICES_TYPE = "array<struct<x: double, y: double>>"


def table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def polygons(spark: SparkSession, shapes, id_col: str = "id") -> DataFrame:
    rows = [(i, rings, *box(rings)) for i, rings in enumerate(shapes)]
    return create_df(
        spark, rows, f"{id_col} bigint, rings array<{_VERTICES_TYPE}>, {_BBOX_SCHEMA}"
    )


def paths(spark: SparkSession, lines, id_col: str = "id") -> DataFrame:
    return create_df(
        spark,
        [(i, line, *box([line])) for i, line in enumerate(lines)],
        f"{id_col} bigint, path {_VERTICES_TYPE}, {_BBOX_SCHEMA}",
    )


def create_rectangles_df(spark: SparkSession, boxes, id_col: str = "id") -> DataFrame:
    return create_df(
        spark,
        [(i, *bounds) for i, bounds in enumerate(boxes)],
        f"{id_col} bigint, {_BBOX_SCHEMA}",
    )


def points(spark: SparkSession, positions, id_col: str = "id") -> DataFrame:
    return create_df(
        spark,
        [(i, *position) for i, position in enumerate(positions)],
        f"{id_col} bigint, x double, y double",
    )


def make_ring(*vertices) -> list:
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


class LatticeShapeGenerator:
    """Generate random shapes on a small lattice.

    With so few distinct coordinates, shared boundaries, touching shapes, self-intersections and degenerate
    geometries are common. If ``step`` is not a power of two, floating-point rounding leaves otherwise collinear
    points slightly off the line.
    """

    def __init__(
        self, seed: int, step: float = 1.0, origin: float = -4.0, size: int = 9
    ):
        self._random = random.Random(seed)
        self._step = step
        self._origin = origin
        self._size = size

    def _position(self, i: float, j: float) -> tuple[float, float]:
        return self._origin + i * self._step, self._origin + j * self._step

    def _vertices(self, corner: tuple[int, int], extent: int, n: int) -> list:
        return [
            self._position(
                *(start + self._random.randint(0, extent) for start in corner)
            )
            for _ in range(n)
        ]

    def _patch(self) -> tuple[tuple[int, int], int]:
        extent = self._random.choice([0, 1, 1, 2, 2, 2, 3, 3, 4, self._size])
        return (
            self._random.randint(0, self._size - extent),
            self._random.randint(0, self._size - extent),
        ), extent

    def all_points(self) -> list:
        return [
            self._position(i / 2, j / 2)
            for i in range(2 * self._size + 1)
            for j in range(2 * self._size + 1)
        ]

    def paths(self, n: int) -> list:
        return [
            self._vertices(*self._patch(), self._random.choice([2, 2, 3, 5, 20]))
            for _ in range(n)
        ]

    def boxes(self, n: int) -> list:
        return [box([self._vertices(*self._patch(), 3)]) for _ in range(n)]

    def polygons(self, n: int) -> list:
        def generate_ring(patch):
            vertices = self._vertices(
                *patch, self._random.choice([3, 3, 3, 4, 4, 4, 5, 6, 7, 19])
            )
            west, south, east, north = box([vertices])
            return make_ring(
                *self._random.choice(
                    [
                        vertices,
                        vertices,
                        [(west, south), (east, south), (east, north), (west, north)],
                    ]
                )
            )

        patches = [self._patch() for _ in range(n)]
        return [
            [generate_ring(patch) for _ in range(self._random.choice([1, 1, 1, 2]))]
            for patch in patches
        ]


LATTICE_CONFIGS = {
    "exact": {},
    "inexact": {"step": 0.1, "origin": -97.3},
    "around_zero": {"step": 0.1, "origin": -0.3},
}
