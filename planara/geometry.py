"""DataFrame schemas for geometries.

A collection is an ordinary DataFrame. Its geometry columns determine its kind; all other columns are attributes
that the operators pass through.

* points: ``x``, ``y``
* boxes: ``minx``, ``miny``, ``maxx``, ``maxy``
* paths: ``path array<struct<x, y>>`` and the four bounding box columns
* polygons: ``rings array<array<struct<x, y>>>`` (closed rings, exterior first) and the four bounding box columns

Geometries are closed sets. A polygon includes its boundary and its interior, as defined by the even-odd rule.
"""

from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame

BBOX_COLUMNS = ("minx", "miny", "maxx", "maxy")


class GeometryKind(Enum):
    """Supported geometry kinds. Each value lists the kind's geometry columns."""

    POLYGON = ("rings", *BBOX_COLUMNS)
    PATH = ("path", *BBOX_COLUMNS)
    RECTANGLE = BBOX_COLUMNS
    POINT = ("x", "y")


class Envelope(NamedTuple):
    """An axis-aligned rectangle that includes its boundary."""

    minx: float
    miny: float
    maxx: float
    maxy: float

    def swapped(self) -> "Envelope":
        return Envelope(self.miny, self.minx, self.maxy, self.maxx)


def infer_geometry_kind(df: DataFrame) -> GeometryKind:
    """Infer the geometry kind of a DataFrame from its column names."""
    columns = set(df.columns)
    for kind in GeometryKind:
        if columns.issuperset(kind.value):
            return kind
    raise ValueError(f"no geometry among the columns {df.columns}")


def get_attribute_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-geometry columns."""
    geometry_cols = infer_geometry_kind(df).value
    return [name for name in df.columns if name not in geometry_cols]
