"""Axis-aligned bounding boxes represented as four SQL expressions."""

from typing import NamedTuple

from planara.functions.literals import Sql, double
from planara.geometry import BBOX_COLUMNS, Envelope


class Box(NamedTuple):
    """A bounding box whose inclusive bounds are SQL expressions."""

    minx: Sql
    miny: Sql
    maxx: Sql
    maxy: Sql

    @classmethod
    def named(cls, prefix: str = "") -> "Box":
        """Build a box from the columns or struct fields that start with ``prefix``, such as ``left_`` or ``chain.``."""
        return cls(*(prefix + name for name in BBOX_COLUMNS))

    @classmethod
    def fixed(cls, envelope: Envelope) -> "Box":
        return cls(*map(double, envelope))

    @classmethod
    def point(cls, x: Sql = "x", y: Sql = "y") -> "Box":
        return cls(x, y, x, y)

    @classmethod
    def between(cls, x1: Sql, y1: Sql, x2: Sql, y2: Sql) -> "Box":
        """Build a box from two opposite corners."""
        return cls(
            f"least({x1}, {x2})",
            f"least({y1}, {y2})",
            f"greatest({x1}, {x2})",
            f"greatest({y1}, {y2})",
        )

    @classmethod
    def around(cls, vertices: Sql) -> "Box":
        xs, ys = f"{vertices}.x", f"{vertices}.y"
        return cls(
            f"array_min({xs})",
            f"array_min({ys})",
            f"array_max({xs})",
            f"array_max({ys})",
        )

    def columns(self) -> list[Sql]:
        """Return the four bounds aliased to the standard bounding box column names."""
        return [f"{bound} AS {name}" for bound, name in zip(self, BBOX_COLUMNS)]

    def overall(self) -> dict[str, Sql]:
        """Return aggregate expressions, keyed by column name, for the bounding box of all rows."""
        return {name: f"{name[:3]}({bound})" for name, bound in zip(BBOX_COLUMNS, self)}

    def grown(self, distance: float) -> "Box":
        """Expand the box by ``distance`` on all sides, plus a small tolerance for floating-point error."""
        margin = double(distance * (1 + 1e-9))
        return (
            Box(*(f"({bound} {sign} {margin})" for bound, sign in zip(self, "--++")))
            if distance
            else self
        )

    def common(self, other: "Box") -> "Box":
        return Box(
            f"greatest({self.minx}, {other.minx})",
            f"greatest({self.miny}, {other.miny})",
            f"least({self.maxx}, {other.maxx})",
            f"least({self.maxy}, {other.maxy})",
        )

    def meets(self, other: "Box") -> Sql:
        return (
            f"({self.miny} <= {other.maxy} AND {other.miny} <= {self.maxy}"
            f" AND {self.minx} <= {other.maxx} AND {other.minx} <= {self.maxx})"
        )

    def covers(self, other: "Box") -> Sql:
        return (
            f"({self.minx} <= {other.minx} AND {other.maxx} <= {self.maxx}"
            f" AND {self.miny} <= {other.miny} AND {other.maxy} <= {self.maxy})"
        )

    def holds(self, x: Sql = "x", y: Sql = "y") -> Sql:
        return self.covers(Box.point(x, y))

    def rings(self) -> Sql:
        """Convert the box to a polygon: one ring of five vertices, counterclockwise from the lower left corner."""
        west, south, east, north = self
        corners = [
            (west, south),
            (east, south),
            (east, north),
            (west, north),
            (west, south),
        ]
        return f"array(array({', '.join(f'struct({x} AS x, {y} AS y)' for x, y in corners)}))"
