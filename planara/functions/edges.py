"""Edges (line segments) represented as four SQL expressions."""

from typing import NamedTuple

from planara.functions.boxes import Box
from planara.functions.literals import Sql


class Edge(NamedTuple):
    """A line segment from ``x1, y1`` to ``x2, y2``. It may have zero length."""

    x1: Sql
    y1: Sql
    x2: Sql
    y2: Sql

    @classmethod
    def named(cls, prefix: str = "") -> "Edge":
        """Build an edge from columns or struct fields that start with ``prefix``, such as ``left_`` or ``edge.``."""
        return cls(*(prefix + name for name in cls._fields))

    @classmethod
    def between(cls, start: Sql, end: Sql) -> "Edge":
        return cls(f"{start}.x", f"{start}.y", f"{end}.x", f"{end}.y")

    def ends(self) -> list[tuple[Sql, Sql]]:
        return [(self.x1, self.y1), (self.x2, self.y2)]

    def box(self) -> Box:
        return Box.between(*self)

    def reversed(self) -> "Edge":
        return Edge(self.x2, self.y2, self.x1, self.y1)

    def turned_unless(self, condition: Sql) -> "Edge":
        return Edge(
            *(
                f"IF({condition}, {original}, {flipped})"
                for original, flipped in zip(self, self.reversed())
            )
        )

    def upward(self) -> "Edge":
        """Orient the edge with its lower endpoint first, or its left endpoint if it is horizontal."""
        return self.turned_unless(
            f"IF({self.y1} = {self.y2}, {self.x1} <= {self.x2}, {self.y1} < {self.y2})"
        )

    def has_length(self) -> Sql:
        return f"({self.x1} != {self.x2} OR {self.y1} != {self.y2})"

    def has_end(self, x: Sql, y: Sql) -> Sql:
        return (
            "("
            + " OR ".join(
                f"{end_x} = {x} AND {end_y} = {y}" for end_x, end_y in self.ends()
            )
            + ")"
        )

    def columns(self, prefix: str = "") -> list[Sql]:
        return [f"{value} AS {name}" for value, name in zip(self, Edge.named(prefix))]

    def struct(self) -> Sql:
        return f"struct({', '.join(self.columns())})"
