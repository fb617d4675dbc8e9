"""Polygonization of classified rasters.

An incomplete boundary is never collected in one place. Cell sides are merged into chains within each block, then open
chains are merged in progressively larger blocks until each forms a ring. Only corner vertices are retained.
"""

from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from planara.functions.literals import Sql, double, inline_int_rows
from planara.kernels.chains import merge_chains
from planara.operators.components import connected_components
from planara.plans.frames import named, union_all
from planara.plans.staging import stage, stage_measured

# Partition sides into blocks of 256 by 256 cells, so that nearly all graph edges are contracted within a partition.
_BLOCK_BITS = 9
# Block size grows by this many bits along each axis with every pass over the open chains.
_GROWTH_BITS = 4
_DIRECTIONS = ((1, 0), (0, 1), (-1, 0), (0, -1))


def polygonize(cells: DataFrame, value: str, cell_size: float) -> DataFrame:
    """Convert each 4-connected region of equal-valued cells ``cx, cy`` into a polygon.

    Returns one row per region with its first cell (lowest ``cx``, then ``cy``), its value, its cell count
    ``n_squares``, its number of boundary sides ``n_sides``, and its ``rings``.
    """
    # Key each side by its midpoint, in half-cell units. It links two equal-valued cells, or else is a boundary side.
    sides = stage(
        cells.selectExpr("*", inline_int_rows(_DIRECTIONS, "dx", "dy"))
        .selectExpr(
            value,
            f"cx * {2**32} + cy + {2**31} AS square",
            "2 * cx + 1 + dx AS mx",
            "2 * cy + 1 + dy AS my",
        )
        .selectExpr(
            "*",
            f"shiftright(mx, {_BLOCK_BITS}) AS block_x",
            f"shiftright(my, {_BLOCK_BITS}) AS block_y",
        )
        .repartition("block_x", "block_y")
        .groupBy("block_x", "block_y", "mx", "my", value)
        .agg(*named(node="min(square)", other="max(square)"))
        .drop("block_x", "block_y")
    )
    sides = stage(connected_components(sides, sides.where("node != other")))
    aggregates = named(
        cx=_unpack_column("min(node)"),
        cy=_unpack_row("min(node)"),
        n_squares="sum(IF(node = other, 1, 2)) div 4",
        n_sides="count_if(node = other)",
    )
    half_cell = double(cell_size / 2)
    start_index = "int(array_position(corners, array_min(corners)))"
    closed_ring = f"concat(slice(corners, {start_index}, size(corners)), slice(corners, 1, {start_index}))"
    ring = f"transform({closed_ring}, _corner -> struct(_corner.x * {half_cell} AS x, _corner.y * {half_cell} AS y))"
    # Each ring starts at its minimum corner, so the shell always sorts before its holes.
    rings = _assemble_rings(_link_border_sides(sides.where("node = other"))).selectExpr(
        "component", f"{ring} AS ring"
    )
    borders = rings.groupBy("component").agg(
        *named(rings="sort_array(collect_list(ring))")
    )
    regions = (
        sides.groupBy("component", value).agg(*aggregates).join(borders, "component")
    )
    return regions.select("cx", "cy", value, "n_squares", "n_sides", "rings")


def _link_border_sides(border_sides: DataFrame) -> DataFrame:
    """Link each boundary side ``mx, my`` to the next, keeping the region on the left, and add the ``corners`` between.

    Where a region touches itself at a corner, the boundary turns right so that no ring touches itself.
    """
    normal_x = f"(mx - 2 * {_unpack_column('node')} - 1)"
    normal_y = f"(my - 2 * {_unpack_row('node')} - 1)"
    directed = border_sides.selectExpr(
        "component", "mx", "my", f"-{normal_y} AS dx", f"{normal_x} AS dy"
    )
    incoming = directed.selectExpr("*", "mx + dx AS x", "my + dy AS y")
    outgoing = directed.selectExpr(
        "component", "mx AS next_x", "my AS next_y", "mx - dx AS x", "my - dy AS y"
    )
    next_side = (
        "min(struct(dx * (next_y - y) - dy * (next_x - x) AS turn, next_x, next_y))"
    )
    candidates = incoming.join(outgoing, ["component", "x", "y"]).groupBy(
        "component", "x", "y", "mx", "my"
    )
    corners = "IF(onward.turn = 0, array(), array(struct(x, y))) AS corners"
    links = candidates.agg(*named(onward=next_side))
    return links.selectExpr(
        "component", "mx", "my", "onward.next_x", "onward.next_y", corners
    )


def _assemble_rings(chains: DataFrame) -> DataFrame:
    """Merge chains iteratively until each forms a closed ring."""

    def merge_block(block: pa.Table) -> pa.Table:
        merged = merge_chains(
            block, ("mx", "my"), ("next_x", "next_y"), "corners", "component"
        )
        return merged.cast(to_arrow_schema(schema))

    schema = chains.schema.toNullable()
    is_closed = "mx = next_x AND my = next_y"
    rings = []
    for bits in count(_BLOCK_BITS, _GROWTH_BITS):
        # Offset the grid by a third of a block so that block boundaries do not coincide between passes.
        block_keys = {
            f"block_{axis}": f"shiftright(m{axis} + {(1 << bits) // 3}, {bits})"
            for axis in "xy"
        }
        block_keys["share"] = f"pmod(xxhash64(component), {1 << bits - _BLOCK_BITS})"
        blocks = chains.select("*", *named(**block_keys)).groupBy(*block_keys)
        merged, metrics = stage_measured(
            blocks.applyInArrow(merge_block, schema),
            n_open=f"count_if(NOT ({is_closed}))",
        )
        rings.append(merged.where(is_closed))
        if not metrics["n_open"]:
            return union_all(rings)
        chains = merged.where(f"NOT ({is_closed})")


def _unpack_column(cell_id: Sql) -> Sql:
    return f"shiftright({cell_id}, 32)"


def _unpack_row(cell_id: Sql) -> Sql:
    return f"(pmod({cell_id}, {2**32}) - {2**31})"
