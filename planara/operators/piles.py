"""Hotspot detection: many similarly sized shapes at one location, which would be expensive to compare pairwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from planara.functions.literals import Sql
from planara.plans.frames import named
from planara.plans.skew import Measured, measure

MIN_HOTSPOT_SIZE = 32

# The anchor is the centre of the grid cell containing the bounding box's centre. The cell is between a quarter and
# a half as wide as the box.
_ANCHOR_STEP = "pow(2, floor(log2(greatest(maxx - minx, maxy - miny, 1e-300D))) - 1)"
ANCHOR: Sql = "struct({} AS x, {} AS y)".format(
    *(
        f"(floor((min{axis} / 2 + max{axis} / 2) / {_ANCHOR_STEP}) + 0.5D) * {_ANCHOR_STEP}"
        for axis in "xy"
    )
)


def find_hotspots(boxes: DataFrame, group_cols: Sequence[str] = ()) -> Measured:
    """Return each ``_anchor`` shared by at least :data:`MIN_HOTSPOT_SIZE` boxes in a group, with the count ``_n_piled``."""
    anchor_counts = boxes.groupBy(*group_cols, *named(_anchor=ANCHOR)).agg(
        *named(_n_piled="count(*)")
    )
    return measure(anchor_counts.filter(f"_n_piled >= {MIN_HOTSPOT_SIZE}"))
