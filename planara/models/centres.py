"""K-means clustering (Lloyd's algorithm), partitioning points into compact nearest-centroid (Voronoi) regions.

Centroids are initialized from the cell means of a regular grid rather than from random points, so the result is
deterministic and never worse than that grid. Each iteration is a single scan that returns one row per centroid.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from planara.functions.boxes import Box
from planara.functions.literals import Sql, double, doubles
from planara.functions.measures import squared_distance
from planara.geometry import Envelope
from planara.plans.frames import named
from planara.plans.staging import stage_measured

# Coordinates are quantized to this fraction of the extent before summing, so the means do not depend on row order.
_QUANTIZATION_STEP = 2.0**-40


@dataclass(frozen=True)
class Centres:
    """K-means centroids, ordered by region number."""

    positions: list[tuple[float, float]]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        per_side: int = 4,
        tolerance: float = 0.01,
        most_passes: int = 100,
    ) -> "Centres":
        """Fit ``per_side ** 2`` centroids, or one per distinct position if there are fewer.

        Converges once the relative reduction in the sum of squared distances from another update is within
        ``tolerance``. Raises ``ArithmeticError`` if that takes more than ``most_passes`` iterations.
        """
        points, bounds = stage_measured(
            points.select("x", "y"), **Box.point().overall()
        )
        if bounds["minx"] is None:
            return cls([])
        extent = Envelope(**bounds)
        grid_col, grid_row = (
            f"least(floor({_normalize_axis(axis, extent)} * {per_side}), {per_side - 1})"
            for axis in "xy"
        )
        grid_assignments = points.selectExpr(
            "*", f"{grid_col} * {per_side} + {grid_row} AS region", "0D AS squared"
        )
        centres = cls(
            [
                (region.x, region.y)
                for region in _summarize_clusters(grid_assignments, extent)
            ]
        )
        for _ in range(most_passes):
            regions = _summarize_clusters(centres._nearest(points), extent)
            outliers = sorted(
                (region.farthest for region in regions if region.farthest.squared > 0),
                reverse=True,
            )
            new_centres = [
                (outlier.x, outlier.y)
                for outlier in outliers[: per_side**2 - len(regions)]
            ]
            cost_reduction = sum(
                region.n_points * centres._squared_shift(region) for region in regions
            )
            has_all_centres = not new_centres and len(regions) == len(centres.positions)
            if has_all_centres and cost_reduction <= tolerance * sum(
                region.cost for region in regions
            ):
                return centres
            centres = cls([(region.x, region.y) for region in regions] + new_centres)
        raise ArithmeticError(
            f"the centres have not settled after {most_passes} passes"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Centres":
        """Load centroids from a DataFrame produced by :meth:`table`."""
        return cls(
            [
                (x, y)
                for _, x, y in sorted(
                    table.select("region", "centre_x", "centre_y").collect()
                )
            ]
        )

    def table(self, spark: SparkSession) -> DataFrame:
        schema = pa.schema(
            [
                ("region", pa.int32()),
                ("centre_x", pa.float64()),
                ("centre_y", pa.float64()),
            ]
        )
        rows = [
            dict(zip(schema.names, (region, *centre)))
            for region, centre in enumerate(self.positions)
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the ``region`` and coordinates of each point's nearest centroid. Ties go to the lowest region."""
        xs, ys = (doubles(centre[axis] for centre in self.positions) for axis in (0, 1))
        centre_exprs = [
            f"get({xs}, region) AS centre_x",
            f"get({ys}, region) AS centre_y",
        ]
        return self._nearest(points).selectExpr(
            *points.columns, "region", *centre_exprs
        )

    def _nearest(self, points: DataFrame) -> DataFrame:
        distances = ", ".join(
            squared_distance("x", "y", double(x), double(y)) for x, y in self.positions
        )
        with_distances = points.selectExpr(
            "*", f"CAST(array({distances}) AS ARRAY<DOUBLE>) AS distances"
        )
        region_expr = (
            "int(array_position(distances, array_min(distances))) - 1 AS region"
        )
        return with_distances.selectExpr(
            *points.columns, region_expr, "array_min(distances) AS squared"
        )

    def _squared_shift(self, region: Row) -> float:
        x, y = self.positions[region.region]
        return (region.x - x) * (region.x - x) + (region.y - y) * (region.y - y)


def _get_axis_range(axis: str, extent: Envelope) -> tuple[Sql, Sql]:
    low = getattr(extent, f"min{axis}")
    high = getattr(extent, f"max{axis}")
    return double(low), double(high - low or 1)


def _normalize_axis(axis: str, extent: Envelope) -> Sql:
    return "(({} - {}) / {})".format(axis, *_get_axis_range(axis, extent))


def _summarize_clusters(assignments: DataFrame, extent: Envelope) -> list[Row]:
    """Collect the size, mean, cost and farthest point of each non-empty cluster."""

    def mean_expr(axis: str) -> Sql:
        low, span = _get_axis_range(axis, extent)
        quantized_sum = f"double(sum(CAST(floor({_normalize_axis(axis, extent)} / {double(_QUANTIZATION_STEP)}) AS DECIMAL(18))))"
        return f"least(greatest({low} + {quantized_sum} / count(*) * {double(_QUANTIZATION_STEP)} * {span}, min({axis})), max({axis}))"

    aggregates = named(
        n_points="count(*)",
        x=mean_expr("x"),
        y=mean_expr("y"),
        cost="sum(squared)",
        farthest="max(struct(squared, x, y))",
    )
    return sorted(assignments.groupBy("region").agg(*aggregates).collect())
