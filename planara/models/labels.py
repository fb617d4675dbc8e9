"""K-nearest-neighbour classification of points."""

from pyspark.sql import DataFrame

from planara.operators.nearest import nearest_neighbours
from planara.plans.frames import named


def predict_labels(
    points: DataFrame, examples: DataFrame, key: str, label: str, k: int = 15
) -> DataFrame:
    """Add a ``predicted`` label to each point by weighted vote of its k nearest examples, or null if there are none.

    Nearer examples get more weight. Weights use rank rather than distance so they suit both dense and sparse areas.
    """
    targets = examples.selectExpr(
        f"struct({key} AS key, {label} AS label) AS example", "x", "y"
    )
    neighbours_by_label = nearest_neighbours(
        points, targets, k, key, "example"
    ).groupBy(key, "example.label")
    vote_totals = neighbours_by_label.agg(*named(votes=f"sum({2 * k} - rank)"))
    predictions = vote_totals.groupBy(key).agg(
        *named(predicted="max(struct(votes, label)).label")
    )
    return points.join(predictions, key, "left")
