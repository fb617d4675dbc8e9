"""Ridge regression for small feature sets, fitted in a single aggregation and applied as a SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from planara.functions.literals import Sql, double


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature expression."""

    weights: dict[Sql, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[Sql],
        target: Sql,
        ridge: float = 1.0,
    ) -> "LinearModel":
        """Solve the normal equations. The ``ridge`` penalty shrinks poorly determined weights towards 0."""
        moment_exprs = ", ".join(
            f"coalesce(sum(double({a}) * ({b})), 0D)"
            for a in features
            for b in [*features, target]
        )
        moments = np.reshape(
            examples.selectExpr(f"array({moment_exprs})").first()[0],
            (len(features), -1),
        )
        weights = np.linalg.lstsq(
            moments[:, :-1] + ridge * np.eye(len(features)), moments[:, -1]
        )[0]
        # Round for reproducibility: the last digits depend on task completion order.
        return cls(dict(zip(features, weights.round(6))))

    def prediction(self) -> Sql:
        return (
            "("
            + " + ".join(
                f"{double(weight)} * ({feature})"
                for feature, weight in self.weights.items()
            )
            + ")"
        )
