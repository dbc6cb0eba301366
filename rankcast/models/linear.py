"""Weighted least squares and ridge regression.

These are solved from ``Moments`` because MLlib falls back to an iterative solver on collinear
features, scales its penalty by the label's standard deviation and needs a separate pass per fit.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pandas_udf

from rankcast.models.base import TrainingSet
from rankcast.models.moments import Moments, product_sums


@dataclass(frozen=True)
class LinearModel:
    """``coefficients`` starts with the intercept, or is None if there were no training rows."""

    features: Sequence[str]
    coefficients: Sequence[float] | None

    @classmethod
    def solved(
        cls, moments: Moments, features: Sequence[str], label: str, alpha: float = 0.0
    ) -> "LinearModel":
        return cls(
            features, moments.solve(features, label, alpha) if moments.rows else None
        )

    @classmethod
    def restored(cls, exported: dict, directory: str) -> "LinearModel":
        return cls(**exported)

    def prediction(self) -> Column:
        if self.coefficients is None:
            return lit(None).cast("double")
        terms = ["1", *(f"`{name}`" for name in self.features)]
        return expr(
            " + ".join(f"{c!r}D * {term}" for c, term in zip(self.coefficients, terms))
        )

    def predict(self, rows: DataFrame, column: str = "prediction") -> DataFrame:
        return rows.withColumn(column, self.prediction())

    def feature_weights(self) -> dict[str, float | None]:
        terms = ("intercept", *self.features)
        return dict(zip(terms, self.coefficients or [None] * len(terms)))

    def export(self, directory: str) -> dict:
        return asdict(self)


@dataclass(frozen=True)
class LinearRegressor:
    """Linear regression with an intercept; ``alpha`` is the L2 penalty on the other coefficients."""

    alpha: float = 0.0

    def fit(self, training: TrainingSet) -> LinearModel:
        return LinearModel.solved(
            training.moments, training.features, training.label, self.alpha
        )


def fit_per_group(training: TrainingSet, group_cols: Sequence[str]) -> DataFrame:
    """Fit one linear model per group, returning ``coefficients`` with the intercept first.

    Each group is aggregated to its moments before the shuffle, so group size doesn't matter.
    """
    features = training.features
    label = training.label
    columns = (*features, label)

    @pandas_udf("array<double>")
    def solve(sums: pd.Series, counts: pd.Series) -> pd.Series:
        groups = (
            Moments.unpack(columns, packed, count)
            for packed, count in zip(sums, counts)
        )
        return pd.Series([moments.solve(features, label) for moments in groups])

    coefficients = solve(product_sums(columns), F.count("*")).alias("coefficients")
    return training.rows.groupBy(*group_cols).agg(coefficients)


def predict_per_group(features: Sequence[str]) -> Column:
    """Build the prediction expression for rows joined with their group's ``coefficients``."""
    terms = (f"coefficients[{i}] * `{name}`" for i, name in enumerate(features, 1))
    return expr(" + ".join(["coefficients[0]", *terms]))
