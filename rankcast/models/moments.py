"""Least squares from sums of products, which Spark aggregates in one pass.

The sums are additive across disjoint groups, so one pass covers all folds, seasons and feature
subsets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Eigenvalues of the scaled covariance matrix below this are treated as rounding error.
_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The weighted Gram matrix (sums of pairwise products) of a constant 1 and ``columns``."""

    columns: tuple[str, ...]
    sums: np.ndarray
    rows: int

    @classmethod
    def unpack(
        cls, columns: Sequence[str], packed: Sequence[float] | float, row_count: int
    ) -> "Moments":
        """Build moments from the packed upper triangle that ``product_sums`` aggregates."""
        upper = np.zeros((len(columns) + 1, len(columns) + 1))
        upper[np.triu_indices_from(upper)] = packed
        return cls(tuple(columns), upper + np.triu(upper, 1).T, row_count)

    @classmethod
    def combined(cls, columns: Sequence[str], parts: Sequence["Moments"]) -> "Moments":
        """Merge the moments of disjoint groups of rows."""
        sums = sum((part.sums for part in parts), cls.unpack(columns, 0.0, 0).sums)
        return cls(tuple(columns), sums, sum(part.rows for part in parts))

    @property
    def weight(self) -> float:
        return float(self.sums[0, 0])

    def variance(self, column: str) -> float:
        idx = self.columns.index(column) + 1
        return max(
            self.sums[idx, idx] / self.weight - (self.sums[0, idx] / self.weight) ** 2,
            0.0,
        )

    def solve(
        self, features: Sequence[str], label: str, alpha: float = 0.0
    ) -> list[float]:
        """Return the intercept and coefficients that minimize squared error plus a ridge penalty.

        The penalty is ``alpha`` times the squared coefficients, excluding the intercept. If the
        solution is not unique, the one with minimum-norm coefficients is returned.
        """
        idx = [self.columns.index(name) + 1 for name in (*features, label)]
        means = self.sums[0, idx] / self.weight
        gram = (
            self.sums[np.ix_(idx, idx)] / self.weight
            + np.eye(len(idx)) * alpha / self.weight
        )
        covariance = gram - np.outer(means, means)

        scale = np.sqrt(np.diag(gram)[:-1])
        scale[scale == 0] = 1.0
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance[:-1, :-1] / np.outer(scale, scale)
        )
        eigenvectors /= scale[:, None]
        is_nonzero = eigenvalues > _VARIANCE_TOLERANCE
        coordinates = (
            eigenvectors[:, is_nonzero].T
            @ covariance[:-1, -1]
            / eigenvalues[is_nonzero]
        )
        slopes = eigenvectors[:, is_nonzero] @ coordinates
        null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero])
        slopes -= null_basis @ (null_basis.T @ slopes)
        return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def product_sums(columns: Sequence[str], weight_col: str = "weight") -> Column:
    """Build the aggregate for ``Moments``. A null excludes its row only from sums that use it."""
    terms = ["1D", *(f"`{name}`" for name in columns)]
    pairs = combinations_with_replacement(terms, 2)
    sums = ", ".join(f"sum(double(`{weight_col}`) * {a} * {b})" for a, b in pairs)
    return expr(f"transform(array({sums}), total -> coalesce(total, 0D))")


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: Column | str
) -> dict[object, Moments]:
    """Compute moments per value of ``group_col``, which must be low-cardinality, e.g. a fold ID."""
    groups = df.groupBy(group_col).agg(product_sums(columns), F.count("*")).collect()
    return {
        key: Moments.unpack(columns, packed, count) for key, packed, count in groups
    }
