"""Learner wrappers for MLlib's random forest and any other regressor used as an ensemble member.

Every fit is distributed and uses all training rows and features.
"""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Transformer, regression
from pyspark.sql import DataFrame

from rankcast.models.bagging import BaggedTree, fit_bagged_trees
from rankcast.models.base import FEATURE_VECTOR_COL, TrainingSet, with_feature_vector
from rankcast.models.binned import MAX_BINS
from rankcast.models.saved_trees import Tree, build_mllib_model

MAX_TREE_DEPTH = 30

# A forest is large if MLlib would need more than this many split statistic updates per feature.
_LARGE_FOREST = 50_000_000

# Row count at which aggregating split statistics outweighs the overhead of extra passes.
_MANY_ROWS = 100_000

# Per-pass memory for large inputs: the widest level of this many trees, and a minimum in MB.
_TREES_PER_PASS, _LEAST_PASS_MB = 2, 4

# The split statistics of one node and feature are four doubles per bin.
_MB_PER_FEATURE = MAX_BINS * 4 * 8 / 2**20


@dataclass(frozen=True)
class MllibModel:
    features: Sequence[str]
    fitted: Transformer

    @classmethod
    def restored(cls, exported: dict, directory: str) -> Self:
        model_class = getattr(regression, exported["kind"])
        return cls(
            exported["features"],
            model_class.load(f"{directory}/{exported['saved_as']}"),
        )

    @property
    def constant_trees(self) -> int:
        """The number of constant trees that precede the configured trees."""
        return 0

    def assembled(self, rows: DataFrame) -> DataFrame:
        return with_feature_vector(rows, self.features)

    def predict(self, rows: DataFrame, column: str = "prediction") -> DataFrame:
        assembled_df = self.assembled(rows)
        return self.fitted.transform(
            assembled_df, {self.fitted.predictionCol: column}
        ).drop(FEATURE_VECTOR_COL)

    def feature_weights(self) -> dict[str, float]:
        is_tree = hasattr(self.fitted, "featureImportances")
        weights = (
            self.fitted.featureImportances if is_tree else self.fitted.coefficients
        )
        return dict(zip(self.features, weights.toArray().tolist()))

    def export(self, directory: str) -> dict:
        model_id = uuid.uuid4().hex
        self.fitted.save(f"{directory}/{model_id}")
        return {
            "features": self.features,
            "kind": type(self.fitted).__name__,
            "saved_as": model_id,
        }


@dataclass(frozen=True, repr=False)
class MllibRegressor:
    """A wrapper for any ``pyspark.ml`` regressor that supports a weight column."""

    estimator: Estimator

    def fit(self, training: TrainingSet) -> MllibModel:
        return MllibModel(
            training.features, self.fit_vectors(training.vectors, training.label)
        )

    def fit_vectors(self, assembled_df: DataFrame, label: str) -> Transformer:
        columns = {
            "featuresCol": FEATURE_VECTOR_COL,
            "labelCol": label,
            "weightCol": "weight",
        }
        params = {
            self.estimator.getParam(name): value for name, value in columns.items()
        }
        return self.estimator.fit(assembled_df, params)

    def __repr__(self) -> str:
        """Show the estimator's params instead of its random UID, as this keys the stored model."""
        params = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        return f"{type(self.estimator).__name__}({sorted(params.items())})"


@dataclass(frozen=True)
class TreeSettings:
    trees: int
    max_depth: int
    min_leaf_rows: int = 1
    seed: int = 42

    def tree_params(self, training: TrainingSet) -> dict[str, int]:
        return {
            "maxDepth": self.max_depth,
            "maxBins": MAX_BINS,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxMemoryInMB": self._pass_mb(training),
            "seed": self.seed,
        }

    def _pass_mb(self, training: TrainingSet) -> int:
        """Return the per-pass memory budget for split statistics. It doesn't affect the trees.

        Every running task holds all of a pass's statistics and updates them by random access, so
        large inputs aggregate faster in many small passes whose statistics fit in the CPU cache.
        """
        executor_mb = training.rows.sparkSession.sparkContext._jsc.sc().executorMemory()
        max_mb = max(executor_mb // 32, 16)
        if training.count < _MANY_ROWS:
            return max_mb
        level_mb = 2 ** (self.max_depth - 1) * len(training.features) * _MB_PER_FEATURE
        return min(max(math.ceil(_TREES_PER_PASS * level_mb), _LEAST_PASS_MB), max_mb)


@dataclass(frozen=True)
class ForestRegressor(TreeSettings):
    """Regression trees fitted on bootstrap samples, considering all features at every split.

    Small forests are fitted by MLlib. Large ones are fitted much faster from the binned rows with
    the same split rules. The two implementations draw different samples from the same seed.
    """

    def fit(self, training: TrainingSet) -> MllibModel:
        if self.is_large(training):
            trees = list(map(_numbered, self.grown(training, [self.min_leaf_rows])))
            model_class = regression.RandomForestRegressionModel
            fitted = build_mllib_model(
                model_class, trees, training, numTrees=self.trees
            )
            return MllibModel(training.features, fitted)
        estimator = regression.RandomForestRegressor(
            numTrees=self.trees,
            featureSubsetStrategy="all",
            **self.tree_params(training),
        )
        return MllibRegressor(estimator).fit(training)

    def is_large(self, training: TrainingSet) -> bool:
        nodes = min(2**self.max_depth, training.count)
        return (
            self.trees * (training.count * self.max_depth + nodes * MAX_BINS * 4)
            > _LARGE_FOREST
        )

    def grown(
        self, training: TrainingSet, leaf_sizes: Sequence[int]
    ) -> list[BaggedTree]:
        """Fit trees on the binned rows for several ascending ``min_leaf_rows`` values at once."""
        if (
            min(self.trees, *leaf_sizes) < 1
            or not 0 <= self.max_depth <= MAX_TREE_DEPTH
        ):
            raise ValueError(f"a setting of {self} is out of range")
        return fit_bagged_trees(
            training.binned, self.trees, self.max_depth, leaf_sizes, self.seed
        )


def _numbered(tree: BaggedTree) -> Tree:
    splits = np.column_stack([tree.parted, tree.splits["feature"], tree.splits["last"]])
    return Tree(splits, tree.splits["gain"], tree.values, tree.weights)
