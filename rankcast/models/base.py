"""Shared interfaces and training data for learners and fitted models."""

import math
from collections.abc import Sequence
from threading import Lock
from typing import Protocol

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.models.binned import BinnedRows
from rankcast.models.moments import Moments, product_sums
from rankcast.racing import BASE_FEATURES, LABEL, START_KEYS
from rankcast.session import checkpoint
from rankcast.sources.folders import rows_digest

FEATURE_VECTOR_COL = "_feature_vector"


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(features), outputCol=FEATURE_VECTOR_COL
    ).transform(rows)


class TrainingSet:
    """Rows with a non-null ``weight``, along with their feature and label column names.

    Learners scan the rows several times, so the input should be materialized. ``key`` names the
    columns that uniquely identify a row, which makes seeded fits reproducible.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str] = BASE_FEATURES,
        label: str = LABEL,
        key: Sequence[str] = START_KEYS,
    ):
        self.rows = rows.filter("weight IS NOT NULL")
        self.features = tuple(features)
        self.label = label
        self.key = tuple(key)
        self._content: str | None = None
        self._count: int | None = None
        self._moments: Moments | None = None
        self._vectors: DataFrame | None = None
        self._binned: BinnedRows | None = None
        self._lock = Lock()

    @property
    def content(self) -> str:
        """A digest of all the data that a fit depends on, usable as a cache key for its result."""
        with self._lock:
            if self._content is None:
                columns = (*self.key, *self.features, self.label, "weight")
                self._content = rows_digest(self.rows.select(*columns))
            return self._content

    @property
    def count(self) -> int:
        with self._lock:
            if self._count is None:
                self._count = self.rows.count()
            return self._count

    @property
    def moments(self) -> Moments:
        """Feature and label moments, aggregated only once even under concurrent access."""
        with self._lock:
            if self._moments is None:
                columns = (*self.features, self.label)
                ((packed_sums, num_rows),) = self.rows.agg(
                    product_sums(columns), F.count("*")
                ).collect()
                self._moments = Moments.unpack(columns, packed_sums, num_rows)
            return self._moments

    @property
    def vectors(self) -> DataFrame:
        """The rows as MLlib feature vectors, checkpointed once for all learners.

        MLlib samples per partition. To keep sampling reproducible, the partitioning and sort order
        depend only on the data.
        """
        num_rows = self.count
        with self._lock:
            if self._vectors is None:
                if num_rows == 0:
                    raise NoTrainingRows
                # Every partition sends a full set of split statistics, so use few for small inputs.
                num_partitions = math.ceil(
                    max(math.sqrt(num_rows) / 80, num_rows / 2_000_000)
                )
                df = self.rows.select(*self.key, *self.features, self.label, "weight")
                sorted_df = df.repartition(
                    num_partitions, *self.key
                ).sortWithinPartitions(*self.key)
                assembled_df = with_feature_vector(sorted_df, self.features)
                self._vectors = checkpoint(
                    assembled_df.select(FEATURE_VECTOR_COL, self.label, "weight")
                )
            return self._vectors

    @property
    def binned(self) -> BinnedRows:
        """The binned rows, computed and cached once for all boosting learners."""
        with self._lock:
            if self._binned is None:
                label_moments = TrainingSet(self.rows, (), self.label).moments
                if label_moments.rows == 0:
                    raise NoTrainingRows
                self._binned = BinnedRows(
                    self.rows, self.features, self.key, label_moments
                )
            return self._binned


class Model(Protocol):
    def predict(self, rows: DataFrame, column: str = "prediction") -> DataFrame:
        """Return the rows with the prediction added as ``column``."""

    def feature_weights(self) -> dict[str, float]:
        """Return a linear model's coefficients, or each feature's share of a tree model's gain."""

    def export(self, folder: str) -> dict:
        """Return JSON metadata for the class's ``restored``, saving large artifacts to ``folder``."""


class Learner(Protocol):
    def fit(self, training: TrainingSet) -> Model: ...


class NoTrainingRows(ValueError):
    def __init__(self) -> None:
        super().__init__("there are no rows with a weight to fit the model on")
