"""Gradient-boosted trees, fitted on every training row and feature.

Trees grow level by level. The executors aggregate residuals into per-node histograms, from which
the driver selects splits. Only the sibling with less weight is aggregated; the other is derived by
subtracting it from the parent's histogram. The root pass also prefetches histograms for likely
descendants. The finished trees are converted to an MLlib model, which scores rows without Python.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from rankcast.models.base import TrainingSet, with_feature_vector
from rankcast.models.binned import (
    BLOCK_ROWS,
    MIN_SPLIT_GAIN,
    RESIDUAL,
    ROWS,
    WEIGHT,
    BinnedRows,
    Residuals,
    Step,
    extract_validated_columns,
    batch_by_row_count,
    get_node_paths,
    assign_rows_to_nodes,
)
from rankcast.models.mllib import MAX_TREE_DEPTH, MllibModel, TreeSettings
from rankcast.models.outlook import SPECULATIVE_LEVELS, RecentNodeCache
from rankcast.models.saved_trees import Tree, build_mllib_model

_SHRUNK_START_MAX_DEPTH = 12
_SHRUNK_START_MIN_FRACTION = 0.5

# Bounds the size of a task's result. Wider levels take multiple passes.
_NODES_PER_PASS = 64

# Number of (node, feature) pairs scored per batch, small enough to stay in the CPU cache.
_SCORED_AT_ONCE = 128

_LOSSES = {"squared": np.square, "absolute": np.abs}


@dataclass(frozen=True)
class BoostedModel(MllibModel):
    """A fitted gradient-boosted tree model.

    Saved models may start with a constant tree over padding features, which are 0 in every row.
    A newly fitted model also holds its bin thresholds and raw trees in ``grown``.
    """

    grown: tuple[list[np.ndarray], list[Step]] | None = field(
        default=None, repr=False, compare=False
    )

    @property
    def constant_trees(self) -> int:
        return int(self.fitted.numFeatures > len(self.features))

    def assembled(self, rows: DataFrame) -> DataFrame:
        padding_cols = [
            f"_extra_{i}" for i in range(len(self.features), self.fitted.numFeatures)
        ]
        padded_df = rows.withColumns(dict.fromkeys(padding_cols, lit(0)))
        return with_feature_vector(padded_df, (*self.features, *padding_cols)).drop(
            *padding_cols
        )

    def feature_weights(self) -> dict[str, float]:
        gains = super().feature_weights()
        return {name: gain / (sum(gains.values()) or 1) for name, gain in gains.items()}

    def split_counts(self) -> dict[str, float]:
        counts = Counter(re.findall(r"If \(feature (\d+) ", self.fitted.toDebugString))
        return {name: float(counts[str(i)]) for i, name in enumerate(self.features)}

    def staged_losses(self, rows: DataFrame, loss: str) -> list[float]:
        """Compute weighted mean ``squared`` or ``absolute`` error after each tree, in one pass."""
        if self.grown is None or loss not in _LOSSES:
            losses = list(self.fitted.evaluateEachIteration(self.assembled(rows), loss))
            return losses[self.constant_trees :]
        names = (self.fitted.getLabelCol(), "weight", *self.features)
        cols = (
            col(name).cast("double").alias(f"value_{i}") for i, name in enumerate(names)
        )
        aggregate = partial(_compute_partition_losses, *self.grown, _LOSSES[loss])
        sums_df = rows.select(*cols).mapInArrow(
            aggregate, "tree bigint, loss double, weight double"
        )
        means_df = sums_df.groupBy("tree").agg(
            try_divide(F.sum("loss"), F.sum("weight"))
        )
        return [
            math.nan if mean is None else mean for _, mean in sorted(means_df.collect())
        ]


@dataclass(frozen=True)
class BoostingRegressor(TreeSettings):
    """Gradient boosting with squared error loss, initialized with the label mean.

    Each tree uses a random ``subsample`` of the rows, and each node on average ``feature_share`` of
    the features. With ``feature_share`` below 0.5, a minimum leaf weight or more than 12 levels,
    the first tree has full weight, as in MLlib. Otherwise the learning rate applies to it too.
    """

    learning_rate: float = 0.1
    subsample: float = 1.0
    feature_share: float = 1.0
    min_leaf_weight: float = 0.0

    def fit(self, training: TrainingSet) -> BoostedModel:
        self._check_settings()
        rows, trees = training.binned, []
        node_cache = RecentNodeCache(rows, self.subsample)
        with closing(
            Residuals(rows, self.min_leaf_rows > 1, self.subsample < 1)
        ) as residuals:
            for tree_id in range(self.trees):
                tree = self._grown(rows, residuals, node_cache, tree_id)
                rate = (
                    self.learning_rate
                    if tree_id or self._shrinks_first_tree(rows)
                    else 1.0
                )
                residuals.subtract((tree.splits, rate * tree.values))
                node_cache.subtract((tree.splits, rate * tree.values))
                base_score = 0.0 if tree_id else rows.mean
                trees.append(tree._replace(values=base_score + rate * tree.values))
        raw_model = rows.thresholds, [(tree.splits, tree.values) for tree in trees]
        fitted = build_mllib_model(GBTRegressionModel, trees, training)
        return BoostedModel(training.features, fitted, raw_model)

    def _check_settings(self) -> None:
        sizes_ok = (
            min(self.trees, self.min_leaf_rows) >= 1
            and 0 <= self.max_depth <= MAX_TREE_DEPTH
        )
        rates_ok = 0 < self.subsample <= 1 and 0 < self.feature_share <= 1
        if not (
            sizes_ok
            and rates_ok
            and 0 < self.learning_rate <= 2
            and self.min_leaf_weight >= 0
        ):
            raise ValueError(f"a setting of {self} is out of range")

    def _shrinks_first_tree(self, rows: BinnedRows) -> bool:
        return (
            self.feature_share >= _SHRUNK_START_MIN_FRACTION
            and not self.min_leaf_weight
            and min(self.max_depth, rows.count // self.min_leaf_rows - 1)
            <= _SHRUNK_START_MAX_DEPTH
        )

    def _grown(
        self,
        rows: BinnedRows,
        residuals: Residuals,
        node_cache: RecentNodeCache,
        tree_id: int,
    ) -> Tree:
        sample = None
        if self.subsample < 1:
            multiplier, offset = self._dice(tree_id, 0).integers(2**32, size=2).tolist()
            sample = multiplier | 1, offset, int(self.subsample * 2**32)
        root = residuals.root_sums(self._guessed(rows, node_cache, tree_id), sample)
        splits, gains, totals = (
            np.empty((0, 3), int),
            [np.empty(0)],
            [root[:, :, 0].sum(axis=-1)],
        )

        # Binary heap numbering: the root is 1, and the children of p are 2 * p and 2 * p + 1.
        stack = [(1, np.zeros(1, int), np.ones(1, int), root)] if self.max_depth else []
        while stack:
            depth, nodes, heap_ids, sums = stack.pop()
            if depth <= SPECULATIVE_LEVELS:
                node_cache.note((get_node_paths(splits)[node] for node in nodes), sums)
            feature_mask = self._seen_features(tree_id, heap_ids, len(rows.thresholds))
            parents, feature, split_bin, gain, child_sums = self._best_splits(
                rows, sums, feature_mask
            )
            left = 2 * (len(splits) + np.arange(len(parents))) + 1
            splits = np.concatenate(
                [splits, np.column_stack([nodes[parents], feature, split_bin])]
            )
            gains.append(gain)
            totals.extend(child_sums)
            if depth == self.max_depth:
                continue
            weight_order = child_sums[:, :, WEIGHT].argsort(axis=1).T
            children = left + weight_order
            heap_ids = 2 * heap_ids[parents] + weight_order
            for start in range(0, len(parents), _NODES_PER_PASS):
                batch = slice(start, start + _NODES_PER_PASS)
                smaller_sums = residuals.sums(splits, children[0, batch], sample)
                batch_sums = np.concatenate(
                    [smaller_sums, sums[parents[batch]] - smaller_sums]
                )
                stack.append(
                    (
                        depth + 1,
                        children[:, batch].ravel(),
                        heap_ids[:, batch].ravel(),
                        batch_sums,
                    )
                )

        totals = np.concatenate(totals)
        weights = totals[:, WEIGHT]
        values = totals[:, RESIDUAL] / np.where(weights > 0, weights, 1)
        return Tree(splits, np.concatenate(gains), values, weights)

    def _guessed(
        self, rows: BinnedRows, node_cache: RecentNodeCache, tree_id: int
    ) -> np.ndarray:
        """Predict a tree's upper splits, omitting the last level, which needs no histograms."""
        splits, stack = [], [(0, 1, ())]
        while stack:
            node, heap_id, path = stack.pop()
            if (
                len(path) + 1 >= self.max_depth
                or (sums := node_cache.sums(path)) is None
            ):
                continue
            feature_mask = self._seen_features(
                tree_id, np.array([heap_id]), len(rows.thresholds)
            )
            _, features, split_bins, *_ = self._best_splits(
                rows, sums[None], feature_mask
            )
            for split in zip(features.tolist(), split_bins.tolist()):
                left = 2 * len(splits) + 1
                stack += [
                    (left + i, 2 * heap_id + i, (*path, (*split, i))) for i in (0, 1)
                ]
                splits.append((node, *split))
        return np.array(splits, int).reshape(-1, 3)

    def _dice(self, tree: int, place: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, tree, place])

    def _seen_features(
        self, tree: int, heap_ids: np.ndarray, features: int
    ) -> np.ndarray:
        """Return a mask of candidate features per node, rounding their count stochastically."""
        if self.feature_share == 1:
            return np.ones((len(heap_ids), features), bool)
        draws = np.array(
            [self._dice(tree, i).random(features + 1) for i in heap_ids.tolist()]
        )
        subset_sizes = np.maximum(
            np.floor(self.feature_share * features + draws[:, :1]), 1
        )
        return draws[:, 1:].argsort(axis=1) < subset_sizes

    def _best_splits(
        self, rows: BinnedRows, sums: np.ndarray, feature_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of nodes to split, with their best feature, bin, gain and child sums."""
        scores = np.zeros(feature_mask.shape)
        best_bins = np.zeros(feature_mask.shape, int)
        candidates = np.argwhere(feature_mask)
        for start in range(0, len(candidates), _SCORED_AT_ONCE):
            node, feature = batch = tuple(candidates[start : start + _SCORED_AT_ONCE].T)
            bin_scores = self._cut_scores(rows, sums[node, :, feature])
            scores[batch], best_bins[batch] = bin_scores.max(axis=1), bin_scores.argmax(
                axis=1
            )

        best_score = scores.max(axis=1)
        weight = sums[:, WEIGHT, 0].sum(axis=-1)
        parents = np.flatnonzero(
            best_score > MIN_SPLIT_GAIN * (rows.spread * weight) ** 2
        )
        feature = scores[parents].argmax(axis=1)
        split_bin = best_bins[parents, feature]
        cum_sums = sums[parents, :, feature].cumsum(axis=-1)
        left = cum_sums[np.arange(len(parents)), :, split_bin]
        child_sums = np.stack([left, cum_sums[..., -1] - left], axis=1)
        return (
            parents,
            feature,
            split_bin,
            best_score[parents] / weight[parents],
            child_sums,
        )

    def _cut_scores(self, rows: BinnedRows, sums: np.ndarray) -> np.ndarray:
        """Return split gain times node weight per (node, feature) pair and bin, or 0 if invalid."""
        left = sums.cumsum(axis=-1)
        right = left[..., -1:] - left
        min_weight = np.minimum(left[:, WEIGHT], right[:, WEIGHT])
        is_valid = (min_weight > 0) & (
            min_weight >= min(self.min_leaf_weight, 0.499 * rows.weight)
        )
        if self.min_leaf_rows > 1:
            is_valid &= np.minimum(left[:, ROWS], right[:, ROWS]) >= self.min_leaf_rows

        diff = (
            left[:, RESIDUAL] * right[:, WEIGHT] - right[:, RESIDUAL] * left[:, WEIGHT]
        )
        scores = np.zeros(is_valid.shape)
        np.divide(
            diff * diff, left[:, WEIGHT] * right[:, WEIGHT], out=scores, where=is_valid
        )
        return scores


def _compute_partition_losses(
    thresholds: list[np.ndarray],
    steps: list[Step],
    loss: np.ufunc,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, len(steps)))
    tree_ids = np.arange(len(steps), dtype=np.int64)
    for table in map(pa.Table.from_batches, batch_by_row_count(batches, BLOCK_ROWS)):
        labels, weights, *columns = extract_validated_columns(table)
        bins = np.array(list(map(np.searchsorted, thresholds, columns)), np.uint8)
        errors = labels.copy()
        terms = np.empty(len(labels))
        for tree_id, (splits, values) in enumerate(steps):
            errors -= values.take(
                assign_rows_to_nodes(bins, splits), mode="wrap", out=terms
            )
            sums[0, tree_id] += np.multiply(
                loss(errors, out=terms), weights, out=terms
            ).sum()
        sums[1] += weights.sum()
    yield pa.record_batch({"tree": tree_ids, "loss": sums[0], "weight": sums[1]})
