"""Histogram estimates used to predict the upper splits of a booster's next tree.

With shrinkage, each tree changes the residuals only slightly, so the same upper nodes recur. A
node's histogram is estimated as its last known value minus the contribution of later trees,
measured on a bounded sample. Estimates only decide which exact histograms to prefetch. Splits are
always chosen from exact histograms, so a misprediction costs a pass but never changes a tree.
"""

from collections.abc import Iterable

import numpy as np

from rankcast.models.binned import (
    MAX_BINS,
    RESIDUAL,
    BinnedRows,
    Path,
    Step,
    assign_rows_to_nodes,
)

# Deeper nodes rarely recur across trees.
SPECULATIVE_LEVELS = 2

_MAX_CACHED_NODES = 256


class RecentNodeCache:
    """Upper-node histograms of a booster's recent trees, each fitted on a ``subsample`` of rows."""

    def __init__(self, rows: BinnedRows, subsample: float):
        self._bins, weights = rows.drawn
        self._weights = weights * (subsample * rows.weight / (weights.sum() or 1))
        self._explained = np.zeros(len(weights))

        # Oldest first: each node's last histogram and the weighted predictions at that time.
        self._known: dict[Path, tuple[np.ndarray, np.ndarray]] = {}

    def note(self, paths: Iterable[Path], sums: np.ndarray) -> None:
        for path, node_sums in zip(paths, sums):
            self._known.pop(path, None)
            self._known[path] = node_sums, self._explained
        for path in list(self._known)[:-_MAX_CACHED_NODES]:
            del self._known[path]

    def subtract(self, step: Step) -> None:
        splits, values = step
        predictions = values.take(assign_rows_to_nodes(self._bins, splits))
        self._explained = self._explained + self._weights * predictions

    def sums(self, path: Path) -> np.ndarray | None:
        """Estimate the node's current histogram, or return None if the node is not cached."""
        if path not in self._known:
            return None
        sums, cached_predictions = self._known[path]
        delta = self._explained - cached_predictions
        for feature, split_bin, side in path:
            delta *= (self._bins[feature] > split_bin) == side
        sums = sums.copy()
        sums[RESIDUAL] -= [
            np.bincount(column, delta, MAX_BINS) for column in self._bins
        ]
        return sums
