"""Train the trees of a large forest in parallel from binned rows.

Large nodes are split with one Spark job per level: tasks build partial histograms, and a shuffle
merges them. The remaining nodes are grouped by row overlap. One more shuffle sends each group its
bounded subset of the rows, and a single task grows all of that group's subtrees.

A row's bootstrap count is determined by the seed, the tree index and the row's key, and all sums
are exact. Trees therefore do not depend on the partitioning or on the total number of trees.
Forests that differ only in minimum leaf size share their nodes until their best splits diverge.

A node's ``place`` is its heap index: the root is 1, and the children of ``p`` are ``2 * p`` and
``2 * p + 1``.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from rankcast.models.binned import (
    MAX_BINS,
    MIN_SPLIT_GAIN,
    RESIDUAL,
    ROWS,
    WEIGHT,
    BinnedRows,
    Block,
    Path,
    compute_exact_sum_unit,
)

# A node is handled by one task once it has at most this fraction of rows, clamped to these bounds.
_NODE_SHARE = 1 / 6
_FEWEST_NODE_ROWS = 150_000
_MOST_NODE_ROWS = 750_000

# Approximate limits on a group's distinct rows and on the total sampled rows across its nodes.
_GROUP_ROWS, _GROUP_DRAWS = 2_000_000, 64_000_000

# Limits on the histograms that a task emits, and on those that it processes at a time.
_NODES_PER_TASK, _SPLITS_AT_ONCE = 256, 32

# Maps 16 random bits to a row's bootstrap count, which is Poisson-distributed with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)

# A split applies to the leaf size indices in ``[first, end)``. Values and weights are per child.
_SPLIT_DTYPE = np.dtype(
    [("tree", "i4"), ("place", "i4"), ("first", "u2"), ("end", "u2"), ("feature", "u2")]
    + [("last", "u1"), ("gain", "f8"), ("values", "f8", (2,)), ("weights", "f8", (2,))]
)

# Arrays with one column per row: bins, stacked weighted residuals and weights, and sampling hashes.
_Rows = tuple[np.ndarray, np.ndarray, np.ndarray]


class BaggedTree(NamedTuple):
    """Root value and weight, and splits for all leaf sizes, sorted by heap index and leaf size."""

    value: float
    weight: float
    splits: np.ndarray

    @property
    def values(self) -> np.ndarray:
        """Node values. The root is 0, and split ``k`` creates ``2 * k + 1`` and ``2 * k + 2``."""
        return np.append(self.value, self.splits["values"])

    @property
    def weights(self) -> np.ndarray:
        return np.append(self.weight, self.splits["weights"])

    @property
    def parted(self) -> np.ndarray:
        """The index of the node that each split divides."""
        heap_idx = self.splits["place"].astype(np.int64)
        first = self.splits["first"]
        parent_splits = (
            np.searchsorted(
                heap_idx << 16 | first, heap_idx >> 1 << 16 | first, "right"
            )
            - 1
        )
        return 2 * parent_splits + 1 + (heap_idx & 1)


class _Node(NamedTuple):
    tree: int
    place: int
    first: int
    end: int
    path: Path
    rows: float


def fit_bagged_trees(
    rows: BinnedRows,
    trees: int,
    max_depth: int,
    min_leaf_sizes: Sequence[int],
    seed: int,
) -> list[BaggedTree]:
    """Fit trees on bootstrap samples of all rows, for each of the ascending ``min_leaf_sizes``."""
    grower = _TreeGrower(rows, max_depth, min_leaf_sizes, seed)
    blocks = rows.blocks.map(
        partial(_compute_block_terms, compute_exact_sum_unit(rows.weight * rows.spread))
    )
    root_totals = blocks.map(partial(grower.root_totals, trees)).treeReduce(np.add)
    nodes = [
        _Node(tree, 1, 0, len(min_leaf_sizes), (), n)
        for tree, n in enumerate(root_totals[ROWS])
    ]

    max_local_rows = min(
        max(rows.count * _NODE_SHARE, _FEWEST_NODE_ROWS), _MOST_NODE_ROWS
    )
    split_arrays = [np.empty(0, _SPLIT_DTYPE)]
    small_nodes = []
    while nodes := [
        node for node in nodes if len(node.path) < max_depth and node.rows > 1
    ]:
        small_nodes += [node for node in nodes if node.rows <= max_local_rows]
        level_results = _split_level(
            blocks, grower, [node for node in nodes if node.rows > max_local_rows]
        )
        split_arrays += [splits for splits, _ in level_results]
        nodes = sorted(child for _, children in level_results for child in children)
    if small_nodes:
        groups = _group_overlapping_nodes(small_nodes, rows)
        partitioned_rdd = blocks.flatMap(
            partial(_route_rows_to_groups, groups)
        ).partitionBy(len(groups))
        split_arrays += partitioned_rdd.mapPartitionsWithIndex(
            partial(grower.finished, groups)
        ).collect()

    splits = np.concatenate(split_arrays)
    splits = splits.take(np.lexsort((splits["first"], splits["place"], splits["tree"])))
    splits_by_tree = np.split(
        splits, np.searchsorted(splits["tree"], np.arange(1, trees))
    )
    return list(
        map(BaggedTree, grower.values(root_totals), root_totals[WEIGHT], splits_by_tree)
    )


class _TreeGrower:
    """Executor-side tree building. A cumulative histogram *cell* sums a feature's leading bins."""

    def __init__(
        self, rows: BinnedRows, max_depth: int, min_leaf_sizes: Sequence[int], seed: int
    ):
        self._max_depth = max_depth
        self._sizes = np.array(min_leaf_sizes)
        self._seed = seed % 2**64
        self._mean = rows.mean
        self._least_gain = MIN_SPLIT_GAIN * rows.spread**2
        bin_counts = [len(thresholds) + 1 for thresholds in rows.thresholds]
        self._ends = np.cumsum(bin_counts)
        self._features = np.arange(len(bin_counts)).repeat(bin_counts)
        self._lasts = np.concatenate([np.arange(num_bins) for num_bins in bin_counts])
        self._dice: dict[int, list[int]] = {}

    def values(self, totals: np.ndarray) -> np.ndarray:
        return self._mean + totals[RESIDUAL] / np.where(
            totals[WEIGHT] > 0, totals[WEIGHT], 1
        )

    def root_totals(self, trees: int, block: _Rows) -> np.ndarray:
        _, terms, row_hashes = block
        bootstrap_counts = (
            self._draws(tree, row_hashes).astype(float) for tree in range(trees)
        )
        return np.array(
            [
                (*np.einsum("mr,r->m", terms, counts), counts.sum())
                for counts in bootstrap_counts
            ]
        ).T

    def node_sums(
        self, batch_idx: int, nodes: Sequence[_Node], blocks: Iterator[_Rows]
    ) -> Iterator[tuple[int, np.ndarray]]:
        hist = np.zeros((ROWS + 1, len(nodes), len(self._lasts)))
        for block in blocks:
            for i, (bins, terms) in enumerate(self._samples(nodes, block)):
                self._add(hist[:, i : i + 1], bins, terms, np.intp(0))
        yield batch_idx, hist

    def split(
        self,
        node_batches: Sequence[Sequence[_Node]],
        keyed_hist: tuple[int, np.ndarray],
    ) -> tuple[np.ndarray, list[_Node]]:
        """Return the splits and resulting child nodes for one batch of a level's nodes."""
        nodes = node_batches[keyed_hist[0]]
        hist = self._accumulated(keyed_hist[1])
        parents, splits, child_counts = self._best_splits(
            np.array([node[:4] for node in nodes]).T, hist
        )
        children = []
        records = splits[["tree", "place", "first", "end", "feature", "last"]].tolist()
        for parent, (tree, heap_idx, first, end, *condition), counts in zip(
            parents, records, child_counts.tolist()
        ):
            for side, count in enumerate(counts):
                path = (*nodes[parent].path, (*condition, side))
                children.append(
                    _Node(tree, 2 * heap_idx + side, first, end, path, count)
                )
        return splits, children

    def finished(
        self,
        groups: Sequence[Sequence[_Node]],
        group_idx: int,
        keyed_chunks: Iterator[tuple[int, _Rows]],
    ) -> Iterator[np.ndarray]:
        """Grow the full subtree of each node in one group and yield its splits."""
        block = tuple(map(np.hstack, zip(*(chunk for _, chunk in keyed_chunks))))
        for node, sample in zip(
            groups[group_idx], self._samples(groups[group_idx], block)
        ):
            yield np.concatenate(list(self._subtree(node, *sample)))

    def _draws(self, tree: int, row_hashes: np.ndarray) -> np.ndarray:
        if tree not in self._dice:
            rng = np.random.default_rng([self._seed, tree])
            self._dice[tree] = rng.integers(2**32, size=2).tolist()
        multiplier, increment = self._dice[tree]
        return _POISSON_LOOKUP.take(
            (row_hashes * (multiplier | 1) + increment) >> 16, mode="wrap"
        )

    def _samples(
        self, nodes: Sequence[_Node], block: _Rows
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bins and histogram contributions of each node's sampled rows."""
        bins, terms, row_hashes = block
        for tree, tree_nodes in groupby(nodes, lambda node: node.tree):
            bootstrap_counts = self._draws(tree, row_hashes)
            for node in tree_nodes:
                indices = np.flatnonzero(
                    _matches_path(bins, node.path) & (bootstrap_counts > 0)
                )
                sampled_terms = np.empty((ROWS + 1, len(indices)))
                sampled_terms[ROWS] = _take_last_axis(bootstrap_counts, indices)
                np.multiply(
                    _take_last_axis(terms, indices),
                    sampled_terms[ROWS],
                    out=sampled_terms[:ROWS],
                )
                yield _take_last_axis(bins, indices), sampled_terms

    def _add(
        self,
        hist: np.ndarray,
        bins: np.ndarray,
        terms: np.ndarray,
        node_indices: np.ndarray | np.intp,
    ) -> None:
        """Add rows in place to the histograms, indexed by statistic, node and individual bin."""
        num_nodes = hist.shape[1]
        offsets = node_indices * MAX_BINS
        start = 0
        for feature_bins, end in zip(bins, self._ends.tolist()):
            cells = offsets + feature_bins
            for stat_hist, stat_terms in zip(hist, terms):
                bin_sums = np.bincount(cells, stat_terms, num_nodes * MAX_BINS).reshape(
                    num_nodes, MAX_BINS
                )
                stat_hist[:, start:end] += bin_sums[:, : end - start]
            start = end

    def _accumulated(self, hist: np.ndarray) -> np.ndarray:
        for feature_hist in np.split(hist, self._ends[:-1], axis=-1):
            feature_hist.cumsum(axis=-1, out=feature_hist)
        return hist

    def _best_splits(
        self, nodes: np.ndarray, hist: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the best splits and return ``(parent node indices, splits, child row counts)``.

        ``nodes`` has one column per node: its tree, heap index and leaf size index range. A node
        gets additional splits for the minimum leaf sizes that its best split would violate.
        """
        totals = hist[..., -1:]
        mean_residual = totals[RESIDUAL] / np.where(
            totals[WEIGHT] > 0, totals[WEIGHT], 1
        )
        weight_product = hist[WEIGHT] * (totals[WEIGHT] - hist[WEIGHT])
        weight_product[weight_product <= 0] = np.inf
        gains = (
            np.square(hist[RESIDUAL] - hist[WEIGHT] * mean_residual) / weight_product
        )
        min_child_rows = np.minimum(hist[ROWS], totals[ROWS] - hist[ROWS])

        results, pending, (trees, heap_indices, first, end) = (
            [],
            np.arange(len(gains)),
            nodes,
        )
        while len(pending):
            gains[min_child_rows < self._sizes[first, None]] = 0
            best = np.arange(len(pending)), gains.argmax(axis=1)
            stop = np.minimum(
                np.searchsorted(self._sizes, min_child_rows[best], "right"),
                end[pending],
            )
            has_gain = gains[best] > self._least_gain
            results.append(
                [arr[has_gain] for arr in (pending, best[1], first, stop, gains[best])]
            )
            has_more_sizes = has_gain & (stop < end[pending])
            pending, first, gains, min_child_rows = (
                arr[has_more_sizes] for arr in (pending, stop, gains, min_child_rows)
            )

        parents, cells, first, end, gains = map(np.concatenate, zip(*results))
        left_totals = hist[:, parents, cells]
        parent_totals = totals[:, parents, 0]
        child_totals = np.stack([left_totals, parent_totals - left_totals], axis=-1)
        splits = np.empty(len(cells), _SPLIT_DTYPE)
        split_fields = (
            self._features[cells],
            self._lasts[cells],
            gains * parent_totals[WEIGHT],
        )
        node_fields = trees[parents], heap_indices[parents], first, end
        for name, column in zip(
            _SPLIT_DTYPE.names,
            (
                *node_fields,
                *split_fields,
                self.values(child_totals),
                child_totals[WEIGHT],
            ),
        ):
            splits[name] = column
        return parents, splits, child_totals[ROWS]

    def _subtree(
        self, root: _Node, bins: np.ndarray, terms: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the splits of the subtree at ``root``, using histogram subtraction.

        Only the smaller child is aggregated. Subtracting it from the parent gives its sibling.
        """
        num_rows = bins.shape[1]
        hist = np.zeros((ROWS + 1, 1, len(self._lasts)))
        self._add(hist, bins, terms, np.intp(0))
        assignments = np.arange(num_rows), np.zeros(num_rows, np.intp)
        stack = [
            (
                len(root.path) + 1,
                np.array([root[:4]]).T,
                self._accumulated(hist),
                assignments,
            )
        ]
        while stack:
            depth, nodes, hist, assignments = stack.pop()
            split_result = self._best_splits(nodes, hist)
            yield split_result[1]
            for start in range(
                0,
                len(split_result[1]) if depth < self._max_depth else 0,
                _SPLITS_AT_ONCE,
            ):
                parents, splits, child_counts = (
                    arr[start : start + _SPLITS_AT_ONCE] for arr in split_result
                )
                rows, split_idx = _select_node_rows(
                    parents, nodes.shape[1], *assignments
                )
                num_splits = len(parents)
                right_is_smaller = child_counts[:, 1] < child_counts[:, 0]
                feature_offsets = _take_last_axis(
                    splits["feature"].astype(np.intp) * num_rows, split_idx
                )
                goes_right = _take_last_axis(
                    bins.ravel(), feature_offsets + rows
                ) > _take_last_axis(splits["last"], split_idx)
                in_larger = goes_right != _take_last_axis(right_is_smaller, split_idx)

                smaller_idx = np.flatnonzero(~in_larger)
                smaller_rows = _take_last_axis(rows, smaller_idx)
                child_hist = np.zeros((ROWS + 1, 2 * num_splits, hist.shape[2]))
                smaller_hist = child_hist[:, :num_splits]
                self._add(
                    smaller_hist,
                    _take_last_axis(bins, smaller_rows),
                    _take_last_axis(terms, smaller_rows),
                    _take_last_axis(split_idx, smaller_idx),
                )
                np.subtract(
                    hist.take(parents, 1),
                    self._accumulated(smaller_hist),
                    out=child_hist[:, num_splits:],
                )
                children = np.tile([splits[name] for name in _SPLIT_DTYPE.names[:4]], 2)
                children[1] = 2 * children[1] + np.concatenate(
                    [right_is_smaller, ~right_is_smaller]
                )
                stack.append(
                    (
                        depth + 1,
                        children,
                        child_hist,
                        (rows, split_idx + num_splits * in_larger),
                    )
                )


def _split_level(
    blocks: RDD, grower: _TreeGrower, nodes: Sequence[_Node]
) -> list[tuple[np.ndarray, list[_Node]]]:
    """Split large nodes in one Spark job. Their histograms stay on the executors."""
    if not nodes:
        return []
    target_batches = math.ceil(
        blocks.context.defaultParallelism / blocks.getNumPartitions()
    )
    node_batches = list(
        batched(nodes, min(math.ceil(len(nodes) / target_batches), _NODES_PER_TASK))
    )
    partial_rdds = [
        blocks.mapPartitions(partial(grower.node_sums, *indexed_batch))
        for indexed_batch in enumerate(node_batches)
    ]
    hist_rdd = blocks.context.union(partial_rdds).reduceByKey(np.add, len(node_batches))
    return hist_rdd.map(partial(grower.split, node_batches)).collect()


def _group_overlapping_nodes(
    nodes: Sequence[_Node], rows: BinnedRows
) -> list[list[_Node]]:
    """Group nodes with similar paths, so that a row is shuffled once for many trees."""
    num_tasks = 2 * rows.blocks.context.defaultParallelism
    max_group_size, (bins, _) = (
        min(sum(node.rows for node in nodes) / num_tasks, _GROUP_DRAWS),
        rows.drawn,
    )
    groups = []
    group_size = max_group_size
    group_mask = False
    for node in sorted(
        nodes, key=lambda node: ([step[::2] for step in node.path], node.path)
    ):
        node_mask = _matches_path(bins, node.path)
        group_mask = group_mask | node_mask
        if group_size >= max_group_size or np.count_nonzero(
            group_mask
        ) * rows.count > _GROUP_ROWS * len(group_mask):
            groups.append([])
            group_size, group_mask = 0, node_mask
        groups[-1].append(node)
        group_size += node.rows
    return groups


def _route_rows_to_groups(
    groups: Sequence[Sequence[_Node]], block: _Rows
) -> Iterator[tuple[int, _Rows]]:
    bins = block[0]
    for group_idx, nodes in enumerate(groups):
        group_mask = np.zeros(bins.shape[1], bool)
        for path in {node.path for node in nodes}:
            group_mask |= _matches_path(bins, path)
        if len(indices := np.flatnonzero(group_mask)):
            yield group_idx, tuple(_take_last_axis(arr, indices) for arr in block)


def _select_node_rows(
    parents: np.ndarray, count: int, rows: np.ndarray, node_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select the rows of the nodes in ``parents``, out of ``count`` nodes in total.

    A row is returned once per occurrence of its node in ``parents``, along with that position.
    """
    if np.array_equal(parents, np.arange(count)):
        return rows, node_indices
    results = []
    for run in np.split(
        np.arange(len(parents)), np.flatnonzero(np.diff(parents) <= 0) + 1
    ):
        node_positions = np.full(count, -1)
        node_positions[parents[run]] = run
        row_positions = _take_last_axis(node_positions, node_indices)
        indices = np.flatnonzero(row_positions >= 0)
        results.append(
            (_take_last_axis(rows, indices), _take_last_axis(row_positions, indices))
        )
    return tuple(map(np.concatenate, zip(*results)))


def _compute_block_terms(unit: float, block: Block) -> _Rows:
    bins, residuals, row_hashes, weights = block
    terms = np.empty((WEIGHT + 1, len(row_hashes)))
    terms[RESIDUAL], terms[WEIGHT] = (
        np.rint(residuals * (weights / unit)) * unit,
        weights,
    )
    return bins, terms, row_hashes


def _matches_path(bins: np.ndarray, path: Path) -> np.ndarray:
    mask = np.ones(bins.shape[1], bool)
    for feature, split_bin, side in path:
        mask &= bins[feature] > split_bin if side else bins[feature] <= split_bin
    return mask


def _take_last_axis(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return values.take(at, axis=-1, mode="wrap")
