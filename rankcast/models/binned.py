"""Binned training rows cached on the executors, and the histograms used to grow trees.

Each feature is binned once, after which a value takes one byte. A pass over the rows is one Spark
job and returns histograms (sums per node, feature and bin) whose size is independent of the row
count. All terms are quantized so that doubles sum exactly, regardless of partitioning or row order.

A tree's ``splits`` have one row each: the node, the feature and the last bin that goes left. The
root is node 0, and split ``k`` creates the nodes ``2 * k + 1`` and ``2 * k + 2``.
"""

import gc
import math
import pickle
from collections.abc import Iterable, Iterator, Sequence, Sized
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from rankcast.models.moments import Moments

# Maximum bins per feature, one more than the number of candidate split thresholds.
MAX_BINS = 256

# A gain per unit weight below this fraction of the label variance is treated as rounding error.
MIN_SPLIT_GAIN = 1e-14

# Indices of the histogram measures: weighted residual sum, weight sum and row count.
RESIDUAL, WEIGHT, ROWS = range(3)

# Per-row bins, residuals, hashes and weights. A uniform positive weight is stored as a scalar.
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | float]

# One boosting step: a tree's splits and each node's contribution to the prediction.
Step = tuple[np.ndarray, np.ndarray]

# The path from the root to a node: (feature, last bin, side) per split, where side 0 is left.
Path = tuple[tuple[int, int, int], ...]

# (multiplier, offset, cutoff): selects rows where hash * multiplier + offset < cutoff in uint32.
Sample = tuple[int, int, int]

# A sparse histogram: flat (feature, node, bin) indices of non-empty cells, and sums per measure.
Cells = tuple[np.ndarray, np.ndarray]

BLOCK_ROWS = 50_000
_FEWEST_TASK_ROWS = 250_000
_MOST_TASK_ROWS = 4_000_000
_MOST_MERGED_AT_ONCE = 32
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Batch size for sorting rows by weight, and the maximum distinct weights given separate blocks.
_SORTED_ROWS, _FEW_WEIGHTS = 1_000_000, 16

# Maximum number of rows from the threshold sample retained on the driver.
_SAMPLE_ROWS = 16_384

# Maximum number of splits whose node IDs fit in one byte.
_BYTE_SPLITS = 127

# The cost of looking up a tree's values and of persisting residuals, relative to applying a split.
_LOOKUP_EFFORT, _STORING_EFFORT = 12, 120

# Limits lineage: after this many chained snapshots, one is derived from the start of the chain.
_CHAIN = 8


class BinnedRows:
    """Binned training rows, with residuals initialized to the label minus its ``mean``.

    As in MLlib, the bin ``thresholds`` are computed from a sample of ``MAX_BINS`` squared rows, or
    from all rows of a smaller dataset. ``label_moments`` covers only the label column. ``drawn``
    holds the bins and weights of part of that sample, for speculation that never affects results.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        key: Sequence[str],
        label_moments: Moments,
    ):
        (label,) = label_moments.columns
        self.count = label_moments.rows
        self.weight = label_moments.weight
        # Round off the last digits, which depend on Spark's summation order.
        self.mean = float(f"{label_moments.sums[0, 1] / self.weight:.12g}")
        self.spread = (
            max(math.sqrt(label_moments.variance(label)), 1e-6 * abs(self.mean)) or 1.0
        )

        value_cols = (
            F.col(name).cast("double") for name in ("weight", label, *features)
        )
        names = [
            "lot",
            "weight",
            "label",
            *(f"feature_{i}" for i in range(len(features))),
        ]
        rows = rows.select(xxhash64(*key), *value_cols).toDF(*names)
        sample_table = rows.filter(pmod("lot", lit(self.count)) < MAX_BINS**2).toArrow()
        _, weights, _, *columns = extract_validated_columns(sample_table)
        self.thresholds = [
            _compute_bin_thresholds(column, weights) for column in columns
        ]
        subset = slice(None, None, len(weights) // _SAMPLE_ROWS + 1)
        bins = [
            np.searchsorted(edges, col[subset])
            for edges, col in zip(self.thresholds, columns)
        ]
        self.drawn = np.array(bins, np.uint8), weights[subset].copy()

        cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(self.count / _FEWEST_TASK_ROWS, cores), self.count / _MOST_TASK_ROWS
        )
        pack = partial(
            _pack_binned_batches,
            self.thresholds,
            self.mean,
            compute_exact_sum_unit(self.weight),
        )
        # Repartition after packing: the shuffle is smaller, and no pass has to ship the query plan.
        keyed_rdd = rows.mapInArrow(pack, "piece binary").rdd.mapPartitionsWithIndex(
            lambda partition_id, packed: enumerate(
                (row.piece for row in packed), partition_id
            )
        )
        batches_rdd = (
            keyed_rdd.partitionBy(math.ceil(num_tasks)).values().map(pickle.loads)
        )
        self.blocks = batches_rdd.mapPartitions(_blocks).persist(_STORAGE_LEVEL)
        self.blocks.count()


class Residuals:
    """Per-row residuals of a booster's trees so far. Call ``close`` after fitting.

    The latest trees are reapplied in each pass until that costs more than persisting a snapshot
    of the residuals. Spark can recompute a lost snapshot from a short lineage of earlier ones.
    """

    def __init__(self, rows: BinnedRows, count_rows: bool, sampled: bool):
        self._unit = compute_exact_sum_unit(rows.weight * rows.spread)
        self._measures = (ROWS if count_rows else WEIGHT) + 1
        self._features = len(rows.thresholds)
        self._sampled = sampled
        self._levels = math.ceil(
            math.log(rows.blocks.getNumPartitions(), _MOST_MERGED_AT_ONCE)
        )
        self._steps: list[Step] = []
        self._ahead: dict[Path, np.ndarray] = {}

        # Maps each snapshot ID to its persisted RDD and the number of steps already applied.
        self._copies = {0: (rows.blocks, 0)}

    def root_sums(
        self, predicted_splits: np.ndarray, sample: Sample | None
    ) -> np.ndarray:
        """Return the root histogram, prefetching those of ``predicted_splits`` in the same pass."""
        paths = get_node_paths(predicted_splits)
        leaves = np.setdiff1d(np.arange(len(paths)), predicted_splits[:, 0])
        sums = dict(
            zip(leaves.tolist(), self._summed(predicted_splits, leaves, sample))
        )
        for split_id, node in reversed(
            list(enumerate(predicted_splits[:, 0].tolist()))
        ):
            sums[node] = sums[2 * split_id + 1] + sums[2 * split_id + 2]
        self._ahead = {paths[node]: node_sums for node, node_sums in sums.items()}
        return sums[0][None]

    def sums(
        self, splits: np.ndarray, nodes: np.ndarray, sample: Sample | None
    ) -> np.ndarray:
        """Return histograms for the given leaf nodes, indexed by node, measure, feature and bin.

        No pass is needed if ``root_sums`` prefetched all of them for this tree.
        """
        paths = get_node_paths(splits)
        sums = {node: self._ahead.get(paths[node]) for node in nodes.tolist()}
        if missing := [node for node, node_sums in sums.items() if node_sums is None]:
            sums.update(zip(missing, self._summed(splits, np.array(missing), sample)))
        return np.stack(list(sums.values()))

    def subtract(self, step: Step) -> None:
        self._steps.append(step)
        self._ahead = {}
        snapshot_id = max(self._copies) + 1
        _, applied = self._copies[snapshot_id - 1]
        if (
            sum(len(splits) + _LOOKUP_EFFORT for splits, _ in self._steps[applied:])
            < _STORING_EFFORT
        ):
            return
        lookback = 1
        while snapshot_id % (lookback * _CHAIN) == 0:
            lookback *= _CHAIN
        source_rdd, applied = self._copies[snapshot_id - lookback]
        pending_steps = self._steps[applied:]
        if lookback > 1:
            # Broadcast to avoid serializing this many trees with every downstream task.
            pending_steps = source_rdd.context.broadcast(pending_steps)
        snapshot_rdd = source_rdd.map(
            partial(_apply_steps_to_block, pending_steps, self._sampled)
        )
        self._copies[snapshot_id] = snapshot_rdd.persist(_STORAGE_LEVEL), len(
            self._steps
        )

    def close(self) -> None:
        self._keep({0})

    def _summed(
        self, splits: np.ndarray, nodes: np.ndarray, sample: Sample | None
    ) -> np.ndarray:
        latest = max(self._copies)
        blocks, applied = self._copies[latest]
        steps = self._steps[applied:]
        aggregate = partial(
            _compute_partition_sums,
            steps,
            splits,
            nodes,
            sample,
            self._measures,
            self._unit,
        )
        rdd = blocks.mapPartitions(aggregate)
        partials = (
            [rdd.treeReduce(_merged, self._levels)]
            if self._levels > 1
            else rdd.collect()
        )
        self._keep(
            {
                latest - latest % _CHAIN**power
                for power in range(latest.bit_length() + 1)
            }
        )
        sums = np.zeros((self._measures, self._features * len(nodes) * MAX_BINS))
        for cells, values in partials:
            cells = cells.astype(np.intp)
            for total, partial_sums in zip(sums, values):
                total[cells] += partial_sums
        return sums.reshape(self._measures, -1, len(nodes), MAX_BINS).transpose(
            2, 0, 1, 3
        )

    def _keep(self, retained_ids: set[int]) -> None:
        for snapshot_id in self._copies.keys() - retained_ids:
            self._copies.pop(snapshot_id)[0].unpersist()


def get_node_paths(splits: np.ndarray) -> list[Path]:
    """Return each node's path from the root, which identifies the node across trees."""
    paths: list[Path] = [()]
    for node, feature, split_bin in splits.tolist():
        paths += [(*paths[node], (feature, split_bin, side)) for side in (0, 1)]
    return paths


def batch_by_row_count[T: Sized](pieces: Iterable[T], rows: int) -> Iterator[list[T]]:
    """Group consecutive pieces into batches of at least ``rows`` rows. The last may be smaller."""
    batch, row_count = [], 0
    for piece in pieces:
        batch.append(piece)
        row_count += len(piece)
        if row_count >= rows:
            yield batch
            batch, row_count = [], 0
    if row_count:
        yield batch


def compute_exact_sum_unit(total: float) -> float:
    """Return a power of two whose multiples sum exactly, up to several times ``total``."""
    return 2.0 ** (math.ceil(math.log2(1.3 * total)) - 51)


def extract_validated_columns(table: pa.Table) -> list[np.ndarray]:
    columns = [column.to_numpy() for column in table.columns]
    if (
        not all(np.isfinite(column).all() for column in columns)
        or (columns[1] < 0).any()
    ):
        raise ValueError(
            "features, labels and weights must be finite, and no weight negative"
        )
    return columns


def _compute_bin_thresholds(column: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values, at weighted quantiles if there are too many."""
    order = np.argsort(weights)
    values, inverse = np.unique(column[order], return_inverse=True)
    upper = np.arange(1, len(values))
    if len(values) > MAX_BINS:
        mass = np.bincount(inverse, weights[order])
        ranks = np.arange(1, MAX_BINS)
        nearest = np.searchsorted(
            mass.cumsum() - mass / 2, ranks * mass.sum() / MAX_BINS, "right"
        )
        # Shift quantiles that share a heavily weighted value to the following distinct values.
        upper = ranks + np.maximum.accumulate(np.maximum(nearest - ranks, 0))
        upper = upper[upper < len(values)]
    return (values[upper - 1] + values[upper]) / 2


def _pack_binned_batches(
    thresholds: list[np.ndarray],
    mean: float,
    unit: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fields = [
        ("bins", "u1", (len(thresholds),)),
        ("rest", "f8"),
        ("lot", "u4"),
        ("weight", "f8"),
    ]
    for batch in batches:
        hashes, weights, labels, *columns = extract_validated_columns(
            pa.Table.from_batches([batch])
        )
        packed = np.empty(len(batch), fields)
        packed["bins"] = np.column_stack(
            list(map(np.searchsorted, thresholds, columns))
        )
        packed["rest"], packed["lot"] = labels - mean, (hashes >> 32).astype(np.uint32)
        packed["weight"] = np.ceil(weights / unit) * unit
        yield pa.record_batch({"piece": [pickle.dumps(packed)]})


def _blocks(pieces: Iterator[np.ndarray]) -> Iterator[Block]:
    for rows in map(np.concatenate, batch_by_row_count(pieces, _SORTED_ROWS)):
        order = np.argsort(rows["weight"], kind="stable")
        boundaries = np.flatnonzero(np.diff(rows["weight"][order])) + 1
        for group in np.split(
            order, boundaries if len(boundaries) < _FEW_WEIGHTS else []
        ):
            for idx in np.array_split(group, math.ceil(len(group) / BLOCK_ROWS)):
                bins, residuals, hashes, weights = (
                    rows[name][idx] for name in rows.dtype.names
                )
                is_uniform = 0 < weights[0] == weights[-1]
                yield bins.T.copy(), residuals, hashes, (
                    float(weights[0]) if is_uniform else weights
                )


def assign_rows_to_nodes(bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return each row's leaf. Early splits compare whole columns, which is faster than traversal."""
    nodes = np.zeros(bins.shape[1], np.uint8)
    for split_id, (node, feature, split_bin) in enumerate(
        splits[:_BYTE_SPLITS].tolist()
    ):
        child_offsets = (bins[feature] > split_bin).view(np.uint8) + (
            2 * split_id + 1 - node
        )
        nodes += child_offsets * (nodes == node).view(np.uint8)
    nodes = nodes.astype(np.intp)
    if len(splits) > _BYTE_SPLITS:
        split_by_node = np.full(2 * len(splits) + 1, -1)
        split_by_node[splits[:, 0]] = np.arange(len(splits))
        rows = np.flatnonzero(split_by_node[nodes] >= 0)
        while len(rows):
            idx = split_by_node[nodes[rows]]
            nodes[rows] = 2 * idx + 1 + (bins[splits[idx, 1], rows] > splits[idx, 2])
            rows = rows[split_by_node[nodes[rows]] >= 0]
    return nodes


def _update_residuals(
    steps: list[Step], bins: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    for splits, values in steps:
        predictions = values.take(assign_rows_to_nodes(bins, splits), mode="wrap")
        residuals = np.subtract(residuals, predictions, out=predictions)
    return residuals


def _apply_steps_to_block(
    steps: list[Step] | Broadcast, keep_lots: bool, block: Block
) -> Block:
    steps = steps if isinstance(steps, list) else steps.value
    bins, residuals, hashes, weights = block
    return (
        bins,
        _update_residuals(steps, bins, residuals),
        hashes if keep_lots else None,
        weights,
    )


def _get_uniform_weight(block: Block) -> float | None:
    return block[-1] if isinstance(block[-1], float) else None


def _compute_partition_sums(
    steps: list[Step],
    splits: np.ndarray,
    nodes: np.ndarray,
    sample: Sample | None,
    measures: int,
    unit: float,
    blocks: Iterator[Block],
) -> Iterator[Cells]:
    """Aggregate one partition into a sparse histogram.

    Each residual and weight is packed into a complex number, so one addition accumulates both.
    For blocks with a uniform weight, row counts are derived from the weight sums.
    """
    _exempt_modules_from_gc()
    sums, num_cells = None, len(nodes) * MAX_BINS
    node_offsets = np.full(2 * len(splits) + 1, -1, np.min_scalar_type(-num_cells))
    node_offsets[nodes] = np.arange(len(nodes)) * MAX_BINS
    for uniform_weight, group in groupby(blocks, _get_uniform_weight):
        packed_sums = None
        for bins, residuals, hashes, weights in group:
            row_offsets = node_offsets.take(
                assign_rows_to_nodes(bins, splits), mode="wrap"
            )
            if sample or len(nodes) <= len(splits):
                mask = row_offsets >= 0
                if sample:
                    mask &= hashes * sample[0] + sample[1] < sample[2]
                filter_rows = partial(
                    np.take, indices=np.flatnonzero(mask), axis=-1, mode="wrap"
                )
                bins, residuals, row_offsets = map(
                    filter_rows, (bins, residuals, row_offsets)
                )
                weights = uniform_weight or filter_rows(weights)
            scaled = _update_residuals(steps, bins, residuals) * (weights / unit)
            terms = np.empty(len(scaled), complex)
            np.multiply(np.rint(scaled, out=scaled), unit, out=terms.real)
            terms.imag = weights
            if sums is None:
                sums = np.zeros((ROWS + 1, len(bins), num_cells))
            if packed_sums is None:
                packed_sums = np.zeros((len(bins), num_cells), complex)
            for feature, column in enumerate(bins):
                cells = row_offsets + column
                np.add.at(packed_sums[feature], cells, terms)
                if measures > ROWS and not uniform_weight:
                    sums[ROWS, feature] += np.bincount(cells, minlength=num_cells)
        sums[RESIDUAL] += packed_sums.real
        sums[WEIGHT] += packed_sums.imag
        if measures > ROWS and uniform_weight:
            sums[ROWS] += packed_sums.imag / uniform_weight
    if sums is not None:
        # Emit a sparse result: most cells are empty for deep nodes and low-cardinality features.
        sums = sums[:measures].reshape(measures, -1)
        non_empty = np.flatnonzero(sums[-1] > 0)
        yield non_empty.astype(np.int32), sums.take(non_empty, axis=1)


def _merged(first: Cells, second: Cells) -> Cells:
    cells, sums = map(np.hstack, zip(first, second))
    cells, inverse = np.unique(cells, return_inverse=True)
    return cells, np.array(
        [np.bincount(inverse, measure_sums) for measure_sums in sums]
    )


def _exempt_modules_from_gc() -> None:
    """Exclude loaded modules from the worker's post-task GC, which can outlast a short task."""
    if len(gc.get_objects()) > 20_000:
        gc.collect()
        gc.freeze()
