"""Weighted sets of word shingles, and their DartMinHash signatures (Christiani, 2020).

Each element covers a region whose width is its weight and which extends along a time axis. Darts
are the points of a unit-rate Poisson process on this plane. Hashing fixes their positions for all
sets and assigns each to one signature coordinate. A signature holds the earliest dart per
coordinate that hits the set. Two sets share that dart with a probability equal to their weighted
Jaccard similarity. About ``k ln k`` darts fill ``k`` coordinates, so the cost for a set of size
``n`` is ``O(k ln k + n)``: the sum of the two terms, not their product.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rankcast.llm.words import (
    GOLDEN_RATIO_64,
    LOWERCASE_TABLE,
    Words,
    expand_group_indices,
    mix64,
    find_run_starts,
    window_hashes,
)

# Maps 16 bits of a unit cell's hash to its dart count, which is Poisson distributed with mean one.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DARTS_PER_CELL = np.searchsorted(
    _POISSON_CDF * 2**16, np.arange(2**16) + 0.5
).astype(np.uint8)

_NO_DART = np.iinfo(np.uint64).max
_TIME_FRACTION_BITS = 44


class WeightedSets(NamedTuple):
    """``count`` weighted sets stored as flat arrays, sorted by set index and then by element."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @property
    def masses(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.count)

    @property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(self.count + 1))

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split regions into unit columns and return each one's set index, hash and covered width."""
        element_idx, column_idx = expand_group_indices(
            np.ceil(self.weights).astype(np.int64)
        )
        hashes = mix64(
            self.elements[element_idx] + column_idx.view(np.uint64) * GOLDEN_RATIO_64
        )
        return (
            self.owners[element_idx],
            hashes,
            np.minimum(self.weights[element_idx] - column_idx, 1),
        )


def build_shingle_sets(texts: Sequence[bytes], width: int) -> WeightedSets:
    """Build each text's set of hashed ``width``-word shingles, weighted by frequency.

    A shorter or empty text produces a single shingle.
    """
    words = Words(texts, LOWERCASE_TABLE)
    padding = np.maximum(width - words.counts, 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    set_ids = np.repeat(np.arange(len(texts)), words.counts + padding)
    shingles = window_hashes(hashes, width)
    is_within_text = set_ids[width - 1 :] == set_ids[: len(shingles)]
    set_ids = set_ids[width - 1 :][is_within_text]
    shingles = shingles[is_within_text]
    for text_shingles in np.split(shingles, find_run_starts(set_ids)[1:]):
        text_shingles.sort()
    run_starts = find_run_starts(set_ids, shingles)
    counts = np.diff(run_starts, append=len(shingles))
    return WeightedSets(len(texts), set_ids[run_starts], shingles[run_starts], counts)


def compute_dart_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute each set's signature: the earliest dart time in each of ``size`` coordinates.

    Each round advances time by whole cells. Only sets with an unfilled coordinate continue.
    """
    signatures = np.full((sets.count, size), _NO_DART)
    total_weights, (set_ids, hashes, widths) = sets.masses, sets.columns()
    has_partial_columns = bool((widths < 1).any())
    elapsed = np.zeros(sets.count, np.int64)
    target_darts = size * (math.log(size) + 1)
    while len(set_ids):
        num_steps = np.ceil(target_darts / np.maximum(total_weights, 1)).astype(
            np.int64
        )
        column_idx, time_step = expand_group_indices(num_steps[set_ids])
        time_step = (time_step + elapsed[set_ids][column_idx]).view(np.uint64)
        cell_hashes = mix64(hashes[column_idx] + time_step * GOLDEN_RATIO_64)

        cell_idx, dart_idx = expand_group_indices(
            _DARTS_PER_CELL[(cell_hashes >> 48).view(np.int64)]
        )
        darts = mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
        column_idx = column_idx[cell_idx]
        times = time_step[cell_idx] << _TIME_FRACTION_BITS | darts >> (
            64 - _TIME_FRACTION_BITS
        )
        if has_partial_columns:
            times[mix64(darts) / 2.0**64 >= widths[column_idx]] = _NO_DART
        coordinates = ((darts & 0xFFFFF) * size >> 20).view(np.int64)
        np.minimum.at(
            signatures.ravel(), set_ids[column_idx] * size + coordinates, times
        )

        is_incomplete = (signatures == _NO_DART).any(1)[set_ids]
        set_ids = set_ids[is_incomplete]
        hashes = hashes[is_incomplete]
        widths = widths[is_incomplete]
        elapsed = elapsed + num_steps
        target_darts = 2 * size
    return signatures


def compute_weighted_jaccard(
    left: Sequence[bytes], right: Sequence[bytes], width: int
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of the shingles of each pair of texts."""
    sets = build_shingle_sets(
        [text for pair in zip(left, right) for text in pair], width
    )
    pair_offsets = sets.offsets[::2].tolist()
    intersection = np.zeros(len(left))
    for pair_idx, pair_slice in enumerate(map(slice, pair_offsets, pair_offsets[1:])):
        order = np.argsort(sets.elements[pair_slice], kind="stable")
        elements = sets.elements[pair_slice][order]
        weights = sets.weights[pair_slice][order]
        intersection[pair_idx] = np.minimum(weights[1:], weights[:-1]) @ (
            elements[1:] == elements[:-1]
        )
    return intersection / (sets.masses.reshape(-1, 2).sum(1) - intersection)
