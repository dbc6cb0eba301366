"""Bloom filters built with Spark, and filter cascades for exact membership tests.

The first level of a cascade contains the member keys. The second contains the first level's false
positives from a known universe, the third the member keys that match the second, and so on until a
level has no false positives. A key in the universe is a member if it matches an odd number of
consecutive levels, starting from the first.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, bool_or, lit

from rankcast.llm.shipping import broadcast_value
from rankcast.llm.words import GOLDEN_RATIO_64, mix64
from rankcast.session import materialize

# This many probes gives a level a false positive rate of 1 in 16.
_LATER_PROBES = 4


class BloomFilter(NamedTuple):
    """A Bloom filter over 64-bit hashes, each setting ``probes`` bits in the bitset ``words``."""

    words: np.ndarray
    probes: int

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        for probe in range(self.probes):
            word_idx, bit_mask = _get_probe_positions(
                hashes[candidates], probe, len(self.words)
            )
            candidates = candidates[self.words[word_idx] & bit_mask != 0]
        return candidates


class BloomCascade(NamedTuple):
    """A Bloom filter cascade. Each level uses its own hash seed so collisions don't carry over."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask for the keys. It is exact only for keys in the universe."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level_idx, level in enumerate(self.levels):
            candidates = candidates[
                level.passing(_hash_for_level(keys[candidates], level_idx))
            ]
            is_member[candidates] = level_idx % 2 == 0
        return is_member


def build_filter(hashes: DataFrame, num_bits: int, probes: int) -> BloomFilter:
    """Build a Bloom filter from a column of hashes by merging per-task bitsets with bitwise OR."""
    num_words = max(math.ceil(num_bits / 64), 1)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitset = np.zeros(num_words, np.uint64)
        for batch in batches:
            for probe in range(probes):
                np.bitwise_or.at(
                    bitset,
                    *_get_probe_positions(
                        batch[0].to_numpy().view(np.uint64), probe, num_words
                    ),
                )
        nonzero_idx = np.flatnonzero(bitset)
        yield pa.record_batch(
            {"word": nonzero_idx, "bits": bitset[nonzero_idx].view(np.int64)}
        )

    partial_bitsets = hashes.mapInArrow(set_bits, "word bigint, bits bigint")
    merged = partial_bitsets.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(num_words, np.uint64)
    bitset[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return BloomFilter(bitset, probes)


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Both inputs have one non-null binary column. ``members`` must be materialized and distinct. The
    universe is scanned once and may contain duplicates; only keys that match the first level are
    shuffled. ``universe_size`` is an upper bound on its distinct key count. It sizes the first
    level to yield about as many false positives as there are members, so the cascade uses about
    ``1.44 * log2(universe_size / member count) + 7`` bits per member.
    """
    included = members.toDF("key")
    excluded = universe.toDF("key")
    levels = []
    while num_keys := included.count():
        level_idx, probes = len(levels), _LATER_PROBES
        if level_idx == 0:
            probes = max(probes, (universe_size // num_keys).bit_length())
        num_bits = math.ceil(num_keys * probes / math.log(2))
        levels.append(
            build_filter(_hash_key_column(included, level_idx), num_bits, probes)
        )
        false_positives = _filter_by_level(excluded, levels[-1], level_idx)
        if level_idx == 0:
            false_positives = _exclude_listed_keys(false_positives, included)
        included, excluded = materialize(false_positives), included
    return BloomCascade(tuple(levels))


def _get_probe_positions(
    hashes: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask for the given probe."""
    mixed = mix64(hashes + np.uint64(probe * int(GOLDEN_RATIO_64) % 2**64))
    return ((mixed >> 32) * np.uint64(num_words) >> 32).view(np.int64), np.uint64(
        1
    ) << (mixed & 63)


def _hash_for_level(keys: np.ndarray, level_idx: int) -> np.ndarray:
    return pd.util.hash_array(keys, hash_key=f"{level_idx:016d}", categorize=False)


def _hash_key_column(keys: DataFrame, level_idx: int) -> DataFrame:
    @arrow_udf("bigint")
    def hash_keys(batch: pa.Array) -> pa.Array:
        return pa.array(
            _hash_for_level(batch.to_numpy(zero_copy_only=False), level_idx).view(
                np.int64
            )
        )

    return keys.select(hash_keys("key"))


def _filter_by_level(keys: DataFrame, level: BloomFilter, level_idx: int) -> DataFrame:
    broadcast_filter = broadcast_value(keys.sparkSession, level)

    def probe_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _hash_for_level(batch[0].to_numpy(zero_copy_only=False), level_idx)
            yield batch.take(broadcast_filter.value.passing(hashes))

    return keys.mapInArrow(probe_level, "key binary")


def _exclude_listed_keys(keys: DataFrame, members: DataFrame) -> DataFrame:
    flagged_keys = keys.withColumn("listed", lit(False)).union(
        members.withColumn("listed", lit(True))
    )
    distinct_keys = flagged_keys.groupBy("key").agg(bool_or("listed").alias("listed"))
    return distinct_keys.where("NOT listed").select("key")
