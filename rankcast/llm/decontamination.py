"""Detect benchmark contamination in documents using word-level Wu-Manber search.

A shift table, indexed by the last block of words in the search window, gives how far the window can
advance without missing a match. Where the shift is zero, the block's hash bucket lists the patterns
with that suffix, which are then verified against the text. Skipped words are never hashed.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    isnull,
    md5,
    size,
    sort_array,
    struct,
)

from rankcast.llm.batches import annotate
from rankcast.llm.frames import left_join_by_id, text_or_empty, get_unused_column_name
from rankcast.llm.shipping import broadcast_value
from rankcast.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    make_byte_table,
    expand_group_indices,
    sizes_to_offsets,
    find_run_starts,
)
from rankcast.session import materialize

# Words are runs of letters, digits and non-ASCII bytes, with A-Z lowercased.
_WORD_BYTES = make_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)

# Search windows start this many words apart and advance together in one vectorized step.
_LANE_WORDS = 128

# Bytes of benchmark text processed per batch when building the tables.
_BUILD_BATCH_SIZE = 1 << 20

# Above this word count most bigrams of common words occur, so blocks use three words instead.
_FEW_WORDS = 1 << 16

# Upper bounds on table size per word (a key, an offset and 16 shifts) and on per-item overhead.
_BYTES_PER_WORD = 28
_BYTES_PER_ITEM = 256

# Maps normalized text (words joined by single spaces) to the ids of the items with that text.
Items = Mapping[bytes, set[str | None]]


class WuManber:
    """A Wu-Manber matcher for all n-grams of ``length`` words in items at least that long.

    Patterns overlap, so each is stored only as its start offset in the concatenated item text.
    """

    def __init__(self, items: Items, length: int):
        texts = list(items)
        self.length = length
        self._text = b" ".join([*texts, b""])
        self._item_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        item_ids = [list(ids - {None}) for ids in items.values()]
        self._items = pa.array(item_ids, pa.list_(pa.string()))
        word_count = self._text.count(b" ")
        self._block = min(2 if word_count <= _FEW_WORDS else 3, length)
        self._bits = max(12, (8 * word_count).bit_length())

        max_shift = min(length - self._block + 1, 255)
        self._shift = np.full(1 << self._bits, max_shift, np.uint8)
        keys, starts = [], []
        batch_starts = find_run_starts(self._item_starts[:-1] // _BUILD_BATCH_SIZE)
        for begin, end in pairwise([*batch_starts, len(texts)]):
            words = Words(texts[begin:end])
            _, positions = expand_group_indices(words.counts)
            last_idx = np.flatnonzero(positions >= self._block - 1)
            shifts = np.clip(length - 1 - positions[last_idx], 0, max_shift).astype(
                np.uint8
            )
            np.minimum.at(self._shift, self._slots(words, last_idx), shifts)
            last_idx = np.flatnonzero(positions >= length - 1)
            keys.append(self._bucket_keys(words, last_idx))
            offsets = (
                words.starts[last_idx - length + 1]
                - words.starts[0]
                + self._item_starts[begin]
            )
            starts.append(offsets.astype(np.min_scalar_type(len(self._text))))
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self._buckets = keys[order]
        self._starts = np.concatenate(starts)[order]

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, frozenset[str]]]:
        """Yield the text index, word position and item ids of every pattern match."""
        last_idx = self._stops(words)
        keys = self._bucket_keys(words, last_idx)
        buckets = np.stack(
            [self._buckets.searchsorted(keys, side) for side in ("left", "right")]
        )
        has_candidates = buckets[0] < buckets[1]
        first_idx = last_idx[has_candidates] - self.length + 1
        last_idx = last_idx[has_candidates]
        text_indices = np.searchsorted(words.offsets, last_idx, "right") - 1
        verify_match = cache(self._confirmed)
        for text_idx, position, start, end, bucket in zip(
            text_indices.tolist(),
            (first_idx - words.offsets[text_indices]).tolist(),
            words.starts[first_idx].tolist(),
            words.ends[last_idx].tolist(),
            buckets.T[has_candidates].tolist(),
        ):
            item_ids = verify_match(
                b" ".join([*words.stream[start:end].split(), b""]), *bucket
            )
            if position >= 0 and item_ids is not None:
                yield text_idx, position, item_ids

    def _confirmed(self, window: bytes, begin: int, end: int) -> frozenset[str] | None:
        """Return the item ids of a bucket's patterns that equal the window, or None if none do."""
        candidates = self._starts[begin:end].tolist()
        starts = [start for start in candidates if self._text.startswith(window, start)]
        if not starts:
            return None
        item_ids = self._items.take(
            np.searchsorted(self._item_starts, starts, "right") - 1
        )
        return frozenset(item_ids.flatten().to_pylist())

    def _stops(self, words: Words) -> np.ndarray:
        """Return the index of the last word of each window whose shift is zero."""
        last_idx = np.arange(self.length - 1, len(words), _LANE_WORDS)
        lane_ends = np.minimum(last_idx + _LANE_WORDS, len(words))
        candidates = [last_idx[:0]]
        while len(last_idx):
            shift = self._shift[self._slots(words, last_idx)]
            candidates.append(last_idx[shift == 0])
            last_idx = last_idx + np.maximum(shift, 1)
            is_active = last_idx < lane_ends
            last_idx = last_idx[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, words: Words, last_idx: np.ndarray) -> np.ndarray:
        block_hash = np.zeros(len(last_idx), np.uint64)
        for offset in range(self._block):
            block_hash = (
                block_hash + words.hashes(last_idx - offset)
            ) * GOLDEN_RATIO_64
        return block_hash >> (64 - self._bits)

    def _bucket_keys(self, words: Words, last_idx: np.ndarray) -> np.ndarray:
        """Combine the suffix block's slot with a hash of the first word to narrow the bucket."""
        prefix_hash = words.hashes(last_idx - self.length + 1) >> self._bits
        return self._slots(words, last_idx) << (64 - self._bits) | prefix_hash


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    table_bytes: int = 384 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions), ``items`` (ids as strings) and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Its patterns are all n-grams of ``window`` words; a
    shorter item is a single pattern. Matching ignores ASCII case and punctuation. Both arrays are
    sorted.

    Documents are scanned once with no shuffle, provided the broadcast tables fit in
    ``table_bytes``, which every Python worker must have memory for. The tables take about six times
    the benchmark's size. A larger benchmark is searched in several passes, with the same result.

    Null and empty texts have no words, in either input. An item with a null id contributes to
    ``hit_words`` but not ``items``. Texts are never truncated, duplicate rows get the same result,
    duplicate items count once, and either table may be empty. Existing columns with the output
    names are overwritten.
    """
    shards = _shard_benchmark(benchmark, table_bytes)
    annotated = _search_shard(docs, next(shards), window, text_col)
    key_col = get_unused_column_name(annotated, "key")
    extra_col = get_unused_column_name(annotated, "more")
    row_key = md5(concat_ws(" ", isnull(id_col), id_col, text_or_empty(text_col)))
    texts = docs.select(id_col, text_col)
    array_cols = ("hit_words", "items")
    shard_hits = (
        _search_shard(texts, shard, window, text_col).filter("contaminated")
        for shard in shards
    )
    extra_hits = [
        materialize(hits.select(row_key.alias(key_col), *array_cols))
        for hits in shard_hits
    ]
    if not extra_hits:
        return annotated

    collected_arrays = struct(
        *(flatten(collect_set(name)).alias(name) for name in array_cols)
    )
    hits = (
        reduce(DataFrame.union, extra_hits)
        .groupBy(key_col)
        .agg(collected_arrays.alias(extra_col))
    )
    merged = {
        name: coalesce(sort_array(array_union(name, col(extra_col)[name])), name)
        for name in array_cols
    }
    annotated = (
        left_join_by_id(annotated.withColumn(key_col, row_key), hits, key_col)
        .withColumns(merged)
        .drop(key_col, extra_col)
    )
    return annotated.withColumn("contaminated", size("hit_words") > 0)


def _shard_benchmark(benchmark: DataFrame, table_bytes: int) -> Iterator[Items]:
    """Yield one or more shards whose tables fit ``table_bytes``, unless a single item exceeds it."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").cast("binary")
    )
    shard, shard_bytes = defaultdict(set), 0
    for item_id, text in items.toLocalIterator():
        words = bytes(text).translate(_WORD_BYTES).split()
        if not words:
            continue
        item_bytes = len(text) + _BYTES_PER_WORD * len(words) + _BYTES_PER_ITEM
        if shard and shard_bytes + item_bytes > table_bytes:
            yield shard
            shard, shard_bytes = defaultdict(set), 0
        shard[b" ".join(words)].add(item_id)
        shard_bytes += item_bytes
    yield shard


def _build_matchers(items: Items, window: int) -> list[WuManber]:
    """Build one matcher per pattern length, so short items don't limit shifts for longer ones."""
    items_by_length = defaultdict(dict)
    for text, ids in items.items():
        items_by_length[min(window, text.count(b" ") + 1)][text] = ids
    return [WuManber(group, length) for length, group in items_by_length.items()]


def _search_shard(
    docs: DataFrame, items: Items, window: int, text_col: str
) -> DataFrame:
    matchers = broadcast_value(docs.sparkSession, _build_matchers(items, window))

    def search_patterns(texts: Sequence[bytes]) -> tuple:
        words = Words(texts, _WORD_BYTES)
        hit_positions = [set() for _ in texts]
        matched_id_sets = [set() for _ in texts]
        for matcher in matchers.value:
            for text_idx, position, item_ids in matcher.occurrences(words):
                hit_positions[text_idx].update(
                    range(position, position + matcher.length)
                )
                matched_id_sets[text_idx].add(item_ids)
        sorted_item_ids = [
            sorted(frozenset().union(*id_sets)) for id_sets in matched_id_sets
        ]
        return (
            words.counts,
            [*map(sorted, hit_positions)],
            sorted_item_ids,
            [*map(bool, hit_positions)],
        )

    schema = "n_words bigint, hit_words array<int>, items array<string>, contaminated boolean"
    return annotate(docs, text_col, schema, search_patterns, chunk_bytes=4 << 20)
