"""Vectorized helpers for tokenizing and hashing a chunk of texts inside a task."""

import string
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_SPACE_PADDING = np.frombuffer(b" " * 8, np.uint64) & ~_LOW_BYTES


def make_byte_table(separators: bytes = WHITE_SPACE, lower: bool = False) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytearray(range(256))
    for byte in separators:
        table[byte] = ord(" ")
    if lower:
        table[ord("A") : ord("Z") + 1] = string.ascii_lowercase.encode()
    return bytes(table)


CASE_PRESERVING_TABLE = make_byte_table()
LOWERCASE_TABLE = make_byte_table(lower=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive groups, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = np.cumsum(sizes)
    return offsets


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group position of each element of consecutive groups."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: bytes) -> pa.Array:
    """Return a zero-copy array of the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """The words of several UTF-8 texts, indexed consecutively as byte ranges of one ``stream``.

    Text ``i`` holds the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes = CASE_PRESERVING_TABLE):
        self.stream = b" ".join([b"", *texts, b" " * 8]).translate(table)
        in_word = np.frombuffer(self.stream, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        return to_binary_array(
            sizes_to_offsets(self.ends - self.starts), self.stream.translate(None, b" ")
        )

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given ascending indices, without copying the others."""
        boundaries = np.column_stack([self.starts[indices], self.ends[indices]])
        with_gaps = to_binary_array(
            np.append(boundaries, len(self.stream)), self.stream
        )
        return with_gaps.take(2 * np.arange(len(indices)))

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each selected word, reading eight bytes at a time."""
        starts = self.starts[indices]
        sizes = self.ends[indices] - starts
        uint64_view = np.ndarray(len(self.stream) - 7, "<u8", self.stream, strides=(1,))
        hashes = mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
        long_indices = np.flatnonzero(sizes > 8)
        word_idx, block_idx = expand_group_indices((sizes[long_indices] - 1) // 8)
        word_idx = long_indices[word_idx]
        byte_offsets = 8 * block_idx + 8
        tail_blocks = (
            uint64_view[starts[word_idx] + byte_offsets]
            & _LOW_BYTES[np.minimum(sizes[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64))
        )
        return hashes + sizes.view(np.uint64) * GOLDEN_RATIO_64


def count_words(chunks: Iterable[Words]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words of one or more chunks, and their counts.

    Most words are under eight bytes. These are space-padded to 64-bit integers for fast sorting.
    """
    short_chunks, long_chunks = [], []
    for words in chunks:
        sizes = np.minimum(words.ends - words.starts, 8)
        uint64_view = np.ndarray(
            len(words.stream) - 7, "<u8", words.stream, strides=(1,)
        )
        short_chunks.append(
            (uint64_view[words.starts] & _LOW_BYTES[sizes] | _SPACE_PADDING[sizes])[
                sizes < 8
            ]
        )
        long_chunks.append(words.take(np.flatnonzero(sizes == 8)))
    packed_words, short_counts = np.unique(
        np.concatenate(short_chunks), return_counts=True
    )
    long_words, long_counts = pc.value_counts(pa.chunked_array(long_chunks)).flatten()
    short_words = Words([packed_words.tobytes()], make_byte_table(b" ")).strings()
    return pa.concat_arrays([short_words, long_words]), np.concatenate(
        [short_counts, long_counts]
    )


class Vocabulary:
    """Distinct words with a compact hash index, built once and reused across chunks."""

    def __init__(self, words: pa.Array):
        self._words = words
        # Append a sentinel size for index -1 (not found), which matches no word.
        self._sizes = np.append(pc.binary_length(words), 0).astype(np.int32)
        hashes = Words(words.to_pylist()).hashes()
        # On a hash collision, only the first word can be looked up.
        collisions = np.flatnonzero(pd.Index(hashes).duplicated())
        hashes[collisions], self._sizes[collisions] = collisions, 0
        self._index = pd.Index(hashes)

    def find(self, words: Words) -> tuple[np.ndarray, pa.Array]:
        """Return each word's vocabulary index (or -1), and the out-of-vocabulary words.

        Hash matches are verified. Equal-length words of up to eight bytes never collide, so only
        longer ones are compared.
        """
        sizes = words.ends - words.starts
        vocab_ids = self._index.get_indexer(words.hashes())
        vocab_ids[self._sizes[vocab_ids] != sizes] = -1
        long_indices = np.flatnonzero((sizes > 8) & (vocab_ids >= 0))
        is_mismatch = pc.not_equal(
            self._words.take(vocab_ids[long_indices]), words.take(long_indices)
        )
        vocab_ids[long_indices[is_mismatch.to_numpy(zero_copy_only=False)]] = -1
        return vocab_ids.astype(np.int32), words.take(np.flatnonzero(vocab_ids < 0))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes
