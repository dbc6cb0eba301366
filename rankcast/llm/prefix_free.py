"""Prefix-free parsing of texts into overlapping chunks, and phrase counting within those chunks.

A text is tokenized into words, with a ``BREAK`` token at each phrase boundary. A window of
``overlap`` tokens is a trigger if its hash is low enough, and a chunk spans from the start of one
trigger to the end of the next. Boundaries are content-defined, so a passage yields the same chunks
wherever it occurs, and the dictionary stores it once no matter how often it is duplicated.

A chunk owns the phrases that start before its last ``overlap`` tokens, which begin the next chunk.
Every phrase of up to ``overlap + 1`` words therefore has exactly one owning chunk that contains it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from rankcast.llm.batches import map_chunks
from rankcast.llm.bloom import BloomFilter
from rankcast.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    make_byte_table,
    mix64,
    sizes_to_offsets,
    window_hashes,
)

BREAK = b"."

# Punctuation and line endings that act as phrase boundaries.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TOKEN_BYTES = make_byte_table(b"\t", lower=True).translate(
    bytes.maketrans(_BREAKS, BREAK * len(_BREAKS))
)

# Repetitive text may have no trigger, so force a split after this many tokens without one.
_MAX_STRIDE = 256

# Fingerprints are only used to prefilter phrases, so they are truncated to reduce shuffle size.
_FINGERPRINT_BITS = 40


def build_chunk_dictionary(texts: DataFrame, overlap: int, spacing: int) -> DataFrame:
    """Return each distinct ``chunk`` per ``group`` with its ``frequency`` in the parse.

    ``texts`` has ``group`` and ``text`` columns. About one in ``spacing`` positions is a trigger.
    """

    def parse_batches(batches: Iterator[list]) -> Iterator[tuple]:
        for batch, groups in batches:
            doc_idx, chunks = parse_texts(batch, overlap, spacing)
            yield pa.array(groups, pa.string()).take(doc_idx), chunks

    parsed = map_chunks(
        texts, "text", "group string, chunk binary", parse_batches, "group"
    )
    return parsed.groupBy("group", "chunk").agg(count("*").alias("frequency"))


def parse_texts(
    texts: Sequence[bytes], overlap: int, spacing: int
) -> tuple[np.ndarray, list[bytes]]:
    """Return each chunk's source text index, and the chunks as tokens joined by single spaces."""
    spaced_break = b" " + BREAK + b" "
    padding = BREAK * overlap
    tokens = Words(
        [
            (text.translate(_TOKEN_BYTES) + padding).replace(BREAK, spaced_break)
            for text in texts
        ]
    )
    positions = np.arange(len(tokens))
    doc_idx = tokens.owners()
    padding_starts = tokens.offsets[1:] - overlap

    is_trigger = np.zeros(len(tokens), bool)
    hashes = window_hashes(tokens.hashes(), overlap)
    is_trigger[: len(hashes)] = hashes <= (2**64 - 1) // spacing
    is_trigger[tokens.offsets[:-1]] = True
    stride = positions - np.maximum.accumulate(positions * is_trigger)
    starts = np.flatnonzero(
        (stride % _MAX_STRIDE == 0) & (positions < padding_starts[doc_idx])
    )
    next_starts = np.minimum(
        np.append(starts, len(tokens))[1:], padding_starts[doc_idx[starts]]
    )

    stream = np.frombuffer(tokens.stream, np.uint8)
    in_token = stream != ord(" ")
    joined = stream[1:][in_token[1:] | in_token[:-1]].tobytes()
    offsets = sizes_to_offsets(tokens.ends - tokens.starts + 1)
    spans = zip(offsets[starts].tolist(), (offsets[next_starts + overlap] - 1).tolist())
    return doc_idx[starts], [joined[start:end] for start, end in spans]


class ChunkPhrases:
    """Phrases in one Arrow batch of the chunk dictionary, indexed by their first token."""

    def __init__(self, batch: pa.RecordBatch, overlap: int):
        self._tokens = Words(batch["chunk"].to_numpy(zero_copy_only=False))
        self._chunk = self._tokens.owners()
        self._groups = batch["group"].dictionary_encode()
        self._frequency = batch["frequency"].to_numpy()
        self._seeds = batch["seed"].to_numpy().view(np.uint64)
        self._owned_until = self._tokens.offsets[1:] - overlap

    def screened(
        self, filters: Sequence[BloomFilter]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets and fingerprints of potentially frequent owned phrases, by length.

        A phrase must pass the Bloom filter for its length, as must both subphrases that are one
        word shorter. The last length yielded is the first one without a filter.
        """
        tokens = self._tokens
        is_word = np.frombuffer(tokens.stream, np.uint8)[tokens.starts] != ord(BREAK)
        starts = np.flatnonzero(is_word)
        hashes = mix64(tokens.hashes(starts) + self._seeds[self._chunk[starts]])
        for bloom_filter in filters:
            matches = bloom_filter.passing(hashes >> (64 - _FINGERPRINT_BITS))
            starts, hashes = starts[matches], hashes[matches]
            yield self._owned(starts, hashes)
            extendable = np.flatnonzero(starts[1:] == starts[:-1] + 1)
            starts = starts[extendable]
            hashes = mix64(
                hashes[extendable] * GOLDEN_RATIO_64 + hashes[extendable + 1]
            )
        yield self._owned(starts, hashes)

    def count_fingerprints(self, filters: Sequence[BloomFilter]) -> pa.Table:
        """Return weighted fingerprint counts for the first phrase length without a Bloom filter."""
        *_, (starts, fingerprints) = self.screened(filters)
        return self._totals(starts, {"fingerprint": fingerprints.view(np.int64)})

    def count_phrases(self, filters: Sequence[BloomFilter]) -> Iterator[pa.Table]:
        """Yield weighted counts of the filtered phrases, keyed by ``group`` and exact text.

        The empty phrase holds the group's total word count.
        """
        words = self._tokens.strings().dictionary_encode()
        vocab = words.dictionary.cast(pa.binary())
        token_ids = words.indices.to_numpy()
        group_ids = self._groups.indices.to_numpy()
        for length, (starts, _) in enumerate(
            [*self.screened(()), *self.screened(filters)]
        ):
            word_cols = {f"word_{i}": token_ids[starts + i] for i in range(length)}
            totals = self._totals(
                starts, {"group": group_ids[self._chunk[starts]], **word_cols}
            )
            parts = [vocab.take(totals[name]) for name in word_cols] or [
                pa.repeat(b"", len(totals))
            ]
            yield pa.table(
                {
                    "group": self._groups.dictionary.take(totals["group"]),
                    "phrase": pc.binary_join_element_wise(*parts, b" "),
                    "count": totals["count"],
                }
            )

    def _owned(
        self, starts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_owned = starts < self._owned_until[self._chunk[starts]]
        return starts[is_owned], hashes[is_owned] >> (64 - _FINGERPRINT_BITS)

    def _totals(self, starts: np.ndarray, keys: dict[str, np.ndarray]) -> pa.Table:
        rows = pa.table(keys | {"count": self._frequency[self._chunk[starts]]})
        totals = rows.group_by(list(keys), use_threads=False).aggregate(
            [("count", "sum")]
        )
        return totals.rename_columns({"count_sum": "count"})
