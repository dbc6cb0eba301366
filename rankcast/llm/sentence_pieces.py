"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Text is first split into characters. Adjacent pairs that form a vocabulary piece go into a priority
queue, ordered by piece score and then left to right. The best pair is merged and the new adjacent
pairs are enqueued, until the queue is empty. No piece spans a word and the spaces after it, so text
splits into independent segments, and each distinct segment in a chunk is encoded only once.
"""

import heapq
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from rankcast.llm.batches import annotate, flatten_list_column
from rankcast.llm.words import (
    expand_group_indices,
    to_list_array,
    sizes_to_offsets,
    to_binary_array,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
_NO_MERGE_RANK = np.iinfo(np.int32).max

# Maximum segment length, in characters, for vectorised merging. Longer segments each use a heap.
_SHORT = 48

# An encoding mismatch on this text means the model normalises its input or isn't BPE.
_PROBE_TEXT = "  Tokenizing  Ａﬁ\t123 unbelievably\n\U0001f9ff "


class PieceModel:
    """A BPE model with byte fallback and no normalisation other than a prepended space.

    A symbol is a piece id or, for an out-of-vocabulary character, ``size`` plus its code point.
    """

    def __init__(self, proto: bytes):
        processor = SentencePieceProcessor(model_proto=proto)
        self._proto = proto
        self.size = processor.get_piece_size()
        self.end = processor.eos_id()
        ids = range(self.size)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._control = np.array([processor.is_control(piece_id) for piece_id in ids])
        special_ids = {
            *self._byte_ids.tolist(),
            *np.flatnonzero(self._control),
            processor.unk_id(),
        }
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in ids
            if piece_id not in special_ids
        }
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError("the model has pieces that reach across words")

        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        self._spaced = np.array(
            [surfaces.get(piece_id, b"").startswith(b" ") for piece_id in ids]
        )
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self._characters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }

        def lookup_symbol(text: str) -> int | None:
            return vocab.get(text, self.size + ord(text) if len(text) == 1 else None)

        merges = {}
        for piece, piece_id in vocab.items():
            for split_idx in range(1, len(piece)):
                left = lookup_symbol(piece[:split_idx])
                right = lookup_symbol(piece[split_idx:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = piece_id
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in ids], return_inverse=True
        )[1]
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array(list(merges.values()), np.int32)
        self._ranks = np.append(ranks[self._merged], _NO_MERGE_RANK).astype(np.int32)
        if self.encode([_PROBE_TEXT.encode()], False).to_pylist() != [
            processor.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                "the model must be BPE with byte fallback and without normalisation"
            )

    def encode(self, texts: Sequence[bytes], add_end: bool = True) -> pa.ListArray:
        prefixed_texts = [
            (" " + _text(text)).replace(_SPACE_MARK, " ") if text else ""
            for text in texts
        ]
        prefixed_texts = [text.encode() for text in prefixed_texts]
        buffer = b"".join(prefixed_texts)
        text_offsets = sizes_to_offsets([*map(len, prefixed_texts)])
        is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary_array(boundaries, buffer).dictionary_encode()
        sizes, ids = flatten_list_column(
            self._encode_segments(segments.dictionary).take(segments.indices)
        )
        offsets = sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)]
        if add_end:
            return to_list_array(
                offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], self.end)
            )
        return to_list_array(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode token ids, skipping control ids and replacing each invalid UTF-8 byte with U+FFFD."""
        sizes, ids = flatten_list_column(id_lists)
        offsets = sizes_to_offsets(sizes)
        raw_texts = pc.binary_join(
            to_list_array(offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        non_control_indices = np.flatnonzero(~self._control[ids])
        return [
            _text(
                text[1:]
                if text and self._spaced[ids[non_control_indices[first]]]
                else text
            )
            for text, first in zip(
                raw_texts, np.searchsorted(non_control_indices, offsets)
            )
        ]

    def check(
        self,
        texts: Sequence[bytes],
        id_lists: pa.ListArray,
        decoded_texts: Sequence[str],
        add_end: bool,
    ) -> None:
        """Raise ``ValueError`` if the ids or decoded texts don't match the sentencepiece library."""
        for text, ids, decoded_text in zip(texts, id_lists, decoded_texts, strict=True):
            expected_ids = self._library.encode(_text(text), add_eos=add_end)
            expected_text = self._library.decode(expected_ids) if expected_ids else ""
            if (
                ids.values.to_numpy().tolist() != expected_ids
                or decoded_text != expected_text
            ):
                raise ValueError(
                    "a text's pieces differ from those of the sentencepiece library"
                )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto)

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        segments = segments.cast(pa.string())
        sizes = pc.utf8_length(segments).to_numpy().copy()
        starts = sizes_to_offsets(sizes)[:-1]
        joined_text = pc.binary_join(to_list_array([0, len(segments)], segments), "")[
            0
        ].as_py()
        symbol_by_code_point = np.arange(
            self.size, self.size + _CODE_POINTS, dtype=np.int32
        )
        symbol_by_code_point[list(self._characters)] = list(self._characters.values())
        symbols = symbol_by_code_point[
            np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        ]

        self._merge_short(symbols, starts, sizes)
        for i in np.flatnonzero(sizes > _SHORT):
            merged = self._merge_long(symbols[starts[i] :][: sizes[i]].tolist())
            symbols[starts[i] :][: len(merged)], sizes[i] = merged, len(merged)
        segment_ids, positions = expand_group_indices(sizes)
        symbols = symbols[starts[segment_ids] + positions]

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        is_oov = symbols >= self.size
        token_counts = np.ones(len(symbols), np.int64)
        code_points = (symbols[is_oov] - self.size).astype("<u4")
        token_counts[is_oov] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, token_counts)
        oov_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids >= self.size] = self._byte_ids[oov_bytes]
        return to_list_array(
            sizes_to_offsets(token_counts)[sizes_to_offsets(sizes)], ids
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge table index, or -1 (which maps to ``_NO_MERGE_RANK``)."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge short segments in place, using one matrix row of pair ranks per segment.

        Each step merges the best pair in every row, shortening the rows by one. Segments of the
        new length are then added to the matrix.
        """
        ranks = np.append(
            self._ranks[self._find(symbols[:-1], symbols[1:])], np.int32(_NO_MERGE_RANK)
        )
        ranks[starts + sizes - 1] = _NO_MERGE_RANK
        segment_ids = np.empty(0, np.int64)
        active_symbols = pair_ranks = np.empty((0, _SHORT), np.int32)
        for width in range(_SHORT, 0, -1):
            columns = np.arange(width)
            new_segment_ids = np.flatnonzero(sizes == width)
            indices = starts[new_segment_ids, None] + columns
            segment_ids = np.concatenate([segment_ids, new_segment_ids])
            active_symbols, pair_ranks = np.vstack(
                [active_symbols, symbols[indices]]
            ), np.vstack([pair_ranks, ranks[indices]])

            best = pair_ranks.argmin(1)
            is_done = pair_ranks[np.arange(len(best)), best] == _NO_MERGE_RANK
            symbols[starts[segment_ids[is_done], None] + columns] = active_symbols[
                is_done
            ]
            sizes[segment_ids[is_done]] = width
            segment_ids, active_symbols, pair_ranks, best = (
                array[~is_done]
                for array in (segment_ids, active_symbols, pair_ranks, best)
            )

            rows = np.arange(len(best))
            active_symbols[rows, best] = self._merged[
                self._find(active_symbols[rows, best], active_symbols[rows, best + 1])
            ]
            keep_mask = columns != best[:, None] + 1
            active_symbols, pair_ranks = (
                array[keep_mask].reshape(len(rows), width - 1)
                for array in (active_symbols, pair_ranks)
            )
            for left in (np.maximum(best - 1, 0), best):
                right = np.minimum(left + 1, width - 2)
                rank = self._ranks[
                    self._find(active_symbols[rows, left], active_symbols[rows, right])
                ]
                pair_ranks[rows, left] = np.where(left < right, rank, _NO_MERGE_RANK)

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        """Merge a long segment using a heap, skipping entries invalidated by earlier merges."""
        num_symbols, heap = len(symbols), []
        prev_idx = list(range(-1, num_symbols))
        next_idx = list(range(1, num_symbols + 1))

        def push_pair(left: int, right: int) -> None:
            if left >= 0 and right < num_symbols:
                pair = (symbols[left], symbols[right])
                if merge := self._merges.get(pair[0] << 32 | pair[1]):
                    heapq.heappush(heap, (merge[0], left, right, pair, merge[1]))

        for left in range(num_symbols):
            push_pair(left, left + 1)
        while heap:
            _, left, right, pair, piece_id = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = piece_id, None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left], left)
                push_pair(left, next_idx[left])
        return [symbol for symbol in symbols if symbol is not None]


def resolve_model_path(path: str | None = None) -> Path:
    """Return the model path on the driver, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def load_model(path: str | None = None) -> PieceModel:
    return PieceModel(resolve_model_path(path).read_bytes())


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    *,
    add_end: bool = True,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a ``decoded`` text column.

    Every text in every batch is validated against the sentencepiece library, and any mismatch
    fails the job. Null text is treated as empty and gets only the EOS id. Texts are never
    truncated. Rows are encoded independently, so duplicate rows get the same result and empty input
    gives empty output. Existing columns with the same names as the output columns are replaced.
    """

    def encode_pieces(texts: Sequence[bytes]) -> tuple:
        ids = model.encode(texts, add_end)
        decoded_texts = model.decode(ids)
        model.check(texts, ids, decoded_texts, add_end)
        return (ids, decoded_texts) if round_trip else (ids,)

    output_schema = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return annotate(docs, text_col, output_schema, encode_pieces, chunk_bytes=4 << 20)


def decode_documents(
    df: DataFrame, model: PieceModel, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column. Null id lists are treated as empty."""

    @arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                yield pa.array(model.decode(batch.slice(start, 512)), pa.string())

    return df.withColumn("decoded", decode_pieces(ids_col))


def _text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        surrogate_replacements = dict.fromkeys(range(0xDC80, 0xDD00), "�")
        return data.decode(errors="surrogateescape").translate(surrogate_replacements)
