"""Partition candidate duplicate passages into small shards that co-locate identical passages.

1. Each word window is anchored at its minimizer, the phrase with the smallest hash. Identical
   windows get the same anchor, as do most adjacent ones, so there are far fewer anchors than words.
2. An anchor found in several documents is assigned to the shard of its first occurrence. Its
   passages in all but the last of those documents become that shard's references.
3. A hot anchor is replaced by hashes of its full windows, each of which needs only one reference.
   This bounds the references per shard, regardless of how many documents share a passage.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, struct

from rankcast.llm.batches import map_chunks
from rankcast.llm.frames import filter_by_ids, join_group_totals
from rankcast.llm.words import (
    Words,
    expand_group_indices,
    find_run_starts,
    window_hashes,
)
from rankcast.session import materialize

_ANCHOR_SCHEMA = "anchor bigint, id bigint, start int, end int"
_PASSAGE_SCHEMA = "shard bigint, in_crowd boolean, is_reference boolean, id bigint, start int, text binary"

_WINDOWS_PER_ANCHOR = 128
_WORDS_PER_SHARD_ORIGIN = 1024


def shard_passages(texts: DataFrame, width: int, hot_threshold: int) -> DataFrame:
    """Extract passages from ``(id, text)`` rows, with their ``shard``, role and ``start`` word.

    If a window of ``width`` words also occurs in a text with a smaller id, some shard contains it
    both in a reference with a smaller id and in a non-reference passage of this text. An anchor
    with more than ``hot_threshold`` occurrences is considered hot.
    """
    return materialize(
        _extract_passages(texts, _route_ranges_to_shards(texts, width, hot_threshold))
    )


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _route_ranges_to_shards(
    texts: DataFrame, width: int, hot_threshold: int
) -> DataFrame:
    """Assign word ranges to a ``shard`` and flag each as a reference, a query, or both.

    References build the shard's automaton, and queries are matched against it.
    """
    phrase_width = max(1, 2 * width // 5)

    def compute_anchors(chunks: Iterator[list]) -> Iterator[tuple]:
        for texts, ids in chunks:
            words = Words(texts)
            min_hashes = window_hashes(words.hashes(), phrase_width)
            covered = phrase_width
            while covered < width:
                step = min(covered - phrase_width + 1, width - covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            doc_idx, start = expand_group_indices(
                np.maximum(words.counts - width + 1, 0)
            )
            yield _group_anchor_runs(
                min_hashes[words.offsets[doc_idx] + start], ids, doc_idx, start, width
            )

    def hash_windows(chunks: Iterator[list]) -> Iterator[tuple]:
        for texts, ids, ranges in chunks:
            words = Words(texts)
            spans = [
                (i, *span)
                for i, doc_ranges in enumerate(ranges)
                for span in merge_spans(doc_ranges)
            ]
            doc_idx, start, end = np.array(spans).T
            span, offset = expand_group_indices(end - start - width + 1)
            doc_idx = doc_idx[span]
            start = start[span] + offset
            hashes = window_hashes(words.hashes(), width)
            yield _group_anchor_runs(
                hashes[words.offsets[doc_idx] + start], ids, doc_idx, start, width
            )

    anchors = _find_shared_anchors(
        map_chunks(texts, "text", _ANCHOR_SCHEMA, compute_anchors, "id")
    )
    is_hot = col("holders") > hot_threshold
    hot_texts = _with_ranges(texts, anchors.filter(is_hot), ["start", "end"])
    hot_windows = _find_shared_anchors(
        map_chunks(hot_texts, "text", _ANCHOR_SCHEMA, hash_windows, "id", "ranges")
    )

    def assign_shards(
        ranges: DataFrame, from_hot_anchor: bool, reference_expr: str
    ) -> DataFrame:
        shard_key = f"origin.id, origin.start div {_WORDS_PER_SHARD_ORIGIN}"
        return ranges.selectExpr(
            "id",
            "start",
            "end",
            f"xxhash64({from_hot_anchor}, {shard_key}) AS shard",
            f"{from_hot_anchor} AS in_crowd",
            f"{reference_expr} AS is_reference",
            "id > origin.id AS is_query",
        )

    return assign_shards(anchors.filter(~is_hot), False, "id < last").union(
        assign_shards(hot_windows, True, "id = origin.id AND start = origin.start")
    )


def _group_anchor_runs(
    anchors: np.ndarray,
    ids: Sequence[int],
    doc_idx: np.ndarray,
    start: np.ndarray,
    width: int,
) -> tuple:
    """Group adjacent windows with the same anchor into runs and return each run's word range."""
    run_starts = find_run_starts(anchors, doc_idx, start - np.arange(len(start)))
    run_lengths = np.diff(run_starts, append=len(start))
    run_idx, split_idx = expand_group_indices(-(-run_lengths // _WINDOWS_PER_ANCHOR))
    offset = split_idx * _WINDOWS_PER_ANCHOR
    run_starts = run_starts[run_idx] + offset
    run_lengths = np.minimum(run_lengths[run_idx] - offset, _WINDOWS_PER_ANCHOR)
    start = start[run_starts]
    end = start + run_lengths + width - 1
    return (
        anchors[run_starts].view(np.int64),
        np.take(ids, doc_idx[run_starts]),
        start,
        end,
    )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Keep rows whose anchor is in several documents, adding its first occurrence as ``origin``."""
    return materialize(
        join_group_totals(
            materialize(anchors),
            ["anchor"],
            spread_by="id",
            having="origin.id < last",
            origin=F.min(struct("id", "start")),
            last=F.max("id"),
            holders=count("*"),
        ).drop("anchor")
    )


def _with_ranges(
    texts: DataFrame, ranges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Inner join each text to its list of ranges, which has at most one per word and level."""
    values = array(*(col(name).cast("bigint") for name in columns))
    ranges_by_id = materialize(
        ranges.groupBy("id").agg(collect_list(values).alias("ranges"))
    )
    return filter_by_ids(texts, ranges_by_id.select("id"), "id", "semi").join(
        ranges_by_id, "id"
    )


def _extract_passages(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Extract the text of each routed range, merging overlaps within the same shard and role."""

    def slice_passages(chunks: Iterator[list]) -> Iterator[list]:
        for texts, ids, ranges in chunks:
            words, rows = Words(texts), []
            for offset, doc_id, doc_ranges in zip(words.offsets.tolist(), ids, ranges):
                spans_by_key = defaultdict(list)
                for start, end, shard, from_hot_anchor, *role_flags in doc_ranges:
                    for is_reference in itertools.compress((True, False), role_flags):
                        spans_by_key[shard, bool(from_hot_anchor), is_reference].append(
                            (start, end)
                        )
                for key, spans in spans_by_key.items():
                    for start, end in merge_spans(spans):
                        byte_range = slice(
                            words.starts[offset + start], words.ends[offset + end - 1]
                        )
                        rows.append((*key, doc_id, start, words.stream[byte_range]))
            yield list(zip(*rows))

    texts_with_ranges = _with_ranges(texts, routes, routes.columns[1:])
    return map_chunks(
        texts_with_ranges, "text", _PASSAGE_SCHEMA, slice_passages, "id", "ranges"
    )
