"""Deduplicate long passages across documents using suffix automata built from reference shards.

Documents are streamed through an automaton to compute matching statistics, and maximal matches
with earlier documents are removed if they meet the length threshold. Matching every document
against the whole corpus would be quadratic, so shards contain only candidate duplicate passages,
and text is checked only against shards that could match it. The most heavily queried automata are
broadcast, up to a size limit. Every other shard is sent only to the tasks that have text for it.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    expr,
    isnull,
    length,
    when,
)

from rankcast.llm.batches import annotate, map_chunks
from rankcast.llm.frames import (
    left_join_by_id,
    select_unambiguous_texts,
    with_salt,
    split_by_ids,
    get_unused_column_name,
)
from rankcast.llm.passage_shards import merge_spans, shard_passages
from rankcast.llm.suffix_automaton import SuffixAutomaton
from rankcast.llm.words import Words
from rankcast.session import materialize, create_local_df

_SPAN_SCHEMA = "id bigint, start int, end int"
_MAX_BROADCAST_SHARDS = 4096


def dedup_substrings(
    docs: DataFrame,
    *,
    min_words: int = 50,
    crowd: int = 64,
    broadcast_bytes: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word offsets, end
    exclusive). Words are split on ASCII whitespace and compared exactly, using the input texts.
    Each span is removed with its trailing whitespace; all other text is preserved. ``crowd`` is the
    maximum number of documents with the same anchor that share a shard. Neither it nor
    ``broadcast_bytes`` affects the result.

    Null text stays null and has zero words. Texts are never truncated. Repeats within a document
    are kept, so duplicate rows aren't deduplicated against each other. Rows whose id is null or
    maps to multiple texts are excluded from matching and pass through unchanged. Empty input gives
    empty output. Existing columns with the same names as the output columns are replaced.
    """
    texts_df = select_unambiguous_texts(docs, id_col, text_col)
    passages_df = shard_passages(texts_df, min_words, crowd)
    spans_col = get_unused_column_name(docs, "found")
    spans_df = _find_duplicate_spans(passages_df, min_words, broadcast_bytes).groupBy(
        col("id").alias(id_col)
    )
    spans_df = materialize(
        spans_df.agg(collect_set(array("start", "end")).alias(spans_col))
    )

    def remove_duplicate_spans(
        texts: Sequence[bytes], span_lists: Sequence, null_mask: Sequence[bool]
    ) -> list:
        rows = [
            _remove_spans(text, merge_spans(spans or ()))
            for text, spans in zip(texts, span_lists)
        ]
        return list(
            zip(
                *(
                    (None, 0, 0, []) if is_null else row
                    for row, is_null in zip(rows, null_mask)
                )
            )
        )

    output_schema = (
        f"`{text_col}` string, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<start: int, end: int>>"
    )
    # Shuffle only the documents that have spans to remove.
    affected_df, unaffected_df = split_by_ids(docs, spans_df.select(id_col), id_col)
    with_spans_df = unaffected_df.unionByName(
        left_join_by_id(affected_df, spans_df, id_col), allowMissingColumns=True
    )
    return annotate(
        with_spans_df,
        text_col,
        output_schema,
        remove_duplicate_spans,
        spans_col,
        isnull(text_col),
    ).drop(spans_col)


def _find_duplicate_spans(
    passages_df: DataFrame, min_words: int, broadcast_bytes: int
) -> DataFrame:
    """Match each query passage against its shard and return the maximal duplicate spans."""
    broadcast_shards = zip(_select_broadcast_shards(passages_df, broadcast_bytes))
    broadcast_shards = broadcast(
        create_local_df(passages_df.sparkSession, broadcast_shards, "shard bigint")
    )
    broadcast_df, shuffle_df = (
        passages_df.join(broadcast_shards, "shard", how) for how in ("semi", "anti")
    )
    return _match_by_broadcast(broadcast_df, min_words).union(
        _match_by_shard(shuffle_df, min_words)
    )


def _match_by_broadcast(passages_df: DataFrame, min_words: int) -> DataFrame:
    """Build the automata once and broadcast them to match passages without a shuffle."""
    references_by_shard = defaultdict(list)
    for row in (
        passages_df.filter("is_reference").select("shard", "id", "text").collect()
    ):
        references_by_shard[row.shard].append((row.id, bytes(row.text)))
    automata = {
        shard: tuple(_build_automaton(references))
        for shard, references in references_by_shard.items()
    }
    automata_broadcast = passages_df.sparkSession.sparkContext.broadcast(automata)

    def match_partition(chunks: Iterator[list]) -> Iterator[list]:
        for chunk in chunks:
            spans = []
            for *passage, shard in zip(*chunk):
                spans += _match_passage(
                    SuffixAutomaton(*automata_broadcast.value[shard]),
                    min_words,
                    *passage,
                )
            yield list(zip(*spans))

    queries_df = passages_df.filter("NOT is_reference")
    return map_chunks(
        queries_df, "text", _SPAN_SCHEMA, match_partition, "id", "start", "shard"
    )


def _match_by_shard(passages_df: DataFrame, min_words: int) -> DataFrame:
    """Match passages by repartitioning on shard, sorting references before query passages.

    Skewed shards are salted, and their references are replicated to every salt value.
    """

    def iter_spans(chunks: Iterator[list]) -> Iterator[tuple]:
        rows = (row for chunk in chunks for row in zip(*chunk))
        for (_, _, is_reference), group_rows in itertools.groupby(
            rows, itemgetter(3, 4, 5)
        ):
            if is_reference:
                automaton = _build_automaton(
                    (doc_id, text) for text, doc_id, *_ in group_rows
                )
            else:
                for row in group_rows:
                    yield from _match_passage(automaton, min_words, *row[:3])

    def match_partition(chunks: Iterator[list]) -> Iterator[list]:
        return (
            list(zip(*span_batch))
            for span_batch in itertools.batched(iter_spans(chunks), 4096)
        )

    partition_cols = ("shard", "salt")
    queries_df = with_salt(passages_df.filter("NOT is_reference"), "id")
    queries_df = queries_df.withColumn("salt", expr("if(in_crowd, salt, 0)"))
    references_df = passages_df.filter("is_reference").join(
        queries_df.select(*partition_cols).distinct(), "shard"
    )
    partitioned_df = references_df.unionByName(queries_df).repartition(*partition_cols)
    partitioned_df = partitioned_df.sortWithinPartitions(
        *partition_cols, desc("is_reference")
    )
    return map_chunks(
        partitioned_df,
        "text",
        _SPAN_SCHEMA,
        match_partition,
        "id",
        "start",
        *partition_cols,
        "is_reference",
    )


def _match_passage(
    automaton: SuffixAutomaton,
    min_words: int,
    text: bytes,
    doc_id: int,
    word_offset: int,
) -> list[tuple[int, int, int]]:
    spans = merge_spans(
        automaton.maximal_spans(text.split(), doc_id, min_words).items()
    )
    return [(doc_id, word_offset + start, word_offset + end) for start, end in spans]


def _select_broadcast_shards(passages_df: DataFrame, max_bytes: int) -> list[int]:
    """Select the shards with the most query text per reference byte, up to ``max_bytes`` in total."""
    reference_bytes = F.sum(when(col("is_reference"), length("text")))
    ranked_shards = (
        passages_df.groupBy("shard")
        .agg(
            reference_bytes.alias("size"),
            (F.sum(length("text")) / reference_bytes).alias("demand"),
        )
        .orderBy(desc("demand"), "shard")
        .limit(_MAX_BROADCAST_SHARDS)
        .collect()
    )
    cumulative_sizes = itertools.accumulate(row.size for row in ranked_shards)
    return [
        row.shard
        for row, total in zip(ranked_shards, cumulative_sizes)
        if total <= max_bytes
    ]


def _build_automaton(references: Iterable[tuple[int, bytes]]) -> SuffixAutomaton:
    min_id_by_text = {}
    for doc_id, text in sorted(references):
        min_id_by_text.setdefault(text, doc_id)
    return SuffixAutomaton.of(
        (doc_id, text.split()) for text, doc_id in min_id_by_text.items()
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    """Remove spans and return (remaining text, original word count, removed word count, spans)."""
    words = Words([text])
    # Subtract 1 because ``Words`` prepends one byte to the text.
    word_starts = np.append(words.starts - 1, len(text))
    boundaries = [
        0,
        *(word_starts[word_idx] for span in spans for word_idx in span),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    num_removed = sum(end - start for start, end in spans)
    return remaining_text.decode(errors="replace"), len(words), num_removed, spans
