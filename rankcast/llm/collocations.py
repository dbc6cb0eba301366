"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

The corpus is scanned once to build a dictionary of prefix-free chunks. Phrases are then counted
within the distinct chunks, weighted by chunk frequency. Most phrases are rare, so candidates are
pruned one length at a time: Spark counts fingerprints of the phrases whose subphrases passed, and a
Bloom filter of the frequent ones prefilters the next pass. The filters have no false negatives, and
the final pass groups by the phrase text itself, so all counts are exact.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from rankcast.llm.bloom import build_filter
from rankcast.llm.frames import skew_join, text_or_empty
from rankcast.llm.prefix_free import ChunkPhrases, build_chunk_dictionary
from rankcast.llm.shipping import broadcast_value
from rankcast.session import materialize, get_shuffle_partitions

UNDETERMINED = "und"

_SCREEN_BITS_PER_PHRASE = 64

# Number of partial top-k lists that one task merges.
_MERGE_FAN_IN = 64


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
    top: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
    **count_options: int,
) -> DataFrame:
    """Return each language's ``top`` collocations of 2 to ``max_words`` words.

    A phrase must occur at least ``min_count`` times, and is dropped if a longer frequent phrase
    containing it has at least ``absorbed_percent`` percent of its count.

    Returns ``lang``, ``rank``, ``phrase``, its ``count``, the ``left_count`` and ``right_count`` of
    its lowest-scoring split, the language's ``total_words``, the ``score`` and the ``cut`` (words
    left of the split). A split scores exactly
    ``1000 * count * total_words // (left_count * right_count)``, and the leftmost split wins ties.
    Phrases with equal scores are ranked by descending count, then by UTF-8 bytes.

    See ``find_frequent_phrases`` for tokenization, nulls, duplicates, empty input and more options.
    """
    counts = find_frequent_phrases(
        docs,
        max_words,
        min_count,
        lang_col=lang_col,
        text_col=text_col,
        **count_options,
    )
    candidates = counts.withColumn("words", split("phrase", " ")).filter(
        size("words") > 1
    )
    scored = _find_weakest_splits(
        _drop_subsumed_phrases(candidates, absorbed_percent), counts
    )
    return _select_top_per_language(scored, top).select(
        *("lang", "rank", "phrase", "count", "left_count", "right_count"),
        *("total_words", "score", "cut"),
    )


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    *,
    spacing: int = 32,
    screen_bytes: int = 32 << 20,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Materialize ``lang``, ``phrase`` and ``count`` for frequent phrases of up to ``max_words``.

    Text is split into words on spaces and tabs, with A-Z lowercased. Phrases never span a line
    break or any of ``.,;:!?``, and overlapping occurrences all count. The empty phrase holds a
    language's total word count. Chunk boundaries are about ``spacing`` tokens apart, and each of
    the ``max_words - 1`` broadcast Bloom filters uses at most ``screen_bytes``. Neither option
    affects the result: a saturated filter only yields more false positives.

    A null language becomes ``und`` and null text is treated as empty. Texts are never truncated,
    duplicate rows are each counted, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    overlap = max(max_words - 1, 1)
    lang = coalesce(col(lang_col).cast("string"), lit(UNDETERMINED))
    texts = docs.select(lang.alias("group"), text_or_empty(text_col).alias("text"))
    dictionary = materialize(build_chunk_dictionary(texts, overlap, spacing))
    dictionary = dictionary.withColumn("seed", xxhash64("group"))

    def sum_and_filter_counts(partial_counts: DataFrame, *keys: str) -> DataFrame:
        totals = partial_counts.groupBy(*keys).agg(F.sum("count").alias("count"))
        return totals.filter(col("count") >= min_count)

    broadcast_filters = []
    for _ in range(max_words - 1):
        partial_counts = _compute_fingerprint_counts(
            dictionary, overlap, tuple(broadcast_filters)
        )
        frequent_fingerprints = materialize(
            sum_and_filter_counts(partial_counts, "fingerprint").drop("count")
        )
        num_bits = min(
            _SCREEN_BITS_PER_PHRASE * frequent_fingerprints.count(), 8 * screen_bytes
        )
        broadcast_filters.append(
            broadcast_value(
                spark, build_filter(frequent_fingerprints, num_bits, probes=1)
            )
        )
    counts = sum_and_filter_counts(
        _compute_phrase_counts(dictionary, overlap, broadcast_filters),
        "group",
        "phrase",
    )
    return materialize(
        counts.selectExpr("group AS lang", "string(phrase) AS phrase", "count")
    )


def compute_split_score(count: str, total: str, left: str, right: str) -> Column:
    """Compute ``1000 * count * total // (left * right)`` with integers of up to 38 digits."""
    count, total, left, right = (
        f"CAST({name} AS DECIMAL(19, 0))" for name in (count, total, left, right)
    )
    return expr(f"(1000 * {count} * {total}) DIV ({left} * {right})")


def _compute_fingerprint_counts(
    dictionary: DataFrame, overlap: int, broadcast_filters: Sequence[Broadcast]
) -> DataFrame:
    def count_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = [broadcast.value for broadcast in broadcast_filters]
        for batch in batches:
            yield from ChunkPhrases(batch, overlap).count_fingerprints(
                filters
            ).to_batches()

    return dictionary.mapInArrow(count_fingerprints, "fingerprint bigint, count bigint")


def _compute_phrase_counts(
    dictionary: DataFrame, overlap: int, broadcast_filters: Sequence[Broadcast]
) -> DataFrame:
    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [broadcast.value for broadcast in broadcast_filters]
        for batch in batches:
            for counts in ChunkPhrases(batch, overlap).count_phrases(filters):
                yield from counts.to_batches()

    return dictionary.mapInArrow(
        count_phrases, "group string, phrase binary, count bigint"
    )


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase with at least ``percent`` percent of their count.

    Counts never increase as a phrase grows, so only one-word extensions need to be checked.
    """
    subphrases = (
        array_join(F.slice("words", start, size("words") - 1), " ") for start in (1, 2)
    )
    extension_counts = (
        candidates.filter(size("words") > 2)
        .select("lang", explode(array(*subphrases)).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    return (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .filter(f"longer_count IS NULL OR 100 * longer_count < {percent:d} * count")
        .drop("longer_count")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each candidate phrase.

    One join looks up all counts. It is salted because a subphrase like "the" can be a hot key.
    """
    subphrases = {
        "left_count": array_join(F.slice("words", 1, col("cut")), " "),
        "right_count": array_join(F.slice("words", col("cut") + 1, size("words")), " "),
        "total_words": lit(""),
    }
    join_keys = array(
        *(
            struct("lang", subphrase.alias("phrase"))
            for subphrase in subphrases.values()
        )
    )
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
    split_parts = splits.select(
        "lang", "phrase", "count", "cut", posexplode(join_keys).alias("role", "part")
    )
    count_lookup = counts.select(
        struct("lang", "phrase").alias("part"), col("count").alias("found")
    )
    pivoted_counts = (
        F.max(when(col("role") == role, col("found"))).alias(name)
        for role, name in enumerate(subphrases)
    )
    score = compute_split_score("count", "total_words", "left_count", "right_count")
    return (
        skew_join(split_parts, count_lookup, "part", spread_by="phrase")
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(*pivoted_counts)
        .groupBy("lang", "phrase", "count")
        .agg(F.min(struct(score.alias("score"), "cut", *subphrases)).alias("weakest"))
        .select("lang", "phrase", "count", "weakest.*")
    )


def _select_top_per_language(scored: DataFrame, top_k: int) -> DataFrame:
    """Select each language's top phrases by ranking within hash buckets and tree-merging them."""

    def select_top_k(df: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        ranked = df.withColumn("rank", row_number().over(window).cast("bigint"))
        return ranked.filter(col("rank") <= top_k)

    num_buckets = get_shuffle_partitions(scored.sparkSession)
    scored = scored.withColumn("list", pmod(xxhash64("phrase"), lit(num_buckets)))
    while num_buckets > 1:
        scored = select_top_k(scored, "lang", "list").withColumn(
            "list", expr(f"list DIV {_MERGE_FAN_IN}")
        )
        num_buckets = -(-num_buckets // _MERGE_FAN_IN)
    return select_top_k(scored, "lang")
