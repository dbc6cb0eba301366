"""Document scoring with a GRU language model trained on the corpus.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end token appended. The most
frequent words each get their own symbol, less frequent words share one per frequency band, and the
rarest share a single symbol. A shared symbol's probability is split among its words by add-one
smoothed counts, with one count reserved for unknown words, so probabilities sum to one.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    log10,
    monotonically_increasing_id,
    xxhash64,
)

from rankcast.llm.batches import flatten_list_column, map_chunks
from rankcast.llm.frames import skew_join
from rankcast.llm.gru import END, Weights, init_weights, log_likelihoods
from rankcast.llm.replicas import train_data_parallel
from rankcast.llm.words import (
    LOWERCASE_TABLE,
    Vocabulary,
    Words,
    count_words,
    to_list_array,
    sizes_to_offsets,
    to_binary_array,
)
from rankcast.operators.joins import join_summary
from rankcast.session import materialize

_CHUNKS_PER_COUNT_BATCH = 16
_MAX_BROADCAST_WORD_LENGTH = 64

# Larger batches amortise the per-step overhead of iterating through the longest text.
_CHUNKS_PER_SCORE_BATCH = 48


class LanguageModel(NamedTuple):
    """A trained GRU language model with its vocabulary and word counts.

    ``counts`` covers every training word. Token ``i + 1`` is the word ``common[i]``. ``symbols``
    maps each token to its symbol, with a final entry for all other words. ``masses`` holds the
    total add-one smoothed count of each symbol.
    """

    counts: DataFrame
    common: pa.Array
    token_counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    train_tokens: int
    distinct_tokens: int
    weights: Weights


def train_language_model(
    docs: DataFrame,
    *,
    hidden: int = 16,
    classes: int = 64,
    first_class: int = 4,
    bands: int = 15,
    window: int = 16,
    rounds: int | None = None,
    learning_rate: float = 0.02,
    broadcast_words: int = 1 << 18,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count all tokens and train the network for one epoch over the full texts.

    The network has ``first_class * classes ** 2`` symbols. Of these, ``bands`` are equal-frequency
    buckets for words without their own symbol, up to the ``broadcast_words`` collected to the
    driver. Training uses ``train_data_parallel``, so the same rows give the same model regardless
    of cluster or file layout.

    A null text is treated as empty and yields one end token. Duplicate rows are all counted, and
    ids may be null. Ties in word count are broken by byte order. Other columns are ignored. With
    empty input, the model contains only the end token and the unknown word.
    """
    counts = materialize(_compute_word_counts(docs, text_col))
    n_docs = docs.count()
    n_unique, n_words = counts.agg(count("*"), F.sum("count")).first()
    n_tokens = (n_words or 0) + n_docs
    n_unique = n_unique + bool(n_docs)
    top_words = (
        counts.filter(col("count") >= n_tokens / (32 * broadcast_words))
        .filter(_is_short_word())
        .orderBy(desc("count"), "word")
        .limit(broadcast_words)
        .toArrow()
    )
    vocab = top_words["word"].combine_chunks().cast(pa.large_binary())
    token_counts = np.concatenate([[n_docs], top_words["count"].to_numpy()])

    symbols = _assign_symbols(token_counts[1:], first_class * classes**2, bands)
    rare_mass = max(n_tokens + n_unique + 1 - int((token_counts + 1).sum()), 1)
    masses = np.bincount(symbols, np.append(token_counts + 1, rare_mass))
    weights = train_data_parallel(
        _encode_texts(docs, Vocabulary(vocab), symbols, id_col, text_col),
        n_tokens,
        init_weights(masses, classes, hidden, seed),
        window,
        learning_rate,
        rounds,
    )
    return LanguageModel(
        counts, vocab, token_counts, symbols, masses, n_tokens, n_unique, weights
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return only the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each row.

    ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score`` is
    the add-one smoothed unigram baseline. A null text is treated as empty, rows with null or
    duplicate ids are each scored, and empty input gives an empty result.

    Counts for words outside the broadcast vocabulary (OOV) are looked up by joins. The long-word
    join is salted, because a word such as a URL may appear in every document. Short OOV words were
    rare in training; Spark's skew handling splits any that are frequent here.
    """
    vocab = Vocabulary(model.common)
    weights = model.weights
    symbols = model.symbols
    counts = np.append(model.token_counts, 0)
    oov_id = len(counts) - 1
    unigram_logp = np.log10(
        (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
    )
    emission_logp = np.log10((counts + 1) / model.masses[symbols])

    def encode_chunk(texts: Sequence[bytes], ids: Sequence[int]) -> pa.Table:
        tokens, lengths, oov_words = _tokens(texts, vocab, oov_id)
        offsets = sizes_to_offsets(lengths)
        n_known, base_score, emission_score, n_oov = (
            np.add.reduceat(lookup[tokens], offsets[:-1])
            for lookup in (
                counts > 0,
                unigram_logp,
                emission_logp,
                np.arange(len(counts)) == oov_id,
            )
        )
        is_long = pc.binary_length(oov_words).to_numpy() > _MAX_BROADCAST_WORD_LENGTH
        short_words, long_words = (
            to_list_array(
                sizes_to_offsets(mask)[sizes_to_offsets(n_oov)],
                oov_words.filter(mask).cast(pa.binary()),
            )
            for mask in (~is_long, is_long)
        )
        return pa.table(
            {
                "id": pa.array(ids, pa.int64()),
                "n_tokens": lengths,
                "n_known": n_known,
                "base_score": base_score,
                "score": emission_score,
                "short_words": short_words,
                "long_words": long_words,
                "symbols": to_list_array(offsets, symbols[tokens]),
            }
        )

    def score_texts(chunks: Iterator[list]) -> Iterator[tuple]:
        tables = itertools.starmap(encode_chunk, chunks)
        while batch := list(itertools.islice(tables, _CHUNKS_PER_SCORE_BATCH)):
            (batch,) = pa.concat_tables(batch).combine_chunks().to_batches()
            *leading_cols, emission_score, short_words, long_words, sequences = (
                batch.columns
            )
            lengths, flat_symbols = flatten_list_column(sequences)
            score = (
                log_likelihoods(weights, flat_symbols, lengths) / math.log(10)
                + emission_score.to_numpy()
            )
            yield *leading_cols, score, short_words, long_words

    schema = (
        "id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
        "short_words array<binary>, long_words array<binary>"
    )
    scored = map_chunks(docs, text_col, schema, score_texts, id_col)
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    short_join_inputs, long_join_inputs = (
        (
            scored.select("row", explode(words_col).alias("word")),
            model.counts.filter(mask),
        )
        for words_col, mask in (
            ("short_words", _is_short_word()),
            ("long_words", ~_is_short_word()),
        )
    )
    oov_adjustments = (
        join_summary(*short_join_inputs, ["word"])
        .unionByName(skew_join(*long_join_inputs, "word", spread_by="row"))
        .groupBy("row")
        .agg(count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("gain"))
    )
    return scored.join(oov_adjustments, "row", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        expr("n_known + coalesce(known, 0) AS n_known"),
        expr("base_score + coalesce(gain, 0) AS base_score"),
        expr("score + coalesce(gain, 0) AS score"),
    )


def _is_short_word() -> Column:
    return length("word") <= _MAX_BROADCAST_WORD_LENGTH


def _compute_word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    def count_chunk_words(chunks: Iterator[list]) -> Iterator[tuple]:
        for batch in itertools.batched(chunks, _CHUNKS_PER_COUNT_BATCH):
            yield count_words(Words(texts, LOWERCASE_TABLE) for (texts,) in batch)

    partial_counts = map_chunks(
        docs, text_col, "word binary, count bigint", count_chunk_words
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _assign_symbols(word_counts: np.ndarray, size: int, bands: int) -> np.ndarray:
    """Map tokens to symbols. ``END`` and the bands come first, as the most frequent targets."""
    dedicated = np.arange(1 + bands, size)[: len(word_counts)]
    cumulative_counts = sizes_to_offsets(word_counts[len(dedicated) :])
    banded = 1 + bands * cumulative_counts[:-1] // max(cumulative_counts[-1], 1)
    return np.concatenate([[END], dedicated, banded, [size]]).astype(
        np.min_scalar_type(size)
    )


def _tokens(
    texts: Sequence[bytes], vocabulary: Vocabulary, oov_id: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the token ids, the token count per text, and the words mapped to ``oov_id``."""
    words = Words(texts, LOWERCASE_TABLE)
    indices, oov_words = vocabulary.find(words)
    tokens = np.insert(
        np.where(indices < 0, oov_id, indices + 1), words.offsets[1:], END
    )
    return tokens, words.counts + 1, oov_words


def _encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    symbols: np.ndarray,
    id_col: str,
    text_col: str,
) -> DataFrame:
    def encode_chunks(chunks: Iterator[list]) -> Iterator[tuple]:
        for texts, ids in chunks:
            tokens, lengths, _ = _tokens(texts, vocabulary, len(symbols) - 1)
            encoded = to_binary_array(
                sizes_to_offsets(lengths) * symbols.itemsize, symbols[tokens].tobytes()
            )
            yield ids, encoded.cast(pa.binary())

    encoded = map_chunks(
        docs, text_col, "id bigint, symbols binary", encode_chunks, id_col
    )
    return encoded.select(xxhash64("id", "symbols").alias("draw"), "symbols")
