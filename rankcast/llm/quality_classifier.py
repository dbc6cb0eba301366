"""Document quality scoring with a factorisation machine.

A document is a sparse vector ``x`` of hashed words, structural statistics and hashed metadata. Each
feature has a weight and a latent vector ``v``, and the interaction of two features is the dot
product of their vectors. All pairwise interactions are summed in linear time using the identity

    sum over i < j of <v_i, v_j> x_i x_j = (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    isnotnull,
    lit,
    log2,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from rankcast.llm.batches import annotate, flatten_list_column, map_chunks
from rankcast.llm.frames import hash_sample, lottery
from rankcast.llm.words import (
    LOWERCASE_TABLE,
    Words,
    expand_group_indices,
    to_list_array,
    sizes_to_offsets,
    find_run_starts,
    window_hashes,
)

# Character classes whose relative frequencies in a text are used as structural statistics.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "#*$%&|<>",
    "!?",
    ".",
    ",",
    "\n",
)
_BYTE_CLASS_MASK = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)]
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7


class SparseRows(NamedTuple):
    """Sparse feature matrix. Row ``i`` has ``sizes[i]`` features, structural statistics first."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)[:-1]

    @property
    def statistics(self) -> np.ndarray:
        """Indices of each row's statistics in ``values``."""
        return self.starts[:, None] + np.arange(_NUM_STATISTICS)

    def take(self, indices: np.ndarray) -> "SparseRows":
        row_idx, offset = expand_group_indices(self.sizes[indices])
        value_idx = self.starts[indices][row_idx] + offset
        return SparseRows(
            self.sizes[indices], self.features[value_idx], self.values[value_idx]
        )


class FactorisationMachine(NamedTuple):
    """Factorisation machine for binary classification.

    ``factors`` has a column per feature. ``centre`` and ``spread`` standardise the statistics.
    """

    bits: int
    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def standardised(self, rows: SparseRows) -> SparseRows:
        values = rows.values.copy()
        stat_idx = rows.statistics
        values[stat_idx] = (
            np.clip((values[stat_idx] - self.centre) / self.spread, -6, 6) / 3
        )
        return rows._replace(values=values)

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted probabilities, the terms ``v_i x_i`` and their sum per row."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.starts, axis=1)
        unary_terms = (
            self.weights[rows.features] * rows.values - (terms * terms).sum(0) / 2
        )
        logits = (
            self.bias
            + np.add.reduceat(unary_terms, rows.starts)
            + (sums * sums).sum(0) / 2
        )
        return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2), terms, sums

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the mean logistic loss gradients for ``bias``, ``weights`` and ``factors``."""
        predictions, terms, sums = self.forward(rows)
        errors = (predictions - labels) / len(labels)
        weight_grads = np.repeat(errors, rows.sizes) * rows.values
        factor_grads = (np.repeat(sums, rows.sizes, axis=1) - terms) * weight_grads
        grads = [
            np.bincount(rows.features, row, len(self.weights))
            for row in (weight_grads, *factor_grads)
        ]
        return errors.sum(keepdims=True), grads[0], np.array(grads[1:])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_rows: int = 10_000,
    bits: int = 14,
    rank: int = 8,
    steps: int = 400,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FactorisationMachine:
    """Fit a model to the 0/1 labels of at most ``max_rows`` documents, sampled by id hash.

    Spark extracts features from the full texts, with at most ``2 ** bits`` hashed words each.
    ``metadata`` lists extra feature columns of ``docs``: numbers are bucketed by order of
    magnitude, and null is its own category. Null labels are ignored and labels are averaged per id.
    If different rows share an id, the greatest by text and then metadata is used for training.
    With no labels, the model scores every document 0.5.
    """
    labels_by_id = labels.filter(isnotnull(label_col)).groupBy(col(id_col).alias("id"))
    labels_by_id = labels_by_id.agg(avg(col(label_col).cast("double")).alias("label"))
    sampled_labels = (
        hash_sample(labels_by_id, "id", max_rows)
        .orderBy(lottery("id"), "id")
        .limit(max_rows)
    )

    def extract_features(chunks: Iterator[list]) -> Iterator[tuple]:
        for texts, metadata_hashes, ids, targets in chunks:
            rows = _features(texts, metadata_hashes, bits)
            offsets = sizes_to_offsets(rows.sizes)
            yield ids, targets, to_list_array(offsets, rows.features), to_list_array(
                offsets, rows.values
            )

    inputs = docs.select(id_col, text_col, _hash_metadata(docs, metadata)).toDF(
        "id", "text", "tags"
    )
    labelled = inputs.join(broadcast(sampled_labels), "id")
    labelled = labelled.groupBy("id", "label").agg(
        F.max(struct("text", "tags")).alias("row")
    )
    labelled = labelled.select("id", "label", "row.*")
    schema = "id bigint, label float, features array<int>, values array<float>"
    sample = map_chunks(
        labelled, "text", schema, extract_features, "tags", "id", "label"
    )
    sample = sample.toArrow().sort_by("id")
    rows = SparseRows(
        *flatten_list_column(sample["features"]),
        flatten_list_column(sample["values"])[1],
    )

    n_features = _NUM_STATISTICS + (2 << bits)
    statistics = (
        rows.values[rows.statistics] if len(sample) else np.zeros((1, _NUM_STATISTICS))
    )
    initial_params = (
        np.zeros(shape, np.float32) for shape in (1, n_features, (rank, n_features))
    )
    model = FactorisationMachine(
        bits,
        tuple(metadata),
        statistics.mean(0),
        statistics.std(0) + 0.01,
        *initial_params,
    )
    if len(sample):
        _train_adagrad(
            model, model.standardised(rows), sample["label"].to_numpy(), steps, seed
        )
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, from the full text and the model's metadata.

    Null texts are scored as empty. Rows are scored independently without a shuffle, so duplicates
    get the same score and empty input returns no rows. An existing ``score`` column is replaced.
    """

    def score_batch(texts: Sequence[bytes], metadata_hashes: Sequence[list]) -> list:
        return [
            model.forward(
                model.standardised(_features(texts, metadata_hashes, model.bits))
            )[0]
        ]

    return annotate(
        docs,
        text_col,
        "score double",
        score_batch,
        _hash_metadata(docs, model.metadata),
    )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Return an array column with one hash per metadata column."""
    hashes = []
    for name in metadata:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        hashes.append(xxhash64(lit(name), value))
    return array(*hashes).cast("array<bigint>")


def _features(
    texts: Sequence[bytes], metadata_hashes: Sequence[list], bits: int
) -> SparseRows:
    words = Words(texts, LOWERCASE_TABLE)
    n_docs = len(texts)
    hashes, doc_idx = words.hashes(), words.owners()
    n_words = np.maximum(words.counts, 1)

    term_keys = np.sort(doc_idx << bits | (hashes >> (64 - bits)).astype(np.int64))
    run_starts = find_run_starts(term_keys)
    term_doc_idx, buckets = np.divmod(term_keys[run_starts], 1 << bits)
    term_freqs = np.diff(run_starts, append=len(term_keys)) / n_words[term_doc_idx]

    def compute_word_fraction(doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, minlength=n_docs) / n_words

    trigrams = doc_idx[2:] << 44 | (window_hashes(hashes, 3) >> 20).astype(np.int64)
    trigrams = np.sort(trigrams[doc_idx[2:] == doc_idx[:-2]])
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    word_lengths = words.ends - words.starts
    fractions = [
        *((histograms @ _BYTE_CLASS_MASK).T / np.maximum(histograms.sum(1), 1)),
        compute_word_fraction(term_doc_idx),
        compute_word_fraction(doc_idx[word_lengths == 1]),
        compute_word_fraction(
            doc_idx[1:][(hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])]
        ),
        compute_word_fraction(trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 44),
        np.bincount(term_doc_idx, term_freqs * term_freqs, n_docs),
    ]
    length_stats = [words.counts, np.bincount(doc_idx, word_lengths, n_docs) / n_words]
    statistics = np.column_stack([*np.sqrt(fractions), *np.log1p(length_stats)])

    # Row layout: statistics, metadata, then word features. The word features have unit L2 norm.
    metadata_buckets = (
        np.array(metadata_hashes, np.int64) % (1 << bits)
        + (1 << bits)
        + _NUM_STATISTICS
    )
    fixed_features = np.hstack(
        [np.tile(np.arange(_NUM_STATISTICS), (n_docs, 1)), metadata_buckets]
    )
    fixed_values = np.hstack([statistics, np.full(metadata_buckets.shape, 0.3)])
    insert_idx = np.repeat(
        np.searchsorted(term_doc_idx, np.arange(n_docs)), fixed_features.shape[1]
    )
    return SparseRows(
        np.bincount(term_doc_idx, minlength=n_docs) + fixed_features.shape[1],
        np.insert(buckets + _NUM_STATISTICS, insert_idx, fixed_features.ravel()).astype(
            np.int32
        ),
        np.insert(np.sqrt(term_freqs), insert_idx, fixed_values.ravel()).astype(
            np.float32
        ),
    )


def _train_adagrad(
    model: FactorisationMachine,
    rows: SparseRows,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> None:
    """Train the model in place using mini-batch AdaGrad on the logistic loss with an L2 penalty."""
    rng = np.random.default_rng(seed)
    model.factors[:] = rng.normal(0, 0.02, model.factors.shape)
    params = (model.bias, model.weights, model.factors)
    accumulators = [np.full_like(param, 1e-3) for param in params]
    for _ in range(steps):
        batch_idx = rng.integers(len(labels), size=64)
        gradients = model.gradients(rows.take(batch_idx), labels[batch_idx])
        for param, gradient, accumulator in zip(params, gradients, accumulators):
            gradient = np.array(gradient, np.float32) + 1e-4 * param
            accumulator += gradient * gradient
            param -= 0.2 * gradient / np.sqrt(accumulator)
