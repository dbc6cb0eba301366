"""Nearest-centroid language identification, with several centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed character n-grams. Vectors are clustered per
language, so that different registers, topics or scripts get their own centroids. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if its distance
exceeds a threshold that covers nearly all of that language's training examples.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from rankcast.llm.batches import annotate, flatten_list_column, map_chunks
from rankcast.llm.frames import lottery
from rankcast.llm.words import (
    make_byte_table,
    expand_group_indices,
    to_list_array,
    sizes_to_offsets,
)
from rankcast.session import create_local_df

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_CHUNK_BYTES = 1 << 18
_LETTERS_ONLY = make_byte_table(
    bytes(set(range(128)) - set(string.ascii_letters.encode()))
)

# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageCentroids(NamedTuple):
    """IDF weights and centroids, each with a language and a rejection radius (cosine distance)."""

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray


def fit_language_centroids(
    docs: DataFrame,
    *,
    centroids: int = 4,
    examples: int = 1000,
    coverage: float = 0.99,
    bits: int = 13,
    model_bytes: int = 1 << 30,
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageCentroids:
    """Fit centroids on the labelled documents that contain a letter; there may be none.

    Document frequencies for the ``2 ** bits`` n-gram hash buckets are computed over all of them.
    Each language is then clustered in its own task, on about ``examples`` documents sampled by id
    hash. Its radius is the ``coverage`` quantile of their distances to the nearest centroid.

    Duplicate rows all count towards document frequencies but are deduplicated for clustering.
    Different texts with the same id are separate examples. The centroids are broadcast, so fitting
    fails early if they could exceed ``model_bytes``. The defaults allow 8,192 languages, more than
    are spoken.
    """
    labelled = docs.select(id_col, col(lang_col).cast("string"), text_col)
    labelled = labelled.toDF("id", "lang", "text").filter("lang IS NOT NULL")
    max_langs = model_bytes // (4 * centroids << bits)
    lang_counts = labelled.groupBy("lang").count().limit(max_langs + 1).collect()
    if len(lang_counts) > max_langs:
        raise ValueError(
            f"{lang_col} has more than {max_langs} values, too many for model_bytes"
        )
    idf = _compute_idf(labelled, bits)

    def to_sparse_vectors(chunks: Iterator[list]) -> Iterator[tuple]:
        for texts, *keys in chunks:
            vectors = _vectors(texts, idf)
            rows, cols = np.nonzero(vectors)
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
            yield *keys, to_list_array(offsets, cols), to_list_array(
                offsets, vectors[rows, cols]
            )

    def cluster_language(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("digest", "ascending")])
        counts, ngrams = flatten_list_column(group["grams"])
        vectors = np.zeros((len(group), len(idf)), np.float32)
        vectors[expand_group_indices(counts)[0], ngrams] = flatten_list_column(
            group["values"]
        )[1]
        centres = _fit_spherical_kmeans(vectors, centroids)
        radius = float(np.quantile(1 - (vectors @ centres.T).max(1), coverage)) + 1e-5
        lang_fields = {"lang": group["lang"][0].as_py(), "radius": radius}
        return pa.Table.from_pylist(
            [lang_fields | {"centroid": centroid} for centroid in centres]
        )

    lang_counts = create_local_df(
        docs.sparkSession, lang_counts, "lang string, size bigint"
    )
    sample = labelled.join(broadcast(lang_counts), "lang")
    sample = sample.filter(lottery("id") * col("size") < examples)
    schema = (
        "id bigint, digest bigint, lang string, grams array<int>, values array<float>"
    )
    fitted = (
        map_chunks(
            sample, "text", schema, to_sparse_vectors, "id", xxhash64("text"), "lang"
        )
        .filter(size("grams") > 0)
        .dropDuplicates(["id", "digest", "lang"])
        .groupBy("lang")
        .applyInArrow(
            cluster_language, "lang string, radius double, centroid array<float>"
        )
        .toArrow()
        .sort_by("lang")
    )
    matrix = flatten_list_column(fitted["centroid"])[1].reshape(len(fitted), len(idf))
    return LanguageCentroids(
        idf, fitted["lang"].to_numpy(), matrix, fitted["radius"].to_numpy()
    )


def identify_languages(
    docs: DataFrame, model: LanguageCentroids, *, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its cosine ``score`` and a ``rejected`` flag.

    Texts are not truncated. Null texts and texts without letters get ``und``, score 0 and are
    rejected, as are all texts if the model has no languages. Ties go to the language that sorts
    first. Rows are scored independently without a shuffle, so duplicate rows get the same result
    and empty input gives an empty result. Existing columns with the output names are replaced.
    """

    def predict_languages(texts: Sequence[bytes]) -> tuple:
        if not len(model.languages):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        vectors = _vectors(texts, model.idf)
        # Multiply each vector separately, so that rounding doesn't depend on the rest of the chunk.
        cosines = np.array([model.centroids @ vector for vector in vectors], np.float64)
        nearest = cosines.argmax(1)
        score = cosines.max(1).clip(0, 1)
        is_empty = ~vectors.any(1)
        rejected = is_empty | (1 - score > model.radii[nearest])
        return (
            np.where(is_empty, UNDETERMINED, model.languages[nearest]),
            score,
            rejected,
        )

    schema = "lang_pred string, score double, rejected boolean"
    return annotate(docs, text_col, schema, predict_languages, chunk_bytes=_CHUNK_BYTES)


def _count_ngrams(data: bytes, bits: int) -> np.ndarray:
    """Count the hashed character n-grams (n >= 2) of a text's lowercased words."""
    counts = np.zeros(1 << bits, np.int64)
    text = data.translate(_LETTERS_ONLY).decode(errors="replace")
    if any(map(str.isalpha, text)):
        code_points = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le"), "<u4")
        in_word = code_points != ord(" ")
        in_word[0] = True
        code_points = code_points[1:][in_word[1:] | in_word[:-1]]
        hashes = code_points * _HASH_MULTIPLIER
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            counts += np.bincount(hashes >> (32 - bits), minlength=len(counts))
    return counts


def _vectors(texts: Sequence[bytes], idf: np.ndarray) -> np.ndarray:
    """Build L2-normalised TF-IDF vectors with TF = sqrt(count). Texts without letters get zeros."""
    bits = len(idf).bit_length() - 1
    vectors = np.empty((len(texts), len(idf)), np.float32)
    for vector, text in zip(vectors, texts):
        vector[:] = np.sqrt(_count_ngrams(text, bits).astype(np.float32)) * idf
        vector /= np.sqrt(vector @ vector) or 1
    return vectors


def _compute_idf(docs: DataFrame, bits: int) -> np.ndarray:
    def count_doc_freqs(chunks: Iterator[list]) -> Iterator[tuple]:
        # The last entry counts the documents that have at least one n-gram.
        doc_freqs = np.zeros((1 << bits) + 1, np.int64)
        for (texts,) in chunks:
            for text in texts:
                has_ngram = _count_ngrams(text, bits) > 0
                doc_freqs[:-1] += has_ngram
                doc_freqs[-1] += has_ngram.any()
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    partial_counts = map_chunks(
        docs, "text", "gram int, holders bigint", count_doc_freqs
    )
    totals = (
        partial_counts.groupBy("gram").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros((1 << bits) + 1)
    doc_freqs[totals["gram"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_spherical_kmeans(
    vectors: np.ndarray, k: int, iterations: int = 15
) -> np.ndarray:
    """Fit up to ``k`` unit-norm centroids by cosine k-means, initialised at evenly spaced rows."""
    centroids = vectors[np.unique(np.arange(k) * len(vectors) // k)]
    for _ in range(iterations):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = (np.unique(nearest)[:, None] == nearest).astype(
            np.float32
        ) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids
