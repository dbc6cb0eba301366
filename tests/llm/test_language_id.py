import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rankcast.llm import queries
from rankcast.llm.language_id import fit_language_centroids, identify_languages
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_document,
    assign_fold,
    make_documents_df,
    make_documents,
    make_text,
    read_parquet_rows,
    write_tables,
)


def make_random_text(alphabet: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(150))


def test_predicts_language_of_held_out_documents(spark, medium_feeds):
    docs_df = spark.read.parquet(f"{medium_feeds}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.language_id(spark, medium_feeds).join(docs_df, "doc_id").toPandas()
    )
    assert list(predictions["held_out"]) == [
        assign_fold(doc_id, 5) == 0 for doc_id in predictions["doc_id"]
    ]
    held_out = predictions.query("held_out")
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98
    assert (
        held_out["rejected"].mean() < 0.06 and predictions["score"].between(0, 1).all()
    )


def test_held_out_labels_do_not_leak_and_only_texts_without_letters_are_undetermined(
    spark, small_feeds, tmp_path_factory
):
    docs = (
        read_parquet_rows(small_feeds)
        + EDGE_CASE_TEXTS
        + make_documents(["12 + 3 = ½ ① €", "日", "a"], 5000)
    )
    relabelled = [
        doc | {"lang": "xx"} if assign_fold(doc["doc_id"], 5) == 0 else doc
        for doc in docs
    ]
    original_result, relabelled_result = (
        collect_rows(
            queries.language_id(
                spark, write_tables(tmp_path_factory.mktemp("tables"), rows)
            )
        )
        for rows in (docs, relabelled)
    )
    assert_same_rows(original_result, relabelled_result)
    no_letter_ids = {
        doc["doc_id"] for doc in docs if not any(map(str.isalpha, doc["text"] or ""))
    }
    assert {
        row["doc_id"] for row in original_result if row["lang_pred"] == "und"
    } == no_letter_ids


def test_fits_centroid_per_script_and_rejects_unseen_script(spark):
    scripts = [("two", "abcde"), ("two", "абвгд"), ("one", "cdefg")]
    docs = [
        make_document(i, make_random_text(scripts[i % 3][1], i), lang=scripts[i % 3][0])
        for i in range(240)
    ]
    model = fit_language_centroids(
        make_documents_df(spark, docs + EDGE_CASE_IDS), coverage=1.0
    )
    test_docs = make_documents(
        make_random_text(alphabet, 999)
        for alphabet in ("ABCDE", "абвгд", "cdefg", "αβγδε")
    )
    *known_rows, unknown_row = (
        identify_languages(make_documents_df(spark, test_docs), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in known_rows] == ["two", "two", "one"]
    assert min(row.score for row in known_rows) > 0.95
    assert unknown_row.rejected and unknown_row.score < 0.2


def test_language_ties_are_broken_alphabetically(spark):
    docs = [
        make_document(1, make_text(1), lang="zu"),
        make_document(2, make_text(1), lang="af"),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, docs),
        fit_language_centroids(make_documents_df(spark, docs)),
    )
    for row in predictions_df.collect():
        assert (row.lang_pred, row.score, row.rejected) == (
            "af",
            pytest.approx(1),
            False,
        )


def test_fit_and_predict_handle_empty_input(spark):
    model = fit_language_centroids(make_documents_df(spark, []))
    predictions_df = identify_languages(
        make_documents_df(spark, EDGE_CASE_IDS), model
    ).select("lang_pred", "score", "rejected")
    assert predictions_df.collect() == [("und", 0, True)] * len(EDGE_CASE_IDS)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def count_hashed_ngrams(text: str | None) -> Counter:
    """Count the character bigrams and trigrams of the normalized text, each hashed to 13 bits."""
    words = re.findall(r"[A-Za-z\x80-\U0010ffff]+", text or "")
    normalized = f" {' '.join(words)} ".lower()
    counts = Counter()
    for n in (2, 3) if any(map(str.isalpha, normalized)) else ():
        for i in range(len(normalized) - n + 1):
            hash_value = 0
            for char in normalized[i : i + n]:
                hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
            counts[hash_value >> 19] += 1
    return counts


def test_predictions_match_reference_tf_idf_cosine_similarity(spark, small_feeds):
    docs = [
        doc for doc in read_parquet_rows(small_feeds) if doc["n_chars"] < 2500
    ] + EDGE_CASE_TEXTS[:3]
    train_docs = docs[::2]
    ngram_counts = {doc["doc_id"]: count_hashed_ngrams(doc["text"]) for doc in docs}
    examples = [
        doc for doc in train_docs if doc["lang"] and ngram_counts[doc["doc_id"]]
    ]
    doc_freq = Counter(
        ngram for doc in examples for ngram in ngram_counts[doc["doc_id"]]
    )

    def l2_normalize(vector):
        return vector / (np.linalg.norm(vector) or 1)

    def compute_tf_idf(doc):
        vector = np.zeros(2**13)
        for ngram, count in ngram_counts[doc["doc_id"]].items():
            idf = 1 + math.log((1 + len(examples)) / (1 + doc_freq[ngram]))
            vector[ngram] = math.sqrt(count) * idf
        return l2_normalize(vector)

    model = fit_language_centroids(make_documents_df(spark, train_docs))
    centroids = []
    for lang in sorted({doc["lang"] for doc in examples}):
        lang_vectors = np.array(
            [compute_tf_idf(doc) for doc in examples if doc["lang"] == lang]
        )
        nearest = (lang_vectors @ model.centroids[model.languages == lang].T).argmax(1)
        centroids += [
            (lang, l2_normalize(lang_vectors[nearest == i].sum(0)))
            for i in np.unique(nearest)
        ]
    assert np.allclose(
        [centroid for _, centroid in centroids], model.centroids, atol=1e-5
    )

    for row in identify_languages(make_documents_df(spark, docs), model).collect():
        vector = compute_tf_idf(row)
        score, lang = max((centroid @ vector, lang) for lang, centroid in centroids)
        assert (row.lang_pred, row.score) == (
            lang if score else "und",
            pytest.approx(score, 1e-4),
        )


def test_fit_uses_all_texts_with_duplicate_id_regardless_of_order(spark):
    docs = [
        make_document(1, make_random_text(alphabet, 1))
        for alphabet in ("abc", "xyz", "xyz")
    ]
    model, reversed_model = (
        fit_language_centroids(make_documents_df(spark, rows))
        for rows in (docs, docs[::-1])
    )
    assert (
        len(model.centroids) == 2
        and (model.centroids == reversed_model.centroids).all()
    )


def test_fit_raises_when_languages_exceed_model_size_limit(spark):
    docs_df = make_documents_df(
        spark, [make_document(i, make_text(i), lang=f"l{i}") for i in range(3)]
    )
    assert len(fit_language_centroids(docs_df, model_bytes=3 << 17).languages) == 3
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_centroids(docs_df, model_bytes=2 << 17)
