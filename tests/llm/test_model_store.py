import pytest

from rankcast.llm.language_id import fit_language_centroids, identify_languages
from rankcast.llm.language_model import score_documents, train_language_model
from rankcast.llm.model_store import read_model, store_model
from rankcast.llm.quality_classifier import fit_quality_model, score_quality
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    make_documents,
    make_text,
)


def fit_quality(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    return fit_quality_model(docs, labels_df, metadata=["n_chars"], steps=20)


def fit_network(docs):
    return train_language_model(docs, rounds=1, broadcast_words=64)


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (fit_network, score_documents),
        (fit_quality, score_quality),
        (fit_language_centroids, identify_languages),
    ],
)
def test_stored_model_round_trips_and_cannot_be_overwritten(
    spark, tmp_path, fit, score
):
    train_docs = [
        make_document(i, make_text(i), lang=("aa", "bb")[i % 2]) for i in range(12)
    ]
    test_df = make_documents_df(
        spark, make_documents([make_text(50), make_text(51)]) + EDGE_CASE_TEXTS[:-1]
    )
    model = fit(make_documents_df(spark, train_docs))
    store_model(spark, model, str(tmp_path))

    restored_model = read_model(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(score(test_df, restored_model)),
        collect_rows(score(test_df, model)),
    )
    with pytest.raises(FileExistsError):
        store_model(spark, model, str(tmp_path))


def test_read_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_model(spark, str(tmp_path))
