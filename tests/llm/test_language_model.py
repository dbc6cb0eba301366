import math
import re
from collections import Counter

import numpy as np
import pytest

from rankcast.llm import gru, queries, replicas
from rankcast.llm.language_model import score_documents, train_language_model
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    assign_fold,
    make_documents_df,
    make_documents,
    get_executed_plan,
    make_text,
    read_parquet_rows,
    split_words,
)


def tokenize(doc: dict) -> list[str | None]:
    return [*split_words(ascii_lower(doc["text"])), None]


def reference_unigram_scores(train_docs: list[dict], docs: list[dict]):
    counts = Counter(token for doc in train_docs for token in tokenize(doc))
    smoothed_total = counts.total() + len(counts) + 1
    for doc in docs:
        token_counts = [counts[token] for token in tokenize(doc)]
        yield {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
            "base_score": sum(
                math.log10((count + 1) / smoothed_total) for count in token_counts
            ),
        }


def reference_log_probability(weights: gru.Weights, symbols) -> float:
    """Compute the log probability of one sequence using the standard GRU equations."""

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    num_classes = len(weights["of_class"]) - 1
    first_class_size = len(weights["in_class"]) // num_classes**2
    state = np.zeros(weights["embedding"].shape[1])
    log_prob = 0.0
    for previous, symbol in zip([gru.END, *symbols], symbols):
        x = (
            weights["input"] @ weights["embedding"][previous]
            + weights["gate_bias"][:, 0]
        )
        x = x.reshape(3, -1)
        h = (weights["recurrent"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-x[:2] - h[:2]))
        state = (1 - update) * state + update * np.tanh(x[2] + reset * h[2])
        class_id = math.isqrt(symbol // first_class_size)
        log_prob += math.log(softmax(weights["of_class"] @ [*state, 1])[class_id])
        if class_id < num_classes:
            start = first_class_size * class_id**2
            end = first_class_size * (class_id + 1) ** 2
            log_prob += math.log(
                softmax(weights["in_class"][start:end] @ [*state, 1])[symbol - start]
            )
    return log_prob


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    initial_weights = gru.init_weights(np.ones(13), classes=2, hidden=3, seed=1)
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }


def test_hidden_state_carries_across_windows_and_resets_between_sequences(
    weights, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 7)
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 13, length), gru.END] for length in (5, 0, 90, 5, 31)
    ]
    actual = gru.log_likelihoods(
        weights, np.concatenate(sequences), np.array([*map(len, sequences)])
    )
    assert list(actual) == pytest.approx(
        [reference_log_probability(weights, sequence) for sequence in sequences]
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(3)
    inputs, targets = rng.integers(0, 13, (2, 6, 5))
    inputs[3, 1], state = gru.END, rng.uniform(-1, 1, (3, 5))
    _, gradients, _ = gru.window_gradients(weights, inputs, targets, state)
    for name, values in weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        loss_plus, loss_minus = (
            gru.window_gradients(weights | {name: perturbed}, inputs, targets, state)[0]
            for perturbed in (values + delta, values - delta)
        )
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_logit_block_size_does_not_change_loss_or_gradients(weights, monkeypatch):
    window = (*np.random.default_rng(6).integers(0, 13, (2, 6, 9)), np.zeros((3, 9)))
    loss, gradients, _ = gru.window_gradients(weights, *window)
    monkeypatch.setattr(gru, "_LOGITS_AT_ONCE", 20)
    blocked_loss, blocked_gradients, _ = gru.window_gradients(weights, *window)
    assert blocked_loss == pytest.approx(loss)
    for name, gradient in gradients.items():
        assert blocked_gradients[name] == pytest.approx(gradient)


def test_window_of_only_rare_words_skips_in_class_softmax(weights):
    rare_symbols = np.full((4, 2), 12)
    loss, gradients, _ = gru.window_gradients(
        weights, rare_symbols, rare_symbols, np.zeros((3, 2))
    )
    assert loss > 0 and gradients["of_class"].any() and not gradients["in_class"].any()


def test_training_learns_long_range_dependency():
    first_symbols = np.random.default_rng(4).integers(1, 3, 4000)
    stream = np.concatenate(
        [[symbol, 3, 3, 3, symbol + 3, gru.END] for symbol in first_symbols]
    )
    initial_weights = gru.init_weights(
        np.bincount(stream, minlength=9) + 1.0, 2, hidden=8, seed=1
    )
    trained_weights, _ = gru.train(
        initial_weights, [stream] * 8, window=12, learning_rate=0.03
    )
    valid_log_prob, invalid_log_prob = gru.log_likelihoods(
        trained_weights,
        np.array([1, 3, 3, 3, 4, 0, 1, 3, 3, 3, 5, 0]),
        np.array([6, 6]),
    )
    assert math.exp(valid_log_prob) > 0.4 and math.exp(invalid_log_prob) < 0.02


def test_unigram_baseline_matches_reference_and_model_beats_it_on_held_out_data(
    spark, medium_feeds
):
    docs = read_parquet_rows(medium_feeds)
    train_docs = [doc for doc in docs if assign_fold(doc["doc_id"], 7) != 2]
    scores = queries.language_model_scores(spark, medium_feeds).toPandas()
    expected = list(reference_unigram_scores(train_docs, docs))
    assert_same_rows(scores[list(expected[0])].to_dict("records"), expected)
    assert set(scores["train_tokens"]) == {
        sum(len(tokenize(doc)) for doc in train_docs)
    }
    assert list(scores["held_out"]) == [
        assign_fold(doc_id, 7) == 2 for doc_id in scores["doc_id"]
    ]
    held_out = scores.query("held_out")
    assert 0 > held_out["score"].sum() > 0.97 * held_out["base_score"].sum()


def test_scores_match_reference_for_edge_cases_and_non_broadcast_words(spark):
    train_docs = (
        make_documents(make_text(seed % 7, 40 + seed) for seed in range(30))
        + EDGE_CASE_TEXTS
        + EDGE_CASE_IDS
    )
    docs = train_docs + make_documents(["never seen", make_text(3, 30).upper()], 100)
    hyperparams = {
        "hidden": 4,
        "classes": 3,
        "first_class": 2,
        "bands": 3,
        "broadcast_words": 40,
    }
    model = train_language_model(
        make_documents_df(spark, train_docs), rounds=1, **hyperparams
    )
    rows = collect_rows(score_documents(make_documents_df(spark, docs), model))
    scores = {row["doc_id"]: row.pop("score") for row in rows}
    assert_same_rows(rows, list(reference_unigram_scores(train_docs, docs)))

    counts = Counter(token for doc in train_docs for token in tokenize(doc))
    broadcast_vocab = [None, *(word.decode() for word in model.common.to_pylist())]
    token_to_symbol = dict(zip(broadcast_vocab, model.symbols.tolist()))
    symbol_totals = Counter({18: 1})
    for token, count in counts.items():
        symbol_totals[token_to_symbol.get(token, 18)] += count + 1
    assert (
        list(token_to_symbol.values())[:15] == [0, *range(4, 18)]
        and len(symbol_totals) == 19
    )
    for doc in [*docs[:3], *docs[-2:], *EDGE_CASE_TEXTS]:
        tokens = tokenize(doc)
        symbols = [token_to_symbol.get(token, 18) for token in tokens]
        emission_probs = [
            (counts[token] + 1) / symbol_totals[symbol]
            for token, symbol in zip(tokens, symbols)
        ]
        expected = (
            reference_log_probability(model.weights, symbols) / math.log(10)
            + np.log10(emission_probs).sum()
        )
        assert scores[doc["doc_id"]] == pytest.approx(expected, rel=1e-5)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []), rounds=1)
    assert score_documents(make_documents_df(spark, []), model).collect() == []
    (row,) = score_documents(
        make_documents_df(spark, make_documents(["two words"])), model
    ).collect()
    assert tuple(row) == pytest.approx((0, 3, 0, 0, 3 * math.log10(0.5)))


def test_scores_are_independent_of_file_layout_and_partitioning(
    spark, small_feeds, tmp_path
):
    docs_df = spark.read.parquet(f"{small_feeds}/documents.parquet")
    docs_df.repartition(7, "n_chars").sortWithinPartitions("text").write.parquet(
        f"{tmp_path}/docs"
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "11")
    layouts = (docs_df, other_session.read.parquet(f"{tmp_path}/docs"))
    models = list(map(train_language_model, layouts))
    for name, values in models[0].weights.items():
        assert (values == models[1].weights[name]).all()
    original_scores, repartitioned_scores = (
        dict(score_documents(*args).select("doc_id", "score").collect())
        for args in zip(layouts, models)
    )
    assert original_scores == pytest.approx(repartitioned_scores, rel=1e-6)


def test_frequent_long_word_is_looked_up_with_salted_join(spark):
    docs = make_documents(f"{'w' * 80} {make_text(seed, 3)}" for seed in range(40))
    model = train_language_model(make_documents_df(spark, docs), rounds=1)
    scored_df = score_documents(make_documents_df(spark, docs), model).drop("score")
    assert re.search(r"Join \[word#\d+, salt#", get_executed_plan(scored_df))
    assert_same_rows(
        collect_rows(scored_df), list(reference_unigram_scores(docs, docs))
    )


def test_rounds_scale_with_token_count_and_tokens_per_replica_are_bounded():
    assert [replicas.choose_num_rounds(10**power) for power in (0, 8, 10, 13)] == [
        3,
        3,
        14,
        140,
    ]
    for num_tokens in (0, 10**6, 10**9, 10**12):
        assert num_tokens / replicas.choose_num_replicas(num_tokens) <= 10**7


def test_float32_scores_and_gradients_are_close_to_float64(weights):
    weights_f32 = {name: values.astype(np.float32) for name, values in weights.items()}
    inputs, targets = np.random.default_rng(5).integers(0, 13, (2, 8, 40))
    sequence = np.append(inputs[inputs > 0], gru.END)
    lengths = np.array([np.count_nonzero(inputs) + 1])
    expected, scores_f32 = (
        gru.log_likelihoods(params, sequence, lengths)
        for params in (weights, weights_f32)
    )
    assert scores_f32 == pytest.approx(expected, rel=3e-6)
    _, expected, _ = gru.window_gradients(weights, inputs, targets, np.zeros((3, 40)))
    _, gradients_f32, _ = gru.window_gradients(
        weights_f32, inputs, targets, np.zeros((3, 40), np.float32)
    )
    for name, gradient in expected.items():
        assert np.linalg.norm(gradients_f32[name] - gradient) < 0.05 * np.linalg.norm(
            gradient
        )
