import re
import string
from collections import Counter

import numpy as np

from rankcast.llm import queries
from rankcast.llm.quality_rules import (
    RULES,
    Document,
    apply_rules,
    estimate_rules,
    order_rules,
    make_word_list_rule,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents,
    make_text,
    read_parquet_rows,
    make_words,
    split_words,
    write_tables,
)

# One synthetic text per rule, each rejected by that rule only.
LOW_QUALITY_TEXTS = {
    "too_short": make_text(1, 49),
    "repeated_phrases": " ".join(make_words(2, 26) * 2 + make_words(3, 49)),
    "repeated_lines": "\n".join(
        line for seed in range(6) for line in (make_text(seed, 30), "Menu")
    ),
    "odd_word_length": " ".join(word * 4 for word in make_words(4, 60)),
    "many_symbols": make_text(5).replace(" ", "# "),
    "few_spelled_words": make_text(6, 60)
    + "".join(f" {10_000 + i}" for i in range(40)),
    "shouting": make_text(7).upper(),
}


def measures_by_brute_force(doc: dict) -> dict:
    text = doc["text"] or ""
    words = split_words(doc["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    word_chars, num_symbols = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text))
    num_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    alpha_words = [
        word for word in words if word.strip(string.punctuation + string.digits)
    ]
    num_upper, num_lower = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[a-z]")
    )
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": num_symbols,
        "n_dup_lines": num_dup_lines,
        "n_repeat_words": len(repeated_positions),
        "base_failed": base_failed,
        "kept": not base_failed
        and (num_dup_lines <= 2 or 10 * num_dup_lines <= 3 * len(lines))
        and 3 <= word_chars / len(words) <= 10
        and num_symbols / len(words) <= 0.1
        and len(alpha_words) / len(words) >= 0.8
        and (num_upper <= len(words) or num_upper <= num_lower),
    }


def test_each_low_quality_text_fails_only_its_target_rule():
    for expected_rule, text in LOW_QUALITY_TEXTS.items():
        assert [
            name for name, rule in RULES.items() if rule(Document(text.encode()))
        ] == [expected_rule]


def test_query_metrics_and_filter_results_match_reference(spark, small_feeds, tmp_path):
    boundary_texts = [
        make_text(1, 50),
        " ".join(make_words(2, 25) * 2 + make_words(3, 50)),
        "a a a a",
    ]
    docs = (
        read_parquet_rows(small_feeds)
        + make_documents([*LOW_QUALITY_TEXTS.values(), *boundary_texts], 5000)
        + EDGE_CASE_TEXTS
    )
    rows = collect_rows(
        queries.quality_rules(spark, write_tables(tmp_path, docs + EDGE_CASE_IDS))
    )
    assert_same_rows(rows, list(map(measures_by_brute_force, docs + EDGE_CASE_IDS)))
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_rejects_low_quality_and_keeps_high_quality_documents(spark, medium_feeds):
    labels_df = spark.read.parquet(f"{medium_feeds}/labels.parquet")
    results = queries.quality_rules(spark, medium_feeds).join(labels_df, "doc_id")
    results = results.where("toxic = 0 AND n_words >= 50").toPandas()
    pass_rate = results.groupby("quality")["kept"].mean()
    assert pass_rate[0] < 0.02 and pass_rate[1] > 0.98


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost():
    rejection_patterns = np.array([[1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]], bool)
    names = ["twin", "cheap", "slow", "idle"]
    seconds = np.array([2.0, 1.0, 9.0, 0.5])
    cascade = order_rules(names, seconds, rejection_patterns, np.array([50, 10, 40]))
    assert cascade == [
        ("cheap", 1, 0.5),
        ("slow", 9, 0.2),
        ("idle", 0.5, 0),
        ("twin", 2, 0),
    ]


def test_cheap_rule_short_circuits_expensive_rule(spark):
    calls = spark.sparkContext.accumulator(0)

    def expensive_rule(doc):
        calls.add(1)
        return sum(range(50_000)) < 0

    rules = {"costly": expensive_rule, "short": RULES["too_short"]}
    docs_df = make_documents_df(
        spark, make_documents(["tiny"] * 30 + [make_text(1)] * 10)
    )
    assert [(rule.name, rule.rejection) for rule in estimate_rules(docs_df, rules)] == [
        ("short", 0.75),
        ("costly", 0),
    ]
    result_df = apply_rules(docs_df, rules)
    calls_before = calls.value
    assert Counter(row.rejected_by for row in result_df.collect()) == {
        "short": 30,
        None: 10,
    }
    assert calls.value - calls_before == 10


def test_apply_rules_preserves_columns_and_handles_empty_input(spark):
    (row,) = collect_rows(apply_rules(make_documents_df(spark, EDGE_CASE_TEXTS[:1])))
    assert row == EDGE_CASE_TEXTS[0] | {"kept": False, "rejected_by": "too_short"}
    assert apply_rules(make_documents_df(spark, [])).collect() == []


def test_word_blocklist_is_opt_in(spark):
    technical_text = f"Garbage collection frees the garbage that a program leaves behind. {make_text(1, 50)}"
    docs_df = make_documents_df(
        spark,
        make_documents(
            [
                technical_text,
                f"{make_text(2)} Jackpot! CASINO,",
                f"{make_text(3)} casino",
            ]
        ),
    )
    assert all(row.kept for row in apply_rules(docs_df).collect())
    result_df = apply_rules(
        docs_df, RULES | {"gambling": make_word_list_rule(["casino", "jackpot"])}
    )
    assert [row.rejected_by for row in result_df.orderBy("doc_id").collect()] == [
        None,
        "gambling",
        None,
    ]
