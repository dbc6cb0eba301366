import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankcast.llm import queries
from rankcast.llm.substring_dedup import dedup_substrings
from rankcast.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    make_documents,
    make_text,
    sha256,
    read_parquet_rows,
    make_words,
    split_words,
    write_tables,
)

PHRASES = st.text("abc", max_size=25)


def reference_substring_dedup(docs: list[dict], width: int):
    seen = set()
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        words = split_words(doc["text"])
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_indices = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        seen.update(windows)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc["doc_id"], len(words), len(removed_indices), deduped_text


@given(st.lists(PHRASES, max_size=5), PHRASES, st.integers(0, 5))
@settings(max_examples=400, deadline=None, database=None)
def test_matching_statistics_return_longest_matches_in_earlier_passages(
    passages, text, cutoff_id
):
    def longest_match_length(end):
        earlier_text = "|".join(passages[:cutoff_id])
        return max(
            size for size in range(end + 1) if text[end - size : end] in earlier_text
        )

    actual = SuffixAutomaton.of(enumerate(passages)).matching_statistics(
        text, cutoff_id
    )
    assert list(actual) == [
        longest_match_length(end) for end in range(1, len(text) + 1)
    ]


def test_query_matches_brute_force(spark, small_feeds, tmp_path):
    rng, passage = random.Random(9), make_words(1, 90)
    texts = [
        make_text(2, 50),
        make_text(2, 49),
        make_text(2, 50),
        "ha " * 3000,
        "ha\n" * 60,
        "ha " * 49,
    ]
    texts += [EDGE_CASE_TEXTS[-1]["text"][30_000:90_000], f"{make_text(3, 60)} " * 2]
    for seed in range(100, 250):
        excerpt = " ".join(passage[rng.randrange(25) : rng.randrange(65, 91)])
        texts.append(
            f" {make_text(seed, rng.randrange(40))}\t{excerpt}\r\n{make_text(seed % 5, 30)} "
        )
    docs = (
        read_parquet_rows(small_feeds) + make_documents(texts, 5000) + EDGE_CASE_TEXTS
    )
    rows = queries.substring_dedup(spark, write_tables(tmp_path, docs)).collect()
    expected = [
        (*counts, sha256(text)) for *counts, text in reference_substring_dedup(docs, 50)
    ]
    assert sorted(map(tuple, rows)) == expected


@pytest.mark.parametrize(("crowd", "broadcast_bytes"), [(2, 0), (60, 3000)])
def test_skewed_anchors_and_non_broadcast_shards_match_brute_force(
    spark, crowd, broadcast_bytes
):
    rng = random.Random(10)
    docs = make_documents(
        " ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(120)
    )
    options = {"min_words": 13, "crowd": crowd, "broadcast_bytes": broadcast_bytes}
    rows = dedup_substrings(make_documents_df(spark, docs), **options).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.strip()) for row in rows
    ]
    assert sorted(actual) == list(reference_substring_dedup(docs, 13))


def test_preserves_remaining_text_and_rows_with_invalid_ids(spark):
    unchanged_docs = [*EDGE_CASE_IDS, *EDGE_CASE_TEXTS[:3]]
    later_doc = make_document(80_000, f" Title\n\n{make_text(70_001, 55)}\n The  end\n")
    expected = [
        doc
        | {
            "n_words": len(split_words(doc["text"])),
            "n_removed": 0,
            "removed_spans": [],
        }
        for doc in unchanged_docs
    ]
    removal_stats = {
        "n_words": 58,
        "n_removed": 55,
        "removed_spans": [{"start": 1, "end": 56}],
    }
    expected.append(later_doc | {"text": " Title\n\nThe  end\n"} | removal_stats)
    assert_same_rows(
        collect_rows(
            dedup_substrings(make_documents_df(spark, [*unchanged_docs, later_doc]))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(make_documents_df(spark, [])).collect() == []
