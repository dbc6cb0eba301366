from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rankcast.llm.batches import iter_chunks
from rankcast.llm.words import (
    LOWERCASE_TABLE,
    Vocabulary,
    Words,
    count_words,
    window_hashes,
)

TEXTS = st.lists(
    st.text("aA\0é \n\x0b", max_size=60).map(str.encode), min_size=1, max_size=5
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_split_without_hash_collisions(texts):
    words = Words(texts, LOWERCASE_TABLE)
    expected = [text.lower().split() for text in texts]
    all_words = sum(expected, [])
    assert words.strings().to_pylist() == all_words
    assert list(words.counts) == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(all_words)) == len(set(zip(all_words, hashes)))


@given(st.lists(st.integers(1, 2), max_size=40), st.integers(1, 12))
@settings(deadline=None, database=None)
def test_window_hashes_match_only_for_equal_windows(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_vocabulary_lookup_returns_indices_and_oov_words():
    vocabulary = Vocabulary(pa.array([b"one", b"two"], pa.large_binary()))
    indices, oov_words = vocabulary.find(Words([b"two One", b"", b"one twos"]))
    assert (list(indices), oov_words.to_pylist()) == ([1, -1, 0, -1], [b"One", b"twos"])


@given(st.lists(TEXTS, min_size=1, max_size=3))
@settings(deadline=None, database=None)
def test_word_counts_are_exact_across_batches_for_any_word_length(batches):
    words, counts = count_words(map(Words, batches))
    expected = Counter(b" ".join(sum(batches, [])).split())
    assert sorted(zip(words.to_pylist(), counts.tolist())) == sorted(expected.items())


@given(TEXTS, TEXTS)
@settings(deadline=None, database=None)
def test_vocabulary_lookup_matches_list_index(vocab_texts, texts):
    vocab_words = sorted(set(b" ".join(vocab_texts).split()))
    query_words = b" ".join(texts + vocab_texts).split()
    indices, oov_words = Vocabulary(pa.array(vocab_words, pa.large_binary())).find(
        Words(texts + vocab_texts)
    )
    assert list(indices) == [
        vocab_words.index(word) if word in vocab_words else -1 for word in query_words
    ]
    assert oov_words.to_pylist() == [
        word for word in query_words if word not in vocab_words
    ]


def test_vocabulary_lookup_does_not_match_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.full(len(words), 7, np.uint64)
    )
    vocabulary = Vocabulary(pa.array([b"grandstand"], pa.large_binary()))
    indices, oov_words = vocabulary.find(Words([b"grandstant grand grandstand"]))
    assert (list(indices), oov_words.to_pylist()) == (
        [-1, -1, 0],
        [b"grandstant", b"grand"],
    )


def test_chunks_are_bounded_and_never_split_a_text():
    texts = [b"x" * size for size in (10, 5000, 10, 10, 10, 10, 10)]
    batches = [
        pa.record_batch([texts[:3]], ["text"]),
        pa.record_batch([texts[3:]], ["text"]),
    ]
    assert [list(chunk) for (chunk,) in iter_chunks(batches, 1000)] == [
        texts[:2],
        texts[2:6],
        texts[6:],
    ]
