"""Heuristic quality rules, applied as a short-circuit cascade.

Rules are profiled on a sample and ordered by documents rejected per second. Evaluation stops at the
first rule that rejects a document. The order affects the cost and the reported rejection reason,
but never which documents are kept.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from rankcast.llm.batches import annotate
from rankcast.llm.frames import hash_sample

MIN_WORDS = 50

# Markup and decorative characters.
SYMBOLS = b"#*$%&|<>"

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_PUNCTUATION = string.punctuation.encode()
_NOT_LETTERS = _PUNCTUATION + string.digits.encode()


class Document:
    """A UTF-8 text with lazily computed, cached quality metrics."""

    def __init__(self, text: bytes):
        self.text = text
        self.words = text.split()
        self.n_words = len(self.words)

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(b"".join(self.words).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        return self.count(_UPPER)

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any occurrence of a repeated trigram."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = np.fromiter(map(counts.get, trigrams), np.int64) > 1
        return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))

    @cached_property
    def n_spelled_words(self) -> int:
        """Number of words containing a character other than digits and ASCII punctuation."""
        return len(self.text.translate(None, _NOT_LETTERS).split())


Rules = Mapping[str, Callable[[Document], bool]]

# Each rule returns True to reject a document.
RULES: Rules = {
    "too_short": lambda doc: doc.n_words < MIN_WORDS,
    "repeated_phrases": lambda doc: 2 * doc.n_repeat_words > doc.n_words,
    "repeated_lines": lambda doc: doc.n_dup_lines > max(2, 0.3 * len(doc.lines)),
    "odd_word_length": lambda doc: not 3 * doc.n_words
    <= doc.word_chars
    <= 10 * doc.n_words,
    "many_symbols": lambda doc: 10 * doc.n_symbols > doc.n_words,
    "few_spelled_words": lambda doc: doc.n_spelled_words < 0.8 * doc.n_words,
    "shouting": lambda doc: doc.n_capitals > max(doc.n_words, doc.count(_LOWER)),
}


def make_word_list_rule(
    words: Iterable[str], min_count: int = 2, min_fraction: float = 0.005
) -> Callable[[Document], bool]:
    """Build a rule that rejects texts with too many blocklisted words.

    Matches must reach both ``min_count`` and ``min_fraction`` of the text's words. ASCII case and
    punctuation are ignored. No blocklist suits every corpus, so there is no default.
    """
    blocklist = frozenset(
        word.encode().lower().translate(None, _PUNCTUATION) for word in words
    )

    def should_reject(doc: Document) -> bool:
        tokens = doc.text.lower().translate(None, _PUNCTUATION).split()
        return sum(word in blocklist for word in tokens) >= max(
            min_count, min_fraction * doc.n_words
        )

    return should_reject


class RuleEstimate(NamedTuple):
    """A rule's mean runtime and its rejection rate among the documents that reach it."""

    name: str
    seconds: float
    rejection: float


def estimate_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    sample_size: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_size`` documents; return estimates in cascade order."""

    def profile_rules(texts: Sequence[bytes]) -> tuple[list, list]:
        is_rejected = [[] for _ in texts]
        seconds = [[] for _ in texts]
        for i, text in enumerate(texts):
            for rule in rules.values():
                document = Document(text)
                start_time = time.perf_counter()
                is_rejected[i].append(bool(rule(document)))
                seconds[i].append(time.perf_counter() - start_time)
        return is_rejected, seconds

    sample = hash_sample(docs.select(id_col, text_col), id_col, sample_size)
    total_seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    outcomes = (
        annotate(
            sample,
            text_col,
            "verdicts array<boolean>, seconds array<double>",
            profile_rules,
        )
        .groupBy("verdicts")
        .agg(F.count("*"), total_seconds)
        .collect()
    )
    if not outcomes:
        return [RuleEstimate(name, 0.0, 0.0) for name in rules]
    is_rejected, doc_counts, seconds = map(np.array, zip(*outcomes))
    return order_rules(
        list(rules), seconds.sum(0) / doc_counts.sum(), is_rejected, doc_counts
    )


def order_rules(
    names: Sequence[str],
    seconds: np.ndarray,
    is_rejected: np.ndarray,
    doc_counts: np.ndarray,
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per second among the remaining documents.

    ``doc_counts[i]`` is the number of sampled documents with the outcomes in ``is_rejected[i]``.
    Documents rejected by an earlier rule don't count towards later ones. Ties go to the faster rule.
    """
    remaining, cascade = list(range(len(names))), []
    while remaining:
        n_rejected = doc_counts @ is_rejected
        best = min(
            remaining,
            key=lambda i: (-n_rejected[i] / max(seconds[i], 1e-9), seconds[i]),
        )
        rejection_rate = n_rejected[best] / max(doc_counts.sum(), 1)
        cascade.append(
            RuleEstimate(names[best], float(seconds[best]), float(rejection_rate))
        )
        doc_counts = doc_counts * ~is_rejected[:, best]
        remaining.remove(best)
    return cascade


def apply_rules(
    docs: DataFrame,
    rules: Rules = RULES,
    *,
    measures: Sequence[str] = (),
    sample_size: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (a rule name or null) and the requested ``Document`` metrics.

    Rows are evaluated independently on their full text without a shuffle, so duplicates get the
    same result and empty input returns no rows. Null texts are treated as empty and rejected as too
    short. Existing columns with the same names as the added ones are replaced.
    """
    rule_order = [
        rule.name for rule in estimate_rules(docs, rules, sample_size, id_col, text_col)
    ]

    def run_cascade(texts: Sequence[bytes]) -> list:
        rows = []
        for document in map(Document, texts):
            reason = next((name for name in rule_order if rules[name](document)), None)
            rows.append(
                (
                    reason is None,
                    reason,
                    *(getattr(document, name) for name in measures),
                )
            )
        return list(zip(*rows))

    schema_fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} bigint" for name in measures),
    ]
    return annotate(docs, text_col, ", ".join(schema_fields), run_cascade)
