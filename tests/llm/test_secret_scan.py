"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import random
import re
from collections import defaultdict

from rankcast.llm import queries
from rankcast.llm.secret_scan import DETECTORS, _find_candidates, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    make_documents,
    get_executed_plan,
    sha256,
    read_parquet_rows,
    write_tables,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
FRAGMENTS = [
    *(
        "token=",
        "PassWord : '",
        'api_key"= "',
        "ApiKey:",
        "ſecret=",
        "toKen=",
        "AKIA",
        "MADEUP7",
    ),
    *("0a1b2c3d", "9f8e7d6", "made.up+", " ", "\n", "é", "\U0001f3ce"),
]


def reference_spans(text: str | None, values_only: bool = False) -> list[str]:
    matches = [
        (
            start := match.start(group if values_only else 0),
            order,
            f"{kind}:{start}:{match.end()}",
        )
        for order, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_query_matches_reference_apart_from_added_live_spans(
    spark, small_feeds, tmp_path
):
    rng = random.Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += ["AKIAMADEUP7MADEUP7 AKIAMADEUP7MADEUP", "é 0a1b2c3d4e5f6a7b" * 5000]
    docs = (
        read_parquet_rows(small_feeds) + make_documents(texts, 5000) + EDGE_CASE_TEXTS
    )
    rows = queries.secret_scan(spark, write_tables(tmp_path, docs)).collect()
    expected = {doc["doc_id"]: reference_spans(doc["text"]) for doc in docs}
    assert len(rows) == len(docs) and any(row.n_live for row in rows)
    for row in rows:
        expected_spans = expected[row.doc_id]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in SECRET_PATTERNS
        ]
        assert row[1:5] == (*counts, sha256(",".join(expected_spans)))
        actual_spans = re.findall("[^,]+", row.spans)
        assert [
            span for span in actual_spans if not span.startswith("live")
        ] == expected_spans
        assert actual_spans == sorted(
            actual_spans, key=lambda span: int(span.split(":")[1])
        )


def test_assignment_span_includes_key_and_live_span_covers_only_value(spark, tmp_path):
    docs = [make_document(1, "\U0001f3ce Token = '0a1b2c3d4e5f6a7b'")]
    (row,) = queries.secret_scan(spark, write_tables(tmp_path, docs)).collect()
    assert row[1:5] == (1, 0, 1, sha256("assign:2:27,hex:11:27"))
    assert row.spans == "assign:2:27,hex:11:27,live:11:27"


def test_verdict_depends_on_owner_and_repository_counts(spark):
    owners_by_value = {
        "made-up-4Fq9": ["ann"] * 40 + [None],
        "made-up-7Hx2": ["ann", "bo"],
        "made-up-1Kd8": ["ann", "bo", "cy"],
        "made-up-6Tz3": ["ann", "bo"] * 5,
        "your_token_goes_here": ["ann"],
        "zzzzzzzzzzzz": [None],
    }
    occurrences = [
        (value, owner) for value, owners in owners_by_value.items() for owner in owners
    ]
    docs = [
        make_document(i, f"token={value}", source=owner)
        for i, (value, owner) in enumerate(occurrences)
    ]
    rows = scan_secrets(make_documents_df(spark, docs + docs[:3])).collect()
    assert len(rows) == len(docs)
    assert {
        occurrences[row.doc_id][0]: (row.repositories, row.owners, row.verdict)
        for row in rows
    } == {
        "made-up-4Fq9": (41, 1, "live"),
        "made-up-7Hx2": (2, 2, "shared"),
        "made-up-1Kd8": (3, 3, "copied"),
        "made-up-6Tz3": (10, 2, "copied"),
        "your_token_goes_here": (1, 1, "placeholder"),
        "zzzzzzzzzzzz": (1, 0, "placeholder"),
    }


def test_detects_opaque_token_in_each_row_with_null_id(spark):
    token = "MadeUp_7hQ2xLw9Zr4Kp8Vn3Ty"
    docs = [make_document(None, f"{prefix} {token}.") for prefix in ("é", "see also")]
    findings_df = scan_secrets(make_documents_df(spark, docs)).select(
        "doc_id", "kind", "start", "end", "verdict"
    )
    assert set(findings_df.collect()) == {
        (None, "opaque", 2, 28, "live"),
        (None, "opaque", 9, 35, "live"),
    }


def test_scan_handles_empty_input_and_uses_no_python_udfs(spark, tmp_path):
    result_df = queries.secret_scan(spark, write_tables(tmp_path, []))
    assert result_df.collect() == []
    docs_df = spark.range(1).selectExpr(
        "id", "id AS repository", "id AS owner", "string(id) AS text"
    )
    plans = get_executed_plan(result_df) + get_executed_plan(
        _find_candidates(docs_df, DETECTORS)
    )
    assert not re.search("Python|Arrow|Pandas", plans)


def reference_live_spans(docs: list[dict]) -> dict[int, set[str]]:
    occurrences_by_value = defaultdict(list)
    live_spans = defaultdict(set)
    for doc in docs:
        text = doc["text"] or ""
        value_spans = reference_spans(text, values_only=True)
        spans = [tuple(map(int, span.split(":")[1:])) for span in value_spans]
        for match in re.finditer(r"[\w-]{24,}", text, re.ASCII):
            if all(
                re.search(char_class, match[0])
                for char_class in ("[0-9]", "[a-z]", "[A-Z]")
            ):
                spans.append(match.span())
        for start, end in spans:
            occurrences_by_value[text[start:end]].append((doc, f"live:{start}:{end}"))
    placeholders = "example sample changeme placeholder dummy redacted your_ your- xxxx 12345678".split()
    for value, occurrences in occurrences_by_value.items():
        looks_random = len(set(value)) >= 7 and not any(
            word in value.lower() for word in placeholders
        )
        if (
            looks_random
            and len({doc["source"] for doc, _ in occurrences} - {None}) <= 1
        ):
            for doc, span in occurrences:
                live_spans[doc["doc_id"]].add(span)
    return live_spans


def test_live_spans_match_reference_per_doc_id(spark, small_feeds, tmp_path):
    rng = random.Random(9)
    values = [f"token=made-up-{i:04x}Q" for i in range(40)] + ["token=your_token_here"]
    values += [f"MadeUp_{i}hQ2xLw9Zr4Kp8Vn3Ty" for i in range(20)]
    docs = read_parquet_rows(small_feeds) + EDGE_CASE_TEXTS + EDGE_CASE_IDS
    for doc_id in [*range(5000, 5050), 5000, None]:
        text = " ".join(rng.choices(values, k=2))
        docs.append(make_document(doc_id, text, source=rng.choice(["ann", "bo", None])))
    expected = reference_live_spans(docs) | {None: set()}
    rows = queries.secret_scan(spark, write_tables(tmp_path, docs)).collect()
    assert len(rows) == len(docs) and len(expected) > 20
    for row in rows:
        assert set(re.findall("live[^,]+", row.spans)) == expected[row.doc_id]
