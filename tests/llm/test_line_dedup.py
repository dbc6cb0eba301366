import random
import re
from collections import defaultdict

import pytest

from rankcast.llm import queries
from rankcast.llm.line_dedup import dedup_lines, drop_seen_lines
from rankcast.llm.sorted_runs import SortedRuns
from rankcast.sources.folders import Folder
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_document,
    make_documents_df,
    make_documents,
    get_executed_plan,
    make_text,
    sha256,
    write_tables,
)


def reference_line_dedup(docs: list[dict], min_documents: int = 3):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc["text"] or "").split("\n"):
            if len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc["doc_id"])
    for doc in docs:
        lines = (doc["text"] or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < min_documents
            or max(doc_ids_by_line[normalize(line)]) == doc["doc_id"]
        ]
        yield doc["doc_id"], len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_docs_with_shared_lines() -> list[dict]:
    rng = random.Random(3)
    line_pool = [make_text(seed, 6) for seed in range(90)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "Home",
    ] * 3
    formatters = [str, str, ascii_lower, " \t{}\x0b\r".format, "{}\xa0".format]
    return make_documents(
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randint(1, 8))
        )
        for _ in range(90)
    )


def test_query_matches_reference_without_python_udfs(spark, tmp_path):
    docs = (
        make_docs_with_shared_lines()
        + EDGE_CASE_TEXTS
        + make_documents([f"{make_text(500, 6)}\n" * 4000] * 3, 500)
    )
    result_df = queries.line_dedup(spark, write_tables(tmp_path, docs))
    expected = [(*fields, sha256(text)) for *fields, text in reference_line_dedup(docs)]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


@pytest.mark.parametrize(("batches", "fanout", "min_documents"), [(1, 2, 2), (5, 2, 4)])
def test_batching_and_compaction_do_not_change_result(
    spark, batches, fanout, min_documents
):
    options = {"batches": batches, "fanout": fanout, "min_documents": min_documents}
    deduped_df = dedup_lines(
        make_documents_df(spark, make_docs_with_shared_lines()), **options
    )
    rows = deduped_df.select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, rows)) == list(
        reference_line_dedup(make_docs_with_shared_lines(), min_documents)
    )


def hashes(spark, batch_id: int):
    ids_df = spark.range(10 * batch_id, 10 * batch_id + 25)
    return ids_df.selectExpr("id AS high", "-id AS low", f"{batch_id}L AS owner")


def test_sorted_runs_are_disjoint_compacted_and_not_shuffled(spark):
    index = SortedRuns(spark, fanout=2)
    for batch_id in range(3):
        index.add(hashes(spark, batch_id))
    assert [[run.count() for run in level] for level in index.levels] == [[10], [35]]
    assert dict(index.runs[0].groupBy("owner").count().collect()) == {0: 25, 1: 10}
    plan = get_executed_plan(index.unseen(hashes(spark, 3)))
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
    assert not spark.catalog.listTables(pattern="line_run*")


def test_stored_index_preserves_bucketing_and_ignores_uncommitted_batch(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    path = str(tmp_path / "the crawl's lines")
    SortedRuns(spark, path).add(hashes(spark, 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add_json", fail_commit)
        SortedRuns(spark, path).add(hashes(spark, 1))

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "3")
    index = SortedRuns(new_session, path)
    unseen_df = index.unseen(hashes(new_session, 1))
    assert get_executed_plan(unseen_df).count("Exchange") == 1
    assert sorted(row.high for row in unseen_df.collect()) == list(range(25, 35))
    assert len(index.unused_folders()) == 1


def test_incremental_dedup_matches_single_pass_and_is_idempotent(spark, tmp_path):
    def dedup_batch(batch):
        deduped_df = drop_seen_lines(
            make_documents_df(spark, batch), SortedRuns(spark, str(tmp_path), fanout=2)
        )
        return sorted(
            map(
                tuple,
                deduped_df.select("doc_id", "n_lines", "n_dropped", "text").collect(),
            )
        )

    docs = EDGE_CASE_TEXTS[:3] + make_docs_with_shared_lines()
    first_result = dedup_batch(docs[50:])
    empty_result = dedup_batch([])
    second_result = dedup_batch(docs[:50])
    assert second_result[0] == (docs[0]["doc_id"], 1, 0, None)
    assert second_result[1:] + empty_result + first_result == list(
        reference_line_dedup(docs[1:], min_documents=2)
    )
    assert dedup_batch(docs[50:]) == first_result


def test_duplicate_rows_count_once_and_rows_with_invalid_ids_are_unchanged(spark):
    docs = [
        *EDGE_CASE_IDS,
        *EDGE_CASE_TEXTS[:2],
        make_document(90_000, make_text(70_001)),
    ]
    unchanged_rows = [doc | {"n_lines": 1, "n_dropped": 0} for doc in docs]
    assert_same_rows(
        collect_rows(dedup_lines(make_documents_df(spark, docs), batches=1)),
        unchanged_rows,
    )

    emptied_rows = [doc | {"text": "", "n_dropped": 1} for doc in unchanged_rows[:2]]
    deduped_df = dedup_lines(make_documents_df(spark, docs), batches=1, min_documents=2)
    assert_same_rows(collect_rows(deduped_df), emptied_rows + unchanged_rows[2:])


def test_dedup_lines_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, []), batches=2).collect() == []
