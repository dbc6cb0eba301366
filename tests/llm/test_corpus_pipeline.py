import pytest

import corpus_pipeline
from rankcast.llm.sentence_pieces import load_model
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    SCHEMA,
    make_document,
    make_documents_df,
    make_documents,
    make_text,
    sha256,
    write_tables,
)

STAGES = dict(corpus_pipeline.STAGES)
FOOTER = "All rights reserved by the made-up press."


def test_each_stage_reads_previous_stage_output(spark, tmp_path):
    texts = [f"{make_text(seed)}\n{FOOTER}" for seed in range(3)]
    texts += [
        make_text(3),
        make_text(3, 118),
        f"{make_text(4)} {make_text(5, 12)}",
        f"short\n{FOOTER}",
    ]
    data_dir = write_tables(
        tmp_path,
        make_documents(texts) + EDGE_CASE_TEXTS + EDGE_CASE_IDS,
        [(1, make_text(5, 30))],
    )
    encoded = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").toArrow()

    written_paths = sorted(tmp_path.glob("out/**/*"))
    *stage_dirs, _ = corpus_pipeline.run_stages(
        spark, data_dir, f"{data_dir}/out"
    ).values()
    assert sorted(tmp_path.glob("out/**/*")) == written_paths

    stage_outputs = [collect_rows(spark.read.parquet(path)) for path in stage_dirs]
    ids = [
        sorted(row["doc_id"] for row in rows if row["doc_id"] in range(7))
        for rows in stage_outputs
    ]
    assert ids == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 5],
        [0, 1, 2, 3],
    ]
    assert all(list(rows[0]) == SCHEMA.names for rows in stage_outputs)
    expected = [
        *make_documents([make_text(0), make_text(1), *texts[2:4]]),
        EDGE_CASE_TEXTS[-1],
        *EDGE_CASE_IDS[1:5],
    ]
    assert_same_rows(stage_outputs[-1], expected)

    decoded = load_model().decode(encoded["token_ids"].combine_chunks())
    assert sorted(decoded) == sorted(doc["text"] for doc in expected)
    assert encoded["decoded_sha256"].to_pylist() == list(map(sha256, decoded))


def test_resumes_from_failed_stage_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    calls = []

    def flaky_stage(spark, docs, sf_dir):
        calls.append(len(calls))
        return (
            docs.filter("raise_error('stopped') IS NULL") if len(calls) == 2 else docs
        )

    def run_and_get_ids():
        rows = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
        return sorted(row.doc_id for row in rows)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    write_tables(tmp_path, make_documents(["a", "b", "c"]))
    with pytest.raises(Exception, match="stopped"):
        run_and_get_ids()
    assert list(tmp_path.glob("out/*/second-1"))
    assert (run_and_get_ids(), len(calls)) == ([0, 1, 2], 3)
    write_tables(tmp_path, make_documents(["a", "b", "c"], 4))
    assert (run_and_get_ids(), len(calls)) == ([4, 5, 6], 5)


def test_line_dedup_drops_documents_left_too_short(spark, tmp_path):
    unique_lines = [make_text(1, 49), make_text(2, 50), "", make_text(3, 1)]
    docs_df = make_documents_df(
        spark, make_documents(f"{text}\n{make_text(9)}" for text in unique_lines)
    )
    rows = STAGES["line_dedup"](spark, docs_df, str(tmp_path)).collect()
    assert sorted((row.doc_id, len(row.text.split())) for row in rows) == [
        (1, 50),
        (3, 121),
    ]


def test_near_dedup_tie_break_is_independent_of_row_order(spark, tmp_path):
    docs = [make_document(1, make_text(1), source=source) for source in "bac"]
    docs += [make_document(2, make_text(2), source=source) for source in "cab"]
    deduped_df = STAGES["minhash_near_dedup"](
        spark, make_documents_df(spark, docs), str(tmp_path)
    )
    assert_same_rows(collect_rows(deduped_df), [docs[1], docs[4]])


@pytest.mark.parametrize(("name", "rows"), [*zip(STAGES, (1, 7, 4, 7, 7))])
def test_stage_handles_edge_case_texts_with_minimal_schema(
    spark, small_feeds, name, rows
):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, make_document(-3, "")]
    ).select("doc_id", "text")
    assert len(STAGES[name](spark, docs_df, small_feeds).collect()) == rows


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
