"""Check that SQL-expressible corpus queries match their reference SQL definitions run on DuckDB."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rankcast.llm import queries
from rankcast.session import run_concurrently
from tests.helpers import assert_same_rows, run_sql_definition, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_URLS,
    make_documents,
    make_text,
    read_parquet_rows,
    write_tables,
)

QUERIES = {
    "quality_rules": queries.quality_rules,
    "line_dedup": queries.line_dedup,
    "benchmark_decontamination": queries.benchmark_decontamination,
    "near_duplicate_classes": queries.minhash_near_dedup,
    "substring_dedup": queries.substring_dedup,
    "url_verdicts": queries.url_verdicts,
    "phrase_collocations": queries.phrase_collocations,
    "hard_negatives": queries.hard_negatives,
}
TABLES = ("documents", "benchmark", "pages", "embeddings")


@pytest.fixture(scope="module")
def corpus(small_feeds, tmp_path_factory):
    overlapping_docs = make_documents(
        (f"{make_text(1)}\n{make_text(seed, 5)}" for seed in range(2, 6)), 5000
    )
    items = [
        (item["item_id"], item["text"])
        for item in read_parquet_rows(small_feeds, "benchmark")
    ]
    items += [(-1, make_text(2, 3)), (-2, None)]
    docs = read_parquet_rows(small_feeds) + overlapping_docs + EDGE_CASE_TEXTS[:-1]
    corpus_dir = write_tables(tmp_path_factory.mktemp("corpus"), docs, items)
    edge_case_vectors = [
        (None, [0.1] * 64),
        (1, None),
        (1, [None] * 64),
        (1, [float("nan")] * 64),
    ]
    edge_case_rows = {
        "pages": [
            {"page_id": -i, "url": url} for i, url in enumerate(EDGE_CASE_URLS, 1)
        ],
        "embeddings": [
            {"vec_id": -50 * i, "label": label, "embedding": vector}
            for i, (label, vector) in enumerate(edge_case_vectors, 1)
        ],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{small_feeds}/{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return corpus_dir


@pytest.fixture(scope="module")
def results(spark, corpus):
    def run_query(query):
        return collect_rows(query(spark, corpus))

    return dict(
        zip(
            QUERIES,
            run_concurrently(
                spark, (partial(run_query, query) for query in QUERIES.values())
            ),
        )
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(results, corpus, name):
    assert results[name]
    assert_same_rows(results[name], run_sql_definition(name, corpus, TABLES))
