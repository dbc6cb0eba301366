"""Test documents. All words, texts and sources are synthetic."""

import hashlib
import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id count fields lines dropped found listed others key more salt root row owner size "
    "kept Score n_words items token_ids class_id rejected a.b"
).split()

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    + [("source", pa.string()), ("n_chars", pa.int64())]
    + [(name, pa.string()) for name in CONFLICTING_COLUMNS]
)


def make_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "ka lo mi ru sté Po vi nu ßa Ön to wy".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(seed: int, word_count: int = 120) -> str:
    return " ".join(make_words(seed, word_count))


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    defaults = {
        "lang": "en",
        "source": "web",
        "n_chars": None if text is None else len(text),
    }
    return (
        {"doc_id": doc_id, "text": text}
        | defaults
        | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        | overrides
    )


def make_documents(texts, start_id: int = 0) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


# Nulls, empty and very long texts, and extreme IDs. Every ID is unique.
EDGE_CASE_TEXTS = [
    make_document(-(2**63), None, lang=None, source=None),
    make_document(-3, ""),
    make_document(-2, " \t\r\n\x0b\x0c\n", n_chars=None),
    make_document(-1, "x" * 70_000),
    make_document(2**40, "\x00 \x1c\xa0 İ ſ \U0001f3ce\x85"),
    make_document(
        2**63 - 1, "\n".join(make_text(-line, 50) for line in range(9000, 9400))
    ),
]

# A duplicate row, one ID with two different texts, and null IDs.
EDGE_CASE_IDS = [
    *[make_document(70_001, make_text(70_001))] * 2,
    make_document(70_002, make_text(70_002)),
    make_document(70_002, make_text(70_001, 60)),
    make_document(None, make_text(70_001)),
    make_document(None, None, lang=None, source=None),
]

# Synthetic URLs: unusual, very long and duplicate values, and near misses for the matching rules.
EDGE_CASE_URLS = [
    *(None, "", "example.com/en/", "://", "http:///en/", "a://b://example.com/en/"),
    *("http://example.com", "http://example.com?x=/en/", "http://example.com#/en/"),
    *(
        "HTTP://WWW.Example.COM/en/1",
        "http://m.www.example.com/en/",
        "http://xwww.example.com/en/",
    ),
    *("http://example.com/EN/", "http://example.com/en", "http://badexample.com/en/"),
    *(
        "http://example.com:80/en/",
        "http://example.com./en/",
        "http://me@example.com/en/",
    ),
    *("http://net/es/?q#r", "http://example.net/fr/\n", "http://example.net\n/fr/"),
    *(
        "http://ads.example.org",
        "http://a.test/abc",
        "http://b.test/abc",
        "http://both.test/",
    ),
    *(
        "http://é.test/über",
        "http://É.test/über",
        "http://example.com/de/",
        "http://\x00.com/",
    ),
    *["http://example.net/es/1"] * 2,
    f"http://{'a.' * 30_000}example.com/en/{'b/' * 30_000}",
]


def write_tables(data_dir: Path, documents: list[dict], benchmark=(), labels=()) -> str:
    benchmark_schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    labels_schema = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32())])
    tables = {"documents": pa.Table.from_pylist(documents, SCHEMA)}
    for name, rows, schema in (
        ("benchmark", benchmark, benchmark_schema),
        ("labels", labels, labels_schema),
    ):
        tables[name] = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_documents_df(spark, documents: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(documents, SCHEMA)).coalesce(2)


def read_parquet_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
