"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full
output of the previous one, and all but the last preserve their input columns. Stages process texts
of any length without truncation, treat duplicate rows identically, preserve nulls in other columns,
and return an empty DataFrame for empty input.
"""

import argparse
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from rankcast.llm.decontamination import find_contamination
from rankcast.llm.frames import apply_preserving_columns, read_documents, text_or_empty
from rankcast.llm.line_dedup import dedup_lines
from rankcast.llm.near_dedup import drop_near_duplicates
from rankcast.llm.quality_rules import MIN_WORDS, apply_rules
from rankcast.llm.queries import build_token_digest_columns
from rankcast.llm.sentence_pieces import (
    encode_documents,
    load_model,
    resolve_model_path,
)
from rankcast.session import resolve_output_dir, session_builder
from rankcast.sources.folders import Folder, digest, files_digest

_TABLES = ("documents", "benchmark")
_SUCCESS_MARKER = "_finished.json"


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return apply_preserving_columns(
        docs, lambda texts: apply_rules(texts).filter("kept")
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three documents, keeping the last, and update ``n_chars``.

    Documents that become too short for the quality rules are dropped. Documents with no lines
    removed pass through unchanged, even if null or empty.
    """
    has_min_words = text_or_empty("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    is_valid = (col("n_dropped") == 0) | has_min_words
    deduped = apply_preserving_columns(
        docs, lambda texts: dedup_lines(texts).filter(is_valid)
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty documents are kept."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return apply_preserving_columns(
        docs,
        lambda texts: find_contamination(texts, benchmark).filter("NOT contaminated"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text.

    A null text is treated as empty and encodes to just the EOS id.
    """
    encoded = encode_documents(docs, load_model(), round_trip=True)
    return encoded.select("doc_id", *build_token_digest_columns(), "token_ids")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", keep_one_per_class),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline with ``run_stages`` and return the final stage's output."""
    *_, final_dir = run_stages(
        spark, sf_dir, resolve_output_dir(spark, output_dir)
    ).values()
    return spark.read.parquet(final_dir)


def run_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Write each stage's output as Parquet and return the directories keyed by stage name.

    Outputs go under a subdirectory of ``output_dir`` named by a digest of the input files and the
    tokenizer. A rerun with the same inputs resumes after the last completed stage; different inputs
    start a new run. An interrupted write is retried in a new directory, so nothing is overwritten.
    """
    input_digest = files_digest(spark, [f"{sf_dir}/{name}.parquet" for name in _TABLES])
    run_dir = f"{output_dir}/{digest(input_digest, resolve_model_path().read_bytes(), list(dict(STAGES)))}"
    docs = read_documents(spark, sf_dir)
    stage_dirs = {}
    for name, stage in STAGES:
        for attempt in itertools.count(1):
            stage_dirs[name] = f"{run_dir}/{name}-{attempt}"
            if not Folder(spark, run_dir).holds(f"{name}-{attempt}"):
                stage(spark, docs, sf_dir).write.parquet(stage_dirs[name])
                Folder(spark, stage_dirs[name]).add_json(
                    _SUCCESS_MARKER, {"stage": name}
                )
            if Folder(spark, stage_dirs[name]).holds(_SUCCESS_MARKER):
                break
        docs = spark.read.parquet(stage_dirs[name])
    return stage_dirs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    session = session_builder("corpus-pipeline").getOrCreate()
    for stored in run_stages(session, arguments.data_dir, arguments.output_dir).items():
        print(*stored)
