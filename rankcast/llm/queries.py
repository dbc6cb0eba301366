"""Queries that run each operator on a data directory, reducing large outputs to counts and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    trim,
    when,
    zeroifnull,
)

from rankcast.llm.collocations import mine_collocations
from rankcast.llm.decontamination import find_contamination
from rankcast.llm.frames import read_documents, text_or_empty
from rankcast.llm.hard_negatives import mine_hard_negatives
from rankcast.llm.language_id import fit_language_centroids, identify_languages
from rankcast.llm.language_model import score_documents, train_language_model
from rankcast.llm.line_dedup import dedup_lines
from rankcast.llm.near_dedup import near_duplicate_classes
from rankcast.llm.quality_classifier import fit_quality_model, score_quality
from rankcast.llm.quality_rules import apply_rules
from rankcast.llm.secret_scan import BASE_DETECTORS, scan_secrets
from rankcast.llm.sentence_pieces import encode_documents, load_model
from rankcast.llm.substring_dedup import dedup_substrings
from rankcast.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from rankcast.session import create_local_df

# URL filter rules as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the rule cascade."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_rules(read_documents(spark, data_dir), measures=metric_cols)
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    deduped_df = dedup_lines(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256_column(text_or_empty("text"), "kept")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        _array_size_column("hit_words", "n_hit"),
        _array_size_column("items", "n_items"),
        _sha256_column(array_join("items", ","), "items"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=7, fold=2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    encoded_df = encode_documents(docs, load_model(model_path), round_trip=True)
    return encoded_df.select("doc_id", *build_token_digest_columns())


def build_token_digest_columns() -> list[Column]:
    return [
        _array_size_column("token_ids", "n_tokens"),
        _sha256_column(array_join(col("token_ids").cast("array<string>"), " "), "ids"),
        _sha256_column(col("decoded"), "decoded"),
    ]


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by the cluster's smallest id."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base detector spans, plus a ``live`` span per likely active secret.

    A base span covers the full match, such as a name and its value; a live span covers only the
    secret. Each document is treated as a repository owned by its source. Spans are grouped by id:
    rows that share an id each get the spans from all its texts, and rows with a null id get none.
    """
    docs = read_documents(spark, data_dir)
    base_kinds = list(BASE_DETECTORS)

    def collect_spans(kind: Column, start_col: str, condition: Column) -> Column:
        sort_order = array_position(lit([*base_kinds, "live"]), kind).alias("order")
        span_text = concat_ws(":", kind, start_col, "end").alias("text")
        return collect_set(
            when(
                condition,
                struct(col(start_col).alias("at"), sort_order, "end", span_text),
            )
        )

    def format_spans(spans: Column) -> Column:
        return concat_ws(",", sort_array(spans)["text"])

    kind, verdict = col("kind"), col("verdict")
    findings_df = (
        scan_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *(count_if(kind == name).alias(name) for name in base_kinds),
            collect_spans(kind, "match_start", kind.isin(base_kinds)).alias("base"),
            *(
                collect_spans(verdict, "start", verdict == name).alias(name)
                for name in ("live", "copied")
            ),
        )
    )
    return (
        docs.select("doc_id")
        .join(findings_df, "doc_id", "left")
        .select(
            "doc_id",
            *(zeroifnull(name).alias(f"n_{name}") for name in base_kinds),
            _sha256_column(format_spans(col("base")), "base"),
            format_spans(concat("base", "live")).alias("spans"),
            _array_size_column("live", "n_live"),
            _array_size_column("copied", "n_copied"),
        )
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labelled data."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=3, fold=1)
    train_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~is_held_out
    )
    scored_df = score_quality(
        docs, fit_quality_model(docs, train_labels_df, metadata=["n_chars"])
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out, "score", predicted)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents and hash the rest."""
    deduped_df = dedup_substrings(read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace(text_or_empty("text"), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256_column(normalized_text, "kept")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using centroids fitted on four of five folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=5, fold=0)
    predictions_df = identify_languages(
        docs, fit_language_centroids(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rules_df = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts_df = apply_url_rules(
        spark.read.parquet(f"{data_dir}/pages.parquet"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, ranked by cohesion.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its
    weakest split, and ``n`` is the language's total word count.
    """
    collocations_df = mine_collocations(read_documents(spark, data_dir)).drop("cut")
    return collocations_df.toDF("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of five positives, for every id divisible by 50."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return mine_hard_negatives(embeddings_df, col("vec_id") % 50 == 0)


def _is_held_out(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def _sha256_column(text: Column, prefix: str) -> Column:
    return sha2(text, 256).alias(f"{prefix}_sha256")


def _array_size_column(array_col: Column | str, name: str) -> Column:
    return zeroifnull(array_size(array_col)).cast("bigint").alias(name)
