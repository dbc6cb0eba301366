"""Near-duplicate document clustering using LSH banding of DartMinHash signatures.

Two documents match if the weighted Jaccard similarity of their word shingles is at least the
threshold, and a cluster is a connected component of matches. Every match is verified on the full
texts. Buckets are never capped or expanded into all pairs:

1. Documents with identical shingles are deduplicated, keeping the smallest id.
2. Each member of an LSH bucket is compared with the bucket's most central member.
3. If a bucket's other members still span several clusters, an exact prefix filter finds the few
   remaining candidate pairs among them, and those are verified too.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, min_by, struct, to_json

from rankcast.llm.batches import annotate, map_chunks
from rankcast.llm.components import connected_components, with_roots
from rankcast.llm.darts import (
    compute_dart_signatures,
    compute_weighted_jaccard,
    build_shingle_sets,
)
from rankcast.llm.frames import (
    filter_by_ids,
    select_unambiguous_texts,
    join_group_totals,
    skew_join,
    resolve_duplicate_ids,
)
from rankcast.llm.prefix_filter import find_candidate_pairs
from rankcast.llm.words import GOLDEN_RATIO_64, to_list_array, mix64
from rankcast.session import materialize

# Small chunks keep DartMinHash's many temporary arrays in the CPU cache.
_CHUNK_BYTES = 1 << 17


def near_duplicate_classes(
    docs: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return each row's id and ``class_id``, the smallest id in its cluster.

    See ``find_near_duplicates`` for options.
    """
    return with_roots(
        docs.select(id_col),
        find_near_duplicates(docs, id_col, **options),
        id_col,
        "class_id",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each cluster. See ``find_near_duplicates`` for options.

    Among rows with the same id and text, the one whose JSON serialization sorts first is kept. All
    columns are returned unchanged, regardless of their names.
    """

    def deduplicate_rows(df: DataFrame) -> DataFrame:
        keyed = df.select(
            struct(id_col, text_col).alias("key"), struct("*").alias("row")
        )
        first_row = min_by("row", to_json("row")).alias("row")
        return keyed.groupBy("key").agg(first_row).select("row.*")

    duplicate_ids = find_near_duplicates(docs, id_col, text_col, **options).select("id")
    return filter_by_ids(
        resolve_duplicate_ids(docs, id_col, deduplicate_rows),
        duplicate_ids,
        id_col,
        "anti",
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    threshold: float = 0.8,
    width: int = 5,
    bands: int = 25,
    band_size: int = 5,
) -> DataFrame:
    """Return ``(id, root)`` for each non-root document, where ``root`` is its cluster's minimum id.

    Shingles are ``width`` words, split on ASCII whitespace with A-Z lowercased, and weighted by
    count. With the default bands, a pair at exactly 0.8 shares a bucket 99.995% of the time.

    A text shorter than ``width`` words only matches texts with the same words, so null, empty and
    blank texts form one cluster. Texts are never truncated. Duplicate rows count as one document.
    Rows whose id is null or maps to several texts match nothing. Empty input returns no rows.
    """
    docs = select_unambiguous_texts(docs, id_col, text_col)
    sketches = materialize(_compute_sketches(docs, width, bands, band_size))
    hash_cols = ["high", "low"]
    exact_matches = join_group_totals(
        sketches.drop("buckets"),
        hash_cols,
        spread_by="id",
        having="root < last",
        root=F.min("id"),
        last=F.max("id"),
    )
    exact_duplicates = materialize(
        exact_matches.filter("id != root").select("id", "root")
    )

    unique_sketches = filter_by_ids(
        sketches, exact_duplicates.select("id"), "id", "anti"
    )
    members = materialize(_get_bucket_members(unique_sketches))
    centre_pairs = materialize(members.select("id", "centre").distinct())
    candidate_ids = (
        centre_pairs.select("id").union(centre_pairs.select("centre")).distinct()
    )
    texts = materialize(filter_by_ids(docs, candidate_ids, "id", "semi"))
    components = connected_components(_confirmed(centre_pairs, texts, width, threshold))

    unresolved = join_group_totals(
        with_roots(members, components, "id", "root"),
        ["bucket"],
        spread_by="id",
        having="is_mixed",
        is_mixed=F.min("root") != F.max("root"),
    )
    unresolved = unresolved.select("id", "root").distinct().join(texts, "id")
    prefix_pairs = find_candidate_pairs(unresolved, width, threshold)
    components = connected_components(
        _confirmed(prefix_pairs, texts, width, threshold), components
    )
    exact_duplicates = with_roots(
        exact_duplicates, components, "root", "root", spread_by="id"
    )
    return materialize(components.unionByName(exact_duplicates))


def _compute_sketches(
    docs: DataFrame, width: int, bands: int, band_size: int
) -> DataFrame:
    """Compute a 128-bit hash of each document's shingles and one LSH bucket per signature band."""

    def sketch_batch(texts: Sequence[bytes]) -> tuple:
        shingles = build_shingle_sets(texts, width)
        signatures = compute_dart_signatures(shingles, bands * band_size)
        salted = mix64(
            signatures + np.arange(bands * band_size, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        buckets = salted.reshape(-1, band_size).sum(1).view(np.int64)
        high = mix64(
            shingles.elements + shingles.weights.view(np.uint64) * GOLDEN_RATIO_64
        )
        hash_halves = (
            np.add.reduceat(half, shingles.offsets[:-1]) for half in (high, mix64(high))
        )
        offsets = np.arange(len(texts) + 1) * bands
        return *(half.view(np.int64) for half in hash_halves), to_list_array(
            offsets, buckets
        )

    schema = "high bigint, low bigint, buckets array<bigint>"
    return annotate(docs, "text", schema, sketch_batch, chunk_bytes=_CHUNK_BYTES).drop(
        "text"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, id, centre)`` for every bucket member except the centre.

    The centre is the member whose shared buckets have the largest total size across all bands.
    """
    buckets = sketches.select("id", explode("buckets").alias("bucket"))
    shared_buckets = join_group_totals(
        buckets, ["bucket"], spread_by="id", having="size > 1", size=count("*")
    )
    centrality = F.sum("size").over(Window.partitionBy("id"))
    shared_buckets = materialize(
        shared_buckets.select("bucket", "id", centrality.alias("company"))
    )
    centre = F.max(struct("company", "id"))["id"]
    members = join_group_totals(
        shared_buckets, ["bucket"], spread_by="id", centre=centre
    )
    return members.select("bucket", "id", "centre").filter("id != centre")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Materialize the pairs whose weighted Jaccard similarity is at least ``threshold``.

    The second id may appear in many pairs, so it is treated as a skewed join key.
    """

    def compute_similarities(chunks: Iterator[list]) -> Iterator[tuple]:
        for left_texts, right_texts, ids, other_ids in chunks:
            yield ids, other_ids, compute_weighted_jaccard(
                left_texts, right_texts, width
            )

    other_texts = texts.selectExpr("id AS other", "binary(text) AS other_text")
    joined = skew_join(pairs.toDF("id", "other"), other_texts, "other", spread_by="id")
    schema = "id bigint, other bigint, similarity double"
    input_cols = ("other_text", "id", "other")
    scored = map_chunks(
        joined.join(texts, "id"), "text", schema, compute_similarities, *input_cols
    )
    return materialize(scored.filter(col("similarity") >= threshold).drop("similarity"))
