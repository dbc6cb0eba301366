"""Exact prefix filter that finds candidate pairs of similar documents by their rarest shingles.

Shingles are ordered by ascending frequency, and each repeat within a text counts as a distinct
shingle. Similar documents overlap enough that their first shared shingle must be in both prefixes.
A passage common to many documents sorts last, so it generates no candidate pairs.

Variants of the same text pass this filter even when they fall just below the threshold. Parity
bitmaps prune those pairs: their Hamming distance is a lower bound on the differing shingles.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from rankcast.llm.batches import map_chunks
from rankcast.llm.darts import build_shingle_sets
from rankcast.llm.frames import join_group_totals, skew_join
from rankcast.session import materialize

# Prevents rounding error from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-9

# Parity bitmap columns, 64 bits each. Every shingle flips one bit in one column.
_PARITIES = [f"parity_{i}" for i in range(16)]

# Approximate maximum number of rows per join key (shingle and block) on each side of the join.
BLOCK_ROWS = 2048


class _JoinSide(NamedTuple):
    rows: DataFrame
    per_shingle: Column


def find_candidate_pairs(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Materialize cross-cluster candidate id pairs, including all that meet the threshold.

    ``docs`` has ``id``, ``text`` and the ``root`` of each document's current cluster. Members of a
    shingle's largest cluster are never paired with each other, even within the join. The remaining
    rows are joined in blocks, so no single task receives all rows of a hot shingle.
    """
    threshold -= _TOLERANCE
    prefixes = materialize(_extract_prefix_shingles(docs, width, threshold))
    prefixes = materialize(
        skew_join(
            prefixes, _aggregate_shingle_stats(prefixes), "shingle", spread_by="id"
        )
    )
    other_clusters = prefixes.filter("root != largest")
    largest_cluster = prefixes.filter("root = largest")
    pairs_from_others = _pairs(
        _JoinSide(other_clusters.filter("leads"), col("leading_outside")),
        _JoinSide(prefixes, expr("holding_inside + holding_outside")),
        threshold,
    )
    pairs_from_largest = _pairs(
        _JoinSide(largest_cluster.filter("leads"), col("leading_inside")),
        _JoinSide(other_clusters, col("holding_outside")),
        threshold,
    )
    return materialize(pairs_from_others.union(pairs_from_largest).distinct())


def _extract_prefix_shingles(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the shingles that could be a document's first match with one in another cluster.

    ``reach`` counts a shingle and all later ones, an upper bound on the pair's overlap. ``leads``
    is true if that bound is high enough even when the other document is the larger one.
    ``private`` counts the shingles unique to the document; the parity columns cover the rest.
    """

    def explode_shingles(chunks: Iterator[list]) -> Iterator[tuple]:
        for texts, ids, roots in chunks:
            shingles = build_shingle_sets(texts, width)
            doc_idx, hashes, _ = shingles.columns()
            doc_columns = (ids, roots, shingles.masses.astype(np.int64))
            yield *(np.take(values, doc_idx) for values in doc_columns), hashes.view(
                np.int64
            )

    schema = "id bigint, root bigint, size bigint, shingle bigint"
    shared_shingles = join_group_totals(
        materialize(map_chunks(docs, "text", schema, explode_shingles, "id", "root")),
        ["shingle"],
        spread_by="id",
        having="holders > 1",
        holders=count("*"),
        is_mixed=F.min("root") != F.max("root"),
    )
    frequency_window = Window.partitionBy("id").orderBy(
        desc("holders"), desc("shingle")
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    derived_cols = {
        "reach": row_number().over(frequency_window),
        "private": col("size") - count("*").over(doc_window),
    }
    parity_idx = f"pmod(shingle >> 6, {len(_PARITIES)})"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    for i, name in enumerate(_PARITIES):
        derived_cols[name] = bit_xor(
            expr(f"if({parity_idx} = {i}, {bit_mask}, 0L)")
        ).over(doc_window)
    in_short_prefix = col("reach") >= 2 * threshold / (1 + threshold) * col("size")
    return (
        shared_shingles.withColumns(derived_cols)
        .filter(col("is_mixed") & (col("reach") >= threshold * col("size")))
        .select(
            "shingle",
            "id",
            "root",
            "size",
            *derived_cols,
            in_short_prefix.alias("leads"),
        )
    )


def _aggregate_shingle_stats(prefixes: DataFrame) -> DataFrame:
    """Find each shingle's ``largest`` cluster and count rows and ``leads`` in and outside it."""
    cluster_counts = prefixes.groupBy("shingle", "root").agg(
        count("*").alias("holding"), count_if("leads").alias("leading")
    )
    largest = F.max(struct("holding", "root", "leading"))
    return (
        cluster_counts.groupBy("shingle")
        .agg(
            largest["root"].alias("largest"),
            largest["holding"].alias("holding_inside"),
            largest["leading"].alias("leading_inside"),
            (F.sum("holding") - largest["holding"]).alias("holding_outside"),
            (F.sum("leading") - largest["leading"]).alias("leading_outside"),
        )
        .filter("holding_outside > 0 AND leading_inside + leading_outside > 0")
    )


def _pairs(smaller: _JoinSide, larger: _JoinSide, threshold: float) -> DataFrame:
    min_overlap_ratio = threshold / (1 + threshold)
    total_size = expr("a.size + b.size")
    hamming_terms = (f"bit_count(a.{name} ^ b.{name})" for name in _PARITIES)
    min_differences = expr(" + ".join(["a.private", "b.private", *hamming_terms]))
    return (
        _replicate_for_block_join(smaller, larger, "down", "across")
        .alias("a")
        .join(
            _replicate_for_block_join(larger, smaller, "across", "down").alias("b"),
            ["shingle", "down", "across"],
        )
        .filter(
            "a.root != b.root AND (a.size < b.size OR a.size = b.size AND a.id < b.id)"
        )
        .filter(least("a.reach", "b.reach") >= min_overlap_ratio * total_size)
        .filter(min_differences <= (1 - 2 * min_overlap_ratio) * total_size)
        .selectExpr("a.id AS smaller", "b.id AS larger")
    )


def _replicate_for_block_join(
    current: _JoinSide, other: _JoinSide, block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each shingle's rows into blocks and replicate them for every block of the other side."""
    max_block, other_max_block = (
        floor(side.per_shingle / BLOCK_ROWS) for side in (current, other)
    )
    return (
        current.rows.filter(other.per_shingle > 0)
        .withColumn(block_col, pmod(xxhash64("id"), max_block + 1))
        .withColumn(other_block_col, explode(sequence(lit(0), other_max_block)))
    )
