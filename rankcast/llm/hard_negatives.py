"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Negatives that score as high as the positive are likely mislabelled, and those far below it give no
training signal, so only a score range below each positive is used. Both positives and negatives
are found by exact search of a GNAT index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    struct,
    transform,
)

from rankcast.llm.frames import resolve_duplicate_ids
from rankcast.llm.gnat import HIGHEST, LOWEST
from rankcast.llm.vector_index import QUERY_KEY, TreeShape, build_index, squared_norm
from rankcast.session import materialize, create_local_df

_TRIPLET_SCHEMA = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)

# Below this squared norm, inner products fit in 64 bits and vector components fit in 32 bits.
_NORM_LIMIT = 2.0**62


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    shape: TreeShape = TreeShape(),
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return one row per (anchor, positive, negative) triplet, with ids, scores and a ``rank``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its inner
    product with the anchor. Rows rank by descending score, then ascending id. An anchor's positives
    are the top ``positives`` other rows with the same integer label. Each positive is paired with
    the top ``negatives`` rows that have a different label and score within ``window_percent`` of
    the positive's score, bounds inclusive. A positive that scores below zero yields no triplets.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or
    if its scaled norm is 2^31 or more, where scores could overflow 64 bits. Shorter vectors,
    including empty ones, are zero-padded. Duplicate rows count once, and ids with conflicting rows
    are excluded. No other columns are returned, and empty input gives an empty result.
    """
    rows = _quantise_vectors(
        embeddings.select(id_col, label_col, vector_col, is_anchor), scale
    )
    rows = resolve_duplicate_ids(materialize(rows), "id", _drop_conflicting_ids)
    anchors = rows.filter("is_anchor").drop("is_anchor")
    if anchors.isEmpty():
        return create_local_df(embeddings.sparkSession, [], _TRIPLET_SCHEMA)
    index = build_index(rows.drop("is_anchor"), shape)

    unbounded_query_cols = {"tag": col("id"), "low": lit(LOWEST), "high": lit(HIGHEST)}
    pairs = index.search(
        anchors.withColumns(unbounded_query_cols), positives, same_label=True
    )
    pairs = materialize(
        pairs.selectExpr("id", "found_id AS tag", "score AS positive_score")
    )

    decimal_score = col("positive_score").cast("decimal(19, 0)")
    low, high = (decimal_score * percent / 100 for percent in window_percent)
    score_bounds = {"low": ceil(low).cast("bigint"), "high": floor(high).cast("bigint")}
    queries = pairs.withColumns(score_bounds).filter("low <= high").join(anchors, "id")
    hard_negatives = index.search(
        queries.drop("positive_score"), negatives, same_label=False
    )
    return hard_negatives.join(pairs, list(QUERY_KEY)).selectExpr(
        "id AS anchor_id",
        "tag AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Quantise vectors to integers and drop invalid rows.

    The norm check also rejects null and NaN components: a null component makes the norm null, and
    Spark orders NaN above every number.
    """
    scaled = transform("vector", lambda x: x.cast("double") * scale)
    quantised = transform(scaled, lambda x: floor(x))
    has_valid_norm = (squared_norm(scaled) < _NORM_LIMIT) & (
        squared_norm(quantised) < _NORM_LIMIT
    )
    return (
        rows.toDF("id", "label", "vector", "is_anchor")
        .filter(isnotnull("id") & isnotnull("label") & has_valid_norm)
        .select(
            col("id").cast("bigint"),
            col("label").cast("bigint"),
            quantised.cast("array<int>").alias("vector"),
            coalesce("is_anchor", lit(False)).alias("is_anchor"),
        )
    )


def _drop_conflicting_ids(rows: DataFrame) -> DataFrame:
    payload = struct("label", "vector", "is_anchor")
    min_max = rows.groupBy("id").agg(
        F.min(payload).alias("first"), F.max(payload).alias("last")
    )
    return min_max.filter("first = last").select("id", "first.*")
