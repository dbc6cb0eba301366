"""Line-level deduplication across documents, using levelled sorted runs of line hashes.

Documents are processed in batches by descending id. Each batch is merge-anti-joined with the runs,
and the unmatched hashes form a new run, each with the id of the document that owns it. Occurrences
in any other document are duplicates. Only DataFrame functions are used.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from rankcast.llm.frames import (
    left_join_by_id,
    select_unambiguous_texts,
    join_group_totals,
    text_or_empty,
    get_unused_column_name,
)
from rankcast.llm.sorted_runs import HASH_COLUMNS, SortedRuns
from rankcast.session import materialize


def dedup_lines(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    fanout: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop lines shared by many documents, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that appears in at least ``min_documents`` documents is kept only in
    the document with the largest id, which retains every occurrence. ``batches`` and ``fanout``
    don't affect the result.

    A null or empty text counts as one empty line and is unchanged. Texts are not truncated.
    Duplicate rows count as one document and get the same result. Rows whose id is null or is shared
    with a different text are skipped and left unchanged. Empty input gives an empty result.
    Existing columns with the same names as the added ones are replaced.
    """
    texts = select_unambiguous_texts(docs, id_col, text_col)
    hashed = _hash_lines(texts, min_length).withColumn(
        "batch", _assign_batch(texts, batches)
    )
    lines = materialize(hashed, partition_by="batch")

    index = SortedRuns(docs.sparkSession, fanout=fanout)
    for batch in range(batches):
        index.add(_assign_line_owners(lines.filter(col("batch") == batch)))

    duplicates = join_group_totals(
        _filter_non_owner_lines(
            lines.drop("batch"), reduce(DataFrame.union, index.runs)
        ),
        HASH_COLUMNS,
        spread_by="id",
        having=f"others + 1 >= {min_documents:d}",
        others=count_distinct("id"),
    )
    return _remove_lines(docs, duplicates, id_col, text_col)


def drop_seen_lines(
    docs: DataFrame,
    index: SortedRuns,
    *,
    min_length: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate incrementally: add a batch to the index and drop lines owned by other documents.

    A line is kept only in the first batch that contains it, in the document with the largest id.
    Ids must not be reused across batches. Earlier texts aren't read and the runs aren't shuffled.
    Reprocessing a batch, for example after a restart, is idempotent. See ``dedup_lines`` for the
    added columns and the handling of nulls, duplicate rows and empty input.
    """
    lines = materialize(
        _hash_lines(select_unambiguous_texts(docs, id_col, text_col), min_length)
    )
    owners = materialize(_assign_line_owners(lines))
    index.add(owners)
    return _remove_lines(
        docs, _filter_non_owner_lines(lines, index.entries(owners)), id_col, text_col
    )


def _assign_line_owners(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*HASH_COLUMNS).agg(F.max("id").alias("owner"))


def _filter_non_owner_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    return lines.join(
        owners.withColumnRenamed("owner", "id"), [*HASH_COLUMNS, "id"], "anti"
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    line = col("line")
    # lower() is much faster than translate(), but it also lowercases non-ASCII letters.
    lowercased = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        texts.select("id", posexplode(split("text", "\n")).alias("position", "line"))
        .withColumn("line", btrim(line, lit(string.whitespace)))
        .filter(length(line) >= min_length)
        .withColumn("line", lowercased)
        .select(
            xxhash64(line).alias("high"),
            xxhash64(lit(1), line).alias("low"),
            "id",
            "position",
        )
    )


def _assign_batch(texts: DataFrame, batches: int) -> Column:
    """Bucket ids into batches of roughly equal size, with the largest ids in batch 0."""
    quantiles = [(batch + 1) / batches for batch in range(batches)]
    bounds = (
        texts.agg(percentile_approx("id", quantiles, 100 * batches)).first()[0] or []
    )
    return sum(((col("id") <= bound).cast("int") for bound in bounds[:-1]), lit(0))


def _remove_lines(
    docs: DataFrame, duplicates: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    lines_col = get_unused_column_name(docs, "lines")
    dropped_col = get_unused_column_name(docs, "dropped")
    dropped_positions = duplicates.groupBy(col("id").alias(id_col)).agg(
        collect_set("position").alias(dropped_col)
    )
    retained_positions = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_col
    )
    deduped_text = array_join(
        transform(retained_positions, lambda i: get(lines_col, i)), "\n"
    )
    return (
        left_join_by_id(docs, dropped_positions, id_col)
        .withColumn(lines_col, split(text_or_empty(text_col), "\n"))
        .withColumns(
            {
                text_col: when(isnull(dropped_col), col(text_col)).otherwise(
                    deduped_text
                ),
                "n_lines": size(lines_col).cast("bigint"),
                "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
            }
        )
        .drop(lines_col, dropped_col)
    )
