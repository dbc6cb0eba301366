"""DataFrame utilities shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    xxhash64,
)

from rankcast.session import materialize, get_shuffle_partitions
from rankcast.sources.folders import Folder

# Maximum number of ids to broadcast (16 MB).
BROADCAST_IDS = 2_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small for Spark to split."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size_bytes, _, _ = Folder(spark, data_dir).fingerprint("documents.parquet")
    cores = spark.sparkContext.defaultParallelism
    if size_bytes >= cores * (4 << 20):
        return docs
    num_partitions = min(cores, 1 + size_bytes // (1 << 19))
    return docs.repartition(num_partitions, "doc_id").sortWithinPartitions("doc_id")


def text_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, overwriting any columns with the same names."""
    temp_col = get_unused_column_name(rows, "fields")
    fields = {name: col(temp_col)[name] for name in field_names}
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def apply_preserving_columns(
    docs: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    input_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply ``step`` to ``input_cols`` and return exactly the columns of ``docs``.

    The remaining columns are passed through in a struct, so the step's output can't overwrite them.
    """
    quoted_cols = {
        name: col("`" + name.replace("`", "``") + "`") for name in docs.columns
    }
    passthrough = F.struct(
        *(column for name, column in quoted_cols.items() if name not in input_cols)
    )
    result = step(docs.select(*input_cols, passthrough.alias("others")))
    return result.select(
        *(
            col(name) if name in input_cols else col("others")[name].alias(name)
            for name in quoted_cols
        )
    )


def left_join_by_id(docs: DataFrame, lookup: DataFrame, id_col: str) -> DataFrame:
    """Left-join a lookup with at most one row per id, overwriting columns with the same names."""
    added_cols = [name for name in lookup.columns if name != id_col]
    return docs.drop(*added_cols).join(lookup, id_col, "left")


def filter_by_ids(docs: DataFrame, ids: DataFrame, id_col: str, how: str) -> DataFrame:
    """Semi- or anti-join with materialized ids, broadcasting small id sets to avoid a shuffle."""
    key_col = get_unused_column_name(docs, "listed")
    ids = ids.toDF(key_col)
    if ids.count() <= BROADCAST_IDS:
        ids = broadcast(ids)
    return docs.join(ids, col(id_col) == col(key_col), how)


def split_by_ids(
    docs: DataFrame, ids: DataFrame, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that match a materialized column of ids and rows that don't."""
    return filter_by_ids(docs, ids, id_col, "semi"), filter_by_ids(
        docs, ids, id_col, "anti"
    )


def resolve_duplicate_ids(
    docs: DataFrame, id_col: str, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``resolve`` only to rows with duplicate ids, to avoid shuffling the other rows."""
    counts = docs.select(col(id_col).alias("id")).groupBy("id").count()
    duplicate_ids = materialize(counts.filter("count > 1").drop("count"))
    if duplicate_ids.isEmpty():
        return docs
    duplicate_docs, unique_docs = split_by_ids(docs, duplicate_ids, id_col)
    return unique_docs.union(resolve(duplicate_docs))


def select_unambiguous_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one ``(id, text)`` per id with a single distinct text. Null text counts as empty."""

    def drop_conflicting_ids(rows: DataFrame) -> DataFrame:
        text_bounds = rows.groupBy("id").agg(
            F.min("text").alias("text"), F.max("text").alias("other")
        )
        return text_bounds.filter("text = other").drop("other")

    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    return resolve_duplicate_ids(
        texts.filter("id IS NOT NULL"), "id", drop_conflicting_ids
    )


def lottery(id_col: str) -> Column:
    """Hash the id to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit("lottery"), id_col), lit(1 << 52)) / (1 << 52)


def hash_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """Sample about ``size`` rows uniformly by id hash, independent of partitioning."""
    return rows.filter(lottery(id_col) < size / max(rows.count(), 1))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size is within the auto-broadcast threshold. No job is run."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column with as many values as there are shuffle partitions."""
    num_salts = min(get_shuffle_partitions(rows.sparkSession), 1 << 16)
    return rows.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(num_salts)).cast("int")
    )


def join_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over each row's group, keeping the groups that satisfy ``having``.

    Rows are salted by the column ``spread_by``, and aggregates are replicated only to the salts
    present in their group. This spreads a large group over all tasks without inflating small ones.
    ``rows`` is scanned twice.
    """
    rows = with_salt(rows, spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = (
        rows.groupBy(*keys)
        .agg(*agg_exprs, collect_set("salt").alias("salt"))
        .filter(having)
    )
    return rows.join(groups.withColumn("salt", explode("salt")), [*keys, "salt"]).drop(
        "salt"
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Inner- or left-join narrow rows to a lookup with unique keys, salting to handle key skew."""
    rows = with_salt(rows, spread_by)
    salted_lookup = rows.select(key, "salt").distinct().join(lookup, key)
    return rows.join(salted_lookup, [key, "salt"], how).drop("salt")
