"""Many-to-one joins against summary tables with one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

_MAX_PARTITIONS = 1_000_000
_MAX_PUSHDOWN_VALUES = 256


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary, letting Spark broadcast it if small and split skewed partitions otherwise.

    Adaptive query execution (AQE) won't split a skewed join that shares its partitioning with an
    upstream aggregate or a downstream operator, so partitioning is cleared before and after it.
    """
    return _clear_output_partitioning(
        df.join(_clear_output_partitioning(summary_df), list(join_keys), how)
    )


def join_within_group(
    group_cols: Sequence[str],
    df: DataFrame,
    summaries: Mapping[tuple[str, ...], DataFrame],
) -> DataFrame:
    """Left-join summaries in one shuffle by ``group_cols``, which their join keys must include.

    Unlike a join on the full key, this lets downstream windows within the group avoid another
    shuffle. Each group is processed by a single task, so no group may be large.
    """
    union_df = df.withColumn("_is_row", lit(True))
    for join_keys, summary_df in summaries.items():
        union_df = union_df.unionByName(
            summary_df.dropna(subset=list(join_keys)), allowMissingColumns=True
        )
    summary_exprs = {
        name: F.max(name).over(Window.partitionBy(*join_keys))
        for join_keys, summary_df in summaries.items()
        for name in summary_df.columns
        if name not in join_keys
    }
    return (
        union_df.repartition(*group_cols)
        .withColumns(summary_exprs)
        .filter("_is_row")
        .drop("_is_row")
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all of its columns.

    If the first key column has few distinct values, they are also pushed down as a scan filter.
    """
    leading_col = keys_df.columns[0]
    distinct_values = (
        keys_df.select(leading_col).distinct().limit(_MAX_PUSHDOWN_VALUES + 1).collect()
    )
    if len(distinct_values) <= _MAX_PUSHDOWN_VALUES:
        df = df.filter(col(leading_col).isin([value for (value,) in distinct_values]))
    return join_summary(df, keys_df, keys_df.columns, "semi").select(*df.columns)


def _clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without shuffling or merging partitions."""
    return df.coalesce(_MAX_PARTITIONS)
