"""Unshuffled folds for cross-validation."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from rankcast.operators.blocks import (
    BLOCK_COLUMN,
    TimelineBlocks,
    Timeline,
    draw_landmarks,
)
from rankcast.session import get_shuffle_partitions

FOLDS = 5
RACE_ORDER = ("season", "round", "league_id", "driver")

_SAMPLES_PER_PARTITION = 32


def with_folds(
    df: DataFrame, num_folds: int = FOLDS, order: Sequence[str] = RACE_ORDER
) -> DataFrame:
    """Add zero-based ``row_index`` and ``fold`` columns, with folds contiguous in ``order``.

    If the rows don't divide evenly, the first folds get one extra row. This is equivalent to
    ``ntile``, but numbers rows per block to avoid shuffling them into a single partition. ``df``
    is scanned three times, so pass a materialized DataFrame.
    """
    max_samples = _SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    boundary_samples = draw_landmarks(df, order, spacing=16, at_most=max_samples)
    assigned_df = TimelineBlocks(Timeline((), tuple(order)), boundary_samples).assign(
        df
    )

    block_sizes = dict(assigned_df.groupBy(BLOCK_COLUMN).count().collect())
    ordered_sizes = (
        block_sizes.get(block_id, 0)
        for block_id in range(max(block_sizes, default=0) + 1)
    )
    *offsets, total_rows = accumulate(ordered_sizes, initial=0)
    offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{BLOCK_COLUMN}]"
    )
    index_in_block = (
        row_number().over(Window.partitionBy(BLOCK_COLUMN).orderBy(*order)) - 1
    )
    indexed_df = assigned_df.withColumn("row_index", offset + index_in_block).drop(
        BLOCK_COLUMN
    )

    fold_size, remainder = divmod(total_rows, num_folds)
    fold_starts = [
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    ]
    boundary_flags = [(col("row_index") >= start).cast("int") for start in fold_starts]
    return indexed_df.withColumn("fold", sum(boundary_flags, lit(0)))
