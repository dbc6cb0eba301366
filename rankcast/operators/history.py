"""Skew-aware window functions over the preceding rows of a driver, team or league.

A standard window sends all rows of a key to one task. ``HistoryWindow`` splits skewed keys into
blocks instead. Each block receives a few overlap rows and the running totals from earlier blocks,
so results match a standard window regardless of the boundaries. Other keys use a standard window.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from rankcast.operators.blocks import (
    BLOCK_COLUMN,
    TimelineBlocks,
    BoundarySamples,
    Timeline,
    draw_landmarks,
)
from rankcast.session import materialize

_OVERLAP_COLUMN = "_borrowed"


def decay_lookback_rows(span: float) -> int:
    """Return the row count beyond which exponential weights are negligible at double precision."""
    return math.ceil(-56 / math.log2(decay_rate(span)))


def decay_rate(span: float) -> float:
    """Return the per-row decay factor of an exponentially weighted mean with the given span."""
    if span <= 1:
        raise ValueError("span must be greater than 1")
    return (span - 1) / (span + 1)


class HistoryWindow:
    """Window functions over the rows strictly preceding each row of a timeline.

    The methods return column expressions that can be combined and passed to ``with_columns``::

        history = HistoryWindow(starts_df, Timeline(("driver",), ("season", "round")))
        history.with_columns(form=history.mean("finish_position", last=5))

    ``last`` limits the frame to that many preceding rows. Nulls count toward the frame size but are
    ignored by the aggregate.
    """

    def __init__(
        self,
        rows: DataFrame,
        timeline: Timeline,
        boundary_samples: BoundarySamples | None = None,
    ):
        if boundary_samples is None:
            boundary_samples = draw_landmarks(rows, timeline.columns)
        self._rows = rows
        self._timeline = timeline
        self._blocks = TimelineBlocks(timeline, boundary_samples)
        self._partition = (
            (*timeline.keys, BLOCK_COLUMN) if self._blocks else timeline.keys
        )
        self._window = Window.partitionBy(*self._partition).orderBy(*timeline.order)
        self._reach = 0
        self._borrowed_columns: set[str] = set()
        self._totals: dict[str, Column] = {}
        self._helpers: dict[str, Column] = {}

    def previous(self, column: str) -> Column:
        self._borrow(column, 1)
        return F.lag(column).over(self._window)

    def count(self, column: str | None = None) -> Column:
        """Count the preceding rows, or only those where ``column`` is non-null if it is given."""
        return self._running(F.count, col(column) if column else lit(1))

    def sum(self, column: str, last: int | None = None) -> Column:
        """Return the sum over preceding rows, or 0 if there are no non-null values."""
        if last is None:
            return self._running(F.sum, col(column))
        return coalesce(F.sum(column).over(self._recent(column, last)), lit(0))

    def mean(self, column: str, last: int | None = None) -> Column:
        """Return the mean over preceding rows, or null if there are no non-null values."""
        if last is None:
            return try_divide(self.sum(column), self.count(column))
        return avg(column).over(self._recent(column, last))

    def decayed_mean(self, column: str, span: float) -> Column:
        """Return the exponentially weighted mean of all preceding rows, exact to double precision.

        Each row first sums a short chunk of preceding rows, then combines those partial sums. A
        100-row lookback thus needs only 20 terms, and weights can't overflow in a long history.
        """
        rate = decay_rate(span)
        chunk_size = math.ceil(math.sqrt(decay_lookback_rows(span)))
        self._borrow(column, chunk_size**2)
        weighted_sums = []
        for value_sql in (
            f"coalesce(double(`{column}`), 0D)",
            f"double(`{column}` IS NOT NULL)",
        ):
            chunk_sum_col = f"_stretch_{len(self._helpers)}"
            self._helpers[chunk_sum_col] = self._decayed_sum(
                value_sql, rate, range(1, chunk_size + 1)
            )
            weighted_sums.append(
                self._decayed_sum(
                    chunk_sum_col, rate, range(0, chunk_size**2, chunk_size)
                )
            )
        return try_divide(*weighted_sums)

    def with_columns(self, **columns: Column) -> DataFrame:
        """Return the input DataFrame with ``columns`` added."""
        rows = self._in_blocks() if self._blocks else self._rows
        if self._helpers:
            rows = rows.withColumns(self._helpers)
        rows = rows.withColumns(columns)
        if self._blocks:
            rows = rows.filter(~col(_OVERLAP_COLUMN)).drop(
                BLOCK_COLUMN, _OVERLAP_COLUMN, *self._totals
            )
        return rows.drop(*self._helpers)

    def _in_blocks(self) -> DataFrame:
        # Materialize, as the input is read up to three times and history windows are often chained.
        materialized_df = materialize(self._rows)
        rows = self._blocks.assign(materialized_df).withColumn(
            _OVERLAP_COLUMN, lit(False)
        )
        skewed_df = self._blocks.of_large_keys(materialized_df)
        if self._totals:
            # Safe to broadcast: one row per block, and the sample count bounds the block count.
            rows = rows.join(
                broadcast(self._opening_totals(skewed_df)), BLOCK_COLUMN, "left"
            )
        if self._reach:
            rows = rows.unionByName(
                self._borrowed_rows(skewed_df), allowMissingColumns=True
            )
        return rows

    def _decayed_sum(self, value_sql: str, rate: float, lags: range) -> Column:
        partition_clause = (
            f"PARTITION BY {_format_column_list(self._partition)}"
            if self._partition
            else ""
        )
        over_clause = f"OVER ({partition_clause} ORDER BY {_format_column_list(self._timeline.order)})"
        terms = (
            f"{rate**lag!r}D * lag({value_sql}, {lag}, 0D) {over_clause}"
            for lag in lags
        )
        return expr(" + ".join(terms))

    def _borrow(self, column: str, rows: int) -> None:
        self._borrowed_columns.add(column)
        self._reach = max(self._reach, rows)

    def _recent(self, column: str, rows: int) -> WindowSpec:
        self._borrow(column, rows)
        return self._window.rowsBetween(-rows, -1)

    def _running(self, agg_func: Callable[[Column], Column], value: Column) -> Column:
        preceding_window = self._window.rowsBetween(Window.unboundedPreceding, -1)
        if not self._blocks:
            return coalesce(agg_func(value).over(preceding_window), lit(0))
        prefix_sum_col = f"_opening_{len(self._totals)}"
        self._totals[prefix_sum_col] = agg_func(value)
        # Exclude overlap rows, which are already counted in the prefix sum.
        in_block_total = agg_func(when(~col(_OVERLAP_COLUMN), value)).over(
            preceding_window
        )
        return coalesce(prefix_sum_col, lit(0)) + coalesce(in_block_total, lit(0))

    def _opening_totals(self, skewed_df: DataFrame) -> DataFrame:
        """Compute each block's prefix sums over all preceding blocks of the same key."""
        keys = self._timeline.keys
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            skewed_df.groupBy(*keys, BLOCK_COLUMN)
            .agg(*(total.alias(name) for name, total in self._totals.items()))
            .select(
                BLOCK_COLUMN,
                *(
                    F.sum(name).over(preceding_window).alias(name)
                    for name in self._totals
                ),
            )
        )

    def _borrowed_rows(self, skewed_df: DataFrame) -> DataFrame:
        """Replicate each block's trailing rows to the later blocks whose lookback includes them."""
        timeline = self._timeline
        columns = [
            *timeline.columns,
            *sorted(self._borrowed_columns - set(timeline.columns)),
        ]
        descending_window = Window.partitionBy(BLOCK_COLUMN).orderBy(
            *map(desc, timeline.order)
        )
        numbered_df = skewed_df.select(
            *columns,
            BLOCK_COLUMN,
            row_number().over(descending_window).alias("_from_end"),
        )
        tail_df = numbered_df.filter(col("_from_end") <= self._reach)
        following_window = (
            Window.partitionBy(*timeline.keys)
            .orderBy(*timeline.order)
            .rowsBetween(1, self._reach)
        )
        target_blocks = array_remove(
            collect_set(BLOCK_COLUMN).over(following_window), col(BLOCK_COLUMN)
        )
        return tail_df.withColumn("_readers", target_blocks).select(
            *columns,
            explode("_readers").alias(BLOCK_COLUMN),
            lit(True).alias(_OVERLAP_COLUMN),
        )


def _format_column_list(names: tuple[str, ...]) -> str:
    return ", ".join(f"`{name}`" for name in names)
