"""Skew-aware aggregates and rankings within a group: by default, the field of cars in a race.

Regular groups use a single window. Groups that the boundary samples show to be too large for one
task get the same results from partial aggregates and running counts over blocks instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median, struct, when

from rankcast.functions.numbers import as_column
from rankcast.operators.blocks import (
    BoundarySamples,
    Timeline,
    draw_landmarks,
    find_skewed_keys,
    build_key_prefilter,
)
from rankcast.operators.history import HistoryWindow
from rankcast.racing import RACE_KEYS
from rankcast.session import materialize


class Fields:
    """Window operations per ``keys`` group. ``boundary_samples`` must include some key columns."""

    def __init__(
        self, boundary_samples: BoundarySamples, keys: Sequence[str] = RACE_KEYS
    ):
        self._keys = tuple(keys)
        self._window = Window.partitionBy(*keys)
        sampled_key_cols = [
            key for key in keys if boundary_samples and key in boundary_samples[0]
        ]
        skewed_keys = find_skewed_keys(boundary_samples, sampled_key_cols)
        self._is_crowded = (
            build_key_prefilter(sampled_key_cols, skewed_keys) if skewed_keys else None
        )

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str] = RACE_KEYS) -> "Fields":
        """Create an instance by sampling ``rows``, each identified by ``keys`` and ``driver``."""
        return cls(draw_landmarks(rows, (*keys, "driver")), keys)

    def with_aggregates(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add a column for each aggregate, computed over the row's group."""

        def handle_skew(skewed_df: DataFrame) -> DataFrame:
            agg_exprs = (
                aggregate.alias(name) for name, aggregate in aggregates.items()
            )
            return _null_safe_left_join(
                skewed_df, skewed_df.groupBy(*self._keys).agg(*agg_exprs), self._keys
            )

        window_exprs = {
            name: aggregate.over(self._window) for name, aggregate in aggregates.items()
        }
        return self._added(rows, window_exprs, handle_skew)

    def with_median(
        self, rows: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        """Add the group's exact median, averaging the two middle values for an even count."""

        def handle_skew(skewed_df: DataFrame) -> DataFrame:
            counts_df = self._levels(skewed_df, col(value_col))
            sizes_df = counts_df.groupBy(*self._keys).agg(F.sum("count").alias("_size"))
            middle_df = _null_safe_left_join(counts_df, sizes_df, self._keys).filter(
                "2 * _below <= _size AND _size <= 2 * (_below + count)"
            )
            medians_df = middle_df.groupBy(*self._keys).agg(
                avg("_level").alias(output_col)
            )
            return _null_safe_left_join(skewed_df, medians_df, self._keys)

        return self._added(
            rows, {output_col: median(value_col).over(self._window)}, handle_skew
        )

    def with_standing(
        self, rows: DataFrame, output_col: str, value_col: Column | str
    ) -> DataFrame:
        """Add the ascending rank within the group. Ties share a rank and null values get null."""
        value_col = as_column(value_col)

        def handle_skew(skewed_df: DataFrame) -> DataFrame:
            join_keys = (*self._keys, "_level")
            rank_expr = (col("_below") + 1).cast("int").alias(output_col)
            ranks_df = self._levels(skewed_df, value_col).select(*join_keys, rank_expr)
            return _null_safe_left_join(
                skewed_df.withColumn("_level", value_col), ranks_df, join_keys
            ).drop("_level")

        rank = F.rank().over(self._window.orderBy(value_col.asc_nulls_last()))
        return self._added(
            rows, {output_col: when(value_col.isNotNull(), rank)}, handle_skew
        )

    def with_order(
        self, rows: DataFrame, output_col: str, score_col: Column | str
    ) -> DataFrame:
        """Number each group's rows from 1 by ascending score, then driver. No score may be null."""

        def handle_skew(skewed_df: DataFrame) -> DataFrame:
            scored_df = skewed_df.withColumn("_score", as_column(score_col))
            history = HistoryWindow(
                scored_df, Timeline(self._keys, ("_score", "driver"))
            )
            return history.with_columns(
                **{output_col: (history.count() + 1).cast("int")}
            ).drop("_score")

        row_number = F.row_number().over(self._window.orderBy(score_col, "driver"))
        return self._added(rows, {output_col: row_number}, handle_skew)

    def _added(
        self,
        rows: DataFrame,
        window_exprs: dict[str, Column],
        handle_skew: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self._is_crowded is None:
            return rows.withColumns(window_exprs)
        rows = materialize(rows)
        non_skewed_df = rows.filter(~self._is_crowded.eqNullSafe(True)).withColumns(
            window_exprs
        )
        return non_skewed_df.unionByName(handle_skew(rows.filter(self._is_crowded)))

    def _levels(self, rows: DataFrame, value_col: Column) -> DataFrame:
        """Count each group's rows equal to (``count``) and less than (``_below``) each value."""
        counts_df = (
            rows.groupBy(*self._keys, value_col.alias("_level"))
            .count()
            .dropna(subset="_level")
        )
        history = HistoryWindow(counts_df, Timeline(self._keys, ("_level",)))
        return history.with_columns(_below=history.sum("count"))


def _null_safe_left_join(
    rows: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join with null keys treated as equal, consistent with window partitioning."""
    key_struct = struct(*join_keys)
    keyed_df = right_df.withColumn("_key", key_struct).drop(*join_keys)
    return (
        rows.withColumn("_key", key_struct).join(keyed_df, "_key", "left").drop("_key")
    )
