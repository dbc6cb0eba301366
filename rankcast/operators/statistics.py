"""Distribution and correlation statistics, each aggregated into a small summary DataFrame."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    covar_pop,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    regr_intercept,
    regr_slope,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from rankcast.functions.numbers import snap_to_zero
from rankcast.operators.joins import join_summary


def compute_histogram(
    df: DataFrame, value_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count the integers in ``value_col`` in equal-width bins between the minimum and maximum.

    Returns ``bin`` (1-based), ``bin_start``, ``bin_end``, ``row_count`` and ``mean``. Empty bins
    are included, and the last bin includes its upper edge.
    """
    counts = _value_counts(df, value_col, by)
    # Double the axis so its bounds stay integers when a zero-width range is padded by 0.5 per side.
    padding = (F.min("value") == F.max("value")).cast("int")
    axis = struct(
        (2 * F.min("value") - padding).alias("start"),
        (2 * (F.max("value") - F.min("value") + padding)).alias("length"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean"),
    )
    axes = counts.groupBy(*by).agg(axis.alias("axis"))
    counts = (
        join_summary(counts, axes, by)
        if by
        else counts.withColumn("axis", axes.scalar())
    )
    bin_number = expr(
        f"int(least((2 * value - axis.start) * {num_bins} div axis.length + 1, {num_bins}))"
    )
    all_bins = _numbered(axes.filter("axis.start IS NOT NULL"), "bin", 1, num_bins)

    def bin_edge(index: Column) -> Column:
        return (col("axis.start") * num_bins + index * col("axis.length")) / (
            2 * num_bins
        )

    return (
        counts.select(*by, bin_number.alias("bin"), "count")
        .unionByName(all_bins.withColumn("count", lit(0)), allowMissingColumns=True)
        .groupBy(*by, "bin")
        .agg(F.sum("count").alias("row_count"), F.max("axis").alias("axis"))
        .select(
            *by,
            "bin",
            bin_edge(col("bin") - 1).alias("bin_start"),
            bin_edge(col("bin")).alias("bin_end"),
            "row_count",
            "axis.mean",
        )
    )


def estimate_density(
    df: DataFrame, position_col: str, num_points: int, num_bins: int
) -> DataFrame:
    """Estimate the Gaussian kernel density of ``position_col``, using Scott's bandwidth rule.

    Returns ``point`` (0-based), ``x``, ``density`` and ``height``, the density scaled to overlay a
    histogram with ``num_bins`` bins. The result is empty for fewer than two distinct positions.
    """

    def weighted_sum(term_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            "tallies",
            lit(0.0),
            lambda acc, entry: acc + entry["count"] * term_fn(entry.value),
        )

    def gaussian_kernel(value: Column) -> Column:
        return exp(-(((col("x") - value) / col("bandwidth")) ** 2) / 2)

    # Positions are within [-1000, 1000], so the collected array has at most 2,001 entries.
    summary = _value_counts(df, position_col).agg(
        sort_array(collect_list(struct("value", "count"))).alias("tallies"),
        F.min("value").alias("low"),
        (F.max("value") - F.min("value")).alias("extent"),
        (F.sum(col("value") * col("count")) / F.sum("count")).alias("mean"),
        F.sum("count").alias("count"),
    )
    count, extent = col("count"), col("extent")
    stddev = sqrt(weighted_sum(lambda value: (value - col("mean")) ** 2) / (count - 1))
    normalizer = count * col("bandwidth") * math.sqrt(2 * math.pi)
    curve = (
        _numbered(summary.filter(extent > 0), "point", 0, num_points - 1)
        .withColumn("bandwidth", stddev * count**-0.2)
        .withColumn("x", col("low") + col("point") * extent / (num_points - 1))
        .withColumn("density", weighted_sum(gaussian_kernel) / normalizer)
    )
    return curve.select(
        "point",
        "x",
        snap_to_zero("density", 1e-12).alias("density"),
        snap_to_zero(col("density") * count * extent / num_bins, 1e-12).alias("height"),
    )


def fit_trend_line(
    df: DataFrame, x_col: str, y_col: str, x_min: float, x_max: float, num_points: int
) -> DataFrame:
    """Fit a least-squares line of ``y_col`` on ``x_col`` and evaluate it at evenly spaced points.

    Returns ``point`` (0-based), ``x``, ``fitted``, ``slope`` and ``intercept``. The last three are
    null if ``x_col`` is constant.
    """
    has_variance = F.max(x_col) > F.min(x_col)
    coefficients = df.agg(
        when(has_variance, regr_slope(y_col, x_col)).alias("slope"),
        when(has_variance, regr_intercept(y_col, x_col)).alias("intercept"),
    )
    x_value = x_min + (x_max - x_min) * col("point") / (num_points - 1)
    fitted = col("intercept") + col("slope") * x_value
    return _numbered(coefficients, "point", 0, num_points - 1).select(
        "point", x_value.alias("x"), fitted.alias("fitted"), "slope", "intercept"
    )


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in one pass, dropping nulls pairwise.

    Returns ``column_a``, ``column_b``, ``pair_rows`` and ``correlation``, which is null if either
    column is constant.
    """
    pair_structs = ", ".join(
        f"struct(double(`{a}`) AS a, double(`{b}`) AS b)" for a, b in pairs
    )
    observations = (
        df.selectExpr(f"posexplode(array({pair_structs})) AS (pair, values)")
        .select("pair", "values.*")
        .dropna()
    )
    all_pairs = df.sparkSession.range(0, len(pairs), 1, 1).selectExpr("int(id) AS pair")
    stddev_product = stddev_pop("a") * stddev_pop("b")
    pearson = when(
        _has_variance("a") & _has_variance("b"),
        try_divide(covar_pop("a", "b"), stddev_product),
    )
    a_cols, b_cols = map(list, zip(*pairs))
    return (
        observations.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("pair")
        .agg(F.count("a").alias("pair_rows"), pearson.alias("correlation"))
        .select(
            get(lit(a_cols), "pair").alias("column_a"),
            get(lit(b_cols), "pair").alias("column_b"),
            "pair_rows",
            "correlation",
        )
    )


def summarize_missing_values(df: DataFrame) -> DataFrame:
    """Return ``cells``, ``missing`` and ``missing_share`` per column, plus a ``total`` row."""
    counts = df.agg(
        F.count("*").alias("cells"),
        array(*(_count_missing(name, dtype) for name, dtype in df.dtypes)).alias(
            "missing"
        ),
    )
    total_missing = aggregate(
        "missing", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    num_cols = len(df.columns)
    summary_rows = arrays_zip(
        lit([*df.columns, "total"]),
        array_append(array_repeat("cells", num_cols), col("cells") * num_cols),
        array_append("missing", total_missing),
    )
    summary = counts.select(inline(summary_rows)).toDF(
        "column_name", "cells", "missing"
    )
    return summary.withColumn("missing_share", try_divide("missing", "cells"))


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return a percentile ``estimate`` per group, ``feature`` and ``pct`` (rank error <= 0.05%)."""
    estimates = percentile_approx("value", [pct / 100 for pct in percentiles], 2000)
    quantiles = (
        df.unpivot(list(by), list(columns), "feature", "value")
        .dropna(subset="value")
        .groupBy(*by, "feature")
        .agg(F.count("*").alias("value_rows"), estimates.alias("estimates"))
    )
    estimates_by_pct = map_from_arrays(lit(list(percentiles)), "estimates")
    return quantiles.select(
        "*", explode(estimates_by_pct).alias("pct", "estimate")
    ).select(*by, "feature", "pct", "value_rows", "estimate")


def _value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    values = df.select(*by, col(value_col).cast("bigint").alias("value")).dropna()
    return values.groupBy(*by, "value").count()


def _numbered(df: DataFrame, col_name: str, first: int, last: int) -> DataFrame:
    return df.withColumn(col_name, explode(sequence(lit(first), lit(last))))


def _has_variance(col_name: str) -> Column:
    """Check whether a group's values differ by more than floating-point rounding error."""
    return F.max(col_name) - F.min(col_name) > 1e-12 * F.abs(F.max(col_name))


def _count_missing(col_name: str, dtype: str) -> Column:
    nan_clause = f" OR isnan(`{col_name}`)" if dtype in ("float", "double") else ""
    return expr(f"count_if(`{col_name}` IS NULL{nan_clause})")
