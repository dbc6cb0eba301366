"""Rank model scores into predicted finishing positions and compute error metrics.

Inputs are in long format: one row per finisher and ``model``, with the model's ``score`` and the
``finish_position``. Predictions are ranked among these rows only; actual positions aren't reranked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    row_number,
    stddev_pop,
    when,
)

from rankcast.functions.numbers import as_column
from rankcast.operators.blocks import BoundarySamples
from rankcast.operators.fields import Fields
from rankcast.operators.statistics import compute_histogram
from rankcast.racing import LABEL, RACE_KEYS, START_KEYS

ERROR_BINS = 30


def mae(
    prediction: Column | str, label: str = LABEL, where: Column | None = None
) -> Column:
    """Return an unweighted mean absolute error aggregate, optionally filtered by ``where``."""
    abs_error = F.abs(as_column(prediction) - col(label))
    return avg(abs_error if where is None else when(where, abs_error))


def row_number_by(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based row number. Intended for aggregated report rows, such as one per model."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def unpivot_scores(
    predictions_df: DataFrame, model_columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot scores to long format. ``model_columns`` maps model names to their score columns."""
    score_cols = [
        col(column).cast("double").alias(name) for name, column in model_columns.items()
    ]
    return predictions_df.unpivot(
        [*START_KEYS, "grid_position", LABEL], score_cols, "model", "score"
    )


def with_rank_errors(
    scored_df: DataFrame, boundary_samples: BoundarySamples
) -> DataFrame:
    """Add each model's ``predicted_position``, signed ``rank_error`` and ``abs_error``."""
    ranked_df = Fields(boundary_samples, (*RACE_KEYS, "model")).with_order(
        scored_df, "predicted_position", "score"
    )
    rank_error = col("predicted_position") - col(LABEL)
    return ranked_df.withColumns(
        {"rank_error": rank_error, "abs_error": F.abs(rank_error)}
    )


def with_predicted_positions(
    predictions_df: DataFrame, score_col: str = "prediction"
) -> DataFrame:
    """Add ``predicted_position`` and the resulting ``race_mae`` to a single model's predictions."""
    race_groups = Fields.of(predictions_df)
    ranked_df = race_groups.with_order(predictions_df, "predicted_position", score_col)
    return race_groups.with_aggregates(ranked_df, race_mae=mae("predicted_position"))


def summarize_errors(ranked_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute raw, ranked and grid MAE and the rank error mean and standard deviation per group."""
    return ranked_df.groupBy(*group_cols).agg(
        count("*").alias("scored_rows"),
        count_if(col("predicted_position") == 1).alias("races"),
        mae("score").alias("raw_mae"),
        avg("abs_error").alias("ranked_mae"),
        mae("grid_position").alias("grid_mae"),
        avg("rank_error").alias("mean_error"),
        stddev_pop("rank_error").alias("std_error"),
    )


def compute_race_errors(ranked_df: DataFrame) -> DataFrame:
    """Compute the ``scored_rows`` count and ``race_mae`` per race and model."""
    errors_df = summarize_errors(ranked_df, (*RACE_KEYS, "model"))
    return errors_df.select(
        *RACE_KEYS, "model", "scored_rows", col("ranked_mae").alias("race_mae")
    )


def compute_error_histogram(
    ranked_df: DataFrame, num_bins: int = ERROR_BINS
) -> DataFrame:
    return compute_histogram(ranked_df, "rank_error", num_bins, by=("model",)).drop(
        "mean"
    )


def get_best_and_worst_races(errors_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each model's ``top_n`` best and worst races. Spark also applies the limit per task."""
    stacked_df = errors_df.selectExpr(
        "*", "stack(2, 'best', race_mae, 'worst', -race_mae) AS (side, rating)"
    )
    return (
        stacked_df.withColumn(
            "place", row_number_by("rating", *RACE_KEYS, within=("model", "side"))
        )
        .filter(col("place") <= top_n)
        .select(
            "model", "side", "place", *RACE_KEYS, bround("race_mae", 3).alias("mae")
        )
    )
