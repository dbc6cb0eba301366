"""Deduplicate, join and pivot the scores issued by external forecasters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, when

from rankcast.functions.numbers import nan_to_null
from rankcast.operators.cleaning import filter_finishers
from rankcast.operators.versions import get_latest_records
from rankcast.racing import FORECASTERS, LABEL, START_KEYS


def get_latest_forecasts(forecast_log_df: DataFrame) -> DataFrame:
    """Return the latest forecast per race, driver and model. A null score retracts earlier ones."""
    forecasts_df = forecast_log_df.select(
        *START_KEYS, "model", nan_to_null("score").alias("score"), "forecast_id"
    )
    return get_latest_records(forecasts_df, (*START_KEYS, "model"), "forecast_id")


def join_finisher_results(df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Inner-join to finishers, adding their grid and finishing positions."""
    return df.join(
        filter_finishers(starts_df).select(*START_KEYS, "grid_position", LABEL),
        list(START_KEYS),
    )


def get_scored_forecasts(forecasts_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Join the latest forecasts to finisher results, dropping those without a score."""
    return join_finisher_results(
        forecasts_df.dropna(subset="score").drop("forecast_id"), starts_df
    )


def pivot_scores(
    forecast_log_df: DataFrame, models: Sequence[str] = FORECASTERS
) -> DataFrame:
    """Pivot to one row per race and driver, with ``score_<model>`` columns and a count of scores.

    Deduplication to the latest forecasts and the pivot happen in a single aggregation.
    """
    score_exprs = {
        f"score_{model}": max_by(
            nan_to_null("score"), when(col("model") == model, col("forecast_id"))
        )
        for model in models
    }
    return (
        forecast_log_df.filter(col("model").isin(*models))
        .groupBy(*START_KEYS)
        .agg(*(score.alias(name) for name, score in score_exprs.items()))
        .withColumn("models", sum(isnotnull(name).cast("int") for name in score_exprs))
        .filter("models > 0")
    )
