"""Jobs that pivot, rank, evaluate and blend scores from external forecasters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from rankcast.functions.numbers import clip, percent_change
from rankcast.models.base import TrainingSet
from rankcast.models.linear import LinearRegressor
from rankcast.operators import evaluation
from rankcast.operators.blocks import draw_landmarks
from rankcast.operators.forecasts import (
    get_latest_forecasts,
    pivot_scores,
    get_scored_forecasts,
    join_finisher_results,
)
from rankcast.plans.inputs import load_starts
from rankcast.racing import (
    DEFAULT_SPLIT,
    FIELD_SIZE,
    FORECASTERS,
    LABEL,
    START_KEYS,
    SeasonSplit,
)
from rankcast.session import materialize, create_local_df
from rankcast.sources.feeds import read_feed

__all__ = [
    "prediction_matrix",
    "rank_within_race",
    "model_leaderboard",
    "rank_error_stats",
    "rank_error_histogram",
    "race_mae",
    "best_worst_races",
    "ridge_blend",
]

_SEASON_MODEL_KEYS = ("season", "model")


def prediction_matrix(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = FORECASTERS
) -> DataFrame:
    """Pivot the latest scores to one column per forecaster and one row per race and driver."""
    return pivot_scores(read_feed(spark, data_dir, "forecast_log"), models)


def rank_within_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each race's finishers by each forecaster's scores and compute the rank errors."""
    return _load_ranked_forecasts(spark, data_dir).select(
        *START_KEYS,
        "model",
        "score",
        clip("score", 1, FIELD_SIZE).alias("clipped_score"),
        *("predicted_position", LABEL, "rank_error", "abs_error"),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forecasters by MAE per season, with the percent change from the grid baseline."""
    errors = evaluation.summarize_errors(
        _load_ranked_forecasts(spark, data_dir), _SEASON_MODEL_KEYS
    )
    leaderboard = errors.select(
        *_SEASON_MODEL_KEYS,
        *("scored_rows", "raw_mae", "ranked_mae", "grid_mae"),
        percent_change("raw_mae", "grid_mae").alias("change_pct"),
        evaluation.row_number_by(
            F.round("raw_mae", 9), "model", within=("season",)
        ).alias("place"),
    )
    return leaderboard.withColumn("is_best", col("place") == 1)


def rank_error_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and MAE of each forecaster's rank errors per season."""
    errors = evaluation.summarize_errors(
        _load_ranked_forecasts(spark, data_dir), _SEASON_MODEL_KEYS
    )
    return errors.select(
        *_SEASON_MODEL_KEYS, "scored_rows", "mean_error", "std_error", "ranked_mae"
    )


def rank_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forecaster's signed rank errors in thirty equal-width bins."""
    return evaluation.compute_error_histogram(_load_ranked_forecasts(spark, data_dir))


def race_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's mean absolute rank error per race."""
    return evaluation.compute_race_errors(_load_ranked_forecasts(spark, data_dir))


def best_worst_races(
    spark: SparkSession, data_dir: str, *, season: int = DEFAULT_SPLIT.test
) -> DataFrame:
    """Return each forecaster's five best and five worst races of a season."""
    return evaluation.get_best_and_worst_races(
        race_mae(spark, data_dir).filter(col("season") == season)
    )


def ridge_blend(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
    models: Sequence[str] = FORECASTERS,
    alphas: Sequence[int] = (1, 10),
) -> DataFrame:
    """Fit a ridge blend per alpha on the validation season and evaluate it on the test season."""
    score_cols = [f"score_{model}" for model in models]
    is_validation = col("season") == split.validation
    is_test = col("season") == split.test
    matrix = (
        prediction_matrix(spark, data_dir, models=models)
        .filter(is_validation | is_test)
        .dropna()
    )
    labeled_df = join_finisher_results(matrix, load_starts(spark, data_dir))
    weight = when(is_validation, 1.0).alias("weight")
    weighted_df = materialize(labeled_df.select("season", *score_cols, LABEL, weight))

    training_set = TrainingSet(weighted_df, score_cols)
    blends = [LinearRegressor(alpha).fit(training_set) for alpha in alphas]
    errors = weighted_df.agg(
        *(
            array(
                *(
                    evaluation.mae(blend.prediction(), where=condition)
                    for condition in (is_validation, is_test)
                )
            )
            for blend in blends
        )
    ).first()
    coefficient_rows = [
        (alpha, term, coefficient, training_set.moments.rows, *blend_errors)
        for alpha, blend, blend_errors in zip(alphas, blends, errors)
        for term, coefficient in zip(("intercept", *models), blend.coefficients or ())
    ]
    return create_local_df(
        spark,
        coefficient_rows,
        "alpha int, term string, coefficient double, "
        "fit_rows bigint, fit_mae double, test_mae double",
    )


def _load_ranked_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = get_latest_forecasts(read_feed(spark, data_dir, "forecast_log"))
    starts = load_starts(spark, data_dir)
    scored_forecasts = get_scored_forecasts(forecasts, starts)
    return evaluation.with_rank_errors(
        scored_forecasts, draw_landmarks(starts, START_KEYS)
    )
