"""Model diagnostics: error by segment, data leakage impact and tree leaf sizes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from rankcast.features.conditions import FACTORS, with_conditions
from rankcast.features.design import filter_by_split, select_modelling_rows
from rankcast.functions.numbers import percent_change, snap_to_zero
from rankcast.models.base import TrainingSet
from rankcast.models.fitting import fit_all, predict_all
from rankcast.models.leaves import leaf_sizes
from rankcast.models.presets import SINGLE_MODELS
from rankcast.operators.evaluation import mae
from rankcast.operators.sessions import aggregate_race_weather
from rankcast.plans import inputs
from rankcast.plans.tree_models import get_or_fit_tree_model
from rankcast.racing import (
    BASE_FEATURES,
    DEFAULT_SPLIT,
    EXTENDED_FEATURES,
    LABEL,
    START_KEYS,
    SeasonSplit,
)
from rankcast.session import materialize, run_concurrently, create_local_df
from rankcast.sources.feeds import read_feed

__all__ = ["error_by_condition", "leaf_audit", "leakage_impact"]


def error_by_condition(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
    model: str = "linear_regression",
) -> DataFrame:
    """Break down a model's test error by experience, weather, circuit and safety car.

    Returns one row per ``factor`` and ``segment``, with the bias and MAE of the raw predictions and
    the MAE of the grid baseline. For the linear model, the result is empty without training data.
    """
    features_df = inputs.load_features(spark, data_dir, seasons=split.seasons)
    features_df = materialize(
        features_df.select(*START_KEYS, "circuit", "dnf", LABEL, *BASE_FEATURES)
    )
    design_df = select_modelling_rows(features_df, split)
    fitted_model = SINGLE_MODELS[model].fit(TrainingSet(design_df))
    predictions_df = fitted_model.predict(filter_by_split(design_df, "test")).dropna(
        subset="prediction"
    )

    samples_df, laps_df = (
        read_feed(spark, data_dir, name).filter(col("season") == split.test)
        for name in ("weather_samples", "race_laps")
    )
    weather_df = aggregate_race_weather(
        samples_df, inputs.load_races(spark, data_dir, [split.test])
    )
    metrics = {
        "mean_error": avg(col("prediction") - col(LABEL)),
        "mae": mae("prediction"),
        "grid_mae": mae("grid_position"),
    }
    return (
        with_conditions(predictions_df, features_df, weather_df, laps_df)
        .unpivot(
            ["prediction", "grid_position", LABEL], list(FACTORS), "factor", "segment"
        )
        .groupBy("factor", "segment")
        .agg(
            count("*").alias("test_rows"),
            *(snap_to_zero(metric).alias(name) for name, metric in metrics.items()),
        )
    )


def leaf_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
    model: str = "boost_slow",
) -> DataFrame:
    """Summarize the number of training rows per leaf for each tree of a saved model.

    ``short_leaves`` counts leaves with fewer than ``min_leaf_rows`` rows. Boosted models have none.
    A random forest may have some, because training counts duplicate rows in the bootstrap sample.
    """
    design_df = materialize(inputs.load_design(spark, data_dir, feature_table, split))
    version = inputs.compute_design_version(spark, data_dir, feature_table, split)
    fitted_model = get_or_fit_tree_model(
        spark, output_dir, model, version, lambda: design_df
    )
    return (
        leaf_sizes(fitted_model, TrainingSet(design_df))
        .groupBy("tree")
        .agg(
            count("*").alias("leaves"),
            F.min("rows").alias("fewest_rows"),
            F.max("rows").alias("most_rows"),
            F.min("weight").alias("least_weight"),
            count_if(col("rows") < SINGLE_MODELS[model].min_leaf_rows).alias(
                "short_leaves"
            ),
        )
    )


def leakage_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
    models: Sequence[str] = ("linear_regression", "boost_shallow", "boost_deep"),
) -> DataFrame:
    """Measure how much of each model's test accuracy comes from look-ahead leakage.

    Each model is fitted on both the row-ordered and the leak-free versions of the twelve features.
    Both fits are evaluated on the test rows common to the two design matrices.
    """

    def materialize_design(point_in_time: bool) -> DataFrame:
        return materialize(
            inputs.load_extended_design(spark, data_dir, None, split, point_in_time)
        )

    def compute_test_metrics(design_df: DataFrame, other_df: DataFrame) -> tuple:
        fitted_models = fit_all(learners, TrainingSet(design_df, EXTENDED_FEATURES))
        common_test_df = filter_by_split(design_df, "test").join(
            other_df, list(START_KEYS), "left_semi"
        )
        return tuple(
            predict_all(common_test_df, fitted_models)
            .agg(count("*"), *map(mae, models))
            .first()
        )

    learners = {name: SINGLE_MODELS[name] for name in models}
    design_dfs = run_concurrently(
        spark, [partial(materialize_design, False), partial(materialize_design, True)]
    )
    (test_count, *row_ordered_maes), (_, *leak_free_maes) = run_concurrently(
        spark,
        [
            partial(compute_test_metrics, *design_dfs),
            partial(compute_test_metrics, *reversed(design_dfs)),
        ],
    )
    metrics_df = create_local_df(
        spark,
        [
            (name, test_count, *maes)
            for name, *maes in zip(models, row_ordered_maes, leak_free_maes)
        ],
        "model string, test_rows bigint, row_ordered_mae double, leak_free_mae double",
    )
    return metrics_df.withColumn(
        "change_pct", percent_change("leak_free_mae", "row_ordered_mae")
    )
