"""Jobs that fit and evaluate the random forest and the three boosted models."""

import math
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from rankcast.features.design import build_base_design
from rankcast.models.base import Model, TrainingSet
from rankcast.models.fitting import fit_all, log_feature_weights, get_or_fit_model
from rankcast.models.presets import GRIDS, SINGLE_MODELS
from rankcast.operators.cleaning import filter_races
from rankcast.operators.evaluation import mae, with_predicted_positions
from rankcast.plans.inputs import (
    compute_design_version,
    load_design,
    materialize_features,
)
from rankcast.racing import DEFAULT_SPLIT, LABEL, START_KEYS, SeasonSplit
from rankcast.session import materialize, resolve_output_dir, create_local_df
from rankcast.sources.sinks import store_csv, store_parquet

__all__ = [
    "random_forest",
    "boost_shallow",
    "boost_slow",
    "boost_deep",
    "feature_importance",
    "boosting_training_curve",
    "race_prediction_report",
]

# Feature importance type for each model that reports one.
IMPORTANCE_KINDS = {
    "random_forest": "impurity",
    "boost_shallow": "gain",
    "boost_slow": "splits",
}


def random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict finishing positions with a 100-tree forest. See ``single_model`` for options."""
    return single_model(spark, data_dir, output_dir, model="random_forest", **options)


def boost_shallow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict with 50 depth-2 trees and a high learning rate. See ``single_model`` for options."""
    return single_model(spark, data_dir, output_dir, model="boost_shallow", **options)


def boost_slow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict with 500 depth-3 trees and a low learning rate. See ``single_model`` for options."""
    return single_model(spark, data_dir, output_dir, model="boost_slow", **options)


def boost_deep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Predict with 200 depth-4 boosted trees. See ``single_model`` for options."""
    return single_model(spark, data_dir, output_dir, model="boost_deep", **options)


def single_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: str,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit one model and write its training and test predictions to ``<output_dir>/<model>``.

    Error metrics and feature importances are logged.
    """
    design_df = materialize(load_design(spark, data_dir, feature_table, split))
    fitted_model = SINGLE_MODELS[model].fit(TrainingSet(design_df))
    log_feature_weights(model, fitted_model)
    is_test = col("split") == "test"
    predictions_df = fitted_model.predict(
        design_df.filter(isnotnull("weight") | is_test)
    )
    return store_parquet(
        predictions_df.select(*START_KEYS, "split", LABEL, "prediction"),
        f"{resolve_output_dir(spark, output_dir)}/{model}",
        train_mae=mae("prediction", where=~is_test),
        test_mae=mae("prediction", where=is_test),
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Rank the base features by importance in the random forest and two boosted models."""
    design_df = materialize(load_design(spark, data_dir, feature_table, split))
    learners = {name: SINGLE_MODELS[name] for name in IMPORTANCE_KINDS}
    return build_importance_table(spark, fit_all(learners, TrainingSet(design_df)))


def build_importance_table(
    spark: SparkSession, models: Mapping[str, Model]
) -> DataFrame:
    rows = []
    for name, kind in IMPORTANCE_KINDS.items():
        model = models[name]
        importances = (
            model.split_counts() if kind == "splits" else model.feature_weights()
        )
        ranked_features = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        for rank, feature in enumerate(ranked_features, 1):
            rows.append((name, feature, kind, importances[feature], rank))
    ddl = "model string, feature string, kind string, importance double, place int"
    return create_local_df(spark, rows, ddl)


def boosting_training_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
    model: str = "boost_deep",
) -> DataFrame:
    """Write the weighted training RMSE per boosting iteration to ``training_curve`` as TSV."""
    training_set = TrainingSet(
        materialize(load_design(spark, data_dir, feature_table, split))
    )
    losses = (
        SINGLE_MODELS[model]
        .fit(training_set)
        .staged_losses(training_set.rows, "squared")
    )
    curve_df = create_local_df(
        spark,
        [
            (i, training_set.moments.rows, math.sqrt(loss))
            for i, loss in enumerate(losses)
        ],
        "iteration int, train_rows bigint, rmse double",
    )
    return store_csv(
        curve_df.coalesce(1),
        f"{resolve_output_dir(spark, output_dir)}/training_curve",
        "\t",
    )


def race_prediction_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
    model: str = "random_forest",
    league: int | None = None,
    season: int | None = None,
    round_number: int | None = None,
) -> DataFrame:
    """Return each race's predicted and actual finishing order, using a saved tree model.

    The model is cached under ``models``, keyed by the version of the feature table or feeds, and is
    fitted on a cache miss. ``league``, ``season`` and ``round_number`` can filter the report down
    to a single race, and also limit how much of a stored feature table is scanned for scoring.
    """

    @cache
    def get_design(league_id: int | None) -> DataFrame:
        features_df = materialize_features(
            spark, data_dir, feature_table, split, league=league_id
        )
        return build_base_design(features_df, split)

    version = compute_design_version(spark, data_dir, feature_table, split)
    fitted_model = get_or_fit_tree_model(
        spark, output_dir, model, version, lambda: get_design(None)
    )
    predictions_df = fitted_model.predict(
        filter_races(get_design(league), league, season, round_number)
    )
    return with_predicted_positions(
        predictions_df.select(
            *START_KEYS, "split", "team", "grid_position", LABEL, "prediction"
        )
    )


def get_or_fit_tree_model(
    spark: SparkSession,
    output_dir: str | None,
    model: str,
    version: str,
    design: Callable[[], DataFrame],
) -> Model:
    """Load the model from ``models``, calling ``design`` to fit it only for a new ``version``."""
    if model not in GRIDS:
        raise ValueError(f"model must be one of {', '.join(GRIDS)}")
    path = f"{resolve_output_dir(spark, output_dir)}/models"
    learner = SINGLE_MODELS[model]
    return get_or_fit_model(
        spark, path, learner, version, lambda: TrainingSet(design())
    )
