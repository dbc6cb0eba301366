"""Jobs that fit and evaluate the recency-weighted linear model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from rankcast.features.design import (
    filter_by_split,
    select_modelling_rows,
    select_training_rows,
)
from rankcast.features.drivers import with_circuit_record
from rankcast.features.timelines import compute_start_landmarks
from rankcast.models.base import TrainingSet
from rankcast.models.linear import (
    LinearRegressor,
    LinearModel,
    fit_per_group,
    predict_per_group,
)
from rankcast.models.moments import Moments, compute_moments_by_group
from rankcast.models.selection import select_forward
from rankcast.operators.evaluation import mae
from rankcast.operators.folds import with_folds
from rankcast.plans.inputs import load_design, load_features
from rankcast.racing import BASE_FEATURES, DEFAULT_SPLIT, LABEL, RACE_KEYS, SeasonSplit
from rankcast.session import materialize, resolve_output_dir, create_local_df
from rankcast.sources.sinks import store_parquet

__all__ = [
    "linear_regression",
    "league_linear_models",
    "linear_cross_validation",
    "season_backtest",
    "forward_feature_selection",
]

# Candidate features for forward selection, in evaluation order.
CANDIDATE_FEATURES = (
    *BASE_FEATURES,
    "circuit_avg_finish",
    "driver_recent_form",
    "driver_vs_field",
    "team_points_before_race",
    "constructor_standings_pos",
    "teammate_delta",
    "is_wet_race",
    "air_temp",
)

_COLUMNS = (*BASE_FEATURES, LABEL)


def linear_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit a linear model of finishing position and return one row per term, with error metrics."""
    design_df = materialize(load_design(spark, data_dir, feature_table, split))
    model = LinearRegressor().fit(TrainingSet(design_df))
    metrics_df = model.predict(design_df).agg(*_build_fit_metrics())
    return metrics_df.select(explode_coefficients(model), *metrics_df.columns)


def explode_coefficients(model: LinearModel) -> Column:
    """Explode the model's coefficients into one (``term``, ``coefficient``) row per term."""
    terms = model.feature_weights()
    values = lit(list(terms.values())).cast("array<double>")
    return explode(map_from_arrays(lit(list(terms)), values)).alias(
        "term", "coefficient"
    )


def league_linear_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit per-league linear models, write ``league_coefficients`` and compare with grid MAE."""
    design_df = materialize(load_design(spark, data_dir, feature_table, split))
    terms = ("intercept", *BASE_FEATURES)
    coefficients_df = fit_per_group(TrainingSet(design_df), ["league_id"]).select(
        "league_id",
        *(get("coefficients", i).alias(term) for i, term in enumerate(terms)),
    )
    stored_df = store_parquet(
        coefficients_df, f"{resolve_output_dir(spark, output_dir)}/league_coefficients"
    )
    models_df = stored_df.select("league_id", array(*terms).alias("coefficients"))

    # Join the models to the distinct races first to avoid joining the full table on league_id alone.
    race_models_df = (
        design_df.select(*RACE_KEYS).distinct().join(models_df, "league_id")
    )
    return (
        design_df.join(race_models_df, list(RACE_KEYS))
        .withColumn("prediction", predict_per_group(BASE_FEATURES))
        .groupBy("league_id")
        .agg(
            *_build_fit_metrics(),
            mae("grid_position", where=col("split") == "test").alias("grid_mae"),
        )
    )


def linear_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Cross-validate the linear model on five contiguous folds."""
    train_df = materialize(
        select_training_rows(load_design(spark, data_dir, feature_table, split))
    )
    folds_df = materialize(with_folds(train_df).select("fold", *_COLUMNS, "weight"))
    fold_moments = compute_moments_by_group(folds_df, _COLUMNS, "fold")
    train_moments = {
        fold: Moments.combined(
            _COLUMNS, [fold_moments[other] for other in fold_moments if other != fold]
        )
        for fold in fold_moments
    }
    fold_maes = dict(
        folds_df.groupBy("fold")
        .agg(mae(_predict_from_moments("fold", train_moments)))
        .collect()
    )
    valid_maes = [error for error in fold_maes.values() if error is not None]
    cv_mae = sum(valid_maes) / len(valid_maes) if valid_maes else None
    return create_local_df(
        spark,
        [
            (
                fold,
                train_moments[fold].rows,
                fold_moments[fold].rows,
                fold_maes[fold],
                cv_mae,
            )
            for fold in sorted(fold_moments)
        ],
        "fold int, train_rows bigint, held_rows bigint, fold_mae double, cv_mae double",
    )


def season_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """For each season, compare a linear model fitted on prior seasons with the grid baseline."""
    design_df = materialize(load_design(spark, data_dir, feature_table, split))
    season_moments = compute_moments_by_group(
        select_training_rows(design_df), _COLUMNS, "season"
    )
    train_moments = {
        season: Moments.combined(
            _COLUMNS,
            [season_moments[prior] for prior in season_moments if prior < season],
        )
        for season in split.seasons[1:]
    }
    metrics_df = design_df.groupBy(col("season").alias("test_season")).agg(
        count("*").alias("test_rows"),
        mae(_predict_from_moments("season", train_moments)).alias("model_mae"),
        mae("grid_position").alias("grid_mae"),
    )
    train_counts = [(season, moments.rows) for season, moments in train_moments.items()]
    seasons_df = create_local_df(
        spark, train_counts, "test_season int, train_rows bigint"
    )
    return seasons_df.join(metrics_df, "test_season", "left").fillna({"test_rows": 0})


def forward_feature_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
    candidates: Sequence[str] = CANDIDATE_FEATURES,
) -> DataFrame:
    """Add features one at a time, keeping those that reduce validation error and drop no rows."""
    features_df = load_features(
        spark, data_dir, feature_table, whole=True, seasons=split.seasons
    )
    features_df = with_circuit_record(features_df, compute_start_landmarks(features_df))
    train_df = select_training_rows(select_modelling_rows(features_df, split))
    train_df = materialize(train_df.select(*candidates, LABEL, "split", "weight"))
    return create_local_df(
        spark,
        select_forward(
            filter_by_split(train_df, "inner"),
            filter_by_split(train_df, "validation"),
            candidates,
            LABEL,
        ),
        "step int, feature string, rows_lost bigint, mae double, previous_mae double, kept boolean",
    )


def _build_fit_metrics() -> list[Column]:
    is_training = isnotnull("weight")
    is_test = col("split") == "test"
    return [
        count_if(is_training).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        mae("prediction", where=is_training).alias("train_mae"),
        mae("prediction", where=is_test).alias("test_mae"),
    ]


def _predict_from_moments(
    group_col: str, moments_by_group: Mapping[int, Moments]
) -> Column:
    """Fit a model from each group's moments and apply it to the rows matching on ``group_col``."""
    prediction = when(lit(False), 0.0)
    for group, moments in moments_by_group.items():
        model = LinearModel.solved(moments, BASE_FEATURES, LABEL)
        prediction = prediction.when(col(group_col) == group, model.prediction())
    return prediction
