"""Predictions for upcoming races that have completed qualifying."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rankcast.features.design import build_base_design
from rankcast.features.entries import build_entry_features, get_upcoming_entries
from rankcast.operators.cleaning import filter_races
from rankcast.operators.fields import Fields
from rankcast.plans.inputs import compute_design_version, materialize_features
from rankcast.plans.tree_models import get_or_fit_tree_model
from rankcast.racing import BASE_FEATURES, DEFAULT_SPLIT, SeasonSplit
from rankcast.session import materialize
from rankcast.sources.feeds import read_feed

__all__ = ["upcoming_race_order"]


def upcoming_race_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: SeasonSplit = DEFAULT_SPLIT,
    model: str = "random_forest",
    league: int | None = None,
    season: int | None = None,
    round_number: int | None = None,
) -> DataFrame:
    """Predict the finishing order of upcoming races that have completed qualifying.

    The tree model is trained on point-in-time features, cached under ``models`` and reused until
    its training data changes. Entries with a missing feature, such as new drivers, get a null
    prediction. ``league``, ``season`` and ``round_number`` can filter the output down to a single
    race. With a cached model, only the selected league's rows are needed.
    """

    @cache
    def get_features(league_id: int | None) -> DataFrame:
        return materialize_features(
            spark, data_dir, None, split, point_in_time=True, league=league_id
        )

    version = compute_design_version(spark, data_dir, None, split, point_in_time=True)
    fitted_model = get_or_fit_tree_model(
        spark,
        output_dir,
        model,
        version,
        lambda: build_base_design(get_features(None), split),
    )

    history_df = get_features(league)
    raw_entries_df = read_feed(spark, data_dir, "race_entries")
    entries_df = get_upcoming_entries(
        filter_races(raw_entries_df, league, season, round_number), history_df
    )
    features_df = materialize(build_entry_features(materialize(entries_df), history_df))
    has_all_features = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in BASE_FEATURES)
    )
    predictions_df = fitted_model.predict(features_df.filter(has_all_features))
    ranked_df = Fields.of(features_df).with_order(
        predictions_df, "predicted_position", "prediction"
    )
    return ranked_df.unionByName(
        features_df.filter(~has_all_features), allowMissingColumns=True
    )
