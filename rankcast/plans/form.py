"""Jobs that compute individual features per start, for inspection or use in other models."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankcast.features import drivers, encodings, qualifying, teams
from rankcast.features.timelines import compute_start_landmarks
from rankcast.operators.blocks import BoundarySamples
from rankcast.operators.cleaning import filter_finishers
from rankcast.plans.inputs import load_gaps, load_starts
from rankcast.racing import LABEL, START_KEYS

__all__ = [
    "driver_recent_form",
    "dnf_rate_last5",
    "weighted_finish_form",
    "avg_position_gain",
    "driver_vs_field",
    "teammate_delta",
    "driver_standings",
    "circuit_avg_finish",
    "team_performance",
    "constructor_standings",
    "team_features_point_in_time",
    "qualifying_gap_filled",
    "gap_to_pole_norm",
    "target_encodings",
    "intra_season_form",
    "target_encodings_point_in_time",
]

FeatureStep = Callable[[DataFrame, BoundarySamples], DataFrame]


def driver_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's mean finishing position over their previous five starts."""
    return _compute_driver_form(spark, data_dir, LABEL, "driver_recent_form")


def dnf_rate_last5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's DNF rate over their previous five starts."""
    return _compute_driver_form(spark, data_dir, "dnf", "dnf_rate_last5")


def weighted_finish_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean of all prior finishes (decay factor 2/3)."""
    return _compute_driver_form(spark, data_dir, LABEL, "weighted_finish_form")


def avg_position_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positions gained from grid to finish and their mean over the previous five starts."""
    return _compute_driver_form(spark, data_dir, "position_gain", "avg_position_gain")


def driver_vs_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a driver's previous five finishes with each race's mean; negative is better."""
    return _compute_driver_form(spark, data_dir, "driver_vs_field")


def teammate_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a driver's previous five finishes with their team's mean in each race."""
    return _compute_driver_form(spark, data_dir, "teammate_delta")


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's pre-race championship points and rank among the race's starters."""
    features = _derive_features(
        spark, data_dir, drivers.with_driver_points, drivers.with_driver_standing
    )
    return features.select(
        *START_KEYS, "driver_points_before_race", "driver_standings_pos"
    )


def circuit_avg_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean finish of each driver's prior starts at the same circuit."""
    features = _derive_features(spark, data_dir, drivers.with_circuit_record)
    return features.select(*START_KEYS, "circuit", "visits", "circuit_avg_finish")


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean finish over the team's previous three rows, ordered by driver, then time."""
    features = _derive_features(spark, data_dir, teams.with_team_performance)
    return features.select(*START_KEYS, "team", LABEL, "team_performance")


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team's running points total, updated per start, and its rank among starters."""
    features = _derive_features(
        spark, data_dir, teams.with_team_points, teams.with_team_standing
    )
    return features.select(
        *START_KEYS, "team", "team_points_before_race", "constructor_standings_pos"
    )


def team_features_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form, points and standing per race and team, using only strictly earlier races."""
    return _derive_features(spark, data_dir, teams.point_in_time_teams)


def qualifying_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each starter's gap to pole, imputing the race median if they set no lap time."""
    features = _derive_features(spark, data_dir, _make_gap_step(spark, data_dir))
    return features.select(*START_KEYS, "gap_to_pole", "was_filled")


def gap_to_pole_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each finisher's gap to pole among the race's finishers."""
    steps = (
        _make_gap_step(spark, data_dir),
        _filter_finishers_step,
        qualifying.with_normalised_gap,
    )
    return _derive_features(spark, data_dir, *steps).select(
        *START_KEYS, "gap_to_pole", "gap_to_pole_norm"
    )


def target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each finisher's driver and team as the mean of all their prior finishes."""
    features = _derive_features(
        spark, data_dir, _filter_finishers_step, encodings.with_encodings
    )
    return features.select(*START_KEYS, "team", "driver_target_enc", "team_target_enc")


def intra_season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each finisher's previous three finishes in the same season."""
    features = _derive_features(
        spark, data_dir, _filter_finishers_step, encodings.with_encodings
    )
    return features.select(*START_KEYS, LABEL, "intra_season_form")


def target_encodings_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target encodings and their fill value from the league's strictly earlier races."""
    features = _derive_features(
        spark, data_dir, _filter_finishers_step, encodings.with_point_in_time_encodings
    )
    return features.select(*START_KEYS, "prior_mean", *encodings.ENCODINGS)


def _derive_features(
    spark: SparkSession, data_dir: str, *steps: FeatureStep
) -> DataFrame:
    df = load_starts(spark, data_dir)
    landmarks = compute_start_landmarks(df)
    for step in steps:
        df = step(df, landmarks)
    return df


def _compute_driver_form(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    metrics = [name for name in columns if name in drivers.FORM_METRICS]
    features = _derive_features(
        spark, data_dir, partial(drivers.with_driver_form, measures=metrics)
    )
    return features.select(*START_KEYS, *columns)


def _make_gap_step(spark: SparkSession, data_dir: str) -> FeatureStep:
    def with_gap(starts: DataFrame, landmarks: BoundarySamples) -> DataFrame:
        starts_with_gap = qualifying.with_gap_to_pole(
            starts, load_gaps(spark, data_dir)
        )
        return qualifying.with_imputed_gap(starts_with_gap, landmarks)

    return with_gap


def _filter_finishers_step(starts: DataFrame, _: BoundarySamples) -> DataFrame:
    return filter_finishers(starts)
