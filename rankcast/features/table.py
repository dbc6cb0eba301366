"""The feature table: one row per start with all stored features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rankcast.features import drivers, qualifying, teams
from rankcast.features.timelines import compute_start_landmarks
from rankcast.operators.blocks import (
    BoundarySamples,
    find_skewed_keys,
    build_key_prefilter,
)
from rankcast.operators.joins import join_summary, join_within_group
from rankcast.racing import BASE_FEATURES, RACE_KEYS
from rankcast.sources.schemas import FEATURE_TABLE_SCHEMA

_LEAGUE = ("league_id",)


def with_features(
    starts: DataFrame,
    gaps: DataFrame,
    point_in_time: bool = False,
    landmarks: BoundarySamples | None = None,
    base_only: bool = False,
) -> DataFrame:
    """Add features derived from results and qualifying; only the base features if ``base_only``.

    The steps are grouped by key, so the rows are shuffled once each by driver, team and race.
    With ``point_in_time``, the team features use their leakage-free variants.
    """
    if landmarks is None:
        landmarks = compute_start_landmarks(starts)
    df = qualifying.with_gap_to_pole(starts, gaps)
    return _with_derived_features(df, starts, point_in_time, landmarks, base_only)


def _with_derived_features(
    df: DataFrame,
    starts: DataFrame,
    point_in_time: bool,
    landmarks: BoundarySamples,
    base_only: bool = False,
) -> DataFrame:
    """Add the derived features to ``df``, which is ``starts`` joined with the qualifying gaps."""
    metrics = [
        name for name in drivers.FORM_METRICS if name in BASE_FEATURES or not base_only
    ]
    df = drivers.with_driver_form(df, landmarks, metrics)
    df = drivers.with_driver_points(df, landmarks)
    if point_in_time:
        team_features = teams.point_in_time_teams(starts, landmarks)
        df = df.join(team_features, list(teams.TEAM_RACE), "left")
    else:
        df = teams.with_team_performance(df, landmarks)
        if not base_only:
            df = teams.with_team_standing(
                teams.with_team_points(df, landmarks), landmarks
            )
    df = qualifying.with_imputed_gap(df, landmarks).drop("was_filled")
    return drivers.with_driver_standing(df, landmarks)


def build_feature_rows(
    starts: DataFrame,
    gaps: DataFrame,
    weather: DataFrame,
    point_in_time: bool = False,
    landmarks: BoundarySamples | None = None,
) -> DataFrame:
    """Return cleaned results with their features and race weather. Weather is never imputed.

    All features are computed within a league, so a single shuffle by league is enough. Only skewed
    leagues that are too large for one task are shuffled by driver, team and race in turn.
    """
    if landmarks is None:
        landmarks = compute_start_landmarks(starts)
    skewed_keys = find_skewed_keys(landmarks, _LEAGUE)
    tables = (starts, gaps, weather)
    is_skewed = (
        build_key_prefilter(_LEAGUE, skewed_keys).eqNullSafe(True)
        if skewed_keys
        else lit(False)
    )

    starts, gaps, weather = (table.filter(~is_skewed) for table in tables)
    df = join_within_group(
        _LEAGUE, qualifying.with_gap_to_pole(starts, gaps), {RACE_KEYS: weather}
    )
    non_skewed = _with_derived_features(df, starts, point_in_time, []).select(
        *FEATURE_TABLE_SCHEMA.names
    )
    if not skewed_keys:
        return non_skewed

    starts, gaps, weather = (
        table.filter(build_key_prefilter(_LEAGUE, skewed_keys)) for table in tables
    )
    df = with_features(starts, gaps, point_in_time, landmarks)
    return non_skewed.union(
        join_summary(df, weather, RACE_KEYS, "left").select(*FEATURE_TABLE_SCHEMA.names)
    )
