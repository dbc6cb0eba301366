"""Features for entries in upcoming races.

Each upcoming race is treated as the next one in its league: its features use all results to date
and no data from other upcoming races.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    max_by,
    row_number,
    struct,
    when,
)

from rankcast.features.drivers import compute_current_form, with_driver_standing
from rankcast.features.qualifying import with_imputed_gap
from rankcast.features.teams import RECENT_RESULTS, aggregate_race_totals
from rankcast.features.timelines import (
    DRIVER_CAREER,
    DRIVER_SEASON,
    TEAM_RACES,
    compute_start_landmarks,
)
from rankcast.operators.cleaning import clean_position
from rankcast.operators.joins import join_summary
from rankcast.operators.sessions import with_gap_to_pole
from rankcast.operators.versions import get_latest_records
from rankcast.racing import BASE_FEATURES, RACE_KEYS, START_KEYS


def get_upcoming_entries(raw_entries: DataFrame, starts: DataFrame) -> DataFrame:
    """Return active entries for races with qualifying times that follow their league's last race."""
    entries = get_latest_records(raw_entries, START_KEYS, "entry_id").filter(
        "withdrawn IS NOT TRUE"
    )
    race_order = struct("season", "round")
    latest_races = starts.groupBy("league_id").agg(F.max(race_order).alias("last_run"))
    qualified_races = entries.dropna(subset="best_lap_ms").select(*RACE_KEYS).distinct()
    races = join_summary(qualified_races, latest_races, ["league_id"], "left")
    races = races.filter(isnull("last_run") | (race_order > col("last_run")))
    grid = clean_position("grid_position").alias("grid_position")
    return join_summary(entries, races, RACE_KEYS, "semi").select(
        *START_KEYS, "team", grid, "best_lap_ms"
    )


def build_entry_features(entries: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each entry with its team and base features. All ``starts`` must precede the entry."""
    landmarks = compute_start_landmarks(entries)
    df = with_imputed_gap(with_gap_to_pole(entries), landmarks)
    df = join_summary(df, compute_current_form(starts), DRIVER_CAREER.keys, "left")
    df = join_summary(df, _compute_season_points(starts), DRIVER_SEASON.keys, "left")
    df = join_summary(df, _compute_team_form(starts), TEAM_RACES.keys, "left")
    df = with_driver_standing(df.fillna({"driver_points_before_race": 0.0}), landmarks)
    return df.select(*START_KEYS, "team", *BASE_FEATURES)


def _compute_season_points(starts: DataFrame) -> DataFrame:
    """Sum points per driver and season; null if the latest start has null points.

    The caller fills that null with 0, matching the feature table.
    """
    points = when(isnotnull(max_by("points", "round")), F.sum("points"))
    return starts.groupBy(*DRIVER_SEASON.keys).agg(
        points.alias("driver_points_before_race")
    )


def _compute_team_form(starts: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy(*TEAM_RACES.keys).orderBy(
        *map(desc, TEAM_RACES.order)
    )
    return (
        aggregate_race_totals(starts.dropna(subset="team"), "team")
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= RECENT_RESULTS)
        .groupBy(*TEAM_RACES.keys)
        .agg((F.sum("places") / F.sum("cars")).alias("team_performance"))
    )
