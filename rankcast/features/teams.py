"""Features from a team's results.

The *row-ordered* variants use windows over individual starts, so they can leak a teammate's result
from the same race or, for ``team_performance``, from a later one. The models were built on these.
The *point-in-time* variants use strictly earlier races only. A start without a team gets nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from rankcast.features import timelines
from rankcast.features.drivers import sum_prior_points
from rankcast.operators.blocks import BoundarySamples
from rankcast.operators.fields import Fields
from rankcast.operators.history import HistoryWindow
from rankcast.racing import LABEL, RACE_KEYS

RECENT_RESULTS = 3
TEAM_RACE = (*RACE_KEYS, "team")
TEAM_FEATURES = (
    "team_performance",
    "team_points_before_race",
    "constructor_standings_pos",
)


def with_team_performance(
    starts: DataFrame, landmarks: BoundarySamples, recent: int = RECENT_RESULTS
) -> DataFrame:
    """Add the mean finish of the team's previous rows, ordered by driver first and then by time."""
    history = HistoryWindow(starts, timelines.TEAM_BY_DRIVER, landmarks)
    return history.with_columns(
        team_performance=null_if_no_team(history.mean(LABEL, recent))
    )


def with_team_points(starts: DataFrame, landmarks: BoundarySamples) -> DataFrame:
    """Add ``team_points_before_race``, summed over the team's earlier rows of the season."""
    history = HistoryWindow(starts, timelines.TEAM_SEASON_STARTS, landmarks)
    return history.with_columns(
        team_points_before_race=null_if_no_team(sum_prior_points(history))
    )


def with_team_standing(rows: DataFrame, landmarks: BoundarySamples) -> DataFrame:
    """Add ``constructor_standings_pos``, the rank by pre-race team points among the race's rows."""
    points_desc = -col("team_points_before_race")
    return Fields(landmarks).with_standing(
        rows, "constructor_standings_pos", points_desc
    )


def aggregate_race_totals(starts: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``cars`` and sum their ``places`` and ``points`` per race and group."""
    return starts.groupBy(*RACE_KEYS, *group_cols).agg(
        count("*").alias("cars"),
        F.sum(LABEL).alias("places"),
        F.sum("points").alias("points"),
    )


def point_in_time_teams(
    starts: DataFrame, landmarks: BoundarySamples, recent: int = RECENT_RESULTS
) -> DataFrame:
    """Compute the three team features from strictly earlier races, one row per race and team."""
    totals = aggregate_race_totals(starts.dropna(subset="team"), "team")
    history = HistoryWindow(totals, timelines.TEAM_RACES, landmarks)
    form = history.with_columns(
        team_performance=try_divide(
            history.sum("places", recent), history.sum("cars", recent)
        )
    )
    season_history = HistoryWindow(form, timelines.TEAM_SEASON_RACES, landmarks)
    points = season_history.with_columns(
        team_points_before_race=season_history.sum("points")
    )
    return with_team_standing(points, landmarks).select(*TEAM_RACE, *TEAM_FEATURES)


def null_if_no_team(value: Column) -> Column:
    """Return null where ``team`` is null, so that such starts are not treated as teammates."""
    return when(isnotnull("team"), value)
