"""Partition keys and sort orders for windows over starts. All are partitioned by league."""

from pyspark.sql import DataFrame

from rankcast.operators.blocks import (
    ROWS_PER_SAMPLE,
    BoundarySamples,
    Timeline,
    draw_landmarks,
)
from rankcast.racing import START_KEYS

DRIVER_CAREER = Timeline(("league_id", "driver"), ("season", "round"))
DRIVER_SEASON = Timeline(("league_id", "driver", "season"), ("round",))
DRIVER_AT_CIRCUIT = Timeline(("league_id", "driver", "circuit"), ("season", "round"))

# One row per start, so preceding rows can include a teammate's from the same or even a later race.
TEAM_BY_DRIVER = Timeline(("league_id", "team"), ("driver", "season", "round"))
TEAM_STARTS = Timeline(("league_id", "team"), ("season", "round", "driver"))
TEAM_SEASON_STARTS = Timeline(("league_id", "team", "season"), ("round", "driver"))

# One row per race.
TEAM_RACES = Timeline(("league_id", "team"), ("season", "round"))
TEAM_SEASON_RACES = Timeline(("league_id", "team", "season"), ("round",))
LEAGUE_RACES = Timeline(("league_id",), ("season", "round"))
SEASON_RACES = Timeline(("league_id", "season"), ("round",))


def compute_start_landmarks(
    starts: DataFrame, rows_per_sample: int = ROWS_PER_SAMPLE
) -> BoundarySamples:
    """Compute boundary samples shared by all these timelines, so that a job samples only once."""
    extra_cols = [name for name in ("team", "circuit") if name in starts.columns]
    return draw_landmarks(starts, START_KEYS, extra_cols, rows_per_sample)
