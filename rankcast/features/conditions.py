"""Race conditions used to segment starts. These are not model inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from rankcast.features.timelines import DRIVER_CAREER
from rankcast.operators.blocks import draw_landmarks
from rankcast.operators.fields import Fields
from rankcast.operators.joins import join_summary
from rankcast.racing import RACE_KEYS

FACTORS = ("experience", "weather", "circuit", "safety_car")
UNKNOWN = "unknown"

# A lap counts as run under caution if its median time exceeds this multiple of the race median.
SLOWDOWN_THRESHOLD = 1.25


def flag_slowed_races(
    laps: DataFrame, threshold: float = SLOWDOWN_THRESHOLD
) -> DataFrame:
    """Return a ``was_slowed`` flag for each race with a timed lap.

    A race is flagged if any lap's median time exceeds ``threshold`` times the race median.
    Medians are exact and use every record with a lap number and a time, including duplicates.
    """
    timed_laps = laps.dropna(subset=["lap_number", "lap_time_ms"])
    landmarks = draw_landmarks(timed_laps, (*RACE_KEYS, "lap_number", "lap_time_ms"))
    timed_laps = timed_laps.select(*RACE_KEYS, "lap_number", "lap_time_ms")
    for name, keys in {
        "race_median": RACE_KEYS,
        "lap_median": (*RACE_KEYS, "lap_number"),
    }.items():
        timed_laps = Fields(landmarks, keys).with_median(
            timed_laps, name, "lap_time_ms"
        )
    is_slow = col("lap_median") > threshold * col("race_median")
    return timed_laps.groupBy(*RACE_KEYS).agg(bool_or(is_slow).alias("was_slowed"))


def with_conditions(
    df: DataFrame, starts: DataFrame, weather: DataFrame, laps: DataFrame
) -> DataFrame:
    """Add one segment label column per factor. ``df`` must have a ``circuit`` column.

    A driver is a rookie throughout the season of their first start in the league.
    """
    debuts = starts.groupBy(*DRIVER_CAREER.keys).agg(
        F.min("season").alias("debut_season")
    )
    df = join_summary(df, debuts, DRIVER_CAREER.keys)
    df = join_summary(df, weather.select(*RACE_KEYS, "is_wet_race"), RACE_KEYS, "left")
    df = join_summary(df, flag_slowed_races(laps), RACE_KEYS, "left")
    segments = (
        _label_condition(col("season") == col("debut_season"), "rookie", "experienced"),
        _label_condition(col("is_wet_race") == 1, "wet", "dry"),
        coalesce("circuit", lit(UNKNOWN)),
        _label_condition(col("was_slowed"), "slowed", "normal"),
    )
    labelled = df.withColumns(dict(zip(FACTORS, segments)))
    return labelled.drop("debut_season", "is_wet_race", "was_slowed")


def _label_condition(condition: Column, true_label: str, false_label: str) -> Column:
    return when(condition, true_label).when(~condition, false_label).otherwise(UNKNOWN)
