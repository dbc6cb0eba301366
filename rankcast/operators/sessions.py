"""Aggregate schedule, lap and weather data to one row per race or per race and driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when

from rankcast.functions.numbers import nan_to_null, millis_to_seconds, snap_to_zero
from rankcast.operators.joins import join_summary
from rankcast.operators.versions import get_latest_records
from rankcast.racing import COLLECTED_SEASONS, RACE_KEYS, START_KEYS


def get_scheduled_races(
    schedule_df: DataFrame, seasons: Sequence[int] = COLLECTED_SEASONS
) -> DataFrame:
    """Return the latest schedule record for each race in ``seasons``, excluding testing events."""
    races_df = schedule_df.filter(col("season").isin(*seasons)).filter(
        "round != 0 AND is_testing IS NOT TRUE"
    )
    return get_latest_records(races_df, RACE_KEYS, "event_id").select(
        *RACE_KEYS, "event_name", "circuit_name"
    )


def get_best_laps(laps_df: DataFrame, lap_time_col: str = "lap_time_ms") -> DataFrame:
    """Return each driver's ``best_lap_ms`` per session, or null if they have no timed laps."""
    valid_laps_df = laps_df.filter(isnotnull("driver"))
    return valid_laps_df.groupBy(*START_KEYS).agg(
        F.min(lap_time_col).alias("best_lap_ms")
    )


def with_gap_to_pole(
    best_laps_df: DataFrame, races_df: DataFrame | None = None
) -> DataFrame:
    """Add the gap in seconds to the session's fastest lap, optionally filtering to ``races_df``."""
    pole_times_df = best_laps_df.groupBy(*RACE_KEYS).agg(
        F.min("best_lap_ms").alias("_pole_ms")
    )
    if races_df is not None:
        pole_times_df = pole_times_df.join(races_df.select(*RACE_KEYS), list(RACE_KEYS))
    gap_seconds = millis_to_seconds(col("best_lap_ms").cast("double") - col("_pole_ms"))
    return (
        join_summary(best_laps_df, pole_times_df, RACE_KEYS)
        .withColumn("gap_to_pole", gap_seconds)
        .drop("_pole_ms")
    )


def compute_qualifying_gaps(laps_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Compute the best lap and gap to pole for each driver with a lap in the given races."""
    return with_gap_to_pole(get_best_laps(laps_df), races_df)


def to_weather_aggregates(samples_df: DataFrame) -> DataFrame:
    """Convert each weather sample to a partial aggregate that ``add_tallies`` can merge."""
    air_temp = nan_to_null("air_temp")
    return samples_df.select(
        *RACE_KEYS,
        lit(1).cast("bigint").alias("samples"),
        when(col("rainfall"), col("sampled_at")).alias("first_rain_at"),
        air_temp.alias("air_temp_sum"),
        air_temp.isNotNull().cast("bigint").alias("air_temp_count"),
    )


def add_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates per race and derive ``is_wet_race`` and the mean ``air_temp``."""
    totals_df = tallies.groupBy(*RACE_KEYS).agg(
        F.sum("samples").alias("samples"),
        F.min("first_rain_at").alias("first_rain_at"),
        F.sum("air_temp_sum").alias("air_temp_sum"),
        F.sum("air_temp_count").alias("air_temp_count"),
    )
    return totals_df.withColumns(
        {
            "is_wet_race": isnotnull("first_rain_at").cast("int"),
            "air_temp": snap_to_zero(try_divide("air_temp_sum", "air_temp_count")),
        }
    )


def aggregate_race_weather(samples_df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Return the wet flag and mean air temperature for each race in ``races_df`` with samples."""
    weather_df = add_tallies(to_weather_aggregates(samples_df)).join(
        races_df.select(*RACE_KEYS), list(RACE_KEYS)
    )
    return weather_df.select(*RACE_KEYS, "is_wet_race", "air_temp")
