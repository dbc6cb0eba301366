"""Clean and deduplicate raw results to one row per race and starter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rankcast.functions.numbers import nan_to_null
from rankcast.operators.versions import get_latest_records
from rankcast.racing import (
    DID_NOT_START,
    FIELD_SIZE,
    FINISHED_STATUSES,
    RACE_KEYS,
    START_KEYS,
)
from rankcast.sources.schemas import CLEANED_RESULTS_SCHEMA, VERSIONED_RESULTS_SCHEMA

_COLUMN_RENAMES = {
    "abbreviation": "driver",
    "full_name": "driver_name",
    "team_name": "team",
    "circuit_name": "circuit",
}


def clean_position(col_name: str, field_size: int = FIELD_SIZE) -> Column:
    """Cast a raw position to an integer, filling missing values with last place."""
    return coalesce(nan_to_null(col_name).cast("int"), lit(field_size))


def clean_values(
    raw_df: DataFrame,
    finished_statuses: Sequence[str] = FINISHED_STATUSES,
    field_size: int = FIELD_SIZE,
) -> DataFrame:
    """Rename raw columns, clean positions and points, and add ``dnf`` and ``started`` flags."""
    status = col("status")
    return raw_df.withColumnsRenamed(_COLUMN_RENAMES).withColumns(
        {
            "grid_position": clean_position("grid_position", field_size),
            "finish_position": clean_position("finish_position", field_size),
            "points": nan_to_null("points"),
            "dnf": when(status.isin(*finished_statuses), 0).otherwise(1),
            "started": ~status.eqNullSafe(DID_NOT_START),
        }
    )


def clean_result_versions(results_df: DataFrame) -> DataFrame:
    """Clean every result version. Non-starters are kept, as they can supersede an older version."""
    return clean_values(results_df).select(*VERSIONED_RESULTS_SCHEMA.names)


def newest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_records(versions, START_KEYS, "result_id")


def filter_starters(cleaned_df: DataFrame) -> DataFrame:
    return cleaned_df.filter("started").select(*CLEANED_RESULTS_SCHEMA.names)


def get_latest_starts(results_df: DataFrame) -> DataFrame:
    """Return the latest cleaned result for each race and driver, excluding non-starters."""
    return filter_starters(newest_versions(clean_result_versions(results_df)))


def filter_finishers(starts_df: DataFrame) -> DataFrame:
    return starts_df.filter("dnf = 0")


def filter_races(
    df: DataFrame, league: int | None, season: int | None, round_number: int | None
) -> DataFrame:
    """Filter by league, season and round, ignoring any that are ``None``."""
    for name, value in zip(RACE_KEYS, (league, season, round_number)):
        if value is not None:
            df = df.filter(col(name) == value)
    return df
