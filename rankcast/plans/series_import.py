"""Import a single racing series from three CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rankcast.operators.cleaning import clean_values, filter_starters
from rankcast.operators.sheets import SHEET_COLUMNS
from rankcast.plans.archive import store_cleaned
from rankcast.plans.feature_store import build_feature_table
from rankcast.racing import RACE_KEYS, START_KEYS
from rankcast.session import resolve_output_dir
from rankcast.sources.csv_files import read_foreign_csv
from rankcast.sources.schemas import (
    DOUBLE,
    INT,
    QUALIFYING_GAPS_SCHEMA,
    RACE_WEATHER_SCHEMA,
    SHEET_LINE_SCHEMA,
    STRING,
    schema,
)
from rankcast.sources.sinks import store_csv

__all__ = ["import_series"]

# Schemas of the three input files. Field names match the CSV headers.
RESULTS_FILE_SCHEMA = schema(
    **{
        header: SHEET_LINE_SCHEMA[name].dataType
        for header, name in SHEET_COLUMNS.items()
    },
    Season=INT,
    Round=INT,
    EventName=STRING,
    CircuitName=STRING,
)
QUALIFYING_FILE_SCHEMA = schema(
    Driver=STRING, gap_to_pole=DOUBLE, season=INT, round=INT
)
WEATHER_FILE_SCHEMA = schema(season=INT, round=INT, is_wet_race=INT, air_temp=DOUBLE)

_COLUMN_RENAMES = SHEET_COLUMNS | {
    "EventName": "event_name",
    "CircuitName": "circuit_name",
}


def import_series(
    spark: SparkSession,
    output_dir: str | None = None,
    *,
    results_csv: str,
    qualifying_csv: str,
    weather_csv: str,
    league: int = 1,
    splittable: bool = False,
) -> DataFrame:
    """Build the ``features`` table from one series' results, qualifying and weather files.

    The files have no IDs to distinguish a correction from the original, so exact duplicates are
    dropped and conflicting rows fail the job. Set ``splittable`` to read each file in parallel.
    """

    def read_input(path: str, file_schema: StructType) -> DataFrame:
        column_names = (
            _COLUMN_RENAMES.get(name, name.lower()) for name in file_schema.names
        )
        df = (
            read_foreign_csv(spark, path, file_schema, splittable)
            .toDF(*column_names)
            .distinct()
        )
        return df.withColumn("league_id", lit(league).cast("bigint"))

    def validate_unique(df: DataFrame, keys: tuple[str, ...], path: str) -> DataFrame:
        if duplicate := df.groupBy(*keys).count().filter("count > 1").first():
            raise ValueError(f"{path} has contradicting lines for {duplicate[1:-1]}")
        return df

    output_dir = resolve_output_dir(spark, output_dir)
    results_df = validate_unique(
        clean_values(read_input(results_csv, RESULTS_FILE_SCHEMA)),
        START_KEYS,
        results_csv,
    )
    gaps_df = validate_unique(
        read_input(qualifying_csv, QUALIFYING_FILE_SCHEMA), START_KEYS, qualifying_csv
    )
    weather_df = validate_unique(
        read_input(weather_csv, WEATHER_FILE_SCHEMA), RACE_KEYS, weather_csv
    )
    store_cleaned(filter_starters(results_df), output_dir)
    store_csv(gaps_df.to(QUALIFYING_GAPS_SCHEMA), f"{output_dir}/qualifying_gaps")
    store_csv(weather_df.to(RACE_WEATHER_SCHEMA), f"{output_dir}/race_weather")
    return build_feature_table(spark, None, output_dir, collected_dir=output_dir)
