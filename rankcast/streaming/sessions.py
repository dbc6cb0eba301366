"""Streaming jobs for result sheets, qualifying laps and weather readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rankcast.operators.fields import Fields
from rankcast.operators.sessions import (
    add_tallies,
    get_best_laps,
    to_weather_aggregates,
    with_gap_to_pole,
)
from rankcast.operators.sheets import (
    newest_sheets,
    rate_sheets,
    rejected_sheets,
    sheet_results,
)
from rankcast.plans.inputs import load_races
from rankcast.racing import COLLECTED_SEASONS, RACE_KEYS, START_KEYS
from rankcast.session import resolve_output_dir
from rankcast.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    QUALIFYING_GAPS_SCHEMA,
    RACE_KEY_SCHEMA,
    RAW_RESULTS_SCHEMA,
    TIMESTAMP,
    schema,
)
from rankcast.sources.sinks import store_parquet
from rankcast.sources.tables import StoredTable
from rankcast.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    cached,
    run_stream,
)

__all__ = ["stream_result_files", "stream_qualifying_gaps", "stream_weather_summary"]

SHEET_RESULTS_SCHEMA = schema(schema(file_id=BIGINT, line_no=INT), RAW_RESULTS_SCHEMA)
PROVISIONAL_ORDER_SCHEMA = schema(QUALIFYING_GAPS_SCHEMA, provisional_pos=INT)
WEATHER_AGGREGATES_SCHEMA = schema(
    RACE_KEY_SCHEMA,
    samples=BIGINT,
    is_wet_race=INT,
    first_rain_at=TIMESTAMP,
    air_temp=DOUBLE,
    air_temp_sum=DOUBLE,
    air_temp_count=BIGINT,
)


def stream_result_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    seasons: Sequence[int] = COLLECTED_SEASONS,
) -> DataFrame:
    """Keep the latest valid result sheet for each scheduled race and quarantine invalid files."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_sheets"
    table = StoredTable(spark, f"{job_dir}/table", SHEET_RESULTS_SCHEMA)
    races_df = load_races(spark, data_dir, seasons)

    def filter_to_latest_file(lines_df: DataFrame) -> DataFrame:
        """Keep each race's latest sheet. There are at most two: one stored and one incoming."""
        with_latest_df = lines_df.withColumn(
            "newest", F.max("file_id").over(Window.partitionBy(*RACE_KEYS))
        )
        return with_latest_df.filter("file_id = newest").distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(rate_sheets(batch_df)) as validated_df:
            store_parquet(
                rejected_sheets(validated_df), f"{job_dir}/quarantine/batch={batch_id}"
            )
            lines_df = sheet_results(
                races_df.join(newest_sheets(validated_df), list(RACE_KEYS))
            )
            table.merge(lines_df, filter_to_latest_file, batch_id)

    run_stream(pace.read(spark, data_dir, "result_files"), process_batch, job_dir, pace)
    return table.read().drop("line_no")


def stream_qualifying_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the best laps, gaps to pole and provisional order for each qualifying session."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_qualifying"
    table = StoredTable(spark, f"{job_dir}/table", PROVISIONAL_ORDER_SCHEMA)

    def rank_best_laps(laps_df: DataFrame) -> DataFrame:
        best_laps_df = get_best_laps(laps_df, "best_lap_ms")
        gaps_df = with_gap_to_pole(best_laps_df)
        return Fields.of(best_laps_df).with_standing(
            gaps_df, "provisional_pos", "best_lap_ms"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.select(
            *START_KEYS, col("lap_time_ms").alias("best_lap_ms")
        )
        table.merge(candidates_df, rank_best_laps, batch_id)

    run_stream(
        pace.read(spark, data_dir, "qualifying_laps"), process_batch, job_dir, pace
    )
    return table.read()


def stream_weather_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the wet flag, first rainfall time and mean air temperature for each race."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_weather"
    table = StoredTable(spark, f"{job_dir}/table", WEATHER_AGGREGATES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(to_weather_aggregates(batch_df), add_tallies, batch_id)

    run_stream(
        pace.read(spark, data_dir, "weather_samples"), process_batch, job_dir, pace
    )
    return table.read().drop("air_temp_sum", "air_temp_count")
