"""Monitor forecast error as forecasts and results stream in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from rankcast.functions.numbers import nan_to_null, snap_to_zero
from rankcast.operators.cleaning import clean_result_versions
from rankcast.operators.forecasts import join_finisher_results
from rankcast.operators.versions import get_latest_records
from rankcast.racing import LABEL, RACE_KEYS, START_KEYS
from rankcast.session import resolve_output_dir
from rankcast.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    RACE_KEY_SCHEMA,
    START_KEY_SCHEMA,
    STRING,
    schema,
)
from rankcast.sources.tables import StoredTable
from rankcast.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

__all__ = ["stream_forecast_error"]

# The latest result and latest forecast per model for each start. Result rows have a null model.
STATEMENTS_SCHEMA = schema(
    START_KEY_SCHEMA,
    model=STRING,
    version=BIGINT,
    score=DOUBLE,
    grid_position=INT,
    finish_position=INT,
    dnf=INT,
)
RACE_ERRORS_SCHEMA = schema(
    RACE_KEY_SCHEMA,
    model=STRING,
    scored_rows=BIGINT,
    signed=DOUBLE,
    absolute=DOUBLE,
    of_grid=DOUBLE,
)
SEASON_ERRORS_SCHEMA = schema(
    league_id=BIGINT,
    season=INT,
    model=STRING,
    scored_rows=BIGINT,
    mean_error=DOUBLE,
    raw_mae=DOUBLE,
    grid_mae=DOUBLE,
)

_LEAGUE_SEASON_KEYS = ("league_id", "season")


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each model's error metrics per league and season.

    Forecasts and results may arrive in either order. Each batch rescores only the affected races.
    Seasons are then aggregated from stored per-race sums, so superseded records no longer count.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_forecast_errors"
    records_table = StoredTable(
        spark, f"{job_dir}/statements", STATEMENTS_SCHEMA, START_KEYS
    )
    race_errors_table = StoredTable(
        spark, f"{job_dir}/races", RACE_ERRORS_SCHEMA, RACE_KEYS
    )
    table = StoredTable(
        spark, f"{job_dir}/table", SEASON_ERRORS_SCHEMA, _LEAGUE_SEASON_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_table.merge(
            batch_df,
            lambda df: get_latest_records(df, (*START_KEYS, "model"), "version"),
            batch_id,
        )
        races_df = batch_df.select(*RACE_KEYS).distinct()
        race_errors_table.replace(
            races_df, _compute_error_sums(records_table.lookup(races_df)), batch_id
        )
        seasons_df = batch_df.select(*_LEAGUE_SEASON_KEYS).distinct()
        table.replace(
            seasons_df,
            _compute_mean_errors(race_errors_table.lookup(seasons_df)),
            batch_id,
        )

    forecasts_df = pace.read(spark, data_dir, "forecast_log").select(
        *START_KEYS,
        "model",
        col("forecast_id").alias("version"),
        nan_to_null("score").alias("score"),
    )
    results_df = clean_result_versions(
        pace.read(spark, data_dir, "race_results")
    ).select(
        *START_KEYS, col("result_id").alias("version"), "grid_position", LABEL, "dnf"
    )
    run_stream(
        forecasts_df.unionByName(results_df, allowMissingColumns=True),
        process_batch,
        job_dir,
        pace,
    )
    return table.read()


def _compute_error_sums(records_df: DataFrame) -> DataFrame:
    forecasts_df = records_df.dropna(subset="score").select(
        *START_KEYS, "model", "score"
    )
    error = col("score") - col(LABEL)
    return (
        join_finisher_results(forecasts_df, records_df.filter(isnull("model")))
        .groupBy(*RACE_KEYS, "model")
        .agg(
            count("*").alias("scored_rows"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(F.abs(col("grid_position") - col(LABEL)))
            .cast("double")
            .alias("of_grid"),
        )
    )


def _compute_mean_errors(error_sums_df: DataFrame) -> DataFrame:
    row_count = F.sum("scored_rows")
    return error_sums_df.groupBy(*_LEAGUE_SEASON_KEYS, "model").agg(
        row_count.alias("scored_rows"),
        snap_to_zero(F.sum("signed") / row_count).alias("mean_error"),
        (F.sum("absolute") / row_count).alias("raw_mae"),
        (F.sum("of_grid") / row_count).alias("grid_mae"),
    )
