"""Streaming tables built from race results, including duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rankcast.features.drivers import compute_current_form
from rankcast.operators.cleaning import newest_versions, clean_result_versions
from rankcast.operators.fields import Fields
from rankcast.racing import START_KEYS
from rankcast.session import resolve_output_dir
from rankcast.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    START_KEY_SCHEMA,
    STRING,
    VERSIONED_RESULTS_SCHEMA,
    schema,
)
from rankcast.sources.tables import StoredTable
from rankcast.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

__all__ = ["stream_clean_results", "stream_driver_form", "stream_championship_table"]

OUTCOMES_SCHEMA = schema(
    START_KEY_SCHEMA,
    grid_position=INT,
    finish_position=INT,
    points=DOUBLE,
    dnf=INT,
    result_id=BIGINT,
    started=BOOLEAN,
)
DRIVER_FORM_SCHEMA = schema(
    league_id=BIGINT,
    driver=STRING,
    starts=BIGINT,
    last_season=INT,
    last_round=INT,
    driver_recent_form=DOUBLE,
    dnf_rate_last5=DOUBLE,
    avg_position_gain=DOUBLE,
    weighted_finish_form=DOUBLE,
)
CHAMPIONSHIPS_SCHEMA = schema(
    league_id=BIGINT,
    season=INT,
    driver=STRING,
    starts=BIGINT,
    points=DOUBLE,
    standing=INT,
)

_DRIVER_KEYS = ("league_id", "driver")
_CHAMPIONSHIP_KEYS = ("league_id", "season")
_CHAMPIONSHIP_DRIVER_KEYS = (*_CHAMPIONSHIP_KEYS, "driver")


def stream_clean_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain the cleaned results. Tombstones prevent withdrawn results from reappearing."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_results"
    table = StoredTable(spark, f"{job_dir}/table", VERSIONED_RESULTS_SCHEMA, START_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(clean_result_versions(batch_df), newest_versions, batch_id)

    run_stream(pace.read(spark, data_dir, "race_results"), process_batch, job_dir, pace)
    return table.read().filter("started").drop("started")


def stream_driver_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each driver's form ahead of their next race, recomputing only changed drivers."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_form"
    outcomes_table = StoredTable(
        spark, f"{job_dir}/outcomes", OUTCOMES_SCHEMA, START_KEYS
    )
    table = StoredTable(spark, f"{job_dir}/table", DRIVER_FORM_SCHEMA, _DRIVER_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = clean_result_versions(batch_df).select(*OUTCOMES_SCHEMA.names)
        outcomes_table.merge(versions_df, newest_versions, batch_id)
        changed_keys_df = versions_df.select(*_DRIVER_KEYS).distinct()
        table.replace(
            changed_keys_df,
            compute_current_form(
                outcomes_table.lookup(changed_keys_df).filter("started")
            ),
            batch_id,
        )

    run_stream(pace.read(spark, data_dir, "race_results"), process_batch, job_dir, pace)
    return table.read()


def stream_championship_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain championship standings by recomputing changed drivers' points and re-ranking."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_championships"
    outcomes_table = StoredTable(
        spark, f"{job_dir}/outcomes", OUTCOMES_SCHEMA, START_KEYS
    )
    table = StoredTable(
        spark, f"{job_dir}/table", CHAMPIONSHIPS_SCHEMA, _CHAMPIONSHIP_DRIVER_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = clean_result_versions(batch_df).select(*OUTCOMES_SCHEMA.names)
        outcomes_table.merge(versions_df, newest_versions, batch_id)
        changed_keys_df = versions_df.select(*_CHAMPIONSHIP_DRIVER_KEYS).distinct()
        championships_df = versions_df.select(*_CHAMPIONSHIP_KEYS).distinct()
        # Round the totals so that floating-point summation order can't break a tie.
        updated_df = (
            outcomes_table.lookup(changed_keys_df)
            .filter("started")
            .fillna({"points": 0.0})
            .groupBy(*_CHAMPIONSHIP_DRIVER_KEYS)
            .agg(
                count("*").alias("starts"), F.round(F.sum("points"), 9).alias("points")
            )
        )
        existing_df = table.lookup(championships_df)
        unchanged_df = existing_df.join(
            changed_keys_df, list(_CHAMPIONSHIP_DRIVER_KEYS), "left_anti"
        )
        totals_df = updated_df.unionByName(unchanged_df.drop("standing"))
        ranker = Fields.of(totals_df, _CHAMPIONSHIP_KEYS)
        ranked_df = ranker.with_standing(totals_df, "standing", -col("points"))
        table.revise(existing_df, ranked_df, batch_id)

    run_stream(pace.read(spark, data_dir, "race_results"), process_batch, job_dir, pace)
    return table.read()
