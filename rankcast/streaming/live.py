"""Estimate the finishing order after each lap of a live race."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    sqrt,
    unix_micros,
    when,
)

from rankcast.features.design import with_split
from rankcast.features.drivers import compute_pre_race_form
from rankcast.features.encodings import MID_FIELD
from rankcast.models.base import TrainingSet
from rankcast.models.fitting import log_feature_weights
from rankcast.models.linear import LinearRegressor, LinearModel
from rankcast.operators.blocks import (
    BoundarySamples,
    Timeline,
    draw_landmarks,
    find_skewed_keys,
)
from rankcast.operators.cleaning import filter_finishers
from rankcast.operators.fields import Fields
from rankcast.operators.history import HistoryWindow
from rankcast.operators.joins import join_summary, join_within_group, semi_join
from rankcast.plans.inputs import load_starts
from rankcast.racing import DEFAULT_SPLIT, LABEL, RACE_KEYS, START_KEYS, SeasonSplit
from rankcast.session import materialize, resolve_output_dir
from rankcast.sources.feeds import read_feed
from rankcast.sources.folders import Folder
from rankcast.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    START_KEY_SCHEMA,
    TIMESTAMP,
    schema,
)
from rankcast.sources.tables import StoredTable
from rankcast.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

__all__ = ["live_position_estimates"]

STORED_LAPS_SCHEMA = schema(
    START_KEY_SCHEMA, lap_number=INT, lap_time_ms=BIGINT, recorded_at=TIMESTAMP
)
ENTRANTS_SCHEMA = schema(START_KEY_SCHEMA, pre_race_estimate=DOUBLE)
LAP_ESTIMATES_SCHEMA = schema(
    START_KEY_SCHEMA,
    lap_number=INT,
    recorded_at=TIMESTAMP,
    track_position=INT,
    prediction=DOUBLE,
    predicted_position=INT,
)

# Number of a driver's most recent finishes averaged for the pre-race estimate.
FORM_WINDOW_SIZE = 10

_DRIVER_LAP_KEYS = (*START_KEYS, "lap_number")
_RACE_LAP_KEYS = (*RACE_KEYS, "lap_number")
_SIGNAL_COLUMNS = (
    "pre_race_estimate",
    "track_pull",
    "usual_pull",
    "pace_pull",
    "early_pull",
    "wet_pull",
)
_MODEL_FILE = "model.json"


def live_position_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Maintain each car's estimated finishing position after every completed lap.

    Only lap data is required for a race. Each estimate starts from the driver's recent form and is
    adjusted for track position and pace rank, with weights learned from the training seasons. It
    uses only laps and rainfall up to that point. A late-arriving lap updates the subsequent
    estimates for its race. The model is fitted once and saved, so restarts reuse it.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/live_estimates"
    model = _get_or_fit_model(spark, data_dir, Folder(spark, job_dir), split)
    laps_table = StoredTable(
        spark, f"{job_dir}/laps", STORED_LAPS_SCHEMA, _DRIVER_LAP_KEYS, rebalance=False
    )
    entrants_table = StoredTable(
        spark, f"{job_dir}/entrants", ENTRANTS_SCHEMA, START_KEYS
    )
    table = StoredTable(
        spark,
        f"{job_dir}/table",
        LAP_ESTIMATES_SCHEMA,
        _DRIVER_LAP_KEYS,
        rebalance=False,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = _filter_valid_laps(batch_df)
        has_earlier_laps = laps_table.exists
        laps_table.merge(batch_df, distinct_laps, batch_id)
        cars_df = materialize(batch_df.select(*START_KEYS).distinct())
        races_df = cars_df.select(*RACE_KEYS).distinct()
        new_entrants_df = materialize(
            cars_df.join(entrants_table.lookup(races_df), list(START_KEYS), "anti")
        )
        if not new_entrants_df.isEmpty():
            priors_df = compute_pre_race_estimates(
                new_entrants_df, load_starts(spark, data_dir)
            )
            entrants_table.replace(new_entrants_df, priors_df, batch_id)
        weather_df = semi_join(read_feed(spark, data_dir, "weather_samples"), races_df)
        race_laps_df = (
            laps_table.lookup(races_df) if has_earlier_laps else laps_table.read()
        )
        signals = compute_lap_signals(
            race_laps_df, entrants_table.lookup(races_df), weather_df
        )
        table.revise(
            table.lookup(races_df), compute_lap_estimates(*signals, model), batch_id
        )

    run_stream(pace.read(spark, data_dir, "race_laps"), process_batch, job_dir, pace)
    return table.read()


def distinct_laps(laps: DataFrame) -> DataFrame:
    """Deduplicate by car and lap, taking the minimum timestamp and lap time. Keeps untimed laps."""
    grouped_laps = _filter_valid_laps(laps).groupBy(*_DRIVER_LAP_KEYS)
    return grouped_laps.agg(
        *(F.min(name).alias(name) for name in ("lap_time_ms", "recorded_at"))
    )


def compute_pre_race_estimates(cars: DataFrame, starts: DataFrame) -> DataFrame:
    """Average each driver's recent finishes, defaulting to mid-field if there are none."""
    history_df = semi_join(
        filter_finishers(starts), cars.select("league_id", "driver").distinct()
    )
    estimate = coalesce("driver_recent_form", lit(MID_FIELD)).alias("pre_race_estimate")
    return compute_pre_race_form(cars, history_df, FORM_WINDOW_SIZE).select(
        *START_KEYS, estimate
    )


def compute_lap_signals(
    laps: DataFrame, entrants_df: DataFrame, weather_df: DataFrame
) -> tuple[DataFrame, BoundarySamples]:
    """Compute per-lap ``track_position`` and running features relative to the pre-race estimate.

    Every step operates within a race, so laps are shuffled only once unless a race key is skewed.
    """
    boundary_samples = draw_landmarks(laps, _DRIVER_LAP_KEYS)
    rain_df = (
        weather_df.filter("rainfall")
        .groupBy(*RACE_KEYS)
        .agg(F.min("sampled_at").alias("_rain_at"))
    )
    if find_skewed_keys(boundary_samples, RACE_KEYS):
        enriched_df = join_summary(
            join_summary(laps, entrants_df, START_KEYS), rain_df, RACE_KEYS, "left"
        )
    else:
        enriched_df = join_within_group(
            RACE_KEYS, laps, {START_KEYS: entrants_df, RACE_KEYS: rain_df}
        )
        enriched_df = enriched_df.filter(isnotnull("pre_race_estimate"))
    lap_ranker = Fields(boundary_samples, _RACE_LAP_KEYS)
    df = lap_ranker.with_standing(
        enriched_df, "track_position", unix_micros("recorded_at")
    )
    df = lap_ranker.with_standing(df, "_lap_place", "lap_time_ms")
    df = df.withColumn("_lap_place", coalesce("_lap_place", "track_position"))
    history = HistoryWindow(df, Timeline(START_KEYS, ("lap_number",)), boundary_samples)

    def running_mean(column: str) -> Column:
        return (history.sum(column) + col(column)) / (history.count() + 1)

    # Measure pace by lap-time rank, so that a pit stop counts as just one slow lap.
    df = history.with_columns(
        _pace=running_mean("_lap_place"), _usual_place=running_mean("track_position")
    )
    df = lap_ranker.with_standing(df, "_pace_place", "_pace")

    def delta_from_prior(column: str) -> Column:
        return col(column) - col("pre_race_estimate")

    pace_delta = delta_from_prior("_pace_place")
    signal_columns = {
        "track_pull": delta_from_prior("track_position"),
        "usual_pull": delta_from_prior("_usual_place"),
        "pace_pull": pace_delta,
        "early_pull": pace_delta / sqrt(greatest("lap_number", lit(1))),
        "wet_pull": when(col("_rain_at") <= col("recorded_at"), pace_delta).otherwise(
            0.0
        ),
    }
    return df.withColumns(signal_columns), boundary_samples


def compute_lap_estimates(
    signals_df: DataFrame, boundary_samples: BoundarySamples, model: LinearModel
) -> DataFrame:
    """Predict finishing positions, using track position if the model had no training data."""
    scored_df = signals_df.withColumn(
        "prediction", coalesce(model.prediction(), "track_position")
    )
    ranked_df = Fields(boundary_samples, _RACE_LAP_KEYS).with_order(
        scored_df, "predicted_position", "prediction"
    )
    return ranked_df.select(*LAP_ESTIMATES_SCHEMA.names)


def _filter_valid_laps(laps: DataFrame) -> DataFrame:
    valid_df = laps.dropna(subset=["driver", "lap_number", "recorded_at"])
    return valid_df.select(*STORED_LAPS_SCHEMA.names)


def _get_or_fit_model(
    spark: SparkSession, data_dir: str, folder: Folder, split: SeasonSplit
) -> LinearModel:
    if folder.holds(_MODEL_FILE):
        return LinearModel(**folder.read_json(_MODEL_FILE))
    starts_df = load_starts(spark, data_dir)
    laps_df = read_feed(spark, data_dir, "race_laps").filter(
        col("season").isin(*split.weights)
    )
    cars_df = materialize(_filter_valid_laps(laps_df).select(*START_KEYS).distinct())
    labels_df = with_split(filter_finishers(starts_df), split).select(
        *START_KEYS, LABEL, "weight"
    )
    entrants_df = compute_pre_race_estimates(cars_df, starts_df).join(
        labels_df, list(START_KEYS), "left"
    )
    weather_df = read_feed(spark, data_dir, "weather_samples")
    signals_df, _ = compute_lap_signals(distinct_laps(laps_df), entrants_df, weather_df)
    model = LinearRegressor().fit(TrainingSet(signals_df, _SIGNAL_COLUMNS))
    log_feature_weights("live estimate", model)
    if model.coefficients is not None:
        folder.add_json(_MODEL_FILE, asdict(model))
    return model
