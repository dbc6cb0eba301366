"""Features from a driver's previous starts. Retirements count like any other result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    least,
    lit,
    min_by,
    row_number,
    when,
)

from rankcast.features.timelines import DRIVER_AT_CIRCUIT, DRIVER_CAREER, DRIVER_SEASON
from rankcast.functions.numbers import places_gained, snap_to_zero
from rankcast.operators.blocks import BoundarySamples, Timeline
from rankcast.operators.fields import Fields
from rankcast.operators.history import HistoryWindow, decay_rate, decay_lookback_rows
from rankcast.racing import LABEL, RACE_KEYS, START_KEYS
from rankcast.session import materialize

RECENT_STARTS = 5
FORM_SPAN = 5

# Form metrics computed as a rolling mean over recent starts, mapped to their source columns.
_RECENT_MEANS = {
    "driver_recent_form": LABEL,
    "dnf_rate_last5": "dnf",
    "avg_position_gain": "position_gain",
    "driver_vs_field": "_to_field",
    "teammate_delta": "_to_team",
}
FORM_METRICS = (*_RECENT_MEANS, "weighted_finish_form")


def with_driver_form(
    starts: DataFrame,
    landmarks: BoundarySamples,
    measures: Sequence[str] = FORM_METRICS,
    recent: int = RECENT_STARTS,
    span: float = FORM_SPAN,
) -> DataFrame:
    """Add ``position_gain`` and the selected form metrics, which share one shuffle by driver."""
    df = starts.withColumn("position_gain", places_gained())
    if "driver_vs_field" in measures:
        df = _with_group_mean_diff(df, landmarks, "_to_field", RACE_KEYS)
    if "teammate_delta" in measures:
        df = _with_group_mean_diff(df, landmarks, "_to_team", (*RACE_KEYS, "team"))
    history = HistoryWindow(df, DRIVER_CAREER, landmarks)

    def build_metric(name: str) -> Column:
        if name == "weighted_finish_form":
            return history.decayed_mean(LABEL, span)
        return history.mean(_RECENT_MEANS[name], recent)

    form = history.with_columns(**{name: build_metric(name) for name in measures})
    delta_cols = [
        name for name in ("driver_vs_field", "teammate_delta") if name in measures
    ]
    snapped_deltas = {name: snap_to_zero(name) for name in delta_cols}
    return form.withColumns(snapped_deltas).drop("_to_field", "_to_team")


def _with_group_mean_diff(
    starts: DataFrame, landmarks: BoundarySamples, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add the finish position minus its group mean, which includes the current row.

    The result is null if the last grouping key is null.
    """
    means = Fields(landmarks, keys).with_aggregates(starts, **{output_col: avg(LABEL)})
    return means.withColumn(
        output_col, when(isnotnull(keys[-1]), col(LABEL) - col(output_col))
    )


def sum_prior_points(history: HistoryWindow) -> Column:
    """Sum points over preceding rows. The row after a null gets 0; then the running sum resumes."""
    return when(history.previous("points").isNull(), 0.0).otherwise(
        history.sum("points")
    )


def with_driver_points(starts: DataFrame, landmarks: BoundarySamples) -> DataFrame:
    """Add ``driver_points_before_race``, the driver's season-to-date championship points."""
    history = HistoryWindow(starts, DRIVER_SEASON, landmarks)
    return history.with_columns(driver_points_before_race=sum_prior_points(history))


def with_driver_standing(starts: DataFrame, landmarks: BoundarySamples) -> DataFrame:
    """Add ``driver_standings_pos``, the rank by pre-race points among the race's starters."""
    points_desc = -col("driver_points_before_race")
    return Fields(landmarks).with_standing(starts, "driver_standings_pos", points_desc)


def with_circuit_record(starts: DataFrame, landmarks: BoundarySamples) -> DataFrame:
    """Add the number of earlier ``visits`` to the circuit and their ``circuit_avg_finish``."""
    circuit_finish = when(isnotnull("circuit"), col(LABEL))
    history = HistoryWindow(
        starts.withColumn("_finish", circuit_finish), DRIVER_AT_CIRCUIT, landmarks
    )
    circuit_stats = history.with_columns(
        visits=history.count("_finish"), circuit_avg_finish=history.mean("_finish")
    )
    return circuit_stats.drop("_finish")


def compute_current_form(
    starts: DataFrame, recent: int = RECENT_STARTS, span: float = FORM_SPAN
) -> DataFrame:
    """Return one row per driver with the form features for their next start.

    Only each driver's latest starts are needed, and Spark applies that limit before the shuffle.
    """
    driver_keys = DRIVER_CAREER.keys
    recency_window = Window.partitionBy(*driver_keys).orderBy(
        *map(desc, DRIVER_CAREER.order)
    )
    age = col("age")
    weight = F.pow(decay_rate(span), age)
    form = (
        starts.withColumn("age", row_number().over(recency_window))
        .filter(age <= max(recent, decay_lookback_rows(span)))
        .groupBy(*driver_keys)
        .agg(
            min_by("season", age).alias("last_season"),
            min_by("round", age).alias("last_round"),
            avg(when(age <= recent, col(LABEL))).alias("driver_recent_form"),
            avg(when(age <= recent, col("dnf"))).alias("dnf_rate_last5"),
            avg(when(age <= recent, places_gained())).alias("avg_position_gain"),
            (F.sum(weight * col(LABEL)) / F.sum(weight)).alias("weighted_finish_form"),
        )
    )
    return (
        starts.groupBy(*driver_keys)
        .agg(count("*").alias("starts"))
        .join(form, list(driver_keys))
    )


def compute_pre_race_form(
    cars: DataFrame, starts: DataFrame, recent: int = RECENT_STARTS
) -> DataFrame:
    """Compute each car's ``driver_recent_form`` from earlier races, even if its own has no result.

    This is an as-of join: the cars are unioned with the starts to count each driver's prior starts,
    then joined on that count to the driver's form after that many starts.
    """
    driver_keys = DRIVER_CAREER.keys
    starts = materialize(starts.select(*START_KEYS, LABEL))
    combined = cars.select(*START_KEYS).unionByName(starts, allowMissingColumns=True)
    combined = combined.withColumn("_is_start", isnotnull(LABEL))
    combined_history = HistoryWindow(
        combined, Timeline(driver_keys, (*DRIVER_CAREER.order, "_is_start"))
    )
    prior_counts = combined_history.with_columns(
        _starts=combined_history.count(LABEL)
    ).filter("NOT _is_start")

    history = HistoryWindow(starts, DRIVER_CAREER)
    start_count = history.count() + 1
    form = (history.sum(LABEL, recent - 1) + col(LABEL)) / least(
        start_count, lit(recent)
    )
    post_race_form = history.with_columns(_starts=start_count, driver_recent_form=form)
    post_race_form = post_race_form.select(
        *driver_keys, "_starts", "driver_recent_form"
    )
    return prior_counts.join(post_race_form, [*driver_keys, "_starts"], "left").select(
        *START_KEYS, "driver_recent_form"
    )
