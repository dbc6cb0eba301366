"""Features from the qualifying session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    isnull,
    stddev_samp,
    try_divide,
    when,
)

from rankcast.functions.numbers import snap_to_zero
from rankcast.operators.blocks import BoundarySamples
from rankcast.operators.fields import Fields
from rankcast.racing import START_KEYS

_GAP = "gap_to_pole"


def with_gap_to_pole(starts: DataFrame, gaps: DataFrame) -> DataFrame:
    """Add each starter's ``gap_to_pole``; null if they have no timed lap."""
    return starts.join(gaps.select(*START_KEYS, _GAP), list(START_KEYS), "left")


def with_imputed_gap(starts: DataFrame, landmarks: BoundarySamples) -> DataFrame:
    """Impute null gaps with the median of the race's starters and flag them in ``was_filled``."""
    imputed_cols = {
        _GAP: coalesce(_GAP, "_median"),
        "was_filled": isnull(_GAP) & isnotnull("_median"),
    }
    with_median = Fields(landmarks).with_median(starts, "_median", _GAP)
    return with_median.withColumns(imputed_cols).drop("_median")


def with_normalised_gap(rows: DataFrame, landmarks: BoundarySamples) -> DataFrame:
    """Add ``gap_to_pole_norm``, a z-score within the race; 0 for races with no variance."""
    race_aggs = {
        "_mean": avg(_GAP),
        "_deviation": stddev_samp(_GAP),
        "_least": F.min(_GAP),
        "_most": F.max(_GAP),
    }
    z_score = snap_to_zero(try_divide(col(_GAP) - col("_mean"), "_deviation"))
    normalised = when(col("_most") > col("_least"), z_score).otherwise(0.0)
    with_stats = Fields(landmarks).with_aggregates(rows, **race_aggs)
    return with_stats.withColumn("gap_to_pole_norm", normalised).drop(*race_aggs)
