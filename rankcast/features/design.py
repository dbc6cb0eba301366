"""Design matrices for model training and evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from rankcast.features.encodings import with_encodings, with_point_in_time_encodings
from rankcast.features.qualifying import with_normalised_gap
from rankcast.features.timelines import compute_start_landmarks
from rankcast.functions.numbers import places_gained
from rankcast.operators.blocks import BoundarySamples
from rankcast.operators.cleaning import filter_finishers
from rankcast.racing import (
    BASE_FEATURES,
    DEFAULT_SPLIT,
    EXTRA_FEATURES,
    LABEL,
    START_KEYS,
    SeasonSplit,
)

GAIN_LABEL = "target_delta"
DESIGN_COLUMNS = (*START_KEYS, "team", *BASE_FEATURES, LABEL, "split", "weight")


def select_modelling_rows(
    features: DataFrame, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Return finishers with no missing base features, adding ``split`` and recency ``weight``."""
    return with_split(
        filter_finishers(features).dropna(subset=list(BASE_FEATURES)), split
    )


def with_split(df: DataFrame, split: SeasonSplit = DEFAULT_SPLIT) -> DataFrame:
    """Add each row's ``split`` and recency ``weight``.

    The split is ``inner``, ``validation``, ``test`` or ``none``. Only rows with a non-null weight
    are used for training.
    """
    season = col("season")
    split_name = (
        when(season < split.validation, "inner")
        .when(season == split.validation, "validation")
        .when(season == split.test, "test")
        .otherwise("none")
    )
    weight = coalesce(
        *(when(season == year, float(w)) for year, w in split.weights.items())
    )
    return df.withColumns({"split": split_name, "weight": weight})


def build_base_design(
    features: DataFrame, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    return select_modelling_rows(features, split).select(*DESIGN_COLUMNS)


def build_extended_design(
    features: DataFrame,
    split: SeasonSplit = DEFAULT_SPLIT,
    point_in_time: bool = False,
    landmarks: BoundarySamples | None = None,
) -> DataFrame:
    """Build the base design matrix with four extra features and places gained as a second label.

    The extra features are computed over all finishers, before incomplete rows are dropped. Finishers
    are unknown before a race, so the point-in-time variant standardises the gap over all starters.
    """
    if landmarks is None:
        landmarks = compute_start_landmarks(features)
    if point_in_time:
        normalised = filter_finishers(with_normalised_gap(features, landmarks))
        extended = with_point_in_time_encodings(normalised, landmarks)
    else:
        extended = with_encodings(
            with_normalised_gap(filter_finishers(features), landmarks), landmarks
        )
    return select_modelling_rows(extended, split).select(
        *DESIGN_COLUMNS, *EXTRA_FEATURES, places_gained().alias(GAIN_LABEL)
    )


def filter_by_split(design: DataFrame, *split_names: str) -> DataFrame:
    return design.filter(col("split").isin(*split_names))


def select_training_rows(design: DataFrame) -> DataFrame:
    return design.filter(isnotnull("weight"))
