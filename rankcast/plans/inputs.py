"""Input loaders shared by the batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast.features.design import build_base_design, build_extended_design
from rankcast.features.table import build_feature_rows, with_features
from rankcast.features.timelines import compute_start_landmarks
from rankcast.operators.blocks import BoundarySamples
from rankcast.operators.cleaning import filter_races, get_latest_starts
from rankcast.operators.sessions import (
    compute_qualifying_gaps,
    aggregate_race_weather,
    get_scheduled_races,
)
from rankcast.racing import (
    BASE_FEATURES,
    COLLECTED_SEASONS,
    DEFAULT_SPLIT,
    LABEL,
    START_KEYS,
    SeasonSplit,
)
from rankcast.session import materialize, run_concurrently
from rankcast.sources.feeds import feed_path, read_feed
from rankcast.sources.folders import digest, files_digest
from rankcast.sources.schemas import FEATURE_TABLE_SCHEMA
from rankcast.sources.tables import StoredTable, read_table

_DESIGN_FEEDS = ("race_results", "race_schedule", "qualifying_laps")

# Columns of the cleaned results required by the design matrices and their features.
_DESIGN_INPUTS = (*START_KEYS, "team", "grid_position", LABEL, "points", "dnf")


def load_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_starts(read_feed(spark, data_dir, "race_results"))


def load_races(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] = COLLECTED_SEASONS
) -> DataFrame:
    return get_scheduled_races(read_feed(spark, data_dir, "race_schedule"), seasons)


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    laps = read_feed(spark, data_dir, "qualifying_laps")
    return compute_qualifying_gaps(laps, load_races(spark, data_dir))


def load_features(
    spark: SparkSession,
    data_dir: str,
    feature_table: str | None = None,
    *,
    whole: bool = False,
    point_in_time: bool = False,
    seasons: Sequence[int] = COLLECTED_SEASONS,
    league: int | None = None,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Read the table at ``feature_table`` if given, otherwise derive the features from the feeds.

    Only the base features are derived unless ``whole`` is true. No feature depends on another
    league's data, so the ``league`` filter is applied directly to the feeds.

    Only the ``carried`` columns of the cleaned results are read. Spark can't prune unused columns
    itself when a skewed key causes the rows to be materialized between steps.
    """

    def filter_league(df: DataFrame) -> DataFrame:
        return filter_races(df, league, None, None)

    if feature_table:
        return filter_league(read_table(spark, feature_table, FEATURE_TABLE_SCHEMA))

    def load_results() -> tuple[DataFrame, BoundarySamples]:
        starts = get_latest_starts(
            filter_league(read_feed(spark, data_dir, "race_results"))
        ).select(*carried)
        return starts, compute_start_landmarks(starts)

    def load_races_and_gaps() -> tuple[DataFrame, DataFrame]:
        races = get_scheduled_races(
            filter_league(read_feed(spark, data_dir, "race_schedule")), seasons
        )
        return races, compute_qualifying_gaps(
            filter_league(read_feed(spark, data_dir, "qualifying_laps")), races
        )

    (starts, landmarks), (races, gaps) = run_concurrently(
        spark, [load_results, load_races_and_gaps]
    )
    if not whole:
        return with_features(starts, gaps, point_in_time, landmarks, base_only=True)
    weather = aggregate_race_weather(
        filter_league(read_feed(spark, data_dir, "weather_samples")), races
    )
    return build_feature_rows(starts, gaps, weather, point_in_time, landmarks)


def materialize_features(
    spark: SparkSession,
    data_dir: str,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
    point_in_time: bool = False,
    league: int | None = None,
) -> DataFrame:
    """Load the model input columns, materializing them for reuse unless read from a table."""
    options = {
        "point_in_time": point_in_time,
        "seasons": split.seasons,
        "league": league,
    }
    features = load_features(
        spark, data_dir, feature_table, carried=_DESIGN_INPUTS, **options
    )
    features = features.select(
        *START_KEYS, "team", "points", "dnf", LABEL, *BASE_FEATURES
    )
    return features if feature_table else materialize(features)


def compute_design_version(
    spark: SparkSession,
    data_dir: str,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
    point_in_time: bool = False,
) -> str:
    """Fingerprint the base design matrix's inputs to detect changes without reading any rows."""
    if feature_table:
        source_version = StoredTable(spark, feature_table, FEATURE_TABLE_SCHEMA).stamp
    else:
        source_version = files_digest(
            spark, [feed_path(data_dir, name) for name in _DESIGN_FEEDS]
        )
    return digest(source_version, split, point_in_time, BASE_FEATURES)


def load_design(
    spark: SparkSession,
    data_dir: str,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
) -> DataFrame:
    options = {"seasons": split.seasons, "carried": _DESIGN_INPUTS}
    return build_base_design(
        load_features(spark, data_dir, feature_table, **options), split
    )


def load_extended_design(
    spark: SparkSession,
    data_dir: str,
    feature_table: str | None = None,
    split: SeasonSplit = DEFAULT_SPLIT,
    point_in_time: bool = False,
) -> DataFrame:
    features = materialize_features(
        spark, data_dir, feature_table, split, point_in_time
    )
    return build_extended_design(features, split, point_in_time)
