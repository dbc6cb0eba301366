"""Jobs that build the tables for the exploratory charts and the race picker."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    desc,
    lit,
    min_by,
    row_number,
    struct,
)

from rankcast.features.drivers import with_driver_form
from rankcast.features.teams import with_team_performance
from rankcast.features.timelines import SEASON_RACES, compute_start_landmarks
from rankcast.functions.labels import format_race_title
from rankcast.functions.numbers import as_column
from rankcast.operators import statistics
from rankcast.operators.cleaning import filter_races, filter_finishers
from rankcast.operators.evaluation import row_number_by
from rankcast.operators.history import HistoryWindow
from rankcast.plans.inputs import load_features, load_starts
from rankcast.racing import BASE_FEATURES, FIELD_SIZE, LABEL, RACE_KEYS, START_KEYS
from rankcast.session import materialize, resolve_output_dir, run_concurrently
from rankcast.sources.sinks import store_csv

__all__ = [
    "finish_histogram",
    "finish_density",
    "grid_finish_trend",
    "feature_correlations",
    "target_correlation",
    "exploration_report",
    "race_catalog",
    "selected_race_finishers",
    "feature_preview",
]

FINISH_BINS = 20
DENSITY_POINTS = 200
TREND_POINTS = 100


def finish_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the finishing positions of all starts in twenty equal-width bins, with their mean."""
    return _compute_finish_histogram(load_starts(spark, data_dir))


def finish_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of finishing positions, scaled to overlay their histogram."""
    return _estimate_finish_density(load_starts(spark, data_dir))


def grid_finish_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress finishing position on grid position and evaluate the line across the grid."""
    return _fit_grid_finish_trend(load_starts(spark, data_dir))


def feature_correlations(
    spark: SparkSession, data_dir: str, *, feature_table: str | None = None
) -> DataFrame:
    """Compute pairwise correlations among the base features and the finishing position."""
    return _compute_pairwise_correlations(load_features(spark, data_dir, feature_table))


def target_correlation(
    spark: SparkSession, data_dir: str, *, feature_table: str | None = None
) -> DataFrame:
    """Rank the base features by their correlation with the finishing position."""
    return compute_label_correlations(load_features(spark, data_dir, feature_table))


def compute_label_correlations(features: DataFrame) -> DataFrame:
    correlations = statistics.compute_correlations(
        features, [(name, LABEL) for name in BASE_FEATURES]
    )
    rank = row_number_by(asc_nulls_last(F.round("correlation", 12)), "column_a")
    return correlations.select(
        col("column_a").alias("feature"),
        "pair_rows",
        "correlation",
        rank.alias("place"),
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feature_table: str | None = None,
) -> DataFrame:
    """Write one CSV table per exploratory chart under ``charts`` and return all plotted values."""
    features = load_features(spark, data_dir, feature_table).select(
        *BASE_FEATURES, LABEL
    )
    if not feature_table:
        features = materialize(features)
    scatter = features.groupBy("grid_position", LABEL).agg(
        count("*").alias("row_count")
    )
    mean = features.agg(count("*").alias("starts"), avg(LABEL).alias("mean_finish"))
    correlations = _compute_pairwise_correlations(features)
    charts = {
        "histogram": (_compute_finish_histogram(features), "bin", "row_count"),
        "mean": (mean, lit(LABEL), "mean_finish"),
        "density": (_estimate_finish_density(features), "point", "height"),
        "correlation": (
            correlations,
            _build_pair_key("column_a", "column_b"),
            "correlation",
        ),
        "trend": (_fit_grid_finish_trend(features), "point", "fitted_finish"),
        "scatter": (scatter, _build_pair_key("grid_position", LABEL), "row_count"),
    }
    charts_dir = f"{resolve_output_dir(spark, output_dir)}/charts"

    def write_chart(
        chart_name: str, df: DataFrame, key_col: Column | str, value_col: str
    ) -> DataFrame:
        return store_csv(df, f"{charts_dir}/{chart_name}").select(
            lit(chart_name).alias("chart"),
            as_column(key_col).cast("string").alias("item"),
            col(value_col).cast("double").alias("amount"),
        )

    write_tasks = (partial(write_chart, name, *spec) for name, spec in charts.items())
    return reduce(DataFrame.unionByName, run_concurrently(spark, write_tasks))


def race_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each league's races, numbering seasons in descending and rounds in ascending order."""
    races = (
        load_starts(spark, data_dir).groupBy(*RACE_KEYS).agg(count("*").alias("starts"))
    )
    seasons = (
        races.select("league_id", "season")
        .distinct()
        .withColumn(
            "season_order", row_number_by(desc("season"), within=("league_id",))
        )
    )
    history = HistoryWindow(races, SEASON_RACES)
    numbered_races = history.with_columns(round_order=(history.count() + 1).cast("int"))
    catalog = numbered_races.join(seasons, ["league_id", "season"])
    return catalog.select(*RACE_KEYS, "starts", "season_order", "round_order")


def selected_race_finishers(
    spark: SparkSession,
    data_dir: str,
    *,
    league: int | None = None,
    season: int | None = None,
    round_number: int | None = None,
) -> DataFrame:
    """Return one race's finishers and title per league (default: latest season, first round)."""
    starts = filter_races(load_starts(spark, data_dir), league, season, round_number)
    display_cols = ("team", "grid_position", LABEL)
    starts = materialize(
        starts.select(*START_KEYS, *display_cols, "dnf", "event_name", "circuit")
    )
    # Each league's first row by this sort key determines the selected race and its title.
    sort_key = struct(-col("season").cast("bigint"), "round", "dnf", "driver")
    first_race = min_by(
        struct("season", "round", format_race_title().alias("title")), sort_key
    )
    selected_races = (
        starts.groupBy("league_id")
        .agg(first_race.alias("race"))
        .select("league_id", "race.*")
    )
    finishers = filter_finishers(starts).join(selected_races, list(RACE_KEYS))
    return finishers.select(*START_KEYS, "title", *display_cols)


def feature_preview(spark: SparkSession, data_dir: str, *, rows: int = 10) -> DataFrame:
    """Return the first rows of each league's feature table in race order."""
    starts = load_starts(spark, data_dir)
    landmarks = compute_start_landmarks(starts)
    driver_form = with_driver_form(starts, landmarks, ["driver_recent_form"])
    features = with_team_performance(driver_form, landmarks)
    # Compute this window separately so Spark applies the limit in each task before the shuffle.
    # If chained after the feature windows, Spark would push it below them and lose that limit.
    league_window = Window.partitionBy("league_id").orderBy("season", "round", "driver")
    numbered_starts = starts.select(
        *START_KEYS, row_number().over(league_window).alias("row_no")
    )
    return features.join(
        numbered_starts.filter(col("row_no") <= rows), list(START_KEYS)
    ).select(
        *START_KEYS,
        "row_no",
        "grid_position",
        "driver_recent_form",
        "team_performance",
        LABEL,
    )


def _compute_finish_histogram(starts: DataFrame) -> DataFrame:
    return statistics.compute_histogram(starts, LABEL, FINISH_BINS).withColumnRenamed(
        "mean", "mean_finish"
    )


def _estimate_finish_density(starts: DataFrame) -> DataFrame:
    return statistics.estimate_density(starts, LABEL, DENSITY_POINTS, FINISH_BINS)


def _fit_grid_finish_trend(starts: DataFrame) -> DataFrame:
    trend = statistics.fit_trend_line(
        starts, "grid_position", LABEL, 1, FIELD_SIZE, TREND_POINTS
    )
    return trend.withColumnsRenamed({"x": "grid_value", "fitted": "fitted_finish"})


def _compute_pairwise_correlations(features: DataFrame) -> DataFrame:
    columns = (*BASE_FEATURES, LABEL)
    pairs = [(col_a, col_b) for i, col_a in enumerate(columns) for col_b in columns[:i]]
    return statistics.compute_correlations(features, pairs)


def _build_pair_key(first: str, second: str) -> Column:
    return concat_ws("|", first, second)
