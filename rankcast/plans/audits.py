"""Data quality audits for feature and model inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile_approx,
    when,
    xxhash64,
)

from rankcast.features import encodings, teams
from rankcast.features.timelines import compute_start_landmarks
from rankcast.functions.numbers import nan_to_null
from rankcast.operators.cleaning import filter_finishers
from rankcast.operators.sessions import get_best_laps
from rankcast.operators.statistics import summarize_missing_values, estimate_quantiles
from rankcast.plans.inputs import load_features, load_starts
from rankcast.racing import (
    BASE_FEATURES,
    DEFAULT_SPLIT,
    DID_NOT_START,
    LABEL,
    RACE_KEYS,
    START_KEYS,
    SeasonSplit,
)
from rankcast.session import materialize
from rankcast.sources.feeds import read_feed

__all__ = [
    "result_integrity_audit",
    "dataset_summary",
    "feature_null_audit",
    "team_leakage_audit",
    "approx_feature_quantiles",
    "approx_lap_profile",
]


def result_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, corrections, ties, and missing positions, teams and lap times per race."""
    versions = (
        read_feed(spark, data_dir, "race_results")
        .select(
            *RACE_KEYS,
            col("abbreviation").alias("driver"),
            "result_id",
            (~col("status").eqNullSafe(DID_NOT_START)).alias("started"),
            nan_to_null(LABEL).alias("place"),
            isnull("team_name").alias("no_team"),
        )
        .groupBy(*START_KEYS, "result_id", "started", "place", "no_team")
        .count()
    )
    latest_results = versions.groupBy(*START_KEYS).agg(
        F.sum("count").alias("raw_rows"),
        count("*").alias("versions"),
        *(
            max_by(name, "result_id").alias(name)
            for name in ("started", "place", "no_team")
        ),
    )
    best_laps = get_best_laps(read_feed(spark, data_dir, "qualifying_laps"))

    started = col("started")
    placed_count = count_if(started & isnotnull("place"))
    metrics = {
        "raw_rows": F.sum("raw_rows"),
        "copies": F.sum(col("raw_rows") - col("versions")),
        "superseded": F.sum(col("versions") - 1),
        "starts": count_if(started),
        "no_place": count_if(started & isnull("place")),
        "shared_place": when(placed_count > 1, placed_count).otherwise(0),
        "no_team": count_if(started & col("no_team")),
        "no_timed_lap": count_if(started & isnull("best_lap_ms")),
    }
    race_metrics = (
        latest_results.join(best_laps, list(START_KEYS), "left")
        .groupBy(*RACE_KEYS, "place")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .groupBy(*RACE_KEYS)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    scheduled_races = (
        read_feed(spark, data_dir, "race_schedule").select(*RACE_KEYS).distinct()
    )
    audit = race_metrics.join(
        scheduled_races.withColumn("is_listed", lit(True)), list(RACE_KEYS), "left"
    )
    return audit.fillna({"is_listed": False})


def dataset_summary(
    spark: SparkSession, data_dir: str, *, split: SeasonSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Count rows per league after cleaning, dropping DNFs and dropping rows with null features."""
    is_complete = col("dnf") == 0
    for feature in BASE_FEATURES:
        is_complete &= isnotnull(feature)
    metrics = {
        "cleaned_rows": count("*"),
        "dnf_rows": F.sum("dnf"),
        "finisher_rows": count_if(col("dnf") == 0),
        "dnf_rate": avg("dnf"),
        "complete_rows": count_if(is_complete),
        "train_rows": count_if(is_complete & col("season").isin(*split.weights)),
        "test_rows": count_if(is_complete & (col("season") == split.test)),
    }
    raw_by_league = read_feed(spark, data_dir, "race_results").groupBy("league_id")
    cleaned_by_league = load_features(spark, data_dir, seasons=split.seasons).groupBy(
        "league_id"
    )
    return (
        raw_by_league.agg(count("*").alias("raw_rows"))
        .join(
            cleaned_by_league.agg(
                *(expr.alias(name) for name, expr in metrics.items())
            ),
            "league_id",
            "left",
        )
        .fillna(0, [name for name in metrics if name != "dnf_rate"])
    )


def feature_null_audit(
    spark: SparkSession, data_dir: str, *, feature_table: str | None = None
) -> DataFrame:
    """Count the missing values in each column of the feature table, and in total."""
    return summarize_missing_values(
        load_features(spark, data_dir, feature_table, whole=True)
    )


def team_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage per season by comparing row-ordered and point-in-time team features."""
    required_cols = (*START_KEYS, "team", LABEL, "points", "dnf")
    starts = materialize(load_starts(spark, data_dir).select(*required_cols))
    landmarks = compute_start_landmarks(starts)

    starts_with_team = starts.dropna(subset="team")
    row_ordered_df = teams.with_team_points(
        teams.with_team_performance(starts_with_team, landmarks), landmarks
    )
    team_feature_pairs = _pair_feature_values(
        teams.with_team_standing(row_ordered_df, landmarks),
        teams.point_in_time_teams(starts, landmarks),
        teams.TEAM_RACE,
        teams.TEAM_FEATURES,
    )
    encoding_pairs = _pair_feature_values(
        encodings.with_encodings(filter_finishers(starts), landmarks).dropna(
            subset="team"
        ),
        encodings.with_point_in_time_encodings(filter_finishers(starts), landmarks),
        START_KEYS,
        ("team_target_enc",),
    )

    abs_diff = F.abs(col("by_row") - col("leak_free"))
    is_mismatch = (isnull("by_row") != isnull("leak_free")) | (abs_diff > 1e-9)
    return (
        team_feature_pairs.unionByName(encoding_pairs)
        .groupBy("season", "feature")
        .agg(
            count("*").alias("compared_rows"),
            count_if(is_mismatch).alias("differing_rows"),
            avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, *, feature_table: str | None = None
) -> DataFrame:
    """Estimate five percentiles of each base feature per season, to show drift between seasons."""
    features = load_features(spark, data_dir, feature_table)
    return estimate_quantiles(
        features, BASE_FEATURES, (5, 25, 50, 75, 95), by=("season",)
    )


def approx_lap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lap feed per league and season in one pass, using fixed-size sketches."""
    # Hash first, because the HLL sketch would skip an empty driver code.
    driver_hash = when(isnotnull("driver"), xxhash64("driver"))
    return (
        read_feed(spark, data_dir, "qualifying_laps")
        .groupBy("league_id", "season")
        .agg(
            count("*").alias("laps"),
            count("lap_time_ms").alias("timed_laps"),
            hll_sketch_estimate(hll_sketch_agg(driver_hash, 14)).alias(
                "approx_drivers"
            ),
            percentile_approx("lap_time_ms", 0.5, 1000).alias("approx_median_ms"),
        )
    )


def _pair_feature_values(
    row_ordered_df: DataFrame,
    point_in_time_df: DataFrame,
    join_keys: tuple[str, ...],
    features: tuple[str, ...],
) -> DataFrame:
    """Return one row per start and ``feature`` with its row-ordered and point-in-time values."""

    def feature_array(name: str) -> Column:
        return array(*features).cast("array<double>").alias(name)

    joined_df = row_ordered_df.select(*join_keys, feature_array("by_row")).join(
        point_in_time_df.select(*join_keys, feature_array("leak_free")), list(join_keys)
    )
    feature_names = lit(list(features)).alias("feature")
    return joined_df.select(
        "season", inline(arrays_zip(feature_names, "by_row", "leak_free"))
    )
