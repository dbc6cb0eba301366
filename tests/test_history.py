import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rankcast.operators.blocks import Timeline, draw_landmarks, get_sample_budget
from rankcast.operators.folds import with_folds
from rankcast.operators.history import HistoryWindow
from rankcast.session import create_local_df
from tests.helpers import assert_same_rows, collect_rows

TIMELINE = Timeline(("team",), ("driver", "step"))
SCHEMA = "team string, driver string, step int, value double"


def make_skewed_rows():
    rng = random.Random(1)
    teams = rng.choices(["big", None, "", "small"], weights=[30, 12, 8, 1], k=900)
    return [
        (team, rng.choice(["A", "a", 'É"', "Ａ", "\U0001f3ce"]), step - 400, value)
        for step, team in enumerate(teams)
        for value in [None if rng.random() < 0.2 else float(rng.randrange(-5, 21))]
    ]


def with_history_columns(df, landmarks):
    history = HistoryWindow(df, TIMELINE, landmarks)
    return history.with_columns(
        previous=history.previous("value"),
        rows=history.count(),
        known=history.count("value"),
        total=history.sum("value"),
        mean=history.mean("value"),
        recent_total=history.sum("value", 3),
        recent_mean=history.mean("value", 5),
        decayed=history.decayed_mean("value", 5),
    )


def reference_history(rows):
    def weighted_mean(values, weights):
        pairs = [
            (value, weight)
            for value, weight in zip(values, weights)
            if value is not None
        ]
        return (
            sum(v * w for v, w in pairs) / sum(w for _, w in pairs) if pairs else None
        )

    history_by_team = defaultdict(list)
    for team, driver, step, value in sorted(rows, key=lambda row: row[1:3]):
        prior_values = history_by_team[team]
        yield {
            "team": team,
            "driver": driver,
            "step": step,
            "value": value,
            "previous": prior_values[0] if prior_values else None,
            "rows": len(prior_values),
            "known": len(prior_values) - prior_values.count(None),
            "total": sum(filter(None, prior_values), 0.0),
            "mean": weighted_mean(prior_values, [1] * len(prior_values)),
            "recent_total": sum(filter(None, prior_values[:3]), 0.0),
            "recent_mean": weighted_mean(prior_values, [1] * 5),
            "decayed": weighted_mean(
                prior_values, [(2 / 3) ** age for age in range(len(prior_values))]
            ),
        }
        prior_values.insert(0, value)


@pytest.mark.parametrize("spacing", [1, 3, 20, 10**9])
def test_results_are_independent_of_block_boundaries(spark, spacing):
    df = create_local_df(spark, make_skewed_rows(), SCHEMA)
    landmarks = draw_landmarks(df, TIMELINE.columns, spacing=spacing)
    assert_same_rows(
        collect_rows(with_history_columns(df, landmarks)),
        list(reference_history(make_skewed_rows())),
    )


def test_handles_empty_and_short_blocks_when_landmarks_come_from_superset(spark):
    landmarks = draw_landmarks(
        create_local_df(spark, make_skewed_rows(), SCHEMA), TIMELINE.columns, spacing=1
    )
    sampled_rows = random.Random(2).sample(make_skewed_rows(), 120)
    actual = with_history_columns(
        create_local_df(spark, sampled_rows, SCHEMA), landmarks
    )
    assert_same_rows(collect_rows(actual), list(reference_history(sampled_rows)))


def test_skewed_key_is_split_across_tasks(unmerged_spark):
    df = unmerged_spark.range(400_000).selectExpr(
        "if(id % 10 = 0, id, -1) AS team", "id AS step"
    )
    history = HistoryWindow(df, Timeline(("team",), ("step",)))
    numbered_df = history.with_columns(earlier=history.count()).withColumn(
        "task", spark_partition_id()
    )
    partition_stats = (
        numbered_df.groupBy("task").agg(F.count("*"), F.max("earlier")).collect()
    )
    assert max(row[2] for row in partition_stats) == 359_999
    assert max(row[1] for row in partition_stats) < 200_000


def test_landmark_count_is_bounded_and_scales_with_shuffle_partitions(spark):
    assert len(draw_landmarks(spark.range(500_000), ["id"], spacing=1)) <= 32_768
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", "20000")
    assert (get_sample_budget(spark), get_sample_budget(large_session)) == (
        32_768,
        640_000,
    )


@pytest.mark.parametrize("span", [1.5, 5, 20])
def test_decayed_mean_matches_pandas_ewm_on_long_history(spark, span):
    values = pd.Series(random.Random(3).choices(range(1, 21), k=3000))
    df = create_local_df(
        spark, [("t", "d", *entry) for entry in values.items()], SCHEMA
    )
    history = HistoryWindow(df, TIMELINE)
    actual = (
        history.with_columns(form=history.decayed_mean("value", span))
        .orderBy("step")
        .toPandas()
    )
    expected = values.ewm(span=span).mean()
    assert list(actual["form"][1:]) == pytest.approx(list(expected[:-1]), rel=1e-13)


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1]), (5003, [1001] * 3 + [1000] * 2)],
)
def test_folds_are_contiguous_with_larger_folds_first(spark, count, sizes):
    folds_pdf = (
        with_folds(spark.range(count).repartition(4), order=["id"])
        .orderBy("id")
        .toPandas()
    )
    assert list(folds_pdf["row_index"]) == list(range(count))
    assert list(folds_pdf["fold"]) == [
        fold for fold, size in enumerate(sizes) for _ in range(size)
    ]
