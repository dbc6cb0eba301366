"""Check that physical plans have the properties needed to scale to large inputs."""

import re

import pytest

from rankcast.jobs import JOBS
from rankcast.plans import form, inputs


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", [*form.__all__, "rank_within_race", "race_catalog"])
def test_row_level_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_feeds, capsys, name
):
    plan = capture_plan(JOBS[name](spark, small_feeds), capsys).split(
        "===== Subqueries"
    )[0]
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_single_feature_job_prunes_columns_and_avoids_extra_shuffles(
    spark, small_feeds, capsys
):
    plan = capture_plan(form.driver_recent_form(spark, small_feeds), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        *("result_id", "league_id", "season", "round"),
        *("abbreviation", "finish_position", "status"),
    }
    assert count_operators(plan, "Exchange") == 2


def test_season_filter_is_pushed_down_to_both_scans(spark, small_feeds, capsys):
    plan = capture_plan(JOBS["best_worst_races"](spark, small_feeds), capsys)
    assert (
        plan.count("EqualTo(season,2025)") == count_operators(plan, "Scan parquet") == 2
    )


@pytest.mark.parametrize("name", ["best_worst_races", "feature_preview"])
def test_top_n_applies_partial_window_group_limit_before_shuffle(
    spark, small_feeds, capsys, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        capture_plan(JOBS[name](spark, small_feeds), capsys),
    )


def test_prediction_matrix_uses_one_shuffle(spark, small_feeds, capsys):
    assert (
        count_operators(
            capture_plan(JOBS["prediction_matrix"](spark, small_feeds), capsys),
            "Exchange",
        )
        == 1
    )
