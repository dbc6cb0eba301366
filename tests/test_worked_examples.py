"""Test jobs on small synthetic datasets against hand-calculated values."""

import math

import pytest

from rankcast.jobs import JOBS
from tests.made_up import result, write_feeds

FIRST = (1, 2024, 1)
SECOND = (1, 2024, 5)
THIRD = (1, 2025, 1)

# Columns: race, driver, team, grid position, finish position, points, best lap time.
STARTS = [
    (FIRST, "AAA", "X", 1, 1, 25, 80_000),
    (FIRST, "BBB", "X", 3, 2, 18, 80_600),
    (FIRST, "CCC", "Y", 2, 3, 15, 80_200),
    (FIRST, "DDD", "Y", 4, 4, 12, None),
    (SECOND, "AAA", "X", 2, math.nan, 0, 80_100),
    (SECOND, "BBB", "X", 1, 2, 18, 80_000),
    (SECOND, "CCC", "Y", 4, 1, 25, 80_800),
    (SECOND, "DDD", "Y", 3, 3, 15, 80_300),
    (THIRD, "AAA", "X", 3, 2, 18, None),
    (THIRD, "BBB", "X", 4, 4, 12, None),
    (THIRD, "CCC", "Y", 1, 1, 25, None),
    (THIRD, "DDD", "Y", 2, 3, 15, None),
]


def make_race_row(race_key: tuple, **values) -> dict:
    return dict(zip(("league_id", "season", "round"), race_key)) | values


def add_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [row | {id_column: i} for i, row in enumerate(rows)]


def assert_rows(df, expected: list[tuple]) -> None:
    assert sorted(map(tuple, df.collect())) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_audit_counts_duplicate_positions_and_missing_teams(spark, tmp_path):
    results = [result(1), result(2, "BBB", team_name=None)]
    results += [
        result(3, "CCC", finish_position=None),
        result(4, "DDD", finish_position=None),
    ]
    audit_df = JOBS["result_integrity_audit"](
        spark, write_feeds(tmp_path, {"race_results": results})
    )
    assert_rows(audit_df, [(*FIRST, 4, 0, 0, 4, 2, 2, 1, 4, False)])


def test_finish_density_with_win_and_null_position(spark, tmp_path):
    results = [result(1), result(2, "BBB", finish_position=None)]
    density_df = JOBS["finish_density"](
        spark, write_feeds(tmp_path / "two", {"race_results": results})
    )
    expected_endpoints = [(0, 1, 0.021613, 0.041065), (199, 20, 0.021613, 0.041065)]
    assert_rows(density_df.filter("point IN (0, 199)"), expected_endpoints)
    zero_variance_feeds = write_feeds(
        tmp_path / "one", {"race_results": [result(1), result(2, "BBB")]}
    )
    assert JOBS["finish_density"](spark, zero_variance_feeds).collect() == []
