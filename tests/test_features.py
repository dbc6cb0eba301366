import pytest
from pyspark.sql.functions import lit
from rankcast.features.drivers import with_circuit_record, with_driver_points
from rankcast.features.table import with_features
from rankcast.racing import START_KEYS, SeasonSplit
from rankcast.session import create_local_df

PANEL_SCHEMA = (
    "season int, round int, driver string, team string, grid_position int, finish_position int, "
    "points double, dnf int, gap_to_pole double"
)
PANEL_ROWS = [
    (2024, 1, "AAA", "X", 1, 1, 25, 0, 0.0),
    (2024, 1, "BBB", "X", 3, 2, 18, 0, 0.6),
    (2024, 1, "CCC", "Y", 2, 3, 15, 0, 0.2),
    (2024, 1, "DDD", "Y", 4, 4, 12, 0, None),
    (2024, 2, "AAA", "X", 2, 20, 0, 1, 0.1),
    (2024, 2, "BBB", "X", 1, 2, 18, 0, 0.0),
    (2024, 2, "CCC", "Y", 4, 1, 25, 0, 0.8),
    (2024, 2, "DDD", "Y", 3, 3, 15, 0, 0.3),
    (2025, 1, "AAA", "X", 3, 2, 18, 0, None),
    (2025, 1, "BBB", "X", 4, 4, 12, 0, None),
    (2025, 1, "CCC", "Y", 1, 1, 25, 0, None),
    (2025, 1, "DDD", "Y", 2, 3, 15, 0, None),
]
FIRST_RACE_NULLS = [None] * 4


def make_panel_df(spark, rows=PANEL_ROWS):
    return create_local_df(spark, rows, PANEL_SCHEMA).withColumn("league_id", lit(1))


def assert_columns(df, **expected):
    actual = df.orderBy(*START_KEYS).toArrow().to_pydict()
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-4), name


def test_features_match_hand_computed_values(spark):
    assert_columns(
        with_features(make_panel_df(spark).drop("gap_to_pole"), make_panel_df(spark)),
        driver_recent_form=[*FIRST_RACE_NULLS, 1, 2, 3, 4, 10.5, 2, 2, 3.5],
        dnf_rate_last5=[*FIRST_RACE_NULLS, 0, 0, 0, 0, 0.5, 0, 0, 0],
        weighted_finish_form=[*FIRST_RACE_NULLS, 1, 2, 3, 4, 12.4, 2, 1.8, 3.4],
        driver_points_before_race=[0, 0, 0, 0, 25, 18, 15, 12, 0, 0, 0, 0],
        driver_standings_pos=[1, 1, 1, 1, 1, 2, 3, 4, 1, 1, 1, 1],
        avg_position_gain=[*FIRST_RACE_NULLS, 0, 1, -1, 0, -9, 0, 1, 0],
        driver_vs_field=[*FIRST_RACE_NULLS, -1.5, -0.5, 0.5, 1.5, 6, -2.5, -2.5, -1],
        teammate_delta=[
            *FIRST_RACE_NULLS,
            -0.5,
            0.5,
            -0.5,
            0.5,
            4.25,
            -4.25,
            -0.75,
            0.75,
        ],
        gap_to_pole=[0, 0.6, 0.2, 0.2, 0.1, 0, 0.8, 0.3, None, None, None, None],
        team_performance=[None, 7.6667, None, 1.6667, 1, 8, 3, 2, 10.5, 2, 2, 2.6667],
        team_points_before_race=[0, 25, 0, 15, 43, 43, 27, 52, 0, 18, 0, 25],
        constructor_standings_pos=[3, 1, 3, 2, 2, 2, 4, 1, 3, 2, 3, 1],
    )


def test_teammates_share_point_in_time_features(spark):
    assert_columns(
        with_features(
            make_panel_df(spark).drop("gap_to_pole"),
            make_panel_df(spark),
            point_in_time=True,
        ),
        team_performance=[
            *FIRST_RACE_NULLS,
            1.5,
            1.5,
            3.5,
            3.5,
            6.25,
            6.25,
            2.75,
            2.75,
        ],
        team_points_before_race=[0, 0, 0, 0, 43, 43, 27, 27, 0, 0, 0, 0],
        constructor_standings_pos=[1, 1, 1, 1, 1, 1, 2, 2, 1, 1, 1, 1],
    )


def test_cumulative_points_are_zero_for_one_race_after_null_then_resume(spark):
    season_rows = [
        (2024, i, "AAA", "X", 1, 1, p, 0, 0.0) for i, p in enumerate([10, None, 5, 1])
    ]
    points_df = with_driver_points(make_panel_df(spark, season_rows), [])
    assert_columns(points_df, driver_points_before_race=[0, 10, 0, 15])


def test_season_split_rejects_training_on_test_season():
    with pytest.raises(ValueError, match="before the test season"):
        SeasonSplit({2024: 1.0, 2025: 1.0})
