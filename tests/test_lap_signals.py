"""Check that laps are shuffled once, by race, and that skew handling does not change the estimates."""

import re
from datetime import UTC, datetime, timedelta
from itertools import product

from rankcast.models.base import TrainingSet
from rankcast.models.linear import LinearRegressor
from rankcast.operators.blocks import draw_landmarks
from rankcast.session import materialize, create_local_df
from rankcast.streaming import live
from tests.helpers import assert_same_rows, collect_rows

RACE_SCHEMA = "league_id bigint, season int, round int"


def test_laps_shuffle_once_and_skew_handling_preserves_estimates(
    spark, monkeypatch, capsys
):
    def make_materialized_df(rows, extra_schema):
        return materialize(
            create_local_df(spark, rows, f"{RACE_SCHEMA}, {extra_schema}")
        )

    def make_timestamp(seconds):
        return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)

    cars = list(product((1, 2, None), range(4)))
    laps = [
        (
            1,
            2025,
            race,
            f"D{car}",
            lap,
            (car * lap) % 5 or None,
            make_timestamp(90 * lap + (car + lap) % 3),
        )
        for (race, car), lap in product(cars, (1, 2, 3))
    ]
    laps = make_materialized_df(
        laps, "driver string, lap_number int, lap_time_ms bigint, recorded_at timestamp"
    )
    entrants = [(1, 2025, race, f"D{car}", 1.5 * car) for race, car in cars if car]
    entrants = make_materialized_df(entrants, "driver string, pre_race_estimate double")
    weather = make_materialized_df(
        [(1, 2025, 1, make_timestamp(150), True)],
        "sampled_at timestamp, rainfall boolean",
    )

    signals, landmarks = live.compute_lap_signals(laps, entrants, weather)
    training = TrainingSet(
        signals.selectExpr("*", "1D AS weight"), ["wet_pull"], "track_position"
    )
    model = LinearRegressor().fit(training)
    estimates = live.compute_lap_estimates(signals, landmarks, model)
    estimates.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput.*lap_number", capsys.readouterr().out)) == 1
    )

    monkeypatch.setattr(
        live, "draw_landmarks", lambda *args: draw_landmarks(*args, spacing=1)
    )
    skew_result = live.compute_lap_signals(laps, entrants, weather)
    assert_same_rows(
        collect_rows(signals), collect_rows(skew_result[0].select(*signals.columns))
    )
    assert_same_rows(
        collect_rows(estimates),
        collect_rows(live.compute_lap_estimates(*skew_result, model)),
    )
    assert estimates.count() == 2 * 3 * 3
