import pandas as pd
import pytest

from rankcast.features.conditions import flag_slowed_races
from rankcast.session import create_local_df
from tests.made_up import write_feeds


def test_flags_race_as_slowed_only_if_a_lap_is_over_25_percent_slower(spark):
    baseline_laps = [(1, 100)] * 5
    laps_by_round = {
        1: [*baseline_laps, (2, 120), (2, 130)],
        2: [*baseline_laps, (2, 120), (2, 131)],
        3: [*baseline_laps, (2, 100), (2, 100), (2, 900), (None, 900), (3, None)],
        4: [(None, 100), (1, None)],
    }
    laps = [
        (1, 2025, round_number, *lap)
        for round_number, round_laps in laps_by_round.items()
        for lap in round_laps
    ]
    schema = (
        "league_id bigint, season int, round int, lap_number int, lap_time_ms bigint"
    )
    actual = flag_slowed_races(create_local_df(spark, laps, schema)).select(
        "round", "was_slowed"
    )
    assert dict(actual.collect()) == {1: False, 2: True, 3: False}
