"""Shared definitions for the racing tables: keys, statuses, features and the season split."""

from collections.abc import Mapping
from dataclasses import dataclass, field

RACE_KEYS = ("league_id", "season", "round")
START_KEYS = (*RACE_KEYS, "driver")

# Default for a missing grid or finishing position, and the upper bound for clipped predictions.
FIELD_SIZE = 20

# Statuses of cars that finished the race. Any other status is a retirement (DNF).
FINISHED_STATUSES = (
    "Finished",
    "Lapped",
    "+1 Lap",
    "+2 Laps",
    "+3 Laps",
    "+4 Laps",
    "+5 Laps",
)
DID_NOT_START = "Did not start"

COLLECTED_SEASONS = (2022, 2023, 2024, 2025)

# External forecasters whose scores are aligned and blended.
FORECASTERS = ("form", "pace", "market", "panel")

LABEL = "finish_position"

# Single models use the base features. The tuned and positions-gained ensembles use the extended set.
BASE_FEATURES = (
    "grid_position",
    "weighted_finish_form",
    "team_performance",
    "dnf_rate_last5",
    "driver_points_before_race",
    "driver_standings_pos",
    "avg_position_gain",
    "gap_to_pole",
)
EXTRA_FEATURES = (
    "gap_to_pole_norm",
    "driver_target_enc",
    "team_target_enc",
    "intra_season_form",
)
EXTENDED_FEATURES = BASE_FEATURES + EXTRA_FEATURES


@dataclass(frozen=True)
class SeasonSplit:
    """Train/validation/test split by season.

    Seasons with a recency weight are the training seasons. Ensembles and hyperparameter searches
    first fit on the earlier (inner) seasons, holding out the ``validation`` season.
    """

    weights: Mapping[int, float] = field(
        default_factory=lambda: {2022: 0.2, 2023: 0.5, 2024: 1.0}
    )
    validation: int = 2024
    test: int = 2025

    def __post_init__(self) -> None:
        if not max(self.weights) <= self.validation < self.test:
            raise ValueError(
                "training must end with the validation season, before the test season"
            )
        if min(self.weights.values()) <= 0:
            raise ValueError("recency weights must be positive")

    @property
    def seasons(self) -> tuple[int, ...]:
        return (*sorted(self.weights), self.test)


DEFAULT_SPLIT = SeasonSplit()
