"""Default configurations and hyperparameter search spaces for the five individual models."""

from dataclasses import replace
from typing import NamedTuple

from rankcast.models.boosting import BoostingRegressor
from rankcast.models.linear import LinearRegressor
from rankcast.models.mllib import ForestRegressor

SINGLE_MODELS = {
    "linear_regression": LinearRegressor(),
    "random_forest": ForestRegressor(trees=100, max_depth=6, min_leaf_rows=2),
    "boost_shallow": BoostingRegressor(
        trees=50, max_depth=2, learning_rate=0.2, subsample=0.6
    ),
    "boost_slow": BoostingRegressor(
        trees=500, max_depth=3, learning_rate=0.01, min_leaf_rows=20
    ),
    "boost_deep": BoostingRegressor(trees=200, max_depth=4, learning_rate=0.05),
}

# Parameter grids for the five-fold cross-validated grid search.
FOREST_GRID = {
    "trees": (50, 100, 200, 300, 500),
    "max_depth": (3, 4, 6, 8, 10),
    "min_leaf_rows": (2, 5, 10, 15, 20),
}
BOOSTING_GRIDS = {
    "boost_shallow": {
        "trees": (50, 100, 200, 300, 500),
        "max_depth": (2, 3, 4, 5, 6),
        "learning_rate": (0.01, 0.05, 0.1, 0.15, 0.2),
        "subsample": (0.6, 0.7, 0.8, 0.9, 1.0),
    },
    "boost_slow": {
        "trees": (100, 200, 300, 400, 500),
        "max_depth": (3, 4, 5, 6, 8),
        "learning_rate": (0.01, 0.05, 0.08, 0.1, 0.2),
        "subsample": (0.6, 0.7, 0.8, 0.9, 1.0),
    },
    "boost_deep": {
        "trees": (100, 200, 300, 400, 500),
        "max_depth": (3, 4, 5, 6, 8),
        "learning_rate": (0.01, 0.05, 0.08, 0.1, 0.2),
    },
}
GRIDS = {"random_forest": FOREST_GRID, **BOOSTING_GRIDS}


class ParamRange(NamedTuple):
    """An inclusive search range. Integer bounds yield integer values unless ``log`` is set."""

    low: float
    high: float
    log: bool = False


# Parameter ranges sampled by the holdout search.
HOLDOUT_RANGES = {
    "boost_shallow": {
        "trees": ParamRange(100, 600),
        "max_depth": ParamRange(2, 6),
        "learning_rate": ParamRange(0.01, 0.2, log=True),
        "subsample": ParamRange(0.5, 1.0),
        "feature_share": ParamRange(0.5, 1.0),
        "min_leaf": ParamRange(1, 10),
    },
    "boost_slow": {
        "trees": ParamRange(100, 600),
        "max_depth": ParamRange(2, 8),
        "learning_rate": ParamRange(0.01, 0.2, log=True),
        "subsample": ParamRange(0.5, 1.0),
        "feature_share": ParamRange(0.5, 1.0),
        "min_leaf": ParamRange(5, 30),
    },
}
HOLDOUT_TRIALS = 150
HOLDOUT_FAMILIES = 8


def configure_model(
    model_name: str, **overrides: float
) -> ForestRegressor | BoostingRegressor:
    """Return a copy of a preset tree model with the given hyperparameters overridden.

    ``boost_slow`` ignores ``subsample`` and always trains on all rows. Its ``min_leaf`` is a row
    count, whereas for the other models ``min_leaf`` is a weight.
    """
    if model_name == "boost_slow":
        overrides.pop("subsample", None)
    if "min_leaf" in overrides:
        param_name = (
            "min_leaf_rows" if model_name == "boost_slow" else "min_leaf_weight"
        )
        overrides[param_name] = overrides.pop("min_leaf")
    return replace(SINGLE_MODELS[model_name], **overrides)
