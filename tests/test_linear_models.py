"""Compare the linear model jobs with a local least-squares fit."""

import numpy as np
import pandas as pd
import pytest

from rankcast.models.base import TrainingSet
from rankcast.models.linear import LinearRegressor
from rankcast.plans import forecasters, linear_models
from rankcast.racing import LABEL
from tests.helpers import fit_least_squares


@pytest.mark.parametrize("count", [1, 3, 400])
@pytest.mark.parametrize("alpha", [0.0, 10.0])
def test_constant_and_collinear_features_get_minimum_norm_coefficients(
    spark, count, alpha
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"a": rng.normal(size=count), "b": rng.normal(300, 40, count)})
    pdf = pdf.assign(mix=2 * pdf["a"] - pdf["b"] / 7, constant=0.1, zero=0.0)
    features = list(pdf)
    pdf[LABEL] = 7 + 2 * pdf["a"] - pdf["b"] + rng.normal(size=count)
    pdf["weight"] = rng.choice([0.25, 0.5, 1.0], count)
    model = LinearRegressor(alpha).fit(
        TrainingSet(spark.createDataFrame(pdf), features)
    )
    assert model.coefficients == pytest.approx(
        fit_least_squares(pdf, features, alpha=alpha), abs=1e-7
    )


def test_linear_jobs_report_nulls_without_training_rows(spark, empty_feeds):
    report = linear_models.linear_regression(spark, empty_feeds).collect()
    assert [row[1:] for row in report] == [(None, 0, 0, None, None)] * 9
    backtest = linear_models.season_backtest(spark, empty_feeds).collect()
    assert sorted(map(tuple, backtest)) == [
        (year, 0, 0, None, None) for year in (2023, 2024, 2025)
    ]
    assert linear_models.linear_cross_validation(spark, empty_feeds).count() == 0
    assert forecasters.ridge_blend(spark, empty_feeds).count() == 0
