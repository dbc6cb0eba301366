"""Tests for the tree learners on synthetic data with a known signal."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import avg, col, lit, when

from rankcast.models import mllib
from rankcast.models.base import NoTrainingRows, TrainingSet
from rankcast.models.boosting import BoostedModel, BoostingRegressor
from rankcast.models.fitting import ModelStore
from rankcast.models.mllib import ForestRegressor, MllibRegressor
from rankcast.session import materialize

FEATURES = ("slope", "valley", "steps", "weak", "noise", "constant")
TRAINING_ROWS = 20_000
SUBSAMPLED_BOOSTER = BoostingRegressor(
    trees=20, max_depth=4, learning_rate=0.4, subsample=0.6, feature_share=0.6
)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(4)
    num_rows = TRAINING_ROWS + 1000
    pdf = pd.DataFrame(
        {
            "id": range(num_rows),
            "slope": rng.normal(size=num_rows),
            "valley": rng.uniform(-3, 3, num_rows),
            "steps": rng.integers(0, 3, num_rows),
            "weak": rng.integers(0, 2, num_rows),
            "noise": rng.lognormal(sigma=4, size=num_rows),
            "constant": 1.0,
        }
    )
    pdf["signal"] = (
        3 * pdf["slope"] + pdf["valley"] ** 2 + pdf["steps"] + 0.4 * pdf["weak"]
    )
    pdf["label"] = pdf["signal"] + rng.normal(size=num_rows)
    pdf["weight"] = rng.choice([0.25, 0.5, 1.0], num_rows)
    weight = when(col("id") < TRAINING_ROWS, col("weight"))
    return materialize(spark.createDataFrame(pdf).withColumn("weight", weight))


def make_training_set(df):
    return TrainingSet(df, FEATURES, "label", key=["id"])


def compute_holdout_mae(model, df):
    predictions_df = model.predict(df.where("weight IS NULL"))
    return predictions_df.selectExpr("avg(abs(prediction - signal))").first()[0]


def test_boosting_learns_weak_feature_and_predicts_without_python_udfs(planted, capsys):
    model = BoostingRegressor(trees=25, max_depth=4, learning_rate=0.5).fit(
        make_training_set(planted)
    )
    mean_without_weak, mean_with_weak = (
        model.predict(planted.withColumn("weak", lit(value)))
        .agg(avg("prediction"))
        .first()[0]
        for value in (0, 1)
    )
    assert mean_with_weak - mean_without_weak == pytest.approx(0.4, abs=0.12)
    splits = model.split_counts()
    assert splits["weak"] > 0 == splits["constant"]
    assert 25 * 12 < sum(splits.values()) <= 25 * 15
    model.predict(planted).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "learner", [SUBSAMPLED_BOOSTER, ForestRegressor(trees=10, max_depth=9)]
)
def test_seeded_fit_recovers_signal_regardless_of_row_order(planted, learner):
    shuffled_df = materialize(planted.repartition(3, "label"))
    maes = [
        compute_holdout_mae(learner.fit(make_training_set(df)), planted)
        for df in (planted, shuffled_df)
    ]
    assert maes[0] < 0.6
    assert maes[0] == pytest.approx(maes[1], abs=1e-9)


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_boosting_starts_from_mean_and_scales_first_tree_by_learning_rate(
    planted, depth
):
    training = make_training_set(planted.where("id < 200"))
    boosted = BoostingRegressor(trees=1, max_depth=depth, learning_rate=0.1).fit(
        training
    )
    tree = MllibRegressor(DecisionTreeRegressor(maxDepth=depth, maxBins=256)).fit(
        training
    )
    pdf = tree.predict(boosted.predict(training.rows), "tree").toPandas()
    mean = np.average(pdf["label"], weights=pdf["weight"])
    assert pdf["prediction"].values == pytest.approx(
        mean + 0.1 * (pdf["tree"] - mean), abs=0.01
    )


def test_feature_sampling_matches_feature_share_and_model_round_trips(
    planted, tmp_path
):
    training = make_training_set(
        planted.where("id < 300").withColumn("label", col("slope"))
    )
    model = BoostingRegressor(
        trees=150, max_depth=1, learning_rate=0.001, feature_share=0.6
    ).fit(training)
    splits = model.split_counts()
    assert splits["slope"] / 150 == pytest.approx(0.6, abs=0.12)
    restored = BoostedModel.restored(model.export(str(tmp_path)), str(tmp_path))
    assert restored.split_counts() == splits
    assert (
        restored.predict(training.rows).collect()
        == model.predict(training.rows).collect()
    )


def test_subsampled_tree_fits_only_sampled_rows(planted):
    df = planted.where("id < 100")
    model = BoostingRegressor(trees=1, max_depth=20, subsample=0.6).fit(
        make_training_set(df)
    )
    assert 45 <= model.predict(df).where("abs(prediction - label) < 1e-9").count() <= 75


def test_leaves_respect_min_leaf_weight(planted):
    df = planted.where("id < 200")
    model = BoostingRegressor(trees=1, max_depth=8, min_leaf_weight=10).fit(
        make_training_set(df)
    )
    leaf_weights = dict(
        model.predict(df).groupBy("prediction").sum("weight").collect()
    ).values()
    assert len(leaf_weights) > 4 and min(leaf_weights) >= 10


def test_single_training_row_gives_constant_model(planted):
    model = BoostingRegressor(trees=2, max_depth=3).fit(
        make_training_set(planted.where("id = 0"))
    )
    ((prediction,),) = model.predict(planted).select("prediction").distinct().collect()
    assert prediction == pytest.approx(planted.where("id = 0").first().label)
    assert set(model.feature_weights().values()) == {0.0}


@pytest.mark.parametrize(
    "learner", [SUBSAMPLED_BOOSTER, ForestRegressor(trees=1, max_depth=1)]
)
def test_fit_without_training_rows_raises(planted, learner):
    with pytest.raises(NoTrainingRows):
        learner.fit(make_training_set(planted.where("weight IS NULL")))


def test_model_store_reuses_models_with_matching_hyperparameters(planted, tmp_path):
    def fit_missing_models(depth):
        learners = {
            "boosted": BoostingRegressor(trees=2, max_depth=2),
            "tree": MllibRegressor(DecisionTreeRegressor(maxDepth=depth)),
        }
        store = ModelStore(str(tmp_path), make_training_set(planted.where("id < 100")))
        return list(store.fit_missing(learners))

    assert [fit_missing_models(depth) for depth in (2, 2, 3)] == [
        ["boosted", "tree"],
        [],
        ["tree"],
    ]


def test_fits_on_same_training_set_share_one_checkpoint(spark, planted):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(checkpoint_dir.glob("rdd-*"))
    training = make_training_set(planted.where("id < 300"))
    for learner in (
        BoostingRegressor(12, 2),
        BoostingRegressor(2, 3, min_leaf_rows=20),
        ForestRegressor(2, 2),
    ):
        learner.fit(training)
    assert len(set(checkpoint_dir.glob("rdd-*")) - before) == 1


def test_forest_lowers_max_memory_on_large_input_without_changing_predictions(
    spark, planted, monkeypatch
):
    learner = ForestRegressor(10, 6, 2)
    training = make_training_set(planted.where("id < 3000"))
    large_training = make_training_set(
        spark.range(200_000).withColumn("weight", lit(1.0))
    )
    assert learner.tree_params(large_training)["maxMemoryInMB"] == 4
    assert learner.tree_params(training)["maxMemoryInMB"] >= 16

    expected = (
        learner.fit(training).predict(planted).select("id", "prediction").collect()
    )
    monkeypatch.setattr(mllib, "_MANY_ROWS", 1)
    assert (
        learner.fit(training).predict(planted).select("id", "prediction").collect()
        == expected
    )
