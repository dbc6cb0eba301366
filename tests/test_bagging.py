"""Compare large random forests, trained on binned rows, with MLlib decision trees."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from rankcast.models import bagging, binned, mllib
from rankcast.models.base import TrainingSet
from rankcast.models.mllib import ForestRegressor, MllibModel, MllibRegressor
from rankcast.session import materialize

FEATURES = ("x", "y", "z")


@pytest.fixture(scope="module")
def rows(spark):
    rng, num_rows = np.random.default_rng(12), 3000
    pdf = pd.DataFrame(
        rng.integers(0, (40, 25, 5), (num_rows, 3)), columns=list(FEATURES)
    )
    pdf["label"] = pdf["x"] + pdf["y"] * pdf["z"] / 3 + 5 * rng.normal(size=num_rows)
    pdf["weight"] = rng.choice([0.2, 0.5, 1.0], num_rows)
    return materialize(
        spark.createDataFrame(pdf.assign(id=range(num_rows))).coalesce(2)
    )


def make_training_set(df):
    return TrainingSet(df, FEATURES, "label", key=["id"])


def collect_predictions(model, df):
    return model.predict(df).toPandas().sort_values("id")["prediction"].to_numpy()


def test_trees_match_mllib_trees_fit_on_bootstrap_samples(spark, rows, monkeypatch):
    monkeypatch.setattr(mllib, "_LARGE_FOREST", 0)
    monkeypatch.setattr(bagging, "_MOST_NODE_ROWS", 1000)
    training = make_training_set(rows)
    model = ForestRegressor(2, 5, min_leaf_rows=40).fit(training)

    pdf = rows.selectExpr("*", "xxhash64(id) AS lot").toPandas()
    row_hashes = (pdf["lot"].to_numpy() >> 32).astype(np.uint32)
    bootstrap_counts = [
        bagging._TreeGrower(training.binned, 5, [40], 42)._draws(i, row_hashes)
        for i in (0, 1)
    ]
    assert np.mean(bootstrap_counts) == pytest.approx(1, abs=0.05)
    assert np.cov(bootstrap_counts) == pytest.approx(np.eye(2), abs=0.1)

    estimator = MllibRegressor(
        DecisionTreeRegressor(maxDepth=5, minInstancesPerNode=40, maxBins=256)
    )
    samples = (
        spark.createDataFrame(pdf.loc[pdf.index.repeat(counts)])
        for counts in bootstrap_counts
    )
    trees = [estimator.fit(make_training_set(sample)) for sample in samples]
    expected = np.mean([collect_predictions(tree, rows) for tree in trees], axis=0)
    assert collect_predictions(model, rows) == pytest.approx(expected, abs=1e-9)
    expected_importances = (
        pd.DataFrame([tree.feature_weights() for tree in trees]).mean().to_dict()
    )
    assert model.feature_weights() == pytest.approx(expected_importances)


def test_large_forest_trains_without_mllib_and_round_trips_through_export(
    rows, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        RandomForestRegressor, "_fit", lambda *_: pytest.fail("grown by MLlib")
    )
    model = ForestRegressor(60, 10, min_leaf_rows=20).fit(make_training_set(rows))
    predictions = collect_predictions(model, rows)
    labels = rows.toPandas().sort_values("id")["label"]
    assert model.fitted.getNumTrees == 60 and abs(predictions - labels).mean() < 4.2
    restored = MllibModel.restored(model.export(str(tmp_path)), str(tmp_path))
    assert list(collect_predictions(restored, rows)) == list(predictions)


def test_large_forest_is_independent_of_partitioning_and_batching(rows, monkeypatch):
    def grow_trees(training, estimator=ForestRegressor(3, 7)):
        trees = estimator.grown(training, [2, 30, 700])
        return [(tree.value, tree.weight, tree.splits.tobytes()) for tree in trees]

    expected = grow_trees(make_training_set(rows))
    monkeypatch.setattr(binned, "_MOST_TASK_ROWS", 1000)
    monkeypatch.setattr(bagging, "_MOST_NODE_ROWS", 600)
    monkeypatch.setattr(bagging, "_GROUP_ROWS", 900)
    monkeypatch.setattr(bagging, "_SPLITS_AT_ONCE", 3)
    assert (
        grow_trees(make_training_set(rows.repartition(3)), ForestRegressor(4, 7))[:3]
        == expected
    )


def test_row_count_per_node_group_is_bounded(rows, monkeypatch):
    monkeypatch.setattr(bagging, "_GROUP_ROWS", 900)
    binned_data = make_training_set(rows).binned
    paths = [((0, low - 1, 1), (0, low + 3, 0)) for low in range(1, 37)]
    nodes = [bagging._Node(0, 6, 0, 1, path, 300) for path in paths]
    groups = bagging._group_overlapping_nodes(
        [*nodes, nodes[-1]._replace(rows=10**7)], binned_data
    )
    sizes = np.zeros(len(groups))
    for block in binned_data.blocks.collect():
        for i, (_, _, row_hashes) in bagging._route_rows_to_groups(
            groups, bagging._compute_block_terms(1.0, block)
        ):
            sizes[i] += len(row_hashes)
    assert (
        sum(map(len, groups)) == 37
        and sizes.max() <= 900
        and sizes.sum() < 2 * binned_data.count
    )


@pytest.mark.parametrize(("count", "depth"), [(1, 3), (50, 0)])
def test_large_forest_without_splits_predicts_constant(rows, monkeypatch, count, depth):
    monkeypatch.setattr(mllib, "_LARGE_FOREST", 0)
    training = make_training_set(rows.where(f"id < {count}"))
    estimator = ForestRegressor(6, depth)
    (prediction,) = set(collect_predictions(estimator.fit(training), rows))
    labels = training.rows.toPandas()["label"]
    assert labels.min() - 1e-9 <= prediction <= labels.max() + 1e-9
    with pytest.raises(ValueError, match="out of range"):
        replace(estimator, min_leaf_rows=0).fit(training)
