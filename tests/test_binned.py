"""Compare histogram-based gradient boosting with MLlib decision trees."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from rankcast.models import binned, boosting
from rankcast.models.base import TrainingSet
from rankcast.models.boosting import BoostingRegressor
from rankcast.models.mllib import MllibRegressor
from rankcast.session import materialize

FEATURES = ("x", "y", "z")


@pytest.fixture(scope="module")
def rows(spark):
    rng, num_rows = np.random.default_rng(11), 3000
    pdf = pd.DataFrame(rng.normal(size=(num_rows, 2)), columns=["x", "y"]).assign(
        id=range(num_rows)
    )
    pdf["z"] = rng.integers(0, 5, num_rows)
    pdf["label"] = 3 * pdf["x"] + pdf["y"] * pdf["z"] + 0.1 * rng.normal(size=num_rows)
    pdf["weight"] = rng.uniform(0.1, 1, num_rows)
    return materialize(spark.createDataFrame(pdf))


def make_training_set(df, label="label"):
    return TrainingSet(df, FEATURES, label, key=["id"])


def collect_predictions(model, df):
    return model.predict(df).toPandas().sort_values("id")["prediction"].to_numpy()


@pytest.mark.parametrize(("depth", "least"), [(3, 1), (9, 5)])
def test_trees_match_mllib_trees_fit_on_residuals(spark, rows, depth, least):
    pdf = rows.toPandas().sort_values("id")
    tree = DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=least, maxBins=256)
    expected = np.average(pdf["label"], weights=pdf["weight"])
    for _ in range(3):
        residuals_df = spark.createDataFrame(
            pdf.assign(residual=pdf["label"] - expected)
        )
        fitted = MllibRegressor(tree).fit(make_training_set(residuals_df, "residual"))
        expected += 0.3 * collect_predictions(fitted, rows)
    model = BoostingRegressor(3, depth, least, learning_rate=0.3).fit(
        make_training_set(rows)
    )
    assert collect_predictions(model, rows) == pytest.approx(expected, abs=1e-9)


def test_subsampled_booster_is_independent_of_partitioning_and_batching(
    rows, monkeypatch
):
    estimator = BoostingRegressor(4, 3, 5, subsample=0.7, feature_share=0.7)
    expected = collect_predictions(estimator.fit(make_training_set(rows)), rows)
    monkeypatch.setattr(binned, "_MOST_TASK_ROWS", 600)
    monkeypatch.setattr(binned, "_MOST_MERGED_AT_ONCE", 3)
    monkeypatch.setattr(binned, "_STORING_EFFORT", 1)
    monkeypatch.setattr(binned, "_CHAIN", 2)
    monkeypatch.setattr(boosting, "_NODES_PER_PASS", 1)
    repartitioned = make_training_set(rows.repartition(3))
    assert repartitioned.binned.blocks.getNumPartitions() == 5
    assert collect_predictions(estimator.fit(repartitioned), rows) == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize(
    "settings", [{"trees": 0}, {"subsample": 0}, {"learning_rate": -1}]
)
def test_booster_rejects_out_of_range_hyperparameters(rows, settings):
    with pytest.raises(ValueError, match="out of range"):
        BoostingRegressor(**{"trees": 1, "max_depth": 1, **settings}).fit(
            make_training_set(rows)
        )


@pytest.mark.parametrize(
    ("weight", "shared"), [("(1 + z) / 10", 5), ("z / 10", 4), ("weight", 0)]
)
def test_equal_weight_rows_share_blocks_and_produce_correct_histograms(
    rows, weight, shared
):
    weighted_df = rows.selectExpr("id", *FEATURES, "label", f"{weight} AS weight")
    pdf = weighted_df.toPandas()
    binned_data = make_training_set(weighted_df).binned
    assert (
        sum(np.isscalar(block[-1]) for block in binned_data.blocks.collect()) == shared
    )

    residuals = binned.Residuals(binned_data, count_rows=True, sampled=False)
    (actual,) = residuals.sums(np.array([[0, 0, 100]]), np.array([2]), None)
    right_pdf = pdf[pdf["x"] > binned_data.thresholds[0][100]]
    bins = [
        np.searchsorted(edges, right_pdf[name])
        for name, edges in zip(FEATURES, binned_data.thresholds)
    ]
    terms = (
        right_pdf["weight"] * (right_pdf["label"] - binned_data.mean),
        right_pdf["weight"],
        None,
    )
    expected = [
        [np.bincount(feature_bins, term, binned.MAX_BINS) for feature_bins in bins]
        for term in terms
    ]
    assert actual == pytest.approx(np.array(expected), abs=1e-8)


@pytest.mark.parametrize("guess", [[], [[0, 2, 1], [2, 1, 77]]])
def test_speculative_splits_reduce_passes_without_changing_predictions(
    rows, monkeypatch, guess
):
    passes = []
    original_summed = binned.Residuals._summed
    monkeypatch.setattr(
        binned.Residuals,
        "_summed",
        lambda *args: passes.append(1) or original_summed(*args),
    )
    estimator = BoostingRegressor(12, 3, 20, learning_rate=0.01)
    training = make_training_set(rows)
    predictions = collect_predictions(estimator.fit(training), rows)
    assert len(passes) < 2 * estimator.trees

    passes.clear()
    monkeypatch.setattr(
        BoostingRegressor, "_guessed", lambda *_: np.array(guess, int).reshape(-1, 3)
    )
    assert list(collect_predictions(estimator.fit(training), rows)) == list(predictions)
    assert len(passes) == 3 * estimator.trees


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_staged_losses_on_binned_rows_match_mllib(rows, monkeypatch, loss):
    model = BoostingRegressor(4, 3, subsample=0.7).fit(
        make_training_set(rows.where("id < 2000"))
    )
    expected = model.fitted.evaluateEachIteration(model.assembled(rows), loss)
    monkeypatch.delattr(type(model.fitted), "evaluateEachIteration")
    assert model.staged_losses(rows.repartition(2), loss) == pytest.approx(
        expected, rel=1e-12
    )


def test_long_fit_does_not_serialize_earlier_trees_with_every_task(spark, rows):
    def get_serialized_size(rdd):
        return len(
            spark._jvm.org.apache.commons.lang3.SerializationUtils.serialize(rdd._jrdd)
        )

    binned_data = make_training_set(rows).binned
    residuals = binned.Residuals(binned_data, count_rows=False, sampled=False)
    for _ in range(64):
        residuals.subtract(
            (np.array([(node, 0, 100) for node in range(255)]), np.full(511, 0.01))
        )
    (root_histogram,) = residuals.root_sums(np.empty((0, 3), int), None)
    overhead_bytes = get_serialized_size(
        residuals._copies[64][0]
    ) - get_serialized_size(binned_data.blocks)
    residuals.close()
    assert root_histogram[binned.RESIDUAL, 0].sum() == pytest.approx(
        -0.64 * binned_data.weight
    )
    assert overhead_bytes < 20_000


def test_partition_histogram_contains_only_non_empty_cells():
    bins = np.array([[3, 3, 7], [0, 1, 1]], np.uint8)
    no_splits = np.empty((0, 3), int)
    block = bins, np.array([1.0, 2.0, 4.0]), None, np.array([1.0, 0.5, 0.0])
    (actual,) = binned._compute_partition_sums(
        [], no_splits, np.array([0]), None, 3, 2.0**-20, iter([block])
    )
    expected = np.array([[2, 0, 1, 1], [1.5, 0, 1, 0.5], [2, 1, 1, 2]])
    for (cells, sums), factor in ((actual, 1), (binned._merged(actual, actual), 2)):
        assert (cells.tolist(), sums.tolist()) == (
            [3, 7, 256, 257],
            (factor * expected).tolist(),
        )


def test_scores_only_sampled_features_per_node_in_bounded_batches(rows, monkeypatch):
    estimator = BoostingRegressor(1, 3, feature_share=1 / 3)
    training = make_training_set(rows)
    expected = collect_predictions(estimator.fit(training), rows)
    batch_sizes = []
    original_cut_scores = BoostingRegressor._cut_scores
    monkeypatch.setattr(boosting, "_SCORED_AT_ONCE", 3)
    monkeypatch.setattr(
        BoostingRegressor,
        "_cut_scores",
        lambda *args: batch_sizes.append(len(args[-1])) or original_cut_scores(*args),
    )
    assert list(collect_predictions(estimator.fit(training), rows)) == list(expected)
    assert batch_sizes == [1, 2, 3, 1]
