"""Utilities for fitting, applying and storing multiple models."""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankcast.models.base import Learner, Model, TrainingSet
from rankcast.models.boosting import BoostedModel
from rankcast.models.linear import LinearModel
from rankcast.models.mllib import MllibModel
from rankcast.session import run_concurrently
from rankcast.sources.folders import Folder, digest
from rankcast.sources.sinks import format_metrics

log = logging.getLogger(__name__)

_MODEL_CLASSES = {cls.__name__: cls for cls in (LinearModel, MllibModel, BoostedModel)}


def fit_all(learners: Mapping[str, Learner], training: TrainingSet) -> dict[str, Model]:
    """Fit the learners concurrently."""
    fit_tasks = (partial(learner.fit, training) for learner in learners.values())
    return dict(zip(learners, run_concurrently(training.rows.sparkSession, fit_tasks)))


def predict_all(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a prediction column named after each model, in one pass and without a shuffle."""
    for name, model in models.items():
        df = model.predict(df, name)
    return df


def log_feature_weights(name: str, model: Model) -> None:
    weights = sorted(
        model.feature_weights().items(), key=lambda entry: -abs(entry[1] or 0)
    )
    log.info("%s feature weights: %s", name, format_metrics(dict(weights)))


def export_model(model: Model, directory: str) -> dict:
    """Return JSON metadata for ``restore_model``, saving any trees under ``directory``."""
    return {"class": type(model).__name__, "exported": model.export(directory)}


def restore_model(metadata: dict, directory: str) -> Model:
    return _MODEL_CLASSES[metadata["class"]].restored(metadata["exported"], directory)


class ModelStore:
    """A directory of fitted models, keyed by a hash of their settings and training data."""

    def __init__(self, path: str, training: TrainingSet):
        self._path = path
        self._spark = training.rows.sparkSession
        self._folder = Folder(self._spark, path)
        self._training = training

    def fit_missing(self, learners: Mapping[str, Learner]) -> dict[str, Model]:
        """Fit the learners that have no stored model for this training data.

        Each model is saved as soon as it is fitted, so an interruption loses only unfinished fits.
        """
        missing = [
            name
            for name in learners
            if not self._folder.holds(self._file(learners[name]))
        ]
        log.info("%d of %d models have to be fitted", len(missing), len(learners))
        fit_tasks = (partial(self._fit, learners[name]) for name in missing)
        return dict(zip(missing, run_concurrently(self._spark, fit_tasks)))

    def fit_or_load(self, learners: Mapping[str, Learner]) -> dict[str, Model]:
        new_models = self.fit_missing(learners)
        return {
            name: new_models.get(name)
            or restore_model(self.description(learner), self._path)
            for name, learner in learners.items()
        }

    def description(self, learner: Learner) -> dict:
        return self._folder.read_json(self._file(learner))

    def _fit(self, learner: Learner) -> Model:
        model = learner.fit(self._training)
        with suppress(FileExistsError):
            self._folder.add_json(self._file(learner), export_model(model, self._path))
        return model

    def _file(self, learner: Learner) -> str:
        return f"{type(learner).__name__.lower()}-{digest(learner, self._training.content)}.json"


def get_or_fit_model(
    spark: SparkSession,
    path: str,
    learner: Learner,
    version: str,
    load_training: Callable[[], TrainingSet],
) -> Model:
    """Return the model for an input version, without reading any rows if it is already stored.

    ``load_training`` is called only for a version not yet in the store. If its training data
    matches an earlier version's, for example after a test race was added, nothing is refitted.
    """
    index_dir = Folder(spark, f"{path}/by_version")
    name = f"{digest(learner, version)}.json"
    if not index_dir.holds(name):
        store = ModelStore(path, load_training())
        store.fit_missing({name: learner})
        with suppress(FileExistsError):
            index_dir.add_json(name, store.description(learner))
    return restore_model(index_dir.read_json(name), path)
