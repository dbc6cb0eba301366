"""Persistence for fitted corpus models, so that they can score new corpora without refitting.

A model's DataFrames are written as Parquet and all other fields as one JSON file. The JSON file is
written last as the commit marker, so a partially written model is never loaded. Nothing is pickled.
"""

import uuid
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rankcast.llm.language_id import LanguageCentroids
from rankcast.llm.language_model import LanguageModel
from rankcast.llm.quality_classifier import FactorisationMachine
from rankcast.sources.folders import Folder

Model = LanguageModel | FactorisationMachine | LanguageCentroids

_MODEL_CLASSES = {cls.__name__: cls for cls in Model.__args__}
_MODEL_FILE = "model.json"


def store_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model to a directory accessible to executors. Fail if it already holds a model."""
    model_dir = Folder(spark, path)
    if model_dir.holds(_MODEL_FILE):
        raise FileExistsError(f"a model is already stored at {path}")
    fields = _serialize_value(model._asdict(), path)
    model_dir.add_json(_MODEL_FILE, {"kind": type(model).__name__, "fields": fields})


def read_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model, which reproduces the original model's scores exactly."""
    model_dir = Folder(spark, path)
    if not model_dir.holds(_MODEL_FILE):
        raise FileNotFoundError(f"no model is stored at {path}")
    payload = model_dir.read_json(_MODEL_FILE)
    return _MODEL_CLASSES[payload["kind"]](
        **_deserialize_value(spark, payload["fields"], path)
    )


def _serialize_value(value: Any, path: str) -> Any:
    match value:
        case DataFrame():
            name = uuid.uuid4().hex
            value.write.parquet(f"{path}/{name}")
            return {"table": name}
        case np.ndarray():
            values = value.ravel().tolist()
            return {"array": values, "type": value.dtype.str, "shape": value.shape}
        case pa.Array():
            return {
                "words": [
                    word.decode(errors="surrogateescape") for word in value.to_pylist()
                ]
            }
        case dict():
            return {
                "named": {
                    name: _serialize_value(item, path) for name, item in value.items()
                }
            }
    return value


def _deserialize_value(spark: SparkSession, value: Any, path: str) -> Any:
    match value:
        case {"table": name}:
            return spark.read.parquet(f"{path}/{name}")
        case {"array": values, "type": dtype, "shape": shape}:
            return np.array(values, dtype).reshape(shape)
        case {"words": words}:
            words = [word.encode(errors="surrogateescape") for word in words]
            return pa.array(words, pa.large_binary())
        case {"named": fields}:
            return {
                name: _deserialize_value(spark, item, path)
                for name, item in fields.items()
            }
        case list():
            return tuple(value)
    return value
