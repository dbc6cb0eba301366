"""Broadcast this package's objects to executors that may not have the package installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value, deserialised once per Python worker. The caller must limit its size."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
