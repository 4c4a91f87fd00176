"""Broadcasting fitted models to executors."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serializes a model and its class definitions with cloudpickle, and unpickles as the model."""

    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model pickled by value. A plain broadcast would need this library installed on every executor."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
