"""Broadcast a model or vocabulary to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledWithCode:
    """A cloudpickle wrapper that unpickles to its value. A plain broadcast only pickles the class by reference."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size object together with its code. Each worker process deserializes it once."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))
