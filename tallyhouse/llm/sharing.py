"""Broadcast this package's objects to executors that do not have the package installed."""

from __future__ import annotations

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A plain broadcast would pickle the object's class by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a size-bounded object together with its code."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
