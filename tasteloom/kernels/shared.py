"""Broadcast support for kernel objects."""

from __future__ import annotations

from functools import cached_property
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class PortableBroadcast(Generic[Value]):
    """Broadcasts ``value`` with its class definition, which a plain broadcast does not include.

    The caller must ensure that the value is small enough to broadcast.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._payload = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self.value = value

    def __getstate__(self) -> dict:
        return {"_payload": self._payload}

    @cached_property
    def value(self) -> Value:
        return cloudpickle.loads(self._payload.value)
