"""Model, trainer and tester interfaces used by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Model(ABC):
    """Base class for rating prediction models, persisted as tables and JSON values.

    Subclasses that set ``kind`` are registered automatically for saving and loading. ``notes``
    holds JSON-serializable training metadata, which is saved with the model.
    """

    kind: ClassVar[str]
    kinds: ClassVar[dict[str, type[Model]]] = {}

    notes: Mapping[str, Any] = field(default_factory=dict, kw_only=True)

    def __init_subclass__(cls, **kwargs):
        super().__init_subclass__(**kwargs)
        if "kind" in vars(cls):
            Model.kinds[cls.kind] = cls

    @abstractmethod
    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction for each row's ``user_id`` and ``item_id``, or null if unavailable."""

    @abstractmethod
    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to save, keyed by name."""

    def values(self) -> dict[str, Any]:
        """Return the JSON values to save, keyed by name."""
        return {}

    @classmethod
    @abstractmethod
    def restore(
        cls, tables: Mapping[str, DataFrame], values: Mapping[str, Any]
    ) -> Self:
        """Rebuild a model from the saved output of ``tables`` and ``values``."""

    def noting(self, **notes: Any) -> Self:
        return replace(self, notes={**self.notes, **notes})


# Fits a model to ratings.
Trainer = Callable[[DataFrame], Model]

# Adds the ``prediction`` column used to evaluate a model against ratings.
Tester = Callable[[Model, DataFrame], DataFrame]


def plain_predictions(model: Model, ratings: DataFrame) -> DataFrame:
    """Add the model's raw, unclipped prediction to each rating. This is the default tester."""
    return model.predict(ratings)
