"""Registry of named algorithms, each defining a domain's stages from parsing to evaluation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tasteloom.functions.metrics import RMSE, Metric
from tasteloom.models.als import Als
from tasteloom.models.base import Tester, Trainer, plain_predictions
from tasteloom.models.tuning import GridSearch, als_grid
from tasteloom.operators.splits import Split, random_split
from tasteloom.sources.parsers import (
    BOOK_PARSER,
    MOVIE_PARSER,
    RESTAURANT_PARSER,
    Parser,
)


@dataclass(frozen=True)
class Algorithm:
    """Pluggable pipeline stages. Each is a plain function that operates on DataFrames."""

    parser: Parser
    trainer: Trainer
    split: Callable[[DataFrame], Split] = random_split
    tester: Tester = plain_predictions
    metric: Metric = RMSE


# Hyperparameters and names of the built-in algorithms.
STANDARD_ALS = Als(rank=50, iterations=20, reg_param=0.1)
LIGHT_ALS = Als(rank=20, iterations=10, reg_param=0.05)
TUNED_ALS = GridSearch(als_grid((10, 20, 25), (5, 10, 20), (0.01, 0.05, 0.1)))

_registry = {
    "movielens-v1": Algorithm(MOVIE_PARSER, STANDARD_ALS),
    "movielens-v2": Algorithm(MOVIE_PARSER, LIGHT_ALS),
    "movielens-v3": Algorithm(MOVIE_PARSER, TUNED_ALS),
    "books-v1": Algorithm(BOOK_PARSER, STANDARD_ALS),
    "restaurants-v1": Algorithm(RESTAURANT_PARSER, STANDARD_ALS),
}


def register_algorithm(name: str, algorithm: Algorithm) -> None:
    """Register an algorithm for use in jobs. Raises if a different one already has this name."""
    if _registry.setdefault(name, algorithm) != algorithm:
        raise ValueError(f"Another algorithm is already registered as {name!r}")


def find_algorithm(name: str) -> Algorithm:
    """Look up a registered algorithm by exact name."""
    if name not in _registry:
        raise ValueError(
            f"Unknown algorithm {name!r}; choose from {', '.join(list_algorithm_names())}"
        )
    return _registry[name]


def list_algorithm_names() -> list[str]:
    return sorted(_registry)
