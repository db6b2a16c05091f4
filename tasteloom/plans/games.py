"""Game reviews: a domain with JSON Lines input and string ids, built only on the public API."""

from __future__ import annotations

from tasteloom.functions.metrics import MAE
from tasteloom.models.base import plain_predictions
from tasteloom.models.baselines import fit_item_means
from tasteloom.operators.splits import leave_last_out
from tasteloom.plans.algorithms import STANDARD_ALS, Algorithm, register_algorithm
from tasteloom.sources.parsers import JsonParser

GAME_REVIEW_PARSER = JsonParser(
    user_field="reviewer", item_field="game", rating_field="stars"
)


def register_game_algorithms() -> None:
    """Register the ``games-v1`` factor model and the ``games-mean`` item-mean baseline."""
    register_algorithm("games-v1", Algorithm(GAME_REVIEW_PARSER, STANDARD_ALS))
    register_algorithm(
        "games-mean",
        Algorithm(
            parser=GAME_REVIEW_PARSER,
            split=leave_last_out,
            trainer=fit_item_means,
            tester=plain_predictions,
            metric=MAE,
        ),
    )
