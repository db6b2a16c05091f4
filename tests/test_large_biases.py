"""Tests for fitting biases when the user table is too large to broadcast."""

from __future__ import annotations

import re

from tasteloom.limits import BROADCAST_BYTES
from tasteloom.models import baselines, fit_biases
from tasteloom.session import materialize
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    planted_rating,
    make_ratings_df,
    settings,
)


def test_iterations_produce_same_biases_without_reshuffling_pairs(spark, monkeypatch):
    rows = [(n % 50, n % 7, planted_rating(n % 50, n % 7)) for n in range(0, 900, 4)]
    ratings = make_ratings_df(spark, [*rows, (None, 1, 2.0), (1, None, 5.0)])
    plans = []
    expected = fit_biases(ratings, 3)

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(baselines, "materialize", spy_materialize)
    with settings(
        spark, {BROADCAST_BYTES: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        actual = fit_biases(ratings, 3)
    assert not re.search(r"hashpartitioning\((user_)?id#\w+, \d+\), ENSURE", plans[-1])
    assert_same_rows(actual.users, expected.users)
    assert_same_rows(actual.items, expected.items)
