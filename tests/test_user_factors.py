"""Tests for the per-user state stored by ``LiveUserFactors``."""

from __future__ import annotations

import numpy as np

from tasteloom.operators.vector_table import VectorTable
from tasteloom.streaming.user_factors import LiveUserFactors
from tests.brute_force import as_vectors, assert_same_vectors, solve_side
from tests.support import (
    make_factors_df,
    to_pandas,
    planted_rating,
    make_ratings_df,
    rows_of,
)


def test_state_stores_raw_events_until_normal_equations_are_smaller(spark, tmp_path):
    item_vectors = dict(enumerate(np.random.default_rng(6).normal(size=(12, 4))))
    [item_table] = VectorTable.measure(make_factors_df(spark, item_vectors))
    job = LiveUserFactors(spark, str(tmp_path), item_table)
    events = []
    for batch_id in range(2):
        items_by_user = {
            1: [batch_id, 99],
            2: range(batch_id, 5),
            3: range(batch_id, 12),
        }
        batch = [
            (user, item, planted_rating(user, item))
            for user in items_by_user
            for item in items_by_user[user]
        ]
        job.apply(make_ratings_df(spark, batch), batch_id)
        events += batch
    state_df = job.users.read().selectExpr("id", "n_events", "terms IS NOT NULL")
    assert rows_of(state_df) == [(1, 2, False), (2, 9, True), (3, 23, True)]
    expected = solve_side(
        to_pandas(make_ratings_df(spark, events)), "user_id", item_vectors, 0.1
    )
    assert_same_vectors(as_vectors(to_pandas(job.result())), expected)
