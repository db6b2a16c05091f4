"""Tests for re-ranking when the user table is too large to broadcast."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime

import numpy as np
import pytest

from tasteloom.limits import BROADCAST_BYTES
from tasteloom.recommend.reranking import fit_reranker
from tasteloom.session import create_small_df
from tests.support import capture_physical_plans, make_factor_model, settings


def test_label_join_does_not_reshuffle_candidate_features(spark):
    rng = np.random.default_rng(5)
    today = date(2024, 10, 1)
    events = [
        (user, item, float(rating), datetime(2024, month, 3, tzinfo=UTC))
        for user, item, rating, month in rng.integers(
            1, [60, 12, 6, 10], (400, 4)
        ).tolist()
    ]
    schema = "user_id bigint, item_id bigint, rating double, rated_at timestamp"
    history = create_small_df(spark, events, schema)
    model = make_factor_model(
        spark, *(dict(enumerate(rng.normal(size=(n, 2)))) for n in (60, 12))
    )
    expected = fit_reranker(model, history, today).weights
    assert len(expected) == 5

    def fit_and_check_weights():
        reranker = fit_reranker(model, history, today)
        assert reranker.weights == pytest.approx(expected, abs=1e-4)
        return reranker.popularity

    with settings(
        spark, {BROADCAST_BYTES: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plans = capture_physical_plans(fit_and_check_weights)
    assert len(re.findall(r"Exchange\nInput.*factor_score#", plans)) == 1
