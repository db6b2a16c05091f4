"""Physical plan checks that guard against scalability regressions."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from tasteloom.limits import BROADCAST_BYTES, Limits
from tasteloom.queries import analysis, evaluation, ingestion, recommendation
from tasteloom.session import materialize, ensure_checkpoint_dir
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    capture_physical_plans,
    get_physical_plan,
    settings,
)


def test_scoring_reads_only_ids_and_avoids_shuffle_and_python_udfs(spark, folder):
    plan = get_physical_plan(evaluation.predict_pairs(spark, folder))
    assert "ReadSchema: struct<event_id:bigint,user_id:bigint,item_id:bigint>" in plan
    assert not re.search("hashpartitioning|Arrow|Python", plan)


def test_cold_start_report_pushes_down_filters_and_prunes_features(spark, folder):
    plan = get_physical_plan(evaluation.cold_start_report(spark, folder))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*LessThan\(rating,Infinity\)", plan
    )
    assert "features" not in plan


def test_vectors_above_threshold_are_not_broadcast(spark, folder):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(
            evaluation.predict_pairs(spark, folder)
        )
        with settings(spark, {BROADCAST_BYTES: "5"}):
            assert Limits.of(spark).broadcast_bytes == 5


@pytest.mark.parametrize(
    "query",
    [
        ingestion.index_rating_rows,
        analysis.catalog_exposure,
        evaluation.user_rank_agreement,
        recommendation.recommend_unseen_items,
        recommendation.recommend_for_cold_users,
        recommendation.similar_items_by_factors,
        recommendation.similar_books_by_ratings,
    ],
)
def test_plans_have_no_cross_join_or_unpartitioned_window(spark, any_folder, query):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN,
        capture_physical_plans(lambda: query(spark, any_folder)),
    )


@pytest.mark.parametrize(
    "planted",
    [
        lambda df: df.crossJoin(df),
        lambda df: df.selectExpr("rank() OVER (ORDER BY id)"),
    ],
)
def test_detects_unscalable_operator_upstream_of_checkpoint(spark, planted):
    assert re.search(
        UNSCALABLE_PLAN_PATTERN,
        capture_physical_plans(lambda: materialize(planted(spark.range(3)))),
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
