"""Tests that large ALS fits write each vector once when a factor matrix fits in a block."""

from __future__ import annotations

import re

import pytest

from tasteloom import Als
from tasteloom.kernels.packs import RatingPack
from tasteloom.limits import TASK_ROWS
from tasteloom.models import block_fit
from tasteloom.operators.replicated_blocks import ReplicatedBlocks
from tests.support import (
    capture_physical_plans,
    make_large_scale_settings,
    make_ratings_df,
    settings,
)
from tests.test_large_fits import assert_same_model, make_random_ratings


def test_no_iteration_shuffles_vectors(spark):
    ratings_df = make_random_ratings(spark, 300, 200)
    trainer = Als(8, 2, 0.05, blocks=2)
    with settings(spark, {TASK_ROWS: "200"}):
        plans = capture_physical_plans(lambda: trainer(ratings_df).vectors())
    assert "vectors#" in plans
    assert not re.search(r"Exchange\nInput.*vectors#", plans)


def test_routing_fallback_produces_same_model_as_replication(spark, monkeypatch):
    ratings_df = make_random_ratings(spark, 300, 200)
    trainer = Als(8, 3, 0.05, blocks=2)
    with settings(spark, make_large_scale_settings(task_rows=50)):
        replicated_model = trainer(ratings_df)
        monkeypatch.setattr(block_fit, "can_replicate", lambda *_: False)
        assert_same_model(trainer(ratings_df), replicated_model)


def test_empty_blocks_do_not_affect_model(spark):
    ratings_df = make_ratings_df(spark, [(1, 1, 4.0), (1, 2, 2.0), (2, 1, 3.0)])
    trainer = Als(2, 2, 0.05)
    spark_model = trainer(ratings_df)
    with settings(spark, {TASK_ROWS: "2"}):
        assert_same_model(trainer(ratings_df), spark_model)


@pytest.mark.parametrize(("n_ids", "expected"), [(2_000_000, True), (3_000_000, False)])
def test_replication_is_limited_to_512_mib_of_vectors_per_block(n_ids, expected):
    assert block_fit.can_replicate(n_ids, vector_bytes=200) == expected


def test_all_ratings_are_packed_with_one_batched_shuffle(spark):
    encoded_df = spark.range(600).selectExpr(
        "int(id % 50 - 25) AS user_id", "int(id % 4) AS item_id", "id % 7 / 3 AS rating"
    )
    with settings(spark, make_large_scale_settings(task_rows=40)):
        plans = capture_physical_plans(
            lambda: ReplicatedBlocks(encoded_df, "user_id", 600, 3, 4).packs
        )
        packs = RatingPack.all_in(
            ReplicatedBlocks(encoded_df, "user_id", 600, 3, 4).packs.toArrow()
        )
    [shuffle_input] = re.findall(r"Exchange\nInput.*", plans)
    assert "rating#" not in shuffle_input
    unpacked_rows = [
        row
        for p in packs
        for row in zip(p.ids[p.owners], p.others[p.places], p.ratings)
    ]
    assert sorted(unpacked_rows) == sorted(map(tuple, encoded_df.collect()))
    assert sum(len(pack.ids) for pack in packs) == 50
