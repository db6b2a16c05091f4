"""Tests for Python worker memory usage when training on many users and a small catalog."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tasteloom import Als
from tasteloom.limits import TASK_ROWS
from tasteloom.plans.jobs import run_training
from tasteloom.recommend.implicit import recommend_next_items
from tasteloom.session import batches_of
from tests.support import planted_rating, settings
from tests.test_large_fits import make_random_ratings


@pytest.fixture
def packs_per_batch(spark, monkeypatch):
    """Force small rating packs and yield a callable returning the mean packs per Arrow batch."""
    n_packs, n_batches = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_map_in_arrow = DataFrame.mapInArrow

    def record_batch_size(batch):
        if "places" in batch.schema.names:
            n_packs.add(len(batch))
            n_batches.add(1)
        return batch

    def spy_map_in_arrow(df, kernel, schema):
        return original_map_in_arrow(
            df, lambda batches: kernel(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", spy_map_in_arrow)
    with settings(spark, {TASK_ROWS: "40"}):
        yield lambda: n_packs.value / n_batches.value


def test_als_fit_reads_one_pack_per_batch(spark, packs_per_batch):
    Als(4, 2, 0.05)(make_random_ratings(spark, 1000, 12))
    assert packs_per_batch() == 1


def test_batch_size_applies_only_inside_context_manager(spark):
    def count_batches() -> int:
        df = spark.range(0, 100, numPartitions=1)
        return df.mapInArrow(
            lambda batches: (batch[:1] for batch in batches), "id long"
        ).count()

    with batches_of(spark, 1):
        assert count_batches() == 100
    assert count_batches() == 1


def test_movielens_training_reads_one_pack_per_batch(spark, packs_per_batch, tmp_path):
    pairs = [(n % 211, n % 12) for n in range(1000)]
    ratings_path = tmp_path / "ratings.tsv"
    ratings_path.write_text(
        "".join(f"{u}\t{i}\t{planted_rating(u, i)}\n" for u, i in pairs)
    )
    run_training(spark, "movielens-v2", str(ratings_path), str(tmp_path / "base"))
    assert packs_per_batch() == 1


def test_implicit_recommendations_read_one_pack_per_batch(spark, packs_per_batch):
    history = make_random_ratings(spark, 1000, 12)
    trainer = Als(4, 2, 0.1, implicit_alpha=1.0)
    recommendations = recommend_next_items(history, 1, trainer)
    assert recommendations.count() == history.select("user_id").distinct().count()
    assert packs_per_batch() == 1
