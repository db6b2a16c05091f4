"""Tests for evaluation metrics, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import count_if, lit, timestamp_seconds

from tasteloom import Metric, load_model
from tasteloom.evaluation import comparison, errors
from tasteloom.evaluation.breakdowns import item_errors
from tasteloom.evaluation.testers import ServingTester
from tasteloom.functions.metrics import R2
from tasteloom.models import fit_item_means
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.session import create_small_df
from tests.support import make_factor_model, make_ratings_df, rows_of, make_toy_model

# The toy model predicts 4, 4, null, 1.5 and 2.
ACTUALS = [(1, 10, 5.0), (2, 20, 4.0), (9, 10, 3.0), (3, 30, 1.5), (1, 20, 1.0)]


def test_error_totals_matches_each_rating_to_its_prediction(spark, either_way):
    totals = errors.error_totals(
        make_toy_model(spark).predict(make_ratings_df(spark, ACTUALS))
    )
    assert tuple(totals.first()) == pytest.approx((5, 4, 2.0, 0.5**0.5))


def test_error_by_position_misaligns_after_missing_prediction(spark):
    schema = "n int, user_id int, item_id int, rating double"
    ratings = create_small_df(
        spark, [(n, *row) for n, row in enumerate(ACTUALS)], schema
    )
    totals = errors.error_by_position(
        ratings, make_toy_model(spark).predict_known(ratings), ["n"]
    )
    assert tuple(totals.first()) == pytest.approx((5, 4, 3.5, (3.5 / 4) ** 0.5))


def test_error_by_pair_scores_each_duplicate_rating_once(spark):
    ratings = make_ratings_df(
        spark, [(1, 1, 1.0), (1, 1, 1.0), (1, 1, 5.0), (2, 2, 3.0)]
    )
    predictions = make_ratings_df(spark, [(1, 1, 2.0), (3, 3, 1.0)]).toDF(
        *PAIR_KEYS, "prediction"
    )
    totals = errors.error_by_pair(ratings, predictions)
    assert tuple(totals.first()) == pytest.approx((4, 2, 3, 11.0, (11 / 3) ** 0.5))
    with pytest.raises(SparkRuntimeException, match="more than one prediction"):
        errors.error_by_pair(ratings, predictions.union(predictions)).collect()


def test_metrics_are_null_without_scored_rows(spark):
    model = make_toy_model(spark)
    cold_start_ratings = make_ratings_df(spark, [(9, 9, 1.0)])
    assert rows_of(errors.evaluate(model, cold_start_ratings)) == [
        ("rmse", None, False, 0)
    ]
    hits = Metric("hits", lambda actual, predicted: count_if(actual == predicted), True)
    assert rows_of(errors.evaluate(model, cold_start_ratings, [hits])) == [
        ("hits", None, True, 0)
    ]
    assert rows_of(errors.training_objective(model, cold_start_ratings)) == [
        (0, 0.0, 0.0, 0.0, 0.0)
    ]


def test_ratios_are_null_when_denominator_is_zero(spark):
    model = make_toy_model(spark)
    zero_error_ratings = make_ratings_df(
        spark, [(1, 10, 4.0), (2, 20, 4.0), (9, 9, 1.0)]
    )
    assert errors.evaluate(model, zero_error_ratings, [R2]).first().metric_value is None
    assert [
        row.error_share for row in item_errors(model, zero_error_ratings).collect()
    ] == [None, None]


def test_served_predictions_are_clipped_or_fall_back_to_means(spark):
    item_means = fit_item_means(make_ratings_df(spark, [(5, 10, 1.0), (5, 11, 4.0)]))
    test_ratings = make_ratings_df(
        spark, [(1, 30, 0.0), (3, 10, 0.0), (9, 10, 0.0), (9, 99, 0.0)]
    )
    predictions = ServingTester(item_means, lowest=2.0, highest=4.5)(
        make_toy_model(spark), test_ratings
    )
    expected = [
        (2.0, "model"),
        (4.5, "model"),
        (1.0, "item_mean"),
        (2.5, "global_mean"),
    ]
    assert [row[3:] for row in rows_of(predictions)] == expected


def test_promotion_compares_common_rows_and_breaks_ties_by_order(spark, tmp_path):
    low_coverage_model = make_factor_model(spark, {1: [1]}, {10: [4.25]})
    candidates = {
        "broad": make_toy_model(spark),
        "narrow": low_coverage_model,
        "twin": low_coverage_model,
    }
    report = comparison.promote_best(
        candidates, make_ratings_df(spark, ACTUALS), str(tmp_path)
    )
    assert rows_of(report) == [
        ("broad", 4, pytest.approx(0.5**0.5), 1, 1.0, False),
        ("narrow", 1, 0.75, 1, 0.75, True),
        ("twin", 1, 0.75, 1, 0.75, False),
    ]
    assert load_model(spark, f"{tmp_path}/model").rank == 1


def test_nothing_is_promoted_without_common_rows(spark, tmp_path):
    candidates = {
        "toy": make_toy_model(spark),
        "other": make_factor_model(spark, {9: [1]}, {10: [3]}),
    }
    report = comparison.promote_best(
        candidates, make_ratings_df(spark, ACTUALS), str(tmp_path)
    )
    assert [row.chosen for row in report.collect()] == [False, False]
    assert not list(tmp_path.iterdir())


def test_blend_is_null_for_identical_models(spark):
    model = make_toy_model(spark)
    events = make_ratings_df(spark, ACTUALS).withColumn(
        "rated_at", timestamp_seconds(lit(0))
    )
    blend = comparison.blend_models(model, model, events, date(2024, 1, 1))
    assert rows_of(blend) == [(4, 0, *[None] * 6)]


def test_blend_is_null_for_constant_model(spark):
    constant_model = make_factor_model(
        spark, dict.fromkeys((1, 2, 3), [0.1]), dict.fromkeys((10, 20, 30), [0.7])
    )
    ratings = make_ratings_df(spark, ACTUALS * 49).repartition(7)
    events = ratings.withColumn("rated_at", timestamp_seconds(lit(0)))
    blend = comparison.blend_models(
        make_toy_model(spark), constant_model, events, date(2024, 1, 1)
    )
    assert rows_of(blend) == [(196, 0, *[None] * 6)]
