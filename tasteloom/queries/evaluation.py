"""Queries that evaluate the saved movie models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasteloom.evaluation import (
    breakdowns,
    comparison,
    confidence,
    errors,
    ranking,
    replay,
)
from tasteloom.evaluation.testers import ServingTester
from tasteloom.functions.metrics import MAE, MAX_ERROR, R2, RMSE, share_within
from tasteloom.models.baselines import fit_item_means
from tasteloom.models.store import model_path, save_model
from tasteloom.operators.ratings import (
    PAIR_KEYS,
    get_current_ratings,
    get_latest_per_pair,
    filter_valid_rows,
)
from tasteloom.operators.splits import split_by_time
from tasteloom.operators.vector_table import VectorTable
from tasteloom.plans.jobs import run_test
from tasteloom.queries.sql_parts import (
    CURRENT_RATINGS_SQL,
    CUTOFF_SQL,
    PREDICTED_RATINGS_SQL,
    SCORED_RATINGS_SQL,
    VALID_RATINGS_SQL,
    parsed_ratings_sql,
    top_recommendations_sql,
)
from tasteloom.queries.tables import CUTOFF, Tables
from tasteloom.session import work_folder


def saved_model_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the test job to compute the saved model's RMSE on all well-formed movie lines."""
    tables = Tables(spark, sf_dir)
    base_path = work_folder(spark, "test")
    save_model(spark, tables.model(), model_path(base_path))
    return run_test(
        spark,
        "movielens-v1",
        tables.path("movie_lines"),
        base_path,
        line_format="parquet",
        on_malformed="set_aside",
    )


SAVED_MODEL_ERROR_SQL = f"""
    SELECT (SELECT count(*) FROM movie_lines) AS n_lines, count(*) AS n_input,
           count(error) AS n_scored, sum(error ** 2) AS squared_error, sqrt(avg(error ** 2)) AS rmse
    FROM (SELECT list_dot_product(u.features, i.features) - rating AS error
          FROM ({parsed_ratings_sql("movies")})
          LEFT JOIN user_factors u ON u.id = user_id
          LEFT JOIN item_factors i ON i.id = item_id)
"""


def predict_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a rating for every event whose user and item are both in the model."""
    tables = Tables(spark, sf_dir)
    return tables.model().predict_known(tables.events().select("event_id", *PAIR_KEYS))


PAIR_PREDICTIONS_SQL = """
    SELECT event_id, user_id, item_id, list_dot_product(u.features, i.features) AS prediction
    FROM rating_events JOIN user_factors u ON u.id = user_id JOIN item_factors i ON i.id = item_id
"""


def cold_start_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly prediction coverage by user and item cold-start status."""
    tables = Tables(spark, sf_dir)
    return breakdowns.coverage_by_month(tables.model(), tables.ratings())


MONTHLY_COVERAGE_SQL = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY month_start) AS share
    FROM (SELECT month_start,
                 CASE WHEN prediction IS NOT NULL THEN 'scored'
                      WHEN item_vector IS NOT NULL THEN 'cold_user'
                      WHEN user_vector IS NOT NULL THEN 'cold_item'
                      ELSE 'cold_both' END AS status,
                 count(*) AS n_rows,
                 count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
          FROM ({PREDICTED_RATINGS_SQL}) GROUP BY ALL)
"""


def rmse_by_pair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an external service's RMSE using the latest score shown per user-item pair."""
    tables = Tables(spark, sf_dir)
    impressions = filter_valid_rows(tables.shown_scores(), "score")
    latest_scores = get_latest_per_pair(impressions, ["shown_at", "score_id"], "score")
    return errors.error_by_pair(
        tables.ratings(), latest_scores.withColumnRenamed("score", "prediction")
    )


ERROR_BY_PAIR_SQL = f"""
    WITH shown AS (
        SELECT user_id, item_id, score FROM shown_scores
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY shown_at DESC NULLS LAST, score_id DESC) = 1)
    SELECT count(*) AS n_input, (SELECT count(*) FROM shown) AS n_predictions,
           count(score) AS n_scored, sum((rating - score) ** 2) AS squared_error,
           sqrt(avg((rating - score) ** 2)) AS rmse
    FROM ({VALID_RATINGS_SQL}) LEFT JOIN shown USING (user_id, item_id)
"""


def rmse_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reproduce the legacy RMSE by joining ratings to predictions on row position."""
    tables = Tables(spark, sf_dir)
    predictions = (
        tables.model().predict_known(tables.ratings()).select("event_id", "prediction")
    )
    actuals = tables.ratings().select("event_id", "rating")
    return errors.error_by_position(actuals, predictions, ["event_id"])


ERROR_BY_POSITION_SQL = f"""
    SELECT count(*) AS n_actual, count(prediction) AS n_paired,
           sum((rating - prediction) ** 2) AS squared_error,
           sqrt(avg((rating - prediction) ** 2)) AS rmse
    FROM (SELECT rating, row_number() OVER (ORDER BY event_id) AS n FROM ({VALID_RATINGS_SQL}))
    LEFT JOIN (SELECT prediction, row_number() OVER (ORDER BY event_id) AS n
               FROM ({SCORED_RATINGS_SQL})) USING (n)
"""


def evaluate_custom_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute five regression metrics on the rating feed, flagging whether larger is better."""
    tables = Tables(spark, sf_dir)
    metrics = [RMSE, MAE, MAX_ERROR, share_within(0.5, "within_half"), R2]
    return errors.evaluate(tables.model(), tables.ratings(), metrics)


ERROR_METRICS_SQL = f"""
    SELECT unnest(['rmse', 'mae', 'max_error', 'within_half', 'r2']) AS metric,
           unnest(figures) AS metric_value,
           unnest([false, false, false, true, true]) AS larger_is_better, n_scored
    FROM (SELECT count(*) AS n_scored,
                 [sqrt(avg(error ** 2)), avg(abs(error)), max(abs(error)),
                  avg(CAST(abs(error) <= 0.5 AS INT)),
                  1 - avg(error ** 2) / nullif(var_pop(rating), 0)] AS figures
          FROM ({SCORED_RATINGS_SQL}))
"""


def evaluate_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate clipped predictions on the last quarter, falling back to historical mean ratings."""
    tables = Tables(spark, sf_dir)
    train, test = split_by_time(tables.ratings(), CUTOFF)
    tester = ServingTester(fit_item_means(train))
    return errors.evaluate_by(tables.model(), test, "source", [RMSE, MAE], tester)


SERVED_ERROR_SQL = f"""
    WITH history AS (SELECT * FROM ({VALID_RATINGS_SQL}) WHERE rated_at < {CUTOFF_SQL}),
    served AS (
        SELECT CASE WHEN prediction IS NOT NULL THEN 'model'
                    WHEN item_mean IS NOT NULL THEN 'item_mean' ELSE 'global_mean' END AS origin,
               CASE WHEN prediction < 1 THEN 1 WHEN prediction > 5 THEN 5
                    ELSE coalesce(prediction, item_mean, (SELECT avg(rating) FROM history))
               END - rating AS miss
        FROM ({PREDICTED_RATINGS_SQL})
        LEFT JOIN (SELECT item_id, avg(rating) AS item_mean FROM history GROUP BY 1) USING (item_id)
        WHERE rated_at >= {CUTOFF_SQL})
    SELECT coalesce(origin, 'all') AS source, count(*) AS n_rows,
           sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
    FROM served WHERE miss IS NOT NULL GROUP BY ROLLUP (origin) HAVING count(*) > 0
"""


def als_objective(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ALS loss on the rating feed, split into squared error and regularization."""
    tables = Tables(spark, sf_dir)
    return errors.training_objective(tables.model(), tables.ratings())


TRAINING_LOSS_SQL = f"""
    SELECT *, squared_error + user_penalty + item_penalty AS objective
    FROM (SELECT count(*) AS n_scored, coalesce(sum(error ** 2), 0) AS squared_error,
                 coalesce(0.1 * sum(list_dot_product(user_vector, user_vector)), 0) AS user_penalty,
                 coalesce(0.1 * sum(list_dot_product(item_vector, item_vector)), 0) AS item_penalty
          FROM ({SCORED_RATINGS_SQL}))
"""


def select_best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the prior and current models on the rating feed and promote the better one."""
    tables = Tables(spark, sf_dir)
    candidates = {"prior": tables.prior_model(), "current": tables.model()}
    return comparison.promote_best(
        candidates, tables.ratings(), work_folder(spark, "promotion")
    )


MODEL_COMPARISON_SQL = f"""
    WITH misses AS (
        SELECT unnest(['prior', 'current']) AS model,
               unnest([prior_prediction, prediction]) - rating AS miss,
               prediction + prior_prediction IS NOT NULL AS is_common
        FROM ({PREDICTED_RATINGS_SQL})),
    figures AS (
        SELECT model, count(miss) AS n_scored, sqrt(avg(miss ** 2)) AS own_rmse,
               count(*) FILTER (is_common) AS n_common,
               sqrt(avg(miss ** 2) FILTER (is_common)) AS common_rmse
        FROM (VALUES ('prior'), ('current')) models(model) LEFT JOIN misses USING (model)
        GROUP BY model)
    SELECT *, n_common > 0 AND row_number() OVER (ORDER BY common_rmse, model DESC) = 1 AS chosen
    FROM figures
"""


def blend_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear blend of both models and compare it with each model on the last quarter."""
    tables = Tables(spark, sf_dir)
    return comparison.blend_models(
        tables.model(), tables.prior_model(), tables.ratings(), CUTOFF
    )


def ranking_metrics_at_10(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute top-10 ranking metrics per user against the items they liked in the last quarter."""
    tables = Tables(spark, sf_dir)
    return ranking.ranking_metrics(tables.model(), tables.ratings(), CUTOFF)


RANKING_METRICS_SQL = f"""
    WITH seen AS (
        SELECT user_id, item_id FROM ({VALID_RATINGS_SQL}) WHERE rated_at < {CUTOFF_SQL}),
    lists AS ({top_recommendations_sql("user_id", "item_id", barred="FROM seen")}),
    relevant AS (
        SELECT user_id, item_id FROM ({VALID_RATINGS_SQL})
        WHERE rated_at IS NOT NULL AND rating >= 4 EXCEPT FROM seen),
    found AS (
        SELECT user_id, count(*) AS n_relevant, count(rec_rank) AS n_hits,
               min(rec_rank) AS first_hit, sum(1 / log2(rec_rank + 1)) AS gain
        FROM relevant
        LEFT JOIN lists USING (user_id, item_id)
        WHERE user_id IN (SELECT id FROM user_factors) GROUP BY user_id)
    SELECT user_id, n_relevant, n_hits, n_hits / 10 AS precision_at_10,
           n_hits / n_relevant AS recall_at_10, coalesce(1 / first_hit, 0) AS reciprocal_rank,
           coalesce(gain, 0) / list_sum([1 / log2(r + 2) FOR r IN range(least(n_relevant, 10))])
               AS ndcg_at_10
    FROM found
"""


def user_rank_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pairwise concordance between predictions and ratings for each user."""
    tables = Tables(spark, sf_dir)
    return ranking.rank_agreement(tables.model(), get_current_ratings(tables.events()))


RANK_AGREEMENT_SQL = f"""
    WITH scored AS (
        SELECT user_id, rating, list_dot_product(u.features, i.features) AS score
        FROM ({CURRENT_RATINGS_SQL})
        JOIN user_factors u ON u.id = user_id JOIN item_factors i ON i.id = item_id)
    SELECT a.user_id, count(*) AS n_pairs, count(*) FILTER (a.score > b.score) AS n_concordant,
           count(*) FILTER (a.score = b.score) AS n_tied,
           (n_concordant + n_tied / 2) / n_pairs AS agreement
    FROM scored a JOIN scored b ON a.user_id = b.user_id AND a.rating > b.rating
    GROUP BY a.user_id
"""


def error_by_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each item's mean rating, mean prediction, RMSE and share of total squared error."""
    tables = Tables(spark, sf_dir)
    return breakdowns.item_errors(tables.model(), tables.ratings())


ITEM_ERRORS_SQL = f"""
    SELECT item_id, count(*) AS n_scored, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating, avg(prediction) AS mean_prediction,
           sqrt(avg(error ** 2)) AS rmse,
           sum(error ** 2) / nullif(sum(sum(error ** 2)) OVER (), 0) AS error_share
    FROM ({SCORED_RATINGS_SQL}) GROUP BY item_id
"""


def error_by_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report RMSE and coverage, bucketed by user activity and item popularity."""
    tables = Tables(spark, sf_dir)
    return breakdowns.activity_errors(tables.model(), tables.ratings())


ACTIVITY_ERRORS_SQL = f"""
    SELECT coalesce(CAST(10 ** (user_digits - 1) AS BIGINT), 0) AS user_band,
           coalesce(CAST(10 ** (item_digits - 1) AS BIGINT), 0) AS item_band,
           count(*) AS n_input, count(error) AS n_scored, sqrt(avg(error ** 2)) AS rmse
    FROM (SELECT error,
                 length(CAST(count(*) OVER (PARTITION BY user_id) AS VARCHAR)) AS user_digits,
                 length(CAST(count(*) OVER (PARTITION BY item_id) AS VARCHAR)) AS item_digits
          FROM ({PREDICTED_RATINGS_SQL}))
    GROUP BY CUBE (user_digits, item_digits) HAVING count(*) > 0
"""


def prediction_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the mean prediction with the mean rating in each prediction decile."""
    tables = Tables(spark, sf_dir)
    return breakdowns.calibration_deciles(tables.model(), tables.ratings())


CALIBRATION_DECILES_SQL = f"""
    SELECT CAST(1 + 10 * place // n AS INT) AS decile, count(*) AS n_rows,
           min(prediction) AS min_prediction, max(prediction) AS max_prediction,
           avg(prediction) AS mean_prediction, avg(rating) AS mean_rating
    FROM (SELECT prediction, rating, count(*) OVER () AS n,
                 row_number() OVER (ORDER BY prediction, event_id) - 1 AS place
          FROM ({SCORED_RATINGS_SQL}))
    GROUP BY decile
"""


def approx_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the model's absolute error by month."""
    tables = Tables(spark, sf_dir)
    return breakdowns.monthly_error_quantiles(tables.model(), tables.ratings())


def replay_online_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many ratings a new user needs before their factors outperform item means."""
    tables = Tables(spark, sf_dir)
    [item_factors] = VectorTable.measure(tables.factors("item_factors"))
    return replay.online_error(tables.ratings(), item_factors)


def model_gap_confidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report current and prior model errors and their difference, with user-level 95% CIs."""
    tables = Tables(spark, sf_dir)
    return confidence.error_intervals(
        tables.model(), tables.prior_model(), tables.ratings()
    )
