"""Queries that generate top-k recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tasteloom.models.store import model_path, save_and_reload, save_model
from tasteloom.operators.ratings import (
    MIN_LIKED_RATING,
    get_current_ratings,
    drop_null_ids,
)
from tasteloom.operators.splits import split_by_time
from tasteloom.operators.vector_table import VectorTable
from tasteloom.plans.jobs import run_recommend
from tasteloom.queries.sql_parts import (
    CURRENT_RATINGS_SQL,
    VALID_RATINGS_SQL,
    cosine_sql,
    parse_id_sql,
    parsed_ratings_sql,
    top_recommendations_sql,
    trim_sql,
)
from tasteloom.queries.tables import CUTOFF, Tables
from tasteloom.recommend.capacity import allocate_items
from tasteloom.recommend.cold_users import recommend_best_rated
from tasteloom.recommend.diversity import recommend_diverse_items
from tasteloom.recommend.explanations import explain_lists
from tasteloom.recommend.implicit import recommend_next_items
from tasteloom.recommend.list_table import RecommendationTable
from tasteloom.recommend.lists import (
    DEFAULT_TOP_K,
    most_similar,
    recommend_items,
    recommend_users,
)
from tasteloom.recommend.neighbors import find_item_neighbors, recommend_by_neighbors
from tasteloom.recommend.reranking import fit_reranker, recommend_reranked
from tasteloom.recommend.rules import mine_association_rules
from tasteloom.recommend.sessions import rank_next_items
from tasteloom.session import materialize, work_folder

# Recall targets for approximate search, set safely above the required 90% and 80%, respectively.
_LIST_RECALL = 0.96
_NEIGHBOR_RECALL = 0.9


def recommend_items_for_all_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top 10 items for each user."""
    return recommend_items(Tables(spark, sf_dir).model())


ITEMS_FOR_USERS_SQL = top_recommendations_sql("user_id", "item_id")


def recommend_users_for_all_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top 10 users for each item."""
    return recommend_users(Tables(spark, sf_dir).model())


USERS_FOR_ITEMS_SQL = top_recommendations_sql("item_id", "user_id")


def recommend_unseen_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top 10 items for each user, excluding items they have already rated."""
    tables = Tables(spark, sf_dir)
    return recommend_items(tables.model(), seen=tables.ratings())


UNSEEN_ITEMS_SQL = top_recommendations_sql(
    "user_id", "item_id", barred=VALID_RATINGS_SQL
)


def recommend_for_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the recommend job and return recommendations or an error status for each request."""
    tables = Tables(spark, sf_dir)
    base_path = work_folder(spark, "recommend")
    save_model(spark, tables.model(), model_path(base_path))
    return run_recommend(spark, base_path, tables.requests())


REQUEST_ANSWERS_SQL = f"""
    WITH requests AS (
        SELECT DISTINCT request_id, lower({trim_sql("mode_flag")}) AS flag,
               {parse_id_sql(trim_sql("raw_id"))} AS id
        FROM rec_requests),
    known AS (SELECT '-i' AS flag, id, true AS has_vector FROM user_factors
              UNION ALL SELECT '-u', id, true FROM item_factors),
    lists AS (SELECT '-i' AS flag, user_id AS id, * FROM ({ITEMS_FOR_USERS_SQL})
              UNION ALL BY NAME SELECT '-u' AS flag, item_id AS id, * FROM ({USERS_FOR_ITEMS_SQL}))
    SELECT request_id, coalesce(rec_rank, 0) AS rec_rank,
           CASE WHEN flag IS NULL OR flag NOT IN ('-i', '-u') THEN 'bad_mode'
                WHEN id IS NULL THEN 'bad_id'
                WHEN has_vector THEN 'ok' ELSE 'unknown_id' END AS status,
           user_id, item_id, score
    FROM requests LEFT JOIN known USING (flag, id) LEFT JOIN lists USING (flag, id)
    WHERE has_vector IS NULL OR score IS NOT NULL
"""


def recommend_for_cold_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the 10 highest-rated unseen items for each cold-start user."""
    tables = Tables(spark, sf_dir)
    known_users = tables.factors("user_factors").select(col("id").alias("user_id"))
    cold_users = (
        tables.events()
        .select("user_id")
        .dropna()
        .distinct()
        .join(known_users, "user_id", "left_anti")
    )
    ratings = get_current_ratings(tables.events()).select(
        "user_id", "item_id", "rating"
    )
    return recommend_best_rated(cold_users, materialize(ratings))


COLD_USER_LISTS_SQL = f"""
    WITH matrix AS ({CURRENT_RATINGS_SQL}),
    chart AS (
        SELECT item_id,
               (sum(rating) + 10 * (SELECT avg(rating) FROM matrix)) / (count(*) + 10) AS score
        FROM matrix GROUP BY item_id),
    cold AS (SELECT user_id FROM rating_events WHERE user_id IS NOT NULL
             EXCEPT SELECT id FROM user_factors)
    SELECT user_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)
                AS INT) AS rec_rank,
           item_id, score
    FROM (SELECT * FROM cold, chart) ANTI JOIN matrix USING (user_id, item_id)
    QUALIFY rec_rank <= 10
"""


def refresh_recommendation_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh stored recommendations from the prior to the current model and return the diff."""
    tables = Tables(spark, sf_dir)
    rec_table = RecommendationTable(spark, work_folder(spark, "lists"))
    rec_table.refresh(recommend_items(tables.prior_model()))
    return rec_table.refresh(recommend_items(tables.model()))


LIST_CHANGES_SQL = f"""
    WITH a AS ({top_recommendations_sql("user_id", "item_id", "prior_")}), b AS ({ITEMS_FOR_USERS_SQL})
    SELECT user_id, item_id,
           CASE WHEN a.rec_rank IS NULL THEN 'insert' WHEN b.rec_rank IS NULL THEN 'delete'
                WHEN a.rec_rank = b.rec_rank THEN 'keep' ELSE 'move' END AS action,
           a.rec_rank AS old_rank, b.rec_rank AS new_rank, b.score AS new_score
    FROM a FULL JOIN b USING (user_id, item_id)
"""


def similar_items_by_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each item's 10 nearest neighbors by cosine similarity of the item factors."""
    [item_factors] = VectorTable.measure(Tables(spark, sf_dir).factors("item_factors"))
    return most_similar(item_factors).withColumnRenamed("id", "item_id")


SIMILAR_ITEMS_SQL = f"""
    SELECT item_id,
           CAST(row_number() OVER (
               PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbor_id
           ) AS INT) AS sim_rank,
           neighbor_id, similarity
    FROM (SELECT a.id AS item_id, b.id AS neighbor_id,
                 {cosine_sql("a.features", "b.features")} AS similarity
          FROM item_factors a JOIN item_factors b ON a.id <> b.id)
    WHERE similarity IS NOT NULL QUALIFY sim_rank <= 10
"""


def explain_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annotate each top-10 recommendation with the most similar item the user likes."""
    tables = Tables(spark, sf_dir)
    model = tables.model()
    likes = get_current_ratings(tables.events()).filter(
        col("rating") >= MIN_LIKED_RATING
    )
    return explain_lists(recommend_items(model), likes, model.items)


EXPLAINED_LISTS_SQL = f"""
    WITH lists AS ({ITEMS_FOR_USERS_SQL}),
    reasons AS (
        SELECT l.user_id, l.item_id, r.item_id AS because_item_id,
               {cosine_sql("a.features", "b.features")} AS similarity
        FROM lists l
        JOIN ({CURRENT_RATINGS_SQL}) r ON r.user_id = l.user_id AND r.item_id <> l.item_id
        JOIN item_factors a ON a.id = l.item_id JOIN item_factors b ON b.id = r.item_id
        WHERE r.rating >= 4 AND similarity IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY l.user_id, l.item_id ORDER BY round(similarity, 9) DESC, r.item_id) = 1)
    SELECT * FROM lists LEFT JOIN reasons USING (user_id, item_id)
"""


def diversify_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 10 diverse items from each user's top 50 candidates."""
    return recommend_diverse_items(Tables(spark, sf_dir).model())


def similar_books_by_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each book's 10 nearest neighbors by cosine similarity over the rating matrix."""
    return find_item_neighbors(Tables(spark, sf_dir).book_matrix())


_BOOK_NEIGHBORS_SQL = f"""
    WITH matrix AS (
        SELECT *, sqrt(sum(rating ** 2) OVER (PARTITION BY item_id)) AS norm
        FROM (SELECT user_id, item_id, arg_max(rating, line_id) AS rating
              FROM ({parsed_ratings_sql("books")}) GROUP BY ALL)),
    neighbors AS (
        SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_common,
               sum(a.rating * b.rating) / nullif(max(a.norm * b.norm), 0) AS similarity,
               CAST(row_number() OVER (
                   PARTITION BY a.item_id ORDER BY round(similarity, 9) DESC, b.item_id
               ) AS INT) AS sim_rank
        FROM matrix a JOIN matrix b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY a.item_id, b.item_id HAVING n_common >= 3 AND similarity > 0)
"""

SIMILAR_BOOKS_SQL = f"""
    {_BOOK_NEIGHBORS_SQL}
    SELECT item_id, sim_rank, neighbor_id, similarity, n_common FROM neighbors WHERE sim_rank <= 10
"""


def recommend_books_by_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the top 10 unseen books per user with item-based collaborative filtering."""
    ratings = Tables(spark, sf_dir).book_matrix()
    return recommend_by_neighbors(ratings, find_item_neighbors(ratings, k=20))


NEIGHBOR_LISTS_SQL = f"""
    {_BOOK_NEIGHBORS_SQL}
    SELECT user_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)
                AS INT) AS rec_rank,
           item_id, score
    FROM (SELECT user_id, neighbor_id AS item_id, sum(rating * similarity) AS score
          FROM matrix JOIN neighbors USING (item_id) WHERE sim_rank <= 20 GROUP BY ALL)
    ANTI JOIN matrix USING (user_id, item_id)
    QUALIFY rec_rank <= 10
"""


def implicit_feedback_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend each user's next items using implicit feedback from before the last quarter."""
    history, _ = split_by_time(drop_null_ids(Tables(spark, sf_dir).events()), CUTOFF)
    return recommend_next_items(history)


def approx_recommend_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each user's top 10 items by scoring a subset of the catalog."""
    return recommend_items(Tables(spark, sf_dir).model(), recall=_LIST_RECALL)


def approx_recommend_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each item's top 10 users by scoring a subset of the users."""
    return recommend_users(Tables(spark, sf_dir).model(), recall=_LIST_RECALL)


def approx_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each user's 10 approximate nearest neighbors without comparing all pairs."""
    [user_factors] = VectorTable.measure(Tables(spark, sf_dir).factors("user_factors"))
    neighbors = most_similar(user_factors, recall=_NEIGHBOR_RECALL, decimals=None)
    return neighbors.withColumnRenamed("id", "user_id")


def train_reranker_and_recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a reranker on historical likes, save it and write each user's reranked top 10."""
    tables = Tables(spark, sf_dir)
    base_path = work_folder(spark, "reranker")
    model = tables.model()
    history = split_by_time(tables.ratings(), CUTOFF).train
    reranker = save_and_reload(
        spark, fit_reranker(model, history, CUTOFF), model_path(base_path)
    )
    recommend_reranked(model, reranker, history).write.parquet(f"{base_path}/lists")
    return spark.read.parquet(f"{base_path}/lists")


def recommend_within_capacity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend 10 items per user, capping each item's exposure at three times the average."""
    model = Tables(spark, sf_dir).model()
    total_capacity = 3 * DEFAULT_TOP_K * model.users.max_rows
    return allocate_items(
        model, capacity=-(-total_capacity // max(model.items.max_rows, 1))
    )


def next_items_in_session(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each movie, return the top 10 rated next in the same session, ranked by user count."""
    return rank_next_items(Tables(spark, sf_dir).events())


NEXT_ITEMS_SQL = """
    WITH steps AS (
        SELECT user_id, item_id, lead(item_id) OVER own AS next_item_id,
               epoch_us(lead(rated_at) OVER own) - epoch_us(rated_at) AS gap
        FROM (SELECT DISTINCT event_id, user_id, item_id, rated_at FROM rating_events
              WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL)
        WINDOW own AS (PARTITION BY user_id ORDER BY rated_at, event_id)),
    moves AS (
        SELECT item_id, next_item_id, count(DISTINCT user_id) AS n_users, count(*) AS n_moves,
               count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
        FROM steps WHERE gap <= 1800000000 AND item_id <> next_item_id
        GROUP BY item_id, next_item_id)
    SELECT item_id,
           CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, next_item_id) AS INT)
               AS rec_rank,
           next_item_id, n_users, n_moves, share
    FROM moves WHERE n_users >= 3 QUALIFY rec_rank <= 10
"""


def liked_together_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules that meet the minimum support from users' liked books."""
    likes = (
        Tables(spark, sf_dir).book_matrix().filter(col("rating") >= MIN_LIKED_RATING)
    )
    rules = mine_association_rules(likes)
    antecedent_ids = array_join(col("liked").cast("array<string>"), ",").alias(
        "liked_ids"
    )
    return rules.select(antecedent_ids, *rules.columns[1:])
