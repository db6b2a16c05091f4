"""Queries that describe the rating data and the current model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tasteloom.analysis.exposure import exposure_by_item
from tasteloom.analysis.matrix import (
    monthly_distinct_raters,
    profile_matrices,
    rating_components,
)
from tasteloom.analysis.segments import cluster_vectors
from tasteloom.analysis.spectrum import singular_values
from tasteloom.operators.vector_table import VectorTable
from tasteloom.queries.sql_parts import (
    VALIDATED_LINES_SQL,
    VALID_RATINGS_SQL,
    top_recommendations_sql,
)
from tasteloom.queries.tables import DOMAINS, Tables
from tasteloom.recommend.lists import recommend_items


def rating_matrix_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each domain's size, density, rating scale, conflicting duplicates and skew."""
    tables = Tables(spark, sf_dir)
    domain_ratings = [
        tables.parsed(domain).withColumn("domain", lit(domain)) for domain in DOMAINS
    ]
    return profile_matrices(reduce(DataFrame.union, domain_ratings), "domain")


MATRIX_PROFILES_SQL = f"""
    SELECT domain, count(*) AS n_ratings,
           count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
           count(DISTINCT (user_id, item_id)) AS n_pairs,
           count(DISTINCT (user_id, item_id)) FILTER (rating > lowest) AS n_conflicts,
           n_pairs / (n_users * n_items) AS density,
           min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
           stddev_pop(rating) AS sd_rating,
           max(of_user) AS max_per_user, max(of_item) AS max_per_item
    FROM (SELECT *, count(*) OVER (PARTITION BY domain, user_id) AS of_user,
                 count(*) OVER (PARTITION BY domain, item_id) AS of_item,
                 min(rating) OVER (PARTITION BY domain, user_id, item_id) AS lowest
          FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NULL)
    GROUP BY domain
"""


def rating_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the user-restaurant rating graph."""
    return rating_components(Tables(spark, sf_dir).parsed("restaurants"))


def rating_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten largest singular values of the centered book rating matrix."""
    return singular_values(Tables(spark, sf_dir).book_matrix())


def approx_audience_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct rater counts for each movie."""
    return monthly_distinct_raters(Tables(spark, sf_dir).ratings())


def catalog_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each item's appearances in top-10 recommendations and its distinct raters."""
    tables = Tables(spark, sf_dir)
    model = tables.model()
    catalog = model.items.rows.select(col("id").alias("item_id"))
    return exposure_by_item(catalog, recommend_items(model), tables.ratings())


ITEM_EXPOSURE_SQL = f"""
    WITH counts AS (
        SELECT id AS item_id, count(rec_rank) AS n_listed, count(*) FILTER (rec_rank = 1) AS n_first
        FROM item_factors LEFT JOIN ({top_recommendations_sql("user_id", "item_id")}) ON item_id = id
        GROUP BY id),
    raters AS (SELECT item_id, count(DISTINCT user_id) AS n FROM ({VALID_RATINGS_SQL}) GROUP BY 1)
    SELECT item_id, n_listed, n_first, coalesce(n, 0) AS n_raters,
           sum(n_listed) OVER (ORDER BY n_listed DESC, item_id) / nullif(sum(n_listed) OVER (), 0)
               AS cumulative_share
    FROM counts LEFT JOIN raters USING (item_id)
"""


def user_taste_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the model's users into eight segments by their latent factors."""
    [users] = VectorTable.measure(Tables(spark, sf_dir).factors("user_factors"))
    return cluster_vectors(users).withColumnRenamed("id", "user_id")
