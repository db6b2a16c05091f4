"""Queries that load, validate, store and split ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count

from tasteloom.operators.ordering import with_position
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.splits import with_tuning_split_label
from tasteloom.plans.current_ratings import CurrentRatings
from tasteloom.plans.games import GAME_REVIEW_PARSER
from tasteloom.plans.ingest import load_ratings, encode_string_ids, quarantine_lines
from tasteloom.queries.sql_parts import (
    CURRENT_RATINGS_SQL,
    GAME_REVIEWS_SQL,
    VALIDATED_LINES_SQL,
    parsed_ratings_sql,
)
from tasteloom.queries.tables import DOMAINS, Tables
from tasteloom.session import work_folder


def _ingest(tables: Tables, domain: str) -> DataFrame:
    table_name, parser = DOMAINS[domain]
    base_path = work_folder(tables.spark, domain)
    return load_ratings(
        tables.lines(table_name), parser, base_path, "set_aside"
    ).ratings


def ingest_movie_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse tab-separated movie lines into typed, checkpointed ratings."""
    return _ingest(Tables(spark, sf_dir), "movies")


MOVIE_RATINGS_SQL = parsed_ratings_sql("movies")


def ingest_book_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse comma-separated book lines into typed, checkpointed ratings."""
    return _ingest(Tables(spark, sf_dir), "books")


BOOK_RATINGS_SQL = parsed_ratings_sql("books")


def ingest_restaurant_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse restaurant lines with prefixed user IDs into typed, checkpointed ratings."""
    return _ingest(Tables(spark, sf_dir), "restaurants")


RESTAURANT_RATINGS_SQL = parsed_ratings_sql("restaurants")


def ingest_game_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse JSON game reviews and add contiguous integer IDs alongside the string IDs."""
    lines = Tables(spark, sf_dir).lines("game_review_lines")
    base_path = work_folder(spark, "games")
    reviews = load_ratings(lines, GAME_REVIEW_PARSER, base_path, "set_aside").ratings
    return (
        encode_string_ids(reviews, f"{base_path}/dictionaries")
        .withColumnsRenamed({"user": "reviewer", "item": "game"})
        .select("line_id", "reviewer", "game", *PAIR_KEYS, "rating")
    )


NUMBERED_GAME_REVIEWS_SQL = f"""
    SELECT line_id, reviewer, game,
           CAST(dense_rank() OVER (ORDER BY reviewer) - 1 AS INT) AS user_id,
           CAST(dense_rank() OVER (ORDER BY game) - 1 AS INT) AS item_id,
           stars AS rating
    FROM ({GAME_REVIEWS_SQL})
"""


def quarantine_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine lines that would fail a training job, with their file, line number and reason."""
    tables = Tables(spark, sf_dir)
    inputs = {
        domain: (tables.lines(name), parser)
        for domain, (name, parser) in DOMAINS.items()
    }
    return quarantine_lines(inputs, work_folder(spark, "quarantine"))


MALFORMED_LINES_SQL = f"""
    SELECT domain, line_id, source_file,
           row_number() OVER (PARTITION BY domain, source_file ORDER BY line_id) AS line_no,
           raw_line, reason
    FROM ({VALIDATED_LINES_SQL})
    QUALIFY reason IS NOT NULL
"""


def upsert_current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert events into the current ratings table in quarterly batches and return the table."""
    ratings_table = CurrentRatings(spark, work_folder(spark, "current-ratings"))
    ratings_table.merge_by_quarter(Tables(spark, sf_dir).events())
    return ratings_table.read()


RATING_MATRIX_SQL = CURRENT_RATINGS_SQL


def index_rating_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each event a row index ordered by item, user and event ID, with nulls last."""
    events = Tables(spark, sf_dir).events().select("event_id", *PAIR_KEYS)
    sort_cols = [
        asc_nulls_last(column) for column in ("item_id", "user_id", "event_id")
    ]
    return with_position(events, sort_cols, "row_idx").select(
        "row_idx", *events.columns
    )


ROW_POSITIONS_SQL = """
    SELECT row_number() OVER (ORDER BY item_id NULLS LAST, user_id NULLS LAST, event_id) - 1
               AS row_idx,
           event_id, user_id, item_id
    FROM rating_events
"""


def split_train_validation_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user-item pair's train/validation/test (72/8/20) label and row count."""
    labeled_ratings = with_tuning_split_label(Tables(spark, sf_dir).ratings())
    return labeled_ratings.groupBy(*PAIR_KEYS, "side").agg(count("*").alias("n_rows"))
