"""Readers for the standard tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tasteloom.models.factors import FactorModel
from tasteloom.operators.ratings import get_latest_per_pair, filter_valid_rows
from tasteloom.session import materialize
from tasteloom.sources import feeds
from tasteloom.sources.lines import read_lines
from tasteloom.sources.parsers import (
    BOOK_PARSER,
    MOVIE_PARSER,
    RESTAURANT_PARSER,
    filter_well_formed,
)

# Maps each domain with delimited input to its raw table name and parser.
DOMAINS = {
    "movies": ("movie_lines", MOVIE_PARSER),
    "books": ("book_lines", BOOK_PARSER),
    "restaurants": ("restaurant_lines", RESTAURANT_PARSER),
}

# Queries that replay the rating feed train on ratings before this date and test on the rest.
CUTOFF = date(2024, 10, 1)


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def lines(self, name: str) -> DataFrame:
        return read_lines(self.spark, self.path(name), "parquet")

    def parsed(self, domain: str) -> DataFrame:
        """Parse a domain's raw lines into ratings, dropping malformed lines."""
        table_name, parser = DOMAINS[domain]
        return filter_well_formed(parser(self.lines(table_name)))

    def book_matrix(self) -> DataFrame:
        """Return the latest rating for each user-book pair."""
        return materialize(
            get_latest_per_pair(self.parsed("books"), ["line_id"]).drop("line_id")
        )

    def events(self) -> DataFrame:
        """Read the raw movie rating events."""
        return self.read("rating_events", feeds.RATING_EVENTS_SCHEMA)

    def ratings(self) -> DataFrame:
        """Return events with non-null user and item IDs and a finite rating."""
        return filter_valid_rows(self.events())

    def shown_scores(self) -> DataFrame:
        return self.read("shown_scores", feeds.SHOWN_SCORES_SCHEMA)

    def requests(self) -> DataFrame:
        return self.read("rec_requests", feeds.REQUESTS_SCHEMA)

    def factors(self, name: str) -> DataFrame:
        return self.read(name, feeds.FACTORS_SCHEMA)

    def model(self) -> FactorModel:
        """Load the current movie model."""
        return FactorModel.from_tables(
            self.factors("user_factors"), self.factors("item_factors")
        )

    def prior_model(self) -> FactorModel:
        users = self.factors("prior_user_factors")
        items = self.factors("prior_item_factors")
        return FactorModel.from_tables(users, items)
