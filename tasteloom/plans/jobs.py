"""The train, test and recommend jobs, which share artifacts through a base path.

``<base>/model`` holds the model, and ``<base>/checkpoint`` the parsed ratings. For ``line_format``
see ``read_lines``, and for ``on_malformed`` see ``load_ratings``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tasteloom.evaluation.errors import error_totals
from tasteloom.models.base import Model
from tasteloom.models.store import (
    load_factor_model,
    load_model,
    model_path,
    save_and_reload,
)
from tasteloom.operators.splits import Split
from tasteloom.plans.algorithms import Algorithm, find_algorithm
from tasteloom.plans.ingest import load_ratings
from tasteloom.recommend.list_table import RecommendationTable
from tasteloom.recommend.lists import DEFAULT_TOP_K, recommend_items
from tasteloom.recommend.requests import answer_requests
from tasteloom.session import create_small_df
from tasteloom.sources import feeds
from tasteloom.sources.lines import read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The output of a training job, including the reloaded model and its test set metric."""

    algorithm: Algorithm
    base_path: str
    model: Model
    split: Split
    malformed: DataFrame
    test_error: float | None

    def predictions(self) -> DataFrame:
        """Return every rating with its split label (``side``) and ``prediction``."""
        train = self.split.train.withColumn("side", lit("train"))
        test = self.split.test.withColumn("side", lit("test"))
        return self.algorithm.tester(self.model, train.union(test))


def run_training(
    spark: SparkSession,
    algorithm_name: str,
    data_path: str,
    base_path: str,
    *,
    line_format: str = "text",
    on_malformed: str = "fail",
    hold_out: bool = True,
) -> TrainingResult:
    """Load and split the ratings, fit and save a model, then reload and evaluate it.

    If ``hold_out`` is false, the model is trained on all ratings and there is no test error.
    """
    algorithm = find_algorithm(algorithm_name)
    lines = read_lines(spark, data_path, line_format)
    loaded = load_ratings(lines, algorithm.parser, base_path, on_malformed)
    ratings = loaded.ratings
    split = (
        Split(*algorithm.split(ratings))
        if hold_out
        else Split(ratings, ratings.filter("false"))
    )

    log.info("Fitting %s to %s", algorithm_name, data_path)
    fitted = algorithm.trainer(split.train).noting(algorithm=algorithm_name)
    model = save_and_reload(spark, fitted, model_path(base_path))
    log.info("Saved the model to %s", model_path(base_path))

    test_error = (
        algorithm.tester(model, split.test).agg(algorithm.metric.of()).first()[0]
    )
    log.info("Held-out %s: %s", algorithm.metric.name, test_error)
    return TrainingResult(
        algorithm, base_path, model, split, loaded.malformed, test_error
    )


def run_test(
    spark: SparkSession,
    algorithm_name: str,
    data_path: str,
    base_path: str,
    *,
    line_format: str = "text",
    on_malformed: str = "fail",
) -> DataFrame:
    """Evaluate the saved model on the full input and return one row of counts and error metrics."""
    algorithm = find_algorithm(algorithm_name)
    model = load_model(spark, model_path(base_path))
    lines = read_lines(spark, data_path, line_format)
    loaded = load_ratings(lines, algorithm.parser, base_path, on_malformed)
    totals = error_totals(algorithm.tester(model, loaded.ratings), algorithm.metric)
    return totals.select(
        (col("n_input") + loaded.malformed.count()).alias("n_lines"), "*"
    )


def run_recommend(
    spark: SparkSession,
    base_path: str,
    requests: DataFrame | tuple[str, str | int],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Serve a batch of requests or a single ``(flag, id)`` request using only the saved model.

    In a batch, failures are reported in ``status``. A failed single request raises ``ValueError``.
    """
    model = load_factor_model(spark, model_path(base_path))
    if isinstance(requests, DataFrame):
        return answer_requests(model, requests, k)

    flag, raw_id = requests
    single_request = create_small_df(
        spark, [(0, flag, str(raw_id), None)], feeds.REQUESTS_SCHEMA
    )
    responses = answer_requests(model, single_request, k)
    rows = sorted(responses.collect())
    if rows and rows[0].status != "ok":
        raise ValueError(
            f"Cannot answer {flag} {raw_id}: {rows[0].status.replace('_', ' ')}"
        )
    return create_small_df(spark, rows, responses.schema.toDDL()).drop(
        "request_id", "status"
    )


class RefreshSummary(NamedTuple):
    """The contents of a recommendation table after a refresh, and what changed."""

    lists: DataFrame
    changes: DataFrame


def publish_lists(
    spark: SparkSession, base_path: str, table_path: str, k: int = DEFAULT_TOP_K
) -> RefreshSummary:
    """Refresh the stored top-k recommendations for every user from the saved model."""
    model = load_factor_model(spark, model_path(base_path))
    table = RecommendationTable(spark, table_path, model.users.id_type)
    changes = table.refresh(recommend_items(model, k))
    return RefreshSummary(table.read(), changes)
