"""Serve a stream of requests from a fixed or continuously retrained model."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tasteloom.evaluation.testers import ServingTester
from tasteloom.functions.metrics import RMSE
from tasteloom.models.baselines import fit_item_means
from tasteloom.models.factors import FactorModel
from tasteloom.models.store import load_factor_model, model_path, save_model
from tasteloom.models.updates import retrain_briefly
from tasteloom.operators.ratings import filter_valid_rows
from tasteloom.operators.splits import random_split
from tasteloom.recommend.requests import answer_requests
from tasteloom.session import map_concurrently, materialize, create_small_df
from tasteloom.streaming.job import FirstDeliveryJob, StreamJob

_RESPONSE_SCHEMA = (
    "request_id bigint, rec_rank int, user_id bigint, item_id bigint, score double"
)

RetrainFn = Callable[[FactorModel, DataFrame], FactorModel]


class _RequestJob(FirstDeliveryJob):
    delivery_id, arrival = "request_id", "requested_at"

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests


class RequestServer(_RequestJob):
    """Writes recommendations to ``answers`` and invalid requests to ``rejected``."""

    def __init__(self, spark: SparkSession, base_path: str, model: FactorModel):
        super().__init__(spark, base_path)
        self._model = model
        self.answers = self.table("answers", _RESPONSE_SCHEMA)
        self.rejected = self.table(
            "rejected",
            "request_id bigint, mode_flag string, raw_id string, status string",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        responses = materialize(answer_requests(self._model, batch))
        is_ok = col("status") == "ok"
        self.answers.write(responses.filter(is_ok), batch_id)
        self.rejected.write(
            batch.join(responses.filter(~is_ok), "request_id"), batch_id
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class ModelComparison(NamedTuple):
    """The result of comparing the serving model with a retrained challenger."""

    batch_id: int
    n_ratings: int
    serving_rmse: float | None
    challenger_rmse: float | None
    swapped: bool


_MODEL_COMPARISON_SCHEMA = (
    "batch_id bigint, n_ratings bigint, "
    "serving_rmse double, challenger_rmse double, swapped boolean"
)


class SavedModelServer(_RequestJob):
    """Serves each batch of requests from the latest model committed at ``model_dir``."""

    def __init__(self, spark: SparkSession, base_path: str, model_dir: str):
        super().__init__(spark, base_path)
        self._model_at = model_dir
        self.answers = self.table(
            "answers", f"{_RESPONSE_SCHEMA}, status string, model_version int"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        model = load_factor_model(self.spark, self._model_at)
        version = lit(model.notes.get("version", 0))
        responses = answer_requests(model, batch)
        self.answers.write(responses.withColumn("model_version", version), batch_id)

    def result(self) -> DataFrame:
        """Return each response with the ``model_version`` that served it, starting from 0."""
        return self.answers.read()


class Retrainer(FirstDeliveryJob):
    """Accumulates ratings and replaces the model at ``model_dir`` when retraining improves on it.

    Whenever the rating count grows by the factor ``growth``, ``retrain`` fits a challenger on 80%
    of the user-item pairs. Both models are evaluated on the held-out pairs, which no challenger is
    ever trained on. Evaluation mirrors serving, so a model is penalized for missing users. A
    replaced model's files are retained until the next swap, as an in-flight batch of requests may
    still be reading them.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        model_dir: str,
        retrain: RetrainFn = retrain_briefly,
        growth: float = 1.25,
    ):
        super().__init__(spark, base_path)
        self._model_at = model_dir
        self._retrain = retrain
        self._growth = growth
        self.ratings = self.table(
            "ratings", "user_id bigint, item_id bigint, rating double"
        )
        self.contests = self.table("contests", _MODEL_COMPARISON_SCHEMA)

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_rows(events)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store the ratings, then retrain and compare models if the growth threshold is exceeded.

        A promoted model is saved with its comparison result. If the job stops after the swap but
        before recording it, the replayed batch reuses that result and does not swap twice.
        """
        updated_count = self.ratings.notes().get("n_ratings", 0) + batch.count()
        self.ratings.write(batch, batch_id, notes={"n_ratings": updated_count})
        n_ratings = self.ratings.notes()["n_ratings"]
        if n_ratings <= self.contests.notes().get("n_ratings", 0) * self._growth:
            return
        serving_model = load_factor_model(self.spark, self._model_at)
        saved_comparison = serving_model.notes.get("contest")
        if saved_comparison and saved_comparison["batch_id"] == batch_id:
            comparison = ModelComparison(**saved_comparison)
        else:
            comparison, challenger = self._hold_contest(
                serving_model, batch_id, n_ratings
            )
            if comparison.swapped:
                version = serving_model.notes.get("version", 0) + 1
                promoted_model = challenger.noting(
                    version=version, contest=comparison._asdict()
                )
                save_model(
                    self.spark, promoted_model, self._model_at, keep_previous=True
                )
        comparison_df = create_small_df(
            self.spark, [comparison], _MODEL_COMPARISON_SCHEMA
        )
        self.contests.write(comparison_df, batch_id, notes={"n_ratings": n_ratings})

    def result(self) -> DataFrame:
        return self.contests.read()

    def _hold_contest(
        self, serving_model: FactorModel, batch_id: int, n_ratings: int
    ) -> tuple[ModelComparison, FactorModel]:
        train, test = random_split(self.ratings.read())
        challenger = self._retrain(serving_model, train)
        tester = ServingTester(fit_item_means(train))

        def compute_rmse(model: FactorModel) -> float | None:
            return tester(model, test).agg(RMSE.of()).first()[0]

        old_rmse, new_rmse = map_concurrently(
            self.spark, compute_rmse, (serving_model, challenger)
        )
        return (
            ModelComparison(
                batch_id,
                n_ratings,
                old_rmse,
                new_rmse,
                RMSE.improves(new_rmse, old_rmse),
            ),
            challenger,
        )


class RetrainingServer(StreamJob):
    """Serves requests from ``<base>/model`` while a ``Retrainer`` with ``options`` updates it.

    Serving and retraining run as separate queries that share only the committed model, so
    requests never block on retraining.
    """

    def __init__(self, spark: SparkSession, base_path: str, **options):
        super().__init__(spark, base_path)
        model_dir = model_path(base_path)
        self.retrainer = Retrainer(
            spark, f"{self.base_path}/training", model_dir, **options
        )
        self.server = SavedModelServer(spark, f"{self.base_path}/serving", model_dir)

    def start(
        self, events: DataFrame, requests: DataFrame, **trigger
    ) -> list[StreamingQuery]:
        return [
            *self.server.start(requests, **trigger),
            *self.retrainer.start(events, **trigger),
        ]

    def result(self) -> DataFrame:
        return self.server.result()
