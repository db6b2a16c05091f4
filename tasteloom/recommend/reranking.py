"""Second-stage reranking of a factor model's candidates by the probability of a like.

A factor model predicts a user's rating, but not whether they will interact with the item at all.
The reranker adds features for that: item popularity and affinity from an implicit-feedback model.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from tasteloom.functions.times import add_months, utc_midnight
from tasteloom.limits import Limits
from tasteloom.models.base import Model
from tasteloom.models.factors import FactorModel
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.ratings import MIN_LIKED_RATING, PAIR_KEYS
from tasteloom.operators.skew import lookup_join
from tasteloom.operators.splits import split_by_time
from tasteloom.recommend.implicit import IMPLICIT_ALS
from tasteloom.recommend.lists import DEFAULT_TOP_K, recommend_items
from tasteloom.session import materialize

N_CANDIDATES = 100

_POPULARITY_COLUMNS = ("n_raters", "n_fans", "n_recent_raters")
_FEATURE_COLUMNS = ("factor_score", "affinity", *_POPULARITY_COLUMNS)

# Predicted affinities below roughly this value are noise.
_AFFINITY_FLOOR = 0.005

# Candidate rows are narrow, so a task can sort this multiple of its usual rows without spilling.
_SORTED_TASK_ROWS = 2


@dataclass(frozen=True)
class Reranker(Model):
    """A logistic regression over ``_FEATURE_COLUMNS``. Input rows must include ``factor_score``."""

    kind = "reranker"

    popularity: DataFrame
    choices: FactorModel
    weights: Mapping[str, float]

    @classmethod
    def unweighted(cls, history: DataFrame, as_of: date) -> Reranker:
        """Build a reranker with features at ``as_of`` and weights that keep the first-stage order."""
        is_recent = col("rated_at") >= utc_midnight(add_months(as_of, -1))
        pairs = materialize(
            history.groupBy(*PAIR_KEYS).agg(
                lit(1.0).alias("rating"),
                bool_or(col("rating") >= MIN_LIKED_RATING).alias("is_liked"),
                bool_or(is_recent).alias("is_recent"),
            )
        )
        counts = pairs.groupBy("item_id").agg(
            count("*"), count_if("is_liked"), count_if("is_recent")
        )
        return cls(
            counts.toDF("item_id", *_POPULARITY_COLUMNS),
            IMPLICIT_ALS(pairs),
            {"factor_score": 1.0},
        )

    def signals(self, df: DataFrame) -> DataFrame:
        with_affinity = self.choices.predict(df, "affinity")
        with_popularity = lookup_join(with_affinity, self.popularity, "item_id", "left")
        log_affinity = log(greatest("affinity", lit(0.0)) + _AFFINITY_FLOOR)
        log_counts = {name: log1p(zeroifnull(name)) for name in _POPULARITY_COLUMNS}
        return with_popularity.withColumns({"affinity": log_affinity, **log_counts})

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Predict the log-odds of a like, omitting the intercept."""
        score = sum(weight * col(feature) for feature, weight in self.weights.items())
        return self.signals(df).select(*df.columns, score.alias(output_col))

    def tables(self) -> dict[str, DataFrame]:
        return {"popularity": self.popularity, **self.choices.tables()}

    def values(self) -> dict[str, Any]:
        return {"weights": dict(self.weights), **self.choices.values()}

    @classmethod
    def restore(
        cls, tables: Mapping[str, DataFrame], values: Mapping[str, Any]
    ) -> Reranker:
        return cls(
            tables["popularity"], FactorModel.restore(tables, values), values["weights"]
        )


def fit_reranker(
    model: FactorModel, history: DataFrame, as_of: date, months: int = 3
) -> Reranker:
    """Fit the weights using labels from the last ``months`` of history and features from before.

    Keeps the first-stage order unless the candidates have both positive and negative labels.
    """
    cutoff = add_months(as_of, -months)
    past, recent = split_by_time(history, cutoff)
    likes = materialize(
        recent.filter(col("rating") >= MIN_LIKED_RATING).select(*PAIR_KEYS).distinct()
    )
    users_with_likes = model.users.rows.join(
        likes.select("user_id").distinct().toDF("id"), "id"
    )
    candidates = _candidates(
        FactorModel(model.users.with_rows(users_with_likes), model.items), past
    )
    # Equality would make item_id a join key and shuffle the candidates with all their features.
    is_liked = (col("user_id") == col("liker")) & expr(
        "item_id BETWEEN liked AND liked"
    )
    examples = materialize(
        Reranker.unweighted(past, cutoff)
        .signals(candidates)
        .join(
            likes.toDF("liker", "liked").withColumn("label", lit(1.0)), is_liked, "left"
        )
        .select(array_to_vector(array(*_FEATURE_COLUMNS)), zeroifnull("label"))
        .toDF("features", "label")
    )
    reranker = Reranker.unweighted(history, as_of)
    if examples.select("label").distinct().count() < 2:
        return reranker
    fitted = LogisticRegression(maxIter=20, regParam=1e-4).fit(examples)
    return replace(
        reranker,
        weights=dict(zip(_FEATURE_COLUMNS, fitted.coefficients.toArray().tolist())),
    )


def recommend_reranked(
    model: FactorModel, reranker: Model, history: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unseen candidates, ranked by the reranker's ``score``."""
    scored = reranker.predict(_candidates(model, history), "score")
    top_k = top_k_per_group(
        scored, ["user_id"], [desc("score"), "item_id"], k, "rec_rank"
    )
    return top_k.select("user_id", "rec_rank", "item_id", "factor_score", "score")


def _candidates(model: FactorModel, history: DataFrame) -> DataFrame:
    """Generate candidates and shuffle them once into bounded partitions for all per-user steps."""
    recs = recommend_items(model, N_CANDIDATES, seen=history)
    candidates = materialize(
        recs.select(*PAIR_KEYS, col("score").alias("factor_score"))
    )
    limits = Limits.of(history.sparkSession)
    n_rows = model.users.max_rows * N_CANDIDATES
    n_sort_tasks = math.ceil(n_rows / (_SORTED_TASK_ROWS * limits.task_rows))
    return candidates.repartition(
        max(limits.tasks_for(n_rows), n_sort_tasks), "user_id"
    )
