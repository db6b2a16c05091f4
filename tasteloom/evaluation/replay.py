"""Prequential evaluation: replay the events, predicting each rating from earlier ones only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from tasteloom.functions.metrics import RMSE
from tasteloom.kernels.arrays import GroupBlock, as_lists
from tasteloom.kernels.least_squares import equation_terms, predict_from_earlier
from tasteloom.limits import Limits
from tasteloom.operators.groups import GroupedRows
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.sequences import with_preceding_sums
from tasteloom.operators.vector_table import VectorTable, get_column_type
from tasteloom.session import materialize

_ARRIVAL = ["received_at", "event_id"]
_SEGMENT = ["user_id", "segment"]


def online_error(
    ratings: DataFrame, items: VectorTable, reg_param: float = 0.1
) -> DataFrame:
    """Compute the RMSE of personalized and item-mean predictions by user history length.

    ``band`` is the user's prior rating count, rounded down to a power of two. Events are
    deduplicated, and evaluated only if both the user and the item have an earlier event. Events
    for items without a vector are dropped.

    Long histories are split into segments, each initialized with the summed normal equations of
    the preceding segments, so no task holds a hot user's entire history.
    """
    limits = Limits.of(ratings.sparkSession)
    user_ddl = f"user_id {get_column_type(ratings, 'user_id')}"
    known_ratings = items.flag(ratings, "item_id", "known").filter("known")
    events = materialize(
        known_ratings.select(*PAIR_KEYS, "rating", *_ARRIVAL).distinct()
    )
    item_sum_exprs = {"n_item": lit(1), "item_sum": col("rating")}
    history = materialize(
        with_preceding_sums(events, "item_id", _ARRIVAL, item_sum_exprs)
    )
    history = materialize(
        with_preceding_sums(history, "user_id", _ARRIVAL, {"n_user": lit(1)}).select(
            *PAIR_KEYS,
            "rating",
            "n_user",
            floor(col("n_user") / limits.task_rows).alias("segment"),
            try_divide("item_sum", "n_item").alias("item_mean"),
        )
    )
    n_tasks = limits.tasks_for(history.count(), row_cost=items.rank)
    prior_terms = _cumulative_segment_terms(history, items, n_tasks, user_ddl).select(
        "user_id", ((col("segment") + 1) * limits.task_rows).alias("n_user"), "carried"
    )

    def predict(groups: GroupBlock, vectors: np.ndarray) -> pa.RecordBatch:
        predictions = predict_from_earlier(groups, vectors, groups["n_user"], reg_param)
        batch = groups.rows.select(["user_id", "n_user", "rating", "item_mean"])
        return batch.append_column("personal", pa.array(predictions))

    schema = (
        f"{user_ddl}, n_user bigint, rating double, item_mean double, personal double"
    )
    band = F.pow(2, length(F.bin("n_user")) - 1).cast("long").alias("band")
    return (
        GroupedRows(
            history.join(prior_terms, ["user_id", "n_user"], "left"), _SEGMENT, n_tasks
        )
        .apply_with_vectors(items, "item_id", predict, schema)
        .filter((col("n_user") > 0) & col("item_mean").isNotNull())
        .groupBy(band)
        .agg(
            count("*").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
            RMSE.of("personal").alias("personal_rmse"),
            RMSE.of("item_mean").alias("item_mean_rmse"),
        )
    )


def _cumulative_segment_terms(
    history: DataFrame, items: VectorTable, n_tasks: int, user_ddl: str
) -> DataFrame:
    """Return each user's cumulative normal equation terms through every segment but the last."""

    def sum_terms(groups: GroupBlock, vectors: np.ndarray) -> pa.RecordBatch:
        group_keys = groups.rows.select(_SEGMENT).take(groups.starts)
        return group_keys.append_column(
            "terms", as_lists(equation_terms(groups, vectors))
        )

    non_final = (
        history.filter("segment > 0").select("user_id", col("segment") - 1).distinct()
    )
    running_sum = F.sum("col").over(
        Window.partitionBy("user_id", "pos").orderBy("segment")
    )
    return (
        GroupedRows(
            history.join(non_final.toDF(*_SEGMENT), _SEGMENT), _SEGMENT, n_tasks
        )
        .apply_with_vectors(
            items,
            "item_id",
            sum_terms,
            f"{user_ddl}, segment long, terms array<double>",
        )
        .select(*_SEGMENT, posexplode("terms"))
        .withColumn("col", running_sum)
        .groupBy(*_SEGMENT)
        .agg(sort_array(collect_list(struct("pos", "col")))["col"].alias("carried"))
    )
