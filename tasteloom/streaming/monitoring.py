"""Monitor model error and trending items on the rating stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    sqrt,
    try_divide,
    when,
)

from tasteloom.functions.metrics import SQUARED_ERROR
from tasteloom.functions.times import is_later_than, utc_date
from tasteloom.models.base import Model
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.ratings import filter_valid_rows
from tasteloom.recommend.lists import DEFAULT_TOP_K
from tasteloom.session import materialize
from tasteloom.sources.stored_table import StoredTable
from tasteloom.streaming.job import FirstDeliveryJob

# An event is late if it reached the server more than this long after it was rated. This depends
# only on the event itself, unlike a watermark, which depends on previously received events.
LATENESS_THRESHOLD = timedelta(hours=168)


def _is_late() -> Column:
    return is_later_than("received_at", "rated_at", LATENESS_THRESHOLD)


def _filter_timestamped_events(events: DataFrame) -> DataFrame:
    return filter_valid_rows(events).filter(col("rated_at").isNotNull())


def _add_stored_sums(
    increments: DataFrame, table: StoredTable, *key_cols: str
) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in key_cols
    ]
    return (
        increments.unionByName(table.read_keys(increments))
        .groupBy(*key_cols)
        .agg(*sums)
    )


class DailyErrorMonitor(FirstDeliveryJob):
    """Tracks late events, cold-start events and model RMSE by UTC rating date."""

    def __init__(self, spark: SparkSession, base_path: str, model: Model):
        super().__init__(spark, base_path)
        self._model = model
        self.days = self.table(
            "days",
            "rated_on date, n_late bigint, n_cold bigint, n_scored bigint, squared_error double",
            ["rated_on"],
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return _filter_timestamped_events(events)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        on_time_prediction = when(~_is_late(), col("prediction"))
        increments = materialize(
            self._model.predict(batch)
            .groupBy(utc_date("rated_at").alias("rated_on"))
            .agg(
                count_if(_is_late()).alias("n_late"),
                count_if(~_is_late() & on_time_prediction.isNull()).alias("n_cold"),
                count(on_time_prediction).alias("n_scored"),
                SQUARED_ERROR.of(on_time_prediction).alias("squared_error"),
            )
        )
        self.days.write(_add_stored_sums(increments, self.days, "rated_on"), batch_id)

    def result(self) -> DataFrame:
        rmse = sqrt(try_divide("squared_error", "n_scored"))
        return self.days.read().withColumn("rmse", rmse).drop("squared_error")


class TrendingItems(FirstDeliveryJob):
    """Tracks the ``k`` most rated items per sliding window of ``days``, starting at UTC midnight.

    Counts are stored for every item. They only increase, so a window's new top k must come from
    its stored top k or the items updated by the batch, and only those are re-ranked.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, days: int = 7, k: int = DEFAULT_TOP_K
    ):
        super().__init__(spark, base_path)
        self._days, self._k = days, k
        counts_schema = (
            "period_start date, item_id bigint, n_events bigint, rating_sum double"
        )
        period_key = ["period_start"]
        self.counts = self.table(
            "counts", counts_schema, [*period_key, "item_id"], bucket_by=period_key
        )
        self.leaders = self.table(
            "leaders",
            f"{counts_schema}, trend_rank int",
            [*period_key, "trend_rank"],
            bucket_by=period_key,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return _filter_timestamped_events(events).filter(~_is_late())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = ["period_start", "item_id"]
        period_starts = array(
            *(date_sub("rated_on", offset) for offset in range(self._days))
        )
        increments = materialize(
            batch.withColumn("rated_on", utc_date("rated_at"))
            .withColumn("period_start", explode(period_starts))
            .groupBy(*key_cols)
            .agg(count("*").alias("n_events"), F.sum("rating").alias("rating_sum"))
        )
        updated = materialize(_add_stored_sums(increments, self.counts, *key_cols))
        periods = updated.select("period_start").distinct()
        stored = self.leaders.read(
            lambda df: df.join(periods, "period_start", "semi"), periods
        )
        candidates = updated.unionByName(
            stored.join(updated, key_cols, "left_anti").drop("trend_rank")
        )
        order_by = [desc("n_events"), "item_id"]
        top_items = top_k_per_group(
            candidates, ["period_start"], order_by, self._k, "trend_rank"
        )
        # Write the top items first: once the counts are committed, a replay would double-count.
        self.leaders.write(top_items, batch_id)
        self.counts.write(updated, batch_id)

    def result(self) -> DataFrame:
        mean = (col("rating_sum") / col("n_events")).alias("mean_rating")
        return self.leaders.read().select(
            "period_start", "trend_rank", "item_id", "n_events", mean
        )
