"""Match prediction impressions to subsequent ratings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)

from tasteloom.functions.times import micros
from tasteloom.operators.as_of import join_next_event
from tasteloom.operators.ratings import EVENT_ORDER, PAIR_KEYS, filter_valid_rows
from tasteloom.operators.skew import ROW_OVERHEAD_BYTES, lookup_join
from tasteloom.session import materialize
from tasteloom.sources import feeds
from tasteloom.sources.stored_table import StoredTable
from tasteloom.streaming.job import TableJob

_IMPRESSION_COLUMNS = ["score_id", *PAIR_KEYS, "score", "shown_at"]
_EVENT_COLUMNS = [*PAIR_KEYS, *EVENT_ORDER, "rating"]
_FEEDBACK_SCHEMA = "rated_at timestamp, event_id bigint, rating double"


class ScoreFeedback(TableJob):
    """Joins each impression to the next rating of its user-item pair ``within`` a time window.

    An impression is written immediately and updated if a better match arrives, however late.
    Spark's stream-stream join cannot do this: it buffers unmatched rows until the watermark passes,
    and pairs every impression in a busy hour with every rating.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        within: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, base_path)
        self._within = within
        self.events = self.table(
            "events", f"user_id bigint, item_id bigint, {_FEEDBACK_SCHEMA}"
        )
        match_schema = f"{feeds.SHOWN_SCORES_SCHEMA}, {_FEEDBACK_SCHEMA}"
        self.matches = self.table("matches", match_schema, ["score_id"])

    def prepare(self, impressions: DataFrame, events: DataFrame) -> DataFrame:
        impressions = (
            filter_valid_rows(impressions, "score")
            .select(*_IMPRESSION_COLUMNS)
            .dropna()
        )
        events = filter_valid_rows(events).select(*_EVENT_COLUMNS).dropna()
        return impressions.unionByName(events, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_impression = col("score_id").isNotNull()
        new_events = batch.filter(~is_impression).select(*_EVENT_COLUMNS)
        self.events.write(new_events, batch_id)

        affected = self._near(self.matches, "shown_at", new_events, "rated_at", -1)
        impressions = (
            batch.filter(is_impression)
            .select(*_IMPRESSION_COLUMNS)
            .union(affected.select(*_IMPRESSION_COLUMNS))
        )
        impressions = materialize(impressions.distinct())
        events = self._near(self.events, "rated_at", impressions, "shown_at", 1)
        matched = join_next_event(
            impressions, events, PAIR_KEYS, "shown_at", EVENT_ORDER, self._within
        )
        self.matches.write(matched, batch_id)

    def result(self) -> DataFrame:
        error = F.abs(col("score") - col("rating")).alias("abs_error")
        return self.matches.read().select(
            "score_id", *PAIR_KEYS, "score", "event_id", "rating", error
        )

    def _near(
        self,
        table: StoredTable,
        time_col: str,
        anchors: DataFrame,
        anchor_time_col: str,
        direction: int,
    ) -> DataFrame:
        """Read stored rows that match an anchor row's user-item pair and are close to it in time.

        A row must fall in the anchor's time bucket or the adjacent one in ``direction``. The tables
        are written roughly in time order, so filtering on the overall time range skips most files.
        """
        bucket_width = micros(self._within)
        bucket, anchor_bucket = (
            floor(unix_micros(name) / bucket_width)
            for name in (time_col, anchor_time_col)
        )
        buckets = explode(array(anchor_bucket, anchor_bucket + direction)).alias("slot")
        join_keys = materialize(anchors.select(*PAIR_KEYS, buckets).distinct())
        n_keys, *bounds = join_keys.agg(
            count("*"), F.min("slot"), F.max("slot") + 1
        ).first()
        start, end = (
            timestamp_micros(lit((bound or 0) * bucket_width)) for bound in bounds
        )

        def filter_candidates(df: DataFrame) -> DataFrame:
            in_range = df.filter(col(time_col).between(start, end)).withColumn(
                "slot", bucket
            )
            n_bytes = n_keys * (ROW_OVERHEAD_BYTES + 8 * len(join_keys.columns))
            return lookup_join(
                in_range, join_keys, join_keys.columns, "left_semi", n_bytes
            )

        return table.read(filter_candidates)
