"""Explicit input schemas, which avoid a schema inference scan and are required for streaming."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tasteloom.limits import Limits

RATING_EVENTS_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, "
    "rated_at timestamp, received_at timestamp"
)
SHOWN_SCORES_SCHEMA = (
    "score_id bigint, user_id bigint, item_id bigint, score double, shown_at timestamp"
)
REQUESTS_SCHEMA = (
    "request_id bigint, mode_flag string, raw_id string, requested_at timestamp"
)
LINES_SCHEMA = "line_id bigint, source_file string, raw_line string"
FACTORS_SCHEMA = "id bigint, features array<double>"

_BATCH_BYTES_PER_CORE = 2**25


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes new files and any backlog in bounded micro-batches.

    Each batch holds at most ``batch_bytes`` (default: 32 MiB per core), or a single larger file.
    """
    max_bytes = batch_bytes or _BATCH_BYTES_PER_CORE * Limits.of(spark).cores
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)
