"""Raw line readers, producing ``line_id``, ``source_file``, ``raw_line`` and ``split_start``.

``line_id`` is unique. Within a file, lines are ordered by ``split_start``, then ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from tasteloom.sources import feeds

LINE_FORMATS = ("text", "parquet")
LINE_ORDER = ("split_start", "line_id")


def read_lines(spark: SparkSession, path: str, line_format: str = "text") -> DataFrame:
    """Read lines from a file, directory or glob. Raises if the path matches nothing.

    ``text`` files may be compressed and may use LF or CRLF line endings. ``parquet`` is a table
    of previously captured lines that already have a ``line_id`` and ``source_file``.
    """
    if _is_parquet(line_format):
        lines = spark.read.schema(feeds.LINES_SCHEMA).parquet(path)
        return lines.withColumn("split_start", lit(0).cast("long"))
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("source_file"),
        col("value").alias("raw_line"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    line_format: str = "text",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream lines from a directory in bounded micro-batches; see ``create_file_stream_reader``.

    ``line_id`` is null for text input.
    """
    reader = feeds.create_file_stream_reader(spark, batch_bytes)
    if _is_parquet(line_format):
        return reader.schema(feeds.LINES_SCHEMA).parquet(path)
    return reader.text(path).select(
        lit(None).cast("long").alias("line_id"),
        col("_metadata.file_path").alias("source_file"),
        col("value").alias("raw_line"),
    )


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Count occurrences of each distinct ``raw_line`` in text files, to verify a file delivery."""
    return read_lines(spark, path).groupBy("raw_line").agg(count("*").alias("n_read"))


def _is_parquet(line_format: str) -> bool:
    if line_format not in LINE_FORMATS:
        raise ValueError(
            f"Unknown line format {line_format!r}; choose from {LINE_FORMATS}"
        )
    return line_format == "parquet"
