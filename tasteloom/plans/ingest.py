"""Ingestion jobs: load ratings, quarantine malformed lines and encode string ids."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, raise_error, when

from tasteloom.models.store import checkpoint_path
from tasteloom.operators.dictionary import build_dictionary
from tasteloom.operators.ordering import with_position
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.skew import lookup_join, estimate_table_bytes
from tasteloom.session import map_concurrently
from tasteloom.sources.commits import Folder
from tasteloom.sources.lines import LINE_ORDER
from tasteloom.sources.parsers import Parser

MALFORMED_POLICIES = ("fail", "set_aside")

_MALFORMED_LINE_MESSAGE = "Malformed line"


class MalformedLineError(ValueError):
    """An input line could not be parsed. The message includes the file, raw line and reason."""


@dataclass(frozen=True)
class LoadedRatings:
    """An input's parsed ``ratings`` and its ``malformed`` lines with their failure reasons."""

    ratings: DataFrame
    malformed: DataFrame


def load_ratings(
    lines: DataFrame, parser: Parser, base_path: str, on_malformed: str = "fail"
) -> LoadedRatings:
    """Parse each line once into a new table under ``<base>/checkpoint`` for downstream steps.

    By default, the job fails on the first malformed line. With ``set_aside``, malformed lines go
    to a separate partition of the table. Tables this process previously wrote there, including
    partial writes, are deleted first, so jobs that share a base path must not run concurrently.
    """
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(
            f"Unknown policy {on_malformed!r}; choose from {MALFORMED_POLICIES}"
        )
    is_malformed = col("reason").isNotNull()
    error_cols = ("source_file", "reason", "raw_line")
    error_message = format_string(
        f"{_MALFORMED_LINE_MESSAGE} in %s (%s): '%s'", *error_cols
    )
    malformed_expr = raise_error(error_message) if on_malformed == "fail" else lit(True)
    validated = parser(lines).select(
        "line_id",
        *PAIR_KEYS,
        "rating",
        *(when(is_malformed, col(name)).alias(name) for name in error_cols),
        when(is_malformed, malformed_expr).otherwise(False).alias("malformed"),
    )

    checkpoints = Folder(lines.sparkSession, checkpoint_path(base_path))
    checkpoints.free()
    path = f"{checkpoints.path}/{checkpoints.new_name('ratings-')}"
    try:
        validated.write.partitionBy("malformed").parquet(path)
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(_MALFORMED_LINE_MESSAGE):
            raise MalformedLineError(message) from None
        raise
    reloaded = lines.sparkSession.read.schema(validated.schema).parquet(path)
    return LoadedRatings(
        reloaded.filter(~col("malformed")).select("line_id", *PAIR_KEYS, "rating"),
        reloaded.filter(col("malformed")).select("line_id", *error_cols),
    )


def quarantine_lines(
    inputs: Mapping[str, tuple[DataFrame, Parser]], path: str
) -> DataFrame:
    """Write the malformed lines from all domains to a new quarantine table and return it.

    Each row includes the ``source_file``, the 1-based ``line_no`` within it, and the ``reason``.
    """
    is_malformed = col("reason").isNotNull()
    file_keys = ["domain", "source_file"]
    parsed_inputs = [
        parser(lines).select(
            lit(domain).alias("domain"),
            "source_file",
            *LINE_ORDER,
            when(is_malformed, col("raw_line")).alias("raw_line"),
            "reason",
        )
        for domain, (lines, parser) in inputs.items()
    ]
    # Number lines globally, since a single file may be too large for one window partition.
    numbered = with_position(
        reduce(DataFrame.union, parsed_inputs), [*file_keys, *LINE_ORDER], "position"
    )
    file_offsets = numbered.groupBy(*file_keys).agg(F.min("position").alias("opening"))
    line_no = (col("position") - col("opening") + 1).alias("line_no")
    malformed = lookup_join(
        numbered.filter(is_malformed), file_offsets, file_keys
    ).select("domain", "line_id", "source_file", line_no, "raw_line", "reason")
    return _write_and_reload(malformed, path)


def encode_string_ids(ratings: DataFrame, path: str) -> DataFrame:
    """Encode string ids as contiguous 32-bit integers, assigned in UTF-8 byte order.

    The original ids are kept as ``user`` and ``item``. The two ``name`` to ``code`` dictionaries
    are written to ``user_id`` and ``item_id`` under the new directory ``path``.
    """
    dictionaries = map_concurrently(
        ratings.sparkSession,
        lambda key: _write_and_reload(build_dictionary(ratings, key), f"{path}/{key}"),
        PAIR_KEYS,
    )
    encoded = ratings.withColumnsRenamed({"user_id": "user", "item_id": "item"})
    for entity, dictionary in zip(("user", "item"), dictionaries):
        id_mapping = dictionary.toDF(entity, f"{entity}_id")
        encoded = lookup_join(
            encoded, id_mapping, entity, table_bytes=estimate_table_bytes(id_mapping)
        )
    return encoded


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
