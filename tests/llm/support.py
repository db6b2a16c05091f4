"""Synthetic documents for the corpus tests."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tasteloom.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "12345 ... !!!",
    "  Two  spaces,\ttabs\r\nand\u00a0other\u2003gaps\x1f ",
    "ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u0301 Straße 日本語のテキスト 😀👩‍👩‍👧 \U0001d518",
    "nul\x00byte \ufeff \ufffd",
    "x" * 30_000,
]

# Column names that the operators use internally for intermediate results.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "computed",
        "lot",
        "block",
        "shard",
        "shards",
        "item",
        "bin",
        "partition",
        "tokens",
    ),
    *(
        "term",
        "terms",
        "count",
        "spelling",
        "url_key",
        "digest",
        "id",
        "place",
        "source",
        "a.b",
    ),
)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_small_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def keeps_clashing_columns(row) -> bool:
    return all(row[name] == "mine" for name in INTERNAL_COLUMN_NAMES)


def generate_words(
    rng: Random, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` of them replaced by random words."""
    edited = list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        [edited[index]] = generate_words(rng, 1)
    return edited


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))
