"""Deterministic, size-limited document sampling for model training.

A sample consists of the rows with the lowest pseudo-random keys, which depend only on ``doc_id``.
Rows are counted first and prefiltered within each partition, so the amount of data shuffled or
collected does not grow with the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tasteloom.functions.draws import uniform_draw
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.skew import lookup_join


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows."""
    candidates = df.filter(_sample_prefilter(lit(df.count()), size))
    return candidates.orderBy(_sample_key(), *df.columns).limit(size)


def sample_per_class(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Return a stratified sample of at most ``size`` rows per non-null value of ``label_col``."""
    with_counts = lookup_join(
        df, df.groupBy(label_col).agg(count("*").alias("n_rows")), label_col
    )
    candidates = with_counts.filter(_sample_prefilter(col("n_rows"), size))
    sampled = top_k_per_group(
        candidates, [label_col], [_sample_key(), *df.columns], size, "place"
    )
    return sampled.select(*df.columns)


def _sample_key() -> Column:
    return uniform_draw("sample", "doc_id")


def _sample_prefilter(n_rows: Column, size: int) -> Column:
    return _sample_key() * n_rows < 1.25 * size + 50
