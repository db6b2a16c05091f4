"""Document quality scoring with regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tasteloom.kernels.arrays import as_array
from tasteloom.llm.columns import filter_by_text, with_computed_columns
from tasteloom.llm.kernels.discriminant import Discriminant, moments_of
from tasteloom.llm.kernels.statistics import STATISTICS, compute_text_statistics
from tasteloom.llm.kernels.words import slices_by_size
from tasteloom.llm.samples import sample_rows
from tasteloom.operators.skew import lookup_join
from tasteloom.session import materialize

_BLOCK_BYTES = 2**21
_MOMENTS_SHAPE = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.01,
    shrinkage: float = 0.05,
    max_examples: int = 50_000,
) -> Discriminant:
    """Fit a classifier on the ``doc_id, text`` rows whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_examples`` labelled documents are sampled by a hash of the id. Null or invalid
    labels and labels without a matching document are ignored; conflicts resolve to the lower label.
    Only the per-class moments are collected to the driver.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    valid_labels = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    moment_sums = (
        lookup_join(
            docs.select("doc_id", "text"),
            sample_rows(valid_labels, max_examples),
            "doc_id",
        )
        .mapInArrow(_class_moments, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
    )
    moments = np.zeros(_MOMENTS_SHAPE)
    for flat_index, value in moment_sums.collect():
        moments.flat[flat_index] = value
    return Discriminant(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: Discriminant, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is high quality, and ``predicted``.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Null texts are scored as
    empty, and identical texts get the same score. A model that was not trained on both classes
    returns the smoothed class prior for every text. Existing ``score`` and ``predicted`` columns
    are overwritten, and other columns are preserved.
    """

    def score_batch(texts: pa.Array) -> list:
        return [model.chance(compute_text_statistics(texts))]

    scored = with_computed_columns(
        docs, "text", score_batch, "score double", _BLOCK_BYTES
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: Discriminant, threshold: float = 0.3
) -> DataFrame:
    """Return the unmodified rows for which ``score_quality`` predicts 1."""
    scorer = partial(score_quality, model=model, threshold=threshold)
    return filter_by_text(docs, scorer, col("predicted") == 1)


def _class_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros(_MOMENTS_SHAPE)
    for batch in batches:
        sizes = as_array(pc.binary_length(batch["text"]).fill_null(0))
        for offset, length in slices_by_size(sizes, _BLOCK_BYTES):
            block = batch.slice(offset, length)
            features, labels = compute_text_statistics(block["text"]), as_array(
                block["quality"]
            )
            moments += [moments_of(features[labels == label]) for label in (0, 1)]
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})
