"""Language identification: predict the language whose PPM model compresses the text best."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tasteloom.kernels.arrays import as_array
from tasteloom.kernels.shared import PortableBroadcast
from tasteloom.llm.columns import filter_by_text, with_computed_columns
from tasteloom.llm.kernels.ppm import (
    MAX_ORDER,
    ContextTree,
    ngram_windows,
    text_code_lengths,
)
from tasteloom.llm.samples import sample_per_class

UNDETERMINED = "und"

_LETTER = r"\pL"


@dataclass(frozen=True)
class LanguageModel:
    """One static byte-level context tree per language."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, docs_per_language: int = 1000
    ) -> LanguageModel:
        """Train on rows of ``doc_id, text, lang``, ignoring those without text or language.

        Each language is trained on the full text of at most ``docs_per_language`` documents,
        sampled by a hash of the id, to cap the cost and weight of dominant languages. No n-grams
        are pruned from the sample, so each language's tree is independent of the others.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}")
        counts = (
            sample_per_class(
                docs.select("doc_id", "lang", "text"), "lang", docs_per_language
            )
            .select("lang", "text")
            .mapInArrow(
                partial(_count_ngrams, order), "lang string, ngram bigint, n bigint"
            )
            .groupBy("lang", "ngram")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        trees = {
            lang: ContextTree(as_array(rows["ngram"]), as_array(rows["n"]), order)
            for lang, rows in _group_by_language(counts)
        }
        return cls(trees, order)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from the full ``text`` only.

    The prediction is the language with the shortest code length, with ties broken by name.
    ``score`` is its posterior under a uniform prior, and ``bits_per_byte`` its code length per
    byte. Above 8, the model expands the text, so it is unlikely to be in any trained language.

    Texts that are null or have no letters get ``und``, score 0 and null ``bits_per_byte``, as do
    all texts if the model has no languages. Rows are scored independently, including duplicates.
    Existing columns with the output names are overwritten; other columns are preserved.
    """
    predict = partial(
        _predict, PortableBroadcast(docs.sparkSession, model.trees), model.order
    )
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(docs, "text", predict, schema, block_size=2**23)


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows confidently identified as one of the model's languages, unchanged.

    Texts that are null or have no letters are dropped. If the model has no languages, the
    remaining rows cannot be scored and are all kept.
    """
    if not model.trees:
        return docs.filter(col("text").rlike(_LETTER))
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return filter_by_text(docs, partial(identify_language, model=model), is_confident)


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table]]:
    for lang in sorted(rows["lang"].unique().to_pylist()):
        yield lang, rows.filter(pc.equal(rows["lang"], lang))


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _group_by_language(batch):
            for window, _, _ in ngram_windows(rows["text"], order):
                ngrams, counts = np.unique(window, return_counts=True)
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch({"lang": langs, "ngram": ngrams, "n": counts})


def _predict(
    trees: PortableBroadcast[dict[str, ContextTree]], order: int, texts: pa.Array
) -> list:
    langs = pa.array([*trees.value, UNDETERMINED])
    best_idx = np.full(len(texts), len(trees.value))
    score = np.zeros(len(texts))
    bits_per_byte = np.full(len(texts), np.nan)
    if trees.value:
        has_letter = as_array(pc.match_substring_regex(texts, _LETTER).fill_null(False))
        valid_texts = texts.filter(has_letter)
        bits = text_code_lengths(valid_texts, list(trees.value.values()), order)
        min_bits = bits.min(axis=1)
        best_idx[has_letter] = bits.argmin(axis=1)
        score[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[has_letter] = min_bits / as_array(pc.binary_length(valid_texts))
    return [
        langs.take(best_idx),
        score,
        pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
    ]
