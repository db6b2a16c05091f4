"""DataFrame operators for training the PII tagger and for detecting and redacting PII."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tasteloom.llm.columns import with_computed_columns
from tasteloom.llm.pii.crf import SkipChainCrf
from tasteloom.llm.pii.patterns import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    pattern_spans,
    redact,
    find_embedded_spans,
)
from tasteloom.llm.pii.surrogates import generate_surrogate_examples
from tasteloom.llm.samples import sample_rows

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_tagger(
    docs: DataFrame, n_examples: int = 600, max_bytes: int = 2000
) -> SkipChainCrf:
    """Train the tagger on surrogate entities inserted into a sample of ``doc_id, text`` rows.

    Up to ``n_examples`` whole texts of at most ``max_bytes`` are sampled by a hash of the id. If
    none qualify, only the surrogates are used. If you have annotated texts, pass those to
    ``SkipChainCrf.fit`` instead.
    """
    short_docs = docs.select("doc_id", "text").filter(
        octet_length("text").between(1, max_bytes)
    )
    base_texts = [row.text for row in sample_rows(short_docs, n_examples).collect()]
    return SkipChainCrf.fit(*generate_surrogate_examples(base_texts, n_examples))


def find_personal_data(docs: DataFrame, tagger: SkipChainCrf) -> DataFrame:
    """Add PII ``spans``, each a ``kind, start, end`` with code point offsets into ``text``.

    Spans are ordered by kind (email, ip, card, phone, name, number) and then by start. Pattern
    matches of different kinds may overlap, and tagger spans never replace them. A null or empty
    text has no spans. Rows are tagged independently, including duplicates. Other columns are
    preserved, and an existing ``spans`` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [pa.array(_detect_spans(texts, tagger), _SPANS_TYPE)]

    schema = "spans array<struct<kind: string, start: bigint, end: bigint>>"
    return with_computed_columns(docs, "text", detect_batch, schema)


def redact_personal_data(docs: DataFrame, tagger: SkipChainCrf) -> DataFrame:
    """Replace the PII that ``find_personal_data`` detects in ``text`` with tags like ``<EMAIL>``.

    Null texts, texts without PII and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        pairs = zip(texts.to_pylist(), _detect_spans(texts, tagger))
        return [
            pa.array(
                [text and redact(text, spans) for text, spans in pairs], pa.string()
            )
        ]

    return with_computed_columns(docs, "text", redact_batch, "text string")


def _detect_spans(texts: pa.Array, tagger: SkipChainCrf) -> list[list[Span]]:
    filled = texts.fill_null("")
    strings = filled.to_pylist()
    mask = pc.match_substring_regex(filled, PREFILTER_PATTERN).to_pylist()
    matched_spans = [
        _detect_pattern_spans(text) if may_match else []
        for text, may_match in zip(strings, mask)
    ]
    return [
        sorted(matched + tagged, key=lambda span: (KINDS.index(span.kind), span.start))
        for matched, tagged in zip(matched_spans, tagger.tag(strings, matched_spans))
    ]


def _detect_pattern_spans(text: str) -> list[Span]:
    spans = pattern_spans(text)
    return spans + find_embedded_spans(text, spans)
