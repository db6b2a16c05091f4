"""Test corpus query results and physical plans on the standard tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tasteloom.llm import queries
from tasteloom.llm.corpus import Corpus
from tasteloom.llm.fingerprints import Lexicon, fingerprint_texts
from tasteloom.llm.tokens import vocabulary_path
from tests.brute_force import top_matches
from tests.llm.test_packing import collect_validated_sequences
from tests.llm.test_pii import REFERENCE_PATTERNS, find_reference_spans
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    capture_physical_plans,
    assert_same_rows,
    to_pandas,
    rows_of,
    run_sql,
)


def join_documents(result, folder: str) -> pd.DataFrame:
    docs = to_pandas(run_sql(folder, "FROM documents LEFT JOIN labels USING (doc_id)"))
    rows = to_pandas(result).merge(docs, validate="one_to_one")
    assert len(rows) == len(docs)
    return rows


def held_out(rows: pd.DataFrame) -> pd.DataFrame:
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    return rows[rows.held_out]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["components", "archive"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_same_rows(query(spark, folder), run_sql(folder, statement))


def test_language_accuracy_on_held_out_documents(spark, folder):
    rows = held_out(join_documents(queries.document_languages(spark, folder), folder))
    assert (rows.lang_pred == rows.lang).mean() >= 0.97


def test_quality_recall_and_false_positive_rate_on_held_out_documents(spark, folder):
    rows = held_out(join_documents(queries.document_quality(spark, folder), folder))
    assert rows.predicted[rows.quality == 1].mean() >= 0.97
    assert rows.predicted[rows.quality == 0].mean() <= 0.1


def test_every_url_is_classified_and_rules_take_precedence(spark, folder):
    rows = to_pandas(queries.url_verdicts(spark, folder))
    assert sorted(rows.page_id) == sorted(
        to_pandas(run_sql(folder, "FROM pages")).page_id
    )
    rule_verdicts = rows.rule.map(
        {rule.name: rule.verdict for rule in queries.URL_RULES}
    )
    model_verdicts = (rows.block_chance > 0.5).map({True: "block", False: "allow"})
    assert list(rows.verdict) == list(rule_verdicts.fillna(model_verdicts))
    assert (rule_verdicts == model_verdicts)[rule_verdicts.notna()].mean() >= 0.8


def test_pii_report_includes_all_pattern_spans_and_none_for_clean_documents(
    spark, folder
):
    for row in join_documents(
        queries.personal_data_report(spark, folder), folder
    ).itertuples():
        spans = find_reference_spans(row.text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[2:6] == tuple(
            map([span.kind for span in spans].count, REFERENCE_PATTERNS)
        )
        assert row.spans.startswith(serialized_spans)
        assert not row.spans or re.search("[0-9@]", row.text)


def test_embedding_neighbors_meet_recall_target(spark, folder):
    rows = to_pandas(run_sql(folder, "FROM embeddings"))
    vectors = {
        key: vector.astype(float) for key, vector in zip(rows.vec_id, rows.embedding)
    }
    query_vectors = {key: vector for key, vector in vectors.items() if key % 20 == 0}
    exact = top_matches(
        query_vectors, vectors, 20, barred={(key, key) for key in query_vectors}
    )
    actual = rows_of(queries.embedding_neighbors(spark, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)


def test_piece_ids_match_sentencepiece(spark, folder):
    processor = SentencePieceProcessor(
        model_file=str(vocabulary_path("piece_bpe_32k.model"))
    )
    rows = join_documents(queries.sentence_piece_ids(spark, folder), folder)
    assert list(map(list, rows.ids)) == processor.encode(list(rows.text))
    assert rows.round_trip.all()


def test_packing_preserves_all_tokens_and_is_near_optimal(spark, folder):
    tokenizer = Tokenizer.from_file(str(vocabulary_path("word_bpe_49k.json")))
    expected = []
    for doc in to_pandas(run_sql(folder, "FROM documents")).itertuples():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc.doc_id, piece, 4096 * piece, len(chunk), zlib.crc32(chunk))
            )
    rows = queries.packed_pieces(spark, folder).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        len(collect_validated_sequences(rows, 4096))
        <= 1 + 1.002 * sum(row.length for row in rows) / 4096
    )


def test_url_verdicts_and_fingerprints_use_no_python_udfs(spark, folder):
    docs = Corpus(spark, folder).documents()
    plans = capture_physical_plans(lambda: queries.url_verdicts(spark, folder))
    assert "html" not in plans
    plans += capture_physical_plans(lambda: fingerprint_texts(docs, Lexicon.of(docs)))
    assert not re.search(
        f"EvalPython|InArrow|InPandas|{UNSCALABLE_PLAN_PATTERN}", plans
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.embedding_neighbors,
        queries.packed_pieces,
    ],
)
def test_plans_have_no_cross_joins_or_unpartitioned_windows(spark, folder, query):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, capture_physical_plans(lambda: query(spark, folder))
    )
