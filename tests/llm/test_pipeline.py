"""Test the pipeline end to end on a fully synthetic corpus with an injected case per stage."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tasteloom.llm.corpus import Corpus
from tasteloom.llm.tokens import vocabulary_path
from tasteloom.session import create_small_df
from tests.llm.support import keeps_clashing_columns, with_clashing_columns
from tests.llm.test_packing import collect_validated_sequences
from tests.llm.test_quality import LABELS_SCHEMA, generate_clean_and_corrupted_texts

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

TEXTS = generate_clean_and_corrupted_texts(5, 120)
LONGEST_TEXT = max(TEXTS[::2], key=len)
PII_TEXT = (
    max(generate_clean_and_corrupted_texts(6, 20)[::2], key=len) + " kim@mail.example"
)
INJECTED_TEXTS = {
    200: None,
    201: "",
    202: "1234 5678",
    203: "SPAM!! " * 100_000,
    204: LONGEST_TEXT,
    205: LONGEST_TEXT + " postscript",
    206: PII_TEXT,
}


def write_corpus(spark, folder, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, "xx" if doc_id < 200 else None, None, None)
        for doc_id, text in texts
    ]
    docs = with_clashing_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA), "score", "spans", "ids"
    )
    docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in texts if doc_id < 200]
    create_small_df(spark, labels, LABELS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    folder = write_corpus(
        spark, tmp_path, [*enumerate(TEXTS), *INJECTED_TEXTS.items(), (206, PII_TEXT)]
    )
    monkeypatch.setattr(corpus_pipeline, "work_folder", lambda *_: f"{tmp_path}/work")
    pieces = corpus_pipeline.run(spark, folder).collect()

    clean_ids = list(range(0, len(TEXTS), 2))
    expected_ids_by_stage = {
        "language": [*range(len(TEXTS)), 203, 204, 205, 206, 206],
        "quality": [*clean_ids, 204, 205, 206, 206],
        "near_duplicates": [*clean_ids, 206],
        "pii": [*clean_ids, 206],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *expected_ids_by_stage,
        "packing",
    ]
    for name, ids in expected_ids_by_stage.items():
        stage_df = spark.read.parquet(f"{tmp_path}/work/{name}")
        assert stage_df.dtypes == Corpus(spark, folder).documents().dtypes
        rows = stage_df.collect()
        assert sorted(row.doc_id for row in rows) == ids
        assert all(map(keeps_clashing_columns, rows))

    expected_texts = {doc_id: TEXTS[doc_id] for doc_id in clean_ids}
    expected_texts[206] = PII_TEXT.replace("kim@mail.example", "<EMAIL>")
    assert {row.doc_id: row.text for row in rows} == expected_texts
    assert all(row.n_chars == len(row.text) for row in rows)
    tokenizer = Tokenizer.from_file(str(vocabulary_path("word_bpe_49k.json")))
    expected_tokens = {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }
    assert {
        piece.doc_id: list(np.frombuffer(piece.ids, "<u4")) for piece in pieces
    } == expected_tokens
    n_tokens = sum(map(len, expected_tokens.values()))
    assert len(collect_validated_sequences(pieces, 4096)) == pytest.approx(
        n_tokens / 4096, abs=1.5
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
