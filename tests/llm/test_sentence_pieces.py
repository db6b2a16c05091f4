"""Test shared-prefix Viterbi segmentation against ``sentencepiece`` and brute-force search."""

from __future__ import annotations

import math
from functools import cache
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tasteloom.llm.kernels.lattice import MergeLattice, UnigramLattice, segment_words
from tasteloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tasteloom.llm.tokens import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
    generate_words,
)

VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=1, max_size=4), st.integers(-6, -1)
)
WORDS = st.sets(st.text("aaabbc", min_size=1, max_size=10), max_size=12)
TEXTS = st.lists(
    st.text(max_size=30) | st.text(" ▁\n.-=aeinrst0é", max_size=60), max_size=8
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(vocabulary_path("piece_bpe_32k.model"), "bpe")


@pytest.fixture(scope="module")
def package(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.content)


@settings(max_examples=300, deadline=None)
@given(VOCABULARIES, WORDS)
def test_merge_lattice_matches_reference_bpe(scores, words):
    def apply_bpe_merges(word: str) -> list[str]:
        symbols = list(word)
        while pairs := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            _, i = min(pairs)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    actual = dict(segment_words(words, MergeLattice(scores)))
    assert actual == {word: apply_bpe_merges(word) for word in words}


@settings(deadline=None)
@given(VOCABULARIES, WORDS)
def test_unigram_segmentation_maximizes_score(scores, words):
    scores = {"a": -3.0, "b": -3.0, "c": -3.0} | scores

    @cache
    def compute_best_score(word: str) -> float:
        ends = range(1, len(word) + 1)
        return max(
            (
                scores.get(word[:end], -math.inf) + compute_best_score(word[end:])
                for end in ends
            ),
            default=0,
        )

    for word, pieces in segment_words(words, UnigramLattice(scores)):
        assert ("".join(pieces), sum(map(scores.get, pieces))) == (
            word,
            compute_best_score(word),
        )


def test_each_trie_node_is_scored_once():
    class RecordingLattice(UnigramLattice):
        def extend(self, path, word, end):
            nodes.append(word[:end])
            return super().extend(path, word, end)

    nodes = []
    list(segment_words(["tens", "to", "tea", "ten"], RecordingLattice({"te": -1.0})))
    assert nodes == ["t", "te", "tea", "ten", "tens", "to"]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_encode_matches_sentencepiece(model, package, texts):
    ids = model.codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(package.encode, texts))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12), max_size=5
    )
)
def test_decode_matches_sentencepiece(model, package, id_lists):
    decoded = model.codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        package.decode(ids) if ids else "" for ids in id_lists
    ]


def test_invalid_ids_decode_as_unknown(model, package):
    decoded = model.codec.decode(
        pa.array([[-1, None, 32_000], None], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [package.decode([package.unk_id()] * 3), None]


def test_edge_case_and_long_texts_round_trip(spark, model, package):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<s> </s> <0x41> <unk>",
        " ".join(generate_words(Random(6), 30_000)),
    ]
    docs = with_clashing_columns(documents(spark, texts), "ids", "decoded")
    rows = collect_sorted(decode_pieces(encode_pieces(docs, model), model))
    assert [row.ids for row in rows] == [
        None if t is None else package.encode(t) for t in texts
    ]
    assert [row.decoded for row in rows] == texts
    assert all(map(keeps_clashing_columns, rows))


def test_verify_flags_texts_that_do_not_round_trip(spark, model):
    encoded = encode_pieces(
        documents(spark, [None, "", "a b", "a▁b"]), model, verify=True
    )
    assert [row.round_trip for row in collect_sorted(encoded)] == [
        True,
        True,
        True,
        False,
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).isEmpty()
