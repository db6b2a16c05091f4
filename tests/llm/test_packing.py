"""Test document tokenization, splitting into pieces and sequence packing."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tasteloom.llm.kernels.best_fit import best_fit
from tasteloom.llm.kernels.words import WordEncodingCache, Words
from tasteloom.llm.packing import Packer, assemble_sequences
from tasteloom.llm.tokens import (
    Vocabulary,
    WordVocabulary,
    token_pieces,
    vocabulary_path,
)
from tasteloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
    generate_words,
)
from tests.support import rows_of

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    *"aJSΣς's1 \t\x85\u0301\u030c\u00a0.,!<\0",
    "<|endoftext|>",
    "<|Endoftext|>",
]
TEXTS = st.text(max_size=20) | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def by_word() -> tuple[Vocabulary, Tokenizer]:
    vocabulary = WordVocabulary.load(vocabulary_path("word_bpe_49k.json"))
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


def collect_validated_sequences(rows: list, capacity: int) -> set[tuple]:
    """Assert sequences are contiguous and within capacity; return their (doc_id, piece) keys."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [piece.offset for piece in pieces] == offsets
        assert total_length <= capacity
    return {tuple((p.doc_id, p.piece) for p in pieces) for pieces in sequences.values()}


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(by_word, texts):
    vocabulary, tokenizer = by_word
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_latin_character_encoding_matches_full_text_encoding(by_word):
    vocabulary, tokenizer = by_word
    text = " ".join(f"{c} a{c} {c}b A{c}{c}s" for c in map(chr, range(0x400)))
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_full_cache_resets_without_changing_results():
    cache_misses = []

    def encode_as_lengths(words: list[str]) -> pa.ListArray:
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], pa.list_(pa.int32()))

    cache = WordEncodingCache(encode_as_lengths, max_bytes=40)
    for text, ids in (("a bb a", [1, 2, 1]), ("bb ccc", [2, 3]), ("a", [1])):
        assert cache.ids_per_text(Words.split(pa.array([text]))).to_pylist() == [ids]
    assert cache_misses == ["a", "bb", "ccc", "a"]


@pytest.mark.parametrize(
    ("name", "kind"),
    [("word_bpe_49k.json", WordVocabulary), ("byte_bpe_50k.json", Vocabulary)],
)
def test_token_ids_are_split_into_pieces_at_max_length(spark, name, kind):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "x<|endoftext|>y",
        " ".join(generate_words(Random(8), 3000)),
    ]
    vocabulary = kind.load(vocabulary_path(name))
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, chunk in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append((doc_id, piece, 64 * piece, len(chunk), chunk.tobytes()))
    docs = with_clashing_columns(documents(spark, texts), "ids", "length")
    assert rows_of(token_pieces(docs, vocabulary, 64, end_id=1)) == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    loads: dict[int, int] = {}
    for item, (bin_id, offset) in enumerate(zip(*best_fit(np.array(lengths), 20))):
        candidate_loads = [
            load for load in loads.values() if load + lengths[item] <= 20
        ]
        assert offset == loads.get(bin_id, 0) == max(candidate_loads, default=0)
        assert (bin_id == item) == (not candidate_loads)
        loads[bin_id] = offset + lengths[item]


def test_multilevel_packing_is_near_optimal_and_independent_of_partitioning(
    spark, either_way
):
    lengths = (
        np.random.default_rng(9).lognormal(4.5, 0.9, 3000).clip(1, 1000).astype(int)
    )
    pieces = create_small_df(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packer = Packer(1000, partition_items=150, fan_in=4)
    sequences = collect_validated_sequences(packer.pack(pieces).collect(), 1000)
    assert sorted(piece for sequence in sequences for piece in sequence) == [
        (n, 0) for n in range(3000)
    ]
    assert len(sequences) <= 1.015 * math.ceil(lengths.sum() / 1000)
    assert (
        collect_validated_sequences(packer.pack(pieces.repartition(3)).collect(), 1000)
        == sequences
    )


def test_underfull_bins_are_merged_across_partitions(spark):
    pieces = create_small_df(spark, [(n, 0, 1) for n in range(64)], PIECES_SCHEMA)
    packed = Packer(64, partition_items=8, fan_in=2).pack(pieces)
    assert len(collect_validated_sequences(packed.collect(), 64)) == 1


def test_duplicates_are_packed_and_invalid_lengths_get_null_sequence_id(spark):
    rows = [
        (1, 0, 6),
        (1, 0, 6),
        (None, None, 4),
        (2, 0, 10),
        (3, 0, 11),
        (4, 0, None),
        (5, 0, -1),
    ]
    pieces = with_clashing_columns(
        create_small_df(spark, rows, PIECES_SCHEMA), "offset", "sequence_id"
    )
    packed = Packer(10).pack(pieces).collect()
    assert all(map(keeps_clashing_columns, packed))
    assert {row.doc_id for row in packed if row.sequence_id is None} == {3, 4, 5}
    sequences = collect_validated_sequences(
        [row for row in packed if row.sequence_id is not None], 10
    )
    assert sequences == {((1, 0), (None, None)), ((1, 0),), ((2, 0),)}


def test_assemble_sequences_concatenates_token_ids_in_order(spark):
    rows = [(1, 0, 1, b"aaaa"), (2, 0, 2, b"bbbbcccc"), (3, 0, 3, b"d" * 12)]
    packed = Packer(3).pack(
        create_small_df(spark, rows, f"{PIECES_SCHEMA}, ids binary")
    )
    sequences = assemble_sequences(packed).drop("sequence_id")
    assert rows_of(sequences) == [
        ([2, 1], [2, 1], b"bbbbccccaaaa"),
        ([3], [3], b"d" * 12),
    ]


def test_empty_input_returns_no_rows(spark, by_word):
    assert (
        Packer().pack(token_pieces(documents(spark, []), by_word[0], 4096, 1)).isEmpty()
    )
