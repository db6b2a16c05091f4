"""Test PPM code lengths against a reference coder, and predictions on synthetic languages."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.llm.kernels import ppm
from tasteloom.llm.language import (
    LanguageModel,
    identify_language,
    filter_known_languages,
)
from tasteloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
    generate_words,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"front": "abcdeéfghi", "back": "aeiopqrstü"}


def build_context_tree(texts: list[str], order: int) -> ppm.ContextTree:
    ngrams = np.concatenate(
        [window for window, _, _ in ppm.ngram_windows(pa.array(texts), order)]
    )
    return ppm.ContextTree(*np.unique(ngrams, return_counts=True), order)


def compute_reference_bits(train_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(sample: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * order + sample.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    train_ngrams = [ngram for sample in train_texts for ngram in extract_ngrams(sample)]
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded: set[int] = set()
        for backoff in range(order + 1):
            counts = Counter(
                symbol
                for prefix, symbol in train_ngrams
                if prefix.endswith(context[backoff:])
            )
            if counts:
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def generate_sentence(rng: Random, lang: str, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(2)
    rows = [
        (n, generate_sentence(rng, lang, 80), lang)
        for n, lang in enumerate([*ALPHABETS] * 20)
    ]
    invalid_rows = [(90, None, "void"), (91, "", "void"), (92, "zzz", None)]
    docs = with_clashing_columns(
        create_small_df(spark, rows + rows[:3] + invalid_rows, LABELLED_SCHEMA)
    )
    return LanguageModel.fit(docs, order=2)


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_coder(order, monkeypatch):
    monkeypatch.setattr(ppm, "_WINDOW_BYTES", 7)
    train_texts = ["abracadabra", "a", "", "cadabré abrà", "banana bandana"]
    texts = ["abracadabra", "", "a", "bandabré 日", "xyz", "ab"]
    bits = ppm.text_code_lengths(
        pa.array([None, *texts])[1:], [build_context_tree(train_texts, order)], order
    )
    assert bits[:, 0] == pytest.approx(
        [compute_reference_bits(train_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"ab", b"ca", b"zb", b"zz"])
def test_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    lengths = build_context_tree(["abracadabra", "cabbage"], 2).code_lengths(ngrams)
    assert np.exp2(-lengths).sum() == pytest.approx(1)


def test_prediction_uses_full_text(spark, model):
    rng = Random(3)
    mixed_text = f"{generate_sentence(rng, 'front', 30_000)} {generate_sentence(rng, 'back', 60_000)}"
    texts = [
        generate_sentence(rng, "front", 6),
        generate_sentence(rng, "back", 6),
        mixed_text,
    ]
    predictions = collect_sorted(identify_language(documents(spark, texts), model))
    assert sorted(model.trees) == ["back", "front"]
    assert [row.lang_pred for row in predictions] == ["front", "back", "back"]
    assert all(0.99 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    predictions = collect_sorted(identify_language(docs.union(docs), model))
    assert predictions[::2] == predictions[1::2]
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred != "und")
            == (row.score > 0)
            == bool(row.bits_per_byte)
            == has_letter
        )
        assert keeps_clashing_columns(row)


def test_filter_drops_texts_without_letters_and_unknown_scripts(spark, model):
    texts = [
        generate_sentence(Random(4), "back", 30),
        None,
        "1234",
        "совсем другой язык",
    ]
    docs = with_clashing_columns(documents(spark, texts), "score", "lang_pred")
    assert filter_known_languages(docs, model).collect() == collect_sorted(docs)[:1]


def test_ties_are_broken_alphabetically(spark):
    docs = create_small_df(
        spark, [(1, "same", "b"), (None, "same", "a")], LABELLED_SCHEMA
    )
    predictions = identify_language(docs, LanguageModel.fit(docs)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("a", 0.5)}


def test_training_sample_is_capped_per_language(spark):
    rows = [(n, "ab", "common" if n else "rare") for n in range(50)]
    trees = LanguageModel.fit(
        create_small_df(spark, rows, LABELLED_SCHEMA), 0, docs_per_language=5
    ).trees
    probs = [
        2 ** -trees[lang].code_lengths(np.array([*b"a"]))[0]
        for lang in ("common", "rare")
    ]
    assert probs == pytest.approx([5 / 12, 1 / 4])


def test_rare_language_counts_are_preserved_in_imbalanced_corpus(spark):
    rng = Random(5)
    # These texts contain over a million distinct n-grams, each occurring at least three times.
    common_rows = [
        (" ".join(generate_words(rng, 12_000)), f"common{n}") for n in range(20)
    ] * 3
    rare_texts = [generate_sentence(rng, "front", 40) for _ in range(5)]
    rows = [
        (n, *row)
        for n, row in enumerate(common_rows + [(text, "rare") for text in rare_texts])
    ]
    fitted_model = LanguageModel.fit(create_small_df(spark, rows, LABELLED_SCHEMA))
    texts = [generate_sentence(rng, "front", 10) for _ in range(30)]
    predictions = collect_sorted(
        identify_language(documents(spark, texts), fitted_model)
    )
    assert [row.lang_pred for row in predictions] == ["rare"] * 30
    bits = ppm.text_code_lengths(
        pa.array(texts),
        [fitted_model.trees["rare"], build_context_tree(rare_texts, 4)],
        4,
    )
    assert bits[:, 0] == pytest.approx(bits[:, 1])


def test_model_fit_on_empty_data_predicts_undetermined(spark):
    empty_df = create_small_df(spark, [], LABELLED_SCHEMA)
    empty_model = LanguageModel.fit(empty_df)
    docs = documents(spark, ["words", "?"])
    assert identify_language(empty_df, empty_model).isEmpty()
    assert {
        row.lang_pred for row in identify_language(docs, empty_model).collect()
    } == {"und"}
    assert [
        row.text for row in filter_known_languages(docs, empty_model).collect()
    ] == ["words"]
