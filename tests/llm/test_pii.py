"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tasteloom.llm.pii import find_personal_data, fit_tagger, redact_personal_data
from tasteloom.llm.pii.crf import BeliefPropagation, SkipChainCrf
from tasteloom.llm.pii.graph import Edges
from tasteloom.llm.pii.patterns import Span, pattern_spans, redact
from tasteloom.llm.pii.surrogates import generate_surrogate_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
    generate_words,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- (_0é٣😀",
    "1.",
    "255.",
    "256",
    "007",
    "4111 1111",
    "11111111",
    "+1 ",
    "a@b.c",
]


def find_reference_spans(text: str) -> list[Span]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        Span(kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


def generate_prose(seed: int, n_texts: int) -> list[str]:
    """Generate synthetic prose, excluding short words that could match a title such as "Dr"."""
    rng = Random(seed)
    vocabulary = [word for word in generate_words(Random(0), 500) if len(word) > 2]
    word_samples = (rng.choices(vocabulary, k=9) for _ in range(12 * n_texts))
    sentences = [" ".join(words).capitalize() for words in word_samples]
    return [". ".join(sentences[offset::n_texts]) + "." for offset in range(n_texts)]


@pytest.fixture(scope="module")
def tagger(spark) -> SkipChainCrf:
    return fit_tagger(documents(spark, generate_prose(1, 200) + EDGE_CASE_TEXTS))


def extract_mentions(tagger: SkipChainCrf, text: str) -> list[str]:
    [spans] = tagger.tag([text], [pattern_spans(text)])
    return [text[start:end] for _, start, end in spans]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == find_reference_spans(text)


def test_invalid_matches_are_not_retried_and_long_runs_take_linear_time():
    assert pattern_spans("300.1.2.3.4 or 12345 4111 1111 1111 1111") == []
    assert pattern_spans("a" * 10**6 + " @ + ." + "1" * 10**6) == []
    assert pattern_spans("0" * 10**5 + "1.2.3.4") == [("ip", 0, 10**5 + 7)]


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle():
    rng = np.random.default_rng(1)
    unary = rng.normal(size=(3, 5))
    pairwise = rng.normal(size=(3, 3, 2)) / 2
    tree = ([0, 1, 1, 3], [1, 2, 3, 4], 1e-6)
    cycle = ([0, 1, 2, 0], [1, 2, 3, 3], 0.02)
    for first, second, tolerance in (tree, cycle):
        edges = Edges(np.array(first), np.array(second), np.array([0, 1, 0, 1]))
        exact = np.zeros((3, 5))
        for labels in map(np.array, product(range(3), repeat=5)):
            edge_scores = pairwise[
                labels[edges.first], labels[edges.second], edges.types
            ]
            exact[labels, range(5)] += np.exp(
                unary[labels, range(5)].sum() + edge_scores.sum()
            )
        propagation = BeliefPropagation(edges, 5)
        for _ in range(40):
            propagation.exchange(unary, pairwise, np.logaddexp)
        beliefs = np.exp(propagation.node_beliefs(unary))
        np.testing.assert_allclose(
            beliefs / beliefs.sum(0), exact / exact.sum(0), atol=tolerance
        )


@pytest.mark.parametrize(
    ("introduction", "sequel", "expected"),
    [
        ("we met Dr. Vantorel today.", "later Vantorel left", ["Vantorel", "Vantorel"]),
        (
            "so Frau Ulma Brekwitz kam.",
            "und Brekwitz ging",
            ["Ulma Brekwitz", "Brekwitz"],
        ),
        ("ask Mr. Okonedo now.", "all the Okonedos came", ["Okonedo", "Okonedos"]),
        ("write to quilla.marn@mail.example soon.", "since Quilla knows", ["Quilla"]),
        ("dial +44 555 010 7788 now.", "again 555 010 7788 works", ["555 010 7788"]),
    ],
)
def test_bare_mention_requires_introduction_in_same_document(
    tagger, introduction, sequel, expected
):
    filler = " ".join(generate_prose(2, 5))
    assert extract_mentions(tagger, f"{introduction} {filler} {sequel}") == expected
    assert extract_mentions(tagger, f"{filler} {sequel}") == []
    separate_texts = [introduction, sequel]
    assert tagger.tag(separate_texts, list(map(pattern_spans, separate_texts)))[1] == []


@pytest.mark.parametrize("sentence", ["later {} left.", "{} left."])
@pytest.mark.parametrize(
    ("introduction", "bare"),
    [
        ("we met Dr. Vantorel today.", "Vantorel"),
        ("so Frau Ulma Brekwitz kam.", "Brekwitz"),
        ("ask Mr. Okonedo now.", "Okonedos"),
        ("write to quilla.marn@mail.example soon.", "Quilla"),
        ("dial +44 555 010 7788 now.", "555 010 7788"),
    ],
)
def test_label_propagates_from_one_introduction_to_many_mentions(
    tagger, introduction, bare, sentence
):
    repeated_text = " ".join([sentence.format(bare), sentence.format("Saturn")] * 400)
    expected = [bare] * 400 + extract_mentions(tagger, introduction) + [bare] * 400
    assert (
        extract_mentions(tagger, f"{repeated_text} {introduction} {repeated_text}")
        == expected
    )
    separate_texts = [introduction, repeated_text]
    assert tagger.tag(separate_texts, list(map(pattern_spans, separate_texts)))[1] == []


def test_detects_held_out_entities_without_tagging_clean_texts(tagger):
    clean_texts = generate_prose(3, 150)
    assert not any(tagger.tag(clean_texts, [[]] * len(clean_texts)))
    texts, entities = generate_surrogate_examples(clean_texts, len(clean_texts), seed=9)
    predicted, expected = (
        {
            (text_index, span)
            for text_index, spans in enumerate(spans_per_text)
            for span in spans
        }
        for spans_per_text in (
            tagger.tag(texts, list(map(pattern_spans, texts))),
            entities,
        )
    )
    assert len(predicted & expected) > 0.95 * len(predicted)
    assert len(predicted & expected) > 0.85 * len(expected)


def test_span_offsets_are_code_points_in_full_text(spark, tagger):
    pii_text = "😀é a@b.example 10.0.0.255, 4111-1111-1111-1111; +1 (555) 010-2030."
    texts = [*EDGE_CASE_TEXTS, pii_text, "word " * 200_000 + pii_text]
    docs = with_clashing_columns(documents(spark, texts), "spans")
    rows = collect_sorted(find_personal_data(docs.union(docs), tagger))
    assert rows[::2] == rows[1::2]
    assert all(map(keeps_clashing_columns, rows))
    expected = [("email", 3, 14), ("ip", 15, 25), ("card", 27, 46), ("phone", 48, 65)]
    shifted = [(kind, start + 10**6, end + 10**6) for kind, start, end in expected]
    assert [row.spans for row in rows[::2]] == [[]] * len(EDGE_CASE_TEXTS) + [
        expected,
        shifted,
    ]


def test_redaction_changes_only_pii(spark, tagger):
    texts = [*EDGE_CASE_TEXTS, "ask Mrs. Tolvane at t@x.example, or tell Tolvane here"]
    redacted = collect_sorted(redact_personal_data(documents(spark, texts), tagger))
    expected = "ask Mrs. <NAME> at <EMAIL>, or tell <NAME> here"
    assert [row.text for row in redacted] == [*EDGE_CASE_TEXTS, expected]


def test_redacts_adjacent_numbers_missed_by_patterns(spark, tagger):
    texts = [
        "at +1 (555) 010-2030 4111111111111111 now",
        "at 4111111111111111 10.0.0.1 now",
    ]
    assert [[span.kind for span in pattern_spans(text)] for text in texts] == [
        [],
        ["ip"],
    ]
    redacted = collect_sorted(redact_personal_data(documents(spark, texts), tagger))
    assert [row.text for row in redacted] == [
        "at <NUMBER> <NUMBER> now",
        "at <NUMBER> <IP> now",
    ]


def test_redaction_merges_overlapping_spans():
    text = "to +12345678@1.2.3.4 now"
    assert [span.kind for span in pattern_spans(text)] == ["email", "ip", "phone"]
    assert redact(text, pattern_spans(text)) == "to <EMAIL> now"


def test_tagger_can_be_fit_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    fitted_tagger = fit_tagger(empty_df, n_examples=300)
    assert find_personal_data(empty_df, fitted_tagger).isEmpty()
    assert extract_mentions(fitted_tagger, "ask Mr. Okonedo about Saturn") == [
        "Okonedo"
    ]
    assert fitted_tagger.tag(["", "no nodes"], [[], []]) == [[], []]
