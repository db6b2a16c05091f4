"""Test I-Match fingerprints against their underlying term sets."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array, transform, xxhash64

from tasteloom.llm.fingerprints import (
    HALVINGS,
    Lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from tasteloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    with_clashing_columns,
    generate_words,
)
from tests.support import rows_of


def generate_topical_texts() -> list[list[str]]:
    """Generate texts with three stop words, one unique word and 60 of 2,000 mid-frequency words."""
    rng = Random(7)
    vocabulary = [f"{word}{n}" for n, word in enumerate(generate_words(rng, 2000))]
    return [
        ["the", "of", "and", f"own{n}", *rng.sample(vocabulary, 60)] for n in range(200)
    ]


def compute_fingerprints(spark, texts) -> list[str]:
    docs = documents(spark, texts)
    return [
        row.fingerprint
        for row in collect_sorted(fingerprint_texts(docs, Lexicon.of(docs)))
    ]


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(fingerprint_similarity("one", "other")).collect()
    ]


def test_lexicon_selects_terms_within_idf_range(spark):
    texts = generate_topical_texts()
    doc_freqs = Counter(term for text in texts for term in set(text))
    in_range = [
        (term,)
        for term, n in doc_freqs.items()
        if n > 1 and 3 <= math.log(len(texts) / n) <= 4
    ]
    lexicon = Lexicon.of(
        documents(spark, list(map(" ".join, texts))), min_idf=3, max_idf=4
    )
    expected = create_small_df(spark, in_range, "term string").select(xxhash64("term"))
    assert rows_of(lexicon.terms) == rows_of(expected) != []


def test_fingerprint_depends_only_on_lexicon_term_set(spark, either_way):
    texts = generate_topical_texts()
    original = texts[0][4:]
    reworded = ", ".join(["A typoo", *reversed(original), *original[:5]]).upper()
    truncated = " ".join(original[:-1])
    padded = "the " * 100_000 + " ".join(original)
    *fingerprints, reworded_fp, truncated_fp, padded_fp = compute_fingerprints(
        spark, [*map(" ".join, texts), reworded, truncated, padded]
    )
    assert reworded_fp == padded_fp == fingerprints[0] != truncated_fp
    assert {len(fp.split(":")) for fp in fingerprints} == {sum(map(len, HALVINGS))}
    related_score, *unrelated_scores = compute_similarities(
        spark, [(fingerprints[0], truncated_fp), *combinations(fingerprints[:40], 2)]
    )
    assert 0.4 < related_score < 1
    assert max(unrelated_scores) < 0.4
    assert sum(unrelated_scores) / len(unrelated_scores) < 0.01


def test_first_hash_covers_all_sorted_lexicon_terms(spark):
    texts = [text[4:] for text in generate_topical_texts()] * 2
    terms = create_small_df(spark, [(text,) for text in texts], "terms array<string>")
    sorted_hashes = sort_array(transform("terms", lambda term: xxhash64(term)))
    expected = [
        row[0] for row in terms.select(F.hex(xxhash64(sorted_hashes))).collect()
    ]
    fingerprints = compute_fingerprints(spark, list(map(" ".join, texts)))
    assert [fp.split(":")[0] for fp in fingerprints] == expected


def test_most_texts_still_match_with_half_their_terms_replaced(spark):
    texts = generate_topical_texts()
    half_replaced = [
        text[:34] + other[34:] for text, other in zip(texts[:100], texts[100:])
    ]
    fingerprints = compute_fingerprints(
        spark, list(map(" ".join, texts + half_replaced))
    )
    related_scores = compute_similarities(
        spark, list(zip(fingerprints[200:], fingerprints))
    )
    unrelated_scores = compute_similarities(
        spark, list(zip(fingerprints[200:], fingerprints[1:]))
    )
    assert sum(a > b for a, b in zip(related_scores, unrelated_scores)) >= 85


def test_near_duplicates_match_when_cluster_is_a_third_of_corpus(spark):
    texts = generate_topical_texts()
    shared = ["the", "of", "and", *(f"shared{n}" for n in range(60))]
    single_edits = [[*shared, f"edit{n}"] for n in range(50)]
    lexicon_edits = [shared + text[4:11] for text in texts[:50]]
    half_replaced = [shared[:33] + text[34:] for text in texts[:10]]
    cluster = single_edits + lexicon_edits
    fingerprints = compute_fingerprints(
        spark, list(map(" ".join, cluster + half_replaced + texts))
    )
    assert set(
        compute_similarities(
            spark, [(fingerprints[0], fp) for fp in fingerprints[1:50]]
        )
    ) == {1}
    assert (
        min(
            compute_similarities(
                spark, list(zip(fingerprints[49:99], fingerprints[50:100]))
            )
        )
        > 0.2
    )
    related_scores = compute_similarities(
        spark, [(fingerprints[0], fp) for fp in fingerprints[100:110]]
    )
    unrelated_scores = compute_similarities(
        spark, [(fingerprints[0], fp) for fp in fingerprints[110:]]
    )
    assert sum(score > 0 for score in related_scores) >= 8
    assert set(unrelated_scores) == {0}


def test_texts_with_too_few_lexicon_terms_stay_similar_after_edits(spark):
    shared = [f"shared{n}" for n in range(100)]
    single_edits = [[*shared, f"edit{n}"] for n in range(20)]
    lexicon_edits = [
        shared + [f"edit{n % 10}x{k}" for k in range(5)] for n in range(20)
    ]
    fingerprints = compute_fingerprints(
        spark, list(map(" ".join, single_edits + lexicon_edits))
    )
    assert all(
        0.3 < score < 1
        for score in compute_similarities(
            spark, list(zip(fingerprints, fingerprints[1:]))
        )
    )


def test_texts_without_lexicon_terms_match_only_on_identical_term_sets(spark):
    fingerprints = compute_fingerprints(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    null_fp, empty_fp, blank_fp, *other_fps = fingerprints[: len(EDGE_CASE_TEXTS)]
    assert null_fp == empty_fp == blank_fp
    assert compute_similarities(spark, [(null_fp, empty_fp)]) == [1]
    assert set(
        compute_similarities(spark, list(combinations([null_fp, *other_fps], 2)))
    ) == {0}


def test_similarity_ignores_subsets_empty_in_both_texts(spark):
    pairs = [("A:B::D:", "A:X:::"), ("A::", "B::"), ("A", None)]
    assert compute_similarities(spark, pairs) == [1 / 3, 0, None]


def test_deduplicates_rows_with_arbitrary_key_column_names(spark):
    docs = create_small_df(
        spark, [(None, "a"), (1, "b"), (1, "b")], "doc_id bigint, text string"
    )
    docs = with_clashing_columns(docs, "fingerprint")
    actual = fingerprint_texts(docs, Lexicon.of(docs), keys=["doc_id", "term"])
    assert [row[:2] for row in rows_of(actual)] == [(None, "mine"), (1, "mine")]


def test_empty_input_returns_no_rows(spark):
    assert compute_fingerprints(spark, []) == []
