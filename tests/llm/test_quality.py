"""Test the quadratic discriminant against its formula and on synthetic clean and corrupted text."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.llm.kernels.discriminant import Discriminant, moments_of
from tasteloom.llm.kernels.statistics import STATISTICS, compute_text_statistics
from tasteloom.llm.quality import fit_quality, filter_by_quality, score_quality
from tasteloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_clean_and_corrupted_texts(seed: int, count: int) -> list[str]:
    """Return clean prose at even indices and corrupted text at odd indices."""
    rng, texts = Random(seed), []
    for _ in range(count // 2):
        words = generate_words(rng, rng.randint(30, 200))
        corrupted = [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(words[:4] * 30),
        ]
        sentences = [
            " ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9)
        ]
        texts += [". ".join(sentences), rng.choice(corrupted)]
    return texts


@pytest.fixture(scope="module")
def model(spark) -> Discriminant:
    labels = [(n, 1 - n % 2) for n in range(200)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (999, 0),
    ]
    docs = with_clashing_columns(
        documents(spark, generate_clean_and_corrupted_texts(1, 200)), "quality"
    )
    return fit_quality(
        docs,
        with_clashing_columns(create_small_df(spark, labels, LABELS_SCHEMA), "text"),
    )


def test_text_statistics_match_hand_computed_values():
    texts = pa.array(["skipped", "Go go go go go!\nlong 12\nlong 12", None])[1:]
    stats, null_stats = (
        dict(zip(STATISTICS, row)) for row in compute_text_statistics(texts)
    )
    ratios = {
        "capitals": 1 / 31,
        "digits": 4 / 31,
        "symbols": 1 / 31,
        "sentence_marks": 0,
    }
    ratios |= {"short_words": 7 / 9, "stutters": 2 / 9, "repeated_words": 4 / 9}
    ratios |= {"repeated_triples": 0, "repeated_lines": 1 / 3}
    assert {name: math.sin(stats[name]) ** 2 for name in ratios} == pytest.approx(
        ratios
    )
    assert (stats["words"], stats["line_length"]) == pytest.approx(
        (math.log(10), math.log(4))
    )
    assert null_stats == dict.fromkeys(STATISTICS, 0) | {"brevity": 1}


def test_probabilities_match_regularized_gaussian_posterior():
    rng = np.random.default_rng(2)
    classes = [
        rng.normal(size=(n, 4)) @ rng.normal(size=(4, 4)) + n / 50 for n in (30, 70)
    ]
    points, densities = rng.normal(size=(20, 4)), []
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled = 0.3 * covariances[0] + 0.7 * covariances[1]
    target = np.diag(np.vstack(classes).var(0))
    for samples, covariance in zip(classes, covariances):
        shrunk_cov = 0.9 * (0.8 * covariance + 0.2 * pooled) + 0.1 * target
        centered = points - samples.mean(0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    fitted_model = Discriminant(
        np.array([*map(moments_of, classes)]), pooling=0.2, shrinkage=0.1
    )
    assert fitted_model.chance(points) == pytest.approx(densities[1] / sum(densities))


def test_filter_drops_held_out_corrupted_texts_even_with_clean_prefix(spark, model):
    texts = generate_clean_and_corrupted_texts(3, 60)
    texts.append(texts[0] + " SPAM!!" * 100_000)
    docs = with_clashing_columns(documents(spark, texts), "score", "predicted")
    assert collect_sorted(filter_by_quality(docs, model)) == collect_sorted(docs)[:-1:2]


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS), "score")
    scored = collect_sorted(score_quality(docs.union(docs), model))
    assert [row.score for row in scored[::2]] == pytest.approx(
        [row.score for row in scored[1::2]]
    )
    assert scored[0].score == pytest.approx(scored[2].score)
    for row in scored:
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.3)
        assert keeps_clashing_columns(row)


@pytest.mark.parametrize(
    ("n_good", "bound", "share"), [(0, 9, 0.5), (3, 9, 0.8), (3, 2, 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, n_good, bound, share):
    docs = documents(spark, "abc")
    labels = create_small_df(spark, [(n, 1) for n in range(n_good)], LABELS_SCHEMA)
    scored = score_quality(docs, fit_quality(docs, labels, max_examples=bound))
    assert [row.score for row in scored.collect()] == pytest.approx([share] * 3)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    fitted_model = fit_quality(
        empty_df, create_small_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert score_quality(empty_df, fitted_model).isEmpty()
