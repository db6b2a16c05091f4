"""Test URL rules and character Markov models against reference results. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import lit, pmod, regexp_replace, xxhash64

from tasteloom.llm.queries import URL_RULES
from tasteloom.llm.urls import ALLOW, BLOCK, Rule, apply_rules, classify_urls
from tasteloom.session import create_small_df
from tests.llm.support import (
    collect_sorted,
    keeps_clashing_columns,
    with_clashing_columns,
)

URL_PARSE_CASES = {
    "https://A.Example.COM/en/X?q=/1#f": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://com/": ("com", "/", "com/", ALLOW),
    "http://example.com": ("example.com", "", None, None),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "x://É.net/fr/a\nb://c.com/": ("É.net", "/fr/a\nb://c.com/", "net/fr/", BLOCK),
    "http://a.net/es": ("a.net", "/es", None, None),
    ":///en/": ("", "/en/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}

TOPIC_RULES = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
TOPICS = {
    ALLOW: ["news", "science", "garden", "history"],
    BLOCK: ["casino", "pills", "jackpot"],
}


def make_pages_df(spark, urls):
    return create_small_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def generate_topic_urls(
    rng: Random, verdict: str, domain: str, count: int
) -> list[str]:
    topic_samples = (rng.choices(TOPICS[verdict], k=3) for _ in range(count))
    return [
        f"http://{a}.{domain}/{b}-{c}/{rng.randrange(10 ** len(a))}"
        for a, b, c in topic_samples
    ]


def markov_log_likelihood(
    train_urls: set[str], normalized_url: str, order: int
) -> float:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "^" * order + text + "$"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for text in train_urls for ngram in extract_ngrams(text)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][symbol] += 1
    total = 0.0
    for context, symbol in extract_ngrams(normalized_url):
        prob = 1 / 39
        for backoff in reversed(range(order + 1)):
            if counts := counts_by_context[context[backoff:]]:
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(normalized_url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    rows = apply_rules(make_pages_df(spark, URL_PARSE_CASES), URL_RULES).collect()
    assert {row.url: row[2:] for row in rows} == URL_PARSE_CASES


def test_unmatched_urls_are_classified_by_markov_models(spark, either_way):
    rng = Random(5)
    train_urls = generate_topic_urls(
        rng, ALLOW, "good.test", 150
    ) + generate_topic_urls(rng, BLOCK, "bad.test", 90)
    unmatched_urls = generate_topic_urls(
        rng, ALLOW, "new.test", 20
    ) + generate_topic_urls(rng, BLOCK, "new.test", 20)
    fold = pmod(xxhash64(regexp_replace("url", "[0-9]", "0")), lit(5))
    predictions = classify_urls(
        make_pages_df(spark, unmatched_urls + train_urls), TOPIC_RULES
    )
    predictions = collect_sorted(predictions.withColumn("fold", fold), "page_id")
    assert [row.verdict for row in predictions[:40]] == [ALLOW] * 20 + [BLOCK] * 20
    assert all(
        row.rule is None and 0 <= row.block_chance <= 1 for row in predictions[:40]
    )

    normalized_rows = [(re.sub("[0-9]", "0", row.url), row) for row in predictions]
    allowed, blocked = (
        {
            url
            for url, row in normalized_rows
            if row.rule and row.fold and row.verdict == verdict
        }
        for verdict in (ALLOW, BLOCK)
    )
    for url, row in normalized_rows[::20]:
        allow_loglik, block_loglik = (
            markov_log_likelihood(urls, url, 3) for urls in (allowed, blocked)
        )
        expected_log_ratio = block_loglik - allow_loglik
        assert row.log_ratio == pytest.approx(expected_log_ratio)


def test_edge_case_urls_are_all_allowed_without_block_examples(spark):
    urls = [*URL_PARSE_CASES, "http://a.org/" + "long😀" * 20_000]
    pages = with_clashing_columns(
        make_pages_df(spark, urls), "host", "verdict", "log_ratio", "allow"
    )
    predictions = collect_sorted(
        classify_urls(pages.union(pages), [Rule(ALLOW, "com")]), "page_id"
    )
    assert [row.url for row in predictions[::2]] == urls
    assert predictions[::2] == predictions[1::2]
    assert {(row.verdict, row.block_chance, row.allow) for row in predictions} == {
        (ALLOW, None, "mine")
    }
    assert all(
        keeps_clashing_columns(row) and math.isfinite(row.log_ratio)
        for row in predictions
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(make_pages_df(spark, []), []).isEmpty()
