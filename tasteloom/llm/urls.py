"""Rule-based URL filtering, with character-level language models for unmatched URLs.

Uses only built-in Spark SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    inline,
    left,
    length,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    sort_array,
    struct,
    translate,
    try_divide,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from tasteloom.llm.columns import with_lookup
from tasteloom.operators.skew import lookup_join
from tasteloom.session import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Rule-labelled URLs are hashed into this many folds, one of which is held out for calibration.
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4

# Model alphabet: letters, 0 for any digit, URL punctuation, * for the rest, and the end marker.
_PUNCTUATION = "./?#=&%_:-"
_ALPHABET_SIZE = len(string.ascii_lowercase + "0" + _PUNCTUATION + "*$")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a host, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 3,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_chance`` per ``url``.

    The longest matching rule applies, with ties going to the earlier rule. One Markov model is
    trained on the distinct URLs that rules allow and another on those they block, using Witten-Bell
    smoothing over contexts of up to ``order`` characters. ``log_ratio`` is the URL's mean
    per-character log-likelihood ratio, and ``block_chance`` is the probability calibrated from it
    on held-out URLs. An unmatched URL is blocked if that probability exceeds ``block_threshold``.

    A URL that is null or lacks ``://`` gets an empty host and path and is scored as is, with null
    treated as empty. Unless the held-out set contains both verdicts, the probability is null and
    the models block nothing. Duplicate rows get identical results and count once in training.
    Existing columns with the output names are overwritten; all others are preserved.
    """
    labelled = apply_rules(pages, rules)
    normalized_url = _normalize_url(col("url"))
    is_held_out = pmod(xxhash64("spelling"), lit(_CALIBRATION_FOLDS)) == 0
    urls = materialize(
        labelled.groupBy(normalized_url.alias("spelling"))
        .agg(*(bool_or(col("verdict").eqNullSafe(v)).alias(v) for v in VERDICTS))
        .withColumns({"held_out": is_held_out, "url_key": _digest(col("spelling"))})
    )
    ngrams = urls.withColumn("ngram", explode(_ngrams(col("spelling"), order))).drop(
        "spelling"
    )
    scores = materialize(
        lookup_join(ngrams, _ngram_log_ratios(ngrams, order), "ngram")
        .groupBy("url_key", *VERDICTS, "held_out")
        .agg(avg("log_ratio").alias("log_ratio"))
    )
    block_prob = _calibrated_probability(scores.filter("held_out")).alias(
        "block_chance"
    )
    scored = with_lookup(
        labelled,
        _digest(normalized_url),
        scores.select("url_key", "log_ratio", block_prob),
    )
    predicted_verdict = when(col("block_chance") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased.
    The path runs from there to ``?``, ``#`` or the end.
    """
    url, pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host = _ascii_lower(regexp_extract(url, pattern, 1))
    path = regexp_extract(url, pattern, 2)
    rule_matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Map the URL onto the model alphabet, which bounds the size of the models."""
    folded = regexp_replace(_ascii_lower(coalesce(url, lit(""))), "[1-9]", "0")
    return regexp_replace(folded, f"[^a-z0{_PUNCTUATION}]", "*")


def _digest(normalized_url: Column) -> Column:
    """Hash a URL into a compact join key, so long URLs are not repeated on every n-gram row."""
    return unhex(sha2(normalized_url, 256))


def _ngrams(normalized_url: Column, order: int) -> Column:
    """Return one n-gram per character and the end marker, with ``order`` preceding characters."""
    padded = concat(lit("^" * order), normalized_url, lit("$"))
    return regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}}))"), 1)


def _ngram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the block/allow log-likelihood ratio of each distinct ``ngram``'s last character."""
    counts = ngrams.groupBy("ngram").agg(
        *(count_if(col(v) & ~col("held_out")).alias(v) for v in VERDICTS)
    )
    suffix_array = array(
        *(right("ngram", lit(depth + 1)) for depth in range(order + 1))
    )
    suffixes = materialize(counts).withColumn("suffix", explode(suffix_array))
    suffix_counts = suffixes.groupBy("suffix").agg(
        *(F.sum(v).alias(v) for v in VERDICTS)
    )
    # The collected list is bounded: a context has at most one successor per alphabet symbol.
    contexts = suffix_counts.groupBy(left("suffix", length("suffix") - 1)).agg(
        collect_list(struct("suffix", *VERDICTS)).alias("followers"),
        *(F.sum(v).alias(f"{v}_total") for v in VERDICTS),
        *(count_if(col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS),
    )
    stat_cols = [f"{v}_{name}" for v in VERDICTS for name in ("total", "kinds")]
    level = struct(length("suffix").alias("depth"), *VERDICTS, *stat_cols)
    return (
        suffixes.select("ngram", "suffix")
        .join(contexts.select(inline("followers"), *stat_cols), "suffix")
        .groupBy("ngram")
        .agg(sort_array(collect_list(level)).alias("levels"))
        .select(
            "ngram", log(_witten_bell(BLOCK) / _witten_bell(ALLOW)).alias("log_ratio")
        )
    )


def _witten_bell(verdict: str) -> Column:
    """Interpolate a probability from a uniform prior through successively longer seen contexts."""

    def interpolate(backoff_prob: Column, level: Column) -> Column:
        total = level[f"{verdict}_total"]
        n_types = level[f"{verdict}_kinds"]
        return coalesce(
            try_divide(level[verdict] + n_types * backoff_prob, total + n_types),
            backoff_prob,
        )

    return aggregate("levels", lit(1 / _ALPHABET_SIZE), interpolate)


def _calibrated_probability(held_out: DataFrame) -> Column:
    """Estimate P(block | ``log_ratio``), assuming Gaussian classes with a pooled variance."""
    ratios = [when(col(v), col("log_ratio")) for v in VERDICTS]
    moments = held_out.agg(*(struct(count(r), avg(r), var_pop(r)) for r in ratios))
    (n_allow, allow_mean, allow_variance), (n_block, block_mean, block_variance) = (
        moments.first()
    )
    if not (n_allow and n_block):
        return lit(None).cast("double")
    variance = (n_allow * allow_variance + n_block * block_variance) / (
        n_allow + n_block
    )
    slope = max(block_mean - allow_mean, 0) / max(variance, _MIN_VARIANCE)
    log_odds = slope * (col("log_ratio") - (allow_mean + block_mean) / 2)
    return 1 / (1 + exp(-log_odds - math.log(n_block / n_allow)))
