"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kolcz et al. 2004).

Each text is reduced to its distinct mid-IDF terms, which excludes both common words and typos.
The terms are hashed under several random subsets of the lexicon, so some hashes survive an edit.
Uses only built-in Spark SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    equal_null,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tasteloom.operators.skew import lookup_join, estimate_table_bytes
from tasteloom.session import materialize

# Number of times the lexicon is randomly halved for each subset. Only subsets containing one or two
# of a text's terms survive a heavy edit, so there are several such subsets for every text length.
# Subsets in a family are sampled from its first subset, to avoid scanning all terms for each one.
HALVINGS = ((0,), (1,), (2,), *[(3, 4, 5, 6, 7, 8, 9, 10)] * 6)

# A smaller fraction of a text's terms is not representative: it may consist only of edited terms.
_MIN_SHARE = 0.2

_SEPARATOR = ":"


@dataclass(frozen=True)
class Lexicon:
    """The terms used for fingerprinting, stored as 64-bit hashes in a ``term`` column."""

    terms: DataFrame
    n_bytes: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_idf: float = math.log(10),
        max_idf: float = math.log(2000),
    ) -> Lexicon:
        """Build a lexicon of the ``text`` terms whose IDF, ``ln(rows / rows with term)``, is in range.

        All rows are counted, including nulls and duplicates, but a term that is too common only due
        to large duplicate groups is kept. Terms that occur in a single row are dropped. The lexicon
        size is at most ``exp(max_idf)`` times the mean number of distinct terms per text.
        """
        n_docs = docs.count()
        doc_freqs = (
            docs.select(explode(_term_hashes("text")).alias("term"))
            .groupBy("term")
            .count()
        )
        idf = log(n_docs / col("count"))
        frequent = materialize(doc_freqs.filter((idf <= max_idf) & (col("count") > 1)))
        inflated = _terms_inflated_by_duplicates(
            docs, n_docs, frequent.filter(idf < min_idf), min_idf
        )
        terms = materialize(
            frequent.filter(idf >= min_idf).select("term").union(inflated)
        )
        return cls(terms, estimate_table_bytes(terms))


def fingerprint_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: Sequence[str] = ("doc_id",),
    halvings: Sequence[Sequence[int]] = HALVINGS,
    min_terms: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of the whole ``text``, with one hash per lexicon subset.

    The hashes are colon-separated, and a hash is empty if the text has no terms in that subset.
    A text with fewer than ``min_terms`` lexicon terms, or with under a fifth of its terms in the
    lexicon, is prone to false matches, so its subsets are sampled from all its terms instead. Null
    text is treated as empty, and equal texts have equal fingerprints. Rows are deduplicated, and
    null keys are grouped like any other value. Other columns are ignored.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    doc_terms = docs.select(*keys, sort_array(_term_hashes("text"))).toDF(
        *key_aliases, "terms"
    )
    occurrences = doc_terms.withColumn("all_terms", xxhash64("terms")).select(
        *key_aliases, "all_terms", explode_outer("terms").alias("term")
    )
    lexicon_terms = lexicon.terms.withColumn("kept", col("term"))
    unmatched_term = when(col("kept").isNull(), col("term"))
    grouped = (
        lookup_join(occurrences, lexicon_terms, "term", "left", lexicon.n_bytes)
        .groupBy(*key_aliases, "all_terms")
        .agg(
            array_distinct(collect_list("kept")).alias("kept"),
            array_distinct(collect_list(unmatched_term)).alias("others"),
        )
    )
    combined_terms = concat("kept", "others")
    has_coverage = size("kept") >= greatest(
        lit(min_terms), _MIN_SHARE * size(combined_terms)
    )
    terms = sort_array(when(has_coverage, col("kept")).otherwise(combined_terms))
    selected_terms = grouped.select(*key_aliases, terms.alias("terms"))
    rng = random.Random(seed)
    masks = [_family_masks(family, rng) for family in halvings]
    hashes = array_join(_subset_hashes("terms", masks), _SEPARATOR, "")
    return selected_terms.select(*key_aliases, hashes).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes, ignoring subsets that are empty in both fingerprints."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda a, b: when((a != "") | (b != ""), a == b),
    )
    n_matches = size(F.filter(matches, lambda is_match: is_match))
    similarity = try_divide(n_matches, size(array_compact(matches)))
    return when(equal_null(left, right), 1.0).otherwise(similarity)


def _term_hashes(text_column: str) -> Column:
    """Tokenize into lowercase alphanumeric terms and return their distinct hashes."""
    words = regexp_extract_all(
        lower(coalesce(text_column, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _terms_inflated_by_duplicates(
    docs: DataFrame, n_docs: int, common_terms: DataFrame, min_idf: float
) -> DataFrame:
    """Return the common terms that reach ``min_idf`` when all large duplicate groups count as one row.

    Such a group makes its own terms common, so its members are detected as texts with few other terms.
    The number of common terms is at most ``exp(min_idf)`` times the mean number of terms per text.
    """
    shared_terms = array_intersect(
        "terms", common_terms.agg(collect_list("term")).scalar()
    )
    is_duplicate = size("shared") > (1 - _MIN_SHARE) * size("terms")
    duplicate_counts = materialize(
        docs.select(_term_hashes("text").alias("terms"))
        .withColumn("shared", shared_terms)
        .select(posexplode(when(is_duplicate, col("shared"))).alias("place", "term"))
        .groupBy("term")
        .agg(count("*").alias("n_copies"), count_if(col("place") == 0).alias("n_first"))
    )
    n_deduplicated = (
        n_docs - (duplicate_counts.agg(F.sum("n_first")).first()[0] or 0) + 1
    )
    idf = log(n_deduplicated / (col("count") - col("n_copies") + 1))
    return (
        common_terms.join(duplicate_counts, "term")
        .filter(idf >= min_idf)
        .select("term")
    )


def _family_masks(halvings: Sequence[int], rng: random.Random) -> list[int]:
    """Generate a random bitmask for each bit count in ``halvings``, all including the first's bits."""
    shared_bits = rng.sample(range(63), halvings[0])
    other_bits = [bit for bit in range(63) if bit not in shared_bits]
    return [
        sum(
            1 << bit
            for bit in shared_bits + rng.sample(other_bits, n_bits - len(shared_bits))
        )
        for n_bits in halvings
    ]


def _subset_hashes(terms_column: str, masks: list[list[int]]) -> Column:
    """For each mask, hash the sorted terms with none of its bits set. An empty subset gives null.

    The first hash keeps all 64 bits so it can serve as a corpus-wide key. The others are only
    compared pairwise, so they are truncated to 32 bits.
    """
    empty_hash = xxhash64(array().cast("array<bigint>"))

    def filter_by_mask(terms: Column | str, mask: Column) -> Column:
        return F.filter(terms, lambda term: term.bitwiseAND(mask) == 0)

    def hash_subsets(terms: Column, family: Column) -> Column:
        return transform(family, lambda mask: xxhash64(filter_by_mask(terms, mask)))

    def format_hash(value: Column, index: Column) -> Column:
        truncated = when(index == 0, value).otherwise(shiftrightunsigned(value, 32))
        return when(value != empty_hash, F.hex(truncated))

    families = lit(masks).cast("array<array<bigint>>")
    family_terms = transform(
        families, lambda family: filter_by_mask(terms_column, family[0])
    )
    return transform(
        flatten(zip_with(family_terms, families, hash_subsets)), format_hash
    )
