"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Count shingle frequencies and prune documents with too many unique shingles to have a match.
2. Deduplicate the remaining shingle sets and partition them into groups of similar sets. Each group
   stores the union of its tokens.
3. Generate candidate group pairs from the matrix rows of the rarest tokens.
4. A member's overlap with a candidate group's union is an upper bound on its overlap with any set
   in that group, so only members that pass this bound are compared with the group's sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tasteloom.limits import Limits
from tasteloom.llm.columns import row_as_struct
from tasteloom.llm.kernels.shingles import (
    LEVELS_SCHEMA,
    SETS_SCHEMA,
    COUNTS_SCHEMA,
    ShingleCounter,
)
from tasteloom.llm.kernels.token_groups import (
    GROUPS_SCHEMA,
    LINKS_SCHEMA,
    build_groups,
    visit_groups,
)
from tasteloom.llm.kernels.words import ROW_WEIGHT
from tasteloom.operators.components import connected_components
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.skew import lookup_join, estimate_table_bytes
from tasteloom.session import materialize

_BLOCKS_PER_BUCKET = 2


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text with fewer than ``width`` words is a single shingle; null or blank text matches nothing.
    Rows with the same integer ``doc_id`` are deduplicated, keeping the text that sorts first.
    Rows with a null id and any other columns are ignored. Empty input gives empty output.

    The size settings affect only partitioning, never the result. Texts are shingled in blocks of
    about ``block_bytes``. A group is split into shards of about ``group_sets`` sets or
    ``group_tokens`` tokens, and is oversized if it has more than ``crowd_shards`` shards.
    """

    width: int = 5
    threshold: float = 0.8
    block_bytes: int = 2**22
    group_sets: int = 1024
    group_tokens: int = 2**19
    crowd_shards: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("Need a positive width and a threshold in (0, 1]")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, its component's lowest id.

        An oversized group of near duplicates is first compared only with its own first shard, which
        connects most of it. The remaining members are then compared with all others, so the
        components are exact without comparing members that are already connected.

        ``count_links`` adds ``n_links``, the number of other directly linked documents. This needs
        all pairwise comparisons within oversized groups, though exact duplicates are still skipped.
        """
        shingle_sets = _materialize(self._census(docs))
        matrix = _TokenGroupMatrix(self, shingle_sets)
        links = matrix.first_links(exhaustive=count_links)
        labels = _find_components(links)
        if not count_links and matrix.has_crowds():
            labels = _find_components(links.union(matrix.remaining_links(labels)))

        unique_sets = matrix.distinct.join(labels, "doc_id", "left")
        output_columns = {"component_id": coalesce("component_id", "doc_id")}
        if count_links:
            link_counts = links.groupBy("doc_id").agg(
                F.sum("n_links").alias("n_others")
            )
            n_links = zeroifnull("n_others") + col("copies") - 1
            unique_sets = unique_sets.join(link_counts, "doc_id", "left").withColumn(
                "n_links", n_links
            )
            output_columns["n_links"] = zeroifnull("n_links")
        by_digest = unique_sets.withColumns(output_columns).select(
            "digest", *output_columns
        )
        members = shingle_sets.select("doc_id", "n_shingles", "digest")
        labelled = lookup_join(members, by_digest, "digest", "left").withColumns(
            output_columns
        )
        return labelled.select("doc_id", "n_shingles", *output_columns)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component, the one with the lowest id, with all its columns."""
        canonical_docs = self.components(docs).where(
            col("doc_id") == col("component_id")
        )
        wrapped = docs.select("doc_id", row_as_struct(docs, without=[]).alias("row"))
        matched = wrapped.join(canonical_docs.select("doc_id"), "doc_id", "left_semi")
        deduplicated = top_k_per_group(
            matched, ["doc_id"], [asc_nulls_last("row.text")], 1, "repeat"
        )
        return deduplicated.select("row.*")

    def _census(self, docs: DataFrame) -> DataFrame:
        """Count shingles and build the shingle sets. Both steps reuse one shuffle of the texts."""
        texts = docs.where(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"), "text"
        )
        total_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + ROW_WEIGHT)
        n_blocks = math.ceil(
            (texts.agg(total_bytes).first()[0] or 1) / self.block_bytes
        )
        counter = ShingleCounter(
            self.width, self.ratio, math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
        )
        blocks = texts.withColumn(
            "block", _hash_partition_id(lit(n_blocks)).cast("int")
        )
        levels = (
            blocks.groupBy("block")
            .applyInArrow(
                lambda table: counter.tally(table), from_arrow_schema(COUNTS_SCHEMA)
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda table: counter.total(table), from_arrow_schema(LEVELS_SCHEMA)
            )
        )
        cogrouped = blocks.groupBy("block").cogroup(levels.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda a, b: counter.describe(a, b), from_arrow_schema(SETS_SCHEMA)
        )


class _TokenGroupMatrix:
    """The ``distinct`` shingle sets that remain after pruning, grouped by ``anchor``.

    A layout table gives each group's ``n_shards``. The first ``n_open`` shards are compared with all
    shards of their candidate groups. The other shards are treated as part of the component ``core``
    and are not compared with shards of the same core.
    """

    def __init__(self, join: JaccardJoin, shingle_sets: DataFrame):
        self._join = join
        self._holders = shingle_sets.where(col("tokens").isNotNull())
        self.distinct = materialize(
            shingle_sets.where(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                *(
                    F.max(name).alias(name)
                    for name in ("n_shingles", "anchor", "least_level")
                ),
            )
        )
        # The set with the fewest rare tokens is most likely the original the others derive from.
        original_id = max_by("doc_id", "least_level").alias("original")
        size_aggs = [
            count("*").alias("n_sets"),
            self._n_shards(lit(True)).alias("n_shards"),
        ]
        self._groups = materialize(
            self.distinct.groupBy("anchor").agg(original_id, *size_aggs)
        )
        self._is_crowd = col("n_shards") > join.crowd_shards

    def has_crowds(self) -> bool:
        return not self._groups.where(self._is_crowd).isEmpty()

    def first_links(self, exhaustive: bool) -> DataFrame:
        """Find links. Unless ``exhaustive``, skip pairs of non-first shards of oversized groups."""
        n_open = when(self._is_crowd & ~lit(exhaustive), 1).otherwise(col("n_shards"))
        layout = self._groups.withColumns({"n_open": n_open, "core": lit(0)})
        is_original = col("doc_id") == col("original")
        shard = when(is_original, 0).otherwise(_hash_partition_id(col("n_shards")))
        return self._links(self.distinct, layout, shard)

    def remaining_links(self, labels: DataFrame) -> DataFrame:
        """Find the links among oversized groups that could still merge components in ``labels``."""
        oversized_groups = self._groups.where(self._is_crowd).select("anchor")
        candidates = lookup_join(self.distinct, oversized_groups, "anchor")
        component_id = coalesce("component_id", "doc_id")
        labelled = materialize(
            candidates.join(labels, "doc_id", "left").withColumn("own", component_id)
        )
        component_sizes = labelled.groupBy("anchor", "own").count()
        core_ids = component_sizes.groupBy("anchor").agg(
            max_by("own", "count").alias("core")
        )
        members = lookup_join(labelled, core_ids, "anchor")
        is_non_core = col("own") != col("core")
        layout = members.groupBy("anchor", "core").agg(
            self._n_shards(is_non_core).alias("n_open"),
            (self._n_shards(is_non_core) + self._n_shards(~is_non_core)).alias(
                "n_shards"
            ),
        )
        core_shard = col("n_open") + _hash_partition_id(col("n_shards") - col("n_open"))
        shard = when(is_non_core, _hash_partition_id(col("n_open"))).otherwise(
            core_shard
        )
        return self._links(labelled, materialize(layout), shard)

    def _n_shards(self, condition: Column) -> Column:
        by_sets = count_if(condition) / self._join.group_sets
        by_tokens = F.sum(when(condition, col("n_shingles"))) / self._join.group_tokens
        return ceil(greatest(by_sets, by_tokens))

    def _links(self, members: DataFrame, layout: DataFrame, shard: Column) -> DataFrame:
        """Build each shard's column of the matrix, then compare the candidate shard pairs."""
        with_layout = lookup_join(
            members, layout, "anchor", table_bytes=estimate_table_bytes(layout)
        )
        shards = _materialize(
            with_layout.select(
                "doc_id", "n_shingles", "copies", "anchor", shard.alias("shard")
            )
            .join(self._holders.select("doc_id", "tokens"), "doc_id")
            .repartition("anchor", "shard")
            .sortWithinPartitions("anchor", "shard")
            .mapInArrow(build_groups, from_arrow_schema(GROUPS_SCHEMA))
        )
        layout = layout.select("anchor", "n_shards", "n_open", "core")
        target_layout = layout.toDF(*(f"target_{name}" for name in layout.columns))
        start = when(col("anchor") == col("target_anchor"), col("shard")).otherwise(0)
        in_core = (col("shard") >= col("n_open")) & (col("core") == col("target_core"))
        end = when(in_core, col("target_n_open")).otherwise(col("target_n_shards"))
        target_keys = ["target_anchor", "target_shard"]
        return materialize(
            self._candidate_groups()
            .join(target_layout, "target_anchor")
            .join(layout, "anchor")
            .withColumn("shard", explode(sequence(lit(0), col("n_shards") - 1)))
            .where(start < end)
            .join(shards.toDF("anchor", "shard", "queries"), ["anchor", "shard"])
            .withColumn("target_shard", explode(sequence(start, end - 1)))
            .join(shards.toDF(*target_keys, "target"), target_keys)
            # Shard pairs within one huge group are small in bytes but expensive to compare.
            .repartition(
                Limits.of(layout.sparkSession).max_tasks,
                "anchor",
                "shard",
                *target_keys,
            )
            .select("queries", "target")
            .mapInArrow(
                partial(visit_groups, self._join.ratio), from_arrow_schema(LINKS_SCHEMA)
            )
            # Rebalance to avoid writing a tiny file from each of those many tasks.
            .hint("rebalance")
        )

    def _candidate_groups(self) -> DataFrame:
        """Return group pairs that share a probe token, plus self-pairs for groups with several sets.

        Near duplicates share an anchor, so any number of them needs only one index entry per token.
        """
        probe = explode(F.slice("tokens", 1, col("n_probes"))).alias("token")
        token_index = self._holders.select(probe, "anchor").distinct()
        return (
            token_index.join(token_index.toDF("token", "target_anchor"), "token")
            .where(col("anchor") < col("target_anchor"))
            .select("anchor", "target_anchor")
            .distinct()
            .union(self._groups.where(col("n_sets") > 1).select("anchor", "anchor"))
        )


def _find_components(links: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` that has a link."""
    edges = links.where(col("doc_id") != col("root")).select("doc_id", "root")
    labels = materialize(connected_components(edges.toDF("source", "target")))
    min_ids = labels.groupBy("root").agg(F.min("node").alias("component_id"))
    return lookup_join(labels, min_ids, "root").select(
        col("node").alias("doc_id"), "component_id"
    )


def _hash_partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_partitions)


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files without waiting for garbage collection."""
    materialized = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return materialized
