"""Approximate nearest neighbor search by inner product, using LSH collision counting.

Each vector is indexed in one shard of bounded size, and each query block searches every shard.
Both sides are hash-partitioned by id, so that many copies of one vector do not skew a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tasteloom.kernels.arrays import VectorBlock, as_array
from tasteloom.llm.kernels.collisions import CollisionIndex, LshParams
from tasteloom.operators.ordering import top_k_per_group

_MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    lsh_params: LshParams = LshParams(),
    shard_numbers: int = 2**19,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, ties go to the lower id, and a query's own id is excluded.
    Each true neighbor is found with at least the probability given by ``lsh_params``, regardless of
    the data. Each shard or block holds about ``shard_numbers`` vector components.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, keeping the smallest vector in sort order. A query with no candidates produces no rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    n_blocks, n_shards = (
        _num_partitions(df, shard_numbers) for df in (queries, vectors)
    )
    query_df = _deduplicate_vectors(queries).withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(n_shards),
        }
    )
    index_df = _deduplicate_vectors(vectors).withColumns(
        {
            "block": _explode_partition_ids(n_blocks),
            "shard": _hash_partition_id(n_shards),
        }
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, lsh_params)

    group_keys = ("length", "block", "shard")
    matches_df = (
        query_df.groupBy(*group_keys)
        .cogroup(index_df.groupBy(*group_keys))
        .applyInArrow(search, from_arrow_schema(_MATCHES_SCHEMA))
        .select("query_id", inline(arrays_zip("vec_id", "score")))
        .where(col("vec_id") != col("query_id"))
    )
    top_k_df = top_k_per_group(
        matches_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.where(is_valid).select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("features")
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    deduplicated_df = df.groupBy("id").agg(F.min("features").alias("features"))
    return deduplicated_df.withColumn("length", size("features"))


def _num_partitions(df: DataFrame, partition_size: int) -> int:
    return math.ceil((df.agg(F.sum(size("features"))).first()[0] or 1) / partition_size)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, lsh_params: LshParams
) -> pa.Table:
    """Return up to ``k + 1`` matches per query, since one may be the query itself."""
    if not (len(block) and len(shard)):
        return _MATCHES_SCHEMA.empty_table()
    queries = VectorBlock(block)
    candidates = VectorBlock(shard)
    index = CollisionIndex(candidates.matrix.astype(np.float64), lsh_params)
    positions, scores = zip(*index.search(queries.matrix.astype(np.float64), k + 1))
    ids = as_array(candidates.ids)
    return pa.table(
        [queries.ids, [ids[indices] for indices in positions], list(scores)],
        schema=_MATCHES_SCHEMA,
    )
