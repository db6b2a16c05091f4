"""Item-based collaborative filtering on the rating matrix (Sarwar et al. 2001).

Both public functions expect ``ratings`` to have one row per user-item pair.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tasteloom.functions.vectors import TIE_DECIMALS, tie_key
from tasteloom.kernels.co_ratings import compare_tile
from tasteloom.limits import Limits
from tasteloom.operators.groups import apply_to_tiles
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.ratings import PAIR_KEYS
from tasteloom.operators.row_blocks import BLOCK_COLUMN, RowBlocks
from tasteloom.operators.search import Ranking
from tasteloom.operators.skew import KeyProfile, lookup_join, estimate_table_bytes
from tasteloom.operators.vector_table import get_column_type
from tasteloom.recommend.lists import DEFAULT_TOP_K
from tasteloom.session import materialize

# Approximate number of products a tile can sum in the time it takes to shuffle one row.
_PRODUCTS_PER_ROW = 20

# Tiles store ratings as packed arrays, so a block can hold this multiple of the usual rows per task.
_PACKING_FACTOR = 4

# Each rating explodes into many score contributions, so divide the rows per task by this factor.
_VOTING_COST = 4


def find_item_neighbors(
    ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
    min_common: int = 3,
    n_blocks: int | None = None,
) -> DataFrame:
    """Find each item's exact nearest neighbors by the cosine similarity of their rating vectors.

    A neighbor needs a positive similarity and at least ``min_common`` common raters. The rating
    matrix is multiplied with itself in tiles, one per unordered pair of item blocks. Each tile
    receives one packed row per user and block, sums the products in memory, and emits the top ``k``
    for the items in both blocks. ``n_blocks`` is estimated from the data if not given.
    """
    ranking = Ranking(k, TIE_DECIMALS)
    id_type = get_column_type(ratings, "item_id")
    baskets, block_stats, n_blocks = _partition_into_blocks(
        ratings, min_common, n_blocks
    )

    def process_tile(tile_baskets: pa.Table, tile_stats: pa.Table) -> pa.Table:
        return compare_tile(tile_baskets, tile_stats, ranking, min_common)

    all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
    partial_sums = apply_to_tiles(
        _assign_tiles(_with_partner_blocks(baskets)),
        _assign_tiles(block_stats.withColumn("partner", all_blocks)),
        ["low", "high"],
        min(math.comb(n_blocks + 1, 2), Limits.of(ratings.sparkSession).max_tasks),
        process_tile,
        f"item_id {id_type}, neighbor_id {id_type}, dot double, n_common bigint, "
        "aside_dot double, aside_common bigint, scale double",
    )
    pairs = partial_sums.groupBy("item_id", "neighbor_id").agg(
        ((F.sum("dot") + F.max("aside_dot")) / F.max("scale")).alias("similarity"),
        (F.sum("n_common") + F.max("aside_common")).alias("n_common"),
    )
    neighbors = pairs.filter((col("n_common") >= min_common) & (col("similarity") > 0))
    order = [tie_key("similarity").desc(), "neighbor_id"]
    return top_k_per_group(neighbors, ["item_id"], order, k, "sim_rank").select(
        "item_id", "sim_rank", "neighbor_id", "similarity", "n_common"
    )


def recommend_by_neighbors(
    ratings: DataFrame, neighbors: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top unrated items by rating times similarity, summed over rated items.

    If no user is a hot key, neighbor lists are joined to ratings partitioned by user, which avoids
    shuffling the score contributions.
    """
    neighbor_lists = neighbors.groupBy("item_id").agg(
        collect_list(struct("neighbor_id", "similarity")).alias("neighbors")
    )
    ratings = ratings.select(*PAIR_KEYS, "rating")
    profile = KeyProfile(ratings, "user_id")
    if profile.hot is None:
        block_rows = math.ceil(Limits.of(ratings.sparkSession).task_rows / _VOTING_COST)
        blocks = RowBlocks(ratings, profile, block_rows)
        user_keys = [BLOCK_COLUMN, "user_id"]
        rated = blocks.join(blocks.rows, neighbor_lists, "item_id", "left")
    else:
        rated = lookup_join(ratings, neighbor_lists, "item_id", "left")
        user_keys = ["user_id"]
    # Position 0 marks the rated item for exclusion; the other entries score its neighbors.
    self_entry = array(
        struct(col("item_id").alias("neighbor_id"), lit(0.0).alias("similarity"))
    )
    entries = posexplode(coalesce(concat(self_entry, "neighbors"), self_entry)).alias(
        "place", "entry"
    )
    weighted_rating = col("rating") * col("entry.similarity")
    candidates = (
        rated.select(*user_keys, "rating", entries)
        .groupBy(*user_keys, col("entry.neighbor_id").alias("item_id"))
        .agg(
            F.sum(weighted_rating).alias("score"),
            bool_or(col("place") == 0).alias("is_rated"),
        )
        .filter(~col("is_rated"))
    )
    order = [tie_key("score").desc(), "item_id"]
    top_k = top_k_per_group(candidates, user_keys, order, k, "rec_rank")
    return top_k.select("user_id", "rec_rank", "item_id", "score")


def _partition_into_blocks(
    ratings: DataFrame, min_common: int, n_blocks: int | None
) -> tuple[DataFrame, DataFrame, int]:
    """Return rating baskets per user and ``block``, item statistics per block, and the block count.

    The ``min_common - 1`` most active users are excluded from the baskets. Every neighbor pair has
    at least one other common rater, so their ratings are stored with the item statistics and only
    added to pairs found without them. Hot items are salted by user across several blocks.
    """
    limits = Limits.of(ratings.sparkSession)
    user_counts = materialize(ratings.groupBy("user_id").agg(count("*").alias("n")))
    top_users = [
        row.user_id
        for row in user_counts.orderBy(desc("n"), "user_id").take(min_common - 1)
    ]
    is_regular_user = ~col("user_id").isin(top_users)
    n_blocks = n_blocks or _estimate_block_count(
        user_counts.filter(is_regular_user), limits
    )

    top_user_ratings = [
        F.max(when(col("user_id") == user, col("rating"))) for user in top_users
    ]
    items = materialize(
        ratings.groupBy("item_id")
        .agg(
            count("*").alias("n_raters"),
            sqrt(F.sum(F.pow("rating", 2))).alias("norm"),
            array(*top_user_ratings).cast("array<double>").alias("set_aside"),
        )
        .filter((col("n_raters") >= min_common) & (col("norm") > 0))
    )
    n_salts = ceil(col("n_raters") / limits.task_rows)
    salt_counts = items.select("item_id", n_salts.alias("n_pieces"))
    salt = pmod(xxhash64("user_id"), "n_pieces")
    baskets = (
        lookup_join(
            ratings.filter(is_regular_user),
            salt_counts,
            "item_id",
            table_bytes=estimate_table_bytes(salt_counts),
        )
        .groupBy("user_id", _assign_block(salt, n_blocks))
        .agg(collect_list(struct("item_id", "rating")).alias("entries"))
        .select("user_id", "block", "entries.item_id", "entries.rating")
    )
    item_stats = struct("item_id", "norm", "set_aside", (n_salts > 1).alias("is_split"))
    block_stats = (
        items.withColumn("piece", explode(sequence(lit(0).cast("long"), n_salts - 1)))
        .groupBy(_assign_block(col("piece"), n_blocks))
        .agg(collect_list(item_stats).alias("items"))
    )
    return materialize(baskets), block_stats, n_blocks


def _assign_block(piece: Column, n_blocks: int) -> Column:
    return pmod(xxhash64("item_id", piece), lit(n_blocks)).cast("int").alias("block")


def _estimate_block_count(user_counts: DataFrame, limits: Limits) -> int:
    """Estimate the number of blocks needed for a tile's rows and computation to fit one task."""
    n_rows, n_products = (
        user_counts.agg(F.sum("n"), F.sum(F.pow("n", 2))).fillna(0).first()
    )
    block_rows = _PACKING_FACTOR * limits.task_rows
    # A tile's row count is bounded by both the rows in its blocks and its number of products.
    blocks_for_rows = min(n_rows / block_rows, math.sqrt(n_products / block_rows))
    blocks_for_compute = math.sqrt(
        2 * limits.tasks_for(math.ceil(n_products / _PRODUCTS_PER_ROW))
    )
    return math.ceil(max(blocks_for_rows, blocks_for_compute))


def _with_partner_blocks(baskets: DataFrame) -> DataFrame:
    """Replicate each basket for every ``partner`` block in which its user rated another item."""
    user_blocks = baskets.groupBy("user_id").agg(collect_list("block").alias("partner"))
    return (
        lookup_join(baskets, user_blocks, "user_id")
        .withColumn("partner", explode("partner"))
        .filter((col("partner") != col("block")) | (size("item_id") > 1))
    )


def _assign_tiles(rows: DataFrame) -> DataFrame:
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return rows.withColumns(tile_keys).drop("partner")
