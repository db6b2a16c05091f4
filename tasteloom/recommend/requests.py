"""Serve raw recommendation requests: ``-i <user>`` for items, ``-u <item>`` for users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline_outer,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from tasteloom.functions.parsing import parse_id, strip_padding
from tasteloom.models.factors import FactorModel
from tasteloom.operators.search import Ranking, top_matches
from tasteloom.operators.skew import ROW_OVERHEAD_BYTES, lookup_join
from tasteloom.operators.vector_table import VectorTable
from tasteloom.recommend.lists import DEFAULT_TOP_K
from tasteloom.session import materialize

# Each flag refers to the entity to return, not the entity whose id is supplied.
ITEMS_FOR_USER_FLAG = "-i"
USERS_FOR_ITEM_FLAG = "-u"


def answer_requests(
    model: FactorModel, requests: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Parse, deduplicate and answer requests given as ``request_id``, ``mode_flag`` and ``raw_id``.

    A successful request returns rows with ``status`` ok, ranked from 1. Any other returns one row
    with rank 0 and status bad_mode, bad_id or unknown_id. Recommendations for an id are computed
    once, however many requests reference it.
    """
    parsed = materialize(_parse_requests(requests, model.users.id_type))
    is_valid = col("mode").isNotNull() & col("id").isNotNull()
    match_lists, n_bytes = _find_request_matches(
        model, parsed.filter(is_valid).select("mode", "id").distinct(), k
    )
    with_matches = lookup_join(
        parsed.filter(is_valid), match_lists, ["mode", "id"], "left", n_bytes
    )

    status = (
        when(col("mode").isNull(), "bad_mode")
        .when(col("id").isNull(), "bad_id")
        .when(col("matches").isNull(), "unknown_id")
        .otherwise("ok")
    )
    responses = (
        with_matches.unionByName(parsed.filter(~is_valid), allowMissingColumns=True)
        .select(
            "request_id", "mode", "id", status.alias("status"), inline_outer("matches")
        )
        .filter((col("status") != "ok") | col("match_rank").isNotNull())
    )
    query_id = when(col("status") == "ok", col("id"))
    is_items_request = col("mode") == ITEMS_FOR_USER_FLAG
    return responses.select(
        "request_id",
        zeroifnull("match_rank").alias("rec_rank"),
        "status",
        when(is_items_request, query_id).otherwise(col("match_id")).alias("user_id"),
        when(is_items_request, col("match_id")).otherwise(query_id).alias("item_id"),
        "score",
    )


def _parse_requests(requests: DataFrame, id_type: str) -> DataFrame:
    """Parse ``mode`` and ``id``, setting each to null if invalid. String ids are left unchanged."""
    flag = lower(strip_padding(col("mode_flag")))
    numeric_id = parse_id(strip_padding(col("raw_id"))).cast("long")
    return requests.select(
        "request_id",
        when(flag.isin(ITEMS_FOR_USER_FLAG, USERS_FOR_ITEM_FLAG), flag).alias("mode"),
        (col("raw_id") if id_type == "string" else numeric_id).alias("id"),
    ).distinct()


def _find_request_matches(
    model: FactorModel, request_keys: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return ``matches`` for each requested mode and id with a vector, and a size bound in bytes."""
    tables_by_mode = {
        ITEMS_FOR_USER_FLAG: (model.users, model.items),
        USERS_FOR_ITEM_FLAG: (model.items, model.users),
    }
    users, items = (
        source.rows.withColumn("mode", lit(mode))
        for mode, (source, _) in tables_by_mode.items()
    )
    known = materialize(
        users.union(items).join(request_keys, ["mode", "id"], "left_semi")
    )
    counts = dict(known.groupBy("mode").count().collect())

    # Known ids with no candidates get an empty list, which distinguishes them from unknown ids.
    entries = known.select("mode", "id")
    for mode, (source, target) in tables_by_mode.items():
        query_rows = known.filter(col("mode") == mode).select("id", "features")
        queries = VectorTable(
            query_rows, source.rank, counts.get(mode, 0), source.id_bytes
        )
        matches = top_matches(queries, target, Ranking(k)).select(
            lit(mode).alias("mode"),
            col("query_id").alias("id"),
            struct("match_rank", "match_id", "score").alias("match"),
        )
        entries = entries.unionByName(matches, allowMissingColumns=True)
    match_bytes = ROW_OVERHEAD_BYTES + max(model.users.id_bytes, model.items.id_bytes)
    match_lists = entries.groupBy("mode", "id").agg(
        collect_list("match").alias("matches")
    )
    return match_lists, sum(counts.values()) * (k + 2) * match_bytes
