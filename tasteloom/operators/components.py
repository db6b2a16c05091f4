"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk 2018)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tasteloom.kernels.arrays import as_array, row_blocks
from tasteloom.kernels.components import label_components
from tasteloom.limits import Limits
from tasteloom.operators.skew import lookup_join
from tasteloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``source, target`` edge list with its component's ``root``.

    Each step contracts every block of edges independently, and local components that share a node
    form the next, smaller graph. Even a long chain shrinks by a constant factor, so the number of
    steps is logarithmic.
    """
    levels = []
    edges = materialize(edges.select("source", "target").distinct())
    while n_edges := edges.count():
        local_components = materialize(
            _contract_edges(edges, n_edges, step=len(levels))
        )
        # A node is in at most one local component per block, so group sizes are bounded.
        roots = local_components.groupBy("node").agg(F.min("piece").alias("root"))
        links = local_components.join(roots, "node").filter(col("piece") != col("root"))
        edges = materialize(
            links.select("piece", "root").distinct().toDF("source", "target")
        )
        levels.append(roots)

    labels = levels.pop() if levels else edges.toDF("node", "root")
    for roots in reversed(levels):
        merged = lookup_join(roots, labels.toDF("root", "merged_into"), "root", "left")
        labels = merged.select("node", coalesce("merged_into", "root").alias("root"))
    return labels


def _contract_edges(edges: DataFrame, n_edges: int, step: int) -> DataFrame:
    """Find the local components within each block of edges.

    Range partitioning co-locates a node's edges but spreads a high-degree node over several tasks.
    """
    symmetric_edges = edges.union(edges.select("target", "source"))
    limits = Limits.of(edges.sparkSession)
    hash_cols = {
        f"{endpoint}_lot": xxhash64(endpoint, lit(step))
        for endpoint in ("source", "target")
    }
    return (
        symmetric_edges.repartitionByRange(
            limits.tasks_for(2 * n_edges), "source", "target"
        )
        .sortWithinPartitions("source")
        .withColumns(hash_cols)
        .mapInArrow(
            lambda batches: map(
                _find_local_components, row_blocks(batches, limits.task_rows)
            ),
            "node bigint, piece bigint",
        )
    )


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Label each local component with its lowest-hash node, which neighbors tend to share."""
    endpoints = np.r_[as_array(edges["source"]), as_array(edges["target"])]
    hashes = np.r_[as_array(edges["source_lot"]), as_array(edges["target_lot"])]
    nodes, first_idx, node_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_idx], kind="stable")
    sources, targets = np.split(np.argsort(hash_order)[node_idx], 2)
    nodes = nodes[hash_order]
    labels = nodes[label_components(len(nodes), sources, targets)]
    return pa.record_batch({"node": nodes, "piece": labels})
