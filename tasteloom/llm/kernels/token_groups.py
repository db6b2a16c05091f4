"""Build, prune and verify columns of the token-group matrix (Li, Yu and Koudas 2021)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tasteloom.kernels.arrays import as_array, group_blocks
from tasteloom.kernels.components import label_components

_NUMERIC_FIELDS = ("doc_ids", "sizes", "copies", "union")

GROUPS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "shard": pa.int64(),
        "content": pa.struct(
            {name: pa.binary() for name in (*_NUMERIC_FIELDS, "bitmap")}
        ),
    }
)
LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)

_TOKENS_PER_BATCH = 4096


@dataclass(frozen=True)
class TokenGroup:
    """Similar but distinct sets, stored as their sorted token union and a membership bitmap."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, members: pa.RecordBatch) -> TokenGroup:
        tokens = members["tokens"]
        union, token_idx = np.unique(as_array(tokens.flatten()), return_inverse=True)
        member_idx = np.repeat(
            np.arange(len(members)), as_array(tokens.value_lengths())
        )
        bitmap = np.zeros((len(union), (len(members) + 7) // 8), np.uint8)
        np.add.at(
            bitmap,
            (token_idx, member_idx // 8),
            (128 >> member_idx % 8).astype(np.uint8),
        )
        columns = (
            as_array(members[name]) for name in ("doc_id", "n_shingles", "copies")
        )
        return cls(*columns, union, bitmap)

    @classmethod
    def unpack(cls, content: dict[str, bytes]) -> TokenGroup:
        arrays = {
            name: np.frombuffer(content[name], np.int64) for name in _NUMERIC_FIELDS
        }
        bitmap = np.frombuffer(content["bitmap"], np.uint8).reshape(
            len(arrays["union"]), -1
        )
        return cls(**arrays, bitmap=bitmap)

    def pack(self) -> dict[str, bytes]:
        return {name: values.tobytes() for name, values in vars(self).items()}

    def holders(self, token_idx: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the given rows of the binary token-by-member matrix in bounded batches."""
        for start in range(0, len(token_idx), _TOKENS_PER_BATCH):
            rows = self.bitmap[token_idx[start : start + _TOKENS_PER_BATCH]]
            yield np.unpackbits(rows, axis=1, count=len(self.doc_ids))


def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one ``GROUPS_SCHEMA`` row per run of members with the same anchor and shard."""
    for block in group_blocks(batches, ["anchor", "shard"]):
        members = map(block.rows.slice, block.starts, block.sizes)
        contents = [TokenGroup.of(rows).pack() for rows in members]
        yield pa.record_batch(
            [block.heads("anchor"), block.heads("shard"), contents], GROUPS_SCHEMA
        )


def visit_groups(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each row, match the members of ``queries`` against those of ``target``.

    Matching pairs are never materialized as rows. Each matched set gets one ``LINKS_SCHEMA`` row
    per group pair, with its matching document count and connected component root in that pair.
    """
    for batch in batches:
        summaries = []
        for row in zip(batch["queries"], batch["target"]):
            queries, target = (TokenGroup.unpack(content.as_py()) for content in row)
            query_idx, target_idx = linked_pairs(queries, target, threshold)
            if len(query_idx):
                summaries.append(
                    _summarize_links(queries, query_idx, target, target_idx)
                )
        if summaries:
            yield pa.record_batch(list(np.concatenate(summaries, axis=1)), LINKS_SCHEMA)


def linked_pairs(
    queries: TokenGroup, target: TokenGroup, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of member pairs that meet the Jaccard threshold. Supports self-joins.

    A query's overlap with the target's union is an upper bound on its overlap with any member, so
    exact overlaps are computed only for queries whose bound can reach the threshold.
    """
    numer, denom = threshold.as_integer_ratio()
    _, left_idx, right_idx = np.intersect1d(
        queries.union, target.union, True, return_indices=True
    )
    bounds = sum(rows.sum(axis=0, dtype=np.int64) for rows in queries.holders(left_idx))
    query_idx = np.flatnonzero(
        denom * bounds >= numer * queries.sizes.clip(min=target.sizes.min())
    )
    if not len(query_idx):
        return query_idx, query_idx
    overlaps = np.zeros((len(query_idx), len(target.sizes)), np.int64)
    for left, right in zip(queries.holders(left_idx), target.holders(right_idx)):
        overlaps += (
            left[:, query_idx].T.astype(np.float32) @ right.astype(np.float32)
        ).astype(int)
    is_link = denom * overlaps >= numer * (
        queries.sizes[query_idx, None] + target.sizes - overlaps
    )
    if queries.doc_ids[0] == target.doc_ids[0]:
        is_link &= query_idx[:, None] < np.arange(len(target.sizes))
    rows, target_idx = np.nonzero(is_link)
    return query_idx[rows], target_idx


def _summarize_links(
    queries: TokenGroup,
    query_idx: np.ndarray,
    target: TokenGroup,
    target_idx: np.ndarray,
) -> np.ndarray:
    doc_ids, nodes = np.unique(
        np.r_[queries.doc_ids, target.doc_ids], return_inverse=True
    )
    left = nodes[query_idx]
    right = nodes[len(queries.doc_ids) + target_idx]
    n_links = np.bincount(left, target.copies[target_idx], len(doc_ids))
    n_links += np.bincount(right, queries.copies[query_idx], len(doc_ids))
    roots = doc_ids[label_components(len(doc_ids), left, right)]
    return np.stack([doc_ids, roots, n_links.astype(np.int64)])[:, n_links > 0]
