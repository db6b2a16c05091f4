"""Word shingle sets and distributed counting of each shingle's document frequency.

Each shingle is represented by a 64-bit hash, called a token. Every block of documents sends its
distinct tokens and their counts to hash buckets and receives each token's global frequency level.
This pre-aggregation limits skew: even a token in every document adds only one entry per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tasteloom.kernels.arrays import as_array, run_starts
from tasteloom.llm.kernels.words import Words, hash_combine

COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
LEVELS_SCHEMA = pa.schema(
    {"block": pa.int32(), "bucket": pa.int64(), "levels": pa.binary()}
)
SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.string(),
        "anchor": pa.int64(),
        "least_level": pa.int32(),
        "n_probes": pa.int32(),
        "tokens": pa.list_(pa.int64()),
    }
)

# A token's level is 0 at document frequency 1 and rises by this much when the frequency doubles.
_LEVELS_PER_DOUBLING = 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct tokens. Fewer than ``width`` words form one shingle."""
    words = Words.split(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that shingles never span two texts and short texts fill a shingle.
    padded = np.insert(hashes[words.codes], np.repeat(words.offsets[1:], width - 1), 0)
    tokens = hash_combine(
        *(padded[step : len(padded) - width + 1 + step] for step in range(width))
    )
    token_sets = []
    for text_idx, (start, n) in enumerate(
        zip(words.offsets.tolist(), words.counts.tolist())
    ):
        start += text_idx * (width - 1)
        text_tokens = np.sort(
            tokens[start : start + max(n - width + 1, min(n, 1))].view(np.int64)
        )
        token_sets.append(text_tokens[run_starts(text_tokens)])
    return token_sets


@dataclass(frozen=True)
class ShingleCounter:
    """Computes shingle document frequencies in three stages.

    ``tally`` and ``describe`` must receive the same documents for a given block.
    """

    width: int
    threshold: Fraction
    n_buckets: int

    def tally(self, docs: pa.Table) -> pa.Table:
        """Return one row per bucket with the block's distinct keys and their document counts."""
        keys, counts = np.unique(self._keys(self._sets(docs)[1]), return_counts=True)
        starts = run_starts(keys >> 32)
        bucket_spans = list(map(slice, starts, [*starts[1:], len(keys)]))
        columns = {
            "block": pa.repeat(docs["block"][0], len(bucket_spans)),
            "bucket": keys[starts] >> 32,
            "keys": [keys[span].astype(np.uint32).tobytes() for span in bucket_spans],
            "counts": [
                counts[span].astype(np.uint32).tobytes() for span in bucket_spans
            ],
        }
        return pa.table(columns, COUNTS_SCHEMA)

    def total(self, partials: pa.Table) -> pa.Table:
        """Sum one bucket's partial counts and return the frequency levels of each block's keys."""
        keys, counts = (
            _concat_buffers(partials[name], np.uint32) for name in ("keys", "counts")
        )
        inverse = np.unique(keys, return_inverse=True)[1]
        levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(np.bincount(inverse, counts)))
        ends = as_array(pc.binary_length(partials["keys"])).cumsum() // keys.itemsize
        buffers = [
            part.tobytes()
            for part in np.split(levels.astype(np.uint8)[inverse], ends[:-1])
        ]
        return pa.table(
            [partials["block"], partials["bucket"], buffers], schema=LEVELS_SCHEMA
        )

    def describe(self, docs: pa.Table, bucket_levels: pa.Table) -> pa.Table:
        """Return one ``SETS_SCHEMA`` row per document.

        Among identical sets, only the first includes its tokens. A set with too many tokens unique
        to its document cannot reach the similarity threshold, so only its size is recorded.
        """
        doc_ids, token_sets = self._sets(docs)
        inverse = np.unique(self._keys(token_sets), return_inverse=True)[1]
        all_levels = _concat_buffers(
            bucket_levels.sort_by("bucket")["levels"], np.uint8
        )[inverse]
        ends = np.cumsum([len(tokens) for tokens in token_sets])
        rows, seen_digests = [], set()
        for doc_id, tokens, levels in zip(
            doc_ids, token_sets, np.split(all_levels, ends[:-1])
        ):
            row = {"doc_id": doc_id, "n_shingles": len(tokens)}
            n_probes = (
                np.count_nonzero(levels) - math.ceil(self.threshold * len(tokens)) + 1
            )
            if len(tokens) and n_probes > 0:
                row["digest"] = xxhash.xxh3_128_hexdigest(tokens.tobytes())
                if row["digest"] not in seen_digests:
                    seen_digests.add(row["digest"])
                    row["least_level"] = levels.min()
                    row |= _extract_shared_tokens(
                        tokens[levels > 0], levels[levels > 0], n_probes
                    )
            rows.append(row)
        return pa.Table.from_pylist(rows, SETS_SCHEMA)

    def _sets(self, docs: pa.Table) -> tuple[list[int], list[np.ndarray]]:
        order = as_array(
            pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")])
        )
        unique_docs = docs.take(order[run_starts(as_array(docs["doc_id"])[order])])
        token_sets = shingle_sets(unique_docs["text"].combine_chunks(), self.width)
        return unique_docs["doc_id"].to_pylist(), token_sets

    def _keys(self, token_sets: list[np.ndarray]) -> np.ndarray:
        """Pack each token's bucket and low 32 bits. Collisions only overestimate frequency."""
        tokens = np.concatenate(token_sets)
        buckets = ((tokens >> 32) & (2**31 - 1)) * self.n_buckets >> 31
        return buckets << 32 | tokens & (2**32 - 1)


def _extract_shared_tokens(
    tokens: np.ndarray, levels: np.ndarray, n_probes: int
) -> dict:
    """Return the tokens shared with other documents, rarest first, and the anchor (grouping key).

    Two matching sets share one of their first ``n_probes`` tokens (prefix filtering). The anchor is
    the smallest token with about the same frequency as the last probe, which excludes both edits
    specific to one near-duplicate and common boilerplate.
    """
    order = np.argsort(levels, kind="stable")
    is_candidate = (
        np.abs(levels.astype(int) - levels[order[n_probes - 1]]) <= _LEVELS_PER_DOUBLING
    )
    return {
        "anchor": tokens[is_candidate][0],
        "n_probes": n_probes,
        "tokens": tokens[order],
    }


def _concat_buffers(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)
