"""Prediction by partial matching (Cleary and Witten 1984), with method C escapes and exclusion.

Each n-gram is packed into an integer: the lowest byte is the symbol being encoded, and the higher
bytes are its preceding context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tasteloom.kernels.arrays import as_array, run_starts
from tasteloom.llm.kernels.words import utf8_bytes

MAX_ORDER = 6

_WINDOW_BYTES = 2**21


@dataclass(frozen=True)
class _Level:
    """The contexts at one depth of a context tree and their successor bytes, both sorted."""

    contexts: np.ndarray
    totals: np.ndarray
    n_followers: np.ndarray
    excluded_below: np.ndarray
    ngrams: np.ndarray
    counts: np.ndarray


class ContextTree:
    """Static PPM model of one language, built from n-gram counts with ``order`` context bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            suffixes, inverse = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            starts = run_starts(suffixes >> 8)
            # An escape excludes this context's successors from the counts of the next lower order.
            if depth:
                parent = self._levels[-1]
                excluded = parent.counts[
                    parent.ngrams.searchsorted(_last_bytes(suffixes, depth))
                ]
            else:
                excluded = np.ones(len(suffixes))
            level = _Level(
                contexts=suffixes[starts] >> 8,
                totals=np.add.reduceat(suffix_counts, starts),
                n_followers=np.diff(starts, append=len(suffixes)),
                excluded_below=np.add.reduceat(excluded, starts),
                ngrams=suffixes,
                counts=suffix_counts,
            )
            self._levels.append(level)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the ideal code length in bits of each n-gram's last byte, including escapes."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        is_pending = np.ones(len(ngrams), dtype=bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(is_pending)
            suffixes = _last_bytes(ngrams[rows], depth + 1)
            nodes, has_context = _find(level.contexts, suffixes >> 8)
            rows = rows[has_context]
            nodes = nodes[has_context]
            entries, has_ngram = _find(level.ngrams, suffixes[has_context])
            escape_counts = level.n_followers[nodes]
            weight = np.where(has_ngram, level.counts[entries], escape_counts)
            probs[rows] *= weight / (
                level.totals[nodes] - excluded[rows] + escape_counts
            )
            excluded[rows] = level.excluded_below[nodes]
            is_pending[rows[has_ngram]] = False
        probs[is_pending] /= 256 - excluded[is_pending]
        return -np.log2(probs)


def text_code_lengths(
    texts: pa.Array, trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return the total code length in bits of each text (rows) under each tree (columns)."""
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, text_indices, starts in ngram_windows(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = as_array(encoded.dictionary)
        codes = as_array(encoded.indices).astype(np.intp)
        sort_indices = np.argsort(distinct)
        lengths = np.empty(len(distinct))
        for tree_idx, tree in enumerate(trees):
            lengths[sort_indices] = tree.code_lengths(distinct[sort_indices])
            bits[text_indices, tree_idx] += np.add.reduceat(lengths.take(codes), starts)
    return bits


def ngram_windows(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each window's n-grams (one per byte), text indices and text start offsets.

    The context before a text's first byte is padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = utf8_bytes(texts)
    padded = np.r_[np.zeros(8, np.uint8), data]
    sliding_view = np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
    for start in range(0, len(data), _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, len(data))
        ngrams = sliding_view[start:end].astype(np.int64)
        for prefix_len in range(1, order + 1):
            indices = offsets[:-1] + prefix_len - 1
            ngrams[indices[(start <= indices) & (indices < end)] - start] |= (
                -1 << 8 * prefix_len
            )
        bounds = offsets.clip(start, end) - start
        text_indices = np.flatnonzero(np.diff(bounds))
        yield _last_bytes(ngrams, order + 1), text_indices, bounds[text_indices]


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _find(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = keys.searchsorted(queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries
