"""Utilities for converting batches of text to bytes, words and token ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.kernels.arrays import as_array, run_starts

# Fixed overhead added to each row's size, so that a block of empty rows is also bounded.
ROW_WEIGHT = 64

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return (offset, length) slices whose size, excluding the last row, is at most ``limit``."""
    row_sizes = sizes.astype(np.int64) + ROW_WEIGHT
    starts = run_starts((np.cumsum(row_sizes) - row_sizes) // limit)
    return zip(starts.tolist(), np.diff(starts, append=len(sizes)).tolist())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets. Null is treated as empty."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_combine(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integers element-wise into 64-bit hashes. The first part must be an array."""
    hashes = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        hashes += np.asarray(part).astype(np.uint64, copy=False)
        hashes *= _GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> Words:
        """Build from one list of strings per text, dropping empty strings."""
        strings = lists.flatten()
        is_word = as_array(pc.binary_length(strings)) > 0
        encoded = strings.filter(is_word).dictionary_encode()
        offsets = as_array(lists.offsets)
        n_empty_before = np.flatnonzero(~is_word).searchsorted(offsets)
        return cls(
            encoded.dictionary, as_array(encoded.indices), offsets - n_empty_before
        )

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.of(pc.ascii_split_whitespace(texts.fill_null("")))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


class WordEncodingCache:
    """Maps words to token ids, calling ``encode`` only on cache misses."""

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = 2**24
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def ids_per_text(self, words: Words) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        distinct = words.distinct.cast(pa.string())
        cache_indices = as_array(
            pc.index_in(distinct, self._words).fill_null(-1)
        ).copy()
        if len(misses := distinct.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, misses])
            self._ids = pa.concat_arrays([self._ids, self._encode(misses.to_pylist())])
        token_ids = self._ids.take(cache_indices[words.codes])
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(words.offsets), token_ids.values
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )
