"""Tokenize documents into bounded-length chunks using a ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tasteloom.kernels.arrays import as_array, positions_in_runs
from tasteloom.llm.kernels.words import (
    WordEncodingCache,
    Words,
    slices_by_size,
    utf8_bytes,
)

_BLOCK_BYTES = 2**22
_IDS_TYPE = pa.list_(pa.int32())

# Below this code point, no two letters combine under Unicode normalisation.
_END_OF_LATIN = 0x250


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


@dataclass
class Vocabulary:
    """A ``tokenizers`` definition, shipped with each task so executors need no local file."""

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without adding special tokens. Null text yields an empty list."""
        return pa.array(
            [self._ids_of(text or "") for text in texts.to_pylist()], _IDS_TYPE
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordVocabulary(Vocabulary):
    """An uncased vocabulary that drops whitespace and encodes each run of letters independently.

    This allows the same ids to be computed much faster. Each distinct word is encoded once per
    task, and Latin-only words are normalised by a translation table and passed directly to the model.
    """

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._memo.ids_per_text(_split_uncased_words(texts))

    @cached_property
    def _memo(self) -> WordEncodingCache:
        tokenizer, char_map = self._tokenizer, {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
            normalised = tokenizer.normalizer.normalize_str(letter)
            (pre_token, _), *extra_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                normalised
            )
            if not extra_tokens:
                char_map[letter] = pre_token
        is_latin_word = re.compile(f"[{''.join(char_map)}]+").fullmatch
        table = str.maketrans(char_map)
        tokenize = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if is_latin_word(word):
                return [token.id for token in tokenize(word.translate(table))]
            return self._ids_of(word)

        return WordEncodingCache(
            lambda words: pa.array(map(encode_word, words), _IDS_TYPE)
        )


def token_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each ``doc_id, text`` row, append ``end_id``, and chunk by ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length``, and ``ids`` as
    little-endian uint32. Null or empty text yields one chunk containing only ``end_id``. Duplicate
    rows and rows with a null id are processed normally. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be positive, not {max_length}")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = as_array(pc.binary_length(batch["text"]).fill_null(0))
            for offset, length in slices_by_size(sizes, _BLOCK_BYTES):
                block = batch.slice(offset, length)
                yield _pieces(
                    block["doc_id"],
                    vocabulary.encode(block["text"]),
                    max_length,
                    end_id,
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_and_chunk, schema)


def _split_uncased_words(texts: pa.Array) -> Words:
    """Split on whitespace and before punctuation that follows an ASCII letter.

    Initial capitals are lowercased to reduce the number of distinct words, unless a combining
    accent could follow. Special tokens, which are delimited by ``|``, are left unchanged.
    """
    data, offsets = utf8_bytes(texts)

    def in_charset(charset: str, values: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(charset.encode()))[values]

    lowered, inner = data.copy(), data[1:-1]
    capitals = np.flatnonzero((inner >= ord("A")) & (inner <= ord("Z"))) + 1
    is_initial = in_charset(string.whitespace, data[capitals - 1]) & (
        data[capitals + 1] < 0x80
    )
    lowered[capitals[is_initial]] += ord("a") - ord("A")
    punct_indices = (
        np.flatnonzero(in_charset(string.punctuation.replace("|", ""), data[1:])) + 1
    )
    splits = punct_indices[in_charset(string.ascii_letters, data[punct_indices - 1])]
    buffers = offsets + splits.searchsorted(offsets), np.insert(
        lowered, splits, ord(" ")
    )
    return Words.split(
        pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
    )


def _pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    offsets = as_array(ids.offsets).astype(np.int64)
    flat_ids = np.insert(as_array(ids.values), offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), -(-doc_lengths // max_length))
    chunk_indices = positions_in_runs(doc_indices)
    lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_length, max_length
    )
    byte_offsets = np.r_[0, np.cumsum(lengths) * flat_ids.itemsize].astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
