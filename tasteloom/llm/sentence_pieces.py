"""SentencePiece encoding and decoding using shared-prefix Viterbi segmentation.

The ``sentencepiece`` package is only used to load the vocabulary and normalise text. Each task
segments each distinct word once, in ``kernels.lattice``, and assembles the token ids with Arrow.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tasteloom.kernels.arrays import as_array, run_starts
from tasteloom.llm.columns import with_computed_columns
from tasteloom.llm.kernels.lattice import MergeLattice, UnigramLattice, segment_words
from tasteloom.llm.kernels.words import WordEncodingCache, Words, utf8_bytes

# SentencePiece's whitespace marker, and the surface form of the unknown piece.
SPACE_MARKER = "\u2581"
_UNKNOWN_SURFACE = " \u2047 "

_LATTICES = {"bpe": MergeLattice, "unigram": UnigramLattice}


@dataclass
class PieceModel:
    """A serialized SentencePiece model and its type (``kind``), shipped with each task.

    The model must not contain pieces that span word boundaries, or user-defined symbols.
    """

    content: bytes
    kind: Literal["bpe", "unigram"]

    @classmethod
    def load(cls, path: str | Path, kind: Literal["bpe", "unigram"]) -> PieceModel:
        content = Path(path).read_bytes()
        _Codec(content, kind).check()
        return cls(content, kind)

    @cached_property
    def codec(self) -> _Codec:
        return _Codec(self.content, self.kind)


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, without BOS or EOS tokens.

    With ``verify``, also decode the ids and add ``round_trip``, which is true if the result matches
    the input. Null text yields null and empty text yields an empty array. Out-of-vocabulary
    characters use byte fallback if the model supports it, and the unknown id otherwise. Rows are
    encoded independently, including duplicates. Existing columns with the output names are
    overwritten; all others are preserved.
    """

    def encode(texts: pa.Array) -> list:
        ids = model.codec.encode(texts)
        return (
            [ids, pc.equal(model.codec.decode(ids), texts).fill_null(True)]
            if verify
            else [ids]
        )

    return with_computed_columns(
        docs, "text", encode, "ids array<int>" + verify * ", round_trip boolean"
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column holding the normalised form of the original text.

    Null arrays decode to null and control ids to an empty string. Null or out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte as U+FFFD. An existing ``decoded``
    column is overwritten; all others are preserved.
    """
    return with_computed_columns(
        df,
        "ids",
        lambda ids: [model.codec.decode(ids)],
        "decoded string",
        block_size=2**19,
    )


class _Codec:
    def __init__(self, content: bytes, kind: str):
        self._lattice_type = _LATTICES[kind]
        self._model = model = SentencePieceProcessor(model_proto=content)
        self._pieces = model.id_to_piece(list(range(model.get_piece_size())))
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        for piece_id, piece in enumerate(self._pieces):
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                self._ids[piece] = piece_id

    def check(self) -> None:
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._ids):
            raise ValueError("This model has pieces that reach across words")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [self._model.normalize(text or "") for text in texts.to_pylist()]
        words = _split_marked_words(pa.array(normalised, pa.string()), self._is_seam)
        ids = self._memo.ids_per_text(words)
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = as_array(id_lists.flatten().fill_null(-1))
        ids = np.where(
            (ids >= 0) & (ids < len(self._pieces)), ids, self._model.unk_id()
        )
        counts = as_array(pc.list_value_length(id_lists).fill_null(0))
        surfaces = self._surfaces.take(ids)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.r_[0, counts.cumsum()], surfaces), b""
        )

        # Strip the encoder's dummy prefix space if the first non-empty piece starts with one.
        non_empty = np.flatnonzero(as_array(pc.binary_length(surfaces)))
        row_indices = np.repeat(np.arange(len(id_lists)), counts)[non_empty]
        row_starts = run_starts(row_indices)
        prefix_lens = np.zeros(len(id_lists), int)
        if self._model.normalize("a").startswith(SPACE_MARKER):
            prefix_lens[row_indices[row_starts]] = [
                self._pieces[i].startswith(SPACE_MARKER)
                for i in ids[non_empty[row_starts]]
            ]
        texts = [
            _decode_utf8(data[start:])
            for data, start in zip(joined.to_pylist(), prefix_lens)
        ]
        return pa.array(texts, pa.string(), mask=as_array(id_lists.is_null()))

    @cached_property
    def _memo(self) -> WordEncodingCache:
        scores = dict(zip(self._ids, self._model.get_score(list(self._ids.values()))))
        lattice = self._lattice_type(scores)

        def encode(words: list[str]) -> pa.ListArray:
            word_to_index, ids, offsets = {}, [], [0]
            for word, pieces in segment_words(words, lattice):
                word_to_index[word] = len(word_to_index)
                ids += self._to_ids(pieces)
                offsets.append(len(ids))
            id_lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
            return id_lists.take([word_to_index[word] for word in words])

        return WordEncodingCache(encode)

    @cached_property
    def _is_seam(self) -> np.ndarray:
        """Byte-pair lookup table of safe split points: character boundaries that no piece spans.

        Without byte fallback there are none, since a run of unknown characters is a single piece.
        """
        can_split = np.full((256, 256), bool(self._byte_ids))
        can_split[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, self._ids)), np.uint8)
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return can_split

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = {
            i: piece.replace(SPACE_MARKER, " ").encode()
            for piece, i in self._ids.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        surfaces[self._model.unk_id()] = _UNKNOWN_SURFACE.encode()
        return pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(self._pieces))]
        )

    def _to_ids(self, pieces: list[str]) -> list[int]:
        ids: list[int] = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [self._model.unk_id()]:
                ids.append(self._model.unk_id())
        return ids


def _split_marked_words(texts: pa.Array, can_split: np.ndarray) -> Words:
    """Split normalised texts before each run of space markers and at safe points, e.g. newlines."""
    data, offsets = utf8_bytes(texts)
    first, second, third = SPACE_MARKER.encode()
    is_marker = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    is_boundary = np.zeros(len(data) + 4, dtype=bool)
    is_boundary[: len(is_marker)] = is_marker
    is_boundary[3 : 3 + len(is_marker)] &= ~is_marker
    is_boundary[1 : len(data)] |= can_split[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return Words(
        words.dictionary, as_array(words.indices), boundaries.searchsorted(offsets)
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
