"""Text quality features, transformed to be approximately normal within each class."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.kernels.arrays import as_array, run_starts
from tasteloom.llm.kernels.words import Words, hash_combine, utf8_bytes

# Punctuation used in ordinary prose. Other ASCII punctuation counts as symbols.
_SENTENCE_MARKS = ".,;:?'\"()-"

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_MARKS
    ),
}

STATISTICS = (
    "words",
    "brevity",
    "word_length",
    "line_length",
    *_BYTE_CLASSES,
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite ``STATISTICS`` values per text. Null is treated as empty.

    Sizes are log-transformed. Proportions use the arcsine square root transform to stabilize
    their variance.
    """
    data, offsets = utf8_bytes(texts)
    words = Words.split(texts)
    lines = Words.of(pc.split_pattern(texts.fill_null(""), "\n"))
    text_ids = words.owners
    codes = words.codes
    n_words = words.counts
    n_bytes = np.diff(offsets)

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    stats = {
        "words": np.log1p(n_words),
        "brevity": 1 / np.sqrt(1 + n_words),
        "word_length": np.log1p(n_bytes / np.maximum(n_words, 1)),
        "line_length": np.log1p(n_words / np.maximum(lines.counts, 1)),
    }
    byte_counts = np.array(
        [np.bincount(t, minlength=256) for t in np.split(data, offsets[1:-1])]
    )
    for name, chars in _BYTE_CLASSES.items():
        stats[name] = _arcsine_ratio(
            byte_counts[:, list(chars.encode())].sum(axis=1), n_bytes
        )

    is_short = as_array(pc.utf8_length(words.distinct)) <= 3
    is_adjacent_repeat = (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    is_trigram = text_ids[2:] == text_ids[:-2]
    trigrams = hash_combine(codes[:-2], codes[1:-1], codes[2:])[is_trigram]
    stats |= {
        "short_words": _arcsine_ratio(
            count_per_text(text_ids[is_short[codes]]), n_words
        ),
        "stutters": _arcsine_ratio(
            count_per_text(text_ids[1:][is_adjacent_repeat]), n_words
        ),
        "repeated_words": _arcsine_ratio(
            count_per_text(_duplicate_owners(text_ids, codes)), n_words
        ),
        "repeated_triples": _arcsine_ratio(
            count_per_text(_duplicate_owners(text_ids[2:][is_trigram], trigrams)),
            n_words,
        ),
        "repeated_lines": _arcsine_ratio(
            count_per_text(_duplicate_owners(lines.owners, lines.codes)), lines.counts
        ),
    }
    return np.column_stack([stats[name] for name in STATISTICS])


def _arcsine_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))


def _duplicate_owners(text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the text id of each repeat of a value within a text, comparing the low 40 bits."""
    keys = np.sort(text_ids << 40 | values.astype(np.int64) & (2**40 - 1))
    return np.delete(keys, run_starts(keys)) >> 40
