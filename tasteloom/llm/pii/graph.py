"""The skip-chain graph of a batch of texts.

Tokens are runs of letters and digits. Only those that start with a capital or a digit can be part
of an entity, so only they are nodes; the others have known labels and contribute through their
neighbours' features. Chain edges connect adjacent nodes. Skip edges connect a token to the next few
identical or similar tokens, anywhere in the document. Anchor edges connect a mention identified by
a cue or a pattern directly to all its other mentions, however many there are.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tasteloom.kernels.arrays import concatenated_ranges
from tasteloom.llm.kernels.words import hash_combine
from tasteloom.llm.pii.patterns import Span, redact

LABELS = ("other", "name", "number")
OTHER, NAME, NUMBER = range(len(LABELS))

# Edge type = relation, plus 3 if it connects numbers, plus 6 if a pattern fixes an endpoint.
CHAIN, REPEAT, RESEMBLANCE = range(3)
N_EDGE_TYPES = 12

# The first feature templates use the words preceding a node; the rest use the node itself.
N_CUE_TEMPLATES = 2

FREE, _UNUSED = -1, -2

# Character classes: 0 for any other symbol, then one per separator below, then token characters.
_SEPARATORS = " -'\n.,:()/"
_SPACE = 1
_HYPHEN = 2
_APOSTROPHE = 3
_NEWLINE = 4
_DIGIT, _LOWER, _UPPER = 13, 14, 15

# Padding that gives the first and last tokens of every text the same context.
_TEXT_DELIMITER = "\nxq\nxq\n"

_LETTERS = re.compile("[A-Za-z]+")

_SKIP_WINDOW = 3
_MIN_SKIP_LENGTH = 3
# Words are similar if they share a prefix, and numbers if they share a suffix.
_STEM_LETTERS, _STEM_DIGITS = 5, 4


@dataclass(frozen=True)
class Edges:
    first: np.ndarray
    second: np.ndarray
    types: np.ndarray

    def chains(self) -> Edges:
        """Return the chain edges, which connect adjacent nodes."""
        is_chain = self.types % 3 == CHAIN
        return Edges(self.first[is_chain], self.second[is_chain], self.types[is_chain])


class TokenGraph:
    """Token nodes in reading order, built from a batch of texts and their pattern matches.

    The matches fix some labels: words before the ``@`` of an email are names, and the digits of
    phones and cards are numbers. ``fixed`` holds that label for each node, or ``FREE``.
    """

    def __init__(self, texts: Sequence[str], matched_spans: Sequence[Sequence[Span]]):
        joined = _TEXT_DELIMITER.join(["", *texts, ""])
        self._points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._classes = _character_classes().take(self._points, mode="clip")
        boundaries = np.flatnonzero(np.diff(self._classes >= _DIGIT)) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        lengths = np.array([len(text) for text in texts], np.int64)
        self._text_starts = np.cumsum(lengths + len(_TEXT_DELIMITER)) - lengths

        initial_classes = self._classes[self._starts]
        labels = np.where(initial_classes == _LOWER, np.int8(_UNUSED), np.int8(FREE))
        for text_id, spans in enumerate(matched_spans):
            for kind, start, end in spans:
                is_number = kind in ("card", "phone", "number")
                labels[self._tokens_in(text_id, start, end)] = (
                    NUMBER if is_number else _UNUSED
                )
            for start, end in _names_in_emails(texts[text_id], spans):
                labels[self._tokens_in(text_id, start, end)] = NAME
        self._tokens = np.flatnonzero(labels != _UNUSED)
        self._is_number = initial_classes[self._tokens] == _DIGIT
        self.fixed = labels[self._tokens]
        self.owners = (
            self._text_starts.searchsorted(self._starts[self._tokens], "right") - 1
        )

    def features(self) -> np.ndarray:
        """Return the feature hashes, with one row per template and one column per node."""
        tokens, is_number = self._tokens, self._is_number
        shape = self._shape(tokens)
        gap = self._gap(tokens)
        prev_word = self._word(tokens - 1)
        templates = [
            (is_number, prev_word, gap),
            (is_number, prev_word, self._word(tokens - 2)),
            (shape,),
            (shape, gap),
            (self._word(tokens),),
        ]
        return np.stack([hash_combine(*parts, i) for i, parts in enumerate(templates)])

    def edges(self, nodes: np.ndarray) -> Edges:
        """Build chain and skip edges, indexed into ``nodes``, which must cover whole texts."""
        tokens = self._tokens[nodes]
        is_number = self._is_number[nodes]
        starts = self._starts[tokens]
        ends = self._ends[tokens]

        gaps = starts[1:] - ends[:-1]
        seps = self._classes[ends[:-1]]
        in_name = (gaps == 1) & np.isin(seps, (_SPACE, _HYPHEN, _APOSTROPHE))
        in_number = (
            (gaps <= 2)
            & (seps != _NEWLINE)
            & (self._classes[starts[1:] - 1] != _NEWLINE)
        )
        is_adjacent = (np.diff(tokens) == 1) & (is_number[1:] == is_number[:-1])
        chained = np.flatnonzero(
            is_adjacent & np.where(is_number[1:], in_number, in_name)
        )
        edge_groups = [(chained, chained + 1, np.full(len(chained), CHAIN))]

        words, stems, candidates = self._spellings(nodes)
        by_stem = candidates[np.argsort(stems[candidates], kind="stable")]
        for offset in range(1, _SKIP_WINDOW + 1):
            same_stem = stems[by_stem[:-offset]] == stems[by_stem[offset:]]
            first = by_stem[:-offset][same_stem]
            second = by_stem[offset:][same_stem]
            relations = np.where(words[first] == words[second], REPEAT, RESEMBLANCE)
            edge_groups.append((first, second, relations))

        first, second, relations = map(np.concatenate, zip(*edge_groups))
        is_fixed = self.fixed[nodes] != FREE
        has_fixed_end = is_fixed[first] | is_fixed[second]
        # Tokens adjacent to a pattern match are not part of it, so drop those chain edges.
        mask = ~np.where(
            relations == CHAIN, has_fixed_end, is_fixed[first] & is_fixed[second]
        )
        types = relations + 3 * is_number[first] + 6 * has_fixed_end
        return Edges(first[mask], second[mask], types[mask])

    def anchor_edges(self, nodes: np.ndarray, is_anchor: np.ndarray) -> Edges:
        """Link each non-anchor node to one anchor with the same stem, preferring exact matches."""
        words, stems, candidates = self._spellings(nodes)
        anchors = candidates[is_anchor[candidates]]
        non_anchors = candidates[~is_anchor[candidates]]
        second = non_anchors[np.isin(stems[non_anchors], stems[anchors])]
        first = np.empty_like(second)
        for keys in (stems, hash_combine(stems, words)):
            anchor_keys, indices = np.unique(keys[anchors], return_index=True)
            has_match = np.isin(keys[second], anchor_keys)
            first[has_match] = anchors[
                indices[anchor_keys.searchsorted(keys[second[has_match]])]
            ]
        relations = np.where(words[first] == words[second], REPEAT, RESEMBLANCE)
        return Edges(first, second, relations + 3 * self._is_number[nodes[second]])

    def labels_of(self, entities: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's name and number spans to node labels."""
        labels = np.full(len(self._starts), OTHER)
        for text_id, spans in enumerate(entities):
            for kind, start, end in spans:
                labels[self._tokens_in(text_id, start, end)] = LABELS.index(kind)
        return np.where(self.fixed == FREE, labels[self._tokens], self.fixed)

    def spans(
        self, nodes: np.ndarray, edges: Edges, labels: np.ndarray
    ) -> list[tuple[int, Span]]:
        """Return the text index and span of each chain of free nodes sharing an entity label."""
        is_entity = (labels != OTHER) & (self.fixed[nodes] == FREE)
        is_inner = (edges.types % 3 == CHAIN) & (
            labels[edges.first] == labels[edges.second]
        )
        first_nodes = nodes[
            np.setdiff1d(np.flatnonzero(is_entity), edges.second[is_inner])
        ]
        last_indices = np.setdiff1d(np.flatnonzero(is_entity), edges.first[is_inner])
        text_ids = self.owners[first_nodes]
        starts = self._starts[self._tokens[first_nodes]] - self._text_starts[text_ids]
        ends = (
            self._ends[self._tokens[nodes[last_indices]]] - self._text_starts[text_ids]
        )
        kinds = [LABELS[label] for label in labels[last_indices]]
        return list(
            zip(text_ids.tolist(), map(Span, kinds, starts.tolist(), ends.tolist()))
        )

    def _spellings(
        self, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word hashes, per-text stem hashes and the indices of skip edge candidates."""
        tokens = self._tokens[nodes]
        is_number = self._is_number[nodes]
        starts = self._starts[tokens]
        ends = self._ends[tokens]
        stem_starts = np.where(
            is_number, np.maximum(starts, ends - _STEM_DIGITS), starts
        )
        stems = self._hash(stem_starts, np.minimum(ends, stem_starts + _STEM_LETTERS))
        candidates = np.flatnonzero(ends - starts >= _MIN_SKIP_LENGTH)
        return (
            self._hash(starts, ends),
            hash_combine(stems, self.owners[nodes]),
            candidates,
        )

    def _tokens_in(self, text_id: int, start: int, end: int) -> slice:
        offset = self._text_starts[text_id]
        first = bisect_right(self._ends, offset + start)
        return slice(first, bisect_left(self._starts, offset + end))

    def _shape(self, tokens: np.ndarray) -> np.ndarray:
        """Encode each token's shape: its capped length and first and last character classes."""
        starts = self._starts[tokens]
        ends = self._ends[tokens]
        first = self._classes[starts]
        last = self._classes[ends - 1]
        return (
            np.minimum(ends - starts, np.where(first == _DIGIT, 12, 3)) << 8
            | first << 4
            | last
        )

    def _gap(self, tokens: np.ndarray) -> np.ndarray:
        """Encode the shape of the separator between each token and the previous one."""
        starts = self._ends[tokens - 1]
        ends = self._starts[tokens]
        boundary_classes = self._classes[starts] << 4 | self._classes[ends - 1]
        return np.minimum(ends - starts, 3) << 8 | boundary_classes

    def _word(self, tokens: np.ndarray) -> np.ndarray:
        return self._hash(self._starts[tokens], self._ends[tokens])

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive hash of each non-empty character range."""
        lengths = ends - starts
        positions = concatenated_ranges(starts, lengths)
        code_points = self._points[positions]
        is_upper = self._classes[positions] == _UPPER
        uppercase, inverse = np.unique(code_points[is_upper], return_inverse=True)
        code_points[is_upper] = np.array(
            [ord(chr(code).lower()[0]) for code in uppercase]
        )[inverse]
        char_hashes = hash_combine(
            (positions - np.repeat(starts, lengths)) << 21 | code_points
        )
        return np.add.reduceat(char_hashes, np.cumsum(lengths) - lengths)


def _names_in_emails(text: str, spans: Sequence[Span]) -> Iterator[tuple[int, int]]:
    """Yield offsets of words in email local parts, unless they also occur as lowercase prose."""
    starts = [span.start for span in spans if span.kind == "email"]
    prose_words = set(_LETTERS.findall(redact(text, spans))) if starts else set()
    for start in starts:
        for match in _LETTERS.finditer(text, start, text.index("@", start)):
            if match[0].lower() not in prose_words:
                yield match.span()


def _character_classes() -> np.ndarray:
    """Build the class lookup table for the Unicode BMP. Higher code points use the last entry."""
    characters = np.arange(2**16, dtype=np.uint32).view("U1")
    masks = [
        f(characters)
        for f in (np.strings.isdigit, np.strings.isupper, np.strings.isalpha)
    ]
    classes = np.select(masks, [_DIGIT, _UPPER, _LOWER], 0).astype(np.uint8)
    classes[list(map(ord, _SEPARATORS))] = np.arange(len(_SEPARATORS)) + 1
    return classes
