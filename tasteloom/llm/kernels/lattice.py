"""Batch Viterbi segmentation that reuses computation across common word prefixes."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import Protocol

# Best path to a position: (score, start index of the last piece, last piece).
State = tuple[float, int, str]

# In a unigram model, an unknown character gets the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Maximum number of predecessor compatibility results cached per piece.
_VERDICTS_PER_PIECE = 256


class Lattice(Protocol):
    def extend(self, path: list[State], word: str, end: int) -> State:
        """Return the state for ``word[:end]``, given the states for all shorter prefixes."""


def segment_words(
    words: Iterable[str], lattice: Lattice
) -> Iterator[tuple[str, list[str]]]:
    """Yield each word with its subword pieces.

    Sorted order is a depth-first traversal of the words' trie. ``path`` holds the forward states
    from the root to the current node, so each shared prefix is computed only once.
    """
    path: list[State] = [(0.0, 0, "")]
    prev_word, extend = "", lattice.extend
    for word in sorted(words):
        prefix_len = 0
        while prefix_len < len(prev_word) and word[prefix_len] == prev_word[prefix_len]:
            prefix_len += 1
        del path[prefix_len + 1 :]
        for end in range(len(path), len(word) + 1):
            path.append(extend(path, word, end))
        pieces, end = [], len(word)
        while end:
            _, end, piece = path[end]
            pieces.append(piece)
        yield word, pieces[::-1]
        prev_word = word


class UnigramLattice:
    """Lattice that scores a path by the sum of its pieces' log-probabilities (Kudo 2018)."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def extend(self, path: list[State], word: str, end: int) -> State:
        best = (-math.inf, 0, "")
        for start in range(max(end - self._longest, 0), end):
            piece = word[start:end]
            score = self._scores.get(
                piece, self._unknown if start == end - 1 else -math.inf
            )
            if path[start][0] + score > best[0]:
                best = (path[start][0] + score, start, piece)
        return best


class MergeLattice:
    """Lattice whose best path is the byte-pair encoding (BPE) of the word.

    BPE scores are merge priorities, so summing them would give a different segmentation. Instead,
    this uses the fact that a sequence is the BPE result if and only if re-encoding each adjacent
    pair gives the same two pieces (Berglund and van der Merwe 2023). A transition scores 0 if that
    holds and minus infinity otherwise, leaving exactly one valid path to each position.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._endings = {
            piece[start:] for piece in scores for start in range(len(piece))
        }
        self._verdicts: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self._histories: dict[str, list[tuple[float, str, str]]] = {}

    def extend(self, path: list[State], word: str, end: int) -> State:
        for start in range(end - 2, -1, -1):
            piece = word[start:end]
            compatibility_cache = self._verdicts.get(piece)
            if compatibility_cache is not None:
                prev_piece = path[start][2]
                if prev_piece not in compatibility_cache:
                    if len(compatibility_cache) == _VERDICTS_PER_PIECE:
                        compatibility_cache.clear()
                    compatibility_cache[prev_piece] = self._may_follow(
                        prev_piece, piece
                    )
                if compatibility_cache[prev_piece]:
                    return 0.0, start, piece
            elif piece not in self._endings:
                break
        return 0.0, end - 1, word[end - 1]

    def _may_follow(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        right_history = self._histories.get(right) or self._history(right)
        if right_history[-1][1] != right or not left:
            return right_history[-1][1] == right
        left_history = self._histories.get(left) or self._history(left)
        i = j = 0
        while True:
            (left_score, _, suffix), (right_score, prefix, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(suffix + prefix)
            if (
                boundary_score is not None
                and left_score < boundary_score >= right_score
            ):
                return False
            if left_score < right_score:
                j += 1
            elif left_score > -math.inf:
                i += 1
            else:
                return True

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece, caching each step's score and pre-merge first and last symbols."""
        symbols, steps = list(piece), []
        while True:
            pair_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_score = max(pair_scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                self._histories[piece] = steps
                return steps
            merge_idx = pair_scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
