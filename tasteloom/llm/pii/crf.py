"""A skip-chain conditional random field (Sutton and McCallum 2004) with loopy message passing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.kernels.arrays import as_array
from tasteloom.llm.pii.graph import (
    FREE,
    LABELS,
    N_CUE_TEMPLATES,
    N_EDGE_TYPES,
    OTHER,
    Edges,
    TokenGraph,
)
from tasteloom.llm.pii.patterns import Span, pattern_spans

_IMPOSSIBLE_SCORE = -50.0
_DAMPING = 0.3
_SWEEPS_PER_PASS = 20
_ANCHOR_EPOCHS = 300
_MIN_TEXTS_PER_FEATURE = 5
_MIN_UNCERTAINTY = 0.02


class BeliefPropagation:
    """Log-domain belief propagation with synchronous updates. Label axes come first in arrays."""

    def __init__(self, edges: Edges, n_nodes: int):
        self._edges, self._n_nodes = edges, n_nodes
        self._to_second = np.zeros((len(LABELS), len(edges.types)))
        self._to_first = np.zeros_like(self._to_second)

    def exchange(
        self, unary: np.ndarray, pairwise: np.ndarray, combine: np.ufunc
    ) -> None:
        """Run one sweep: sum-product if ``combine`` is ``logaddexp``, max-product if ``maximum``."""
        first, second = self._cavities(unary)
        potentials = pairwise[:, :, self._edges.types]
        for messages, new_messages in (
            (self._to_second, combine.reduce(potentials + first[:, None], axis=0)),
            (self._to_first, combine.reduce(potentials + second[None], axis=1)),
        ):
            messages += (1 - _DAMPING) * (
                new_messages - new_messages.max(axis=0) - messages
            )

    def node_beliefs(self, unary: np.ndarray) -> np.ndarray:
        return unary + [
            np.bincount(self._edges.first, to_first, self._n_nodes)
            + np.bincount(self._edges.second, to_second, self._n_nodes)
            for to_first, to_second in zip(self._to_first, self._to_second)
        ]

    def edge_beliefs(self, unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
        first, second = self._cavities(unary)
        return pairwise[:, :, self._edges.types] + first[:, None] + second[None]

    def _cavities(self, unary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the belief at each edge endpoint, excluding the other endpoint's message."""
        beliefs = self.node_beliefs(unary)
        return (
            beliefs[:, self._edges.first] - self._to_first,
            beliefs[:, self._edges.second] - self._to_second,
        )


@dataclass(frozen=True)
class SkipChainCrf:
    """Weights per label for the sorted ``features``, and label-pair potentials per edge type.

    The last column of ``weights`` is for unknown features, and is zero. No pair of labels has a
    higher potential than two ``other``s. If ``other`` has the highest unary score at every node of
    a text, that labelling is therefore optimal and the text can skip message passing.

    ``anchoring`` holds the anchor edge potentials, indexed by mention label, anchor label and edge
    type. They are directed, so uncued mentions can never outweigh their anchor.
    """

    features: np.ndarray
    weights: np.ndarray
    pairwise: np.ndarray
    anchoring: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        entities: Sequence[Sequence[Span]],
        epochs: int = 60,
        learning_rate: float = 0.8,
        l2: float = 0.05,
    ) -> SkipChainCrf:
        """Maximise the L2-regularised likelihood of each text's ``name`` and ``number`` spans.

        The gradient comes from loopy beliefs, with messages warm-started between AdaGrad steps.
        Only cue features may favour an entity, never a token's surface features, which avoids
        false positives in plain prose.
        """
        graph = TokenGraph(texts, list(map(pattern_spans, texts)))
        hashes = graph.features()
        targets = np.eye(len(LABELS))[:, graph.labels_of(entities)]
        features = _common_features(hashes, graph.owners)
        weights = np.zeros((len(LABELS), len(features) + 1))
        model = cls(
            features, weights, *np.zeros((2, len(LABELS), len(LABELS), N_EDGE_TYPES))
        )
        indices = model._slots(hashes)
        edges = graph.edges(np.arange(len(graph.fixed)))
        edge_targets = targets[:, None, edges.first] * targets[None, :, edges.second]
        one_hot_types = np.eye(N_EDGE_TYPES)[edges.types]
        propagation = BeliefPropagation(edges, len(graph.fixed))
        parameters = (weights[:, :-1], model.pairwise)
        surface_idx = np.setdiff1d(indices[N_CUE_TEMPLATES:], [len(features)])
        margin = _MIN_UNCERTAINTY * (np.arange(len(LABELS)) != OTHER)[:, None]
        grad_sq_sums = [np.ones_like(param) for param in parameters]
        for _ in range(epochs):
            unary = model._unary(indices, graph.fixed)
            propagation.exchange(unary, model.pairwise, np.logaddexp)
            node_errors = targets - _softmax(propagation.node_beliefs(unary), 0)
            edge_beliefs = propagation.edge_beliefs(unary, model.pairwise)
            edge_errors = edge_targets - _softmax(edge_beliefs, (0, 1))
            weight_grad = [
                np.bincount(
                    indices.ravel(), np.tile(errors, len(indices)), len(features) + 1
                )[:-1]
                for errors in node_errors
            ]
            pairwise_grad = (edge_errors + edge_errors.swapaxes(0, 1)) @ one_hot_types
            for param, sq_sum, grad in zip(
                parameters, grad_sq_sums, (weight_grad, pairwise_grad)
            ):
                regularised_grad = grad - l2 * param
                sq_sum += regularised_grad**2
                param += learning_rate * regularised_grad / np.sqrt(sq_sum)
            weights[:, surface_idx] = np.minimum(
                weights[:, surface_idx], weights[OTHER, surface_idx] - margin
            )
            np.minimum(model.pairwise, 0, out=model.pairwise)
            model.pairwise[OTHER, OTHER] = 0
        model._fit_anchoring(
            graph, model._unary(indices, graph.fixed), targets, learning_rate, l2
        )
        return model

    def tag(
        self, texts: Sequence[str], matched_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Return each text's name and number spans, excluding the patterns' ``matched_spans``."""
        graph = TokenGraph(texts, matched_spans)
        unary = self._unary(self._slots(graph.features()), graph.fixed)
        nodes = np.flatnonzero(
            np.isin(graph.owners, graph.owners[unary.argmax(axis=0) != OTHER])
        )
        unary = unary[:, nodes]
        edges = graph.edges(nodes)
        text_ids = graph.owners[nodes]
        chain_labels = self._decode(unary, edges.chains(), text_ids)
        anchor_edges = graph.anchor_edges(nodes, chain_labels != OTHER)
        unary[:, anchor_edges.second] += self.anchoring[
            :, chain_labels[anchor_edges.first], anchor_edges.types
        ]
        labels = self._decode(
            _clamp_scores(unary, chain_labels, chain_labels != OTHER), edges, text_ids
        )
        tagged_spans: list[list[Span]] = [[] for _ in texts]
        for text_id, span in graph.spans(nodes, edges, labels):
            tagged_spans[text_id].append(span)
        return tagged_spans

    def _fit_anchoring(
        self,
        graph: TokenGraph,
        unary: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
        l2: float,
    ) -> None:
        """Fit anchor potentials without the mention's other edges, so one anchor edge suffices."""
        nodes = np.arange(len(graph.fixed))
        chain_labels = self._decode(unary, graph.edges(nodes).chains(), graph.owners)
        is_anchor = (chain_labels != OTHER) & (chain_labels == targets.argmax(axis=0))
        edges = graph.anchor_edges(nodes, is_anchor)
        weights = self.anchoring.reshape(len(LABELS), -1)
        indices = chain_labels[edges.first] * N_EDGE_TYPES + edges.types
        sq_avg = np.ones_like(weights)
        for _ in range(_ANCHOR_EPOCHS):
            errors = targets[:, edges.second] - _softmax(
                unary[:, edges.second] + weights[:, indices], 0
            )
            grad = [
                np.bincount(indices, row, weights.shape[1]) for row in errors
            ] - l2 * weights
            # Decay the large early gradients (RMSProp), or updates stall before all mentions fit.
            sq_avg += (grad**2 - sq_avg) / 10
            weights += learning_rate * grad / np.sqrt(1 + sq_avg)

    def _decode(
        self, unary: np.ndarray, edges: Edges, text_ids: np.ndarray
    ) -> np.ndarray:
        """Decode node labels, repeating max-product on each text until it finds no new entities.

        Entity labels from one pass are clamped in the next, so evidence propagates over any
        distance and the loop terminates.
        """
        labels = np.full(len(text_ids), OTHER)
        is_active = np.ones(len(text_ids), dtype=bool)
        while is_active.any():
            nodes = np.flatnonzero(is_active)
            local_idx = np.cumsum(is_active) - 1
            mask = is_active[edges.first]
            active_edges = Edges(
                local_idx[edges.first[mask]],
                local_idx[edges.second[mask]],
                edges.types[mask],
            )
            scores = _clamp_scores(
                unary[:, nodes], labels[nodes], labels[nodes] != OTHER
            )
            propagation = BeliefPropagation(active_edges, len(nodes))
            for _ in range(_SWEEPS_PER_PASS):
                propagation.exchange(scores, self.pairwise, np.maximum)
            best_labels = propagation.node_beliefs(scores).argmax(axis=0)
            is_new = (best_labels != OTHER) & (labels[nodes] == OTHER)
            labels[nodes[is_new]] = best_labels[is_new]
            was_free = scores[OTHER] != _IMPOSSIBLE_SCORE
            is_active = np.isin(text_ids, text_ids[nodes[is_new & was_free]])
        return labels

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map each feature hash to its column index in ``weights``."""
        indices = pc.index_in(hashes.ravel(), pa.array(self.features)).fill_null(
            len(self.features)
        )
        return as_array(indices).astype(np.intp).reshape(hashes.shape)

    def _unary(
        self, feature_indices: np.ndarray, fixed_labels: np.ndarray
    ) -> np.ndarray:
        scores = np.array(
            [weights.take(feature_indices).sum(axis=0) for weights in self.weights]
        )
        return _clamp_scores(scores, fixed_labels, fixed_labels != FREE)


def _clamp_scores(
    scores: np.ndarray, labels: np.ndarray, is_fixed: np.ndarray
) -> np.ndarray:
    """Return the scores with the nodes in ``is_fixed`` clamped to their given labels."""
    return np.where(
        is_fixed,
        _IMPOSSIBLE_SCORE * (np.arange(len(LABELS))[:, None] != labels),
        scores,
    )


def _common_features(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Filter features by document frequency. Rare ones would only memorise individual names."""
    features, indices = np.unique(hashes, return_inverse=True)
    text_feature_pairs = np.unique(
        text_ids * len(features) + indices.reshape(hashes.shape)
    )
    doc_freq = np.bincount(
        text_feature_pairs % max(len(features), 1), minlength=len(features)
    )
    return features[doc_freq >= _MIN_TEXTS_PER_FEATURE]


def _softmax(scores: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=axis))
    return exp_scores / exp_scores.sum(axis=axis)
