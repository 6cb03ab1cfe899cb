"""A skip-chain conditional random field (Sutton and McCallum, 2004), with loopy belief propagation.

Chain edges connect adjacent tokens, and skip edges connect mentions of the same token at any distance.
Label 0 means no entity. Arrays indexed by label and node have shape (n_labels, n_nodes).
"""

from __future__ import annotations

import warnings
from itertools import product
from typing import NamedTuple

import numpy as np

from wordkin.llm.optimize import minimise
from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

N_FEATURES = 1 << 18

_SKIP = 1
_MAX_SWEEPS = 50
# Most message updates decay within this many edges. Runs where they persist get a full prefix scan, in batches.
_WALKED_EDGES = 4
_EDGES_PER_SCAN = 1 << 13
_TOLERANCE = 1e-3
_MAX_STEPS = 60
# Prior log odds that a token is not an entity, and that mentions of a token share a label.
_PRIOR_PLAIN = 2.0
_PRIOR_AGREEMENT = 8.0
_MAX_LOG_POTENTIAL = 100

# The source and destination node of each edge. A node appears at most once in each array.
Edges = tuple[np.ndarray, np.ndarray]


class Graph(NamedTuple):
    """Hashed `features` of shape (n_templates, n_nodes), with the chain and skip edges."""

    features: np.ndarray
    chain: Edges
    skip: Edges


def propagate_labels(labels: np.ndarray, skip: Edges) -> np.ndarray:
    """Replace each 0 label with that of the nearest labelled mention: forward fill first, then backward fill."""
    for senders, receivers in (skip, skip[::-1]):
        origin = np.arange(len(labels))
        is_unlabelled = labels[receivers] == 0
        receivers = receivers[is_unlabelled]
        origin[receivers] = senders[is_unlabelled]
        while len(
            receivers := receivers[origin[receivers] != origin[origin[receivers]]]
        ):
            origin[receivers] = origin[origin[receivers]]
        labels = labels[origin]
    return labels


def _ordered_runs(previous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges sorted by run and depth, and each edge's run head, given each edge's `previous` edge or -1."""
    heads = np.where(previous < 0, np.arange(len(previous)), previous)
    depths = (previous >= 0).astype(np.intp)
    while (head_depths := depths[heads]).any():
        heads, depths = heads[heads], depths + head_depths
    return np.lexsort((depths, heads)), heads


def _scan(transitions: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """Apply `transitions` to the `initial` vector as a prefix scan, normalizing each result to sum to 1."""
    inputs = np.tile(initial, (len(transitions), 1))
    outputs = np.empty_like(inputs)
    if len(transitions) > 1:
        pairs = transitions[1::2] @ transitions[:-1:2]
        outputs[1::2] = _scan(
            pairs / np.einsum("nab->n", pairs)[:, None, None], initial
        )
        inputs[2::2] = outputs[1:-1:2]
    outputs[::2] = np.einsum("nab,nb->na", transitions[::2], inputs[::2])
    return outputs / np.einsum("na->n", outputs)[:, None]


class BeliefPropagation:
    """Sum-product message passing, run until convergence. Inference is exact on acyclic components.

    One sweep propagates updates along an entire run (path) of edges of one type, whatever its length. Messages may
    never converge on cycles, so after `_MAX_SWEEPS` the latest ones are used and a warning is issued.
    """

    def __init__(
        self, scores: np.ndarray, edges: tuple[Edges, ...], pair_scores: np.ndarray
    ):
        self._edges = edges
        self._potentials = np.exp(
            np.clip(pair_scores, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL)
        )
        self._top = scores.max(axis=0)
        self._products = np.exp(scores - self._top)
        self._inboxes = [
            [np.ones((len(scores), len(nodes))) for nodes in endpoints]
            for endpoints in edges
        ]
        self._heard_in = np.zeros(scores.shape[1], np.int8)
        self._edge_at = np.full((len(edges), 2, scores.shape[1]), -1)
        for edge_type, side in product(range(len(edges)), (0, 1)):
            self._edge_at[edge_type, side, edges[edge_type][side]] = np.arange(
                len(edges[edge_type][side])
            )
        self._runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for sweep in range(1, _MAX_SWEEPS + 1):
            for edge_type, to_side in product(range(len(edges)), (1, 0)):
                self._send(edge_type, to_side, sweep)
            if not (self._heard_in == sweep).any():
                break
        else:
            warnings.warn(
                f"beliefs have not settled after {_MAX_SWEEPS} sweeps",
                RuntimeWarning,
                stacklevel=2,
            )
        self.marginals = self._products / self._products.sum(axis=0)

    def _send(self, edge_type: int, to_side: int, sweep: int) -> None:
        """Propagate messages from recently updated nodes towards `to_side` until changes are within tolerance."""
        endpoints = self._edges[edge_type]
        inboxes = self._inboxes[edge_type]
        potential = (
            self._potentials[edge_type].T if to_side else self._potentials[edge_type]
        )

        def get_cavity_beliefs(ids: np.ndarray) -> np.ndarray:
            return self._products.take(endpoints[1 - to_side][ids], axis=1) / inboxes[
                1 - to_side
            ].take(ids, axis=1)

        def update_messages(ids: np.ndarray, message: np.ndarray) -> np.ndarray:
            receivers = endpoints[to_side][ids]
            ratio = message / inboxes[to_side].take(ids, axis=1)
            inboxes[to_side][:, ids] = message
            self._products[:, receivers] = (
                self._products.take(receivers, axis=1) * ratio
            )
            updated_nodes = receivers[np.abs(ratio - 1).max(axis=0) > _TOLERANCE]
            self._heard_in[updated_nodes] = sweep
            return updated_nodes

        pending = np.flatnonzero(self._heard_in[endpoints[1 - to_side]] >= sweep - 1)
        for _ in range(_WALKED_EDGES):
            message = np.einsum("ba,an->bn", potential, get_cavity_beliefs(pending))
            next_edges = self._edge_at[
                edge_type,
                1 - to_side,
                update_messages(pending, message / message.sum(axis=0)),
            ]
            if not len(pending := next_edges[next_edges >= 0]):
                return
        if edge_type not in self._runs:
            self._runs[edge_type] = _ordered_runs(
                self._edge_at[edge_type, 1, endpoints[0]]
            )
        order, heads = self._runs[edge_type]
        needs_scan = np.zeros(len(heads), bool)
        needs_scan[heads[pending]] = True
        scan_edges = order[needs_scan[heads[order]]][:: 1 if to_side else -1]
        for start in range(0, len(scan_edges), _EDGES_PER_SCAN):
            pending = scan_edges[start : start + _EDGES_PER_SCAN]
            previous = self._edge_at[
                edge_type, to_side, endpoints[1 - to_side][pending]
            ]
            incoming = np.where(
                previous < 0, 1, inboxes[to_side].take(previous, axis=1)
            )
            local_beliefs = get_cavity_beliefs(pending) / incoming
            transitions = (
                potential
                * np.ascontiguousarray((local_beliefs / local_beliefs.sum(axis=0)).T)[
                    :, None, :
                ]
            )
            # Identical columns make a run's first transition independent of the preceding run.
            transitions[previous < 0] = transitions[previous < 0].sum(
                axis=2, keepdims=True
            )
            update_messages(pending, _scan(transitions, incoming[:, 0]).T)

    def labels_without(self, edge_type: int) -> np.ndarray:
        """Return each node's most likely label, excluding its incoming messages on edges of `edge_type`."""
        products = self._products.copy()
        for nodes, inbox in zip(self._edges[edge_type], self._inboxes[edge_type]):
            products[:, nodes] /= inbox
        return products.argmax(axis=0)

    def summary(self) -> tuple[float, np.ndarray]:
        """Return the Bethe estimate of the log partition function and expected label pair counts per edge type."""
        log_partition = np.sum(self._top + np.log(self._products.sum(axis=0)))
        pair_counts = []
        for endpoints, inboxes, potential in zip(
            self._edges, self._inboxes, self._potentials
        ):
            src_beliefs, dst_beliefs = (
                self.marginals[:, nodes] / inbox
                for nodes, inbox in zip(endpoints, inboxes)
            )
            normalizers = (src_beliefs * (potential @ dst_beliefs)).sum(axis=0)
            log_partition += np.log(normalizers).sum()
            pair_counts.append(
                potential * ((src_beliefs / normalizers) @ dst_beliefs.T)
            )
        return log_partition, np.array(pair_counts)


class SkipChainModel(NamedTuple):
    """CRF parameters: per-label biases, feature weights, and pairwise label scores for chain and skip edges."""

    bias: np.ndarray
    weights: np.ndarray
    pair_scores: np.ndarray

    @classmethod
    def untrained(cls, n_labels: int, n_features: int) -> SkipChainModel:
        identity = np.eye(n_labels)
        pair_scores = np.array([0 * identity, _PRIOR_AGREEMENT * (identity - 1)])
        return cls(
            _PRIOR_PLAIN * identity[0], np.zeros((n_labels, n_features)), pair_scores
        )

    def infer(
        self, graph: Graph, evidence: np.ndarray | None = None
    ) -> BeliefPropagation:
        """Run belief propagation, clamping each node with a non-zero label in `evidence` to that label."""
        scores = self.bias[:, None] + sum(
            self.weights.take(template, axis=1) for template in graph.features
        )
        if evidence is not None:
            clamped = np.flatnonzero(evidence)
            scores[:, clamped] = -np.inf
            scores[evidence[clamped], clamped] = 0
        return BeliefPropagation(scores, (graph.chain, graph.skip), self.pair_scores)

    def label(self, graph: Graph, evidence: np.ndarray) -> np.ndarray:
        """Predict labels, propagating them to unlabelled mentions where skip edges favour agreement, as in training.

        With marginals alone, many mentions in uninformative contexts could outweigh a single informative one.
        """
        favours_agreement = (
            self.pair_scores[_SKIP].diagonal() > self.pair_scores[_SKIP, :, 0]
        )
        beliefs = self.infer(graph, evidence)
        marginal_labels = beliefs.marginals.argmax(axis=0)
        labels = np.where(
            marginal_labels, marginal_labels, beliefs.labels_without(_SKIP)
        )
        return np.where(
            labels,
            labels,
            propagate_labels(labels * favours_agreement[labels], graph.skip),
        )


def _flatten(*arrays: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ravel(array) for array in arrays])


def fit_skip_chain(
    graph: Graph, labels: np.ndarray, n_labels: int, ridge: float = 0.05
) -> SkipChainModel:
    """Fit the CRF by maximum conditional likelihood, with an L2 penalty `ridge` centred on the untrained model."""
    is_seen = np.bincount(graph.features.ravel(), minlength=N_FEATURES) > 0
    seen_features, graph = np.flatnonzero(is_seen), graph._replace(
        features=(np.cumsum(is_seen) - 1)[graph.features]
    )
    prior = SkipChainModel.untrained(n_labels, len(seen_features))
    initial_parameters = _flatten(*prior)
    offsets = np.cumsum([part.size for part in prior])

    def unflatten(parameters: np.ndarray) -> SkipChainModel:
        return SkipChainModel(
            *(
                flat.reshape(part.shape)
                for flat, part in zip(np.split(parameters, offsets), prior)
            )
        )

    def count_features(marginals: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
        tiled_marginals = (np.tile(probs, len(graph.features)) for probs in marginals)
        feature_counts = [
            np.bincount(graph.features.ravel(), probs, len(seen_features))
            for probs in tiled_marginals
        ]
        return _flatten(marginals.sum(axis=1), np.array(feature_counts), pair_counts)

    one_hot = np.eye(n_labels)[:, labels]
    observed_pairs = np.array(
        [one_hot[:, src] @ one_hot[:, dst].T for src, dst in (graph.chain, graph.skip)]
    )
    observed_counts = count_features(one_hot, observed_pairs)

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        beliefs = unflatten(parameters).infer(graph)
        delta = parameters - initial_parameters
        log_partition, pair_counts = beliefs.summary()
        loss = (
            log_partition - parameters @ observed_counts + ridge * (delta @ delta) / 2
        )
        return (
            loss,
            count_features(beliefs.marginals, pair_counts)
            - observed_counts
            + ridge * delta,
        )

    fitted = unflatten(
        minimise(compute_loss_and_gradient, initial_parameters, _MAX_STEPS)
    )
    weights = np.zeros((n_labels, N_FEATURES), np.float32)
    weights[:, seen_features] = fitted.weights
    return fitted._replace(weights=weights)
