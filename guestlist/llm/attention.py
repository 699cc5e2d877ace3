"""A small causal self-attention language model in NumPy, for the tasks that train and apply it.

One attention layer with a learned bias per distance and one feed-forward layer lead into a hierarchical softmax over
a Huffman tree (Morin and Bengio, 2005). Its probabilities sum to one over the whole vocabulary, yet a token costs
only the two or three nodes on its path.

The model reads *windows* of `CONTEXT` + 1 ids and predicts their last `STRIDE` ids. Consecutive windows overlap, so
every token of a text is predicted exactly once, from more than ``CONTEXT - STRIDE`` tokens before it.
"""

import heapq
import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from guestlist.llm.arrays import RaggedArray, concat_ranges

CONTEXT, STRIDE = 32, 16
# Fills up the last window of a text, and is not scored.
PADDING = -1

_WIDTH, _BRANCHES = 32, 32
_MAX_LOGIT = 40.0
_SCORING_BATCH_SIZE = 512
# So many of them pass through the layers at a time, which keeps their activations in the processor's cache.
_LAYER_BATCH_SIZE = 64
# An Adam step takes so many parameters at a time, which keeps them in the processor's cache.
_ADAM_CHUNK_SIZE = 16_384
_RELATIVE_POSITIONS = np.subtract.outer(
    np.arange(CONTEXT - STRIDE, CONTEXT), np.arange(CONTEXT)
)
_CAUSAL_MASK = _RELATIVE_POSITIONS >= 0


def build_context_windows(
    ids: RaggedArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all texts, and how many each has. ``end_id`` follows a text and also stands for all before it."""
    counts = ids.lengths // STRIDE + 1
    lead = CONTEXT + 1 - STRIDE
    spans = lead + counts * STRIDE
    starts = np.cumsum(spans) - spans
    stream = np.full(spans.sum(), PADDING, np.int32)
    stream[np.add.outer(starts, np.arange(lead))] = stream[
        starts + lead + ids.lengths
    ] = end_id
    stream[concat_ranges(starts + lead, ids.lengths)] = ids.values
    firsts = np.repeat(starts, counts) + STRIDE * concat_ranges(0, counts)
    return np.lib.stride_tricks.sliding_window_view(stream, CONTEXT + 1)[firsts], counts


class Weights(NamedTuple):
    """Views of one flat vector of parameters, or of their gradient."""

    embedding: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    value: np.ndarray
    up: np.ndarray
    down: np.ndarray
    nodes: np.ndarray
    node_bias: np.ndarray


class _Activations(NamedTuple):
    context: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    attended: np.ndarray
    expanded: np.ndarray
    hidden: np.ndarray


class _TreePaths(NamedTuple):
    """One row for each node on the path of each target.

    It has the target's place, the edge that it takes, the odds of all branches without the node's bias, and their
    sum with it. ``inputs`` are the hidden states in the ``order`` of their targets, and each of the ``visits`` has
    a node, its stretch of the inputs and its stretch of the rows.
    """

    tokens: np.ndarray
    edges: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    order: np.ndarray
    inputs: np.ndarray
    visits: list[tuple[int, slice, slice]]

    def taken(self) -> np.ndarray:
        """Where each row's own branch lies in the flattened odds."""
        return np.arange(0, self.odds.size, _BRANCHES) + (self.edges & (_BRANCHES - 1))


class AttentionModel:
    """A model over the ids below ``len(counts)``. Until it is trained, it predicts their shares of ``counts``.

    The ids that were never counted share one leaf of the tree equally. All ``parameters`` lie in one flat vector.
    """

    def __init__(self, counts: np.ndarray):
        seen = np.flatnonzero(counts)
        unseen = np.flatnonzero(counts == 0)
        leaf_counts = [
            *counts[seen].tolist(),
            *[1 + np.count_nonzero(counts == 1)] * bool(len(unseen)),
        ]
        leaves, self._borders = _build_huffman_tree(leaf_counts)
        # A symbol is a leaf's place from left to right. Padding looks up the last entry, which lies beyond the tree.
        places = np.argsort(leaves)
        self._symbols = np.append(np.full(len(counts), places[-1]), len(leaves)).astype(
            np.int32
        )
        self._symbols[seen] = places[: len(seen)]
        self._leaf_shares = np.append(
            np.where(counts == 0, -math.log(max(len(unseen), 1)), 0.0), 0.0
        )

        square = (_WIDTH, _WIDTH)
        nodes = len(self._borders)
        self._shapes = (len(leaves) + 1, _WIDTH), square, (CONTEXT,), *[square] * 3
        self._shapes += (nodes, _WIDTH, _BRANCHES), (nodes, _BRANCHES)
        noise = np.random.default_rng(0).standard_normal(
            sum(map(math.prod, self._shapes)), np.float32
        )
        self.parameters = 0.1 * noise
        weights = self.weights(self.parameters)
        weights.nodes[:], weights.distance_bias[:] = 0, -np.log1p(np.arange(CONTEXT))
        masses = np.diff(
            np.cumsum([0, *(leaf_counts[leaf] for leaf in leaves)])[self._borders]
        )
        weights.node_bias[:] = np.log(
            np.maximum(
                masses / masses.sum(axis=1, keepdims=True), math.exp(-_MAX_LOGIT)
            )
        )

    def weights(self, flat: np.ndarray) -> Weights:
        """The named parts of a flat vector."""
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes, strict=True)
            )
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The natural logarithm of the probability of each predicted id of each window; 0 for padding."""
        weights = self.weights(self.parameters)
        result = self._leaf_shares.take(windows[:, -STRIDE:])
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            symbols = self._symbols.take(windows[start : start + _SCORING_BATCH_SIZE])
            choices = self._choose(
                weights,
                _hidden_states(weights, symbols[:, :-1]),
                symbols[:, -STRIDE:].ravel(),
            )
            chosen = np.log(
                choices.odds.take(choices.taken()) / choices.totals
            ) + weights.node_bias.take(choices.edges)
            by_token = np.bincount(choices.tokens, chosen, len(symbols) * STRIDE)
            result[start : start + _SCORING_BATCH_SIZE] += by_token.reshape(-1, STRIDE)
        return result

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """The gradient of minus the sum of the `log_probabilities`."""
        flat = np.zeros_like(self.parameters)
        self._differentiate(self.weights(self.parameters), windows, self.weights(flat))
        return flat

    def train(self, steps: Iterable[tuple[np.ndarray, float]]) -> None:
        """Take one Adam step for each minibatch of windows and its learning rate."""
        # Replicas are shallow copies, which share their first parameters.
        self.parameters = self.parameters.copy()
        gradient, momentum, variance = np.zeros(
            (3, len(self.parameters)), self.parameters.dtype
        )
        weights = self.weights(self.parameters)
        slopes = self.weights(gradient)
        for number, (windows, rate) in enumerate(steps, 1):
            self._differentiate(weights, windows, slopes)
            unbiased_rate = rate * math.sqrt(1 - 0.99**number) / (1 - 0.9**number)
            for start in range(0, len(gradient), _ADAM_CHUNK_SIZE):
                part = slice(start, start + _ADAM_CHUNK_SIZE)
                _adam_step(
                    self.parameters[part],
                    gradient[part],
                    momentum[part],
                    variance[part],
                    unbiased_rate,
                )

    def _differentiate(
        self, weights: Weights, windows: np.ndarray, slopes: Weights
    ) -> None:
        """Leave the `gradient` in ``slopes``, which must hold zeros."""
        symbols = self._symbols.take(windows)
        state = _forward(weights, symbols[:, :-1])
        choices = self._choose(weights, state.hidden, symbols[:, -STRIDE:].ravel())

        d_hidden = _tree_backward(weights, choices, slopes).reshape(
            state.attended.shape
        )
        d_expanded = _linear_backward(
            state.expanded, weights.down, d_hidden, slopes.down
        )
        d_expanded *= state.expanded > 0
        d_attended = _linear_backward(state.attended, weights.up, d_expanded, slopes.up)
        d_attended += d_hidden
        d_gathered = _linear_backward(
            state.gathered, weights.value, d_attended, slopes.value
        )
        d_scores = d_gathered @ state.context.mT
        d_scores *= state.attention
        d_scores -= state.attention * _row_sums(d_scores)[..., None]
        slopes.distance_bias[:] = np.bincount(
            _RELATIVE_POSITIONS[_CAUSAL_MASK], d_scores.sum(axis=0)[_CAUSAL_MASK]
        )

        d_current = _linear_backward(
            state.context[:, -STRIDE:],
            weights.query_key,
            d_scores @ state.context,
            slopes.query_key,
        )
        d_current += d_attended
        d_context = state.attention.mT @ d_gathered
        d_context += d_scores.mT @ state.queries
        d_context[:, -STRIDE:] += d_current
        _scatter_add_rows(slopes.embedding, symbols[:, :-1], d_context)

    def _choose(
        self, weights: Weights, hidden: np.ndarray, targets: np.ndarray
    ) -> _TreePaths:
        # Once the targets are sorted, those below a node lie together, and one product per node serves them all.
        order = np.argsort(targets)
        cuts = np.cumsum(
            np.bincount(targets + 1, minlength=len(weights.embedding))
        ).take(self._borders)
        nodes = np.flatnonzero(cuts[:, -1] > cuts[:, 0])
        firsts = cuts[nodes, 0]
        sizes = cuts[nodes, -1] - cuts[nodes, 0]
        tokens = order[concat_ranges(firsts, sizes)]
        inputs = hidden.take(order, axis=0)
        priors = np.exp(weights.node_bias)
        odds = np.empty((len(tokens), _BRANCHES), hidden.dtype)
        totals = np.empty(len(tokens), hidden.dtype)
        visits, filled = [], 0
        for node, first, size in zip(
            nodes.tolist(), firsts.tolist(), sizes.tolist(), strict=True
        ):
            below = slice(first, first + size)
            rows = slice(filled, filled + size)
            filled = filled + size
            inputs[below].dot(weights.nodes[node], odds[rows])
            visits.append((node, below, rows))
        _exp_in_place(odds)
        for node, _, rows in visits:
            odds[rows].dot(priors[node], totals[rows])
        edges = np.repeat(np.arange(priors.size), np.diff(cuts).ravel())
        return _TreePaths(tokens, edges, odds, totals, order, inputs, visits)


def _forward(weights: Weights, symbols: np.ndarray) -> _Activations:
    """Run the layers for the last `STRIDE` positions of each row, each seeing only itself and those before."""
    context = weights.embedding.take(symbols, axis=0)
    current = context[:, -STRIDE:]
    # One small product per window is about twice as fast as a single tall one.
    queries = current @ weights.query_key
    attention = _exp_in_place(queries @ context.mT)
    attention *= np.exp(weights.distance_bias)[_RELATIVE_POSITIONS] * _CAUSAL_MASK
    attention /= _row_sums(attention)[..., None]
    gathered = attention @ context
    attended = _chunked_matmul(gathered, weights.value)
    attended += current
    expanded = _chunked_matmul(attended, weights.up)
    hidden = _chunked_matmul(np.clip(expanded, 0, np.inf, out=expanded), weights.down)
    hidden += attended
    return _Activations(
        context,
        queries,
        attention,
        gathered,
        attended,
        expanded,
        hidden.reshape(-1, _WIDTH),
    )


def _hidden_states(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """The last layer of `_attend`, without keeping the others."""
    starts = range(0, len(symbols), _LAYER_BATCH_SIZE)
    return np.concatenate(
        [
            _forward(weights, symbols[start : start + _LAYER_BATCH_SIZE]).hidden
            for start in starts
        ]
    )


def _chunked_matmul(inputs: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``inputs @ matrix``. For contiguous inputs, a few products of middle size are faster than one per window."""
    return (inputs.reshape(STRIDE, -1, _WIDTH) @ matrix).reshape(inputs.shape)


def _linear_backward(
    inputs: np.ndarray, matrix: np.ndarray, d_outputs: np.ndarray, slope: np.ndarray
) -> np.ndarray:
    """Pass a gradient back through ``inputs @ matrix``, and leave that of the matrix in ``slope``."""
    np.dot(inputs.reshape(-1, _WIDTH).T, d_outputs.reshape(-1, _WIDTH), out=slope)
    return _chunked_matmul(d_outputs, np.ascontiguousarray(matrix.T))


def _tree_backward(
    weights: Weights, choices: _TreePaths, slopes: Weights
) -> np.ndarray:
    """The gradient of the hidden states. That of the nodes is left in ``slopes``, and the odds are overwritten."""
    d_logits = choices.odds
    d_inputs = np.zeros_like(choices.inputs)
    d_logits *= np.exp(weights.node_bias).take(choices.edges // _BRANCHES, axis=0)
    d_logits /= choices.totals[:, None]
    d_logits.reshape(-1)[choices.taken()] -= 1
    _scatter_add_rows(slopes.node_bias, choices.edges[:, None] // _BRANCHES, d_logits)
    for node, below, rows in choices.visits:
        d_own, d_below = d_logits[rows], d_inputs[below]
        choices.inputs[below].T.dot(d_own, slopes.nodes[node])
        d_below += d_own.dot(weights.nodes[node].T)
    places = np.empty_like(choices.order)
    places[choices.order] = np.arange(len(places))
    return d_inputs.take(places, axis=0)


def _scatter_add_rows(table: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add rows to those of the table at a matrix of ``places``. As complex numbers, two columns are added at once."""
    pair = np.result_type(table, np.complex64)
    n_pairs = table.shape[1] // 2
    cells = np.repeat(places.astype(np.intp) * n_pairs, n_pairs, axis=1)
    cells += np.arange(cells.shape[1]) % n_pairs
    np.add.at(table.reshape(-1).view(pair), cells.ravel(), rows.reshape(-1).view(pair))


def _adam_step(
    values: np.ndarray,
    gradient: np.ndarray,
    momentum: np.ndarray,
    variance: np.ndarray,
    rate: float,
) -> None:
    """One Adam step in place, which leaves zeros in ``gradient``."""
    change = gradient - momentum
    change *= 0.1
    momentum += change
    gradient *= gradient
    gradient -= variance
    gradient *= 0.01
    variance += gradient
    np.sqrt(variance, out=gradient)
    gradient += 1e-2
    np.multiply(momentum, rate, out=change)
    change /= gradient
    values -= change
    gradient.fill(0)


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the last axis. For short rows, a product is several times faster than `np.sum`."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


def _build_huffman_tree(counts: list[int]) -> tuple[list[int], np.ndarray]:
    """The leaves from left to right, and for each inner node the places among them where its branches begin and end."""
    heap = sorted((count, leaf, leaf) for leaf, count in enumerate(counts))
    # Only the first, rarest node may be short of branches.
    fan_out = min((len(heap) - 2) % (_BRANCHES - 1) + 2, len(heap))
    while len(heap) >= fan_out:
        totals, names, subtrees = zip(
            *(heapq.heappop(heap) for _ in range(fan_out)), strict=True
        )
        heapq.heappush(heap, (sum(totals), min(names), subtrees))
        fan_out = _BRANCHES
    leaves, borders = [], []

    def walk(subtree: tuple | int) -> int:
        start = len(leaves)
        if isinstance(subtree, int):
            leaves.append(subtree)
        else:
            starts = [walk(branch) for branch in subtree]
            borders.append(starts + [len(leaves)] * (_BRANCHES + 1 - len(starts)))
        return start

    walk(heap[0][2])
    return leaves, np.array(borders)
