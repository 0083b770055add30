"""A small neural network that predicts a masked token from a bidirectional context window.

The context embeddings are concatenated and passed through one tanh layer. The output is a
class-based softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001), followed by a
binary hierarchical softmax within the target class (Morin and Bengio, 2005).
It is exactly normalised, and its cost is logarithmic in the vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from isotherm.llm.batches import segment_arange, put_rows
from isotherm.llm.halvings import TILE_SIZE, Ways

SYMBOLS_PER_STEP = 16_000
SYMBOLS_PER_SORT = 1 << 20
# Positions with the same token are scored together in bundles of these sizes.
BUNDLE_SIZES = (64, 16, 8, 7, 6, 5, 4, 3, 2, 1)
# Exponentiating a logit up to this magnitude neither overflows nor underflows in float32.
MAX_SAFE_LOGIT = 60

# Sparse gradient: (layer index, row indices, copy of those rows' weights, their loss gradient).
Gradient = tuple[int, np.ndarray, np.ndarray, np.ndarray]
EMBEDDINGS, MIXER, BY_CLASS, BY_FORK = range(4)


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. ``reach`` is the number of context tokens on each side of the target."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 16
    classes: int = 32


@dataclass(frozen=True)
class WindowNetwork:
    """Masked token model. Class ``c`` covers token ids from ``class_bounds[c]`` to the next bound.

    All weights are stored in the flat ``parameters`` vector so that replicas are easy to average.
    """

    architecture: Architecture
    class_bounds: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, architecture: Architecture, seed: int
    ) -> "WindowNetwork":
        """Initialise a network that predicts the smoothed unigram distribution in any context.

        ``counts`` must be in descending order. Classes have roughly equal total counts, so
        frequent tokens need few binary splits or none.
        """
        cum_counts = np.append(0, np.cumsum(counts + 0.1))
        thresholds = np.linspace(0, cum_counts[-1], architecture.classes + 1)
        bounds = np.unique(np.searchsorted(cum_counts, thresholds))
        empty = cls(architecture, bounds, np.empty(0, np.float32))
        network = empty.with_parameters(
            np.zeros(sum(map(np.prod, empty._shapes())), np.float32)
        )
        embeddings, w_hidden, w_class, w_node = network._layers(network.parameters)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        w_hidden[:-1] = rng.normal(0, len(w_hidden) ** -0.5, w_hidden[:-1].shape)
        w_class[:, -1] = np.log(np.diff(cum_counts[bounds]))
        low, high = bounds[:-1], bounds[1:]
        while (splittable := high - low > 1).any():
            low, high = low[splittable], high[splittable]
            mid = (low + high) // 2
            w_node[mid, -1] = np.log(
                (cum_counts[high] - cum_counts[mid])
                / (cum_counts[mid] - cum_counts[low])
            )
            low = np.append(low, mid)
            high = np.append(mid, high)
        return network

    @property
    def edge(self) -> int:
        """The padding token id, used for positions before and after a text."""
        return int(self.class_bounds[-1])

    def with_parameters(self, parameters: np.ndarray) -> "WindowNetwork":
        return replace(self, parameters=parameters.astype(np.float32))

    def log_probabilities(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of the token at each position, given only its context."""
        scores = np.empty(len(positions), self.parameters.dtype)
        for start in range(0, len(positions), SYMBOLS_PER_SORT):
            chunk = positions[start : start + SYMBOLS_PER_SORT]
            for targets, indices in _iter_symbol_bundles(tokens.take(chunk)):
                scores[start + indices] = self._scores(
                    tokens, chunk.take(indices), targets
                )
        return scores

    def gradient(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the dense gradient of the negative sum of :meth:`log_probabilities`."""
        gradient = np.zeros_like(self.parameters)
        layers = self._layers(gradient)
        for layer, rows, _, grad in self._slopes(tokens, positions):
            layers[layer][rows] += grad
        return gradient

    def blank_history(self) -> list[np.ndarray]:
        """Return the initial state for :meth:`learn`: one squared-gradient accumulator per row."""
        return [np.ones(rows, np.float32) for rows, _ in self._shapes()]

    def learn(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        lr: float,
        accumulators: list[np.ndarray],
    ) -> None:
        """Apply one row-wise AdaGrad step in place, updating only the rows the batch uses."""
        layers = self._layers(self.parameters)
        for layer, rows, weights, grad in self._slopes(tokens, positions):
            sum_squares = np.einsum("ij,ij->i", grad, grad) / grad.shape[1]
            sum_squares += accumulators[layer].take(rows)
            accumulators[layer][rows] = sum_squares
            grad *= (lr / np.sqrt(sum_squares))[:, None]
            weights -= grad
            put_rows(layers[layer], rows, weights)

    def _shapes(self) -> list[tuple[int, int]]:
        """Return the shape of each layer's weight matrix.

        The last row of the hidden layer and the last column of both output layers are biases.
        Each internal tree node is indexed by the first token id in its right subtree.
        """
        arch = self.architecture
        return [
            (self.edge + 1, arch.embedding),
            (2 * arch.reach * arch.embedding + 1, arch.hidden),
            (len(self.class_bounds) - 1, arch.hidden + 1),
            (self.edge, arch.hidden + 1),
        ]

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for rows, columns in self._shapes():
            layers.append(vector[start : start + rows * columns].reshape(rows, columns))
            start += rows * columns
        return layers

    @cached_property
    def _marks(self) -> np.ndarray:
        """Scratch buffer indexed by token id, used to deduplicate tokens without sorting."""
        return np.empty(self.edge + 1, np.int32)

    def _context(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each position's context ids (row), inputs (row) and activations (column)."""
        embeddings, w_hidden, _, _ = self._layers(self.parameters)
        radius = self.architecture.reach
        shifted = [
            tokens.take(positions + step) for step in range(-radius, radius + 1) if step
        ]
        context_ids = np.stack(shifted, axis=1, dtype=np.intp)
        inputs = embeddings.take(context_ids, axis=0).reshape(-1, len(w_hidden) - 1)
        hidden = np.empty((w_hidden.shape[1] + 1, len(inputs)), inputs.dtype)
        preact = np.matmul(w_hidden[:-1].T, inputs.T, out=hidden[:-1])
        preact += w_hidden[-1][:, None]
        np.tanh(preact, out=preact)
        hidden[-1] = 1
        return context_ids, inputs, hidden

    def _route(self, targets: np.ndarray, batch_size: int) -> tuple[np.ndarray, Ways]:
        """Return the targets' flat indices in the (class, position) logits and their tree paths."""
        bounds = self.class_bounds
        classes = np.repeat(
            np.arange(len(bounds) - 1), np.diff(np.searchsorted(targets, bounds))
        )
        paths = Ways.to(targets, bounds.take(classes), np.diff(bounds).take(classes))
        if batch_size > len(targets):
            classes = classes.repeat(batch_size // len(targets))
        return classes * batch_size + np.arange(batch_size), paths

    def _scores(
        self, tokens: np.ndarray, positions: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return log probabilities for equal-sized bundles of positions, one per sorted target."""
        _, _, w_class, w_node = self._layers(self.parameters)
        _, _, hidden = self._context(tokens, positions)
        target_indices, paths = self._route(targets, len(positions))
        logits = _compute_logits(w_class, hidden)
        scores = logits.take(target_indices) * math.log(2)
        scores -= np.log(np.exp2(logits, out=logits).sum(axis=0))
        return scores + paths.log_probabilities(w_node, hidden)

    def _slopes(self, tokens: np.ndarray, positions: np.ndarray) -> list[Gradient]:
        embeddings, w_hidden, w_class, w_node = self._layers(self.parameters)
        _, order = _sort_with_indices(tokens.take(positions))
        # Pad the last tile with the last position. Its errors are zeroed, so it adds no gradient.
        positions = positions.take(
            np.append(order, order[-1:].repeat(-len(order) % TILE_SIZE))
        )
        target_indices, paths = self._route(tokens.take(positions), len(positions))
        context_ids, inputs, hidden = self._context(tokens, positions)
        errors = _compute_logits(w_class, hidden)
        np.exp2(errors, out=errors)
        errors *= 1 / errors.sum(axis=0)
        errors.reshape(-1)[target_indices] -= 1
        errors[:, len(order) :] = paths.turns[:, len(order) :] = 0

        d_w_class = errors @ hidden.T
        d_preact = w_class[:, :-1].T @ errors
        *node_gradient, d_hidden = paths.slopes(w_node, hidden)
        d_preact += d_hidden[:-1]
        d_preact *= 1 - hidden[:-1] ** 2
        d_w_hidden = np.vstack([(d_preact @ inputs).T, d_preact.sum(axis=1)])
        d_inputs = (d_preact.T @ w_hidden[:-1].T).reshape(-1, embeddings.shape[1])
        used_ids, d_embeddings = self._sums_by_symbol(context_ids.ravel(), d_inputs)
        return [
            (BY_FORK, *node_gradient),
            (BY_CLASS, np.arange(len(w_class)), w_class.copy(), d_w_class),
            (MIXER, np.arange(len(w_hidden)), w_hidden.copy(), d_w_hidden),
            (EMBEDDINGS, used_ids, embeddings.take(used_ids, axis=0), d_embeddings),
        ]

    def _sums_by_symbol(
        self, tokens: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the rows of ``values`` by token. Return the unique ids, unordered, and their sums."""
        indices = np.arange(len(tokens), dtype=np.int32)
        self._marks[tokens] = indices
        unique_ids = tokens.compress(self._marks.take(tokens) == indices)
        self._marks[unique_ids] = indices[: len(unique_ids)]
        inverse_indices = self._marks.take(tokens).astype(np.intp)
        sums = np.zeros((len(unique_ids), values.shape[1]), values.dtype)
        # Viewing column pairs as complex numbers adds two columns for the cost of one.
        view_dtype = (
            values.dtype
            if values.shape[1] % 2
            else np.result_type(values, np.complex64)
        )
        for totals, column in zip(sums.view(view_dtype).T, values.view(view_dtype).T):
            np.add.at(totals, inverse_indices, column)
        return unique_ids, sums


def _sort_with_indices(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted tokens and their original indices. Sorting packed pairs outperforms argsort."""
    packed = tokens.astype(np.int64) << 32 | np.arange(len(tokens))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _iter_symbol_bundles(tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (token per bundle, indices) for batches of equal-sized bundles covering ``tokens``."""
    sorted_tokens, order = _sort_with_indices(tokens)
    run_starts = np.flatnonzero(
        np.append(True, sorted_tokens[1:] != sorted_tokens[:-1])
    )
    remaining = np.diff(run_starts, append=len(sorted_tokens))
    for size in BUNDLE_SIZES:
        runs = np.flatnonzero(remaining >= size)
        counts = remaining[runs] // size
        remaining[runs] -= counts * size
        offsets = (
            np.repeat(run_starts[runs] + remaining[runs], counts)
            + segment_arange(counts) * size
        )
        for start in range(0, len(offsets), SYMBOLS_PER_STEP // size):
            batch = offsets[start : start + SYMBOLS_PER_STEP // size]
            yield sorted_tokens.take(batch), order.take(
                (batch[:, None] + np.arange(size)).ravel()
            )


def _compute_logits(weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    """Return base-2 logits with shape (classes, positions).

    Subtracts the maximum for numerical stability if activations in [-1, 1] could make them too large.
    """
    logits = (weights / math.log(2)) @ hidden
    if np.abs(weights).sum(axis=1).max() > MAX_SAFE_LOGIT:
        logits -= logits.max(axis=0)
    return logits
