"""A second-order factorisation machine for binary classification.

Each pairwise feature interaction is weighted by the dot product of the features' latent factors.
The sum over all pairs equals (square of the sum - sum of the squares) / 2, so the cost per row is
linear in its number of non-zero features (Rendle, "Factorization Machines", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from isotherm.llm.batches import sizes_to_offsets, sum_segments


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_ids: np.ndarray) -> "SparseRows":
        sizes = self.offsets[row_ids + 1] - self.offsets[row_ids]
        offsets = sizes_to_offsets(sizes)
        indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_ids] - offsets[:-1], sizes
        )
        return SparseRows(self.features[indices], self.values[indices], offsets)


@dataclass
class FactorisationMachine:
    """Model with one ``table`` column per feature: its linear weight, then its latent factors."""

    bias: float
    table: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.margins(rows)[0])

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's log-odds, plus the weighted terms and row sums reused in training."""
        terms = self.table.take(rows.features, axis=1)
        terms *= rows.values
        sums = np.array([sum_segments(factor, rows.offsets) for factor in terms])
        sum_squares = sum_segments(
            np.einsum("ij,ij->j", terms[1:], terms[1:]), rows.offsets
        )
        interactions = ((sums[1:] ** 2).sum(axis=0) - sum_squares) / 2
        return self.bias + sums[0].astype(float) + interactions, terms, sums


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    feature_count: int,
    rank: int = 8,
    l2_penalty: float = 1.0,
    min_steps: int = 500,
    batch_size: int = 64,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> FactorisationMachine:
    """Minimise the logistic loss plus ``l2_penalty`` / 2 times the squared L2 norm with AdaGrad.

    Training runs as many full, shuffled epochs as needed to reach ``min_steps`` minibatches.
    Unseen features keep zero weights. With no training rows, every probability is 0.5.
    """
    rng = np.random.default_rng(seed)
    occurrences = np.bincount(rows.features, minlength=feature_count)
    params = rng.normal(0, 0.01, (1 + rank, feature_count)).astype(np.float32)
    params[0] = params[:, occurrences == 0] = 0
    model = FactorisationMachine(
        np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)), params
    )
    accumulators = np.full_like(params, 0.1)
    bias_accumulator = 0.1
    for row_ids in _iter_minibatches(len(labels), batch_size, min_steps, rng):
        batch = rows.take(row_ids)
        margins, terms, sums = model.margins(batch)
        errors = _sigmoid(margins) - labels[row_ids]
        sizes = np.diff(batch.offsets)
        margin_grads = np.subtract(np.repeat(sums, sizes, axis=1), terms, out=terms)
        margin_grads[0] = 1
        weighted_errors = np.repeat(errors, sizes) * batch.values
        feature_ids, inverse, counts = np.unique(
            batch.features, return_inverse=True, return_counts=True
        )
        # Spread each feature's L2 penalty evenly across the rows that contain it.
        shrinkage = l2_penalty * counts / occurrences[feature_ids]
        for weights, accumulator, margin_grad in zip(
            params, accumulators, margin_grads
        ):
            old_weights = weights[feature_ids]
            gradient = (
                np.bincount(inverse, margin_grad * weighted_errors)
                + shrinkage * old_weights
            )
            accumulator[feature_ids] = sum_squares = (
                accumulator[feature_ids] + gradient**2
            )
            weights[feature_ids] = old_weights - learning_rate * gradient / np.sqrt(
                sum_squares
            )
        bias_accumulator += errors.sum() ** 2
        model.bias -= learning_rate * errors.sum() / np.sqrt(bias_accumulator)
    return model


def _iter_minibatches(
    row_count: int, batch_size: int, min_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    steps_per_epoch = math.ceil(row_count / batch_size)
    for _ in range(max(1, math.ceil(min_steps / steps_per_epoch)) if row_count else 0):
        yield from np.array_split(rng.permutation(row_count), steps_per_epoch)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
