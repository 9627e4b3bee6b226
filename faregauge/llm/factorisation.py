"""A second-order factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from faregauge.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    sigmoid,
)

STEPS = 400
BATCH_ROWS = 64
LEARNING_RATE = 0.2
FACTOR_LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row `i` is the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entry_indices = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def after_dense(self, dense: np.ndarray) -> "SparseRows":
        """Return a copy with the columns of a dense matrix prepended."""
        n_rows, width = dense.shape
        insert_positions = np.repeat(self.offsets[:-1], width)
        columns = np.insert(
            self.columns + width, insert_positions, np.tile(np.arange(width), n_rows)
        )
        values = np.insert(self.values, insert_positions, dense.ravel())
        return SparseRows(self.offsets + width * np.arange(n_rows + 1), columns, values)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with log-odds `bias + sum(weights[i] x[i]) + sum(<factors[i], factors[j]> x[i] x[j])`, where `i < j`."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Predict each row's log-odds in time linear in its entries, using `(sum(v)^2 - sum(v^2)) / 2` for the pairs."""
        embeddings = self.factors[rows.columns] * rows.values[:, None]
        square_of_sum = np.square(row_sums(embeddings, rows.offsets)).sum(axis=1)
        sum_of_squares = row_sums(
            np.einsum("ij,ij->i", embeddings, embeddings), rows.offsets
        )
        linear_term = row_sums(self.weights[rows.columns] * rows.values, rows.offsets)
        return self.bias + linear_term + (square_of_sum - sum_of_squares) / 2

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        errors = (sigmoid(self.log_odds(rows)) - labels) / len(labels)
        row_ids = row_indices(np.diff(rows.offsets))
        entry_grads = errors[row_ids] * rows.values
        embeddings = self.factors[rows.columns] * rows.values[:, None]
        other_embedding_sums = row_sums(embeddings, rows.offsets)[row_ids] - embeddings
        weight_grads, *factor_grads = (
            np.bincount(rows.columns, terms, len(self.weights))
            for terms in (entry_grads, *(other_embedding_sums.T * entry_grads))
        )
        return errors.sum(keepdims=True), weight_grads, np.column_stack(factor_grads)


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, n_features: int, rank: int, seed: int = 0
) -> FactorisationMachine:
    """Fit the model with mini-batch AdaGrad on the logistic loss. With no training rows, all log-odds are zero."""
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, 0.02 if len(labels) else 0, (n_features, rank)).astype(
        np.float32
    )
    model = FactorisationMachine(np.zeros(1), np.zeros(n_features, np.float32), factors)
    parameters = (model.bias, model.weights, model.factors)
    learning_rates = (LEARNING_RATE, LEARNING_RATE, FACTOR_LEARNING_RATE)
    # A positive initial accumulator keeps a rare feature from taking a full step on its first, tiny gradient.
    accumulators = [np.full(parameter.shape, 1e-3) for parameter in parameters]
    for _ in range(STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        gradients = model.gradients(rows.take(batch_indices), labels[batch_indices])
        for parameter, gradient, accumulator, learning_rate in zip(
            parameters, gradients, accumulators, learning_rates
        ):
            gradient = gradient + WEIGHT_DECAY * parameter
            accumulator += gradient**2
            parameter -= learning_rate * gradient / np.sqrt(accumulator)
    return model
