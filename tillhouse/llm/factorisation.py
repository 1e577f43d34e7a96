"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_list_indices,
    concat_ranges,
)

RANK = 8
TRAINING_STEPS = 600
BATCH_SIZE = 32
LEARNING_RATE = 0.2
FACTOR_LEARNING_RATE = 0.02
REG_PARAM = 1e-4


class SparseRows(NamedTuple):
    """Sparse rows in CSR format. Each row has at least one feature and no duplicate features."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        positions = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            lengths_to_offsets(lengths),
        )


class FactorisationMachine(NamedTuple):
    """A bias, linear weights, and latent factors whose inner products model pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning probabilities, factor terms and their per-row sums.

        Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2.
        """
        starts = rows.offsets[:-1]
        factor_terms = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = np.add.reduceat(factor_terms, starts, axis=1)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.square(factor_terms).sum(0) / 2
        )
        logits = (
            self.bias
            + np.add.reduceat(unary_terms, starts)
            + np.square(factor_sums).sum(0) / 2
        )
        return (
            (1 + np.tanh(logits.astype(np.float64) / 2)) / 2,
            factor_terms,
            factor_sums,
        )

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, num_features: int, seed: int = 0
    ) -> Self:
        """Minimise logistic loss with mini-batch AdaGrad. With no rows, the model predicts 0.5."""
        rng = np.random.default_rng(seed)
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        params = np.zeros((1 + RANK, num_features), np.float32)
        model = cls(bias, params[0], params[1:])
        seen_features = np.flatnonzero(
            np.bincount(rows.features, minlength=num_features)
        )
        model.factors[:, seen_features] = rng.normal(
            scale=0.01, size=(RANK, len(seen_features))
        )
        learning_rates = np.array(
            [[LEARNING_RATE], *[[FACTOR_LEARNING_RATE]] * RANK], np.float32
        )
        sum_sq_grads = np.full_like(params, 1e-4)

        for _ in range(TRAINING_STEPS if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            batch = rows.take(batch_indices)
            probabilities, factor_terms, factor_sums = model._forward(batch)
            row_indices = offsets_to_list_indices(batch.offsets)
            weight_grads = ((probabilities - labels[batch_indices]) / BATCH_SIZE)[
                row_indices
            ] * batch.values
            batch_features, inverse = np.unique(batch.features, return_inverse=True)
            entry_grads = (
                weight_grads,
                *(
                    weight_grads
                    * (factor_sums.take(row_indices, axis=1) - factor_terms)
                ),
            )
            batch_params = params.take(batch_features, axis=1)
            gradient = np.array(
                [np.bincount(inverse, grads) for grads in entry_grads], np.float32
            )
            gradient += REG_PARAM * batch_params
            sum_sq_grads[:, batch_features] = sum_sq = sum_sq_grads.take(
                batch_features, axis=1
            ) + np.square(gradient)
            params[:, batch_features] = (
                batch_params - learning_rates * gradient / np.sqrt(sum_sq)
            )
        return model
