"""A second-order factorization machine (Rendle, 2010) for binary features and labels."""

from dataclasses import dataclass

import numpy as np

from fetemart.llm.arrays import bounds_from_lengths, row_indices, row_sums, take_rows

BATCH_ROWS = 512
LEARNING_RATE = 0.5
FACTOR_LEARNING_RATE = 0.1
INIT_SCALE = 0.05

# Fraction of a row's features dropped in training, so rare features stay predictive without co-occurring ones.
DROPOUT = 0.25


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose logit sums the bias, feature weights and pairwise dot products of feature factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a ragged array of distinct feature indices."""
        return self.evaluate(features, bounds)[0]

    def evaluate(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the sum of its factor vectors."""
        # The pairwise interaction term equals half of (squared norm of the sum - sum of the squared norms).
        linear_terms = self.weights - 0.5 * _squared_norms(self.factors)
        factor_sums = row_sums(self.factors.take(features, axis=0), bounds)
        logits = (
            self.bias
            + row_sums(linear_terms[features], bounds)
            + 0.5 * _squared_norms(factor_sums)
        )
        return 0.5 + 0.5 * np.tanh(0.5 * logits), factor_sums


class _GroupLassoAdagrad:
    """Row-wise Adagrad with a group lasso penalty that shrinks uninformative rows to zero."""

    def __init__(self, values: np.ndarray, learning_rate: float, penalty: float):
        self.values = values
        self._squares = np.full((len(values), 1), 1e-4)
        self._rate, self._penalty = learning_rate, penalty

    def step(self, gradient: np.ndarray) -> None:
        self._squares += _squared_norms(gradient)[:, None]
        step_size = self._rate / np.sqrt(self._squares)
        self.values -= step_size * gradient
        norms = np.sqrt(_squared_norms(self.values))[:, None]
        self.values *= np.maximum(
            1 - step_size * self._penalty / np.maximum(norms, 1e-12), 0
        )


def fit_factorization_machine(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    steps: int,
    penalty: float,
) -> FactorizationMachine:
    """Fit a model by minimizing the total log loss plus ``penalty`` times the norms of each feature's parameters.

    Training is deterministic for the same rows in the same order. With no rows, every probability is 0.
    """
    if not len(labels):
        return FactorizationMachine(
            -np.inf, np.zeros(num_features), np.zeros((num_features, rank))
        )
    rng = np.random.default_rng(0)
    prior_logit = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    bias = _GroupLassoAdagrad(np.full((1, 1), prior_logit), LEARNING_RATE, 0)
    weights = _GroupLassoAdagrad(
        np.zeros((num_features, 1)), LEARNING_RATE, penalty / len(labels)
    )
    initial_factors = rng.normal(0, INIT_SCALE, (num_features, rank))
    factors = _GroupLassoAdagrad(
        initial_factors, FACTOR_LEARNING_RATE, penalty / len(labels)
    )

    def build_model(scale: float) -> FactorizationMachine:
        return FactorizationMachine(
            bias.values.item(), scale * weights.values[:, 0], scale * factors.values
        )

    for _ in range(steps):
        batch_indices = rng.choice(
            len(labels), min(BATCH_ROWS, len(labels)), replace=False
        )
        batch_features, batch_bounds = take_rows(features, bounds, batch_indices)
        keep_mask = rng.random(len(batch_features)) >= DROPOUT
        batch_features, batch_bounds = batch_features[keep_mask], bounds_from_lengths(
            row_sums(keep_mask, batch_bounds)
        )
        predicted, factor_sums = build_model(scale=1).evaluate(
            batch_features, batch_bounds
        )
        errors = (predicted - labels[batch_indices]) / len(batch_indices)
        row_ids = row_indices(batch_bounds)
        grad_sums = np.column_stack(
            [
                np.bincount(batch_features, term[row_ids], num_features)
                for term in (errors, *errors * factor_sums.T)
            ]
        )
        factors.step(grad_sums[:, 1:] - grad_sums[:, :1] * factors.values)
        weights.step(grad_sums[:, :1])
        bias.step(np.full((1, 1), errors.sum()))
    return build_model(scale=1 - DROPOUT)
