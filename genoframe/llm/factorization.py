"""A factorization machine (Rendle 2010) over sets of hashed features, with logistic loss.

A row's log odds are the sum of a bias, a weight per feature, and the dot product of the factor
vectors of each feature pair. The pairwise interactions are computed in linear time, as half the
difference between the square of the summed vectors and the sum of their squares.
"""

import math
from typing import NamedTuple

import numpy as np

from genoframe.llm.texts import concat_ranges, segment_sums


class FactorizationMachine(NamedTuple):
    """A bias and one row of `parameters` per feature: the linear weight, then the factors."""

    bias: float
    parameters: np.ndarray

    def log_odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row. `offsets` delimits each row's distinct features."""
        return _forward(self.bias, self.parameters.take(features, axis=0), offsets)[0]


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_factorization_machine(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    scales: np.ndarray,
    rank: int = 4,
    epochs: int = 2,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit the model with mini-batch AdaGrad. Feature f has the value `scales[f]`, from 0 to 1.

    Unseen features get zero weight, and rank 0 gives a linear model. Small datasets are trained
    for extra epochs to get enough gradient steps.
    """
    batch_size = 32
    min_steps = 600
    learning_rate = 0.5
    l2_penalty = 1e-3
    rng = np.random.default_rng(seed)
    values = np.zeros((len(scales), 1), np.float32)
    values[features] = 1
    values *= scales[:, None]
    parameters = 0.05 * rng.standard_normal((len(scales), 1 + rank), np.float32)
    parameters[:, 0] = 0
    grad_sq_sum = np.full_like(parameters, 0.1)
    bias_grad_sq_sum = 0.1
    bias = math.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))

    n_batches = math.ceil(len(labels) / batch_size)
    for _ in range(n_batches and max(epochs, min_steps // n_batches)):
        for rows in np.array_split(rng.permutation(len(labels)), n_batches):
            lengths = offsets[rows + 1] - offsets[rows]
            batch_features = features[concat_ranges(offsets[rows], lengths)]
            feature_params = parameters.take(batch_features, axis=0) * values.take(
                batch_features, axis=0
            )
            log_odds, sums = _forward(
                bias, feature_params, np.r_[0, np.cumsum(lengths)]
            )
            errors = (probability(log_odds) - labels[rows]).astype(np.float32)

            feature_grads = np.repeat(sums, lengths, axis=0) - feature_params
            feature_grads[:, 0] = 1
            feature_grads *= np.repeat(errors, lengths)[:, None] * values.take(
                batch_features, axis=0
            )
            active_features, inverse = np.unique(batch_features, return_inverse=True)
            gradient = np.column_stack(
                [np.bincount(inverse, column) for column in feature_grads.T]
            )
            gradient = gradient + l2_penalty * parameters[active_features]
            grad_sq_sum[active_features] += gradient**2
            parameters[active_features] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[active_features])
            )
            bias_grad_sq_sum += float(errors.sum()) ** 2
            bias -= learning_rate * float(errors.sum()) / math.sqrt(bias_grad_sq_sum)
    return FactorizationMachine(bias, parameters * values)


def _forward(
    bias: float, feature_params: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's log odds and the sum of its feature parameters."""
    sums = segment_sums(feature_params, offsets)
    sum_of_squares = segment_sums(
        np.einsum("ij,ij->i", feature_params[:, 1:], feature_params[:, 1:]), offsets
    )
    log_odds = (
        bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
    )
    return log_odds.astype(np.float64), sums
