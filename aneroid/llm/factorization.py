"""A second-order factorization machine (Rendle, ICDM 2010) over binary features.

Each feature has a linear weight and a low-dimensional latent factor vector. Each pair of co-occurring features adds the
dot product of their factors, so an interaction can matter even when neither feature does alone. Input is in sparse
coordinate format, as distinct (example ID, feature ID) pairs.
"""

from typing import NamedTuple

import numpy as np

from aneroid.llm.arrays import concat_ranges

_TRAINING_STEPS = 1_500
_BATCH_SIZE = 256
_WEIGHT_RATE, _FACTOR_RATE = 0.08, 0.03
_FACTOR_INIT_SCALE = 0.02


class FactorizationMachine(NamedTuple):
    """Model parameters: a global `bias`, plus one entry in `weights` and one column in `factors` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, example_ids: np.ndarray, feature_ids: np.ndarray, num_examples: int
    ) -> np.ndarray:
        """Return the predicted probability of label 1 for each example."""
        return self.evaluate(example_ids, feature_ids, num_examples)[0]

    def evaluate(
        self, example_ids: np.ndarray, feature_ids: np.ndarray, num_examples: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each example's probability and sum of factor vectors.

        The pairwise interaction term equals half the difference between the squared sum and the sum of squares of the
        factors, so the cost is linear in the number of features.
        """
        feature_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        factor_sums = _sum_by_group(
            example_ids, self.factors, feature_ids, num_examples
        )
        logits = (
            self.bias
            + np.bincount(example_ids, feature_terms[feature_ids], num_examples)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit(
    feature_ids: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    *,
    feature_count: int,
    rank: int,
    weight_penalty: float = 0.5,
    factor_penalty: float = 2.0,
) -> FactorizationMachine:
    """Fit the model by minimising log loss, weighted by `sample_weights`, on mini-batches sampled with a fixed seed.

    Example e has `feature_ids[offsets[e]:offsets[e + 1]]`. An L1 penalty on the weights and a group lasso penalty on
    each feature's factors are added to the summed loss, which suppresses features that overfit a few examples.
    Factor training starts halfway through, so the factors learn what the weights miss rather than compete with them.
    """
    rng = np.random.default_rng(0)
    batch_size = min(_BATCH_SIZE, len(labels))
    loss_weights = sample_weights / sample_weights.mean() * len(labels) / batch_size
    bias = _Adam(np.zeros(1))
    weights = _Adam(np.zeros(feature_count))
    factors = _Adam(np.zeros((0, feature_count)))
    for step in range(_TRAINING_STEPS):
        if step == _TRAINING_STEPS // 2:
            factors = _Adam(rng.normal(0, _FACTOR_INIT_SCALE, (rank, feature_count)))
        batch_indices = rng.choice(len(labels), batch_size, replace=False)
        lengths = offsets[batch_indices + 1] - offsets[batch_indices]
        example_ids = np.repeat(np.arange(batch_size), lengths)
        batch_features = feature_ids[concat_ranges(offsets[batch_indices], lengths)]

        model = FactorizationMachine(bias.values[0], weights.values, factors.values)
        probabilities, factor_sums = model.evaluate(
            example_ids, batch_features, batch_size
        )
        errors = loss_weights[batch_indices] * (probabilities - labels[batch_indices])
        weight_grad = np.bincount(batch_features, errors[example_ids], feature_count)
        factor_grad = (
            _sum_by_group(
                batch_features, errors * factor_sums, example_ids, feature_count
            )
            - weight_grad * model.factors
        )
        unit_factors = model.factors / (np.sqrt((model.factors**2).sum(axis=0)) + 1e-12)

        lr_decay = 1 - step / _TRAINING_STEPS
        bias.descend(errors.sum(), _WEIGHT_RATE * lr_decay)
        weights.descend(
            weight_grad + weight_penalty * np.sign(model.weights),
            _WEIGHT_RATE * lr_decay,
        )
        factors.descend(
            factor_grad + factor_penalty * unit_factors, _FACTOR_RATE * lr_decay
        )
    return FactorizationMachine(bias.values[0], weights.values, factors.values)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) for one parameter array, with the default decay rates."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(self, grad: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * grad
        self._square = 0.999 * self._square + 0.001 * grad**2
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.999**self._steps)
        self.values = self.values - learning_rate * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )


def _sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, col_indices: np.ndarray, num_groups: int
) -> np.ndarray:
    """For each row of `matrix`, sum the values at `col_indices`, grouped by the corresponding `group_ids`."""
    return np.array(
        [np.bincount(group_ids, row[col_indices], num_groups) for row in matrix]
    ).reshape(len(matrix), num_groups)
