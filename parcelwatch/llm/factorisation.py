"""A second-order factorisation machine (Rendle, 2010) for rows of sparse features."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from parcelwatch.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)


class SparseRows(NamedTuple):
    """Rows in compressed sparse row (CSR) format.

    Row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]`` in ``features`` and ``values``, with no duplicate features.
    """

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        sizes = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx = concat_ranges(self.offsets[row_idx], sizes)
        return SparseRows(
            self.features[entry_idx], self.values[entry_idx], sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for minimising the logistic loss with AdaGrad.

    Training runs full epochs over the shuffled rows for at least ``steps`` updates, so all rows have equal weight.
    """

    rank: int = 8
    steps: int = 500
    batch_rows: int = 32
    weight_rate: float = 0.2
    factor_rate: float = 0.01
    decay: float = 1e-3
    seed: int = 0


@dataclass
class FactorisationMachine:
    """A model with a weight and a latent vector per feature. Pairwise interactions are dot products of the vectors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        settings: TrainingSettings,
    ) -> "FactorisationMachine":
        """Train a model. With no training rows, its parameters stay at zero and it always predicts 0.5."""
        rng = np.random.default_rng(settings.seed)
        parameters = np.zeros((n_features, 1 + settings.rank))
        seen = np.zeros(n_features, bool)
        seen[rows.features] = True
        parameters[seen, 1:] = rng.normal(
            0, settings.factor_rate, (seen.sum(), settings.rank)
        )
        model = cls(0.0, parameters[:, 0], parameters[:, 1:])
        learning_rates = np.array(
            [settings.weight_rate] + [settings.factor_rate] * settings.rank
        )
        # A positive initial accumulator prevents a full-size update for a word seen only once.
        accumulators = np.full_like(parameters, 0.01)
        bias_accumulator = 0.01

        for batch_idx in _iter_minibatches(len(labels), settings, rng):
            batch = rows.take(batch_idx)
            probabilities, terms, term_sums = model._forward(batch)
            errors, row_idx = (probabilities - labels[batch_idx]) / len(
                batch_idx
            ), offsets_to_segment_ids(batch.offsets)
            active_features, inverse = np.unique(batch.features, return_inverse=True)
            weighted_errors = errors[row_idx] * batch.values
            loss_grads = [
                np.bincount(inverse, weighted_errors * coef)
                for coef in (1, *(term_sums[row_idx] - terms).T)
            ]
            gradient = (
                np.column_stack(loss_grads)
                + settings.decay * parameters[active_features]
            )
            accumulators[active_features] += gradient**2
            parameters[active_features] -= (
                learning_rates * gradient / np.sqrt(accumulators[active_features])
            )
            bias_accumulator += errors.sum() ** 2
            model.bias -= (
                settings.weight_rate * errors.sum() / np.sqrt(bias_accumulator)
            )
        return model

    def predict(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted probabilities, the factor terms and their per-row sums.

        Pairwise interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        terms = self.factors[rows.features] * rows.values[:, None]
        term_sums = segment_sums(terms, rows.offsets)
        pairwise = (
            (term_sums**2).sum(axis=1)
            - segment_sums(np.einsum("ij,ij->i", terms, terms), rows.offsets)
        ) / 2
        log_odds = (
            self.bias
            + segment_sums(self.weights[rows.features] * rows.values, rows.offsets)
            + pairwise
        )
        return (1 + np.tanh(log_odds / 2)) / 2, terms, term_sums


def _iter_minibatches(
    n_rows: int, settings: TrainingSettings, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if steps_per_epoch := -(-n_rows // settings.batch_rows):
        for _ in range(0, settings.steps, steps_per_epoch):
            yield from np.array_split(rng.permutation(n_rows), steps_per_epoch)
