"""A log-bilinear trigram model, trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The embeddings of the two preceding symbols are multiplied by position-specific context matrices and summed into a
predicted vector. A symbol's logit is its log frequency, plus a bias, plus the dot product of its output embedding with
that prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import exp, prod
from typing import NamedTuple

import numpy as np

from rosterflow.llm.arrays import (
    count_longer_than,
    lengths_to_offsets,
    sigmoid,
    iter_slices,
)

DIMENSIONS = 16

# Each training batch is split into groups of tokens, and the tokens in a group share their noise samples.
_GROUPS, _GROUP_TOKENS, _NOISE_SAMPLES = 64, 64, 8
_SOFTMAX_BATCH_SIZE = 64

# exp(a) * exp(b) stays well within the float32 range for exponents up to this magnitude.
_SAFE_EXPONENT = 30


class _Weights(NamedTuple):
    """Views into a flat parameter vector. The last input embedding is the start-of-text symbol."""

    inputs: np.ndarray
    outputs: np.ndarray
    context: np.ndarray
    biases: np.ndarray

    @staticmethod
    def shapes(vocab_size: int) -> list[tuple[int, ...]]:
        return [
            (vocab_size + 1, DIMENSIONS),
            (vocab_size, DIMENSIONS),
            (2 * DIMENSIONS, DIMENSIONS),
            (vocab_size,),
        ]

    @classmethod
    def of(cls, parameters: np.ndarray, vocab_size: int) -> _Weights:
        shapes = cls.shapes(vocab_size)
        bounds = pairwise(accumulate(map(prod, shapes), initial=0))
        return cls(
            *(
                parameters[start:stop].reshape(shape)
                for (start, stop), shape in zip(bounds, shapes)
            )
        )


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear trigram model. `frequencies` is the unigram distribution, also used as the noise distribution."""

    frequencies: np.ndarray
    parameters: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int) -> LogBilinear:
        """Initialise a model that predicts the add-one smoothed unigram distribution in every context."""
        parameters = np.zeros(
            sum(np.prod(shape) for shape in _Weights.shapes(len(counts))), np.float32
        )
        weights = _Weights.of(parameters, len(counts))
        weights.inputs[:] = np.random.default_rng(seed).normal(
            0, 0.1, weights.inputs.shape
        )
        weights.context[:] = np.tile(np.eye(DIMENSIONS), (2, 1)) / 2
        return cls((counts + 1) / (counts + 1).sum(), parameters)

    @property
    def weights(self) -> _Weights:
        return _Weights.of(self.parameters, len(self.frequencies))

    def trigrams(
        self, symbols: np.ndarray, lengths: np.ndarray, bos_id: int | None = None
    ) -> np.ndarray:
        """Return one row of symbols (t-2, t-1, t) per position. Texts must be non-empty; `bos_id` left-pads each."""
        bos_id = len(self.frequencies) if bos_id is None else bos_id
        text_starts = lengths_to_offsets(lengths)[:-1]
        rows = np.empty((len(symbols), 3), np.intp)
        rows[:, 2] = symbols
        for column in (1, 0):
            rows[1:, column] = rows[:-1, column + 1]
            rows[text_starts, column] = bos_id
        return rows

    def predict(
        self, history: np.ndarray, offsets: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the predicted vector for each two-symbol context, adding `offsets` to its input embeddings."""
        inputs, _, context, _ = self.weights
        return (inputs.take(history, axis=0) + offsets).reshape(
            -1, len(context)
        ) @ context

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each target symbol's natural log probability, normalised exactly over the full vocabulary."""
        softmax = Softmax(self)
        predicted = self.predict(trigrams[:, :2])
        return softmax.logits(predicted, trigrams[:, 2]) - softmax.log_totals(predicted)

    def steps(
        self, trigrams: np.ndarray, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shuffled mini-batches of trigrams, each with one row of noise samples per group."""
        shuffled = trigrams.take(rng.permutation(len(trigrams)), axis=0)
        batch_size = _GROUPS * _GROUP_TOKENS
        noise_cdf = np.cumsum(self.frequencies)[:-1]
        for batch in np.split(shuffled, range(batch_size, len(shuffled), batch_size)):
            n_groups = _GROUPS if len(batch) == batch_size else len(batch)
            yield batch, np.searchsorted(
                noise_cdf, rng.random((n_groups, _NOISE_SAMPLES))
            )

    def contrast(
        self, predicted: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the NCE gradients with respect to the target logits, noise logits and predicted vectors."""
        (_, outputs, _, biases), log_odds = self.weights, np.float32(
            np.log(noise.shape[1])
        )
        grouped = predicted.reshape(len(noise), -1, DIMENSIONS)
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs.take(noise, axis=0)

        # The log frequency appears in both the logit and the noise log probability, so it cancels out.
        d_target = sigmoid(
            log_odds
            - np.einsum("td,td->t", predicted, target_vectors)
            - biases[targets]
        )
        d_noise = -sigmoid(
            noise_vectors @ grouped.mT + (biases[noise] - log_odds)[:, :, None]
        )
        return (
            d_target,
            d_noise,
            d_target[:, None] * target_vectors
            + (d_noise.mT @ noise_vectors).reshape(-1, DIMENSIONS),
        )


class Softmax:
    """Exact softmax. A log probability is the logit minus the log normaliser, log(sum(exp(logit))) over all symbols."""

    def __init__(self, model: LogBilinear):
        _, self._outputs, _, biases = model.weights
        self._priors, self._columns = (model.frequencies * np.exp(biases)).astype(
            np.float32
        ), self._outputs.T.copy()

    def logits(self, predicted: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return (
            np.einsum("td,td->t", predicted, self._outputs.take(symbols, axis=0))
            + np.log(self._priors)[symbols]
        )

    def log_totals(self, predicted: np.ndarray) -> np.ndarray:
        sum_exp = np.empty(len(predicted), np.float32)
        with np.errstate(over="ignore", invalid="ignore"):
            for batch in iter_slices(len(sum_exp), _SOFTMAX_BATCH_SIZE):
                sum_exp[batch] = self._factors(predicted[batch]) @ self._priors
        log_sum_exp = _safe_logs(sum_exp)
        unstable_rows = np.flatnonzero(np.isnan(log_sum_exp))
        for batch in iter_slices(len(unstable_rows), _SOFTMAX_BATCH_SIZE):
            scores = predicted[unstable_rows[batch]] @ self._columns
            max_scores = scores.max(axis=1)
            log_sum_exp[unstable_rows[batch]] = max_scores + np.log(
                np.exp(scores - max_scores[:, None]) @ self._priors
            )
        return log_sum_exp

    def table(self, partials: np.ndarray) -> np.ndarray:
        """Precompute exp(logit) of all symbols for each partial prediction alone. Out-of-range rows are NaN."""
        table = partials @ self._columns
        table[np.maximum(table.max(axis=1), -table.min(axis=1)) > _SAFE_EXPONENT] = (
            np.nan
        )
        return np.multiply(np.exp(table, out=table), self._priors, out=table)

    def paired_log_totals(
        self,
        partials: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
        table: np.ndarray,
    ) -> np.ndarray:
        """Return log normalisers for sums of two partial predictions, or NaN where outside the safe range.

        Each of `partials` is paired with its run of `rows`, which index the partials precomputed in `table`.
        Since exp(a + b) = exp(a) exp(b), each partial is exponentiated once and each pair costs one dot product.
        """
        starts = lengths_to_offsets(lengths)
        order = np.argsort(-lengths)
        sum_exp = np.empty(len(rows), np.float32)
        with np.errstate(over="ignore", invalid="ignore"):
            for batch in iter_slices(len(order), _SOFTMAX_BATCH_SIZE):
                factors, pair_indices = (
                    self._factors(partials.take(order[batch], axis=0)),
                    starts[order[batch]] - 1,
                )
                for n_active in count_longer_than(lengths[order[batch]]):
                    pair_indices = pair_indices[:n_active] + 1
                    sum_exp[pair_indices] = np.vecdot(
                        factors[:n_active], table.take(rows[pair_indices], axis=0)
                    )
        return _safe_logs(sum_exp)

    def _factors(self, vectors: np.ndarray) -> np.ndarray:
        scores = vectors @ self._columns
        return np.exp(scores, out=scores)


def _safe_logs(sum_exp: np.ndarray) -> np.ndarray:
    """Return the log of each sum, or NaN where its terms may have overflowed or underflowed float32."""
    return np.log(
        np.where(
            (sum_exp > exp(-_SAFE_EXPONENT)) & (sum_exp < exp(_SAFE_EXPONENT)),
            sum_exp,
            np.nan,
        )
    )


class NoiseContrastiveTrainer:
    """Trains a copy of a model's parameters with Adagrad on the NCE objective."""

    def __init__(
        self, model: LogBilinear, learning_rate: float, rng: np.random.Generator
    ):
        self.parameters = model.parameters.copy()
        self._model = LogBilinear(model.frequencies, self.parameters)
        self._squares = np.ones_like(self.parameters)
        self._rate = np.float32(learning_rate)
        self._random = rng

    def learn(self, trigrams: np.ndarray) -> None:
        for batch, noise in self._model.steps(trigrams, self._random):
            gradient = self.gradient(batch, noise)
            self._squares += gradient * gradient
            self.parameters += self._rate * gradient / np.sqrt(self._squares)

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient, with `trigrams` as positives and each group's `noise` as negatives."""
        inputs, outputs, context, biases = self._model.weights
        history = trigrams[:, :2].ravel()
        targets = trigrams[:, 2]
        history_vectors = inputs.take(history, axis=0).reshape(len(targets), -1)
        predicted = history_vectors @ context
        grouped = predicted.reshape(len(noise), -1, DIMENSIONS)
        d_target, d_noise, d_predicted = self._model.contrast(predicted, targets, noise)
        output_ids = np.concatenate([targets, noise.ravel()])
        d_outputs = np.concatenate(
            [d_target[:, None] * predicted, (d_noise @ grouped).reshape(-1, DIMENSIONS)]
        )
        gradients = (
            sum_vectors(history, d_predicted @ context.T, len(inputs)),
            sum_vectors(output_ids, d_outputs, len(outputs)),
            (history_vectors.T @ d_predicted).ravel(),
            np.bincount(
                output_ids,
                np.concatenate([d_target, d_noise.sum(axis=2).ravel()]),
                len(biases),
            ),
        )
        return np.concatenate(gradients, dtype=np.float32)


def sum_vectors(
    symbols: np.ndarray, vectors: np.ndarray, vocab_size: int
) -> np.ndarray:
    flat_indices = (symbols * DIMENSIONS)[:, None] + np.arange(DIMENSIONS)
    return np.bincount(flat_indices.ravel(), vectors.ravel(), vocab_size * DIMENSIONS)
