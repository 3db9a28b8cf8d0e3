"""Vectorised LDA inference of document-topic distributions and sufficient statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# A document has converged when the mean absolute change in its topic parameters is at most this.
_TOLERANCE = 1e-3
# Similar-length documents run several iterations together, in chunks that fit in the CPU cache.
_ENTRIES_PER_CHUNK = 12_000
_STEPS_PER_CHUNK = 6
_BERNOULLI = np.array(
    [1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6, -3617 / 510]
)
_DIGAMMA_SERIES = -_BERNOULLI / np.arange(2, 18, 2)


@dataclass(frozen=True)
class Documents:
    """Sparse vectors stored as slices of ``features`` and ``values``, weighted by ``copies``."""

    features: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray

    def chunks(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row chunks with padded features and values. ``rows`` must be longest first."""
        while len(rows):
            positions = np.arange(self.lengths[rows[0]])
            chunk, rows = np.split(rows, [max(1, _ENTRIES_PER_CHUNK // len(positions))])
            mask = positions < self.lengths[chunk, None]
            indices = self.starts[chunk, None] + positions * mask
            yield chunk, self.features[indices], self.values[indices] * mask


def accumulate_sufficient_stats(
    stats: np.ndarray,
    documents: Documents,
    gamma: np.ndarray,
    word_weights: np.ndarray,
    prior: np.ndarray,
) -> None:
    """Update document-topic parameters ``gamma`` until convergence and accumulate into ``stats``.

    ``word_weights`` is a features-by-topics matrix. Per topic, ``stats`` holds each feature's
    expected count divided by its weight, the summed expected log proportions, and the document count.
    """
    elog_theta = dirichlet_expectation(gamma)
    active_rows = longest_first = np.argsort(-documents.lengths, kind="stable")
    while len(active_rows):
        active_rows = np.concatenate(
            [
                _update_topic_distributions(
                    gamma,
                    elog_theta,
                    rows,
                    word_weights.take(features, axis=0),
                    values,
                    prior,
                )
                for rows, features, values in documents.chunks(active_rows)
            ]
        )
    for rows, features, values in documents.chunks(longest_first):
        topic_weights = np.exp(elog_theta[rows])
        ratios = _normalized_counts(
            word_weights.take(features, axis=0), values, topic_weights
        )
        for topic, weights in enumerate(topic_weights.T * documents.copies[rows]):
            np.add.at(
                stats[topic], features.ravel(), (ratios * weights[:, None]).ravel()
            )
    stats[:, -2] += (elog_theta * documents.copies[:, None]).sum(axis=0)
    stats[:, -1] += documents.copies.sum()


def dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Compute ``E[log(theta)]`` for each row, where ``theta ~ Dirichlet(row)``."""
    totals = concentrations.sum(axis=-1, keepdims=True)
    digammas = _digamma(np.concatenate([concentrations, totals], axis=-1))
    return digammas[..., :-1] - digammas[..., -1:]


def prior_newton_step(prior: np.ndarray, mean_elog_theta: np.ndarray) -> np.ndarray:
    """Compute the Dirichlet prior's Newton step from the mean ``E[log(theta)]`` (Minka, 2000)."""
    gradient = mean_elog_theta - dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    denominator = 1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    return ((gradient / hessian_diag).sum() / denominator - gradient) / hessian_diag


def _update_topic_distributions(
    gamma: np.ndarray,
    elog_theta: np.ndarray,
    rows: np.ndarray,
    word_weights: np.ndarray,
    values: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Update a chunk of ``gamma`` and ``elog_theta`` in place and return its unconverged rows."""
    chunk_gamma = gamma[rows]
    chunk_elog_theta = elog_theta[rows]
    active = np.ones(len(rows), bool)
    for _ in range(_STEPS_PER_CHUNK):
        topic_weights = np.exp(chunk_elog_theta)
        new_gamma = (
            topic_weights
            * (
                _normalized_counts(word_weights, values, topic_weights)[:, None, :]
                @ word_weights
            )[:, 0]
            + prior
        )
        mean_change = np.abs(new_gamma - chunk_gamma).mean(axis=1)
        np.copyto(chunk_gamma, new_gamma, where=active[:, None])
        chunk_elog_theta = dirichlet_expectation(chunk_gamma)
        active = active & (mean_change > _TOLERANCE)
    gamma[rows], elog_theta[rows] = chunk_gamma, chunk_elog_theta
    return rows[active]


def _normalized_counts(
    word_weights: np.ndarray, values: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    return values / ((word_weights @ topic_weights[:, :, None])[:, :, 0] + 1e-100)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Evaluate the asymptotic series at ``x + 6`` and subtract six recurrence terms in pairs."""
    shifted, product = x + 6, x * (x + 5)
    inverse_square = 1 / (shifted * shifted)
    result = np.zeros_like(x)
    for coefficient in _DIGAMMA_SERIES[::-1]:
        result += coefficient
        result *= inverse_square
    result += np.log(shifted) - 0.5 / shifted
    result -= (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    # Match MLlib's digamma, which is up to 3e-9 lower. The difference would grow across passes.
    square = (x + np.maximum(np.ceil(49 - x), 0)) ** 2
    return result - (1 / 60 - (1 / 126) / square) / square**2


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 10
    series = 1 + 0.5 / shifted + np.polyval([*_BERNOULLI[::-1], 0], 1 / shifted**2)
    return series / shifted + sum(1 / (x + step) ** 2 for step in range(10))
