"""The E-step of latent Dirichlet allocation: infer the topic mixture of each paragraph in a block.

Both estimators iterate ``gamma[t] = prior + sum(value * r[t])``, where the responsibility ``r[t]`` is proportional to
``link(gamma[t]) * affinity[term, t]``. MAP estimation uses the identity link; variational Bayes uses
``exp(digamma(x))``. See Asuncion et al., "On Smoothing and Inference for Topic Models" (2009).
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from paraloom.functions.gamma import digamma, log_gamma
from paraloom.functions.matrices import normalize_row_sums
from paraloom.models.blocks import Block

_STEPS_PER_CHECK = 5
_MAX_STEPS = 1_000_000
_ENTRIES_PER_GROUP = 16_000
_PADDED_LENGTHS = np.ceil(8 * 1.35 ** np.arange(64)).astype(np.int64)
_EPSILON = 1e-100

# Dirichlet concentration parameter: a scalar for a symmetric prior, or one value per topic.
Prior = float | Sequence[float]

# Convergence tolerance for reported topic shares: the maximum per-step change in a paragraph's topic weights.
SCORING_TOLERANCE = 1e-6


def _padded_groups(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket paragraphs by length and yield dense ``(rows, columns, values)`` batches with zero-padded values.

    Dense batches allow batched matrix products, and small ones stay in the CPU cache across iterations.
    """
    lengths = np.bincount(block.rows, minlength=len(block.paragraphs))
    starts = np.cumsum(lengths) - lengths
    non_empty_rows = np.flatnonzero(lengths)
    widths = _PADDED_LENGTHS[np.searchsorted(_PADDED_LENGTHS, lengths[non_empty_rows])]
    for width in np.unique(widths):
        bucket_rows = non_empty_rows[widths == width]
        offsets = np.arange(width)
        for rows in np.array_split(
            bucket_rows,
            min(len(bucket_rows), 1 + len(bucket_rows) * width // _ENTRIES_PER_GROUP),
        ):
            is_valid = offsets < lengths[rows, None]
            entry_indices = starts[rows, None] + offsets * is_valid
            yield rows, block.columns[entry_indices], block.values[
                entry_indices
            ] * is_valid


def _solve(
    block: Block,
    affinity: np.ndarray,
    prior: Prior,
    link: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> np.ndarray:
    """Solve for ``gamma`` by fixed-point iteration from a uniform start.

    Convergence is checked per paragraph, so a paragraph's result does not depend on the rest of its block.
    """
    result = np.full((len(block.paragraphs), affinity.shape[1]), prior, dtype=float)
    for rows, columns, values in _padded_groups(block):
        batch_affinity = affinity[columns]
        gamma = topic_weights = np.ones((len(rows), affinity.shape[1]))
        for _ in range(0, _MAX_STEPS, _STEPS_PER_CHECK):
            for _ in range(_STEPS_PER_CHECK):
                scaled_values = values / (
                    (batch_affinity @ topic_weights[:, :, None])[:, :, 0] + _EPSILON
                )
                previous_gamma, gamma = (
                    gamma,
                    prior
                    + topic_weights
                    * (scaled_values[:, None, :] @ batch_affinity)[:, 0, :],
                )
                topic_weights = link(gamma)
            result[rows] = gamma
            unconverged = np.abs(gamma - previous_gamma).max(axis=1) > tolerance
            if not unconverged.any():
                break
            if not unconverged.all():
                rows, batch_affinity, values, gamma, topic_weights = (
                    array[unconverged]
                    for array in (rows, batch_affinity, values, gamma, topic_weights)
                )
        else:
            raise ArithmeticError(
                f"a paragraph's topic mixture does not converge to a tolerance of {tolerance}"
            )
    return result


def _expected_counts(
    block: Block, topic_weights: np.ndarray, affinity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-topic counts and the normalising constant of each entry's responsibilities."""
    normalizers = block.entry_products(topic_weights, affinity) + _EPSILON
    return (
        affinity
        * block.with_values(block.values / normalizers).transposed_times(topic_weights),
        normalizers,
    )


def estimate_map_shares(
    block: Block, probabilities: np.ndarray, prior: float, tolerance: float
) -> np.ndarray:
    """Return the MAP estimate of each paragraph's topic shares, given the topics' term ``probabilities``."""
    return normalize_row_sums(
        _solve(block, probabilities, prior - 1, lambda gamma: gamma, tolerance)
    )


def estimate_map_counts(
    block: Block, probabilities: np.ndarray, prior: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-topic counts and per-term log likelihood under ``estimate_map_shares``."""
    counts, likelihoods = _expected_counts(
        block,
        estimate_map_shares(block, probabilities, prior, tolerance),
        probabilities,
    )
    return counts, block.term_sums(block.values * np.log(likelihoods))


class Posterior:
    """The variational posterior of a block's paragraphs, given topic ``weights`` and their sums over all terms."""

    def __init__(
        self,
        block: Block,
        weights: np.ndarray,
        topic_totals: np.ndarray,
        prior: Prior,
        tolerance: float,
    ) -> None:
        self._block = block
        self._weights = weights
        self._topic_totals = topic_totals
        self._prior = np.full(len(topic_totals), prior, dtype=float)
        log_affinity = digamma(weights) - digamma(topic_totals)
        # Scale each term by its largest affinity to avoid underflow. This leaves the responsibilities unchanged.
        self._log_scale = log_affinity.max(axis=1)
        self._affinity = np.exp(log_affinity - self._log_scale[:, None])
        min_prior = self._prior.min()
        self._g = _solve(
            block,
            self._affinity,
            self._prior,
            lambda gamma: np.exp(digamma(gamma, min_prior)),
            tolerance,
        )

    def expected_log_shares(self) -> np.ndarray:
        return digamma(self._g, self._prior.min()) - digamma(
            self._g.sum(axis=1, keepdims=True), self._prior.sum()
        )

    def term_counts(self) -> np.ndarray:
        """Return the expected term-topic counts."""
        return _expected_counts(
            self._block, np.exp(self.expected_log_shares()), self._affinity
        )[0]

    def shares(self) -> np.ndarray:
        return normalize_row_sums(self._g)

    def masses(self) -> np.ndarray:
        return self._block.row_sums(self._block.values)

    def log_likelihoods(self) -> np.ndarray:
        """Return each paragraph's log likelihood under the posterior means of its topic shares and of the topics."""
        probabilities = self._block.entry_products(
            self.shares(), self._weights / self._topic_totals
        )
        return self._block.row_sums(self._block.values * np.log(probabilities))

    def bounds(self) -> np.ndarray:
        """Return each paragraph's contribution to the evidence lower bound (ELBO)."""
        block = self._block
        log_shares = self.expected_log_shares()
        log_normalizers = (
            np.log(block.entry_products(np.exp(log_shares), self._affinity))
            + self._log_scale[block.columns]
        )
        kl_term_sums = elementwise_kl_terms(self._g, self._prior).sum(axis=1)
        divergence = dirichlet_kl_divergence(
            kl_term_sums, self._g.sum(axis=1), self._prior.sum()
        )
        return block.row_sums(block.values * log_normalizers) - divergence


def elementwise_kl_terms(x: np.ndarray, prior: Prior) -> np.ndarray:
    """Return the per-element terms of KL(Dirichlet(x) || Dirichlet(prior))."""
    return (
        log_gamma(np.asarray(prior, dtype=float))
        - log_gamma(x)
        + (x - prior) * digamma(x)
    )


def dirichlet_kl_divergence(
    kl_term_sums: np.ndarray, concentration_sums: np.ndarray, prior_sum: float
) -> np.ndarray:
    """Compute the KL divergence from the summed ``elementwise_kl_terms`` and each distribution's total concentration."""
    return kl_term_sums - elementwise_kl_terms(concentration_sums, prior_sum)
