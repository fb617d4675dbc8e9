"""A linear-chain conditional random field (Lafferty et al., 2001) with two tags: inside and outside a span.

A tag sequence's score is the sum of the feature weights of all inside tokens, plus a transition weight (``coupling``)
for each adjacent pair of inside tokens. Sequences are concatenated; ``is_first`` marks the start of each.
"""

from dataclasses import dataclass

import numpy as np

# Clip scores here: larger ones are effectively certain and would overflow when odds are multiplied.
_MAX_SCORE = 30.0
# Rprop increases a weight's step size while its gradient keeps the same sign, and decreases it when the sign flips.
_FIRST_STEP = 0.2
_LARGEST_STEP = 1.0
_GROWTH = 1.2
_SHRINKAGE = 0.5


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: per-feature weights, a bias term and the inside-to-inside transition weight (``coupling``)."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return the probabilities that each token, and each adjacent pair, is inside.

        ``features`` has one column of feature IDs per token.
        """
        scores = self.weights[features].sum(axis=0, dtype=float) + self.bias
        emission = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        transition = np.exp(self.coupling)
        forward = _forward_pass(emission, transition, is_first)
        backward = _forward_pass(
            emission[::-1], transition, np.roll(is_first, -1)[::-1]
        )[::-1]
        odds = forward * backward / emission
        pair_odds = transition * forward[:-1] * backward[1:]
        return (
            odds / (1 + odds),
            pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds) * ~is_first[1:],
        )


def fit_crf(
    features: np.ndarray,
    is_first: np.ndarray,
    is_inside: np.ndarray,
    counts: np.ndarray,
    n_features: int,
    l2_penalty: float = 0.3,
    n_steps: int = 50,
) -> LinearChainCRF:
    """Maximize the L2-regularized conditional log-likelihood of the tags with ``n_steps`` iterations of Rprop.

    ``counts`` holds per-token sample weights, which must be constant within a sequence.
    """
    is_used = np.bincount(features.ravel(), minlength=n_features) > 0
    dense_ids = (np.cumsum(is_used) - 1)[features]
    n_used = np.count_nonzero(is_used)
    both_inside = is_inside[:-1] & is_inside[1:] & ~is_first[1:]
    params = np.zeros(n_used + 2)
    step_sizes = np.full(n_used + 2, _FIRST_STEP)
    prev_sign = np.zeros(n_used + 2)
    params[-2] = np.log((counts @ is_inside + 1) / (counts.sum() + 1))
    for _ in range(n_steps):
        token_probs, pair_probs = LinearChainCRF(params[:-2], *params[-2:]).marginals(
            dense_ids, is_first
        )
        errors = counts * (is_inside - token_probs)
        feature_grad = sum(np.bincount(row, errors, n_used) for row in dense_ids)
        grad_sign = np.sign(
            np.append(
                feature_grad, [errors.sum(), counts[1:] @ (both_inside - pair_probs)]
            )
            - l2_penalty * params
        )
        sign_product = grad_sign * prev_sign
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [_GROWTH, _SHRINKAGE], 1),
            _LARGEST_STEP,
        )
        prev_sign = grad_sign * (sign_product >= 0)
        params += prev_sign * step_sizes
    weights = np.zeros(n_features, np.float32)
    weights[is_used] = params[:-2]
    return LinearChainCRF(weights, *params[-2:].tolist())


def _forward_pass(
    emission: np.ndarray, transition: float, is_first: np.ndarray
) -> np.ndarray:
    """Return the odds that each token is inside, given its sequence up to and including that token."""
    has_previous = (~is_first).astype(float)
    return _solve_recurrence(
        emission * transition * has_previous, emission, has_previous
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every term of the recurrence x = (a x + b) / (c x + 1), starting from x = 0.

    Two steps compose into one of the same form, so the sequence is halved recursively until one step remains.
    """
    values = b.copy()
    if len(values) > 1:
        (a1, b1, c1), (a2, b2, c2) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
            a[1::2],
            b[1::2],
            c[1::2],
        )
        scale = c2 * b1 + 1
        values[1::2] = _solve_recurrence(
            (a2 * a1 + b2 * c1) / scale, (a2 * b1 + b2) / scale, (c2 * a1 + c1) / scale
        )
        previous = values[1:-1:2]
        values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values
