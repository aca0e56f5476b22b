"""Forward-backward inference for a binary linear-chain conditional random field (CRF).

A tag sequence's score is the sum of ``emissions`` over tagged tokens, plus ``transitions`` where
the previous token is also tagged. A zero transition score breaks the chain, so multiple documents
can be batched in one array.
"""

import numpy as np

# Scores are clipped so that products of odds stay within float64 range.
_MAX_SCORE = 30.0


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginals: P(tagged) and P(tagged and previous token tagged)."""
    if not len(emissions):
        return np.zeros(0), np.zeros(0)
    unary, pairwise = (
        np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
        for scores in (emissions, transitions)
    )
    ones = np.ones(len(unary))
    forward = _prefix_scan_odds(ones, unary, ones, unary * pairwise)
    backward = _prefix_scan_odds(
        ones, unary[::-1], ones, (unary * np.roll(pairwise, -1))[::-1]
    )[::-1]

    prev_forward = np.concatenate([[0.0], forward[:-1]])
    joint = prev_forward * pairwise * backward
    normalizer = 1 + prev_forward + backward + joint
    return (backward + joint) / normalizer, joint / normalizer


def _prefix_scan_odds(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Multiply ``(1, 0)`` by the matrices ``[[a, b], [c, d]]`` in order; return each step's odds.

    Uses a parallel prefix scan: adjacent matrices are multiplied pairwise and the half-length chain
    is solved recursively, so the recurrence takes O(log n) array operations.
    """
    odds = np.zeros(len(a) + 1)
    if len(a) > 1:
        a1, b1, c1, d1 = (entry[:-1:2] for entry in (a, b, c, d))
        a2, b2, c2, d2 = (entry[1::2] for entry in (a, b, c, d))
        product = (
            a1 * a2 + b1 * c2,
            a1 * b2 + b1 * d2,
            c1 * a2 + d1 * c2,
            c1 * b2 + d1 * d2,
        )
        scale = 1 / (product[0] + product[3])
        odds[2::2] = _prefix_scan_odds(*(entry * scale for entry in product))
    prev_odds = odds[:-1:2]
    odds[1::2] = (b[::2] + prev_odds * d[::2]) / (a[::2] + prev_odds * c[::2])
    return odds[1:]
