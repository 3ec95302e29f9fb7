"""SetSketch (Ertl, VLDB 2021): a compact sketch, mergeable like HyperLogLog and locality-sensitive like MinHash.

Each element generates an exponentially distributed value per register. A register stores the minimum,
quantised to the integer ``floor(1 - log_BASE(value))``. The sketch of a union is therefore the
element-wise maximum, and the fraction of equal registers in two sketches approximates their Jaccard similarity.
"""

import numpy as np

from ordermill.llm.words import GOLDEN_GAMMA, Ragged, mix64

# The paper's parameters for two-byte registers, which support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_GRID = np.linspace(-1, 1, 17)


def build_sketches(sets: Ragged, n_registers: int) -> np.ndarray:
    """Build one row of registers per set of 64-bit elements. Empty sets get all zeros.

    Each element's values are sampled in ascending order, with exponential spacings, and assigned to
    random registers. Sampling stops once an element's value reaches the largest register minimum of
    its set, which takes a single draw in a large set.
    """
    minima = np.full((len(sets), n_registers), np.inf)
    elements = sets.values
    rows = sets.rows
    last_values = np.zeros(len(sets.values))
    n_draws = 0
    while len(elements):
        steps = np.arange(n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64) + 1
        bits = mix64(elements + steps[:, None] * GOLDEN_GAMMA)
        spacings = -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
        values = last_values + spacings.cumsum(axis=0)
        registers = ((bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(), (rows * n_registers + registers).ravel(), values.ravel()
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_values = values[-1][active]
        n_draws += len(steps)
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Joint likelihood of one sketch paired with each of several others, as a function of Jaccard similarity.

    Uses the counts of greater, smaller and equal registers together with the exact set sizes,
    which is more accurate than the fraction of equal registers alone.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        self._greater = (registers > other_registers).sum(axis=1)
        self._smaller = (registers < other_registers).sum(axis=1)
        self._equal = len(registers) - self._greater - self._smaller
        self._share = size / (size + other_sizes)
        self._highest = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarities, bounded by the set sizes.

        The likelihood is concave, so a two-pass grid search is sufficient.
        """
        best = self._highest / 2
        for radius in (self._highest / 2, self._highest / (len(_GRID) - 1)):
            grid = np.clip(best + _GRID[:, None] * radius, 0, self._highest)
            best = grid[self._log_likelihood(grid).argmax(axis=0), np.arange(len(best))]
        return best

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Check whether each pair's similarity may reach ``threshold``, using a likelihood-ratio test.

        A pair at the threshold is rejected with probability at most ``false_negative_rate``.
        """
        estimate = self.estimate()
        log_ratio = self._log_likelihood(
            np.minimum(threshold, self._highest)
        ) - self._log_likelihood(estimate)
        return (self._highest >= threshold) & (
            (estimate >= threshold) | (log_ratio >= np.log(false_negative_rate))
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        p_greater = _exceedance_probability(
            self._share - (1 - self._share) * similarity
        )
        p_smaller = _exceedance_probability(1 - self._share - self._share * similarity)
        outcomes = (
            (self._greater, p_greater),
            (self._smaller, p_smaller),
            (self._equal, 1 - p_greater - p_smaller),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )


def _exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register exceeds the other's, given its exclusive fraction of the union."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
