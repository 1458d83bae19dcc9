"""SetSketch (Ertl 2021): registers that store the minima of exponential hashes on a truncated logarithmic scale.

The registers of a union are the element-wise maximum of its inputs' registers, and the probability that two sets agree
in a register approximates their Jaccard similarity. Sketches can therefore be merged like HyperLogLog and banded for
LSH like MinHash.
"""

from dataclasses import dataclass

import numpy as np

from callworthy.llm.batches import Ragged, splitmix64

REGISTER = np.dtype("<u2")

_N_GRID_POINTS = 101


@dataclass(frozen=True)
class SetSketch:
    """Each register stores ``floor(1 - log_base(x))``, where ``x`` is the minimum exponential hash over all elements.

    With the default banding, two sets of similarity 0.8 share no band with probability 5e-9.
    """

    n_bands: int = 48
    registers_per_band: int = 5
    base: float = 1.001
    rate: float = 20.0

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.registers_per_band

    def registers(self, sets: Ragged) -> np.ndarray:
        """Compute one row of registers per set of well-mixed 64-bit hashes. An empty set has all-zero registers."""
        elements = (sets.values >> 32).astype(np.uint32) | 1
        is_nonempty = sets.lengths > 0
        multipliers = (
            splitmix64(np.arange(1, self.n_registers + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        starts = sets.offsets[:-1][is_nonempty]
        min_hashes = np.stack(
            [
                np.minimum.reduceat(elements * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        exponential = -np.log1p(min_hashes / -(2.0**32)) / self.rate
        registers = np.zeros((sets.n_rows, self.n_registers), REGISTER)
        registers[is_nonempty] = np.clip(
            np.floor(1 - np.log(exponential) / np.log(self.base)),
            0,
            np.iinfo(REGISTER).max,
        )
        return registers

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(left, right)

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        sizes: tuple[np.ndarray, np.ndarray],
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum-likelihood similarity and a log-likelihood ratio for each pair of non-empty sets.

        The likelihood is based on the counts of larger, smaller and equal registers, given both set sizes. The ratio
        compares the estimate with the most likely similarity at or above ``threshold``, so a higher value is stronger
        evidence that the pair is below the threshold.
        """
        grid = np.append(np.linspace(0, 1, _N_GRID_POINTS), threshold)
        left_frac = (sizes[0] / (sizes[0] + sizes[1]))[:, None]
        p_larger = self._chance_larger(left_frac - (1 - left_frac) * grid)
        p_smaller = self._chance_larger(1 - left_frac - left_frac * grid)
        outcomes = (
            (left > right, p_larger),
            (left < right, p_smaller),
            (left == right, 1 - p_larger - p_smaller),
        )
        log_lik = sum(
            mask.sum(axis=1)[:, None] * np.log(np.maximum(prob, 1e-12))
            for mask, prob in outcomes
        )
        log_lik[grid > (np.minimum(*sizes) / np.maximum(*sizes))[:, None] + 1e-12] = (
            -np.inf
        )
        return grid[log_lik.argmax(axis=1)], log_lik.max(axis=1) - log_lik[
            :, grid >= threshold
        ].max(axis=1)

    def _chance_larger(self, exclusive_frac: np.ndarray) -> np.ndarray:
        """Return the probability that a set has the larger register, given the fraction of the union unique to it."""
        return -np.log1p(-np.maximum(exclusive_frac, 0) * (1 - 1 / self.base)) / np.log(
            self.base
        )
