"""Subsample rows for a boosting round from deduplicated examples that each represent several identical rows."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this mean of the rarer outcome, NumPy also uses inverse transform sampling, with one uniform per count.
MAX_INVERSION_MEAN = 30
MAX_LOOKUP_COPIES = 512
# With a mean of at most MAX_INVERSION_MEAN, sampled counts stay far below this bound.
MAX_LOOKUP_COUNT = 96
GUIDE_TABLE_SIZE = 256
# An example outside the lookup table needs its own NumPy call; it takes this many lookups to offset that cost.
LOOKUP_ENTRIES_PER_CALL = 32


class BinomialSampler:
    """Samples each copy of an example with probability ``fraction``.

    NumPy repeats its binomial setup for every example. This class precomputes a CDF lookup table for common copy
    counts. Random numbers are consumed in NumPy's order, so a seed gives the same counts with or without the table.
    """

    def __init__(self, fraction: float):
        self._share = fraction
        rare_prob = min(fraction, 1 - fraction)
        self._most = (
            int(
                (
                    rare_prob * np.arange(1, MAX_LOOKUP_COPIES + 1)
                    <= MAX_INVERSION_MEAN
                ).sum()
            )
            if rare_prob > 0
            else 0
        )
        copies = np.arange(self._most + 1)[:, None]
        counts = np.arange(MAX_LOOKUP_COUNT)
        pmf_ratios = (
            np.maximum(copies - counts, 0)
            * rare_prob
            / ((counts + 1) * (1 - rare_prob))
        )
        self._at_most = (
            np.hstack([(1.0 - rare_prob) ** copies, pmf_ratios])
            .cumprod(axis=1)
            .cumsum(axis=1)
        )
        self._at_most[
            np.arange(MAX_LOOKUP_COUNT + 1) >= np.minimum(copies, MAX_LOOKUP_COUNT)
        ] = 1
        # Guide table: the smallest possible result for each copy count and bucket of the uniform variate.
        bucket_indices = (
            copies * (GUIDE_TABLE_SIZE + 2)
            + (self._at_most * GUIDE_TABLE_SIZE).astype(np.intp)
            + 1
        )
        self._guide = (
            np.bincount(bucket_indices.ravel())
            .reshape(len(copies), -1)[:, :GUIDE_TABLE_SIZE]
            .cumsum(1, np.uint8)
        )

    def of(self, copies: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return how many of each example's ``copies`` are sampled."""
        if self._share >= 1:
            return copies
        sampled = (rng.random(len(copies), np.float32) < self._share).astype(
            copies.dtype
        )
        multi_copy_indices = np.flatnonzero(copies > 1)
        sampled[multi_copy_indices] = self._binomial(
            copies[multi_copy_indices].astype(np.intp), rng
        )
        return sampled

    def _binomial(self, copies: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        fallback_indices = np.flatnonzero(copies > self._most)
        if len(fallback_indices) * LOOKUP_ENTRIES_PER_CALL >= len(copies):
            return rng.binomial(copies, self._share)
        uniform = np.zeros(len(copies))
        fallback_counts = []
        start = 0
        for index, n_copies in zip(
            fallback_indices.tolist(), copies[fallback_indices].tolist(), strict=True
        ):
            rng.random(out=uniform[start:index])
            fallback_counts.append(rng.binomial(n_copies, self._share))
            start = index + 1
        rng.random(out=uniform[start:])
        counts = self._inverted(np.minimum(copies, self._most), uniform)
        sampled = copies - counts if self._share > 0.5 else counts
        sampled[fallback_indices] = fallback_counts
        return sampled

    def _inverted(self, copies: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Invert the CDF: return the smallest count of the rarer outcome whose CDF reaches each ``uniform`` value."""
        guide_indices = copies * GUIDE_TABLE_SIZE + (uniform * GUIDE_TABLE_SIZE).astype(
            np.intp
        )
        row_offsets = copies * self._at_most.shape[1]
        cdf_indices = row_offsets + self._guide.take(guide_indices, mode="wrap")
        pending = np.flatnonzero(self._at_most.take(cdf_indices, mode="wrap") < uniform)
        while len(pending):
            cdf_indices[pending] += 1
            pending = pending[
                self._at_most.take(cdf_indices[pending]) < uniform[pending]
            ]
        return cdf_indices - row_offsets
