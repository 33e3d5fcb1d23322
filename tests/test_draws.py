"""Test that lookup-table sampling of duplicate counts matches NumPy's binomial sampler for the same seed."""

from unittest.mock import Mock

import numpy as np
import pytest

from clickmill.learning.draws import BinomialSampler


@pytest.mark.parametrize("share", [0.01, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9, 0.999])
def test_falls_back_to_numpy_binomial_only_for_large_counts(share):
    counts = np.random.default_rng(0).permutation(
        np.append(np.arange(50_000) % 9 + 1, np.arange(1, 700))
    )
    reference_rng = np.random.default_rng(1)
    rng_spy = Mock(wraps=np.random.default_rng(1))
    expected = (reference_rng.random(len(counts), np.float32) < share).astype(int)
    expected[counts > 1] = reference_rng.binomial(counts[counts > 1], share)
    np.testing.assert_array_equal(
        BinomialSampler(share).of(counts.astype(np.uint16), rng_spy), expected
    )
    assert min(np.min(call.args[0]) for call in rng_spy.binomial.call_args_list) > 60


@pytest.mark.parametrize("copies", [[], [1, 1], [2, 70_000]])
def test_sampling_fraction_one_keeps_all_and_zero_keeps_none(copies):
    copies = np.array(copies, np.uint32)
    rng = np.random.default_rng(0)
    np.testing.assert_array_equal(BinomialSampler(1).of(copies, rng), copies)
    assert not BinomialSampler(0).of(copies, rng).any()
