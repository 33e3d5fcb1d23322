"""Test that aggregating several features jointly still yields the correct histogram for each feature."""

from unittest.mock import Mock

import numpy as np
import pytest

from clickmill.learning.bin_sums import DenseHistogram

BIN_COUNTS = np.array([16, 1, 256, 5, 256, 16, 13])


@pytest.mark.parametrize(
    ("n_nodes", "task_rows", "n_groups"), [(1, 10**6, 2), (4, 10**6, 3), (300, 100, 7)]
)
def test_joint_histogram_marginals_match_per_feature_sums(n_nodes, task_rows, n_groups):
    rng = np.random.default_rng(0)
    histogram = DenseHistogram(BIN_COUNTS, n_nodes, task_rows)
    expected = np.zeros((3, n_nodes, len(BIN_COUNTS), 256))
    for n_rows in (70_000, 0, 300):
        codes = rng.integers(
            BIN_COUNTS[:, None], size=(len(BIN_COUNTS), n_rows)
        ).astype(np.uint8)
        row_indices = np.flatnonzero(rng.random(n_rows) < 0.7)
        nodes = rng.integers(n_nodes, size=len(row_indices))
        stats = rng.random((3, len(row_indices)))
        histogram.add(codes, row_indices, nodes, stats)
        for stat_idx, feature_idx in np.ndindex(3, len(BIN_COUNTS)):
            np.add.at(
                expected[stat_idx, :, feature_idx],
                (nodes, codes[feature_idx, row_indices]),
                stats[stat_idx],
            )
    assert len(histogram.groups) == n_groups
    np.testing.assert_allclose(histogram.result(), expected)


@pytest.mark.parametrize(("weight", "passes"), [(1, 2), (201, 3)])
def test_unit_weights_skip_weight_aggregation_pass(weight, passes, monkeypatch):
    monkeypatch.setattr(np, "bincount", bincount_spy := Mock(wraps=np.bincount))
    histogram = DenseHistogram(np.array([3]), 1, 3)
    stats = np.outer([1, weight, -0.5], [1, 2, 3])
    histogram.add(
        np.array([[2, 1, 0]], np.uint8), np.arange(3), np.zeros(3, int), stats
    )
    np.testing.assert_array_equal(histogram.result()[:, 0, 0], stats[:, ::-1])
    assert bincount_spy.call_count == passes
