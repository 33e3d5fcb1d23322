"""Tests that vectorized feature scans near the root route each row to the same leaf as a standard tree traversal."""

from unittest.mock import Mock

import numpy as np
import pytest

from clickmill.learning import blocks
from clickmill.learning.histogram_trees import MIN_SWEEP_ROWS, Tree


def make_random_tree(rng, depth, bins):
    root = np.zeros(1, np.intp)
    tree = Tree(
        0,
        root,
        root,
        np.packbits(np.zeros((1, bins), bool), axis=1),
        np.zeros(1),
        np.zeros(1),
    )
    level = root
    for _ in range(depth):
        nodes = level[1:] if len(level) > 2 else level
        first_child = len(tree.left)
        predictor = (rng.random(len(nodes)) < 0.25).astype(np.intp)
        threshold_masks = np.arange(bins) >= rng.integers(1, bins, (len(nodes), 1))
        goes_right = np.where(
            predictor[:, None], threshold_masks, rng.random(threshold_masks.shape) < 0.5
        )
        tree = tree.split(
            nodes, predictor, goes_right, np.ones(len(nodes)), np.zeros(2 * len(nodes))
        )
        level = np.arange(first_child, len(tree.left))
    return tree


@pytest.mark.parametrize("bins", [2, 13, 256])
@pytest.mark.parametrize("depth", [0, 1, 5, 10])
def test_routing_matches_reference_traversal_for_large_and_small_blocks(depth, bins):
    rng = np.random.default_rng(depth)
    tree = make_random_tree(rng, depth, bins)
    codes = rng.integers(bins, size=(2, MIN_SWEEP_ROWS), dtype=np.uint8)
    goes_right = np.unpackbits(tree.turns, axis=1)
    expected = np.zeros(MIN_SWEEP_ROWS, int)
    for _ in range(depth):
        expected = (
            tree.left[expected]
            + goes_right[
                expected, codes[tree.predictor[expected], np.arange(MIN_SWEEP_ROWS)]
            ]
        )
    np.testing.assert_array_equal(tree.nodes_of(codes), expected)
    np.testing.assert_array_equal(tree.nodes_of(codes[:, :100]), expected[:100])


def test_deep_tree_is_unpacked_once_per_class(monkeypatch):
    def make_block(label, codes):
        score_state = {"log_odds": bytes(8 * codes.shape[1]), "progress": b""}
        return {
            "label": label,
            "codes": codes.tobytes(),
            "copies": b"\1" * codes.shape[1],
            "sparse": False,
            **score_state,
        }

    rng = np.random.default_rng(0)
    tree = make_random_tree(rng, 10, 100)
    codes = rng.integers(100, size=(2, 40_000), dtype=np.uint8)
    monkeypatch.setattr(np, "unpackbits", unpackbits_spy := Mock(wraps=np.unpackbits))
    negative_blocks = [make_block(0, chunk) for chunk in np.split(codes, 10, axis=1)]
    pairs, wins = blocks._count_doubled_wins(
        [[(tree, 1.0)]], [make_block(1, codes)], negative_blocks
    )
    assert 2 * wins == pairs and unpackbits_spy.call_count == 2
    chunked_leaf_ids = np.concatenate(
        [tree.nodes_of(chunk) for chunk in np.split(codes, 10, axis=1)]
    )
    np.testing.assert_array_equal(tree.nodes_of(codes), chunked_leaf_ids)
