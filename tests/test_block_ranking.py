"""Test that concordant pairs for AUC are counted exactly, without argsorting all negatives and their counts."""

import numpy as np

from clickmill.learning import blocks


def block(label, scores, counts):
    score_fields = {"log_odds": scores.astype(float).tobytes(), "progress": b""}
    return {
        "label": label,
        "codes": bytes(len(scores)),
        "copies": counts.tobytes(),
        "sparse": False,
        **score_fields,
    }


def test_counts_ties_and_duplicates_and_argsorts_only_duplicated_negatives(monkeypatch):
    argsort_sizes, concatenate = [], np.concatenate

    class SpyArray(np.ndarray):
        def argsort(self, **kwargs):
            argsort_sizes.append(len(self))
            return np.asarray(self).argsort(**kwargs)

    rng = np.random.default_rng(0)
    pos_scores = rng.integers(20, size=50)
    neg_scores = rng.integers(15, size=2_000)
    pos_counts, neg_counts = (
        rng.choice([1, 2, 700], len(scores), p=[0.9, 0.05, 0.05])
        for scores in (pos_scores, neg_scores)
    )
    monkeypatch.setattr(
        np, "concatenate", lambda arrays: concatenate(arrays).view(SpyArray)
    )
    pairs, wins = blocks._count_doubled_wins(
        [[]], [block(1, pos_scores, pos_counts)], [block(0, neg_scores, neg_counts)]
    )
    assert pairs == 2 * pos_counts.sum() * neg_counts.sum()
    assert (
        wins
        == pos_counts @ (np.sign(pos_scores[:, None] - neg_scores) + 1) @ neg_counts
    )
    assert max(argsort_sizes) == (neg_counts > 1).sum()


def test_deduplicates_tied_negative_scores_before_single_search(monkeypatch):
    search_sizes, concatenate = [], np.concatenate

    class SpyArray(np.ndarray):
        def searchsorted(self, *args):
            search_sizes.append(len(self))
            return np.asarray(self).searchsorted(*args)

    pos_scores = np.arange(-1, 7)
    neg_scores = np.arange(1_000) % 5
    class_blocks = (
        [block(label, scores, np.ones(len(scores), np.uint8))]
        for label, scores in ((1, pos_scores), (0, neg_scores))
    )
    monkeypatch.setattr(
        np, "concatenate", lambda arrays: concatenate(arrays).view(SpyArray)
    )
    assert (
        blocks._count_doubled_wins([[]], *class_blocks)[1]
        == (np.sign(pos_scores[:, None] - neg_scores) + 1).sum()
    )
    assert search_sizes == [5]
