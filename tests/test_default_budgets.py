"""Run the modelling jobs on the sample tables with default settings and no extra cap on boosting rounds.

Each job takes minutes, so these tests are opt-in: ``pytest -m default_budgets``.
"""

import pytest

from clickmill.jobs import ensembles
from tests.helpers import auc_of, frame, table

pytestmark = pytest.mark.default_budgets


def fold_aucs(scored):
    return [auc_of(fold) for _, fold in scored.groupby("fold")]


def get_final_best_trial(trials):
    return trials[trials.is_winner].sort_values("stage").iloc[-1]


def test_stacked_trees_meet_auc_threshold_on_every_fold(spark, small_dir):
    aucs = fold_aucs(frame(ensembles.stack_trees(spark, small_dir)))
    assert len(aucs) == 3 and min(aucs) >= 0.8
