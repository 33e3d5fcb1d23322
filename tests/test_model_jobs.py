"""Test the output rows, holdout accuracy and files of the modelling jobs using short training runs.

In the synthetic data, two apps have a conversion rate 100 times that of the others.
"""

import inspect
import re
import shutil

import numpy as np
import pytest

from clickmill.jobs import ensembles
from clickmill.session import materialized
from tests.helpers import auc_of, read_csv_parts, read_csv_rows, frame, table
from tests.made_up_tables import (
    CONVERTING_APPS,
    N_TEST,
    SPECIAL_CHARS_MODEL_NAME,
    write_table,
)

MIN_AUC = 0.8


def assert_auc_near_ground_truth(validation_df, data_dir):
    """Compare with the ground-truth AUC, since on a few dozen rows even the true rates can miss a fixed threshold."""
    joined_df = validation_df.merge(
        table(data_dir, "train_log")[["row_id", "app"]], left_on="id", right_on="row_id"
    )
    assert (
        auc_of(validation_df)
        > auc_of(
            joined_df.assign(score=joined_df.app.isin(CONVERTING_APPS).astype(int))
        )
        - 0.05
    )


def assert_submission(workspace, name, decimals=None, rows=N_TEST):
    output_dir = workspace.require(f"submissions/{name}")
    assert {part[0] for part in read_csv_parts(output_dir)} == {
        "click_id,is_attributed"
    }
    assert len(read_csv_rows(output_dir)) == rows
    if decimals:
        assert all(
            re.fullmatch(rf"\d+,[01]\.\d{{{decimals}}}", line)
            for line in read_csv_rows(output_dir)
        )


def assert_balanced_folds(rows, n_folds, label_col="is_attributed"):
    for _, class_rows in rows.groupby(label_col):
        fold_sizes = class_rows.fold.value_counts()
        assert sorted(fold_sizes.index) == list(range(n_folds))
        assert fold_sizes.max() - fold_sizes.min() <= 1


def fit_reference_logistic(scores, labels):
    inputs = np.c_[np.ones(len(scores)), scores]
    weights = np.zeros(3)
    penalty = np.diag([0.0, 1, 1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T @ (inputs * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(hessian, inputs.T @ (p - labels) + penalty @ weights)
    return weights


def test_logistic_stacking_matches_reference_solution(spark, awkward_dir, workspace):
    oof_scores = table(awkward_dir, "oof_scores").drop_duplicates()
    train_df = oof_scores.pivot(
        index=["row_id", "is_attributed"], columns="path", values="is_attributed_oof"
    )
    train_df = train_df[["oof/trees_oof.csv", "oof/net_oof.csv"]].dropna()
    weights = fit_reference_logistic(
        train_df, train_df.index.get_level_values(1).to_numpy()
    )

    result = frame(ensembles.stack_logistic(spark, awkward_dir, workspace.root))
    expected = 1 / (1 + np.exp(-(weights[0] + result[["x0", "x1"]] @ weights[1:])))
    np.testing.assert_allclose(result.is_attributed, expected, rtol=1e-9)
    assert_submission(workspace, "stack_logistic", decimals=3, rows=len(result))
    assert (
        ensembles.stack_logistic(spark, awkward_dir, models=["Draft"]).collect() == []
    )


def test_tree_stacking_uses_every_paired_model(spark, awkward_dir, workspace):
    result = frame(ensembles.stack_trees(spark, awkward_dir, workspace.root, rounds=2))
    train_df = result[result.split == "train"]
    assert workspace.read_report("stack_trees")["models"] == [
        SPECIAL_CHARS_MODEL_NAME,
        "factor",
        "net",
        "trees",
    ]
    assert_balanced_folds(train_df, 3)
    assert min(auc_of(fold_rows) for _, fold_rows in train_df.groupby("fold")) > 0.9
    assert_submission(
        workspace, "stack_trees_4_models", decimals=3, rows=len(result) - len(train_df)
    )
