"""Test that block-based training for large tables is consistent with MLlib training for small ones."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from clickmill.learning import blocks, boosting
from clickmill.learning.boosting import (
    BoostedTrees,
    PackedTrees,
    TreeSettings,
    load_feature_importances,
)
from clickmill.learning.early_stopping import Fold, fit_with_early_stopping, fit_trees
from clickmill.learning.inputs import ColumnLayout, PackedLayout, Predictors
from tests.helpers import auc_of, frame

FEATURES = Predictors(("app",), ("x", "y"))
SETTINGS = TreeSettings(rate=0.3, depth=3, rounds=3, bins=16, positive_weight=5)


def make_synthetic_rows(spark, n_rows):
    feature_exprs = (
        "pmod(hash(id, 1), 9) AS app",
        "nullif(pmod(hash(id, 2), 11), 0) AS x",
        "pmod(hash(id, 3), 7) AS y",
    )
    label_expr = "int(pmod(hash(id, 4), 100) < 2 + 30 * int(app % 4 = 1) + coalesce(x, 5) * y / 2) AS is_attributed"
    return (
        spark.range(0, n_rows, 1, 2)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", label_expr)
    )


def scores(model, rows):
    return frame(model.score(rows)).sort_values("id")


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_rows(spark, 2_100)


@pytest.fixture(scope="module")
def start(rows):
    return PackedTrees(
        PackedLayout.learn(rows, FEATURES, SETTINGS.bins, merge_alike=True)
    )


@pytest.fixture
def many_tasks(monkeypatch):
    """Force multi-task training on small tables and persist the training state frequently."""
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 700)
    monkeypatch.setattr(blocks, "MAX_RANKED_ROWS", 200)
    monkeypatch.setattr(blocks, "MAX_DIRECT_RESULTS", 3)
    monkeypatch.setattr(blocks, "STORE_EVERY_ROUNDS", 2)


def test_large_table_is_fitted_without_mllib(spark, monkeypatch):
    monkeypatch.setattr(boosting, "GBTClassifier", Mock(side_effect=AssertionError))
    df = make_synthetic_rows(spark, 70_000)
    assert auc_of(scores(fit_trees(df, FEATURES, SETTINGS), df)) > 0.75


@pytest.mark.parametrize(
    "limits", [{"min_leaf_rows": 100}, {"min_leaf_weight": 200, "min_gain": 30}]
)
def test_block_training_matches_mllib_without_subsampling(
    rows, start, workspace, many_tasks, limits
):
    mllib_model = BoostedTrees(
        ColumnLayout(FEATURES, start.layout.categories, start.layout.edges)
    )
    settings = replace(SETTINGS, **limits)
    results = []
    for model in (start, mllib_model):
        examples = model.layout.examples(rows)
        model = model.extended(examples, settings, 3).extended(examples, settings, 2)
        model.save(workspace, "model")
        results.append(
            (
                scores(model, rows).score,
                frame(load_feature_importances(workspace, "model", model)),
            )
        )
    (packed_scores, packed_importances), (mllib_scores, mllib_importances) = results
    np.testing.assert_allclose(packed_scores, mllib_scores, atol=1e-6)
    np.testing.assert_allclose(
        packed_importances.gain_share, mllib_importances.gain_share, atol=1e-6
    )
    assert list(packed_importances.n_splits) == list(mllib_importances.n_splits)


def test_single_task_training_matches_distributed_training(
    rows, start, many_tasks, monkeypatch
):
    examples = start.layout.examples(rows)
    settings = replace(SETTINGS, row_share=0.7, column_share=0.6)
    distributed_model = start.extended(examples, settings, 3)
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", examples.n_vectors)
    np.testing.assert_allclose(
        scores(start.extended(examples, settings, 3), rows).score,
        scores(distributed_model, rows).score,
    )


def test_learning_curves_match_exact_auc_at_each_round(rows, start, many_tasks):
    train_df = rows.where("id % 2 = 0")
    validation_df = rows.where("id % 2 = 1")
    examples = [
        start.layout.examples(split_df) for split_df in (train_df, validation_df)
    ]
    resumed_fold = Fold(start.extended(examples[0], SETTINGS, 1), *examples)
    result = fit_with_early_stopping([resumed_fold], SETTINGS, with_train=True)
    for split_df, aucs in (
        (train_df, result.train_aucs),
        (validation_df, result.valid_aucs),
    ):
        expected = [
            [auc_of(scores(result.models[0].cut_after(rounds), split_df))]
            for rounds in (1, 2, 3)
        ]
        np.testing.assert_allclose(aucs, expected, rtol=1e-12)


def test_duplicate_rows_are_subsampled_independently(spark):
    label_expr = "int(id div 10 % 100 < 10 + 3 * (id % 10)) AS is_attributed"
    df = spark.range(70_000).selectExpr("id", "id % 10 AS value", label_expr)
    model = fit_trees(
        df,
        Predictors(numeric=("value",)),
        TreeSettings(depth=5, rounds=6, bins=16, row_share=0.8),
    )
    assert (
        isinstance(model, PackedTrees)
        and (np.diff(scores(model, df.where("id < 10")).score) > 0).all()
    )


def test_reloaded_model_reproduces_scores_including_unseen_and_null_values(
    rows, start, workspace
):
    model = start.extended(start.layout.examples(rows), SETTINGS, 3).cut_after(2)
    model.save(workspace, "model")
    unseen_df = rows.selectExpr(
        "id", "nullif(app + 3, 5) AS app", "x * 100 AS x", "nullif(y, 2) AS y"
    )
    reloaded = BoostedTrees.load(workspace, "model")
    expected = scores(model, unseen_df).score
    assert expected.between(0, 1).all()
    np.testing.assert_array_equal(scores(reloaded, unseen_df).score, expected)
    vector_scores = reloaded.score_vectors(reloaded.layout.apply(unseen_df)).drop(
        "features"
    )
    np.testing.assert_array_equal(
        frame(vector_scores).sort_values("id").score, expected
    )


@pytest.mark.parametrize(
    ("fitted", "held_out"),
    [("true", "false"), ("is_attributed = 0",) * 2, ("false", "true")],
)
def test_auc_is_undefined_for_empty_or_single_class_split(
    rows, start, fitted, held_out
):
    fold = Fold(
        start,
        *(
            start.layout.examples(rows.where(condition))
            for condition in (fitted, held_out)
        ),
    )
    assert fit_with_early_stopping(
        [fold], replace(SETTINGS, patience=1)
    ).curve.aucs == (None, None)
