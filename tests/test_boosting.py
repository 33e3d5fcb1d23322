from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from clickmill.learning import early_stopping
from clickmill.learning.boosting import BoostedTrees, TreeSettings, max_depth_for_leaves
from clickmill.learning.cross_validation import CrossValidation
from clickmill.learning.early_stopping import (
    ValidationCurve,
    Fold,
    fit_with_early_stopping,
    fit_trees,
)
from clickmill.learning.inputs import ColumnLayout, Predictors
from clickmill.operators.metrics import roc_auc
from clickmill.sources.tables import normalize_clicks, read_table
from tests.helpers import assert_proportion_close, auc_of, frame, get_physical_plan

FEATURES = Predictors(("app", "device"), ("ip", "channel"))
SETTINGS = TreeSettings(rate=0.3, depth=2, rounds=3, positive_weight=5)


@pytest.fixture(scope="module")
def clicks(spark, awkward_dir):
    return normalize_clicks(read_table(spark, awkward_dir, "train_log"))


@pytest.fixture(scope="module")
def first(clicks):
    return fit_trees(clicks, FEATURES, SETTINGS)


@pytest.fixture(scope="module")
def resumed(clicks, first):
    return first.extended(first.layout.examples(clicks), SETTINGS, 2)


@pytest.fixture
def fits(monkeypatch):
    """Record the row count and number of boosting rounds of each fitted training stage."""
    calls = []
    original_extended = BoostedTrees.extended

    def extended_spy(model, examples, settings, rounds):
        calls.append((examples.n_rows, rounds))
        return original_extended(model, examples, settings, rounds)

    monkeypatch.setattr(BoostedTrees, "extended", extended_spy)
    return calls


def scores(model, clicks):
    return frame(model.score(clicks)).sort_values("id")


def weighted_loss(scored):
    return -np.where(
        scored.is_attributed == 1, 5 * np.log(scored.score), np.log(1 - scored.score)
    ).sum()


def test_scores_match_mllib_model(clicks, first):
    mllib_df = first.legs[0].trees.transform(first.layout.apply(clicks)).orderBy("id")
    expected = frame(mllib_df.select(vector_to_array("probability")[1])).squeeze()
    np.testing.assert_allclose(scores(first, clicks).score, expected)


def test_resuming_preserves_earlier_trees_and_reduces_loss(clicks, first, resumed):
    assert resumed.rounds == 5
    np.testing.assert_array_equal(
        scores(resumed.cut_after(3), clicks).score, scores(first, clicks).score
    )
    losses = [
        weighted_loss(scores(resumed.cut_after(rounds), clicks)) for rounds in (3, 4, 5)
    ]
    assert losses[0] > losses[1] > losses[2]


def test_resumed_trees_use_configured_learning_rate(clicks, first, resumed):
    second_stage = resumed.legs[1]
    assert second_stage.tree_weights == [0.3, 0.3]
    vectors_df = first.layout.apply(clicks).orderBy("id")
    margin = sum(
        frame(tree.transform(vectors_df).select("prediction")).prediction
        for tree in second_stage.trees.trees
    )
    before, after = (
        scores(model, clicks).score.to_numpy() for model in (first, resumed)
    )
    np.testing.assert_allclose(
        np.log(after / (1 - after) / before * (1 - before)), 2 * 0.3 * margin, atol=1e-9
    )


def test_new_stage_does_not_rescore_earlier_stages(clicks, resumed):
    prescored = resumed.carried_into(resumed.layout.examples(clicks))
    assert "UDF" not in get_physical_plan(prescored.vectors)
    extended_model = resumed.extended(prescored, SETTINGS, 1)
    last_round_auc = (
        roc_auc(extended_model.legs[-1].by_round(prescored.vectors), copies="copies")
        .first()
        .auc
    )
    assert last_round_auc == pytest.approx(
        auc_of(scores(extended_model, clicks)), abs=1e-9
    )


def test_validation_curve_matches_auc_of_model_truncated_at_each_round(clicks, resumed):
    expected = [
        auc_of(scores(resumed.cut_after(rounds), clicks)) for rounds in range(1, 6)
    ]
    examples = resumed.layout.examples(clicks)
    result = fit_with_early_stopping(
        [Fold(resumed, examples, examples)], replace(SETTINGS, rounds=5)
    )
    assert list(result.curve.aucs) == pytest.approx(expected, abs=1e-9)


def test_per_round_evaluation_repartitions_single_partition_input(clicks, first):
    examples = first.layout.examples(clicks)
    assert examples.vectors.rdd.getNumPartitions() == 1
    assert "hashpartitioning(step" in get_physical_plan(
        first.legs[0].by_round(examples.vectors).groupBy("step").count()
    )


def test_reloaded_model_gives_same_scores_including_unseen_and_null_values(
    clicks, resumed, workspace
):
    assert BoostedTrees.load(workspace, "model") is None
    resumed.cut_after(4).save(workspace, "model")
    unseen_df = clicks.withColumns(
        {"app": col("app") + col("id") % 2, "channel": lit(None).cast("int")}
    )
    reloaded_scores = scores(BoostedTrees.load(workspace, "model"), unseen_df)
    assert reloaded_scores.score.between(0, 1).all()
    np.testing.assert_array_equal(
        reloaded_scores.score, scores(resumed.cut_after(4), unseen_df).score
    )


def test_merging_duplicate_rows_does_not_change_model(clicks):
    layout = ColumnLayout.learn(clicks, FEATURES, bins=8, merge_alike=True)
    merged = layout.examples(clicks)
    unmerged = replace(
        merged,
        vectors=layout.apply(clicks).withColumn("copies", lit(1)),
        n_vectors=clicks.count(),
    )
    assert merged.n_vectors < unmerged.n_vectors / 2
    models = (
        BoostedTrees(layout).extended(examples, SETTINGS, 3)
        for examples in (merged, unmerged)
    )
    merged_scores, unmerged_scores = (scores(model, clicks).score for model in models)
    np.testing.assert_allclose(merged_scores, unmerged_scores)


def test_subsampling_draws_individual_rows_not_merged_groups(spark):
    label_expr = "int(id div 10 % 100 < 10 + 3 * (id % 10)) AS is_attributed"
    df = spark.range(20_000).selectExpr("id % 10 AS value", label_expr)
    model = fit_trees(
        df,
        Predictors(numeric=("value",)),
        TreeSettings(depth=5, rounds=6, bins=16, row_share=0.8),
    )
    assert (
        frame(model.score(df.where("id < 10")))
        .sort_values("value")
        .score.is_monotonic_increasing
    )


def test_learns_rare_converting_app_among_many_frequent_apps(spark):
    common_df = spark.range(18_000).selectExpr(
        "id % 150 AS app", "int(id % 49 = 0) AS is_attributed"
    )
    rare_df = spark.range(2_000).selectExpr(
        "1000 + id % 50 AS app", "int(id % 50 = 7 OR id % 49 = 0) AS is_attributed"
    )
    model = fit_trees(
        common_df.union(rare_df), Predictors(("app",)), TreeSettings(depth=2, rounds=1)
    )
    score_by_app = frame(model.score(rare_df)).groupby("app").score.first()
    assert score_by_app[1007] > 0.8 > 0.2 > score_by_app.drop(1007).max()


def test_stops_early_without_validation_set_or_minimum_rounds(clicks, fits):
    model = fit_trees(clicks, FEATURES, TreeSettings(depth=1, rounds=1_000, patience=4))
    full_data_rounds = sum(
        rounds for n_rows, rounds in fits if n_rows == clicks.count()
    )
    assert_proportion_close(fits[0][0], clicks.count(), 0.9)
    assert sum(rounds for _, rounds in fits) - full_data_rounds == model.rounds + 4
    assert full_data_rounds == model.rounds < 10


def test_validation_curve_stops_when_patience_is_exhausted():
    curve = ValidationCurve().continued([0.7, 0.9, 0.9, 0.8, 0.99], patience=2)
    assert (curve.aucs, curve.best_round, curve.best_auc) == (
        (0.7, 0.9, 0.9, 0.8),
        2,
        0.9,
    )
    assert ValidationCurve().continued([None] * 9, patience=2) == ValidationCurve(
        (None, None, None)
    )
    assert ValidationCurve((None, None)).best_round == 1


def test_validation_curve_continues_past_plateau_and_ignores_gains_within_tolerance():
    assert (
        ValidationCurve()
        .continued([0.7, 0.7, 0.7, 0.8, 0.8, 0.8, 0.8, 0.9], patience=3)
        .best_round
        == 4
    )
    slowly_improving_aucs = [0.7 + step / 10_000 for step in range(50)]
    assert (
        len(ValidationCurve().continued(slowly_improving_aucs, 5, tolerance=0.001).aucs)
        == 6
    )
    assert (
        len(
            ValidationCurve().continued(slowly_improving_aucs, 20, tolerance=0.001).aucs
        )
        == 50
    )


def test_early_stopping_fits_no_extra_rounds(clicks, fits):
    settings = replace(SETTINGS, rounds=1_000, patience=2)
    train_df = clicks.where("id % 2 = 0")
    valid_df = clicks.where("id % 2 = 1")
    model = BoostedTrees.untrained(train_df, FEATURES, settings)
    result = fit_with_early_stopping(
        [Fold(model, model.layout.examples(train_df), model.layout.examples(valid_df))],
        settings,
    )
    assert (
        result.models[0].rounds == len(result.curve.aucs) == result.curve.best_round + 2
    )
    assert sum(rounds for _, rounds in fits) == len(result.curve.aucs)


def test_cross_validation_tracks_per_fold_curves_and_stops_on_mean_auc(
    clicks, monkeypatch
):
    roc_auc_spy = Mock(wraps=roc_auc)
    monkeypatch.setattr(early_stopping, "roc_auc", roc_auc_spy)
    cv = CrossValidation(clicks, FEATURES, n_folds=2)
    result = cv.train(replace(SETTINGS, rounds=1_000, patience=2), with_train=True)
    assert list(result.curve.aucs) == pytest.approx(np.mean(result.valid_aucs, axis=1))
    assert {model.rounds for model in result.models} == {result.curve.best_round + 2}
    assert roc_auc_spy.call_count == len(result.models[0].legs)
    for fold_idx, model in enumerate(result.models):
        for rounds in (1, model.rounds):
            scored = scores(
                model.cut_after(rounds), clicks.withColumn("fold", cv.fold_number)
            )
            actual = (
                result.valid_aucs[rounds - 1][fold_idx],
                result.train_aucs[rounds - 1][fold_idx],
            )
            is_held_out = scored.fold == fold_idx
            assert actual == pytest.approx(
                [auc_of(scored[is_held_out]), auc_of(scored[~is_held_out])]
            )


def test_training_stages_respect_node_limit(clicks, monkeypatch):
    monkeypatch.setattr(early_stopping, "MAX_LEG_NODES", 16)
    monkeypatch.setattr(early_stopping, "MIN_LEG_ROUNDS", 1)
    initial_model = BoostedTrees.untrained(clicks, FEATURES, SETTINGS)
    examples = initial_model.layout.examples(clicks)
    [model] = fit_with_early_stopping(
        [Fold(initial_model, examples, examples)], replace(SETTINGS, rounds=4)
    ).models
    assert model.rounds == 4 and all(
        stage.trees.totalNumNodes <= 16 for stage in model.legs
    )


def test_each_trial_fits_on_all_training_fold_rows(clicks, fits):
    cv = CrossValidation(clicks, Predictors(numeric=("app", "ip")), n_folds=2)
    cv.evaluate(
        [
            TreeSettings(depth=depth, rounds=1_000, patience=2, bins=16, row_share=0.8)
            for depth in (1, 2)
        ]
    )
    assert all(
        abs(n_rows - clicks.count() / 2) <= 1
        for n_rows in {n_rows for n_rows, _ in fits}
    )


def test_restarted_search_reuses_completed_fits(clicks, workspace, fits, monkeypatch):
    def run_search(df, *candidates):
        cv = CrossValidation(
            df, Predictors(numeric=("app", "ip")), n_folds=2, workspace=workspace
        )
        return cv.evaluate(candidates), cv.ledger

    shallow, deeper = (replace(SETTINGS, depth=depth, rounds=2) for depth in (1, 3))
    [first_trial], _ = run_search(clicks, shallow)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(
            early_stopping, "roc_auc", Mock(side_effect=OSError("made-up crash"))
        )
        run_search(clicks, shallow, deeper)
    assert len(fits) == 4

    trials, trial_log = run_search(clicks.repartition(3), shallow, deeper)
    assert (
        len(fits) == 4 and trials[0] == first_trial and trials[1].auc > first_trial.auc
    )
    assert sorted(frame(trial_log.fits()).valid_auc) == sorted(
        auc for trial in trials for auc in trial.valid_aucs
    )
    run_search(clicks.withColumn("app", when(col("id") % 999 > 0, col("app"))), shallow)
    assert len(fits) == 6


def test_empty_or_single_class_fold_has_no_auc(clicks):
    [trial] = CrossValidation(clicks.orderBy("id").limit(1), FEATURES, 2).evaluate(
        [replace(SETTINGS, patience=1)]
    )
    assert (trial.valid_aucs, trial.auc, trial.best_round, trial.fitted_rounds) == (
        [None, None],
        None,
        1,
        2,
    )


def test_held_out_fold_does_not_leak_into_training(clicks):
    noise_df = clicks.withColumns(
        {"is_attributed": pmod(xxhash64("id"), lit(2)).cast("int"), "serial": col("id")}
    )
    cv = CrossValidation(
        noise_df, Predictors(numeric=("serial", "ip", "app")), n_folds=3
    )
    [trial] = cv.evaluate([TreeSettings(depth=14, rounds=1)], with_train=True)
    assert trial.train_auc > 0.7
    assert trial.auc == pytest.approx(0.5, abs=0.05)


def test_round_and_leaf_limits():
    assert [SETTINGS.within(rounds).rounds for rounds in (None, 2, 50)] == [3, 2, 3]
    assert [max_depth_for_leaves(leaves) for leaves in (1, 31, 32, 1400)] == [
        0,
        4,
        5,
        10,
    ]
    with pytest.raises(ValueError):
        SETTINGS.within(0)
