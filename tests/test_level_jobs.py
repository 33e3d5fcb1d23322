"""Test that the Spark job for each tree level adds little overhead to aggregation and matches single-task training."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.learning import blocks
from clickmill.learning.boosting import PackedTrees, extended_together
from clickmill.learning.inputs import PackedLayout
from tests.test_packed_trees import FEATURES, SETTINGS, make_synthetic_rows

SUBSAMPLING_SETTINGS = replace(
    SETTINGS, depth=2, rounds=6, row_share=0.7, column_share=0.6
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_rows(spark, 2_100)


@pytest.fixture(scope="module")
def start(rows):
    return PackedTrees(
        PackedLayout.learn(rows, FEATURES, SETTINGS.bins, merge_alike=True)
    )


@pytest.fixture
def level_jobs(monkeypatch):
    """Force multi-task training on small tables and record the RDD lineage of each tree level's job."""
    lineages, original_total = [], blocks.total

    def total_spy(sums_rdd, *args):
        lineages.append(sums_rdd.toDebugString().decode())
        return original_total(sums_rdd, *args)

    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 525)
    monkeypatch.setattr(blocks, "total", total_spy)
    return lineages


def assert_matches_single_task_training(model, initial_model, examples):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "MIN_TASK_ROWS", examples.n_vectors)
        single_task_model = initial_model.extended(
            examples, SUBSAMPLING_SETTINGS, SUBSAMPLING_SETTINGS.rounds
        )
    for tree, expected in zip(
        model.legs[0].trees, single_task_model.legs[0].trees, strict=True
    ):
        np.testing.assert_array_equal(tree.turns, expected.turns)
        np.testing.assert_allclose(tree.value, expected.value)


def test_cached_blocks_are_reused_across_rounds(
    spark, rows, start, level_jobs, monkeypatch
):
    examples = start.layout.examples(rows)
    rdd_class = type(spark.sparkContext.emptyRDD())
    cached_rdds = []
    original_persist = rdd_class.persist
    monkeypatch.setattr(
        rdd_class,
        "persist",
        lambda rdd, level: cached_rdds.append(rdd) or original_persist(rdd, level),
    )
    assert_matches_single_task_training(
        start.extended(examples, SUBSAMPLING_SETTINGS, SUBSAMPLING_SETTINGS.rounds),
        start,
        examples,
    )
    assert [rdd.is_cached for rdd in cached_rdds] == [False, False]


def test_lineage_is_truncated_after_first_level_and_checkpoints_are_removed(
    spark, rows, start, level_jobs
):
    examples = start.layout.examples(rows)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.rglob("rdd-*"))
    start.extended(examples, SUBSAMPLING_SETTINGS, SUBSAMPLING_SETTINGS.rounds)
    assert ["FileScanRDD" in lineage for lineage in level_jobs] == [True] + 11 * [False]
    assert set(checkpoint_dir.rglob("rdd-*")) <= existing_checkpoints


def test_trees_that_finish_early_do_not_affect_jointly_trained_models(
    rows, start, level_jobs
):
    fit_inputs = {
        0: (start, start.layout.examples(rows.where("is_attributed = 0"))),
        1: (start, start.layout.examples(rows)),
    }
    models = extended_together(
        fit_inputs, SUBSAMPLING_SETTINGS, SUBSAMPLING_SETTINGS.rounds
    )
    assert {tree.depth for tree in models[0].legs[0].trees} == {0}
    assert_matches_single_task_training(models[1], *fit_inputs[1])
