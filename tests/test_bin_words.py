"""Test that the bin indices of many features are packed losslessly into a few 64-bit columns."""

from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from clickmill.learning import blocks, inputs
from clickmill.learning.categories import CategoryLevels
from tests.helpers import frame, get_physical_plan
from tests.test_tree_routing import make_random_tree

FEATURE_NAMES = tuple(f"x{i}" for i in range(20))


@pytest.fixture
def rows(spark):
    feature_exprs = (
        f"pmod(hash(id % 700, {i}), 256) AS {name}"
        for i, name in enumerate(FEATURE_NAMES)
    )
    return spark.range(0, 1_000, 1, 2).selectExpr(
        "int(id % 4 = 0) AS is_attributed", *feature_exprs
    )


def test_deduplicates_twenty_features_as_three_packed_columns_in_one_shuffle(
    rows, monkeypatch
):
    monkeypatch.setattr(blocks, "MIN_TASK_ROWS", 400)
    monkeypatch.setattr(
        inputs, "materialized", materialized_spy := Mock(wraps=inputs.materialized)
    )
    bin_edges = dict.fromkeys(FEATURE_NAMES, [value + 0.5 for value in range(255)])
    layout = inputs.PackedLayout(
        inputs.Predictors(numeric=FEATURE_NAMES),
        CategoryLevels.learn(rows, []),
        bin_edges,
        True,
    )
    actual = [
        ((block.label, *codes), count)
        for block in map(
            blocks._deserialize_block, layout.examples(rows).vectors.collect()
        )
        for codes, count in zip(
            np.transpose(block.codes).tolist(), block.copies.tolist(), strict=True
        )
    ]
    assert sorted(actual) == sorted(
        Counter(frame(rows).itertuples(index=False, name=None)).items()
    )
    [deduplicated_df] = materialized_spy.call_args.args
    assert (
        len(deduplicated_df.columns) == 5
        and get_physical_plan(deduplicated_df).count("Exchange") == 1
    )


def test_scores_twenty_features_from_three_packed_columns(rows, monkeypatch):
    udf_spies, arrow_udf = [], blocks.F.arrow_udf
    monkeypatch.setattr(
        blocks.F,
        "arrow_udf",
        lambda *args: udf_spies.append(Mock(wraps=arrow_udf(*args))) or udf_spies[-1],
    )
    tree = make_random_tree(np.random.default_rng(0), 7, 256)
    node_ids = np.arange(len(tree.left))
    tree = replace(
        tree, predictor=node_ids % len(FEATURE_NAMES), value=node_ids.astype(float)
    )
    scored = frame(
        rows.withColumn(
            "log_odds", blocks.predict_log_odds([(tree, 2.0)], FEATURE_NAMES)
        )
    )
    np.testing.assert_array_equal(
        scored.log_odds / 2,
        tree.nodes_of(scored[list(FEATURE_NAMES)].to_numpy(np.uint8).T),
    )
    assert len(udf_spies[0].call_args.args) == 3
