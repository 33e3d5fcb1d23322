import numpy as np
import pytest

from clickmill.jobs import evaluation
from clickmill.operators.metrics import approx_roc_auc, overall_auc, roc_auc
from clickmill.operators.narrowing import narrowed
from clickmill.operators.profiling import (
    describe,
    describe_columns,
    profile_group_sizes,
)
from clickmill.operators.slicing import slice_groups
from clickmill.session import create_small_df
from tests.helpers import frame, pairwise_auc, table

SCORED_SCHEMA = "path string, is_attributed int, score double"


def make_edge_case_scores():
    rng = np.random.default_rng(3)
    labels = (rng.random(8_000) < 0.1).astype(int)
    signal = 1 / (1 + np.exp(-rng.normal(labels, 1)))
    return labels, {
        "plain": signal,
        "crowded": signal**40,
        "tied": np.where(signal < 0.8, 0.5, signal.round(1)),
    }


def test_auc_gives_ties_half_credit_and_is_null_for_single_class(spark):
    rows = [
        ("tied", 0, 0.1),
        ("tied", 0, 0.5),
        ("tied", 1, 0.5),
        ("tied", 1, 0.9),
        ("tied", 1, None),
    ]
    rows += [("one class", 1, 0.3), ("unscored", 0, None)]
    expected = {
        ("tied", 2, 2, 0.875),
        ("one class", 1, 0, None),
        ("unscored", 0, 0, None),
    }
    for auc_fn in (roc_auc, approx_roc_auc):
        assert (
            set(
                map(
                    tuple,
                    auc_fn(
                        create_small_df(spark, rows, SCORED_SCHEMA), ["path"]
                    ).collect(),
                )
            )
            == expected
        )
    assert overall_auc(create_small_df(spark, [], SCORED_SCHEMA)) is None


def test_exact_and_approx_auc_match_pairwise_reference(spark, uncoalesced):
    labels, scores_by_path = make_edge_case_scores()
    rows = [
        (path, *pair)
        for path in scores_by_path
        for pair in zip(labels.tolist(), scores_by_path[path].tolist(), strict=True)
    ]
    scored_df = create_small_df(spark, rows, SCORED_SCHEMA).repartition(5)
    exact = dict(roc_auc(scored_df, ["path"]).select("path", "auc").collect())
    approx = dict(approx_roc_auc(scored_df, ["path"]).select("path", "auc").collect())
    for path, scores in scores_by_path.items():
        assert exact[path] == pytest.approx(pairwise_auc(labels, scores), abs=1e-12)
        assert approx[path] == pytest.approx(exact[path], abs=0.0005)


def test_sliced_auc_matches_pairwise_reference(spark, always_slice):
    labels, scores_by_path = make_edge_case_scores()
    scores_by_path[None] = scores_by_path["plain"][::-1]
    rows = [
        (path, *pair)
        for path in scores_by_path
        for pair in zip(labels.tolist(), scores_by_path[path].tolist(), strict=True)
    ]
    scored_df = create_small_df(
        spark,
        [*rows, *[("tied", 1, None)] * 3_000, ("few", 0, 0.2), ("few", 1, 0.2)],
        SCORED_SCHEMA,
    )
    slices = slice_groups(scored_df, ["path"], ["score"])
    assert len(slices.hot_groups) == len(scores_by_path)
    expected = {"few": 0.5} | {
        path: pairwise_auc(labels, scores) for path, scores in scores_by_path.items()
    }
    result = dict(
        roc_auc(scored_df, ["path"], slices=slices).select("path", "auc").collect()
    )
    assert result == pytest.approx(expected, abs=1e-12)


def test_auc_job_shuffles_aggregated_counts_once(spark, tiny_dir, always_slice):
    plan = (
        evaluation.roc_auc(spark, tiny_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "rangepartitioning" not in plan and plan.count("Exchange") == 4


def test_approx_auc_job_deduplicates_rows(spark, awkward_dir):
    exact, approx = (
        frame(job(spark, awkward_dir)).set_index("path").sort_index()
        for job in (evaluation.roc_auc, evaluation.approx_roc_auc)
    )
    assert approx[["n_positives", "n_negatives"]].equals(
        exact[["n_positives", "n_negatives"]]
    )
    np.testing.assert_allclose(approx.auc, exact.auc, atol=0.0005)


def test_approx_quartiles_are_observed_scores_within_rank_tolerance(spark, small_dir):
    scores_by_path = (
        table(small_dir, "submissions")
        .drop_duplicates()
        .dropna()
        .groupby("path")
        .is_attributed
    )
    for row in evaluation.approx_score_quartiles(spark, small_dir).collect():
        scores = scores_by_path.get_group(row.path).to_numpy()
        assert (row.n, row.min_value, row.max_value) == (
            len(scores),
            scores.min(),
            scores.max(),
        )
        for quantile, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert value in scores
            assert (scores < value).sum() <= (quantile + 0.001) * row.n + 1
            assert (scores <= value).sum() >= (quantile - 0.001) * row.n - 1


def test_describe_interpolates_quantiles_and_preserves_precision_for_large_values(
    spark,
):
    groups = {
        "far": [1e12 + 1, 1e12 + 2, 1e12 + 2, 1e12 + 11],
        "single": [4.0, None],
        "empty": [None],
    }
    df = create_small_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, x double",
    )
    result = {row.key: tuple(row)[1:-1] for row in describe(df, ["key"], "x").collect()}
    assert result["far"] == (
        4,
        1e12 + 4,
        22**0.5,
        1e12 + 1,
        1e12 + 1.75,
        1e12 + 2,
        1e12 + 4.25,
        1e12 + 11,
    )
    assert result["single"] == (1, 4, None, 4, 4, 4, 4, 4)
    assert result["empty"] == (0, *[None] * 7)
    assert [row[:2] for row in describe_columns(df.limit(0), ["x"]).collect()] == [
        ("x", 0)
    ]


def test_mean_group_size_is_rounded_half_to_even(spark):
    nine_rows_in_eight_groups = spark.range(9).selectExpr("id % 8 AS key")
    assert profile_group_sizes(nine_rows_in_eight_groups, [["key"]]).first() == (
        "key",
        8,
        1,
        2,
        1.12,
        1.0,
    )


def test_downcasting_uses_smallest_type_and_preserves_values(spark):
    rows = [(-128, 128, 70_000, 2**31, None, 0.5), (127, 0, None, 0, None, 1.5)]
    df = create_small_df(
        spark, rows, "a bigint, b int, c bigint, d bigint, e int, f double"
    )
    downcast_df = narrowed(df)
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "tinyint",
        "double",
    ]
    assert downcast_df.collect() == rows
