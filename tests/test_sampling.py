import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from clickmill.jobs import datasets as jobs
from clickmill.operators.sampling import (
    fixed_size,
    fold_number,
    in_head,
    in_sample,
    in_tail,
    fraction_floor,
    fraction_rounded,
    fraction_ceil,
)
from clickmill.plans.datasets import DATASET_NAMES
from tests.helpers import (
    assert_proportion_close,
    read_csv_parts,
    read_csv_rows,
    frame,
    get_physical_plan,
    table,
)


def assert_uniform_sampling(mask, fraction):
    for chunk in np.array_split(np.asarray(mask), 10):
        assert_proportion_close(chunk.sum(), len(chunk), fraction)


def test_fractional_sizes_are_rounded_exactly():
    assert [fraction_rounded(5, 100)(n) for n in (9, 10, 29, 30, 50)] == [0, 1, 1, 2, 3]
    assert fraction_ceil(1, 10)(10**18 + 1) == 10**17 + 1
    assert fraction_floor(95, 100)(19) == 18


@pytest.mark.parametrize("size", [0, 1, 49, 50, 80])
def test_head_tail_and_sample_return_exact_requested_size(spark, size):
    df = spark.range(50)

    def collect_ids(condition):
        return sorted(row.id for row in df.where(condition).collect())

    assert collect_ids(in_head(df, "id", fixed_size(size))) == list(range(50))[:size]
    assert collect_ids(in_tail(df, "id", fixed_size(size))) == list(
        range(max(50 - size, 0), 50)
    )
    assert len(collect_ids(in_sample(df, "id", fixed_size(size), seed=1))) == min(
        size, 50
    )


def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark):
    def sample_ids(df, seed):
        return {
            row.id
            for row in df.where(in_sample(df, "id", fixed_size(100), seed)).collect()
        }

    df = spark.range(1_000)
    assert (
        sample_ids(df, 1)
        == sample_ids(df.orderBy(desc("id")).repartition(7), 1)
        != sample_ids(df, 2)
    )


def test_class_smaller_than_fold_count_is_assigned_to_distinct_folds(spark):
    df = spark.range(13).withColumn("label", (col("id") < 2).cast("int"))
    result = frame(df.withColumn("fold", fold_number(df, "id", 5, seed=1, by="label")))
    assert result[result.label == 1].fold.nunique() == 2
    assert sorted(result[result.label == 0].fold.value_counts()) == [2, 2, 2, 2, 3]


def test_random_holdout(spark, small_dir):
    result = (
        frame(jobs.holdout_random(spark, small_dir))
        .merge(table(small_dir, "train_log"))
        .sort_values("row_id")
    )
    is_validation = result.role == "valid"
    is_top_ip = result.ip == result.ip.mode()[0]
    assert is_validation.sum() == -(-len(result) // 10)
    assert_uniform_sampling(is_validation, 0.1)
    assert_proportion_close(is_validation[is_top_ip].sum(), is_top_ip.sum(), 0.1)


def test_stratified_folds(spark, small_dir):
    folds = jobs.stratified_folds(spark, small_dir)
    assert "Exchange" not in get_physical_plan(folds)
    result = frame(folds).sort_values("row_id")
    for _, class_rows in result.groupby("is_attributed"):
        fold_sizes = class_rows.fold.value_counts()
        assert sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        assert fold_sizes.max() - fold_sizes.min() <= 1
    assert_uniform_sampling(result.fold == 0, 0.2)
    assert_proportion_close((result.fold.diff() == 0).sum(), len(result), 0.2)


def test_stratified_shuffle_splits_are_independent(spark, small_dir):
    result = frame(jobs.stratified_shuffle_splits(spark, small_dir)).sort_values(
        "row_id"
    )
    split_cols = ["valid_0", "valid_1", "valid_2"]
    for _, class_rows in result.groupby("is_attributed"):
        assert (class_rows[split_cols].sum() == (len(class_rows) + 10) // 20).all()
    for first, second in itertools.combinations(split_cols, 2):
        assert_uniform_sampling(result[first], 0.05)
        assert_proportion_close(
            (result[first] & result[second]).sum(), len(result), 0.05**2
        )


def test_split_by_class_writes_three_tables(spark, tiny_dir, workspace):
    train_log = table(tiny_dir, "train_log")
    result = (
        frame(jobs.split_by_class(spark, tiny_dir, workspace.root))
        .merge(train_log)
        .sort_values("row_id")
    )
    negatives = result[result.is_attributed == 0]
    assert len(result) == len(train_log)
    assert ((result.class_name == "positive") == (result.is_attributed == 1)).all()
    assert result.sampled.sum() == negatives.sampled.sum() == 40 * len(negatives) // 185
    assert_uniform_sampling(negatives.sampled, 40 / 185)
    assert read_csv_parts(workspace.require("positives"))[0][0] == ",".join(
        train_log.columns
    )
    assert (
        len(read_csv_rows(workspace.require("sampled_negatives")))
        == result.sampled.sum()
    )
    assert {
        row["is_attributed"]
        for row in workspace.read_report("split_by_class")["summary"]
    } == {0, 1}


def test_named_dataset_membership_and_row_order(spark, awkward_dir, workspace):
    train_log = table(awkward_dir, "train_log")
    members = (
        frame(jobs.named_dataset_members(spark, awkward_dir))
        .merge(train_log)
        .sort_values("row_id")
    )
    negatives = members[members.is_attributed == 0]
    row_index = np.arange(len(train_log))
    negative_rank = np.arange(len(negatives))
    head_size = 100 * len(train_log) // 185
    assert (members.in_set0 == (row_index < head_size)).all()
    assert (members.in_set1 == (row_index >= head_size - 1)).all()
    assert (negatives.in_set001 == (negative_rank < 60 * len(negatives) // 185)).all()
    assert (negatives.in_set20 == (negative_rank % 2 == 0)).all()
    assert (negatives.in_set21 == (negative_rank % 2 == 1)).all()
    assert negatives.in_set01.sum() == 40 * len(negatives) // 185
    assert members[members.is_attributed == 1][
        ["in_set001", "in_set20", "in_set21", "in_set01"]
    ].all(axis=None)

    for name in DATASET_NAMES:
        expected = members if name == "setfull" else members[members[f"in_{name}"]]
        if name not in ("setfull", "set0", "set1"):
            expected = expected.sort_values(
                ["is_attributed", "row_id"], ascending=[False, True]
            )
        jobs.build_named_dataset(spark, awkward_dir, workspace.root, name)
        written_rows = [
            line.split(",")[:2]
            for line in read_csv_rows(workspace.require(f"datasets/{name}"))
        ]
        assert written_rows == [
            [str(row_id), str(position)]
            for position, row_id in enumerate(expected.row_id)
        ]


def test_unknown_dataset_raises(spark, tiny_dir):
    with pytest.raises(ValueError, match="set99"):
        jobs.build_named_dataset(spark, tiny_dir, dataset="set99")


def test_read_row_range_returns_first_rows_and_truncates_at_end_of_table(
    spark, tiny_dir
):
    ids = sorted(table(tiny_dir, "train_log").row_id)
    head_df = jobs.read_row_range(spark, tiny_dir, start=0, length=3)
    assert f"LessThan(row_id,{ids[3]})" in get_physical_plan(head_df)
    assert [row[:2] for row in head_df.collect()] == [
        (ids[0], 0),
        (ids[1], 1),
        (ids[2], 2),
    ]
    assert [
        row.row_id
        for row in jobs.read_row_range(spark, tiny_dir, len(ids) - 2, 10).collect()
    ] == ids[-2:]
