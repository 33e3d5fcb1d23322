import numpy as np
import pytest
from pyspark.sql.functions import col, when

from clickmill.operators.lookups import attach_lookup
from clickmill.operators.ordering import (
    find_rank_cuts,
    with_position,
    with_previous_value,
    with_running_totals,
)
from clickmill.operators.slicing import SLICE, slice_groups
from clickmill.session import create_small_df
from tests.helpers import frame, get_physical_plan


def test_only_oversized_groups_are_sliced_and_slices_follow_sort_order(spark):
    df = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 1_000)
    )
    sliced = frame(slice_groups(df, ["key"], ["id"]).assign(df)).sort_values("id")
    hot_rows = sliced[sliced.key.isna()]
    assert (sliced.dropna()[SLICE] == 0).all()
    assert hot_rows[SLICE].is_monotonic_increasing
    assert hot_rows[SLICE].value_counts().max() < len(sliced) / 8


@pytest.mark.parametrize("n", [0, 1, 2, 5_000])
def test_positions_are_consecutive_and_sorted(spark, n):
    df = spark.range(n).select((col("id") ** 2).cast("long").alias("id")).repartition(5)
    result = with_position(df, ["id"]).collect()
    assert result == [(position**2, position) for position in range(n)]


def test_with_position_avoids_single_partition_stage(spark):
    assert "SinglePartition" not in get_physical_plan(
        with_position(spark.range(5_000), ["id"])
    )


def test_running_totals_for_sliced_and_unsliced_groups(spark, always_slice):
    key_expr = when(col("id") % 2 == 0, col("id") % 40)
    df = spark.range(2_000).withColumns({"key": key_expr, "amount": col("id") % 7})
    result = (
        frame(with_running_totals(df, {"amount": col("amount")}, ["id"], ["key"]))
        .fillna(-1)
        .sort_values("id")
    )
    groups = result.groupby("key").amount
    assert (result.amount_before == groups.cumsum() - result.amount).all()
    assert (result.amount_total == groups.transform("sum")).all()


def test_previous_value_crosses_slice_boundaries_and_preserves_nulls(spark):
    df = (
        spark.range(3_000)
        .withColumn("value", when(col("id") % 2 == 0, col("id") * 10))
        .repartition(3)
    )
    result = (
        with_previous_value(df, "value", ["id"], "previous").orderBy("id").collect()
    )
    assert len(result) == 3_000
    assert [row.previous for row in result] == [
        None,
        *(row.value for row in result[:-1]),
    ]


def test_rank_cuts_are_exact_for_clustered_and_extreme_values(spark):
    random_values = np.random.default_rng(1).integers(-(2**62), 2**62, 500).tolist()
    values = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(10**15, 10**15 + 9_000),
            *(2**bit for bit in range(62)),
            *random_values,
        }
    )
    df = create_small_df(
        spark,
        [(value, i % 2) for i, value in enumerate(values)],
        "value bigint, side int",
    )
    rank_cuts = find_rank_cuts(
        df, col("value"), lambda n: [0, 137, n // 2, n - 1, n], by="side"
    )
    for group in (0, 1):
        group_values = values[group::2]
        assert rank_cuts.sizes[group] == len(group_values)
        result = [rank_cuts.cuts.get((group, index)) for index in range(5)]
        assert result == [
            group_values[0],
            group_values[137],
            group_values[len(group_values) // 2],
            group_values[-1],
            None,
        ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_lookup_join_matches_null_and_hot_keys_and_keeps_unmatched_rows(
    spark, request, always_slice, broadcast
):
    if not broadcast:
        request.getfixturevalue("never_broadcast")
    df = spark.range(3_000).withColumn("key", when(col("id") % 2 == 1, col("id") % 100))
    lookup_values = {None: "hot", 1: "cold", 3: None}
    joined_df = attach_lookup(
        df,
        create_small_df(spark, lookup_values.items(), "key bigint, value string"),
        ["key"],
        ["id"],
    )
    assert ("_salt" in get_physical_plan(joined_df)) != broadcast
    result = joined_df.collect()
    assert len(result) == 3_000
    assert all(row.value == lookup_values.get(row.key) for row in result)
