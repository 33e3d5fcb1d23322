import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame
from clickmill.learning.boosting import BoostedTrees, TreeSettings
from clickmill.learning.categories import CategoryLevels
from clickmill.learning.early_stopping import fit_trees
from clickmill.learning.inputs import Predictors
from clickmill.session import create_small_df
from tests.helpers import frame, get_physical_plan


def compute_group_rate_auc(value_stats, group_col):
    """Return the AUC obtained by scoring each click with its group's conversion rate."""
    group_counts = value_stats.groupby(group_col)[["n_clicks", "n_positives"]].sum()
    by_rate = group_counts.groupby(
        group_counts.n_positives / group_counts.n_clicks
    ).sum()
    negatives = by_rate.n_clicks - by_rate.n_positives
    return (
        (by_rate.n_positives * (negatives.cumsum() - negatives / 2)).sum()
        / by_rate.n_positives.sum()
        / negatives.sum()
    )


def assert_encoding_preserves_auc(value_stats, max_levels=100):
    assert value_stats.level.between(0, max_levels - 1).all()
    assert (
        value_stats.groupby(["n_clicks", "n_positives"])["level"].nunique() == 1
    ).all()
    frequent = value_stats[value_stats.n_clicks >= 100]
    assert (
        (frequent.n_positives / frequent.n_clicks).groupby(frequent.level).agg(np.ptp)
        <= 0.25
    ).all()
    assert (
        compute_group_rate_auc(frequent, "level")
        >= compute_group_rate_auc(frequent, "value") - 0.01
    )


@pytest.mark.parametrize("limit", [100, 24])
def test_encoding_preserves_auc_when_distinct_rates_exceed_level_limit(spark, limit):
    rng = np.random.default_rng(0)
    sizes = [*rng.integers(100, 200, 900), 20_000, 20_000, 30_000]
    counts = [
        (code, int(size), int(size * rng.beta(0.3, 1.5)))
        for code, size in enumerate(sizes)
    ]
    df = create_small_df(spark, counts, "app int, n int, k int").selectExpr(
        "*", "explode(sequence(1, n)) AS place"
    )
    levels = CategoryLevels.learn(
        df.selectExpr("app", "int(place <= k) AS is_attributed"), ["app"], limit
    )
    value_stats = frame(levels.table)
    assert_encoding_preserves_auc(value_stats, limit)
    assert len(levels.level_sizes["app"]) == limit
    assert [
        levels.level_sizes["app"][level]
        for level in value_stats.level[value_stats.value >= 900]
    ] == [1, 1, 1]


def test_ips_with_equal_low_bits_do_not_collide_in_shuffle_join(
    spark, workspace, never_broadcast
):
    df = spark.range(36_000).selectExpr(
        "id", "array(7, 65543, 7 + pow(2, 32))[id % 3]::long AS ip"
    )
    df = df.withColumn("is_attributed", (col("ip") == 7).cast("int"))
    fit_trees(df, Predictors(("ip",)), TreeSettings(depth=1, rounds=1)).save(
        workspace, "by_ip"
    )
    scored_df = BoostedTrees.load(workspace, "by_ip").score(df)
    assert "_salt" in get_physical_plan(scored_df)
    score_by_ip = frame(scored_df).groupby("ip").score.mean()
    assert score_by_ip[7] > 0.8 > 0.2 > score_by_ip.drop(7).max()


def test_high_cardinality_column_is_not_collected_to_driver(spark, monkeypatch):
    collected, collect = [], DataFrame.collect
    monkeypatch.setattr(
        DataFrame,
        "collect",
        lambda self: collected.append(collect(self)) or collected[-1],
    )
    monkeypatch.setattr(DataFrame, "toArrow", None)
    df = spark.range(1_000_040).selectExpr(
        "id", "least(id, 1000000) AS ip", "int(id % 31 = 0 OR id >= 1e6) AS label"
    )
    levels = CategoryLevels.learn(
        df.withColumnRenamed("label", "is_attributed"), ["ip"]
    )
    assert levels.level_sizes == {"ip": [1_000_000, 1]}
    assert levels.with_levels(df).where("level_ip > 0").count() == 40
    assert sum(map(len, collected)) < 10


def test_encodes_unseen_values_nulls_and_narrower_types(spark):
    df = spark.range(900).selectExpr(
        "array(NULL, 5L, 5 + pow(2, 40)::long)[id % 3] AS code", "id"
    )
    levels = CategoryLevels.learn(
        df.selectExpr("code", "int(id % 9 IN (0, 1, 4)) AS is_attributed"), ["code"]
    )
    codes_df = create_small_df(spark, [(None,), (5,), (6,)], "code int")
    assert sorted(
        levels.with_levels(codes_df).collect(), key=lambda row: row.level_code
    ) == [(6, 0), (None, 2), (5, 3)]
    assert levels.with_lifts(codes_df).where("code = 6").first().lift_code == 0
    empty_levels = CategoryLevels.learn(
        df.selectExpr("code", "0 AS is_attributed").limit(0), ["code"]
    )
    assert [row.level_code for row in empty_levels.with_levels(codes_df).collect()] == [
        0,
        0,
        0,
    ]
