import math
from datetime import datetime
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from clickmill.functions import statistics
from clickmill.functions.clock import with_time_features
from clickmill.jobs.features import approx_distinct_features
from clickmill.operators import slicing
from clickmill.operators.group_features import Feature, with_group_features
from clickmill.plans.feature_sets import (
    BEHAVIOURAL,
    DIVERSITY,
    HOURLY_POOLED,
    WEEKDAY,
    group_feature,
)
from clickmill.session import create_small_df
from clickmill.sources.tables import read_combined_logs
from tests.helpers import frame, get_physical_plan

CLICKS = [
    (0, 1, 10, 13, 100, datetime(2024, 1, 1, 4), 0),
    (1, 1, 10, 13, 100, datetime(2024, 1, 1, 4), 0),
    (2, 2, 10, 19, 200, datetime(2024, 1, 1, 4, 30), 1),
    (3, 1, 20, 13, 200, datetime(2024, 1, 1, 5, 0, 10), 0),
    (4, 1, 10, 13, 100, datetime(2024, 1, 1, 6), 1),
    (5, 3, 20, 13, 300, datetime(2024, 1, 1, 23, 59, 59), 0),
    (6, 1, 10, 13, 300, datetime(2024, 1, 2, 7), None),
    (7, 2, 10, 19, 200, datetime(2024, 1, 2, 9), None),
]
RATE = 0.5 * math.log(4) / math.log(100_000)
EXPECTED_FEATURES = {
    group_feature("ip day in_test_hh", "count", "channel"): [3, 3, 1, 3, 1, 1, 1, 1],
    group_feature("ip", "nunique", "channel"): [3, 3, 1, 3, 3, 1, 3, 1],
    group_feature("ip app", "cumcount"): [0, 1, 0, 0, 2, 0, 3, 1],
    group_feature("ip app", "futurecount"): [3, 2, 1, 0, 1, 0, 0, 0],
    group_feature("ip app", "nextclick"): [
        0,
        7200,
        102600,
        None,
        90000,
        None,
        None,
        None,
    ],
    group_feature("ip app os", "nextclick_filled"): [
        0,
        7200,
        102600,
        1295914790,
        90000,
        1295846401,
        1295821200,
        1295814000,
    ],
    group_feature("ip app", "var", "hour"): [
        2.25,
        2.25,
        12.5,
        None,
        2.25,
        None,
        2.25,
        12.5,
    ],
    group_feature("app", "confrate", "is_attributed"): [
        RATE,
        RATE,
        RATE,
        0,
        RATE,
        0,
        RATE,
        RATE,
    ],
    group_feature("app", "avgviewperdistinct", "ip"): [3, 3, 3, 1, 3, 1, 3, 3],
    group_feature("os", "cumcount"): [0, 1, 0, 2, 3, 4, 5, 1],
}


@pytest.mark.parametrize("sliced", [False, True])
def test_group_features_match_hand_computed_values(spark, request, sliced):
    if sliced:
        request.getfixturevalue("always_slice")
    schema = "id bigint, ip bigint, app int, os int, channel int, click_time timestamp_ntz, is_attributed int"
    clicks = with_time_features(create_small_df(spark, CLICKS, schema)).withColumn(
        "log_no", lit(0)
    )
    rows = with_group_features(clicks, list(EXPECTED_FEATURES)).orderBy("id").collect()
    for feature, expected in EXPECTED_FEATURES.items():
        assert [row[feature.name] for row in rows] == pytest.approx(
            expected
        ), feature.name


def test_skewness_is_bias_adjusted_and_handles_degenerate_groups(spark):
    groups = {
        "leaning": [1, 2, 3, 10],
        "pair": [1, 2],
        "constant": [5, 5, 5],
        "symmetric": [0.1, 0.2, 0.3],
    }
    df = create_small_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    result = dict(df.groupBy("key").agg(statistics.skew(col("value"))).collect())
    assert result == {
        "leaning": pytest.approx(1.763633, abs=1e-6),
        "pair": None,
        "constant": 0,
        "symmetric": 0,
    }


def test_confidence_scales_with_log_click_count(spark):
    clicks = create_small_df(
        spark, [(0,), (1,), (100,), (1_000,), (100_000,), (10**9,)], "n bigint"
    )
    factors = [
        row[0]
        for row in clicks.select(statistics.scaled_rate(col("n"), col("n"))).collect()
    ]
    assert factors == pytest.approx([None, 0, 0.4, 0.6, 1, 1])
    custom_divisor_df = clicks.where("n = 100").select(
        statistics.scaled_rate(col("n"), col("n"), divisor=100_000)
    )
    assert custom_divisor_df.first()[0] == pytest.approx(math.log(100) / 100_000)


def test_supports_custom_statistics_string_values_and_nullable_shuffle_key(
    spark, awkward_dir, always_slice
):
    def span(value, window):
        return statistics.over(F.max(value), window) - statistics.over(
            F.min(value), window
        )

    features = [
        Feature(("device", "app"), span, "ip"),
        group_feature("device os", "nunique", "split"),
        group_feature("device", "cumcount"),
    ]
    clicks = with_time_features(read_combined_logs(spark, awkward_dir))
    result = frame(with_group_features(clicks, features, shuffle_key="device")).fillna(
        -1
    )
    result = result.sort_values(["click_time", "log_no", "id"])
    by_app = result.groupby(["device", "app"]).ip
    assert (
        result.device_app_span_ip == by_app.transform("max") - by_app.transform("min")
    ).all()
    assert (
        result.device_os_nunique_split
        == result.groupby(["device", "os"]).split.transform("nunique")
    ).all()
    assert (result.device_cumcount == result.groupby("device").cumcount()).all()


def test_hot_key_with_identical_timestamps_is_split_across_partitions(
    spark, monkeypatch
):
    n = 210_000
    is_hot = col("id") % 3 == 0
    df = spark.range(n).withColumns(
        {"ip": when(is_hot, -1).otherwise(col("id") % 5_000), "time": lit(7)}
    )
    monkeypatch.setattr(slicing, "MAX_ROWS_PER_TASK", n // 10)
    result = with_group_features(
        df,
        [group_feature("ip", "count"), group_feature("ip", "cumcount")],
        order=["time", "id"],
    )
    hot_rows = frame(result.withColumn("task", spark_partition_id())).query("ip == -1")
    assert (hot_rows.ip_count == 70_000).all()
    assert (hot_rows.ip_cumcount == hot_rows.id // 3).all()
    assert hot_rows.task.value_counts().max() < len(hot_rows) / 2


def test_clicks_are_shuffled_once_regardless_of_feature_count(spark, tiny_dir):
    for feature_set in (HOURLY_POOLED, BEHAVIOURAL):
        plan = get_physical_plan(feature_set.build(read_combined_logs(spark, tiny_dir)))
        exchange_inputs = [
            child for line, child in pairwise(plan.splitlines()) if "- Exchange" in line
        ]
        assert sum("HashAggregate" not in operator for operator in exchange_inputs) == 1
        assert "attributed_time" not in plan


def test_distinct_counts_avoid_collect_set_and_lookups_share_one_scan(spark, tiny_dir):
    clicks = read_combined_logs(spark, tiny_dir)
    assert "collect_set" not in get_physical_plan(DIVERSITY.build(clicks))
    features = BEHAVIOURAL.build(clicks)
    assert (
        sum(
            "click_time" in line
            for line in get_physical_plan(features).splitlines()
            if "FileScan" in line
        )
        == 2
    )
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in features.inputFiles()
                if "_log.parquet" not in path
            }
        )
        == 1
    )
    assert "HashAggregate" not in get_physical_plan(features)


@pytest.mark.parametrize(
    ("feature_set", "sorts"), [(DIVERSITY, 7), (BEHAVIOURAL, 8), (WEEKDAY, 4)]
)
def test_nested_grouping_keys_reuse_sorts(spark, tiny_dir, feature_set, sorts):
    assert (
        get_physical_plan(feature_set.build(read_combined_logs(spark, tiny_dir))).count(
            "- Sort "
        )
        == sorts
    )


def test_derived_columns_are_not_shuffled(spark, small_dir):
    plan_lines = get_physical_plan(
        BEHAVIOURAL.build(read_combined_logs(spark, small_dir))
    ).splitlines()
    exchange_index = next(
        i for i, line in enumerate(plan_lines) if "Exchange hashpartitioning(ip" in line
    )
    projection = next(
        line for line in plan_lines[exchange_index:] if "- Project" in line
    )
    assert "log_no#" in projection and not any(
        f"{name}#" in projection for name in ("split", "minute", "second")
    )


def test_time_features_match_spark_builtins_before_and_after_epoch(spark):
    timestamps = spark.range(-2_000, 2_000).selectExpr(
        "timestampadd(SECOND, id * 999983, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS click_time"
    )
    mismatch_condition = " OR ".join(
        f"{field} != {field}(click_time)" for field in ("hour", "minute", "second")
    )
    assert with_time_features(timestamps).where(mismatch_condition).isEmpty()


@pytest.mark.parametrize("feature_set", [DIVERSITY, BEHAVIOURAL])
def test_hot_key_rows_are_aggregated_before_exploding_grouping_sets(
    spark, awkward_dir, always_slice, feature_set
):
    plan = get_physical_plan(
        with_group_features(
            with_time_features(read_combined_logs(spark, awkward_dir)),
            feature_set.features(),
        )
    )
    operators = [
        line
        for line in plan.splitlines()
        if "- Project" not in line and "- Filter" not in line
    ]
    explode_inputs = [
        child for line, child in pairwise(operators) if "- Generate" in line
    ]
    assert explode_inputs and all(
        "HashAggregate" in operator for operator in explode_inputs
    )


def test_variance_rollup_is_numerically_stable_for_large_mean(spark, always_slice):
    df = spark.range(3_000).selectExpr(
        "id",
        "int(id % 5 > 0) AS ip",
        "int(id % 3) AS app",
        "int(id % 2) AS os",
        "2147483647 - int(id % 600 = 1) AS x",
    )
    groupings = (["ip"], ["ip", "app"], ["app"], ["app", "os"])
    features = [
        group_feature(" ".join(keys), statistic, "x")
        for keys in groupings
        for statistic in ("var", "mean")
    ]
    result = frame(with_group_features(df, features, order=["id"]))
    for feature in features:
        offsets = (result.x - 2147483647).groupby([result[key] for key in feature.keys])
        expected = offsets.transform(feature.statistic) + 2147483647 * (
            feature.statistic == "mean"
        )
        assert list(result[feature.name]) == pytest.approx(
            list(expected), rel=1e-12, abs=0
        )


def test_empty_input_returns_no_rows_with_full_schema(spark, tiny_dir):
    clicks = read_combined_logs(spark, tiny_dir)
    empty_df = DIVERSITY.build(clicks.where("id < 0"))
    assert empty_df.collect() == []
    assert empty_df.dtypes == DIVERSITY.build(clicks).dtypes


@pytest.mark.parametrize(
    "arguments", [((), "count"), ("ip", "count"), (("ip",), "median")]
)
def test_invalid_feature_definition_raises(arguments):
    with pytest.raises(ValueError):
        Feature(*arguments)


@pytest.mark.parametrize(
    "features",
    [[group_feature("id", "count", alias="id")], [group_feature("id", "count")] * 2],
)
def test_feature_name_collision_raises(spark, features):
    with pytest.raises(ValueError, match="twice"):
        with_group_features(spark.range(1), features)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_tolerance_and_constant_per_group(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = frame(approx_distinct_features(spark, data_dir))
    assert result.notna().all(axis=None)
    result = result.merge(frame(read_combined_logs(spark, data_dir)))
    definitions = {
        "x0": (["ip"], "channel"),
        "x3": (["ip"], "app"),
        "x5": (["ip"], "device"),
        "x6": (["app"], "channel"),
        "x8": (["ip", "device", "os"], "app"),
        "app_ips": (["app"], "ip"),
    }
    for name, (keys, column) in definitions.items():
        groups = result.groupby(keys, dropna=False)
        exact = groups[column].nunique()
        error = (groups[name].first() - exact).abs()
        assert (groups[name].nunique() == 1).all()
        assert (error <= (0.05 * exact).clip(lower=2)).all()


def test_approx_distinct_count_ignores_duplicates_order_and_partitioning(spark):
    unique_df = spark.range(0, 200_000, numPartitions=1)
    shuffled_df = unique_df.union(unique_df.where("id % 3 = 0")).repartition(7)
    approx_count = statistics.approx_distinct_count(col("id"))
    estimates = pd.Series(
        df.agg(approx_count).first()[0] for df in (unique_df, shuffled_df)
    )
    assert estimates.nunique() == 1
    assert estimates[0] == pytest.approx(200_000, rel=0.03)
