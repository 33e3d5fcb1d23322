"""Data profiling jobs that summarise the logs before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickmill.functions.clock import with_time_features
from clickmill.jobs import job
from clickmill.operators.narrowing import profile_integer_types
from clickmill.operators.profiling import (
    describe_columns,
    profile_codes,
    profile_group_sizes,
)
from clickmill.plans.feature_sets import MODEL_FEATURE_SETS, RATE_GROUPINGS
from clickmill.sources.tables import CODE_COLUMNS, LABEL, read_combined_logs, read_table
from clickmill.sources.workspace import Workspace


@job
def describe_pooled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact count, mean, stddev, min, max and quartiles of the five code columns and hour over both logs."""
    return describe_columns(
        with_time_features(read_combined_logs(spark, data_dir)), (*CODE_COLUMNS, "hour")
    )


@job
def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the five code columns in the training log, grouped by label."""
    return describe_columns(
        read_table(spark, data_dir, "train_log"), CODE_COLUMNS, [LABEL]
    )


@job
def feature_type_profile(
    spark: SparkSession, data_dir: str, feature_set: str = "hourly_pooled"
) -> DataFrame:
    """Return each integer feature's range and the narrowest type that holds it, for safe downcasting."""
    selected_set = MODEL_FEATURE_SETS[feature_set]
    return profile_integer_types(
        selected_set.build(read_combined_logs(spark, data_dir)).select(
            *selected_set.columns
        )
    )


@job
def group_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile group sizes and skew for the eight conversion-rate groupings."""
    return profile_group_sizes(read_combined_logs(spark, data_dir), RATE_GROUPINGS)


@job
def table_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return row count, non-null count and maximum code per log and column, to size types and embedding tables."""
    clicks = read_combined_logs(spark, data_dir)
    Workspace(spark, out_dir).report(
        "table_profile", types=dict(clicks.select(*CODE_COLUMNS).dtypes)
    )
    scope_filters = {
        "train": col("split") == "train",
        "test": col("split") == "test",
        "pooled": lit(True),
    }
    return profile_codes(clicks, CODE_COLUMNS, scope_filters)
