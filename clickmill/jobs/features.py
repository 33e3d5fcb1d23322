"""Per-click feature engineering jobs. Unless noted, groups span both logs and null is a valid grouping key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    isnull,
    lit,
    sort_array,
    when,
)

from clickmill.functions.clock import (
    SECONDS_PER_DAY,
    days_to_month_end,
    text_parts,
    with_time_features,
)
from clickmill.functions.hashing import hash_bucket, key_text
from clickmill.functions.statistics import scaled_rate
from clickmill.jobs import job
from clickmill.learning.inputs import Predictors
from clickmill.operators.encoding import OrdinalEncoder
from clickmill.operators.group_features import (
    Feature,
    with_group_features,
    with_reference_features,
)
from clickmill.operators.profiling import aggregate_groupings
from clickmill.operators.sampling import in_tail, fraction_ceil
from clickmill.plans import feature_sets
from clickmill.plans.feature_sets import (
    AD_CODES,
    RATE_GROUPINGS,
    VISITOR_KEYS,
    group_feature,
)
from clickmill.plans.tokens import with_tokens
from clickmill.sources.tables import (
    CLICK_KEY,
    LABEL,
    union_logs,
    read_logs,
    read_combined_logs,
    read_table,
    split_train_test,
)

VISITOR_BUCKETS = 2**26

EXAMPLE_SPECS = (
    group_feature("ip day", "count", "channel"),
    group_feature("app", "mean", "hour"),
    group_feature("channel", "var", "hour"),
    group_feature("ip", "skew", "hour"),
    group_feature("ip app channel", "skew", "hour"),
    group_feature("app", "nunique", "ip"),
    group_feature("ip os", "nunique", "device"),
    group_feature("ip channel", "cumcount", "app"),
)


@job
def features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build click counts per IP and hour, per IP and app, and per IP, app and OS."""
    return feature_sets.BASIC.build(read_combined_logs(spark, data_dir))


@job
def features_app_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic counts plus the click count per app and channel."""
    return feature_sets.APP_CHANNEL.build(read_combined_logs(spark, data_dir))


@job
def features_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five hourly click counts per IP, computed separately for each log to avoid train/test leakage."""
    return feature_sets.HOURLY.build(read_combined_logs(spark, data_dir))


@job
def features_hourly_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five hourly counts and the three basic counts over the combined logs."""
    return feature_sets.HOURLY_POOLED.build(read_combined_logs(spark, data_dir))


@job
def features_behavioural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the largest feature set: conversion rates, counts, variances, time to next click and click history.

    A training click's own label leaks into its rates. For modelling, use ``confidence_rates_for_holdout``.
    """
    return feature_sets.BEHAVIOURAL.build(read_combined_logs(spark, data_dir))


@job
def features_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build day of week, hour bucket, seconds to the visitor's next click, and twelve group counts."""
    return feature_sets.WEEKDAY.build(read_combined_logs(spark, data_dir))


@job
def features_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-IP traffic diversity features: distinct and cumulative counts, click gaps, counts and variances."""
    return feature_sets.DIVERSITY.build(read_combined_logs(spark, data_dir))


@job
def features_ip_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the IP with its total click count, and the timestamp with day of week and day of year."""
    return feature_sets.IP_CALENDAR.build(read_combined_logs(spark, data_dir))


@job
def features_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 18 tokens per click: raw values, feature crosses, and binned counts within the click's chunk."""
    return with_tokens(read_combined_logs(spark, data_dir)).select(*CLICK_KEY, "tokens")


@job
def features_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each click's tokens into a binary vector of 2^22 features, so no vocabulary is needed.

    ``token_buckets`` preserves token order; ``active_buckets`` lists the vector's non-zero indices.
    """
    active_buckets = sort_array(array_distinct("token_buckets")).alias("active_buckets")
    return with_tokens(read_combined_logs(spark, data_dir)).select(
        *CLICK_KEY, "token_buckets", active_buckets
    )


@job
def aggregate_specs(
    spark: SparkSession, data_dir: str, specs: Sequence[Feature] = EXAMPLE_SPECS
) -> DataFrame:
    """Add one aggregate column per (keys, statistic, column) spec to every click, using the spec's derived name."""
    clicks = with_time_features(read_combined_logs(spark, data_dir))
    return with_group_features(clicks, specs).select(
        *CLICK_KEY, *(spec.name for spec in specs)
    )


@job
def next_click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds to the next click per IP and per visitor; rapid repeat clicks rarely convert.

    The visitor gap has three variants: null for the last click, filled with the time to a far-future
    sentinel, and modulo one day.
    """
    gap_specs = (
        group_feature("ip", "nextclick", alias="ip_gap"),
        group_feature(VISITOR_KEYS, "nextclick", alias="visitor_gap"),
        group_feature(VISITOR_KEYS, "nextclick_filled", alias="visitor_gap_filled"),
    )
    wrapped_gap = col("visitor_gap") % SECONDS_PER_DAY
    return aggregate_specs(spark, data_dir, gap_specs).withColumn(
        "visitor_gap_wrapped", wrapped_gap
    )


@job
def click_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each click's preceding and following clicks with the same IP, IP and app, or identical attributes."""
    history_specs = (
        *feature_sets.IP_HISTORY,
        *feature_sets.APP_HISTORY,
        *feature_sets.IDENTICAL_HISTORY,
    )
    return aggregate_specs(spark, data_dir, history_specs)


@job
def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct-count features and the distinct IPs per app using bounded-size sketches."""
    exact_specs = (
        *feature_sets.DIVERSITY.features("x0", "x3", "x5", "x6", "x8"),
        group_feature("app", "nunique", "ip", "app_ips"),
    )
    return aggregate_specs(
        spark,
        data_dir,
        [replace(spec, statistic="approx_nunique") for spec in exact_specs],
    )


@job
def confidence_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate per key for eight groupings, scaled down for keys with few clicks."""
    totals = aggregate_groupings(
        read_table(spark, data_dir, "train_log"),
        RATE_GROUPINGS,
        count("*").alias("n_clicks"),
        F.sum(LABEL).alias("n_positives"),
    )
    group_key = coalesce(
        *(
            when(col("key_columns") == "_".join(keys), key_text(*keys))
            for keys in RATE_GROUPINGS
        )
    )
    rate = scaled_rate(col("n_positives"), col("n_clicks"))
    return totals.select(
        "key_columns",
        group_key.alias("key_text"),
        "n_clicks",
        "n_positives",
        rate.alias("conf_rate"),
    )


@job
def confidence_rates_for_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit conversion rates on the first 95% of the training log and join them to the holdout and test clicks.

    No click's own label contributes to its rates, so validation is free of target leakage.
    """
    train, test = read_logs(spark, data_dir)
    is_validation = in_tail(train, "row_id", fraction_ceil(5, 100))
    holdout_df = union_logs(train.where(is_validation), test)
    rates_df = with_reference_features(
        holdout_df,
        train.where(~is_validation),
        feature_sets.CONFIDENCE_RATES,
        CLICK_KEY,
    )
    split = when(col("split") == "train", "valid").otherwise("test").alias("split")
    return rates_df.select(
        split, "id", LABEL, *(rate.name for rate in feature_sets.CONFIDENCE_RATES)
    )


@job
def lookup_ip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the training-log click count for each test click's IP; null for unseen IPs."""
    train, test = read_logs(spark, data_dir)
    counts_df = with_reference_features(
        test, train, [feature_sets.CLICKS_BY_IP], ["click_id"]
    )
    return counts_df.select("click_id", "ip", "clicks_by_ip")


@job
def time_and_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all time-of-day, calendar, hour-bucket and epoch fields for each training click."""
    return with_time_features(read_table(spark, data_dir, "train_log")).select(
        "row_id",
        *feature_sets.TIME_FIELDS,
        "dow",
        "doy",
        days_to_month_end(col("click_time")).alias("days_to_month_end"),
        "in_test_hh",
        "epoch_seconds",
        text_parts(col("click_time")).alias("text_parts"),
    )


@job
def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode six categorical columns as dense ordinal codes that are consistent across both logs."""
    columns = (*AD_CODES, "hour", "day")
    clicks = with_time_features(read_combined_logs(spark, data_dir))
    encoded_df = OrdinalEncoder.learn(clicks, columns).attach(clicks, CLICK_KEY)
    return encoded_df.select(*CLICK_KEY, *(f"{column}_code" for column in columns))


@job
def hashed_visitor_key(
    spark: SparkSession, data_dir: str, buckets: int = VISITOR_BUCKETS
) -> DataFrame:
    """Hash each visitor key (IP, app, device, OS) to a bucket and count the keys per bucket to show collisions."""
    keys = VISITOR_KEYS.split()
    visitors = (
        read_combined_logs(spark, data_dir)
        .groupBy(*keys)
        .agg(count("*").alias("n_clicks"))
    )
    hashed_df = visitors.select(key_text(*keys).alias("visitor_key"), "n_clicks")
    hashed_df = hashed_df.withColumn("bucket", hash_bucket(col("visitor_key"), buckets))
    return hashed_df.withColumn(
        "keys_in_bucket", count("*").over(Window.partitionBy("bucket"))
    )


@job
def assemble_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble five categorical and three numeric features into one vector per click, with no missing values.

    Categories are fitted on the training log; nulls and unseen values share one extra category. A null variance
    is imputed as 0 and flagged. The column metadata holds the feature names and marks the categorical features.
    """
    clicks = with_time_features(read_combined_logs(spark, data_dir))
    variance_spec = group_feature("ip app os", "var", "hour")
    imputed_df = with_group_features(
        clicks, [feature_sets.IP_APP_OS_COUNT, variance_spec]
    ).withColumns(
        {
            variance_spec.name: coalesce(variance_spec.name, lit(0.0)),
            "is_single_click": isnull(variance_spec.name).cast("int"),
        }
    )
    predictors = Predictors(
        (*AD_CODES, "hour"),
        (feature_sets.IP_APP_OS_COUNT.name, variance_spec.name, "is_single_click"),
    )
    encoder = OrdinalEncoder.learn(split_train_test(clicks)[0], predictors.categorical)
    category_codes = (
        coalesce(f"{column}_code", lit(size)) for column, size in encoder.sizes.items()
    )
    vector = array(*category_codes, *predictors.numeric).cast("array<double>")
    metadata = predictors.metadata(
        {column: size + 1 for column, size in encoder.sizes.items()}
    )
    return encoder.attach(imputed_df, CLICK_KEY).select(
        *CLICK_KEY, LABEL, vector.alias("features", metadata=metadata)
    )
