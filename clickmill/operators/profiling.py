"""Exact and approximate summary statistics for columns and group sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from clickmill.operators.ordering import with_running_totals
from clickmill.operators.slicing import slice_groups
from clickmill.session import materialize_with_count

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
SUMMARY_COLUMNS = ("n", "mean", "stddev", "min_value", *QUARTILES, "max_value")


def describe(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max, exact interpolated quartiles and ``total`` per group.

    Spark's ``percentile`` collects a group's distinct values in one task. To avoid that, this counts each
    distinct value first and derives the quartiles from a distributed running count. Nulls are ignored.
    """
    value, n = col("value"), col("n_total")
    counts_df = df.groupBy(*keys, col(column).cast("double").alias("_value")).agg(
        count(column).alias("n")
    )
    counts_df, n_distinct = materialize_with_count(
        counts_df.withColumnRenamed("_value", "value")
    )
    measures = {"n": col("n"), "sum": col("n") * value}
    ranked_df = with_running_totals(
        counts_df,
        measures,
        ["value"],
        keys,
        slice_groups(counts_df, keys, ["value"], n_distinct),
    )

    def quantile(probability: float) -> Column:
        position = probability * (n - 1)
        low, high = (
            F.max(when(col("n_before") <= rank, value))
            for rank in (floor(position), ceil(position))
        )
        return low + F.max(position - floor(position)) * (high - low)

    mean = try_divide("sum_total", n)
    sum_of_squares = F.sum(col("n") * (value - mean) ** 2)
    return ranked_df.groupBy(*keys).agg(
        F.max(n).alias("n"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.max(n) - 1)).alias("stddev"),
        F.min(value).alias("min_value"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.max(value).alias("max_value"),
        F.max("sum_total").alias("total"),
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`describe` on several numeric columns in one scan, returning one row per group and ``column_name``."""
    unpivoted_df = df.unpivot(list(keys), list(columns), "column_name", "value")
    if not keys:
        column_names_df = df.sparkSession.range(1).select(
            explode(lit(list(columns))).alias("column_name")
        )
        unpivoted_df = unpivoted_df.unionByName(
            column_names_df, allowMissingColumns=True
        )
    return describe(unpivoted_df, [*keys, "column_name"], "value").select(
        *keys, "column_name", *SUMMARY_COLUMNS
    )


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], column: str, rank_error: float = 1e-4
) -> DataFrame:
    """Compute the exact count, min and max per group, and quartiles with a relative rank error of at most ``rank_error``."""
    quartiles = percentile_approx(
        column, list(QUARTILES.values()), round(1 / rank_error)
    )
    return df.groupBy(*keys).agg(
        count(column).alias("n"),
        F.min(column).alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(column).alias("max_value"),
    )


def aggregate_groupings(
    df: DataFrame, groupings: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by several grouping sets in one scan. ``key_columns`` identifies each row's grouping set."""
    keys = list(dict.fromkeys(key for grouping in groupings for key in grouping))

    def grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )

    name = coalesce(
        *(
            when(F.grouping_id() == grouping_id(grouping), "_".join(grouping))
            for grouping in groupings
        )
    )
    return df.groupingSets(list(map(list, groupings)), *keys).agg(
        name.alias("key_columns"), *aggregates
    )


def profile_group_sizes(df: DataFrame, groupings: Sequence[Sequence[str]]) -> DataFrame:
    """Compute the number of groups and their min, max, mean and median size for each grouping set."""
    size_stats_df = describe(
        aggregate_groupings(df, groupings, count("*").alias("size")),
        ["key_columns"],
        "size",
    )
    return size_stats_df.select(
        "key_columns",
        col("n").alias("n_groups"),
        col("min_value").cast("long").alias("min_size"),
        col("max_value").cast("long").alias("max_size"),
        bround(col("total").cast("decimal(20, 0)") / col("n"), 2)
        .cast("double")
        .alias("mean_size"),
        col("q50").alias("median_size"),
    )


def profile_codes(
    df: DataFrame, columns: Sequence[str], scopes: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count, non-null count, max code and implied domain size per named row filter and column."""

    def profile_column(scope: str, column: str) -> Column:
        value = when(scopes[scope], col(column).cast("long"))
        return struct(
            lit(scope).alias("scope"),
            lit(column).alias("column_name"),
            count_if(scopes[scope]).alias("n_rows"),
            count(value).alias("n_filled"),
            F.max(value).alias("max_value"),
            (F.max(value) + 1).alias("domain_size"),
        )

    profiles = array(
        *(profile_column(scope, column) for scope in scopes for column in columns)
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))
