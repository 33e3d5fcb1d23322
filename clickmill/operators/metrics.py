"""Exact and sketch-based approximate ROC AUC, computed for many groups in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    isnull,
    lit,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from clickmill.functions.arrays import array_literal
from clickmill.operators.slicing import SLICE, Slices
from clickmill.sources.tables import LABEL

# Number of quantiles per class and accuracy of the quantile sketch. The AUC error is at most
# 1 / SUMMARY_POINTS + 2 / SUMMARY_ACCURACY.
SUMMARY_POINTS = 4_000
SUMMARY_ACCURACY = 10_000

_TOTALS = ("n_positives", "n_negatives", "wins")


def roc_auc(
    rows: DataFrame,
    keys: Sequence[str] = (),
    label: str = LABEL,
    score: str = "score",
    copies: str | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Compute ``n_positives``, ``n_negatives`` and the exact ``auc`` per group, counting ties as half.

    Null scores are ignored, and ``auc`` is null if a class is absent. Equal scores are pre-aggregated
    before the shuffle. The counts are range-partitioned, each range is reduced to three totals, and only
    those totals are merged in one task, so neither large groups nor frequent ties cause skew. ``copies``
    optionally names a column of frequency weights.

    Materialized scores are cheap to sample. Pass their ``slices``, split by score, to use as ranges and save a shuffle.
    """
    weight = when(isnull(score), 0).otherwise(col(copies) if copies else 1)
    counts_df = _tally(rows, keys, label, score, weight)
    if slices is None:
        sliced_df = counts_df.repartitionByRange(*keys, score).withColumn(
            SLICE, spark_partition_id()
        )
    else:
        sliced_df = slices.assign(counts_df)
    preceding_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(score)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("n_negatives").over(preceding_window), lit(0))
    per_range_df = (
        sliced_df.withColumn(
            "wins", col("wins") + _pair_count(col("n_positives"), negatives_below)
        )
        .groupBy(*keys, SLICE)
        .agg(*(F.sum(name).alias(name) for name in _TOTALS))
    )
    return _merge_score_ranges(per_range_df, keys, SLICE)


def overall_auc(rows: DataFrame) -> float | None:
    """Return the exact AUC of the ``score`` column over the whole table."""
    return roc_auc(rows).first().auc


def approx_roc_auc(
    rows: DataFrame, keys: Sequence[str], label: str = LABEL, score: str = "score"
) -> DataFrame:
    """Approximate :func:`roc_auc` to within 0.0005, using one mergeable quantile sketch per group and class.

    Unlike equal-width bins, quantiles adapt to the score distribution and preserve ties.
    """
    probabilities = array_literal(
        [(i + 0.5) / SUMMARY_POINTS for i in range(SUMMARY_POINTS)], "double"
    )
    quantiles = percentile_approx(score, probabilities, SUMMARY_ACCURACY)
    quantiles_df = (
        rows.groupBy(*keys, label)
        .agg(count(score).alias("_rows"), quantiles.alias("_points"))
        .select(*keys, label, "_rows", explode_outer("_points").alias(score))
    )
    # Each quantile is weighted by its class's row count, which scales both class totals by SUMMARY_POINTS.
    totals_df = _merge_score_ranges(
        _tally(quantiles_df, keys, label, score, col("_rows")), keys, score
    )
    return totals_df.withColumns(
        {
            name: expr(f"{name} div {SUMMARY_POINTS}")
            for name in ("n_positives", "n_negatives")
        }
    )


def gini(auc: Column) -> Column:
    return 2 * auc - 1


def _pair_count(positives: Column, negatives: Column) -> Column:
    """Count positive-negative pairs as a double, because the product of two row counts can overflow 64 bits."""
    return positives.cast("double") * negatives


def _tally(
    rows: DataFrame, keys: Sequence[str], label: str, score: str, weight: Column
) -> DataFrame:
    """Count each class per distinct score, initializing ``wins`` to half the number of tied pairs."""
    class_counts = (
        F.sum(when(col(label) == value, weight).otherwise(0)).alias(name)
        for name, value in (("n_positives", 1), ("n_negatives", 0))
    )
    tied_pairs = _pair_count(col("n_positives"), col("n_negatives"))
    return (
        rows.groupBy(*keys, score).agg(*class_counts).withColumn("wins", tied_pairs / 2)
    )


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge a bounded number of disjoint score ranges. A range's positives outrank all negatives in lower ranges."""

    def merge(acc: Column, range_totals: Column) -> Column:
        totals = {name: acc[name] + range_totals[name] for name in _TOTALS}
        totals["wins"] += _pair_count(range_totals["n_positives"], acc["n_negatives"])
        return struct(*(total.alias(name) for name, total in totals.items()))

    initial_value = expr(
        "named_struct('n_positives', 0L, 'n_negatives', 0L, 'wins', 0D)"
    )
    total = aggregate(
        sort_array(collect_list(struct(order, *_TOTALS))), initial_value, merge
    )
    auc = try_divide("wins", _pair_count(col("n_positives"), col("n_negatives")))
    return (
        ranges_df.groupBy(*keys)
        .agg(total.alias("total"))
        .select(*keys, "total.*")
        .withColumn("auc", auc)
        .drop("wins")
    )
