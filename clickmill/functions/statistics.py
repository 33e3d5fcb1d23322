"""Aggregate statistics that work both in ``groupBy().agg`` and over a window.

A statistic is a function ``(value, window) -> Column``; ``window`` is ``None`` inside ``agg``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count_distinct,
    dense_rank,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    log,
    rint,
    skewness,
    sqrt,
    try_divide,
    var_samp,
    when,
)

Statistic = Callable[[Column, WindowSpec | None], Column]

# Number of labelled clicks at which a conversion rate gets full confidence weight.
FULL_CONFIDENCE_CLICKS = 100_000
# Absolute skewness below this is treated as floating-point noise from a symmetric distribution.
SKEW_EPSILON = 1e-7
# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB per key.
SKETCH_BITS = 14

_EXACT_DECIMAL_TYPE = "decimal(28, 0)"


def over(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def count(value: Column, window: WindowSpec | None = None) -> Column:
    return over(F.count(value), window)


def mean(value: Column, window: WindowSpec | None = None) -> Column:
    return over(avg(value), window)


def variance(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the sample variance: null for a single value and exactly 0 for a constant group."""
    if window is not None:
        return var_samp(value).over(window)
    return when(
        F.count(value) > 1, when(_is_constant(value), 0.0).otherwise(var_samp(value))
    )


def skew(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the bias-adjusted sample skewness: null for fewer than three values and 0 for a constant group."""
    n = count(value, window).cast("double")
    biased = (
        when(~_is_constant(value), skewness(value))
        if window is None
        else skewness(value).over(window)
    )
    adjusted = biased * try_divide(sqrt(n * (n - 1)), n - 2)
    return when(n > 2, when(F.abs(adjusted) >= SKEW_EPSILON, adjusted).otherwise(0.0))


def distinct_count(value: Column, window: WindowSpec | None = None) -> Column:
    """Count distinct non-null values. Windows do not support ``COUNT(DISTINCT)``, so they use the max dense rank."""
    if window is None:
        return count_distinct(value)
    ordered_window = window.orderBy(value.asc_nulls_last())
    rank = dense_rank().over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        F.max(when(value.isNotNull(), rank).otherwise(0))
        .over(unbounded_window)
        .cast("long")
    )


def approx_distinct_count(value: Column, window: WindowSpec | None = None) -> Column:
    """Estimate :func:`distinct_count` for an integer column using HyperLogLog.

    The estimate from an unmerged sketch depends on insertion order. Unioning the sketch with itself
    makes the estimate depend only on the set of values.
    """
    sketch = over(hll_sketch_agg(value.cast("long"), SKETCH_BITS), window)
    return hll_sketch_estimate(hll_union(sketch, sketch))


def views_per_distinct(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the average number of occurrences per distinct value."""
    return try_divide(count(value, window), distinct_count(value, window))


def confidence_rate(label: Column, window: WindowSpec | None = None) -> Column:
    """Compute the conversion rate, scaled down for small groups. Unlabelled rows are ignored."""
    return scaled_rate(over(F.sum(label), window), count(label, window))


def scaled_rate(
    positives: Column, clicks: Column, divisor: float = math.log(FULL_CONFIDENCE_CLICKS)
) -> Column:
    """Return ``positives / clicks * min(1, ln(clicks) / divisor)``, or null if there are no clicks."""
    return try_divide(positives, clicks) * least(lit(1.0), log(clicks) / divisor)


def variance_from_sums(n: Column, total: Column, squares: Column) -> Column:
    """Compute the sample variance from exact sums, centring before rounding to avoid catastrophic cancellation."""
    rounded_mean = rint(try_divide(total.cast("double"), n)).cast("long")
    residual = total - rounded_mean.cast(_EXACT_DECIMAL_TYPE) * n
    m2 = (squares - rounded_mean * (total + residual)).cast("double") - try_divide(
        residual.cast("double") ** 2, n
    )
    return when(n > 1, m2 / (n - 1))


def _is_constant(value: Column) -> Column:
    """Check whether all non-null values in the group are equal.

    Merging partial aggregates introduces floating-point noise even for equal values. Windows have no merge step.
    """
    return F.min(value) == F.max(value)


STATISTICS: dict[str, Statistic] = {
    "count": count,
    "mean": mean,
    "var": variance,
    "skew": skew,
    "nunique": distinct_count,
    "approx_nunique": approx_distinct_count,
    "avgviewperdistinct": views_per_distinct,
    "confrate": confidence_rate,
}
# A window would copy the large aggregation state of these into every row, so prefer a lookup table.
LARGE_STATE_STATISTICS = ("approx_nunique",)

# Aggregates that are additive across groups. All but the first are intended for integers of at most 32 bits.
MOMENT_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "n": F.count,
    "total": lambda value: F.sum(value.cast("double")),
    "exact_total": lambda value: F.sum(value.cast(_EXACT_DECIMAL_TYPE)),
    "exact_squares": lambda value: F.sum(
        (value.cast("long") * value).cast(_EXACT_DECIMAL_TYPE)
    ),
}
# Statistics derivable from those aggregates, as name -> (required aggregates, formula).
STATISTICS_FROM_MOMENTS: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = {
    "count": (("n",), lambda n: n),
    "mean": (("total", "n"), try_divide),
    "confrate": (("total", "n"), scaled_rate),
    "var": (("n", "exact_total", "exact_squares"), variance_from_sums),
}
