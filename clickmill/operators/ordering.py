"""Row numbers, running totals and exact order statistics without a single-partition sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from clickmill.operators.lookups import null_safe_join
from clickmill.operators.slicing import SLICE, SLICES_PER_TASK, Slices, slice_groups

# Each pass of the rank search narrows a range of 64-bit values by this many bits.
HISTOGRAM_BITS = 11


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order: Sequence[str],
    keys: Sequence[str] = (),
    slices: Slices | None = None,
) -> DataFrame:
    """For each named measure, add ``<name>_before``, its sum over the group's preceding rows, and
    ``<name>_total``, its sum over the whole group. ``order`` must be unique within a group.

    Sums are computed within each slice, then combined with offsets from a table with one row per slice. That
    table is bounded by the number of slice boundaries, so it is safe to broadcast. Without ``keys``, adjacent
    slices share a partition, so the result is sorted and files written from it follow ``order``.
    """
    slices = slices or slice_groups(df, keys, order)
    sliced_df = slices.assign(df)
    if keys:
        local_df = sliced_df.withColumns(
            _running_totals(measures, [*keys, SLICE], order)
        )
    else:
        partitioned_df = sliced_df.withColumn(
            "_task", (col(SLICE) / SLICES_PER_TASK).cast("int")
        )
        partitioned_df = partitioned_df.repartitionById(
            (len(slices.cuts) + 1) // SLICES_PER_TASK + 1, "_task"
        )
        local_df = partitioned_df.withColumns(
            _running_totals(measures, ["_task", SLICE], order)
        ).drop("_task")
    if not slices.cuts:
        return local_df.drop(SLICE)

    sums_df = (
        sliced_df.where(slices.is_split())
        .groupBy(*keys, SLICE)
        .agg(*(F.sum(m).alias(n) for n, m in measures.items()))
    )
    offset_cols = _running_totals(
        {f"_slices_{name}": col(name) for name in measures},
        [*keys, col(SLICE) > 0],
        [SLICE],
    )
    offsets_df = sums_df.withColumns(offset_cols).drop(*measures)
    merged_cols = {}
    for name in measures:
        merged_cols[f"{name}_before"] = col(f"{name}_before") + coalesce(
            f"_slices_{name}_before", lit(0)
        )
        merged_cols[f"{name}_total"] = coalesce(
            f"_slices_{name}_total", f"{name}_total"
        )
    return (
        null_safe_join(local_df, broadcast(offsets_df), [*keys, SLICE])
        .withColumns(merged_cols)
        .drop(SLICE, *offset_cols)
    )


def _running_totals(
    measures: Mapping[str, Column], partition_cols: Sequence, order: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, measure in measures.items():
        totals[f"{name}_before"] = coalesce(
            F.sum(measure).over(preceding_window), lit(0)
        )
        totals[f"{name}_total"] = F.sum(measure).over(full_window)
    return totals


def with_position(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "position",
    slices: Slices | None = None,
) -> DataFrame:
    """Add a consecutive, 0-based row number within each group. ``order`` must be unique within a group."""
    numbered_df = with_running_totals(df, {"_rows": lit(1)}, order, keys, slices)
    return numbered_df.select(*df.columns, col("_rows_before").alias(name))


def with_previous_value(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    name: str,
    slices: Slices | None = None,
) -> DataFrame:
    """Add the previous row's value of ``column`` across the whole table, or null for the first row.

    The last row of each slice is replicated to the next slice so that ``lag`` works across boundaries. ``order``
    must be unique, and ``slices`` must have been computed from a table with the same ``order`` values.
    """
    slices = slices or slice_groups(df, (), order)
    return (
        slices.assign(df)
        .withColumn("_ahead", explode(sequence(lit(0), slices.closes().cast("int"))))
        .withColumn(SLICE, col(SLICE) + col("_ahead"))
        .withColumn(name, lag(column).over(Window.partitionBy(SLICE).orderBy(*order)))
        .where(col("_ahead") == 0)
        .select(*df.columns, name)
    )


@dataclass(frozen=True)
class RankCuts:
    """The cutoff values at the requested ranks of each stratum. Ranks past the end of a stratum have no entry."""

    value: Column
    by: str | None
    sizes: Mapping[Hashable, int]
    cuts: Mapping[tuple[Hashable, int], int]

    def reached(self, index: int = 0) -> Column:
        """Return a predicate for rows whose rank is at least the ``index``-th requested rank.

        It only compares against literals, so it needs no shuffle and can be pushed down to the file scan.
        """
        predicate = lit(False)
        for (stratum, cutoff_index), cutoff in self.cuts.items():
            if cutoff_index == index:
                in_stratum = col(self.by).eqNullSafe(stratum) if self.by else lit(True)
                predicate = predicate | (in_stratum & (self.value >= cutoff))
        return predicate


def find_rank_cuts(
    df: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Sequence[int]],
    by: str | None = None,
) -> RankCuts:
    """Find the exact values at the given 0-based ranks of a unique, non-null 64-bit ``value``.

    ``ranks_fn`` maps a stratum's row count to its target ranks; ``by`` names a low-cardinality column to
    stratify by, such as the label. Each pass builds a fixed-size histogram of the ranges that still
    contain a target rank, so at most six scans of one column replace a global sort.
    """
    stratum = col(by) if by else lit(0)
    values_df = df.select(stratum.alias("stratum"), value.cast("long").alias("value"))
    bins = _histogram(values_df, lit(64 - HISTOGRAM_BITS))
    sizes = Counter()
    for row in bins:
        sizes[row.stratum] += row.n
    searches = {
        (name, index): _RankSearch(name, -(2**63), 2**63 - 1, max(rank, 0))
        for name, size in sizes.items()
        for index, rank in enumerate(ranks_fn(size))
        if rank < size
    }
    while True:
        searches = {key: search.narrowed(bins) for key, search in searches.items()}
        pending = [search for search in searches.values() if search.low < search.high]
        if not pending:
            return RankCuts(
                value, by, sizes, {key: search.low for key, search in searches.items()}
            )
        in_any_range = lit(False)
        for search in pending:
            in_any_range = in_any_range | search.covers()
        shift = coalesce(*(when(search.covers(), search.shift()) for search in pending))
        bins = _histogram(values_df.where(in_any_range), shift)


@dataclass(frozen=True)
class _RankSearch:
    """State of a search for the value at ``rank`` among a stratum's values between ``low`` and ``high``, inclusive."""

    stratum: Hashable
    low: int
    high: int
    rank: int

    def covers(self) -> Column:
        return col("stratum").eqNullSafe(self.stratum) & col("value").between(
            self.low, self.high
        )

    def shift(self) -> int:
        return max(0, (self.high - self.low).bit_length() - HISTOGRAM_BITS)

    def narrowed(self, bins: Sequence[Row]) -> _RankSearch:
        if self.low == self.high:
            return self
        rank = self.rank
        for stratum, n, low, high in bins:
            if stratum != self.stratum or not self.low <= low <= self.high:
                continue
            if rank < n:
                return replace(
                    self,
                    low=high if rank == n - 1 else low,
                    high=low if rank == 0 else high,
                    rank=rank,
                )
            rank -= n
        raise RuntimeError("the table changed between two passes of the rank search")


def _histogram(values_df: DataFrame, shift: Column) -> list[Row]:
    bins_df = (
        values_df.groupBy(
            "stratum",
            shift.alias("shift"),
            call_function("shiftright", col("value"), shift),
        )
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select("stratum", "n", "low", "high")
    )
    return sorted(bins_df.collect(), key=lambda row: row.low)
