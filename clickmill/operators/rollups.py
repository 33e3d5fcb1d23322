"""Compute statistics for many key sets from a single aggregation of the input.

Rows are pre-aggregated to counts and moments per *cell*, a group at the finest grain (all keys combined). Only the cells
are then rolled up to each coarser key set. Spark's grouping sets would instead replicate every row once per key set
before aggregating.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from clickmill.functions.statistics import STATISTICS_FROM_MOMENTS, MOMENT_AGGREGATES

KEY_SET = "_key_set"
# With more keys than this, cells hold too few rows for pre-aggregation to justify its shuffle.
MAX_CELL_KEYS = 4

KeySets = Mapping[int, Sequence[str]]
# The per-cell aggregate expression, and the function that merges its results across cells.
PartialAggregate = tuple[Column, Callable[[str], Column]]


def rolls_up(statistic: object, value_type: str) -> bool:
    """Return whether ``statistic`` can be computed exactly from partial sums of ``value_type`` values."""
    return statistic == "count" or (
        statistic in STATISTICS_FROM_MOMENTS
        and value_type in ("tinyint", "smallint", "int")
    )


def moment_aggregates(
    statistics: Iterable[tuple[str, str | None]],
) -> dict[str, PartialAggregate]:
    """Return the deduplicated partial aggregates for the ``(statistic, column)`` pairs. Without a column, rows are counted."""
    return {
        _moment_name(moment, column): (
            MOMENT_AGGREGATES[moment](col(column) if column else lit(1)),
            F.sum,
        )
        for statistic, column in dict.fromkeys(statistics)
        for moment in STATISTICS_FROM_MOMENTS[statistic][0]
    }


def statistic_from_moments(statistic: str, column: str | None) -> Column:
    """Compute a group's statistic from the moment columns defined by :func:`moment_aggregates`."""
    moments, finalize = STATISTICS_FROM_MOMENTS[statistic]
    return finalize(*(col(_moment_name(moment, column)) for moment in moments))


def aggregate_key_sets(
    df: DataFrame, key_sets: KeySets, partials: Mapping[str, PartialAggregate]
) -> DataFrame:
    """Return one row per key set and group, with the ID in :data:`KEY_SET`, all key columns and the merged ``partials``."""
    keys = masked_key_columns(key_sets)
    cells_df = df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, (agg_expr, _) in partials.items())
    )
    if len(key_sets) == 1:
        return cells_df.withColumn(KEY_SET, lit(*key_sets))
    merge_exprs = (merge(name).alias(name) for name, (_, merge) in partials.items())
    return (
        explode_key_sets(cells_df, key_sets)
        .groupBy(KEY_SET, *keys.values())
        .agg(*merge_exprs)
    )


def explode_key_sets(df: DataFrame, key_sets: KeySets) -> DataFrame:
    return df.withColumn(KEY_SET, explode(lit(list(key_sets))))


def masked_key_columns(key_sets: KeySets) -> dict[str, Column]:
    """Map each key name to a column that is null in rows whose key set does not include that key."""
    set_ids_by_key = {
        key: [set_id for set_id in key_sets if key in key_sets[set_id]]
        for key in set().union(*key_sets.values())
    }
    return {
        key: when(col(KEY_SET).isin(set_ids_by_key[key]), col(key)).alias(key)
        for key in sorted(set_ids_by_key)
    }


def group_related_key_sets(key_sets: KeySets) -> list[KeySets]:
    """Group the key sets that can efficiently share one pre-aggregation."""
    groups: list[dict[int, Sequence[str]]] = []
    for set_id, keys in sorted(key_sets.items(), key=lambda entry: -len(entry[1])):
        for group in groups:
            cell_keys = set().union(*group.values())
            if len(cell_keys.union(keys)) <= max(len(cell_keys), MAX_CELL_KEYS):
                group[set_id] = keys
                break
        else:
            groups.append({set_id: keys})
    return groups


def _moment_name(moment: str, column: str | None) -> str:
    return f"_{moment}_of_{column or ''}"
