"""Add per-group aggregate features and click-sequence features to every row.

The rows are shuffled once, regardless of the number of features:

* Most key sets contain one common column, the *shuffle key* (``ip``). Rows are partitioned by it once,
  and every such feature is a window over that partitioning. Nested key sets share a sort.
* A distinct count flags the first occurrence of each (group, value) pair and counts the flags.
* A skewed shuffle key value with too many rows for one task is split into time slices. Cross-slice values
  (group totals, the number of earlier and later clicks, the next click's time) are rolled up from
  partial counts and moments, and added to each slice as extra *summary rows* in the same shuffle. The
  windows read these values, and the summary rows are then dropped. This needs neither a join nor a broadcast.
* Key sets without the shuffle key (app, channel, ...) have a few very large groups. They are also rolled
  up, then joined as lookup tables. Only a lookup table that is too large to broadcast adds a shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lead,
    lit,
    row_number,
    when,
)

from clickmill.functions.statistics import LARGE_STATE_STATISTICS, STATISTICS, Statistic
from clickmill.operators import rollups
from clickmill.operators.lookups import Lookup, can_broadcast
from clickmill.operators.rollups import KEY_SET
from clickmill.operators.slicing import SLICE, Slices, slice_groups, task_count
from clickmill.session import map_concurrently, materialized, run_concurrently

# Sort order of the combined logs: late-arriving rows sort by event time, and the training log comes first on ties.
CLICK_ORDER = ("epoch_seconds", "log_no", "id")
# Sentinel timestamp, in epoch seconds, used when there is no next click.
NO_NEXT_CLICK = 3_000_000_000

SEQUENCE_STATISTICS = ("cumcount", "futurecount", "nextclick", "nextclick_filled")

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)

Keys = tuple[str, ...]


@dataclass(frozen=True)
class Feature:
    """A statistic of ``column`` grouped by ``keys``. Null is treated as a regular key value.

    ``statistic`` is a name from :data:`clickmill.functions.statistics.STATISTICS`, a function with the same
    signature, or one of the sequence statistics, which ignore ``column``:

    * ``cumcount`` and ``futurecount``: the number of preceding and following rows;
    * ``nextclick``: the time until the next row, null for the last row;
    * ``nextclick_filled``: the same, but measured to :data:`NO_NEXT_CLICK` for the last row.

    ``count`` without a column counts rows. The name is ``<keys>_<statistic>_<column>`` unless aliased.
    """

    keys: tuple[str, ...]
    statistic: str | Statistic
    column: str | None = None
    alias: str | None = None

    def __post_init__(self):
        if not self.keys or not isinstance(self.keys, tuple):
            raise ValueError(
                f"keys must be a non-empty tuple of column names, not {self.keys!r}"
            )
        if isinstance(self.statistic, str) and self.statistic not in (
            *STATISTICS,
            *SEQUENCE_STATISTICS,
        ):
            raise ValueError(f"unknown statistic {self.statistic!r}")

    @property
    def name(self) -> str:
        statistic = getattr(self.statistic, "__name__", self.statistic)
        return self.alias or "_".join(
            filter(None, (*self.keys, statistic, self.column))
        )

    @property
    def is_sequence(self) -> bool:
        return self.statistic in SEQUENCE_STATISTICS

    @property
    def key_set(self) -> tuple[str, ...]:
        return tuple(sorted(self.keys))

    @property
    def definition(self) -> Feature:
        """The canonical form of this feature. Features with equal definitions have equal values."""
        return replace(
            self,
            keys=self.key_set,
            column=None if self.is_sequence else self.column,
            alias=None,
        )

    @property
    def pair_set(self) -> Keys | None:
        """For a distinct count of a non-key column, the keys plus that column; otherwise ``None``."""
        is_distinct_count = self.statistic == "nunique" and self.column not in (
            None,
            *self.keys,
        )
        return tuple(sorted((*self.keys, self.column))) if is_distinct_count else None

    def is_windowed_by(self, shuffle_key: str) -> bool:
        """Return whether this feature is best computed as a window over rows partitioned by ``shuffle_key``."""
        return shuffle_key in self.keys and self.statistic not in LARGE_STATE_STATISTICS

    def rolls_up(self, types: Mapping[str, str]) -> bool:
        """Return whether this feature can be computed from partial aggregates, given the column ``types``."""
        return self.is_sequence or rollups.rolls_up(
            self.statistic, types.get(self.column, "int")
        )

    def value(self) -> Column:
        return col(self.column) if self.column else lit(1)

    def aggregate(self, value: Column, window: WindowSpec | None = None) -> Column:
        return STATISTICS.get(self.statistic, self.statistic)(value, window)


def with_group_features(
    df: DataFrame,
    features: Sequence[Feature],
    order: Sequence[str] = CLICK_ORDER,
    shuffle_key: str = "ip",
    n_rows: int | None = None,
) -> DataFrame:
    """Add one column per feature, preserving every row.

    ``order`` must be unique and start with the time in seconds. Pass ``n_rows``, if known, to avoid a count.
    """
    name_counts = Counter([*df.columns, *(feature.name for feature in features)])
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(f"these column names would occur twice: {duplicates}")
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    window_groups = defaultdict(list)
    lookup_groups = defaultdict(list)
    for feature in features:
        if feature.is_windowed_by(shuffle_key):
            window_groups[(shuffle_key,)].append(feature)
        else:
            (window_groups if feature.is_sequence else lookup_groups)[
                feature.key_set
            ].append(feature)

    def compute_slices(keys: tuple[str, ...]) -> Slices:
        return slice_groups(df, keys, order, n_rows)

    def apply_windows() -> DataFrame:
        features_df = df
        for (keys, group), slices in zip(
            window_groups.items(),
            map_concurrently(spark, compute_slices, window_groups),
            strict=True,
        ):
            features_df = _with_window_features(
                features_df, group, keys, order, slices, task_count(spark, n_rows)
            )
        return features_df

    result, lookups = run_concurrently(
        spark, apply_windows, lambda: _lookups(df, df, lookup_groups, n_rows)
    )
    for lookup in lookups:
        result = lookup.attach(result, spread_by=order)
    return result.select(*df.columns, *(feature.name for feature in features))


def with_partition_local_features(
    df: DataFrame,
    features: Sequence[Feature],
    partition_cols: Sequence[str],
    order: Sequence[str] = CLICK_ORDER,
) -> DataFrame:
    """Add features without a shuffle. ``df`` must be partitioned by ``partition_cols``, which must not split any group."""
    features_df = _apply_local_windows(
        df, features, partition_cols, order, _SliceSummaries((), {})
    )
    return features_df.select(*df.columns, *(feature.name for feature in features))


def aggregate_features(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Aggregate to one row per group. All features must have the same keys."""
    aggregates = (
        feature.aggregate(feature.value()).alias(feature.name) for feature in features
    )
    return df.groupBy(*features[0].keys).agg(*aggregates)


def with_reference_features(
    df: DataFrame,
    reference_df: DataFrame,
    features: Sequence[Feature],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add statistics computed on ``reference_df``. Rows with no matching group get null."""
    for lookup in _lookups(
        df, reference_df, group_by_key_set(features), reference_df.count()
    ):
        df = lookup.attach(df, spread_by)
    return df


def group_by_key_set(
    features: Iterable[Feature],
) -> dict[tuple[str, ...], list[Feature]]:
    groups = defaultdict(list)
    for feature in features:
        groups[feature.key_set].append(feature)
    return groups


def _lookups(
    df: DataFrame,
    reference_df: DataFrame,
    groups: Mapping[Keys, Sequence[Feature]],
    n_reference_rows: int,
) -> list[Lookup]:
    """Build the lookups that add all features to ``df``, using a single query over ``reference_df``."""
    if len(groups) < 2:
        return [
            Lookup.prepare(
                df, aggregate_features(reference_df, group), keys, n_reference_rows
            )
            for keys, group in groups.items()
        ]
    types = dict(reference_df.dtypes)
    features = [feature for group in groups.values() for feature in group]
    rollup_groups = dict(
        enumerate(group_by_key_set(f for f in features if f.rolls_up(types)).values())
    )
    direct_groups = dict(
        enumerate(
            group_by_key_set(f for f in features if not f.rolls_up(types)).values(),
            len(rollup_groups),
        )
    )

    tables = [
        aggregate_features(reference_df, group).withColumn(KEY_SET, lit(set_id))
        for set_id, group in direct_groups.items()
    ]
    for key_sets in rollups.group_related_key_sets(
        {set_id: group[0].key_set for set_id, group in rollup_groups.items()}
    ):
        statistics = {
            f.name: (f.statistic, f.column)
            for set_id in key_sets
            for f in rollup_groups[set_id]
        }
        moments = rollups.moment_aggregates(statistics.values())
        values = {
            name: rollups.statistic_from_moments(*statistic)
            for name, statistic in statistics.items()
        }
        tables.append(
            rollups.aggregate_key_sets(reference_df, key_sets, moments)
            .withColumns(values)
            .drop(*moments)
        )
    table = materialized(reduce(_union_by_name, tables))
    n_groups = (
        n_reference_rows if can_broadcast(table, n_reference_rows) else table.count()
    )

    def build_lookup(set_id: int, group: Sequence[Feature]) -> Lookup:
        lookup_df = table.where(col(KEY_SET) == set_id).select(
            *group[0].key_set, *(feature.name for feature in group)
        )
        return Lookup.prepare(df, lookup_df, group[0].key_set, n_groups)

    return run_concurrently(
        df.sparkSession,
        *(
            partial(build_lookup, *entry)
            for entry in (rollup_groups | direct_groups).items()
        ),
    )


def _with_window_features(
    df: DataFrame,
    features: Sequence[Feature],
    shuffle_keys: Sequence[str],
    order: Sequence[str],
    slices: Slices,
    n_partitions: int,
) -> DataFrame:
    partition_cols = [*shuffle_keys, SLICE] if slices.cuts else list(shuffle_keys)
    summaries = _SliceSummaries(features if slices.cuts else (), dict(df.dtypes))
    sliced_df = df
    if slices.cuts:
        sliced_df = slices.assign(df)
        sliced_df = reduce(
            _union_by_name,
            summaries.tables(sliced_df.where(slices.is_split()), time=order[0]),
            sliced_df,
        )
    # Set the partition count explicitly: clicks compress so well that AQE, which coalesces by size, would leave cores idle.
    features_df = _apply_local_windows(
        sliced_df.repartition(n_partitions, *partition_cols),
        features,
        partition_cols,
        order,
        summaries,
    )
    return features_df.where(summaries.is_click()).select(
        *df.columns, *(feature.name for feature in features)
    )


def _apply_local_windows(
    df: DataFrame,
    features: Sequence[Feature],
    partition_cols: Sequence[str],
    order: Sequence[str],
    summaries: _SliceSummaries,
) -> DataFrame:
    """Add the features to rows already partitioned by ``partition_cols``, with one sort per chain of key sets."""
    groups = group_by_key_set(features)
    pair_sets = {feature.pair_set for feature in features}
    time_order = [~summaries.is_click(), *order] if summaries else list(order)
    for chain in _build_sort_chains(features):
        key_cols = list(
            dict.fromkeys(
                [*partition_cols, *(key for keys in reversed(chain) for key in keys)]
            )
        )
        # row_number requires an ordered window even when the order is irrelevant, and repeating a key adds no cost.
        sort_cols = [
            *key_cols,
            *(
                time_order
                if any(feature.is_sequence for feature in groups[chain[0]])
                else key_cols[-1:]
            ),
        ]
        df = df.sortWithinPartitions(*sort_cols)
        for keys in chain:
            n_keys = len({*partition_cols, *keys})
            window = Window.partitionBy(*sort_cols[:n_keys]).orderBy(
                *sort_cols[n_keys:]
            )
            new_cols = {
                feature.name: _window_column(feature, window, summaries, order[0])
                for feature in groups[keys]
            }
            if keys in pair_sets:
                new_cols[_first_occurrence_flag_name(keys)] = (
                    row_number().over(window) == 1
                )
            df = df.withColumns(new_cols)
    return df


def _build_sort_chains(features: Sequence[Feature]) -> list[list[Keys]]:
    """Group key sets into chains in which each is a superset of the next, so that a chain needs only one sort.

    Only the first key set of a chain can be in time order, and first-occurrence flags must be computed
    before the distinct counts that use them.
    """
    groups, chains = group_by_key_set(features), []
    pair_sets = [feature.pair_set for feature in features if feature.pair_set]
    for keys in sorted(dict.fromkeys([*groups, *pair_sets]), key=len, reverse=True):
        dependencies = {feature.pair_set for feature in groups[keys]}
        min_index = max(
            (
                index
                for index, chain in enumerate(chains)
                if dependencies.intersection(chain)
            ),
            default=0,
        )
        candidates = [
            chain for chain in chains[min_index:] if set(keys) < set(chain[-1])
        ]
        if candidates and not any(feature.is_sequence for feature in groups[keys]):
            candidates[0].append(keys)
        else:
            chains.append([keys])
    if pair_sets:
        return chains
    # Every window copies all earlier feature columns, so run the chains that add the fewest per window first.
    return sorted(
        chains, key=lambda chain: sum(len(groups[keys]) for keys in chain) / len(chain)
    )


def _first_occurrence_flag_name(pair_set: Keys) -> str:
    return "_".join(("_first_of", *pair_set))


def _window_column(
    feature: Feature, window: WindowSpec, summaries: _SliceSummaries, time: str
) -> Column:
    if feature.is_sequence:
        return _sequence_column(feature, window, summaries, col(time))
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    if feature.pair_set:
        local_value = F.count(
            when(col(_first_occurrence_flag_name(feature.pair_set)), feature.value())
        ).over(full_window)
    else:
        local_value = feature.aggregate(feature.value(), full_window)
    if not summaries:
        return local_value
    return when(col(SLICE) == 0, local_value).otherwise(
        summaries.read(feature, summaries.column_of(feature), full_window)
    )


def _sequence_column(
    feature: Feature, window: WindowSpec, summaries: _SliceSummaries, time: Column
) -> Column:
    """Build a sequence feature. Summary rows sort after a slice's clicks, so they do not affect ``row_number`` or ``lead``."""
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    if feature.statistic == "cumcount":
        rows_before_slice = coalesce(
            summaries.read(feature, "_before", full_window), lit(0)
        )
        return row_number().over(window).cast("long") - 1 + rows_before_slice
    if feature.statistic == "futurecount":
        rows_after_slice = coalesce(
            summaries.read(feature, "_after", full_window), lit(0)
        )
        return (
            count_if(summaries.is_click()).over(full_window)
            - row_number().over(window)
            + rows_after_slice
        )
    next_times = [
        lead(when(summaries.is_click(), time)).over(window),
        summaries.read(feature, "_next", full_window),
    ]
    if feature.statistic == "nextclick_filled":
        next_times.append(lit(NO_NEXT_CLICK))
    return coalesce(*next_times) - time


class _SliceSummaries:
    """Builds and reads the summary rows: one per slice, key set and group present in the slice.

    A summary row holds its group's keys, an ID in :data:`KEY_SET` that identifies its features, and the cross-slice
    values. The same statistic on the same input type shares a value column, which keeps the shuffled rows narrow. A key
    set therefore needs an extra summary row only for statistics that do not roll up or that would share a value column.
    """

    def __init__(self, features: Sequence[Feature], types: dict[str, str]):
        self._types = types
        self._served = list(dict.fromkeys(map(self._served_as, features)))
        self._kinds = list(dict.fromkeys(map(self._kind, self._served)))
        kind_counts, summary_ids = Counter(), {}
        self._number_of = {}
        for feature in self._served:
            kind_counts[feature.key_set, self._kind(feature)] += 1
            summary_key = (
                feature.key_set,
                feature.rolls_up(types),
                kind_counts[feature.key_set, self._kind(feature)],
            )
            self._number_of[feature] = summary_ids.setdefault(
                summary_key, len(summary_ids)
            )

    def __bool__(self) -> bool:
        return bool(self._served)

    def is_click(self) -> Column:
        return col(KEY_SET).isNull() if self else lit(True)

    def column_of(self, feature: Feature) -> str:
        return f"_carried_{self._kinds.index(self._kind(feature))}"

    def read(self, feature: Feature, column: str, full_window: WindowSpec) -> Column:
        """Return ``column`` from the group's summary row in this slice, or null if there is none."""
        return (
            F.max(when(self._serves(feature), col(column))).over(full_window)
            if self
            else lit(None)
        )

    def tables(self, split_df: DataFrame, time: str) -> list[DataFrame]:
        rollup_features = [
            feature for feature in self._served if feature.rolls_up(self._types)
        ]
        direct_features = [
            feature for feature in self._served if feature not in rollup_features
        ]
        tables = (
            [self._rolled_up(split_df, rollup_features, time)]
            if rollup_features
            else []
        )
        return tables + (
            [self._aggregated(split_df, direct_features)] if direct_features else []
        )

    def _rolled_up(
        self, split_df: DataFrame, features: Sequence[Feature], time: str
    ) -> DataFrame:
        """Aggregate per group and slice, then merge the results with a window over each group's bounded number of slices."""
        agg_features = [feature for feature in features if not feature.is_sequence]
        key_sets = self._key_sets(features)
        window = Window.partitionBy(
            KEY_SET, *rollups.masked_key_columns(key_sets)
        ).orderBy(SLICE)
        partials = rollups.moment_aggregates(
            (feature.statistic, feature.column) for feature in agg_features
        )
        totals = {
            name: F.sum(name).over(window.rowsBetween(*_UNBOUNDED_FRAME))
            for name in partials
        }
        sequence_cols = {}
        if len(agg_features) < len(features):
            partials |= {"_rows": (F.count("*"), F.sum), "_first": (F.min(time), F.min)}
            running_count = F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            sequence_cols = {
                "_before": running_count - col("_rows"),
                "_after": F.sum("_rows").over(window.rowsBetween(*_UNBOUNDED_FRAME))
                - running_count,
                "_next": lead("_first").over(window),
            }
        per_slice_df = rollups.aggregate_key_sets(
            split_df,
            {set_id: (*keys, SLICE) for set_id, keys in key_sets.items()},
            partials,
        )
        values = {
            column: self._for_each(
                group, lambda f: rollups.statistic_from_moments(f.statistic, f.column)
            )
            for column, group in self._by_column(agg_features).items()
        }
        return (
            per_slice_df.withColumns(totals | sequence_cols)
            .withColumns(values)
            .drop(*partials)
        )

    def _aggregated(
        self, split_df: DataFrame, features: Sequence[Feature]
    ) -> DataFrame:
        """Aggregate statistics that need the raw values, deduplicating first if all are distinct counts."""
        key_sets = self._key_sets(features)
        keys = rollups.masked_key_columns(key_sets)
        if all(feature.pair_set for feature in features):
            split_df = split_df.select(
                *sorted({*keys, *(f.column for f in features)}), SLICE
            ).distinct()
        aggregates = (
            group[0].aggregate(self._for_each(group, Feature.value)).alias(column)
            for column, group in self._by_column(features).items()
        )
        return (
            rollups.explode_key_sets(split_df, key_sets)
            .groupBy(KEY_SET, *keys.values())
            .agg(collect_set(SLICE).alias(SLICE), *aggregates)
            .withColumn(SLICE, explode(SLICE))
        )

    def _by_column(self, features: Sequence[Feature]) -> dict[str, list[Feature]]:
        features_by_column = defaultdict(list)
        for feature in features:
            features_by_column[self.column_of(feature)].append(feature)
        return features_by_column

    def _for_each(
        self, features: Sequence[Feature], value_fn: Callable[[Feature], Column]
    ) -> Column:
        """Select ``value_fn(feature)`` for the feature that matches each row's :data:`KEY_SET` ID."""
        return coalesce(
            *(when(self._serves(feature), value_fn(feature)) for feature in features)
        )

    def _key_sets(self, features: Sequence[Feature]) -> dict[int, Keys]:
        return {self._number_of[feature]: feature.key_set for feature in features}

    def _serves(self, feature: Feature) -> Column:
        return col(KEY_SET) == self._number_of[self._served_as(feature)]

    def _kind(self, feature: Feature) -> tuple:
        return feature.statistic, self._types.get(feature.column, "int")

    @staticmethod
    def _served_as(feature: Feature) -> Feature:
        return (
            Feature(feature.key_set, "cumcount")
            if feature.is_sequence
            else feature.definition
        )
