"""Encode categorical columns of any cardinality using a lookup table with one row per value.

The table holds each value's counts, its smoothed log-odds for neural networks, and its *level* (bucket) for trees,
which can only split on a few dozen categories. The table stays distributed: it is saved with the model and joined at
scoring time. Levels are computed from a fixed-size histogram, so a billion IP addresses need no more driver memory
than a dozen hour values.

* Frequent values are sorted by conversion rate, and adjacent ones are merged where the AUC loss is smallest.
* A value with a large share of all clicks gets its own level, so that trees can learn its interactions.
* A rare value is bucketed by its smoothed rate if that rate is statistically significant. Otherwise its level would
  only leak its rows' own labels, so it gets level 0, like unseen values.

A value's level depends only on its click and positive counts, never on the raw value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    rint,
    sqrt,
    struct,
    when,
)

from clickmill.operators.lookups import Lookup
from clickmill.session import drop_materialized, materialized, create_small_df
from clickmill.sources.tables import LABEL
from clickmill.sources.workspace import Workspace

LEVELS_SCHEMA = "predictor string, value bigint, n_clicks bigint, n_positives bigint, lift double, level int"
MAX_LEVELS = 100
MIN_FREQUENT_CLICKS = 100
# Maximum rate difference between frequent values that share a level. Guaranteed with at least 16 levels.
MAX_RATE_GAP = 0.25
RATE_HISTOGRAM_BINS = 4_096
# Prior weight, in clicks, used to shrink each value's conversion rate towards the overall rate.
SMOOTHING_CLICKS = 100
# Rare values are bucketed by their log-odds relative to the overall rate, clipped to plus or minus this bound.
MAX_LIFT = 4.0
MAX_BANDS = 17


@dataclass(frozen=True)
class CategoryLevels:
    """Fitted target encodings for a set of integer columns. Null is treated as a regular value.

    Attributes:
        table: one row per predictor and value, with schema :data:`LEVELS_SCHEMA`.
        level_sizes: for each predictor, the number of distinct values in each level.
    """

    table: DataFrame
    level_sizes: Mapping[str, Sequence[int]]

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
    ) -> CategoryLevels:
        """Aggregate all ``columns`` of the labelled ``df`` in one pass and fit at most ``max_levels`` levels for each."""
        spark = df.sparkSession
        if not columns:
            return cls(create_small_df(spark, [], LEVELS_SCHEMA), {})
        if max_levels < 2:
            raise ValueError(f"a category needs at least two levels, not {max_levels}")
        count_aggs = count("*").alias("n_clicks"), count_if(col(LABEL) == 1).alias(
            "n_positives"
        )
        counts_df = materialized(
            df.select(LABEL, unpivot_predictors(columns))
            .groupBy("predictor", "value")
            .agg(*count_aggs)
        )
        n_clicks, n_positives = (
            (total or 0) // len(columns)
            for total in counts_df.agg(*_count_aggregates()).first()
        )
        overall_rate = (n_positives + 1) / (n_clicks + 2)
        stats_df = counts_df.withColumn(
            "lift", _smoothed_lift(overall_rate)
        ).withColumns(_histogram_cell_columns(overall_rate, n_clicks, max_levels))

        rate = col("n_positives") / col("n_clicks")
        cell_aggs = (
            count("*").alias("n_values"),
            F.min(rate).alias("low"),
            F.max(rate).alias("high"),
        )
        histogram = (
            stats_df.groupBy("predictor", "kind", "cell")
            .agg(*_count_aggregates(), *cell_aggs)
            .collect()
        )
        cell_levels, level_sizes = [], {}
        for column in columns:
            cells = sorted(
                (cell for cell in histogram if cell.predictor == column),
                key=lambda cell: (cell.low, cell),
            )
            levels = _assign_levels(cells, max_levels)
            cell_levels += [
                (*cell[:3], level)
                for cell, level in zip(cells, levels.tolist(), strict=True)
            ]
            level_sizes[column] = (
                np.bincount(levels, [cell.n_values for cell in cells], 1)
                .astype(int)
                .tolist()
            )
        cell_levels_df = create_small_df(
            spark,
            cell_levels,
            "predictor string, kind string, cell array<bigint>, level int",
        )
        table = stats_df.join(broadcast(cell_levels_df), ["predictor", "kind", "cell"])
        table = materialized(table.select(*counts_df.columns, "lift", "level"))
        drop_materialized(counts_df)
        return cls(table, level_sizes)

    def with_levels(self, df: DataFrame, prefix: str = "level_") -> DataFrame:
        """Add a ``<prefix><predictor>`` column with the level of each predictor's value, or 0 for unseen values."""
        return self._joined(
            df,
            "level",
            prefix,
            {name: sum(sizes[1:]) for name, sizes in self.level_sizes.items()},
        )

    def with_lifts(self, df: DataFrame, prefix: str = "lift_") -> DataFrame:
        """Add a ``<prefix><predictor>`` column with the value's smoothed log-odds minus the overall log-odds."""
        return self._joined(
            df,
            "lift",
            prefix,
            {name: sum(sizes) for name, sizes in self.level_sizes.items()},
        )

    def write(self, workspace: Workspace, path: str) -> None:
        """Write the table and level sizes to a new directory, such as a subdirectory of a saved model."""
        self.table.write.parquet(path)
        workspace.write_json(f"{path}/_level_sizes.json", self.level_sizes)

    @classmethod
    def read(cls, workspace: Workspace, path: str) -> CategoryLevels:
        table = workspace.spark.read.schema(LEVELS_SCHEMA).parquet(path)
        return cls(table, workspace.read_json(f"{path}/_level_sizes.json"))

    def _joined(
        self, df: DataFrame, encoding_col: str, prefix: str, n_values: Mapping[str, int]
    ) -> DataFrame:
        """Join an encoding per predictor, skipping values with the default 0. For levels, that is most IP addresses."""
        joined_df = df
        distribution_cols = ["id"] if "id" in df.columns else df.columns
        for column, n_keys in n_values.items():
            lookup_df = self.table.where(
                (col("predictor") == column) & (col(encoding_col) != 0)
            )
            lookup_df = lookup_df.select(
                col("value").try_cast(df.schema[column].dataType).alias(column),
                encoding_col,
            )
            lookup_df = lookup_df.where(
                isnull("value") | isnotnull(column)
            ).withColumnRenamed(encoding_col, prefix + column)
            joined_df = Lookup.prepare(df, lookup_df, [column], n_keys).attach(
                joined_df, distribution_cols
            )
        return (
            joined_df.fillna({prefix + column: 0 for column in n_values})
            if n_values
            else df
        )


def unpivot_predictors(columns: Sequence[str]) -> Column:
    """Return an expression that unpivots ``columns`` into (``predictor``, ``value``) rows."""
    pairs = (
        struct(lit(name).alias("predictor"), col(name).cast("long").alias("value"))
        for name in columns
    )
    return inline(array(*pairs))


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_clicks", "n_positives")]


def _smoothed_lift(overall_rate: float) -> Column:
    smoothed_rate = (col("n_positives") + SMOOTHING_CLICKS * overall_rate) / (
        col("n_clicks") + SMOOTHING_CLICKS
    )
    return log(smoothed_rate / (1 - smoothed_rate) * (1 - overall_rate) / overall_rate)


def _histogram_cell_columns(
    overall_rate: float, total_clicks: int, max_levels: int
) -> dict[str, Column]:
    """Return expressions for a value's ``kind`` and histogram ``cell``. Values in the same cell share a level."""
    clicks = col("n_clicks")
    positives = col("n_positives")
    outcomes = ((positives, overall_rate), (clicks - positives, 1 - overall_rate))
    log_likelihood_ratio = sum(
        n * log(greatest(n, lit(1)) / (clicks * expected_rate))
        for n, expected_rate in outcomes
    )
    # There are at most as many distinct values as clicks, so almost none exceed this threshold by chance.
    is_significant = log_likelihood_ratio > math.log(1 + total_clicks)
    max_band = (min(MAX_BANDS, max_levels // 2) - 1) // 2
    band = rint(least(greatest(col("lift") / MAX_LIFT, lit(-1)), lit(1)) * max_band)
    is_rare = clicks < MIN_FREQUENT_CLICKS
    is_dominant = clicks * (max_levels // 3) >= total_clicks
    return {
        "kind": when(is_rare, "rare")
        .when(is_dominant, "dominant")
        .otherwise("frequent"),
        "cell": when(
            is_rare, array(when(is_significant, band).otherwise(0).cast("long"))
        )
        .when(is_dominant, array(clicks, positives))
        .otherwise(array(floor(sqrt(positives / clicks) * RATE_HISTOGRAM_BINS))),
    }


def _assign_levels(cells: Sequence[Row], max_levels: int) -> np.ndarray:
    """Assign a level to each histogram cell of one predictor. ``cells`` must be sorted by rate."""
    is_rare = np.array([cell.kind == "rare" for cell in cells], bool)
    bands = [cell.cell[0] for cell in cells if cell.kind == "rare"]
    distinct_bands = [0, *sorted(set(bands) - {0})]
    levels = np.zeros(len(cells), int)
    levels[is_rare] = [distinct_bands.index(band) for band in bands]
    if frequent_cells := [cell for cell in cells if cell.kind != "rare"]:
        levels[~is_rare] = len(distinct_bands) + _merge_adjacent_cells(
            frequent_cells, max_levels - len(distinct_bands)
        )
    return levels


def _merge_adjacent_cells(cells: Sequence[Row], max_groups: int) -> np.ndarray:
    """Return each cell's group index after merging adjacent cells by least AUC loss into at most ``max_groups``."""
    clicks, positives, min_rates, max_rates, is_dominant = np.array(
        [
            (
                cell.n_clicks,
                cell.n_positives,
                cell.low,
                cell.high,
                cell.kind == "dominant",
            )
            for cell in cells
        ],
        float,
    ).T
    class_shares = [
        counts / max(counts.sum(), 1) for counts in (positives, clicks - positives)
    ]
    group_starts = np.arange(len(cells))
    while len(group_starts) > max_groups:
        pos_share, neg_share, n_dominant = (
            np.add.reduceat(values, group_starts)
            for values in (*class_shares, is_dominant)
        )
        group_max_rates = np.maximum.reduceat(max_rates, group_starts)
        auc_loss = (
            np.abs(pos_share[:-1] * neg_share[1:] - pos_share[1:] * neg_share[:-1]) / 2
        )
        exceeds_rate_gap = (
            np.maximum(group_max_rates[:-1], group_max_rates[1:])
            - min_rates[group_starts[:-1]]
            > MAX_RATE_GAP
        )
        # AUC loss is below 1, so the two penalties act as constraints, violated only if a small limit leaves no choice.
        group_starts = np.delete(
            group_starts,
            1
            + np.argmin(
                auc_loss + (n_dominant[:-1] + n_dominant[1:] > 0) + 2 * exceeds_rate_gap
            ),
        )
    return np.searchsorted(group_starts, np.arange(len(cells)), "right") - 1
