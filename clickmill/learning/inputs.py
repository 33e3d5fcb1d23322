"""Convert predictor columns into model inputs: MLlib feature vectors or packed blocks of bin indices."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from clickmill.functions.arrays import array_literal
from clickmill.learning import blocks
from clickmill.learning.categories import CategoryLevels
from clickmill.session import drop_materialized, map_concurrently, materialized
from clickmill.sources.tables import LABEL
from clickmill.sources.workspace import Workspace

# Codes, counts, gaps and variances are never negative, so a tree split can isolate this sentinel.
MISSING_FILL_VALUE = -1.0
# With this few bins every edge matters, so edges are computed on all rows rather than on MLlib's sample.
MAX_COARSE_BINS = 32
BIN_EDGE_ACCURACY = 1_000
# Each tree level is a Spark job and the trees are shipped with every task, so smaller partitions are a net cost.
MIN_ROWS_PER_TASK = 64_000
# Datasets that need more than one MLlib task are packed into blocks, provided their bin indices fit in a byte.
MIN_PACKED_ROWS = MIN_ROWS_PER_TASK + 1
MAX_PACKED_BINS = 256

_ENTRY_PREFIX = "_entry_"


@dataclass(frozen=True)
class Predictors:
    """The ordered input columns of a model: categorical first, then numeric."""

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    @classmethod
    def among(
        cls, columns: Sequence[str], categorical: Sequence[str] = ()
    ) -> Predictors:
        """Build predictors from ``columns``, treating any not listed in ``categorical`` as numeric."""
        return cls(
            tuple(categorical),
            tuple(name for name in columns if name not in categorical),
        )

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    def metadata(self, n_levels: Mapping[str, int]) -> dict[str, Any]:
        """Return MLlib column metadata that names each vector entry and marks the categorical ones."""
        entries = [
            {"idx": index, "name": name} for index, name in enumerate(self.names)
        ]
        nominal = [
            {**entry, "num_vals": n_levels[entry["name"]]}
            for entry in entries[: len(self.categorical)]
        ]
        attrs_by_type = {"nominal": nominal, "numeric": entries[len(nominal) :]}
        attributes = {
            attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
        }
        return {"ml_attr": {"attrs": attributes, "num_attrs": len(entries)}}


@dataclass(frozen=True)
class TrainingExamples:
    """A training set of ``n_vectors`` rows of ``features`` and label, each representing ``copies`` input rows.

    The ``_log_odds`` column holds the prediction of the first ``legs_added`` stages of the model being trained.
    With a :class:`PackedLayout`, ``vectors`` stores the same data in multi-row blocks. ``row_cost`` is the cost
    of processing one wide vector, relative to a row with only a few columns.
    """

    vectors: DataFrame
    n_vectors: int
    n_positives: int
    n_negatives: int
    legs_added: int = 0
    row_cost: int = 1

    @property
    def n_rows(self) -> int:
        return self.n_positives + self.n_negatives


class FeatureLayout:
    """Base class for encoding rows as features for a tree model."""

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        raise NotImplementedError

    def examples(self, rows: DataFrame) -> TrainingExamples:
        """Build training examples from all labelled ``rows``."""
        return self.examples_of(rows, [lit(True)])[0]

    def examples_of(
        self, rows: DataFrame, filters: Sequence[Column]
    ) -> list[TrainingExamples]:
        """Build one set of training examples per row filter (e.g. per fold), sharing the preprocessing."""
        flags = {
            f"_copies_{index}": condition for index, condition in enumerate(filters)
        }
        table = self._tally(rows, flags)
        examples = []
        for copies_col, counts in zip(flags, count_examples(table, flags), strict=True):
            columns = {"copies": col(copies_col), "_log_odds": lit(0.0)}
            vectors = (
                table.where(col(copies_col) > 0)
                .withColumns(columns)
                .select("features", LABEL, *columns)
            )
            n_partitions = math.ceil(counts[0] / MIN_ROWS_PER_TASK) or 1
            examples.append(TrainingExamples(vectors.coalesce(n_partitions), *counts))
        return examples

    def _tally(self, rows: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
        """Return ``features``, the label and, per flag, the number of matching input rows for each vector."""
        count_cols = (flag.cast("int").alias(name) for name, flag in flags.items())
        return self.apply(rows).select("features", LABEL, *count_cols)


@dataclass(frozen=True)
class ColumnLayout(FeatureLayout):
    """One vector entry per predictor. Categories are encoded as levels learned from the training labels.

    With ``edges``, numeric values are replaced by their bin index. If ``merges`` is also set, rows with identical
    bins are aggregated into one weighted row, so the cost of a boosting round plateaus as the click log grows.
    """

    predictors: Predictors
    categories: CategoryLevels
    edges: Mapping[str, Sequence[float]] | None = None
    merges: bool = False

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        predictors: Predictors,
        bins: int,
        merge_alike: bool = False,
    ) -> ColumnLayout:
        edges = (
            _bin_edges(rows, predictors.numeric, bins)
            if merge_alike or bins <= MAX_COARSE_BINS
            else None
        )
        return cls(
            predictors,
            CategoryLevels.learn(rows, predictors.categorical, bins),
            edges,
            merge_alike,
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        return self._with_entries(rows).select(*rows.columns, self._vector())

    def write(self, workspace: Workspace, path: str) -> None:
        """Save the layout and its category levels table to a model directory."""
        self.categories.write(workspace, f"{path}/levels")
        config = {
            "predictors": asdict(self.predictors),
            "edges": self.edges,
            "merges": self.merges,
        }
        workspace.write_json(
            f"{path}/layout.json", {**config, "packed": isinstance(self, PackedLayout)}
        )

    @classmethod
    def read(cls, workspace: Workspace, path: str) -> ColumnLayout:
        config = workspace.read_json(f"{path}/layout.json")
        predictors = Predictors(
            **{kind: tuple(names) for kind, names in config["predictors"].items()}
        )
        layout_cls = PackedLayout if config.get("packed") else cls
        return layout_cls(
            predictors,
            CategoryLevels.read(workspace, f"{path}/levels"),
            config["edges"],
            config["merges"],
        )

    def _tally(self, rows: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
        """Materialize the encoded rows and their counts so that later passes do not repeat the levels join."""
        encoded_df = self._with_entries(rows)
        keys = [*map(_entry_column_name, self.predictors.names), LABEL]
        if self.merges:
            table = encoded_df.groupBy(*keys).agg(
                *(count_if(flag).alias(name) for name, flag in flags.items())
            )
        else:
            table = encoded_df.select(
                *keys, *(flag.cast("int").alias(name) for name, flag in flags.items())
            )
        return materialize_for_training(table).select(self._vector(), LABEL, *flags)

    def _with_entries(self, rows: DataFrame) -> DataFrame:
        numeric = self.predictors.numeric
        rows = self.categories.with_levels(rows, _ENTRY_PREFIX)
        if not self.edges:
            return rows.withColumns(
                {
                    _entry_column_name(column): _fill_missing(column)
                    for column in numeric
                }
            )
        filled_cols = {f"_number_{column}": _fill_missing(column) for column in numeric}
        splits = [[-math.inf, *self.edges[column], math.inf] for column in numeric]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(filled_cols),
            outputCols=list(map(_entry_column_name, numeric)),
        )
        return bucketizer.transform(rows.withColumns(filled_cols))

    def _vector(self) -> Column:
        entries = array(
            *(
                col(_entry_column_name(column)).cast("double")
                for column in self.predictors.names
            )
        )
        metadata = self.predictors.metadata(
            {name: len(sizes) for name, sizes in self.categories.level_sizes.items()}
        )
        return array_to_vector(entries).alias("features", metadata=metadata)


@dataclass(frozen=True)
class PackedLayout(ColumnLayout):
    """Layout for large tables: every predictor is binned, and identical rows are aggregated and stored in blocks.

    The block learner still counts and samples each copy of an example as a separate row.
    """

    is_sparse = False

    @property
    def widths(self) -> np.ndarray:
        """The number of bins for each predictor."""
        level_counts = map(len, self.categories.level_sizes.values())
        return np.array(
            [
                *level_counts,
                *(len(column_edges) + 1 for column_edges in self.edges.values()),
            ]
        )

    @property
    def n_categorical(self) -> int:
        return len(self.predictors.categorical)

    def examples_of(
        self, rows: DataFrame, filters: Sequence[Column]
    ) -> list[TrainingExamples]:
        flags = {
            f"_copies_{index}": condition for index, condition in enumerate(filters)
        }
        entry_cols = list(map(_entry_column_name, self.predictors.names))
        keys = [
            *(col(entry).cast("smallint").alias(entry) for entry in entry_cols),
            LABEL,
        ]
        binned_df = self._with_entries(rows).select(
            *keys, *(flag.alias(name) for name, flag in flags.items())
        )
        # Each task aggregates a bounded number of rows. Row order is deterministic because sampling depends on it.
        n_partitions = math.ceil(rows.count() / blocks.MIN_TASK_ROWS) or 1
        packed_cols = blocks.pack_bin_columns(entry_cols)
        shuffle_keys = {
            "_task": pmod(F.hash(*entry_cols, LABEL), lit(n_partitions)),
            "_order": xxhash64(*entry_cols, LABEL),
        }
        keyed_df = binned_df.withColumns(shuffle_keys | packed_cols).select(
            *shuffle_keys, *packed_cols, LABEL, *flags
        )
        grouped = keyed_df.repartitionById(n_partitions, "_task").groupBy(
            *shuffle_keys, *packed_cols, LABEL
        )
        aggregated_df = grouped.agg(*(count_if(name).alias(name) for name in flags))
        table = materialized(
            aggregated_df.sortWithinPartitions("_order").drop(*shuffle_keys)
        )

        def pack_subset(copies_col: str) -> DataFrame:
            return blocks.packed(
                table.where(col(copies_col) > 0),
                list(packed_cols),
                len(entry_cols),
                copies_col,
            )

        block_dfs = map_concurrently(rows.sparkSession, pack_subset, flags)
        subset_counts = count_examples(table, flags)
        drop_materialized(table)
        return [
            TrainingExamples(block_df, *counts)
            for block_df, counts in zip(block_dfs, subset_counts, strict=True)
        ]

    def with_log_odds(self, rows: DataFrame, steps: blocks.BoostingSteps) -> DataFrame:
        """Add ``_log_odds``, the sum of the predictions of all boosting steps."""
        log_odds = blocks.predict_log_odds(
            steps, list(map(_entry_column_name, self.predictors.names))
        )
        return self._with_entries(rows).select(
            *rows.columns, log_odds.alias("_log_odds")
        )

    def with_vector_log_odds(
        self, vectors: DataFrame, steps: blocks.BoostingSteps
    ) -> DataFrame:
        """Like :meth:`with_log_odds`, for rows that already have a ``features`` column."""
        bin_cols = {
            f"_bin_{index}": vector_to_array("features")[index]
            for index in range(len(self.predictors.names))
        }
        return vectors.withColumns(bin_cols).withColumn(
            "_log_odds", blocks.predict_log_odds(steps, list(bin_cols))
        )


def materialize_for_training(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so that each downstream task reads a bounded number of rows, without a shuffle.

    Spark sizes input partitions in bytes, but a row that takes a few bytes on disk takes hundreds in MLlib's cache.
    With default settings Spark also assigns at most 32 files to a task, which caps it at two million rows here.
    """
    return materialized(rows, rows_per_file=MIN_ROWS_PER_TASK)


def count_examples(table: DataFrame, columns: Iterable[str]) -> list[list[int]]:
    """For each copy-count column, count the vectors with any copies, the positive rows and the negative rows."""

    def aggregate_counts(copies: Column) -> Column:
        positives = F.sum(copies * col(LABEL))
        return array(count_if(copies > 0), positives, F.sum(copies) - positives)

    return [
        [count or 0 for count in counts]
        for counts in table.agg(
            *(aggregate_counts(col(name)) for name in columns)
        ).first()
    ]


def _entry_column_name(column: str) -> str:
    return _ENTRY_PREFIX + column


def _fill_missing(column: str) -> Column:
    return coalesce(column, lit(MISSING_FILL_VALUE))


def _bin_edges(
    rows: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute the edges of at most ``bins`` equal-frequency bins per column. Each edge is just above a quantile."""
    probabilities = array_literal([edge / bins for edge in range(1, bins)], "double")
    quantile_exprs = [
        percentile_approx(_fill_missing(column), probabilities, BIN_EDGE_ACCURACY)
        for column in columns
    ]
    quantiles = rows.agg(*quantile_exprs).first() if columns else ()
    return {
        column: sorted(
            {
                math.nextafter(value, math.inf)
                for value in values or [MISSING_FILL_VALUE]
            }
        )
        for column, values in zip(columns, quantiles, strict=True)
    }
