"""Named training sets. Conversions are rare, so most sets keep all positives and downsample the negatives.

========  ==========================================================
setfull   the whole log
set0      the head of the log
set1      the tail of the log, overlapping the head by one click
set01     the positives and a random sample of the negatives
set001    the positives and the first block of negatives
set20     the positives and the 1st, 3rd, 5th, ... negative
set21     the positives and the 2nd, 4th, 6th, ... negative
========  ==========================================================
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from clickmill.functions.weights import hard_label
from clickmill.operators.ordering import find_rank_cuts, with_position
from clickmill.operators.sampling import in_head, in_sample, fraction_floor
from clickmill.session import map_concurrently, materialized
from clickmill.sources.tables import LABEL

# Dataset sizes as fractions: 100, 40 and 60 million rows for a log of 185 million.
HEAD_SIZE = fraction_floor(100, 185)
NEGATIVE_SAMPLE_SIZE = fraction_floor(40, 185)
NEGATIVE_BLOCK_SIZE = fraction_floor(60, 185)
NEGATIVE_SAMPLE_SEED = 42


def positives(log: DataFrame) -> DataFrame:
    return log.where(col(LABEL) == 1)


def negatives(log: DataFrame) -> DataFrame:
    return log.where(col(LABEL) == 0)


def log_range(log: DataFrame, start: int, end: int) -> DataFrame:
    """Return the clicks at 0-based positions ``[start, end)``, using an id range that allows predicate pushdown."""
    cuts = find_rank_cuts(log, col("row_id"), lambda _: [start, end])
    return log.where(cuts.reached(0) & ~cuts.reached(1))


def in_negative_sample(log: DataFrame, seed: int = NEGATIVE_SAMPLE_SEED) -> Column:
    return (col(LABEL) == 0) & in_sample(
        negatives(log), "row_id", NEGATIVE_SAMPLE_SIZE, seed
    )


_RANGE_FILTERS: dict[str, Callable[[DataFrame], Column]] = {
    "setfull": lambda log: lit(True),
    "set0": lambda log: in_head(log, "row_id", HEAD_SIZE),
    "set1": lambda log: ~in_head(log, "row_id", lambda n: HEAD_SIZE(n) - 1),
}
_NEGATIVE_FILTERS: dict[str, Callable[[DataFrame], Column]] = {
    "set001": lambda log: in_head(negatives(log), "row_id", NEGATIVE_BLOCK_SIZE),
    "set20": lambda log: col("negative_no") % 2 == 0,
    "set21": lambda log: col("negative_no") % 2 == 1,
    "set01": in_negative_sample,
}
# Only these datasets need a row number for every negative, which requires a shuffle. The others are plain filters.
_ALTERNATING_DATASETS = ("set20", "set21")

DATASET_NAMES = (*_RANGE_FILTERS, *_NEGATIVE_FILTERS)


def with_membership_flags(log: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a boolean ``in_<name>`` column for each named dataset."""
    if unknown := set(names) - set(DATASET_NAMES):
        raise ValueError(
            f"unknown data sets {sorted(unknown)}; choose from {DATASET_NAMES}"
        )

    def build_filter(name: str) -> Column:
        return (
            _RANGE_FILTERS[name](log)
            if name in _RANGE_FILTERS
            else (col(LABEL) == 1) | _NEGATIVE_FILTERS[name](log)
        )

    flags = map_concurrently(log.sparkSession, build_filter, names)
    df = log
    if set(names) & set(_ALTERNATING_DATASETS):
        numbered_negatives = with_position(
            negatives(log), ["row_id"], name="negative_no"
        )
        df = positives(log).unionByName(numbered_negatives, allowMissingColumns=True)
    return df.select(
        *log.columns,
        *(flag.alias(f"in_{name}") for name, flag in zip(names, flags, strict=True)),
    )


def select_dataset(log: DataFrame, name: str) -> DataFrame:
    """Return the clicks of a named dataset. Datasets that need a shuffle are materialized for cheap reuse."""
    df = (
        with_membership_flags(log, [name]).where(col(f"in_{name}")).select(*log.columns)
    )
    return materialized(df) if name in _ALTERNATING_DATASETS else df


def select_dataset_with_position(log: DataFrame, name: str) -> DataFrame:
    """Return a named dataset with a ``position`` in log order. Downsampled datasets put their positives first."""
    if name in _ALTERNATING_DATASETS:
        # Derive positions from the row numbers used to select the negatives, to avoid numbering them twice.
        negatives_df = with_position(
            negatives(log), ["row_id"], name="negative_no"
        ).where(_NEGATIVE_FILTERS[name](log))
        position = (positives(log).count() + expr("negative_no div 2")).alias(
            "position"
        )
        return with_position(positives(log), ["row_id"]).union(
            negatives_df.select(*log.columns, position)
        )
    df = select_dataset(log, name).withColumn("_part", 1 - col(LABEL))
    return with_position(
        df, ["_part", "row_id"] if name in _NEGATIVE_FILTERS else ["row_id"]
    ).drop("_part")


def assign_pseudo_labels(
    test_log: DataFrame, scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Label test clicks by thresholding ``scores``, one ``(click_id, score)`` row each. Unscored clicks get 0."""
    scored_df = test_log.join(scores, "click_id", "left")
    return scored_df.select(
        *test_log.columns, hard_label(col("score"), threshold).alias(LABEL)
    )
