"""Exact-size samples, holdouts and folds.

Each function scans the id column a few times and returns a *column expression* over the id. The expression
needs no shuffle or join, gives the same result on any table with that id column, and does not depend
on row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from clickmill.functions.hashing import random_sort_key
from clickmill.operators.ordering import find_rank_cuts
from clickmill.session import map_concurrently

# Maps a total row count to the number of rows to select.
SizeFn = Callable[[int], int]


def fraction_floor(numerator: int, denominator: int) -> SizeFn:
    return lambda n: n * numerator // denominator


def fraction_ceil(numerator: int, denominator: int) -> SizeFn:
    return lambda n: math.ceil(Fraction(n * numerator, denominator))


def fraction_rounded(numerator: int, denominator: int) -> SizeFn:
    """Return a size function that takes the given fraction of the row count, rounding half up."""
    return lambda n: math.floor(Fraction(n * numerator, denominator) + Fraction(1, 2))


def fixed_size(rows: int) -> SizeFn:
    return lambda n: min(rows, n)


def in_head(rows: DataFrame, id_column: str, size: SizeFn) -> Column:
    """Return a predicate matching the rows with the lowest ids."""
    return ~find_rank_cuts(rows, col(id_column), lambda n: [size(n)]).reached()


def in_tail(rows: DataFrame, id_column: str, size: SizeFn) -> Column:
    """Return a predicate matching the rows with the highest ids, for a chronological rather than random holdout."""
    return find_rank_cuts(rows, col(id_column), lambda n: [n - size(n)]).reached()


def in_sample(
    rows: DataFrame,
    id_column: str,
    size: SizeFn,
    seed: int,
    by: str | None = None,
    draw: int = 0,
) -> Column:
    """Return a predicate matching a uniform sample of exactly ``size`` rows, per stratum if ``by`` is given."""
    return ~find_rank_cuts(
        rows, random_sort_key(id_column, seed, draw), lambda n: [size(n)], by
    ).reached()


def in_samples(
    rows: DataFrame,
    id_column: str,
    size: SizeFn,
    seed: int,
    n_samples: int,
    by: str | None = None,
) -> list[Column]:
    """Return predicates for ``n_samples`` independent samples, which may overlap."""
    return map_concurrently(
        rows.sparkSession,
        partial(in_sample, rows, id_column, size, seed, by),
        range(n_samples),
    )


def fold_number(
    rows: DataFrame, id_column: str, n_folds: int, seed: int, by: str
) -> Column:
    """Assign a random fold from 0 to ``n_folds - 1``. Within a stratum, fold sizes differ by at most one."""
    start_fns = [fraction_ceil(fold, n_folds) for fold in range(1, n_folds)]
    cuts = find_rank_cuts(
        rows,
        random_sort_key(id_column, seed),
        lambda n: [start_fn(n) for start_fn in start_fns],
        by,
    )
    return sum(
        (cuts.reached(index).cast("int") for index in range(n_folds - 1)), lit(0)
    )
