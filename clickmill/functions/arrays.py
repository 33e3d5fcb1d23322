"""Array literals, aggregations and prefix scans."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal. ``lit`` would make one JVM call per element; Catalyst constant-folds this instead."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using the associative operator ``combine``.

    Each pass doubles the lookback offset, so the scan is O(n log n). Appending to an array inside
    ``aggregate`` would copy it n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i < offset, x).otherwise(
                combine(get(acc, i - offset), x)
            ),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 0.5).cast("int")), array, scan_step
        )

    return bind_once(values, scan)


def cumulative_sums(values: Column, start: Column) -> Column:
    """Return the cumulative sums of an array, each offset by ``start``."""
    return transform(
        prefix_scan(values, operator.add), lambda prefix_sum: start + prefix_sum
    )
