"""Composite string keys, hash bucketing and deterministic random ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    log2,
    pmod,
    xxhash64,
)

MISSING_TEXT = "NA"


def key_text(*columns: str) -> Column:
    """Concatenate the columns into a ``_``-separated key, replacing nulls with ``NA``."""
    return concat_ws(
        "_",
        *(coalesce(col(name).cast("string"), lit(MISSING_TEXT)) for name in columns),
    )


def hash_bucket(text: Column, n_buckets: int) -> Column:
    """Hash a string to a bucket from 0 to ``n_buckets - 1``. The result is stable across runs."""
    hashed = xxhash64(text)
    # For powers of two, a bitmask gives the same bucket with less generated code, and Spark knows it is non-nullable.
    return (
        hashed.bitwiseAND(n_buckets - 1)
        if n_buckets.bit_count() == 1
        else pmod(hashed, lit(n_buckets))
    ).cast("int")


def random_sort_key(id_column: str, seed: int, draw: int = 0) -> Column:
    """Return a pseudorandom sort key that is unaffected by storage layout, partitioning and task retries.

    XXH64 is a bijection on 64-bit integers, so distinct ids never collide. Each ``draw`` gives an independent order.
    """
    return xxhash64(lit(seed), lit(draw), col(id_column).cast("long"))


def log2_bin(count: Column) -> Column:
    """Compute ``floor(log2(1 + count))``. The extra 0.5 guards against floating-point error at powers of two."""
    return floor(log2(count + 1.5)).cast("int")
