"""Downcast integer columns to the narrowest type that holds their values without overflow."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def profile_integer_types(df: DataFrame) -> DataFrame:
    """Return one row per integer column with its min, max and ``narrowest_type``, computed in a single pass."""

    def profile_column(column: str) -> Column:
        min_value = F.min(column).cast("long")
        max_value = F.max(column).cast("long")
        candidate_types = (
            when(
                isnull(min_value)
                | (
                    (min_value >= -(2 ** (bits - 1)))
                    & (max_value <= 2 ** (bits - 1) - 1)
                ),
                dtype,
            )
            for dtype, bits in INTEGER_BITS.items()
        )
        return struct(
            lit(column).alias("column_name"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            coalesce(*candidate_types).alias("narrowest_type"),
        )

    profiles = [
        profile_column(column) for column, dtype in df.dtypes if dtype in INTEGER_BITS
    ]
    if not profiles:
        raise ValueError("the table has no whole-number column")
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def narrowed(df: DataFrame) -> DataFrame:
    """Downcast every integer column to its narrowest type."""
    profiles = profile_integer_types(df).collect()
    return df.withColumns(
        {
            row.column_name: col(row.column_name).cast(row.narrowest_type)
            for row in profiles
        }
    )


def widen_overflowing_types(
    df: DataFrame, target_types: Mapping[str, str]
) -> dict[str, str]:
    """Return ``target_types`` with each integer type that would overflow widened to ``int`` or, if needed, ``bigint``."""
    dtypes = dict(df.dtypes)
    if invalid_cols := [
        name
        for name, dtype in target_types.items()
        if dtype in INTEGER_BITS and dtypes.get(name) not in INTEGER_BITS
    ]:
        raise ValueError(
            f"these are not whole-number columns of the table: {invalid_cols}"
        )
    safe_types = dict(target_types)
    for column, _, _, narrowest_type in profile_integer_types(df).collect():
        if INTEGER_BITS[narrowest_type] > INTEGER_BITS.get(
            target_types.get(column), 64
        ):
            safe_types[column] = max(narrowest_type, "int", key=INTEGER_BITS.get)
    return safe_types
