"""Pass a caller's columns through an operator without column name collisions.

An operator packs each input row into one struct, adds its own working columns alongside it, and unpacks the struct
at the end. A pass-through column can therefore collide only with a result column, which replaces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, make_valid_utf8

_ROW = "_row"


def packed(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each row into a single struct column and add ``extra_columns`` alongside it."""
    return df.select(
        F.struct("*").alias(_ROW),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def packed_column(name: str) -> Column:
    """Return the field ``name`` of the packed row."""
    return col(_ROW).getField(name)


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the caller's columns, followed by ``result_columns``."""
    passthrough_columns = [
        name
        for name in df.schema[_ROW].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(packed_column(name).alias(name) for name in passthrough_columns),
        *result_columns,
    )


def expand_struct(struct: Column) -> Column:
    """Select a struct's fields. Unlike with ``struct.*``, a later filter cannot make Spark compute it twice."""
    return inline(array(struct))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as columns."""
    expanded = df.select(F.struct("*").alias(_ROW), expand_struct(struct))
    return unpack_rows(expanded, *expanded.columns[1:])


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))
