"""Dense, order-preserving ordinal encoding for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from clickmill.operators.lookups import Lookup
from clickmill.operators.ordering import with_position
from clickmill.operators.slicing import slice_groups
from clickmill.session import materialized


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encode each value as its position among the sorted distinct values of its column.

    Unlike ``StringIndexer``, numeric values sort numerically and the dictionary remains a distributed DataFrame.
    """

    codes: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> OrdinalEncoder:
        """Fit the dictionaries for all columns in a single scan."""
        values = materialized(
            df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
        )
        cardinalities = (
            values.agg(
                *(count_if(col("column_name") == name).alias(name) for name in columns)
            )
            .first()
            .asDict()
        )
        slices = slice_groups(
            values, ["column_name"], ["value"], sum(cardinalities.values())
        )
        return cls(
            materialized(
                with_position(values, ["value"], ["column_name"], slices=slices)
            ),
            cardinalities,
        )

    def attach(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add ``<column>_code`` for each fitted column. Null and unseen values get a null code."""
        encoded_df = df
        for column, cardinality in self.sizes.items():
            dictionary = self.codes.where(col("column_name") == column).select(
                col("value").cast(df.schema[column].dataType).alias(column),
                col("position").cast("int").alias(f"{column}_code"),
            )
            encoded_df = Lookup.prepare(df, dictionary, [column], cardinality).attach(
                encoded_df, spread_by
            )
        return encoded_df
