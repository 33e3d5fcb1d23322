"""Join lookup tables with a broadcast join when they are known to be small, and a salted join otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, when, xxhash64
from pyspark.sql.types import BooleanType, NumericType

from clickmill.operators.slicing import slice_groups
from clickmill.session import materialize_with_count, stored_bytes

BROADCAST_SETTING = "spark.clickmill.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
# A row count does not bound the size of string or array columns, so tables with them must also meet a byte limit.
BROADCAST_BYTES_SETTING = "spark.clickmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_SALT = "_salt"


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, and its join strategy.

    ``is_hot`` is ``None`` if the table can be broadcast. Otherwise it is a predicate matching the hot keys
    that would skew a shuffle join.
    """

    table: DataFrame
    keys: tuple[str, ...]
    is_hot: Column | None

    @classmethod
    def prepare(
        cls,
        rows: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        max_keys: int | None = None,
    ) -> Lookup:
        """Choose the strategy for joining ``table`` to ``rows``.

        The table is materialized and counted unless the upper bound ``max_keys`` shows it can be broadcast.
        """
        if max_keys is None or not can_broadcast(table, max_keys):
            table, max_keys = materialize_with_count(table)
        return cls(
            table,
            tuple(keys),
            (
                None
                if can_broadcast(table, max_keys)
                else slice_groups(rows, keys, ()).is_split()
            ),
        )

    def attach(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Left-join the lookup table to ``rows``; unmatched rows get nulls.

        In the shuffle join, rows with a hot key are salted with a hash of their ``spread_by`` columns and get
        their values from a broadcast of only the hot keys. Slicing bounds the number of hot keys.
        """
        if self.is_hot is None:
            return null_safe_join(rows, broadcast(self.table), self.keys)
        hot_aliases = {
            name: f"_hot_{name}" for name in self.table.columns if name not in self.keys
        }
        salted_df = rows.withColumn(
            _SALT, when(self.is_hot, xxhash64(*spread_by)).otherwise(0)
        )
        salted_lookup = self.table.withColumn(_SALT, self.is_hot.cast("long"))
        hot_lookup = self.table.where(self.is_hot).withColumnsRenamed(hot_aliases)
        joined_df = null_safe_join(
            null_safe_join(salted_df, salted_lookup, [*self.keys, _SALT]),
            broadcast(hot_lookup),
            self.keys,
        )
        values = {name: coalesce(alias, name) for name, alias in hot_aliases.items()}
        return joined_df.withColumns(values).drop(_SALT, *hot_aliases.values())


def attach_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a table with one row per key to ``rows``. ``spread_by`` identifies a row and is used to salt hot keys."""
    return Lookup.prepare(rows, table, keys).attach(rows, spread_by)


def can_broadcast(table: DataFrame, n_rows: int) -> bool:
    """Return whether a table of at most ``n_rows`` rows is within the broadcast limits."""
    conf = table.sparkSession.conf
    if n_rows > int(conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS))):
        return False
    if all(
        isinstance(field.dataType, NumericType | BooleanType) for field in table.schema
    ):
        return True
    return stored_bytes(table) <= int(
        conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
