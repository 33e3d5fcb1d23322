"""A directory of append-only tables, where each delivery writes only its own rows.

A delivery is first staged with the log's updated totals and published atomically. Its data is then moved into each
table as the partition ``<table>.parquet/delivery=<number>``. A run that fails before publishing leaves the tables
unchanged; if it fails afterwards, the next run completes the pending moves. As a result, each delivery is applied
exactly once, existing data is never rewritten, and any Parquet reader can use the tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clickmill.session import map_concurrently
from clickmill.sources.tables import read_parquet
from clickmill.sources.workspace import Workspace


class AppendLog:
    """Append-only tables in the workspace directory ``name``, one for each entry of ``schemas``.

    Attributes:
        data_dir: the directory containing the tables, usable as input to other jobs.
        totals: the cumulative counts recorded by all deliveries so far.
    """

    def __init__(self, workspace: Workspace, name: str, schemas: Mapping[str, str]):
        self._workspace = workspace
        self._name = name
        self._schemas = schemas
        self.data_dir = workspace.path(name)
        self.totals: Counter[str] = Counter()
        for table in schemas:
            workspace.make_folder(f"{name}/{table}.parquet")
        self._complete_latest()

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table. Later deliveries are not visible in the result."""
        return read_parquet(
            self._workspace.spark,
            f"{self.data_dir}/{table}.parquet",
            self._schemas[table],
        )

    def append(self, rows: Mapping[str, DataFrame], **counts: int) -> None:
        """Atomically append ``rows`` to their tables and add ``counts`` to the totals."""

        def write_delivery(path: str) -> None:
            def write_table(table: str) -> None:
                rows[table].select(
                    *StructType.fromDDL(self._schemas[table]).names
                ).write.parquet(f"{path}/{table}")

            map_concurrently(self._workspace.spark, write_table, rows)
            self._workspace.write_json(
                f"{path}/totals.json", self.totals + Counter(counts)
            )

        self._workspace.publish(f"{self._name}/deliveries", write_delivery)
        self._complete_latest()

    def _complete_latest(self) -> None:
        if path := self._workspace.latest(f"{self._name}/deliveries"):
            for table in self._schemas.keys() & self._workspace.children(
                f"{self._name}/deliveries/{basename(path)}"
            ):
                self._workspace.move_in(
                    f"{path}/{table}",
                    f"{self._name}/{table}.parquet/delivery={basename(path)}",
                )
            self.totals = Counter(self._workspace.read_json(f"{path}/totals.json"))
