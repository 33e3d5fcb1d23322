"""Ingest CSV click files into append-only logs as they arrive, with exactly-once semantics.

Spark's file source monitors an inbox, into which complete files or folders are moved atomically. Each micro-batch
parses every file using its own header, assigns each data line a status and a position, and appends the lines to an
:class:`~clickmill.sources.append_log.AppendLog` together with their file paths. Files already recorded in the log are
skipped, which makes ingestion idempotent across restarts, replayed micro-batches and duplicate deliveries.

Each file is ingested once, and later files never modify existing rows. Files in the same micro-batch are ingested in
path order. Large files are read, numbered and written by multiple tasks.
"""

from __future__ import annotations

from functools import reduce
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickmill.operators.lookups import Lookup, attach_lookup
from clickmill.operators.ordering import with_position, with_running_totals
from clickmill.session import materialized, materialize_with_count, scratch_scope
from clickmill.sources.append_log import AppendLog
from clickmill.sources.click_files import PARSERS, parse_clicks
from clickmill.sources.tables import LABEL, SCHEMAS
from clickmill.sources.workspace import Workspace

_SOURCE_FIELDS_DDL = "path string, file_position bigint"
TABLE_SCHEMAS = {
    "train_log": f"{SCHEMAS['train_log']}, click_id bigint, {_SOURCE_FIELDS_DDL}",
    "test_log": f"{SCHEMAS['test_log']}, position bigint, {_SOURCE_FIELDS_DDL}",
    "quarantine": f"{SCHEMAS['test_log']}, {_SOURCE_FIELDS_DDL}, status string, line string",
    "files": "path string",
}
# A replayed file is a folder of part files. Its hex-encoded path is split into folder names of at most this many digits.
NAME_DIGITS = 200


class CsvIngestStream:
    """The ingestion stream ``streams/<name>`` of a workspace, which writes to the data folder ``<name>``.

    Each data line gets the first matching status: ``invalid``; ``train`` if it has a label; ``unidentified`` if it has
    no ``click_id``; ``repeat`` if an earlier test line has the same id; otherwise ``test``. Training and test lines go
    to their respective logs, one chunk per file. All other lines go to the ``quarantine`` table with their raw text.

    Attributes:
        inbox: the landing folder for incoming files.
        log: the append-only log that stores the output tables.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str = "delivered_logs",
        inbox: str | None = None,
    ):
        self._workspace = workspace
        self._folder = f"streams/{name}"
        self.inbox = inbox or workspace.make_folder(f"{self._folder}/inbox")
        self.log = AppendLog(workspace, name, TABLE_SCHEMAS)

    def start(self) -> StreamingQuery:
        """Start a query that monitors the inbox until stopped, resuming from the last checkpoint."""
        return self._writer().start()

    def catch_up(self) -> None:
        """Ingest all currently available files, then return."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def replay(self, lines_df: DataFrame, n_deliveries: int) -> None:
        """Stage ``(path, line_no, line)`` rows as files and ingest them in path order, in ``n_deliveries`` batches."""
        self.catch_up()
        paths_df, n_paths = materialize_with_count(
            self._untaken(lines_df.select("path").distinct())
        )
        if n_paths == 0:
            return
        hex_path = F.hex(col("path").cast("binary"))
        offsets = range(
            0, paths_df.agg(F.max(length(hex_path))).first()[0] or 1, NAME_DIGITS
        )
        name_cols = {
            f"name{offset}": concat(lit("x"), hex_path.substr(offset + 1, NAME_DIGITS))
            for offset in offsets
        }
        partition_cols = {
            "arrival": expr(f"position * {int(n_deliveries)} div {n_paths}"),
            **name_cols,
        }
        joined_df = attach_lookup(
            lines_df,
            with_position(paths_df, ["path"]).withColumns(partition_cols),
            ["path"],
            ["line_no"],
        )
        partitioned_df = joined_df.dropna(subset="arrival").repartitionByRange(
            "position", "line_no"
        )
        text_df = partitioned_df.sortWithinPartitions(
            *partition_cols, "line_no"
        ).select(*partition_cols, _escape_leading_bom(col("line")))

        staging_path = self._workspace.publish(
            f"{self._folder}/staging", text_df.write.partitionBy(*partition_cols).text
        )
        staging = Workspace(lines_df.sparkSession, staging_path)
        inbox = Workspace(lines_df.sparkSession, self.inbox)
        for arrival in sorted(
            int(name.partition("=")[2]) for name in staging.children(".") if "=" in name
        ):
            inbox.move_in(
                staging.path(f"arrival={arrival}"),
                f"{basename(staging_path)}-{arrival}",
            )
            self.catch_up()

    def lines(self) -> DataFrame:
        """Return all ingested data lines from both logs and the quarantine table."""
        train_df = self.log.read("train_log").withColumns(
            {"status": lit("train"), "position": col("row_id")}
        )
        tables = (
            train_df,
            self.log.read("test_log").withColumn("status", lit("test")),
            self.log.read("quarantine"),
        )
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tables,
        )
        return combined_df.select(
            "path", "file_position", "chunk_no", "status", "position", *PARSERS
        )

    def _writer(self) -> DataStreamWriter:
        # By default, a lone carriage return ends a line and files over a week older than the newest are skipped.
        reader = self._workspace.spark.readStream.options(
            lineSep="\n", maxFileAge="36500d", recursiveFileLookup=True
        )
        lines_df = reader.text(self.inbox).select(
            "_metadata.file_path", "_metadata.file_block_start", "value"
        )
        writer = lines_df.writeStream.option(
            "checkpointLocation", self._workspace.path(f"{self._folder}/checkpoint")
        )
        return writer.foreachBatch(lambda batch_df, _: self._take(batch_df))

    def _take(self, batch_df: DataFrame) -> None:
        with scratch_scope():
            # Materialize the line order within each block first, because Spark's row ids are nondeterministic.
            raw_df = materialized(_with_line_positions(batch_df))
            batch_files_df = raw_df.groupBy("path").agg(
                F.min("copy").alias("first_copy")
            )
            new_files_df, n_files = materialize_with_count(
                self._untaken(batch_files_df)
            )
            if n_files == 0:
                return
            lines_df = Lookup.prepare(raw_df, new_files_df, ["path"], n_files).attach(
                raw_df, ["line_no"]
            )
            parsed_df = materialized(
                parse_clicks(lines_df.where(col("copy") == col("first_copy")))
            )
            numbered_df = materialized(
                self._numbered(materialized(self._with_status(parsed_df)))
            )

            is_train = col("status") == "train"
            is_test = col("status") == "test"
            train_cols = {
                "row_id": col("position"),
                "attributed_time": lit(None).cast("timestamp_ntz"),
            }
            tables = {
                "train_log": numbered_df.where(is_train).withColumns(train_cols),
                "test_log": numbered_df.where(is_test),
                "quarantine": numbered_df.where(~is_train & ~is_test),
                "files": new_files_df,
            }
            conditions = {
                "train": is_train,
                "test": is_test,
                "chunks": col("file_position") == 0,
            }
            counts = numbered_df.agg(
                *(count_if(cond).alias(name) for name, cond in conditions.items())
            ).first()
            self.log.append(tables, **counts.asDict())

    def _untaken(self, files_df: DataFrame) -> DataFrame:
        return files_df.join(self.log.read("files"), "path", "left_anti")

    def _with_status(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``status``. Ids are deduplicated to their first line before any join, so duplicates cause no skew."""
        candidates_df = parsed_df.where(isnull(LABEL) & isnotnull("click_id"))
        first_lines_df = candidates_df.groupBy("click_id").agg(
            F.min(struct("path", "line_no")).alias("first")
        )
        # Ids mostly increase between deliveries, so a range filter lets the scan skip most of the log.
        in_range = col("click_id").between(
            *candidates_df.agg(F.min("click_id"), F.max("click_id")).first()
        )
        new_ids_df = first_lines_df.join(
            self.log.read("test_log").where(in_range), "click_id", "left_anti"
        )
        status = (
            when(~col("valid"), "invalid")
            .when(isnotnull(LABEL), "train")
            .when(isnull("click_id"), "unidentified")
            .otherwise(coalesce("status", lit("repeat")))
        )
        joined_df = parsed_df.join(
            new_ids_df.select("first.*", lit("test").alias("status")),
            ["path", "line_no"],
            "left",
        )
        return joined_df.withColumns(
            {"status": status, "line": when(~status.isin("train", "test"), col("line"))}
        )

    def _numbered(self, classified_df: DataFrame) -> DataFrame:
        """Add ``position``, ``file_position`` and ``chunk_no``, continuing from the log's totals."""
        totals = self.log.totals
        splits = ("train", "test")
        increments = {"lines": lit(1)} | {
            split: (col("status") == split).cast("int") for split in splits
        }
        cumulative_df = with_running_totals(
            classified_df, increments, ["path", "line_no"]
        )
        line_counts_df = materialized(classified_df.groupBy("path").count())
        file_offsets = with_running_totals(
            line_counts_df, {"chunks": lit(1), "file": col("count")}, ["path"]
        )
        file_offsets = Lookup.prepare(
            classified_df,
            file_offsets.select("path", "chunks_before", "file_before"),
            ["path"],
        )
        positions = (
            when(col("status") == split, col(f"{split}_before") + totals[split])
            for split in splits
        )
        return file_offsets.attach(cumulative_df, ["line_no"]).withColumns(
            {
                "position": coalesce(*positions),
                "file_position": col("lines_before") - col("file_before"),
                "chunk_no": (col("chunks_before") + totals["chunks"]).cast("int"),
            }
        )


def _with_line_positions(batch_df: DataFrame) -> DataFrame:
    """Return each ``line`` with its logical file ``path``, its physical location ``copy`` and a sortable ``line_no``."""
    hex_segments = regexp_extract_all("file_path", lit(r"/name\d+=x([0-9A-F]*)"))
    is_replayed = size(hex_segments) > 0
    part_no = when(
        is_replayed, regexp_extract("file_path", r"/part-(\d+)[^/]*$", 1).cast("long")
    ).otherwise(0)
    sort_key = struct(
        part_no.alias("part"),
        col("file_block_start"),
        monotonically_increasing_id().alias("row"),
    )
    return batch_df.select(
        when(is_replayed, unhex(array_join(hex_segments, "")).cast("string")).otherwise(
            col("file_path")
        ),
        when(is_replayed, regexp_replace("file_path", "/[^/]*$", "")).otherwise(
            col("file_path")
        ),
        sort_key,
        "value",
    ).toDF("path", "copy", "line_no", "line")


def _escape_leading_bom(line: Column) -> Column:
    """Replace embedded newlines and put an empty line before a leading BOM, which readers strip at the start of a file."""
    sanitized = replace(
        coalesce(line, lit("")), lit("\n"), lit("\N{REPLACEMENT CHARACTER}")
    )
    return when(
        sanitized.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"),
        concat(lit("\n"), sanitized),
    ).otherwise(sanitized)
