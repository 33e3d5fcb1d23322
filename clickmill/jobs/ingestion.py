"""Batch and streaming ingestion jobs for raw click files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.jobs import job
from clickmill.sources.append_log import AppendLog
from clickmill.sources.click_files import (
    split_into_logs,
    ingest,
    number_data_lines,
    read_batches,
    read_lines,
)
from clickmill.sources.tables import (
    CLICK_FIELDS_DDL,
    SCHEMAS,
    read_logs,
    read_combined_logs,
    read_table,
)
from clickmill.sources.workspace import Workspace
from clickmill.streaming.deliveries import CsvIngestStream

IMPORTED_TABLES = {
    "train_log": SCHEMAS["train_log"],
    "test_log": SCHEMAS["test_log"],
    "set_aside": f"path string, line_no bigint, click_id bigint, {CLICK_FIELDS_DDL}, reason string",
}


@job
def ingest_click_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse CSV click files into a typed table using each file's header, and quarantine malformed lines.

    Reads from the ``log_lines`` table, or from the files in ``csv_dir``. Returns one row per line, with
    null values for lines that are not ``valid``. Reruns append only new lines.
    """
    return ingest(
        Workspace(spark, out_dir), "ingested", _read_raw_lines(spark, data_dir, csv_dir)
    ).drop("line")


@job
def import_click_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    chunk_rows: int = 10_000_000,
) -> DataFrame:
    """Load CSV click files into the ``train_log`` and ``test_log`` tables used by downstream jobs.

    Reports the directory to pass to those jobs as ``data_dir``, and returns both logs read back from it. Reruns append
    only new lines, with new IDs and new chunks, and never modify existing files. Valid lines that match neither
    log are written to the ``set_aside`` table in the same directory and counted in the report.
    """
    workspace = Workspace(spark, out_dir)
    clicks = ingest_click_files(spark, data_dir, workspace.root, csv_dir)
    log = AppendLog(workspace, "logs", IMPORTED_TABLES)
    new_batches = list(workspace.published("ingested"))[::-1][log.totals["batches"] :]
    incremental_dfs = split_into_logs(
        read_batches(spark, new_batches, clicks.schema),
        chunk_rows,
        *read_logs(spark, log.data_dir),
    )
    log.append(
        dict(zip(IMPORTED_TABLES, incremental_dfs, strict=True)),
        batches=len(new_batches),
    )
    set_aside_counts = log.read("set_aside").groupBy("reason").count()
    workspace.report(
        "import_click_logs",
        data_dir=log.data_dir,
        set_aside=dict(set_aside_counts.collect()),
    )
    return read_combined_logs(spark, log.data_dir).drop("log_no")


@job
def stream_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Stream CSV click files into append-only training and test logs, parsing each file using its own header.

    Processes the files available in ``csv_dir``. If it is not set, the ``log_lines`` table is replayed as files in
    ``deliveries`` batches. Reruns with the same ``out_dir`` process only new files.

    Reports the directory to pass to other jobs as ``data_dir``. Returns every data line read back from the output: its
    position in the file, the file's chunk, its status, its log position (``train`` and ``test`` only) and its typed values.
    """
    workspace = Workspace(spark, out_dir)
    stream = CsvIngestStream(workspace, inbox=csv_dir)
    if csv_dir:
        stream.catch_up()
    else:
        stream.replay(read_table(spark, data_dir, "log_lines"), deliveries)
    workspace.report(
        "stream_csv_deliveries", data_dir=stream.log.data_dir, **stream.log.totals
    )
    return stream.lines()


@job
def number_file_rows(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Assign per-file and global row numbers to every data line to record source order."""
    return number_data_lines(_read_raw_lines(spark, data_dir, csv_dir))


def _read_raw_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    return (
        read_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "log_lines")
    )
