"""Parse and ingest raw CSV click files, represented as ``(path, line_no, line)`` rows.

Each file has its own header and column order, and some lines are malformed. Spark's CSV reader applies
one schema by position to all files, so this module parses each line against its own file's header instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from clickmill.operators.lookups import Lookup, attach_lookup
from clickmill.operators.ordering import with_position, with_running_totals
from clickmill.operators.slicing import slice_groups
from clickmill.session import materialized, materialize_with_count
from clickmill.sources.tables import CLICK_COLUMNS, LABEL
from clickmill.sources.workspace import Workspace

MAX_ID = 2**32 - 1
MAX_CODE = 2**16 - 1
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def _parse_unsigned_int(text: Column, max_value: int) -> Column:
    number = text.try_cast("long")
    return when(text.rlike(r"\A[0-9]+\z") & (number <= max_value), number)


def _parse_id(text: Column) -> Column:
    return _parse_unsigned_int(text, MAX_ID)


def _code(text: Column) -> Column:
    return _parse_unsigned_int(text, MAX_CODE).cast("int")


def _parse_timestamp(text: Column) -> Column:
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _parse_label(text: Column) -> Column:
    return when(text == "0", 0).when(text == "1", 1)


# Each parser returns null for text that is invalid for its column.
PARSERS = {
    "click_id": _parse_id,
    "ip": _parse_id,
    "app": _code,
    "device": _code,
    "os": _code,
    "channel": _code,
    "click_time": _parse_timestamp,
    "is_attributed": _parse_label,
}
REQUIRED_COLUMNS = ("ip", "app", "click_time")
NULLABLE_COLUMNS = ("device", "os", "channel")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files as ``(path, line_no, line)``, numbering each file's lines from 1.

    Large files are read as multiple blocks in parallel. The order within each block is materialized before use,
    because ``monotonically_increasing_id`` is nondeterministic.
    """
    raw_df = spark.read.text(folder).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    numbered_df = with_position(materialized(raw_df), ["block", "place"], ["path"])
    return numbered_df.select("path", (col("position") + 1).alias("line_no"), "line")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, the line stripped of any byte-order mark and trailing carriage return, and drop empty lines."""
    return lines.withColumn(
        "text", regexp_replace("line", r"\A\x{FEFF}|\r\z", "")
    ).where(col("text") != "")


def parse_clicks(lines: DataFrame) -> DataFrame:
    """Parse each data line using its file's header, returning ``valid``, typed values (null if invalid) and ``line``."""
    cleaned_df = clean_lines(lines)
    header_fields = split("header", ",")
    headers_df = (
        cleaned_df.groupBy("path")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("text", "line_no").alias("header"),
        )
        .select(
            "path",
            "header_no",
            size(header_fields).alias("width"),
            *(
                (array_position(header_fields, column) - 1)
                .cast("int")
                .alias(f"{column}_at")
                for column in PARSERS
            ),
        )
    )
    data_df = attach_lookup(cleaned_df, headers_df, ["path"], ["line_no"]).where(
        col("line_no") > col("header_no")
    )
    parsed_df = (
        data_df.withColumn("fields", split("text", ","))
        .withColumns(
            {f"{column}_text": get("fields", col(f"{column}_at")) for column in PARSERS}
        )
        .withColumns(
            {column: parse(col(f"{column}_text")) for column, parse in PARSERS.items()}
        )
    )

    is_valid = size("fields") == col("width")
    for column in PARSERS:
        is_field_valid = col(column).isNotNull()
        if column not in REQUIRED_COLUMNS:
            is_field_valid = is_field_valid | (col(f"{column}_at") < 0)
        if column in NULLABLE_COLUMNS:
            is_field_valid = is_field_valid | col(f"{column}_text").eqNullSafe("")
        is_valid = is_valid & is_field_valid
    value_columns = (
        when(col("valid"), col(column)).alias(column) for column in PARSERS
    )
    return parsed_df.withColumn("valid", is_valid).select(
        "path", "line_no", "valid", *value_columns, "line"
    )


def ingest(workspace: Workspace, name: str, lines: DataFrame) -> DataFrame:
    """Append new lines to a click table and its quarantine, and return the full contents of both.

    Each run publishes one batch with the partitions ``table=clicks`` and ``table=quarantine``; only the
    latter keeps the raw text. Lines already ingested in an earlier batch are skipped.
    """
    parsed_df = parse_clicks(lines).withColumn("line", when(~col("valid"), col("line")))

    def read_published() -> DataFrame:
        return read_batches(
            workspace.spark, list(workspace.published(name)), parsed_df.schema
        )

    new_df = (
        parsed_df.join(read_published(), ["path", "line_no"], "left_anti")
        if workspace.latest(name)
        else parsed_df
    )
    batch_df = new_df.withColumn(
        "table", when(col("valid"), "clicks").otherwise("quarantine")
    )
    workspace.publish(name, batch_df.write.partitionBy("table").parquet)
    return read_published()


def read_batches(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read both valid and quarantined rows from batches published by :func:`ingest`."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def split_into_logs(
    clicks: DataFrame, chunk_rows: int, train_log: DataFrame, test_log: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the valid rows of newly parsed ``clicks`` into new training rows, new test rows and rejected rows.

    Labelled lines are numbered in source order after the training log's last id. Lines with only a
    ``click_id`` go to the test log. Both start new chunks of ``chunk_rows``, so existing ids and chunks are unchanged.
    A line is rejected, with a ``reason``, if it has neither a label nor an id, or if it duplicates an earlier
    ``click_id``, since a submission has one score per id.
    """

    def get_next_id(log: DataFrame, column: str) -> int:
        return log.agg(coalesce(F.max(column) + 1, lit(0))).first()[0]

    def build_chunk_no(log: DataFrame) -> Column:
        return expr(
            f"int({get_next_id(log, 'chunk_no')} + position div {int(chunk_rows)})"
        ).alias("chunk_no")

    valid_df = clicks.where("valid")
    line_key = ["path", "line_no"]
    train_df = with_position(valid_df.dropna(subset=LABEL), line_key).select(
        (get_next_id(train_log, "row_id") + col("position")).alias("row_id"),
        *CLICK_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("attributed_time"),
        LABEL,
        build_chunk_no(train_log),
    )
    unlabelled_df = valid_df.where(isnull(LABEL))
    deduplicated_df = materialized(
        unlabelled_df.dropna(subset="click_id")
        .groupBy("click_id")
        .agg(F.min(struct(*line_key, *CLICK_COLUMNS)).alias("first"))
        .select("click_id", "first.*")
        .join(test_log, "click_id", "left_anti")
    )
    test_df = with_position(deduplicated_df, ["click_id"]).select(
        "click_id", *CLICK_COLUMNS, build_chunk_no(test_log)
    )
    reason = (
        when(isnull("click_id"), "no label or id")
        .otherwise("repeated click_id")
        .alias("reason")
    )
    rejected_df = unlabelled_df.join(deduplicated_df, line_key, "left_anti")
    return (
        train_df,
        test_df,
        rejected_df.select(*line_key, "click_id", *CLICK_COLUMNS, reason),
    )


def number_data_lines(lines: DataFrame) -> DataFrame:
    """Number data lines within each file (``file_position``) and across all files in path order (``position``)."""
    cleaned_df, n_lines = materialize_with_count(
        clean_lines(lines).select("path", "line_no")
    )
    files_df, n_files = materialize_with_count(
        cleaned_df.groupBy("path").agg((count("*") - 1).alias("lines"))
    )
    file_slices = slice_groups(files_df, (), ["path"], n_files)
    offsets_df = with_running_totals(
        files_df, {"lines": col("lines")}, ["path"], slices=file_slices
    )

    line_slices = slice_groups(cleaned_df, ["path"], ["line_no"], n_lines)
    data_df = with_position(
        cleaned_df, ["line_no"], ["path"], "place", line_slices
    ).where(col("place") > 0)
    offset_lookup = Lookup.prepare(
        cleaned_df, offsets_df.select("path", "lines_before"), ["path"], n_files
    )
    return offset_lookup.attach(data_df, ["line_no"]).select(
        "path",
        "line_no",
        (col("place") - 1).alias("file_position"),
        (col("lines_before") + col("place") - 1).alias("position"),
    )
