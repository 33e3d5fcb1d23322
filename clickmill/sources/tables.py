"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnull, lit, when, xxhash64
from pyspark.sql.types import StructType

LABEL = "is_attributed"
CODE_COLUMNS = ("ip", "app", "device", "os", "channel")
CLICK_COLUMNS = (*CODE_COLUMNS, "click_time")
CLICK_KEY = ("split", "id")

CLICK_FIELDS_DDL = (
    "ip bigint, app int, device int, os int, channel int, click_time timestamp_ntz"
)

SCHEMAS = {
    "train_log": f"row_id bigint, {CLICK_FIELDS_DDL}, attributed_time timestamp_ntz, is_attributed int, chunk_no int",
    "test_log": f"click_id bigint, {CLICK_FIELDS_DDL}, chunk_no int",
    "log_lines": "path string, line_no bigint, line string",
    "oof_scores": "row_id bigint, path string, fold int, is_attributed int, is_attributed_oof double",
    "oof_test_scores": "click_id bigint, path string, is_attributed double",
    "submissions": "click_id bigint, path string, is_attributed double",
    "score_vectors": "path string, line_pos bigint, score double",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns in ``schema``, dropping any others added by partition discovery."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def normalize_clicks(log_df: DataFrame) -> DataFrame:
    """Normalize a training log (keyed by ``row_id``) or a test log (keyed by ``click_id``) to a common schema.

    ``split`` and ``id`` identify a click. ``log_no`` sorts training clicks before test clicks.
    ``attributed_time`` leaks the label, so it is dropped here before any feature can use it.
    """
    is_train = "row_id" in log_df.columns
    return log_df.select(
        lit("train" if is_train else "test").alias("split"),
        lit(0 if is_train else 1).alias("log_no"),
        col("row_id" if is_train else "click_id").alias("id"),
        col(LABEL) if LABEL in log_df.columns else lit(None).cast("int").alias(LABEL),
        *CLICK_COLUMNS,
        "chunk_no",
    )


def with_split(clicks: DataFrame) -> DataFrame:
    """Add a ``split`` column derived from ``log_no``."""
    return clicks.withColumn(
        "split", when(col("log_no") == 0, "train").otherwise("test")
    )


def union_logs(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union both logs so that features are computed over all traffic. Unlabelled clicks get a null label."""
    return normalize_clicks(train_df).unionByName(normalize_clicks(test_df))


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training log and the test log."""
    return read_table(spark, data_dir, "train_log"), read_table(
        spark, data_dir, "test_log"
    )


def read_combined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full training and test logs and return their union."""
    return union_logs(*read_logs(spark, data_dir))


def split_train_test(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split combined clicks into training and test sets, dropping the label from the test set."""
    return clicks.where(col("split") == "train"), clicks.where(
        col("split") == "test"
    ).drop(LABEL)


def content_digest(df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of ``df``, whose rows must be distinct."""
    # XXH64 skips nulls, so hash the null flags too to distinguish (null, 1) from (1, null).
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    n_rows, checksum = df.agg(count("*"), F.hex(bit_xor(row_hash))).first()
    return f"{n_rows}-{checksum}"
