"""Read and write CSV tables with a header: click tables, submissions and out-of-fold files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit
from pyspark.sql.types import DoubleType, StructType

from clickmill.sources.tables import LABEL
from clickmill.sources.workspace import Workspace

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def format_decimals(value: Column, decimals: int) -> Column:
    """Format ``value`` with exactly ``decimals`` places, rounding half to even and avoiding scientific notation."""
    return call_function("format_number", value, lit("0." + "0" * decimals))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header or type mismatch."""
    return spark.read.schema(schema).csv(
        path, header=True, enforceSchema=False, mode="FAILFAST"
    )


def save_csv(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    *,
    decimals: int | None = None,
    gzip: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish ``df`` as a directory of CSV part files and return the data read back from them.

    ``decimals`` applies to every double column; without it they keep their full precision.
    ``partition_by`` writes a separate partition directory for each value of those columns.
    """
    output_df = df
    if decimals is not None:
        double_columns = [
            field.name for field in df.schema if isinstance(field.dataType, DoubleType)
        ]
        output_df = df.withColumns(
            {
                column: format_decimals(col(column), decimals)
                for column in double_columns
            }
        )
    writer = output_df.write.options(
        header=True,
        timestampNTZFormat=TIME_FORMAT,
        compression="gzip" if gzip else "none",
    )
    path = workspace.publish(
        name, (writer.partitionBy(*partition_by) if partition_by else writer).csv
    )
    return read_csv(workspace.spark, path, df.schema).select(*df.columns)


def save_submission(
    workspace: Workspace,
    name: str,
    scores: DataFrame,
    *,
    decimals: int | None = None,
    gzip: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Publish ``click_id,is_attributed`` under ``submissions/<name>`` and return it as read back.

    ``single_file`` is for recipients that insist on one file in ``click_id`` order. One task has to
    write that file, so it is off unless asked for.
    """
    scores = scores.select("click_id", LABEL)
    if single_file:
        scores = scores.repartition(1).sortWithinPartitions("click_id")
    return save_csv(
        workspace, f"submissions/{name}", scores, decimals=decimals, gzip=gzip
    )


def to_submission(scored_df: DataFrame) -> DataFrame:
    """Select the test rows of a ``(split, id, score)`` table and rename the columns to the submission schema."""
    return scored_df.where(col("split") == "test").select(
        col("id").alias("click_id"), col("score").alias(LABEL)
    )
