"""Read and write model score files, stored as tables with a ``path`` column or as folders of CSV files.

Each model produces two files: ``oof/MODEL_oof.csv`` with out-of-fold scores for training clicks and
``oof_test/MODEL_oof_test.csv`` with scores for test clicks. Files may contain exact duplicate rows,
which the readers here count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substr,
    substring,
    url_decode,
    url_encode,
    when,
)

from clickmill.session import map_concurrently, create_small_df
from clickmill.sources.csv_tables import read_csv, save_csv, to_submission
from clickmill.sources.tables import LABEL, split_train_test
from clickmill.sources.workspace import Workspace

OOF_SCORE = f"{LABEL}_oof"


@dataclass(frozen=True)
class ScoreFolderLayout:
    """File and column naming conventions for one of the two score folders."""

    name: str
    split: str
    id_column: str
    score_column: str

    def file_of(self, model: str) -> str:
        return f"{self.name}/{model}_{self.name}.csv"

    def model_of(self, path: Column) -> Column:
        """Extract the model name from ``path``, or return null if the path does not match this layout."""
        prefix = f"{self.name}/"
        suffix = f"_{self.name}.csv"
        length = F.length(path) - len(prefix + suffix)
        is_match = (
            path.startswith(prefix)
            & path.endswith(suffix)
            & (octet_length(path) > len(prefix + suffix))
        )
        return when(is_match, substring(path, len(prefix) + 1, length))

    def in_long_form(self, df: DataFrame) -> DataFrame:
        """Return ``(model, path, split, id, score)`` plus the file's label, if any. Duplicate rows are kept."""
        has_label = LABEL != self.score_column and LABEL in df.columns
        return df.select(
            self.model_of(col("path")).alias("model"),
            "path",
            lit(self.split).alias("split"),
            col(self.id_column).cast("long").alias("id"),
            col(self.score_column).cast("double").alias("score"),
            (col(LABEL) if has_label else lit(None)).cast("int").alias(LABEL),
        )


OOF = ScoreFolderLayout("oof", "train", "row_id", OOF_SCORE)
OOF_TEST = ScoreFolderLayout("oof_test", "test", "click_id", LABEL)


def union_model_scores(oof: DataFrame, oof_test: DataFrame) -> DataFrame:
    """Union the out-of-fold and test scores into one long-format table."""
    return OOF.in_long_form(oof).unionByName(OOF_TEST.in_long_form(oof_test))


def model_inventory(scores: DataFrame) -> DataFrame:
    """Return one row per model in long-format ``scores``: ``paired`` if it has both files, else its ``lone_path``."""
    files_df = scores.select("path", "split").distinct()
    model = when(col("split") == OOF.split, OOF.model_of(col("path"))).otherwise(
        OOF_TEST.model_of(col("path"))
    )
    is_paired = count("*") == 2
    lone_path = when(~is_paired, F.max("path"))
    inventory = files_df.groupBy(model.alias("model")).agg(
        is_paired.alias("paired"), lone_path.alias("lone_path")
    )
    return inventory.dropna(subset="model")


def submission_scores(submissions: DataFrame, path: str) -> DataFrame:
    """Return ``(click_id, score)`` for one submission file, deduplicated by id."""
    return (
        submissions.where(col("path") == path)
        .groupBy("click_id")
        .agg(F.max(LABEL).alias("score"))
    )


def save_model_scores(
    workspace: Workspace, model: str, scored_df: DataFrame, decimals: int | None = None
) -> None:
    """Publish a model's matching out-of-fold and test score files from ``(split, id, label, score)`` rows."""
    oof = split_train_test(scored_df)[0].select(
        col("id").alias("row_id"), LABEL, col("score").alias(OOF_SCORE)
    )
    save_csv(workspace, OOF.file_of(model), oof, decimals=decimals)
    save_csv(
        workspace, OOF_TEST.file_of(model), to_submission(scored_df), decimals=decimals
    )


def read_model_scores(workspace: Workspace, models: Sequence[str]) -> DataFrame:
    """Read the files that :func:`save_model_scores` published for ``models`` into one long-format table."""
    schemas = {
        OOF: f"row_id bigint, {LABEL} int, {OOF_SCORE} double",
        OOF_TEST: f"click_id bigint, {LABEL} double",
    }

    def read_scores(layout: ScoreFolderLayout, model: str) -> DataFrame:
        df = read_csv(
            workspace.spark, workspace.require(layout.file_of(model)), schemas[layout]
        )
        return layout.in_long_form(df.withColumn("path", lit(layout.file_of(model))))

    return reduce(
        DataFrame.union,
        (read_scores(layout, model) for layout in schemas for model in models),
    )


def export_score_folders(
    workspace: Workspace, name: str, oof: DataFrame, oof_test: DataFrame
) -> Workspace:
    """Write both score tables as CSV, partitioned by ``path``, and return the workspace containing both folders.

    Each file becomes a ``file=<name>`` partition of part files, so it can be written by multiple tasks. Names are
    URL-encoded because a model name may contain any character.
    """

    def write_folder(root: str, layout: ScoreFolderLayout, df: DataFrame) -> None:
        folder_df = df.where(col("path").startswith(f"{layout.name}/"))
        output_df = folder_df.withColumn(
            "file", url_encode(substr("path", lit(len(layout.name) + 2)))
        ).drop("path")
        output_df.write.partitionBy("file").csv(f"{root}/{layout.name}", header=True)

    def write_folders(root: str) -> None:
        map_concurrently(
            workspace.spark,
            lambda args: write_folder(root, *args),
            [(OOF, oof), (OOF_TEST, oof_test)],
        )

    return Workspace(workspace.spark, workspace.publish(name, write_folders))


def scan_score_folder(workspace: Workspace, layout: ScoreFolderLayout) -> DataFrame:
    """Read every CSV file in a score folder with schema inference, adding each row's source ``path``.

    All files must have the same columns. They may be plain files, tables published by
    :func:`save_model_scores`, or the ``file=<name>`` partitions written by :func:`export_score_folders`.
    """
    names = [
        f"{layout.name}/{child}"
        for child in workspace.children(layout.name)
        if child.endswith(".csv")
    ]
    paths = [path for name in names if (path := workspace.readable(name))]
    if not paths:
        return create_small_df(
            workspace.spark,
            [],
            f"{layout.id_column} bigint, {layout.score_column} double, path string",
        )
    df = workspace.spark.read.csv(
        paths,
        header=True,
        inferSchema=True,
        enforceSchema=False,
        recursiveFileLookup=True,
    )

    encoded_name = regexp_extract(
        "_metadata.file_path", rf".*/{layout.name}/([^/]+\.csv)(?:/|\z)", 1
    )
    decoded_name = _percent_decode(encoded_name)
    exported_name = url_decode(
        _percent_decode(substr(decoded_name, lit(len("file=") + 1)))
    )
    name = when(decoded_name.startswith("file="), exported_name).otherwise(decoded_name)
    return df.withColumn("path", concat(lit(f"{layout.name}/"), name))


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
