"""Jobs that write, pair and align score files. Lines delivered more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, url_encode

from clickmill.jobs import job
from clickmill.operators.ensembles import align_by_position
from clickmill.operators.lookups import attach_lookup
from clickmill.session import map_concurrently, materialized
from clickmill.sources.csv_tables import save_csv, save_submission
from clickmill.sources.score_files import (
    OOF,
    OOF_SCORE,
    OOF_TEST,
    export_score_folders,
    model_inventory,
    union_model_scores,
    scan_score_folder,
    submission_scores,
)
from clickmill.sources.tables import CLICK_COLUMNS, CLICK_KEY, LABEL, read_table
from clickmill.sources.workspace import Workspace


@job
def write_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    submission: str = "output/online.csv",
    single_file: bool = False,
) -> DataFrame:
    """Write test click scores at full precision (gzipped), 9 decimals and 3 decimals, and read all three back."""
    workspace = Workspace(spark, out_dir)
    scores = materialized(
        _read_scored_test_log(spark, data_dir, submission).select("click_id", LABEL)
    )
    format_options = {
        "score_full": {"gzip": True},
        "score_9": {"decimals": 9},
        "score_3": {"decimals": 3},
    }

    def write_format(name: str) -> DataFrame:
        written_df = save_submission(
            workspace, name, scores, single_file=single_file, **format_options[name]
        )
        return written_df.withColumnRenamed(LABEL, name)

    score_full_df, score_9_df, score_3_df = map_concurrently(
        spark, write_format, format_options
    )
    return score_full_df.join(score_9_df, "click_id").join(score_3_df, "click_id")


@job
def write_scored_clicks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    submission: str = "output/trees_b.csv",
) -> DataFrame:
    """Write every test click with its attributes and its score to 3 decimals, and read the table back."""
    scored_df = _read_scored_test_log(spark, data_dir, submission).select(
        "click_id", *CLICK_COLUMNS, LABEL
    )
    return save_csv(Workspace(spark, out_dir), "scored_clicks", scored_df, decimals=3)


@job
def write_oof_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, model: str = "net"
) -> DataFrame:
    """Join training labels to a model's out-of-fold scores on ``row_id`` and write them as input for stacking."""
    score_lines = read_table(spark, data_dir, "oof_scores").where(
        col("path") == OOF.file_of(model)
    )
    scores = score_lines.groupBy("row_id").agg(F.max(OOF_SCORE).alias(OOF_SCORE))
    labelled_df = (
        read_table(spark, data_dir, "train_log")
        .select("row_id", LABEL)
        .join(scores, "row_id")
    )
    return save_csv(Workspace(spark, out_dir), OOF.file_of(model), labelled_df)


@job
def pair_prediction_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Pair out-of-fold and test score files by model name and load the pairs as one long-format table.

    Reads the ``oof`` and ``oof_test`` directories from ``csv_dir`` if set, otherwise from an export of the
    two score tables. Unpaired files are listed in ``reports/unpaired_files``.
    """
    workspace = Workspace(spark, out_dir)
    if csv_dir:
        source_workspace = Workspace(spark, csv_dir)
    else:
        tables = read_table(spark, data_dir, "oof_scores"), read_table(
            spark, data_dir, "oof_test_scores"
        )
        source_workspace = export_score_folders(workspace, "score_files", *tables)
    scores = union_model_scores(
        *map_concurrently(
            spark,
            lambda folder: scan_score_folder(source_workspace, folder),
            (OOF, OOF_TEST),
        )
    )
    models = materialized(model_inventory(scores))
    save_csv(
        workspace,
        "reports/unpaired_files",
        models.where(~col("paired")).select("lone_path"),
    )
    paired_df = attach_lookup(
        scores, models.select("model", "paired"), ["model"], CLICK_KEY
    ).where("paired")
    return paired_df.select("model", *CLICK_KEY, "score").distinct()


@job
def align_scores_by_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign click IDs to score files that have none by matching line i to the i-th test click.

    Files with the expected row count are written as submissions. Any other file would misalign scores
    and clicks, so it is only listed in ``reports/rejected_files``.
    """
    workspace = Workspace(spark, out_dir)
    score_lines = read_table(spark, data_dir, "score_vectors")
    test = read_table(spark, data_dir, "test_log")
    aligned_df = materialized(align_by_position(score_lines, test, "click_id"))
    file_name = url_encode("path").alias("file")
    accepted_df = aligned_df.where("accepted").select(
        "click_id", col("score").alias(LABEL), file_name
    )
    save_csv(workspace, "submissions/aligned", accepted_df, partition_by=["file"])
    rejected_df = (
        aligned_df.where(~col("accepted"))
        .groupBy("path")
        .agg(count("*").alias("n_lines"))
    )
    save_csv(workspace, "reports/rejected_files", rejected_df)
    return aligned_df


def _read_scored_test_log(
    spark: SparkSession, data_dir: str, submission: str
) -> DataFrame:
    scores = submission_scores(read_table(spark, data_dir, "submissions"), submission)
    return read_table(spark, data_dir, "test_log").join(
        scores.withColumnRenamed("score", LABEL), "click_id", "left"
    )
