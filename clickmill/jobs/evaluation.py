"""Jobs that evaluate existing score files. Input rows are deduplicated first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col

from clickmill.jobs import job
from clickmill.operators import metrics
from clickmill.operators.profiling import SUMMARY_COLUMNS, approx_quartiles, describe
from clickmill.operators.slicing import slice_groups
from clickmill.sources.score_files import OOF_SCORE, union_model_scores
from clickmill.sources.tables import LABEL, read_table


@job
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and Gini coefficient of each out-of-fold file."""
    return _exact_auc(read_table(spark, data_dir, "oof_scores"), "path").withColumn(
        "gini", metrics.gini(col("auc"))
    )


@job
def auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact per-fold AUC of each out-of-fold file, along with the file's mean AUC across folds."""
    fold_auc_df = _exact_auc(read_table(spark, data_dir, "oof_scores"), "path", "fold")
    return fold_auc_df.withColumn(
        "mean_auc", avg("auc").over(Window.partitionBy("path"))
    )


@job
def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each out-of-fold file's AUC to within 0.0005, using sketches to avoid a sort."""
    return metrics.approx_roc_auc(
        read_table(spark, data_dir, "oof_scores").distinct(), ["path"], score=OOF_SCORE
    )


@job
def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each out-of-fold and test score file, for comparison before stacking."""
    scores_df = union_model_scores(
        read_table(spark, data_dir, "oof_scores"),
        read_table(spark, data_dir, "oof_test_scores"),
    )
    summary_df = describe(
        scores_df.select("split", "path", "id", "score").distinct(),
        ["split", "path"],
        "score",
    )
    return summary_df.select("split", "path", *SUMMARY_COLUMNS)


@job
def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's exact count, min and max, and approximate quartiles with a rank error of 0.01%."""
    return approx_quartiles(
        read_table(spark, data_dir, "submissions").distinct(), ["path"], LABEL
    )


def _exact_auc(scores_df: DataFrame, *keys: str) -> DataFrame:
    return metrics.roc_auc(
        scores_df.distinct(),
        keys,
        score=OOF_SCORE,
        slices=slice_groups(scores_df, keys, [OOF_SCORE]),
    )
