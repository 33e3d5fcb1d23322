"""Jobs that split the click log into training sets, validation sets and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    hour,
    isnotnull,
    least,
    lit,
    when,
)

from clickmill.functions.weights import class_weight, sample_weight
from clickmill.jobs import job
from clickmill.jobs.profiles import describe_by_class
from clickmill.operators.ordering import with_position
from clickmill.operators.sampling import (
    fold_number,
    in_sample,
    in_samples,
    in_tail,
    fraction_floor,
    fraction_rounded,
    fraction_ceil,
)
from clickmill.operators.slicing import slice_groups
from clickmill.plans import datasets
from clickmill.plans.feature_sets import ARRIVAL_ORDER
from clickmill.session import map_concurrently
from clickmill.sources.csv_tables import save_csv
from clickmill.sources.score_files import submission_scores
from clickmill.sources.tables import (
    CLICK_COLUMNS,
    CLICK_KEY,
    LABEL,
    normalize_clicks,
    read_combined_logs,
    read_table,
)
from clickmill.sources.workspace import Workspace

# Default submission for generating pseudo-labels.
BEST_SUBMISSION = "output/stacked.csv"
# Sentinel for unlabelled clicks in exports to tools that do not support nullable integers.
UNLABELLED = 99


@job
def read_row_range(
    spark: SparkSession,
    data_dir: str,
    start: int | None = None,
    length: int | None = None,
) -> DataFrame:
    """Read ``length`` clicks from 0-based position ``start``. Defaults to a recent range of about 20% of the log."""
    log_df = read_table(spark, data_dir, "train_log")
    if start is None or length is None:
        n_rows = log_df.count()
        start = max(fraction_floor(110, 185)(n_rows) - 1, 0) if start is None else start
        length = fraction_floor(40, 185)(n_rows) if length is None else length
    range_df = with_position(
        datasets.log_range(log_df, start, start + length), ["row_id"]
    )
    return range_df.select(
        "row_id", (col("position") + start).alias("position"), *CLICK_COLUMNS, LABEL
    )


@job
def pool_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test logs and number the rows. The ``split`` column identifies each row's source."""
    indexed_df = with_position(read_combined_logs(spark, data_dir), ARRIVAL_ORDER)
    filled_label = coalesce(LABEL, lit(UNLABELLED)).alias("label_filled")
    return indexed_df.select(
        *CLICK_KEY, "position", *CLICK_COLUMNS, LABEL, filled_label
    )


@job
def split_by_class(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = datasets.NEGATIVE_SAMPLE_SEED,
) -> DataFrame:
    """Write the positives, the negatives and an exact-size sample of the negatives as three CSV tables.

    Reports summary statistics per class, and returns each click's class and sample membership as written.
    """
    workspace = Workspace(spark, out_dir)
    log_df = read_table(spark, data_dir, "train_log")
    tables = {
        "positives": datasets.positives(log_df),
        "negatives": datasets.negatives(log_df),
        "sampled_negatives": log_df.where(datasets.in_negative_sample(log_df, seed)),
    }
    pos_df, neg_df, sample_df = map_concurrently(
        spark, lambda name: save_csv(workspace, name, tables[name]), tables
    )
    summary = describe_by_class(spark, data_dir).collect()
    workspace.report(
        "split_by_class", summary=[row.asDict() for row in sorted(summary)]
    )

    flagged_df = neg_df.join(
        sample_df.select("row_id", lit(True).alias("sampled")), "row_id", "left"
    )
    return pos_df.select(
        "row_id", lit("positive").alias("class_name"), lit(False).alias("sampled")
    ).unionByName(
        flagged_df.select(
            "row_id",
            lit("negative").alias("class_name"),
            isnotnull("sampled").alias("sampled"),
        )
    )


@job
def halve_negatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the negatives round-robin into two CSV partitions, so that each spans the full time range."""
    workspace = Workspace(spark, out_dir)
    negatives_df = with_position(
        datasets.negatives(read_table(spark, data_dir, "train_log")), ["row_id"]
    )
    halves_df = negatives_df.withColumn("half", (col("position") % 2).cast("int"))
    written_df = save_csv(
        workspace, "negative_halves", halves_df, partition_by=["half"]
    )
    row_counts = written_df.agg(
        *(count_if(col("half") == half) for half in (0, 1))
    ).first()
    workspace.report("halve_negatives", rows_per_half=list(row_counts))
    return written_df.select("row_id", "position", "half", "ip", "click_time")


@job
def block_negatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the negatives into two equal contiguous blocks and a remainder, written as three CSV partitions."""
    negatives_df, n_negatives = _numbered(
        datasets.negatives(read_table(spark, data_dir, "train_log"))
    )
    size = max(1, datasets.NEGATIVE_BLOCK_SIZE(n_negatives))
    blocks_df = negatives_df.withColumn(
        "block_no", least(expr(f"position div {size}"), lit(2)).cast("int")
    )
    written_df = save_csv(
        Workspace(spark, out_dir),
        "negative_blocks",
        blocks_df,
        partition_by=["block_no"],
    )
    return written_df.select("row_id", "position", "block_no")


@job
def build_named_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset: str = "set20",
) -> DataFrame:
    """Write one of the seven named training sets as CSV and return the reloaded table."""
    dataset_df = datasets.select_dataset_with_position(
        read_table(spark, data_dir, "train_log"), dataset
    )
    dataset_df = dataset_df.select("row_id", "position", *CLICK_COLUMNS, LABEL)
    return save_csv(Workspace(spark, out_dir), f"datasets/{dataset}", dataset_df)


@job
def named_dataset_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each click's membership in the named training sets."""
    log_df = read_table(spark, data_dir, "train_log").select("row_id", LABEL)
    return datasets.with_membership_flags(
        log_df, [name for name in datasets.DATASET_NAMES if name != "setfull"]
    ).drop(LABEL)


@job
def holdout_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the last 5%, 10% and 1/74 of the log as validation sets. A random split would leak future data."""
    log_df, n_rows = _numbered(
        read_table(spark, data_dir, "train_log").select("row_id")
    )
    sizes = {
        "valid_5": fraction_ceil(5, 100),
        "valid_10": fraction_ceil(1, 10),
        "valid_last_k": fraction_ceil(1, 74),
    }
    return log_df.withColumns(
        {
            name: col("position") >= n_rows - size_fn(n_rows)
            for name, size_fn in sizes.items()
        }
    )


@job
def holdout_random(spark: SparkSession, data_dir: str, seed: int = 99) -> DataFrame:
    """Randomly sample exactly 10% of the log, rounded up, for validation and use the rest for training."""
    log_df = read_table(spark, data_dir, "train_log")
    role = when(
        in_sample(log_df, "row_id", fraction_ceil(1, 10), seed), "valid"
    ).otherwise("fit")
    return log_df.select("row_id", LABEL, role.alias("role"))


@job
def stratified_shuffle_splits(
    spark: SparkSession, data_dir: str, draws: int = 3, seed: int = 182
) -> DataFrame:
    """Sample independent stratified validation sets, each containing exactly 5% of each class."""
    log_df = read_table(spark, data_dir, "train_log")
    flags = in_samples(
        log_df, "row_id", fraction_rounded(5, 100), seed, draws, by=LABEL
    )
    return log_df.select(
        "row_id",
        LABEL,
        *(flag.alias(f"valid_{draw}") for draw, flag in enumerate(flags)),
    )


@job
def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 1
) -> DataFrame:
    """Randomly assign each click to a fold, distributing each class as evenly as possible."""
    log_df = read_table(spark, data_dir, "train_log")
    return log_df.select(
        "row_id",
        LABEL,
        fold_number(log_df, "row_id", folds, seed, by=LABEL).alias("fold"),
    )


@job
def make_pseudo_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    submission: str = BEST_SUBMISSION,
) -> DataFrame:
    """Convert a submission into hard labels for the test clicks and write them as a CSV training table."""
    labelled_df = read_pseudo_labelled(spark, data_dir, submission).select(
        "click_id", *CLICK_COLUMNS, LABEL
    )
    return save_csv(Workspace(spark, out_dir), "datasets/pseudo", labelled_df)


@job
def augment_with_pseudo(
    spark: SparkSession, data_dir: str, submission: str = BEST_SUBMISSION
) -> DataFrame:
    """Add pseudo-labelled test clicks to the training set of a tail holdout split, never to the validation set."""
    train_df = normalize_clicks(read_table(spark, data_dir, "train_log"))
    is_pseudo = col("split") == "test"
    role = when(
        ~is_pseudo & in_tail(train_df, "id", fraction_ceil(1, 10)), "valid"
    ).otherwise("fit")
    clicks_df = train_df.unionByName(
        normalize_clicks(read_pseudo_labelled(spark, data_dir, submission))
    )
    new_columns = {"label": col(LABEL), "role": role, "is_pseudo": is_pseudo}
    return clicks_df.withColumns(new_columns).select(
        *CLICK_KEY, *CLICK_COLUMNS, *new_columns
    )


@job
def row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four weights per training click: by class and hour, by two fixed class weightings, and by class ratio."""
    log_df = read_table(spark, data_dir, "train_log")
    label = col(LABEL)
    n_positives, n_negatives = log_df.agg(
        count_if(label == 1), count_if(label == 0)
    ).first()
    return log_df.select(
        "row_id",
        sample_weight(label, hour("click_time")).alias("sample_weight"),
        class_weight(label, 0.99, 0.01).alias("class_weight"),
        class_weight(label, 99.7).alias("constant_weight"),
        class_weight(label, n_negatives / max(n_positives, 1)).alias("ratio_weight"),
    )


def read_pseudo_labelled(
    spark: SparkSession, data_dir: str, submission: str
) -> DataFrame:
    """Read the test log with pseudo-labels derived from one file in the submissions table."""
    scores_df = submission_scores(
        read_table(spark, data_dir, "submissions"), submission
    )
    return datasets.assign_pseudo_labels(
        read_table(spark, data_dir, "test_log"), scores_df
    )


def _numbered(clicks_df: DataFrame) -> tuple[DataFrame, int]:
    n_rows = clicks_df.count()
    return (
        with_position(
            clicks_df,
            ["row_id"],
            slices=slice_groups(clicks_df, (), ["row_id"], n_rows),
        ),
        n_rows,
    )
