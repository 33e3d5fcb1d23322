"""Jobs that blend or stack the scores of several models. Duplicate input rows are counted once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clickmill.jobs import job
from clickmill.learning.cross_validation import (
    CrossValidation,
    build_fold_report,
    with_fold_scores,
)
from clickmill.learning.inputs import Predictors
from clickmill.learning.stacking import fit_logistic, logistic_score
from clickmill.operators.ensembles import rank_blend, score_matrix, weighted_blend
from clickmill.operators.profiling import describe_columns
from clickmill.plans import presets
from clickmill.session import materialized, run_concurrently
from clickmill.sources.csv_tables import save_submission, to_submission
from clickmill.sources.score_files import OOF, model_inventory, union_model_scores
from clickmill.sources.tables import (
    CLICK_KEY,
    LABEL,
    read_combined_logs,
    read_table,
    split_train_test,
)
from clickmill.sources.workspace import Workspace

# Default blend weights, keyed by submission file.
BLEND_WEIGHTS = {
    "output/trees_a.csv": 3,
    "output/trees_b.csv": 4,
    "output/online.csv": 5,
    "output/stacked.csv": 6,
}
STACKED_MODELS = ("factor", "net", "trees")


@job
def blend_weighted(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Blend submissions into a new one using fixed ``weights``. Clicks missing from any input get a null score."""
    scores_df = weighted_blend(
        _read_submissions(spark, data_dir), "click_id", weights or BLEND_WEIGHTS
    )
    clicks_df = read_table(spark, data_dir, "test_log").select("click_id")
    blended_df = materialized(
        clicks_df.join(scores_df.withColumnRenamed("score", LABEL), "click_id", "left")
    )
    save_submission(Workspace(spark, out_dir), "blend", blended_df, decimals=3)
    return blended_df


@job
def blend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all submissions by mean normalised rank, which is insensitive to score scale."""
    return rank_blend(_read_submissions(spark, data_dir), "click_id").withColumnRenamed(
        "score", LABEL
    )


@job
def prediction_matrix(
    spark: SparkSession, data_dir: str, models: Sequence[str] = STACKED_MODELS
) -> DataFrame:
    """Pivot the given models' scores to one row per click and join the log's label, as input for stacking."""
    return _join_score_matrix(
        read_combined_logs(spark, data_dir), _read_model_scores(spark, data_dir), models
    )


@job
def stack_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = ("trees", "net"),
) -> DataFrame:
    """Fit a logistic regression on the models' out-of-fold scores and apply it to their test scores.

    Labels come from the first model's file. The result is empty unless the training data contains both classes.
    """
    workspace = Workspace(spark, out_dir)
    score_columns = {f"x{index}": model for index, model in enumerate(models)}
    label = F.max(when(col("model") == models[0], col(LABEL))).alias(LABEL)
    matrix_df = score_matrix(
        _read_model_scores(spark, data_dir), CLICK_KEY, score_columns, label
    )
    matrix_df = materialized(matrix_df.dropna(subset=list(score_columns)))
    train_df, test_df = split_train_test(matrix_df)

    def fit() -> list[float] | None:
        return (
            fit_logistic(train_df, list(score_columns))
            if train_df.select(LABEL).distinct().count() == 2
            else None
        )

    def collect_summary() -> list[dict]:
        summary_df = describe_columns(
            matrix_df, [*score_columns, LABEL], ["split"]
        ).where(col("n") > 0)
        return [row.asDict() for row in sorted(summary_df.collect())]

    coefficients, summary = run_concurrently(spark, fit, collect_summary)
    workspace.report("stack_logistic", coefficients=coefficients, summary=summary)
    score = (
        logistic_score(list(score_columns), coefficients)
        if coefficients
        else lit(None).cast("double")
    )
    stacked_df = test_df.select(
        col("id").alias("click_id"), *score_columns, score.alias(LABEL)
    ).dropna(subset=LABEL)
    save_submission(workspace, "stack_logistic", stacked_df, decimals=3)
    return stacked_df


@job
def stack_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Stack all models that have both out-of-fold and test scores, using a boosted-tree meta-model.

    Training clicks get out-of-fold scores from three-fold cross-validation. Test clicks are scored by a model
    refit on the full training set, using the number of rounds that maximised the mean AUC across folds.
    """
    workspace = Workspace(spark, out_dir)
    scores_df = _read_model_scores(spark, data_dir)
    models = sorted(
        row.model for row in model_inventory(scores_df).where("paired").collect()
    )
    if not models:
        raise ValueError(f"no model has both {OOF.file_of('MODEL')} and its test file")
    features_df, predictors = build_stacking_features(
        read_combined_logs(spark, data_dir), scores_df, models
    )
    train_df, test_df = split_train_test(features_df)
    cv = CrossValidation(train_df, predictors, n_folds=3)
    params = presets.STACKER.within(rounds)
    cv_result = cv.train(params)

    scored_df = with_fold_scores(
        train_df.withColumn("fold", cv.fold_number), cv_result.best_models
    )
    scored_df = scored_df.unionByName(
        cv.refit(params, cv_result).score(test_df), allowMissingColumns=True
    )
    scored_df = materialized(scored_df.select(*CLICK_KEY, LABEL, "fold", "score"))
    workspace.report("stack_trees", models=models, **build_fold_report(scored_df))
    save_submission(
        workspace,
        f"stack_trees_{len(models)}_models",
        to_submission(scored_df),
        decimals=3,
    )
    return scored_df


def build_stacking_features(
    clicks_df: DataFrame, scores_df: DataFrame, models: Sequence[str]
) -> tuple[DataFrame, Predictors]:
    """Materialize the clicks scored by every model, and return them with the score columns as meta-model predictors."""
    names = tuple(_score_columns(models))
    return materialized(
        _join_score_matrix(clicks_df, scores_df, models).dropna(subset=names)
    ), Predictors(numeric=names)


def _join_score_matrix(
    clicks_df: DataFrame, scores_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    matrix_df = score_matrix(scores_df, CLICK_KEY, _score_columns(models))
    return clicks_df.select(*CLICK_KEY, LABEL).join(matrix_df, list(CLICK_KEY))


def _score_columns(models: Sequence[str]) -> dict[str, str]:
    return {f"{LABEL}_oof{index}": model for index, model in enumerate(models)}


def _read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_model_scores(
        read_table(spark, data_dir, "oof_scores"),
        read_table(spark, data_dir, "oof_test_scores"),
    )


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submissions").withColumnsRenamed(
        {"path": "model", LABEL: "score"}
    )
