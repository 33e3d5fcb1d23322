"""Holdout training and validation on the combined click data, split by a ``role`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from clickmill.learning.boosting import BoostedTrees, TreeSettings
from clickmill.learning.early_stopping import (
    ValidationCurve,
    Fold,
    fit_with_early_stopping,
)
from clickmill.learning.inputs import Predictors
from clickmill.operators.metrics import roc_auc
from clickmill.sources.tables import LABEL
from clickmill.sources.workspace import Workspace

TRAINING_ROLES = ("fit", "pseudo")


def with_role(df: DataFrame, valid_filter: Column | None) -> DataFrame:
    """Add the ``role`` column. Training clicks are ``valid`` if they match ``valid_filter``, otherwise ``fit``.
    Test clicks are ``test``, or ``pseudo`` if they have a pseudo-label."""
    test_role = when(col(LABEL).isNull(), "test").otherwise("pseudo")
    train_role = (
        lit("fit")
        if valid_filter is None
        else when(valid_filter, "valid").otherwise("fit")
    )
    return df.withColumn(
        "role", when(col("split") == "test", test_role).otherwise(train_role)
    )


def split_train_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return tuple(map(df.where, _train_valid_filters()))


def fit_by_role(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    predictors: Predictors,
    settings: TreeSettings,
    resume: bool = False,
) -> BoostedTrees:
    """Fit boosted trees and save them as ``name``, truncated to the best round if there are validation rows.

    With ``resume``, training continues from the model already saved under that name. Reports the row count of
    each role, the best round and its validation AUC.
    """
    initial_model = BoostedTrees.load(workspace, name) if resume else None
    initial_model = initial_model or BoostedTrees.untrained(
        split_train_valid(df)[0], predictors, settings
    )
    train, valid = initial_model.layout.examples_of(
        df.where(col("role") != "test"), _train_valid_filters()
    )
    if settings.patience is None and not valid.n_rows:
        model = initial_model.extended(
            train, settings, settings.rounds - initial_model.rounds
        )
        curve = ValidationCurve()
    else:
        result = fit_with_early_stopping([Fold(initial_model, train, valid)], settings)
        [model], curve = result.best_models, result.curve
    model.save(workspace, name)
    role_counts = dict(df.groupBy("role").count().collect())
    workspace.report(
        name,
        rows=role_counts,
        resumed_rounds=initial_model.rounds,
        best_round=model.rounds,
        valid_auc=curve.best_auc,
    )
    return model


def select_held_out_scores(scored_df: DataFrame) -> DataFrame:
    """Return the scores of clicks not used for training, with ``split`` set to ``valid`` or ``test``."""
    return scored_df.where(~col("role").isin(*TRAINING_ROLES)).select(
        col("role").alias("split"), "id", LABEL, "score"
    )


def auc_by_role(scored_df: DataFrame) -> dict[str, float | None]:
    return {
        row.role: row.auc
        for row in roc_auc(scored_df.where(col("split") == "train"), ["role"]).collect()
    }


def _train_valid_filters() -> tuple[Column, Column]:
    return col("role").isin(*TRAINING_ROLES), col("role") == "valid"
