"""Stratified cross-validation of boosted trees. A trial's folds train in lockstep, and trials run concurrently."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from clickmill.learning.boosting import BoostedTrees, TreeSettings
from clickmill.learning.early_stopping import (
    Fold,
    TrainingResult,
    fit_with_early_stopping,
    refit_like,
)
from clickmill.learning.inputs import Predictors
from clickmill.learning.ledger import Trial, TrialLedger, mean_of_known
from clickmill.learning.neural import Network
from clickmill.operators.metrics import roc_auc
from clickmill.operators.sampling import fold_number
from clickmill.session import map_concurrently, run_concurrently
from clickmill.sources.tables import LABEL
from clickmill.sources.workspace import Workspace

# While one trial pauses to compute its validation curves, the others keep the cluster busy.
CONCURRENT_TRIALS = 3

Model = BoostedTrees | Network


class CrossValidation:
    """Cross-validation over fixed, stratified folds of the labelled ``rows``, which should be cheap to re-read.

    Model k is fitted on all rows outside fold k. The held-out labels are used only to select the single round at which
    all models are truncated. MLlib's ``CrossValidator`` supports neither that nor reporting per-fold results.

    To reuse an existing fold assignment, pass its fold number column as ``fold_col``. With a ``workspace``, every fit
    is recorded in its ``ledger`` and never repeated. Set ``search`` for a hyperparameter search, which fits the rows
    often enough that packing pays off for smaller tables too. Set ``packed`` to always pack the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        predictors: Predictors,
        n_folds: int = 5,
        seed: int = 1,
        fold_col: Column | None = None,
        workspace: Workspace | None = None,
        search: bool = False,
        packed: bool = False,
    ):
        self.fold_number = (
            fold_number(rows, "id", n_folds, seed, by=LABEL)
            if fold_col is None
            else fold_col
        )
        self._rows = rows.withColumn("fold", self.fold_number)
        self.ledger = (
            TrialLedger(workspace, self._rows, predictors) if workspace else None
        )
        self._predictors = predictors
        self._n_folds = n_folds
        self._untrained = partial(
            BoostedTrees.untrained, fits=n_folds - 1 if search else 1, packed=packed
        )
        self._folds: dict[tuple[int, bool], list[Fold]] = {}
        self._trials: dict[TreeSettings, Trial] = {}
        self._leading: dict[TreeSettings, TrainingResult] = {}

    def folds(self, settings: TreeSettings) -> list[Fold]:
        """Return the prepared folds, which are cached and shared by all settings with the same binning."""
        binning_key = (settings.bins, settings.merges_rows)
        if binning_key not in self._folds:
            holdout_filters = [
                col("fold") == fold_idx for fold_idx in range(self._n_folds)
            ]
            # Category levels are derived from labels, so each fold must fit its own. Numeric bins are shared.
            if self._predictors.categorical:
                prepare_fns = (
                    partial(
                        self._prepared,
                        self._rows.where(~is_holdout),
                        [is_holdout],
                        settings,
                    )
                    for is_holdout in holdout_filters
                )
                self._folds[binning_key] = [
                    fold
                    for [fold] in run_concurrently(
                        self._rows.sparkSession, *prepare_fns
                    )
                ]
            else:
                self._folds[binning_key] = self._prepared(
                    self._rows, holdout_filters, settings
                )
        return self._folds[binning_key]

    def train(self, settings: TreeSettings, with_train: bool = False) -> TrainingResult:
        """Return the folds' trained models and AUC curves. ``with_train`` also computes training AUC per round."""
        if settings in self._leading and not with_train:
            return self._leading[settings]
        ledger_kwargs = {"extend": self.ledger.extended} if self.ledger else {}
        return fit_with_early_stopping(
            self.folds(settings), settings, with_train, **ledger_kwargs
        )

    def refit(self, settings: TreeSettings, result: TrainingResult) -> BoostedTrees:
        """Fit a single model on all folds, using the best number of rounds from ``result``."""
        if self._predictors.categorical:
            initial_model = self._untrained(self._rows, self._predictors, settings)
        else:
            initial_model = self.folds(settings)[0].model
        longest_model = max(result.best_models, key=lambda model: model.rounds)
        return refit_like(
            initial_model,
            initial_model.layout.examples(self._rows),
            settings,
            like=longest_model,
        )

    def evaluate(
        self, candidates: Sequence[TreeSettings], with_train: bool = False
    ) -> list[Trial]:
        """Cross-validate the candidates, reusing completed trials. ``with_train`` also computes training AUC."""

        def is_done(settings: TreeSettings) -> bool:
            return settings in self._trials and (
                not with_train or bool(self._trials[settings].train_aucs)
            )

        if self.ledger:
            self._trials |= {
                settings: trial
                for settings in candidates
                if (trial := self.ledger.find(settings))
            }
        pending = [
            settings for settings in dict.fromkeys(candidates) if not is_done(settings)
        ]
        for settings in pending:
            self.folds(settings)
        run_trial = partial(self._try_out, with_train=with_train)
        map_concurrently(self._rows.sparkSession, run_trial, pending, CONCURRENT_TRIALS)
        # Only the best trials' models are needed again, so evict the rest.
        best_auc = max(
            (trial.auc or 0.0 for trial in self._trials.values()), default=0.0
        )
        self._leading = {
            key: result
            for key, result in self._leading.items()
            if (self._trials[key].auc or 0.0) == best_auc
        }
        return [self._trials[settings] for settings in candidates]

    def _prepared(
        self,
        layout_df: DataFrame,
        holdout_filters: Sequence[Column],
        settings: TreeSettings,
    ) -> list[Fold]:
        initial_model = self._untrained(layout_df, self._predictors, settings)
        return build_folds(initial_model, self._rows, holdout_filters)

    def _try_out(self, settings: TreeSettings, with_train: bool) -> None:
        result = self.train(settings)
        fold_models = (
            zip(self.folds(settings), result.best_models, strict=True)
            if with_train
            else ()
        )
        train_aucs = run_concurrently(
            self._rows.sparkSession,
            *(partial(model.auc_on, fold.fit) for fold, model in fold_models),
        )
        best_round = result.curve.best_round
        trial = Trial(
            settings,
            result.valid_aucs[best_round - 1],
            train_aucs,
            best_round,
            len(result.curve.aucs),
        )
        if self.ledger:
            self.ledger.record(trial)
        self._trials[settings], self._leading[settings] = trial, result


def build_folds(
    initial_model: BoostedTrees, rows: DataFrame, holdout_filters: Sequence[Column]
) -> list[Fold]:
    """Build one fold per holdout filter, with the untrained ``initial_model`` and all other rows as its training set."""
    examples = initial_model.layout.examples_of(
        rows,
        [
            condition
            for is_holdout in holdout_filters
            for condition in (~is_holdout, is_holdout)
        ],
    )
    return [
        Fold(initial_model, *pair)
        for pair in zip(examples[::2], examples[1::2], strict=True)
    ]


def with_fold_scores(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score each row with the model that held out its ``fold``, or with all models if its ``fold`` is null.

    Rows without a fold get the per-model probabilities as ``fold_scores`` and their mean as ``score``.
    """
    scored_dfs = [
        model.score(rows.where(col("fold") == fold))
        for fold, model in enumerate(models)
    ]
    score_cols = [f"_score_{fold}" for fold in range(len(models))]
    unassigned_df = with_mean_score(
        rows.where(col("fold").isNull()), models, score_cols
    )
    scored_dfs.append(
        unassigned_df.withColumn("fold_scores", array(*score_cols)).drop(*score_cols)
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        scored_dfs,
    )


def with_mean_score(
    rows: DataFrame, models: Sequence[Model], score_cols: Sequence[str]
) -> DataFrame:
    """Add the models' probabilities as ``score_cols`` and their mean as ``score``, in one pass."""
    for model, name in zip(models, score_cols, strict=True):
        rows = model.score(rows, name)
    return rows.withColumn(
        "score", sum(col(name) for name in score_cols) / len(score_cols)
    )


def build_fold_report(scored_df: DataFrame) -> dict:
    """Return the out-of-fold AUC per fold, averaged across folds, and pooled over all folds."""
    holdout_df = scored_df.where(col("fold").isNotNull()).withColumn(
        "fold", explode(array("fold", lit(None)))
    )
    aucs = {row.fold: row.auc for row in roc_auc(holdout_df, ["fold"]).collect()}
    overall_auc = aucs.pop(None, None)
    fold_aucs = [aucs[fold] for fold in sorted(aucs)]
    return {
        "fold_aucs": fold_aucs,
        "mean_auc": mean_of_known(fold_aucs),
        "auc": overall_auc,
    }
