"""Train boosted trees with early stopping on validation AUC, for one model or several folds in lockstep.

Training runs in segments (a model's ``legs``) and pauses where the patience could run out, so no rounds are wasted
unless a lookahead is set. At each pause, Spark computes the exact AUC for all new rounds of all folds at once.
All folds stop together, based on their mean AUC.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from queue import SimpleQueue
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from clickmill.learning.boosting import (
    BoostedTrees,
    FitInputs,
    BoostingSegment,
    PackedTrees,
    TreeSettings,
    extended_together,
)
from clickmill.learning.inputs import TrainingExamples, Predictors
from clickmill.operators.metrics import roc_auc
from clickmill.operators.slicing import MAX_ROWS_PER_TASK, Slices
from clickmill.session import map_concurrently, run_concurrently, scratch_scope

# A whole segment is serialized with every task that scores it, so training also pauses before one exceeds this size.
MAX_LEG_NODES = 2**15
MIN_LEG_ROUNDS = 8
MAX_SEGMENT_ROUNDS = 125

Aucs = list[float | None]
# Takes the folds' models and examples, the settings and a round count; returns the models extended by those rounds.
ExtendFn = Callable[[FitInputs, TreeSettings, int], dict[int, BoostedTrees]]


@dataclass(frozen=True)
class ValidationCurve:
    """Validation AUC after each boosting round, starting at round 1."""

    aucs: tuple[float | None, ...] = ()

    @property
    def best_round(self) -> int:
        """The earliest round with the highest AUC; round 1 when no AUC is defined."""
        return self.first_round_within(0.0)

    @property
    def best_auc(self) -> float | None:
        return self.aucs[self.best_round - 1] if self.aucs else None

    def first_round_within(self, tolerance: float) -> int:
        """Return the earliest round whose AUC is within ``tolerance`` of the best."""
        threshold = max((auc or 0.0 for auc in self.aucs), default=0.0) - tolerance
        return next(
            (
                round_number
                for round_number, auc in enumerate(self.aucs, 1)
                if (auc or 0.0) >= threshold
            ),
            1,
        )

    def has_stalled(self, patience: int | None, tolerance: float = 0.0) -> bool:
        return (
            patience is not None
            and len(self.aucs) - self.first_round_within(tolerance) >= patience
        )

    def continued(
        self, aucs: Iterable[float | None], patience: int | None, tolerance: float = 0.0
    ) -> ValidationCurve:
        """Return the curve extended with ``aucs``, stopping after ``patience`` rounds without improvement."""
        curve = self
        for auc in aucs:
            if curve.has_stalled(patience, tolerance):
                break
            curve = ValidationCurve((*curve.aucs, auc))
        return curve


@dataclass(frozen=True)
class Fold:
    """A model being trained, with its training (``fit``) and validation (``valid``) examples."""

    model: BoostedTrees
    fit: TrainingExamples
    valid: TrainingExamples


@dataclass(frozen=True)
class TrainingResult:
    """Result of training folds in lockstep. Each model has as many rounds as the mean validation AUC ``curve``.

    ``valid_aucs`` and, if requested, ``train_aucs`` hold the per-fold values for each round.
    """

    models: list[BoostedTrees]
    curve: ValidationCurve
    valid_aucs: list[Aucs]
    train_aucs: list[Aucs]

    @property
    def best_models(self) -> list[BoostedTrees]:
        return [model.cut_after(self.curve.best_round) for model in self.models]


def mean_auc(aucs: Sequence[float | None]) -> float | None:
    """Return the mean AUC across folds, or None if any fold's AUC is undefined."""
    return None if None in aucs else fmean(aucs)


def fit_with_early_stopping(
    folds: Sequence[Fold],
    settings: TreeSettings,
    with_train: bool = False,
    extend: ExtendFn = extended_together,
    on_pause: Callable[[list[BoostedTrees]], None] = lambda best_models: None,
) -> TrainingResult:
    """Train all folds' models concurrently, in lockstep, until their mean validation AUC stops improving.

    The models may be partially trained if their segment lengths match. A fold without examples is left unchanged.
    After each segment, ``on_pause`` is called with the models truncated to the best round so far.
    """
    spark = folds[0].fit.vectors.sparkSession
    splits = ("valid", "fit") if with_train else ("valid",)
    curve, history, n_segments = ValidationCurve(), {"valid": [], "fit": []}, 0

    def apply_segments(n_segments: int, fold: Fold) -> Fold:
        truncated_model = replace(fold.model, legs=fold.model.legs[:n_segments])
        return Fold(
            fold.model,
            *map_concurrently(
                spark, truncated_model.carried_into, (fold.fit, fold.valid)
            ),
        )

    def train_next_segment(
        folds: Sequence[Fold], n_segments: int, rounds: int, group: Sequence[int]
    ) -> dict[int, Fold]:
        prepared_folds = map_concurrently(
            spark,
            partial(apply_segments, n_segments),
            (folds[fold_idx] for fold_idx in group),
        )
        group_folds = dict(zip(group, prepared_folds, strict=True))
        pending = {
            fold_idx: fold
            for fold_idx, fold in group_folds.items()
            if len(fold.model.legs) <= n_segments and fold.fit.n_vectors
        }
        models = extend(
            {fold_idx: (fold.model, fold.fit) for fold_idx, fold in pending.items()},
            settings,
            rounds,
        )
        return group_folds | {
            fold_idx: replace(group_folds[fold_idx], model=model)
            for fold_idx, model in models.items()
        }

    shared_group = [
        fold_idx
        for fold_idx, fold in enumerate(folds)
        if fold.model.shares_levels(fold.fit)
    ]
    groups = [
        [fold_idx] for fold_idx in range(len(folds)) if fold_idx not in shared_group
    ] + ([shared_group] if shared_group else [])
    with scratch_scope():
        while (rounds := _next_segment_rounds(curve, settings, folds)) > 0:
            folds_by_idx = ChainMap(
                *map_concurrently(
                    spark,
                    partial(train_next_segment, folds, n_segments, rounds),
                    groups,
                )
            )
            folds = [folds_by_idx[fold_idx] for fold_idx in range(len(folds))]
            segment_aucs = _compute_segment_aucs(folds, n_segments, splits, rounds)
            history = {
                split: aucs + segment_aucs.get(split, [])
                for split, aucs in history.items()
            }
            curve = curve.continued(
                map(mean_auc, segment_aucs["valid"]),
                settings.patience,
                settings.tolerance,
            )
            on_pause([fold.model.cut_after(curve.best_round) for fold in folds])
            n_segments += 1
    n_rounds = len(curve.aucs)
    models = [fold.model.cut_after(n_rounds) for fold in folds]
    return TrainingResult(
        models, curve, history["valid"][:n_rounds], history["fit"][:n_rounds]
    )


def fit_trees(
    rows: DataFrame, predictors: Predictors, settings: TreeSettings
) -> BoostedTrees:
    """Fit a model on all rows, without a separate validation set.

    If a patience is set, a trial run on a 90/10 train/validation split finds the best round. The best round never
    decreases, so the segments before it are always needed and are fitted on all rows while the trial is still running.
    """
    initial_model = BoostedTrees.untrained(rows, predictors, settings)
    if settings.patience is None:
        return initial_model.extended(
            initial_model.layout.examples(rows), settings, settings.rounds
        )
    is_holdout = pmod(xxhash64(*rows.columns), lit(10)) == 0
    all_examples, train_examples, valid_examples = initial_model.layout.examples_of(
        rows, [lit(True), ~is_holdout, is_holdout]
    )
    segment_queue: SimpleQueue[BoostingSegment | None] = SimpleQueue()
    enqueued: list[BoostingSegment] = []

    def enqueue_new_segments(legs: Sequence[BoostingSegment]) -> None:
        for segment in legs[len(enqueued) :]:
            enqueued.append(segment)
            segment_queue.put(segment)

    def run_trial() -> None:
        try:
            folds = [Fold(initial_model, train_examples, valid_examples)]
            result = fit_with_early_stopping(
                folds,
                settings,
                on_pause=lambda best_models: enqueue_new_segments(
                    best_models[0].legs[:-1]
                ),
            )
            enqueue_new_segments(result.best_models[0].legs)
        finally:
            segment_queue.put(None)

    fit_final_model = partial(
        _fit_segments,
        initial_model,
        all_examples,
        settings,
        iter(segment_queue.get, None),
    )
    return run_concurrently(rows.sparkSession, run_trial, fit_final_model)[1]


def refit_like(
    start: BoostedTrees,
    examples: TrainingExamples,
    settings: TreeSettings,
    like: BoostedTrees,
) -> BoostedTrees:
    """Fit the untrained model ``start`` on ``examples`` with the same rounds and segment boundaries as ``like``."""
    return _fit_segments(start, examples, settings, like.legs)


def _fit_segments(
    start: BoostedTrees,
    examples: TrainingExamples,
    settings: TreeSettings,
    legs: Iterable[BoostingSegment],
) -> BoostedTrees:
    model = start
    with scratch_scope():
        for segment in legs:
            examples = model.carried_into(examples)
            model = model.extended(examples, settings, segment.rounds)
    return model


def _next_segment_rounds(
    curve: ValidationCurve, settings: TreeSettings, folds: Sequence[Fold]
) -> int:
    """Return the rounds until the patience could run out, capped at the segment size, or 0 if training is done."""
    last_round = settings.rounds
    if curve.has_stalled(settings.patience, settings.tolerance):
        return 0
    if settings.patience is not None:
        lookahead_rounds = settings.lookahead // max(settings.depth, 1)
        last_round = min(
            last_round,
            curve.first_round_within(settings.tolerance)
            + settings.patience
            + lookahead_rounds,
        )
    latest_segments = [fold.model.legs[-1] for fold in folds if fold.model.legs]
    nodes_per_tree = max(
        (segment.nodes_per_tree for segment in latest_segments),
        default=2 ** (settings.depth + 1),
    )
    return min(
        last_round - len(curve.aucs),
        MAX_SEGMENT_ROUNDS,
        max(MIN_LEG_ROUNDS, MAX_LEG_NODES // nodes_per_tree),
    )


def _compute_segment_aucs(
    folds: Sequence[Fold], index: int, splits: Sequence[str], rounds: int
) -> dict[str, list[Aucs]]:
    """Compute the per-fold AUCs for every data split and every round of segment ``index`` in one batch."""
    segments = {
        fold_idx: fold.model.legs[index]
        for fold_idx, fold in enumerate(folds)
        if index < len(fold.model.legs)
    }
    examples = {
        (fold_idx, split_idx): getattr(folds[fold_idx], split)
        for fold_idx in segments
        for split_idx, split in enumerate(splits)
    }

    def score_by_round(fold_idx: int, split_idx: int) -> DataFrame:
        scores_df = segments[fold_idx].by_round(examples[fold_idx, split_idx].vectors)
        return scores_df.withColumns({"side": lit(split_idx), "fold": lit(fold_idx)})

    spark, aucs = folds[0].fit.vectors.sparkSession, {}
    packed_examples = {
        key: examples.pop(key)
        for key in list(examples)
        if isinstance(folds[key[0]].model, PackedTrees)
    }
    auc_fns = (
        partial(folds[fold_idx].model.aucs_in_leg, index, subset)
        for (fold_idx, _), subset in packed_examples.items()
    )
    for (fold_idx, split_idx), curve in zip(
        packed_examples, run_concurrently(spark, *auc_fns), strict=True
    ):
        aucs |= {(split_idx, step, fold_idx): auc for step, auc in enumerate(curve)}
    if examples:
        score_dfs = run_concurrently(
            spark, *(partial(score_by_round, *key) for key in examples)
        )
        # Skip sampling and range partitioning when the scores for one round and fold fit in a single task.
        slices = (
            Slices()
            if max(subset.n_vectors for subset in examples.values())
            <= MAX_ROWS_PER_TASK
            else None
        )
        group_keys = ["side", "step", "fold"]
        auc_rows = roc_auc(
            reduce(DataFrame.union, score_dfs),
            group_keys,
            copies="copies",
            slices=slices,
        ).collect()
        aucs |= {(row.side, row.step, row.fold): row.auc for row in auc_rows}
    steps = range(
        max((segment.rounds for segment in segments.values()), default=rounds)
    )
    return {
        split: [
            [aucs.get((split_idx, step, fold_idx)) for fold_idx in range(len(folds))]
            for step in steps
        ]
        for split_idx, split in enumerate(splits)
    }
