"""Gradient-boosted trees with resumable training, built on MLlib's ``GBTClassifier``.

``GBTClassifier`` does not support warm starts. A model here is therefore a sequence of *segments*,
each a regular ``GBTClassificationModel``, whose log-odds are summed. A new segment is fitted with every row
weighted by the error ``|label - p|`` of the earlier segments. The log-odds of that reweighted problem are
exactly the residual log-odds of those segments (Fithian and Hastie, "Local case-control sampling", 2014).
Per-row log-odds are materialized between segments, so a segment's cost does not depend on how many precede it.

MLlib keeps several objects per row and scans them all at every tree level. For large datasets, :class:`PackedTrees`
therefore runs the same algorithm on blocks of one-byte bin indices.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer, zip_with

from clickmill.functions.arrays import array_sum, array_literal, cumulative_sums
from clickmill.functions.weights import class_weight, sigmoid
from clickmill.learning import blocks
from clickmill.learning.histogram_trees import SplitRules, Tree
from clickmill.learning.inputs import (
    MAX_COARSE_BINS,
    MAX_PACKED_BINS,
    MIN_PACKED_ROWS,
    ColumnLayout,
    TrainingExamples,
    FeatureLayout,
    PackedLayout,
    Predictors,
    materialize_for_training,
)
from clickmill.operators.metrics import roc_auc
from clickmill.session import (
    drop_materialized,
    map_concurrently,
    scratch_scope,
    shared_folder,
    create_small_df,
)
from clickmill.sources.tables import LABEL
from clickmill.sources.workspace import Workspace

MAX_DEPTH = 30
# Every task is serialized with all trees since the last checkpoint, so deep trees are checkpointed more often.
CHECKPOINT_EVERY_LEVELS = 30


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. ``rounds`` is the maximum number of boosting rounds.

    Training stops early once ``patience`` consecutive rounds fail to improve the best validation AUC by more than
    ``tolerance``. If ``patience`` is ``None``, all rounds run. A low patience causes frequent pauses for evaluation,
    which can be reduced by fitting ``lookahead`` tree levels in advance.
    ``min_leaf_weight`` and ``min_gain`` are in absolute units of sample weight, regardless of dataset size.
    """

    rate: float = 0.1
    depth: int = 4
    rounds: int = 100
    patience: int | None = None
    tolerance: float = 0.0
    lookahead: int = 0
    bins: int = 100
    min_leaf_rows: int = 1
    min_leaf_weight: float = 0.0
    min_gain: float = 0.0
    row_share: float = 1.0
    column_share: float = 1.0
    positive_weight: float = 1.0
    seed: int = 0

    @property
    def merges_rows(self) -> bool:
        """Whether to merge duplicate rows into one. Worthwhile with coarse bins, unless rows are counted or sampled."""
        return (
            self.bins <= MAX_COARSE_BINS
            and self.min_leaf_rows == 1
            and self.row_share == 1
        )

    def within(self, rounds: int | None) -> TreeSettings:
        """Return these settings capped at ``rounds`` rounds, or unchanged if ``rounds`` is ``None``."""
        if rounds is not None and rounds < 1:
            raise ValueError(f"a budget needs at least one round, not {rounds}")
        return (
            self if rounds is None else replace(self, rounds=min(self.rounds, rounds))
        )


def max_depth_for_leaves(max_leaves: int) -> int:
    """Return the maximum depth at which a tree cannot exceed ``max_leaves``. MLlib only supports a depth limit."""
    return max_leaves.bit_length() - 1


@dataclass(frozen=True)
class BoostingSegment:
    """The first ``rounds`` trees of one MLlib model.

    MLlib weights a model's first tree by 1 instead of the learning rate. ``first_weight`` overrides that weight.
    """

    trees: GBTClassificationModel
    rounds: int
    first_weight: float

    @classmethod
    def read(
        cls, workspace: Workspace, path: str, rounds: int, first_weight: float
    ) -> BoostingSegment:
        return cls(GBTClassificationModel.load(path), rounds, first_weight)

    def write(self, workspace: Workspace, path: str) -> None:
        self.trees.save(path)

    @property
    def tree_weights(self) -> list[float]:
        return [self.first_weight, *self.trees.treeWeights[1 : self.rounds]]

    @property
    def nodes_per_tree(self) -> int:
        return self.trees.totalNumNodes // self.trees.getNumTrees

    def gains(
        self, workspace: Workspace, path: str
    ) -> Iterable[tuple[int, int, float]]:
        """Return (feature index, split count, total gain) tuples for the segment saved at ``path``."""
        nodes_df = workspace.spark.read.parquet(f"{path}/data").select(
            "treeID", "nodeData.*"
        )
        splits_df = nodes_df.where(
            (col("treeID") < self.rounds) & (col("leftChild") >= 0)
        )
        tree_weight = array_literal(self.tree_weights, "double")[col("treeID")]
        gain = F.sum(tree_weight * col("gain") * col("impurityStats")[0])
        return splits_df.groupBy("split.featureIndex").agg(F.count("*"), gain).collect()

    def with_leaves(self, vectors: DataFrame) -> DataFrame:
        """Add a ``_leaves`` column with the index of the leaf that the row reaches in each tree."""
        predictions_df = self.trees.transform(vectors)
        return predictions_df.select(
            *vectors.columns,
            F.slice(vector_to_array("_leaves"), 1, self.rounds).alias("_leaves"),
        )

    @cached_property
    def steps(self) -> Column:
        """Each round's contribution to the log-odds (twice MLlib's margin), looked up from the ``_leaves`` column."""
        tree_dumps = re.split(r"\n +Tree ", self.trees.toDebugString)[1:]
        # The debug string lists each tree's leaves in index order, at full precision.
        leaf_values = [
            [
                2 * weight * float(value)
                for value in re.findall(r"Predict: (\S+)", tree_dump)
            ]
            for weight, tree_dump in zip(self.tree_weights, tree_dumps, strict=False)
        ]
        return zip_with(
            array_literal(leaf_values, "array<double>"),
            "_leaves",
            lambda tree, leaf: tree[leaf.cast("int")],
        )

    def by_round(self, vectors: DataFrame) -> DataFrame:
        """Return the ``score`` after each zero-based ``step`` of this segment, merging rows with identical leaves."""
        group_keys = [LABEL, "_log_odds", "_leaves"]
        # Repartition, or Spark would run the whole query on single-partition input in one task, however far it explodes.
        grouped_df = (
            self.with_leaves(vectors)
            .groupBy(*group_keys)
            .agg(F.sum("copies").alias("copies"))
            .repartition(*group_keys)
        )
        round_scores = _scores_by_round(vectors.sparkSession.sparkContext)
        return grouped_df.withColumn("_steps", self.steps).select(
            LABEL, "copies", round_scores
        )

    def added_to(self, vectors: DataFrame) -> DataFrame:
        """Add this segment's contribution to the ``_log_odds`` column."""
        if self.first_weight == 1 and self.rounds == self.trees.getNumTrees:
            scored_df = self.trees.transform(vectors)
            contribution = 2 * vector_to_array("rawPrediction")[1]
        else:
            scored_df = self.with_leaves(vectors)
            contribution = array_sum(self.steps)
        return scored_df.withColumn(
            "_log_odds", col("_log_odds") + contribution
        ).select(*vectors.columns)


@dataclass(frozen=True)
class PackedSegment:
    """Like :class:`BoostingSegment`, but for trees fitted on packed blocks."""

    trees: tuple[Tree, ...]
    rate: float
    rounds: int
    first_weight: float

    @classmethod
    def read(
        cls, workspace: Workspace, path: str, rounds: int, first_weight: float
    ) -> PackedSegment:
        def deserialize_tree(depth: int, turns: list[str], **columns: list) -> Tree:
            bits = np.frombuffer(bytes.fromhex("".join(turns)), np.uint8).reshape(
                len(turns), -1
            )
            return Tree(
                depth,
                turns=bits,
                **{name: np.array(column) for name, column in columns.items()},
            )

        payload = workspace.read_json(f"{path}/trees.json")
        return cls(
            tuple(deserialize_tree(**fields) for fields in payload["trees"]),
            payload["rate"],
            rounds,
            first_weight,
        )

    def write(self, workspace: Workspace, path: str) -> None:
        def serialize_tree(tree: Tree) -> dict:
            columns = {
                name: np.asarray(column).tolist() for name, column in vars(tree).items()
            }
            return {
                **columns,
                "turns": [bytes(bits).hex() for bits in columns["turns"]],
            }

        workspace.write_json(
            f"{path}/trees.json",
            {"rate": self.rate, "trees": list(map(serialize_tree, self.trees))},
        )

    @property
    def nodes_per_tree(self) -> int:
        return sum(len(tree.left) for tree in self.trees) // len(self.trees)

    @property
    def steps(self) -> blocks.BoostingSteps:
        indexed_trees = enumerate(self.trees[: self.rounds])
        return [
            (tree, 2 * (self.rate if index else self.first_weight))
            for index, tree in indexed_trees
        ]

    def gains(
        self, workspace: Workspace, path: str
    ) -> Iterable[tuple[int, int, float]]:
        for tree, factor in self.steps:
            for node in np.flatnonzero(tree.gain):
                yield int(tree.predictor[node]), 1, float(factor / 2 * tree.gain[node])


@dataclass(frozen=True)
class BoostedTrees:
    """A boosted model together with its feature encoding. A model with no segments predicts 0.5."""

    layout: FeatureLayout
    legs: tuple[BoostingSegment | PackedSegment, ...] = ()

    leg_type = BoostingSegment

    @staticmethod
    def untrained(
        rows: DataFrame,
        predictors: Predictors,
        settings: TreeSettings,
        fits: int = 1,
        packed: bool = False,
    ) -> BoostedTrees:
        """Create an untrained model, choosing the implementation based on the row count times the number of ``fits``.

        Set ``packed`` to request the block-based implementation regardless of the row count.
        """
        if settings.bins <= MAX_PACKED_BINS and (
            packed or fits * rows.count() >= MIN_PACKED_ROWS
        ):
            return PackedTrees(
                PackedLayout.learn(rows, predictors, settings.bins, merge_alike=True)
            )
        return BoostedTrees(
            ColumnLayout.learn(rows, predictors, settings.bins, settings.merges_rows)
        )

    @property
    def rounds(self) -> int:
        return sum(segment.rounds for segment in self.legs)

    def cut_after(self, rounds: int) -> BoostedTrees:
        segments = []
        for segment in self.legs:
            if rounds > 0:
                segments.append(
                    segment
                    if rounds >= segment.rounds
                    else replace(segment, rounds=rounds)
                )
            rounds -= segment.rounds
        return replace(self, legs=tuple(segments))

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add a column with each row's predicted conversion probability."""
        return self.score_vectors(self.layout.apply(rows), name).select(
            *rows.columns, name
        )

    def score_vectors(self, vectors: DataFrame, name: str = "score") -> DataFrame:
        """Like :meth:`score`, but for rows that already have this model's ``features`` column."""
        scored_df = self._with_legs_from(0, vectors.withColumn("_log_odds", lit(0.0)))
        return scored_df.select(*vectors.columns, sigmoid(col("_log_odds")).alias(name))

    def auc_on(self, examples: TrainingExamples) -> float | None:
        """Compute the exact AUC. The examples must use this model's layout and have no segments applied yet."""
        return (
            roc_auc(self.score_vectors(examples.vectors), copies="copies").first().auc
        )

    def extended(
        self, examples: TrainingExamples, settings: TreeSettings, rounds: int
    ) -> BoostedTrees:
        """Return a copy of this model with ``rounds`` more rounds fitted on ``examples``, which must use its layout."""
        if rounds <= 0 or examples.n_vectors == 0:
            return self
        # MLlib truncates the lineage of its intermediate predictions only if a checkpoint directory is set.
        shared_folder(examples.vectors.sparkSession)
        weight = col("copies") * class_weight(col(LABEL), settings.positive_weight)
        if self.legs:
            weight = weight * F.abs(col(LABEL) - sigmoid(col("_log_odds")))
        weighted_df = self._with_legs_from(
            examples.legs_added, examples.vectors
        ).withColumn("weight", weight)
        total_weight = (
            examples.n_negatives + examples.n_positives * settings.positive_weight
        )
        if self.legs and (settings.min_leaf_weight or settings.min_gain):
            total_weight = weighted_df.agg(F.sum("weight")).first()[0]
        estimator = GBTClassifier(
            labelCol=LABEL,
            weightCol="weight",
            leafCol="_leaves",
            maxIter=rounds,
            stepSize=settings.rate,
            maxDepth=settings.depth,
            maxBins=settings.bins,
            minInstancesPerNode=settings.min_leaf_rows,
            minWeightFractionPerNode=min(settings.min_leaf_weight / total_weight, 0.49),
            minInfoGain=settings.min_gain / total_weight,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.column_share)),
            checkpointInterval=max(
                2, CHECKPOINT_EVERY_LEVELS // max(settings.depth, 1)
            ),
            seed=settings.seed + self.rounds,
        )
        gbt_model = estimator.fit(weighted_df)
        return replace(
            self,
            legs=(
                *self.legs,
                BoostingSegment(
                    gbt_model, gbt_model.getNumTrees, self._next_weight(settings)
                ),
            ),
        )

    def shares_levels(self, examples: TrainingExamples) -> bool:
        """Return whether training on ``examples`` runs each tree level as a Spark job that other models can share."""
        return False

    def followed_by(
        self, workspace: Workspace, path: str, settings: TreeSettings, rounds: int
    ) -> BoostedTrees:
        """Return this model plus the segment saved at ``path``, which :meth:`extended` must have fitted for it."""
        segment = self.leg_type.read(
            workspace, path, rounds, self._next_weight(settings)
        )
        return replace(self, legs=(*self.legs, segment))

    def carried_into(self, examples: TrainingExamples) -> TrainingExamples:
        """Return the examples with this model's log-odds materialized, dropping their previous materialization."""
        if examples.legs_added == len(self.legs):
            return examples
        materialized_df = self._stored_with_legs(examples)
        drop_materialized(examples.vectors)
        return replace(examples, vectors=materialized_df, legs_added=len(self.legs))

    def save(self, workspace: Workspace, name: str) -> None:
        def write_model(path: str) -> None:
            for index, segment in enumerate(self.legs):
                segment.write(workspace, f"{path}/leg-{index}")
            segment_metadata = [
                {"rounds": segment.rounds, "first_weight": segment.first_weight}
                for segment in self.legs
            ]
            workspace.write_json(f"{path}/model.json", {"legs": segment_metadata})
            self.layout.write(workspace, path)

        workspace.publish(f"models/{name}", write_model)

    @staticmethod
    def load(workspace: Workspace, name: str) -> BoostedTrees | None:
        """Load the model saved as ``name`` using only its files, or return ``None`` if it does not exist."""
        path = workspace.latest(f"models/{name}")
        if path is None:
            return None
        metadata = workspace.read_json(f"{path}/model.json")
        layout = ColumnLayout.read(workspace, path)
        model_cls = PackedTrees if isinstance(layout, PackedLayout) else BoostedTrees
        segments = (
            model_cls.leg_type.read(workspace, f"{path}/leg-{index}", **params)
            for index, params in enumerate(metadata["legs"])
        )
        return model_cls(layout, tuple(segments))

    def _next_weight(self, settings: TreeSettings) -> float:
        return settings.rate if self.legs else 1.0

    def _stored_with_legs(self, examples: TrainingExamples) -> DataFrame:
        return materialize_for_training(
            self._with_legs_from(examples.legs_added, examples.vectors)
        )

    def _with_legs_from(self, first_segment: int, vectors: DataFrame) -> DataFrame:
        for segment in self.legs[first_segment:]:
            vectors = segment.added_to(vectors)
        return vectors


@dataclass(frozen=True)
class PackedTrees(BoostedTrees):
    """A boosted model that uses a :class:`PackedLayout` or its equivalent for text features."""

    leg_type = PackedSegment

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        scored_df = self.layout.with_log_odds(rows, self._steps_from(0))
        return scored_df.select(*rows.columns, sigmoid(col("_log_odds")).alias(name))

    def score_vectors(self, vectors: DataFrame, name: str = "score") -> DataFrame:
        scored_df = self.layout.with_vector_log_odds(vectors, self._steps_from(0))
        return scored_df.select(*vectors.columns, sigmoid(col("_log_odds")).alias(name))

    def auc_on(self, examples: TrainingExamples) -> float | None:
        return _compute_packed_aucs(examples, [self._steps_from(0)])[0]

    def aucs_in_leg(self, index: int, examples: TrainingExamples) -> list[float | None]:
        """Compute the exact AUC after each round of a segment. The examples must have all earlier segments applied."""
        return _compute_packed_aucs(
            examples, [[step] for step in self.legs[index].steps]
        )

    def extended(
        self, examples: TrainingExamples, settings: TreeSettings, rounds: int
    ) -> BoostedTrees:
        if rounds <= 0 or examples.n_vectors == 0:
            return self
        return _add_packed_segments([(self, examples)], settings, rounds)[0]

    def shares_levels(self, examples: TrainingExamples) -> bool:
        return examples.n_vectors * examples.row_cost > blocks.MIN_TASK_ROWS

    def next_leg(
        self, examples: TrainingExamples, settings: TreeSettings
    ) -> tuple[DataFrame, blocks.SegmentPlan]:
        """Return the training blocks and the plan for the next segment."""
        blocks_df = (
            examples.vectors
            if examples.legs_added == len(self.legs)
            else self._stored_with_legs(examples)
        )
        total_weight = (
            examples.n_negatives + examples.n_positives * settings.positive_weight
        )
        if self.legs and (settings.min_leaf_weight or settings.min_gain):
            total_weight = blocks.total_error_weight(
                blocks_df, settings.positive_weight
            )
        return blocks_df, self._plan(settings, total_weight)

    def with_leg(self, trees: Sequence[Tree], settings: TreeSettings) -> PackedTrees:
        segment = PackedSegment(
            tuple(trees), settings.rate, len(trees), self._next_weight(settings)
        )
        return replace(self, legs=(*self.legs, segment))

    def _plan(self, settings: TreeSettings, total_weight: float) -> blocks.SegmentPlan:
        layout, widths = self.layout, self.layout.widths
        rules = SplitRules(
            depth=settings.depth,
            widths=widths,
            n_categorical=layout.n_categorical,
            tried=math.ceil(settings.column_share * len(widths)),
            min_rows=settings.min_leaf_rows,
            min_weight=min(settings.min_leaf_weight, 0.49 * total_weight),
            min_gain=settings.min_gain / total_weight,
            sparse=layout.is_sparse,
        )
        seed = settings.seed + self.rounds
        return blocks.SegmentPlan(
            rules,
            settings.rate,
            settings.row_share,
            settings.positive_weight,
            bool(self.legs),
            seed,
        )

    def _steps_from(self, first_segment: int) -> blocks.BoostingSteps:
        return [step for segment in self.legs[first_segment:] for step in segment.steps]

    def _stored_with_legs(self, examples: TrainingExamples) -> DataFrame:
        return blocks.apply_steps(
            examples.vectors, self._steps_from(examples.legs_added)
        )


# Maps each fit ID to a model and its training examples.
FitInputs = Mapping[int, tuple[BoostedTrees, TrainingExamples]]


def extended_together(
    fits: FitInputs, settings: TreeSettings, rounds: int
) -> dict[int, BoostedTrees]:
    """Extend each model as in :meth:`BoostedTrees.extended`, sharing one Spark job per tree level if all support it."""
    if len(fits) > 1 and all(
        model.shares_levels(examples) for model, examples in fits.values()
    ):
        return dict(
            zip(
                fits,
                _add_packed_segments(list(fits.values()), settings, rounds),
                strict=True,
            )
        )
    return {
        fit_id: model.extended(examples, settings, rounds)
        for fit_id, (model, examples) in fits.items()
    }


def load_feature_importances(
    workspace: Workspace, name: str, model: BoostedTrees
) -> DataFrame:
    """Rank the features of the model saved as ``name`` by their share of the total split gain.

    MLlib's built-in importances weight all trees equally, however little a late tree contributes. The saved node table
    provides what is needed to weight each split: its gain, its total sample weight and the weight of its tree.
    """
    feature_names = model.layout.predictors.names
    n_splits = dict.fromkeys(feature_names, 0)
    gains = dict.fromkeys(feature_names, 0.0)
    for index, segment in enumerate(model.legs):
        for feature_index, split_count, total_gain in segment.gains(
            workspace, f"{workspace.require(f'models/{name}')}/leg-{index}"
        ):
            n_splits[feature_names[feature_index]] += split_count
            gains[feature_names[feature_index]] += total_gain
    gain_shares = {
        feature: gain / (sum(gains.values()) or 1.0) for feature, gain in gains.items()
    }
    ranked_features = sorted(
        feature_names, key=lambda feature: (-gain_shares[feature], feature)
    )
    return create_small_df(
        workspace.spark,
        [
            (feature, n_splits[feature], gain_shares[feature], rank)
            for rank, feature in enumerate(ranked_features, 1)
        ],
        "predictor string, n_splits bigint, gain_share double, importance_rank int",
    )


def _add_packed_segments(
    fits: Sequence[tuple[PackedTrees, TrainingExamples]],
    settings: TreeSettings,
    rounds: int,
) -> list[PackedTrees]:
    spark = fits[0][1].vectors.sparkSession
    n_vectors = sum(examples.n_vectors * examples.row_cost for _, examples in fits)
    with scratch_scope():
        block_dfs, plans = zip(
            *map_concurrently(
                spark, lambda fit: fit[0].next_leg(fit[1], settings), fits
            ),
            strict=True,
        )
        segments = blocks.fit_boosted_segments(block_dfs, n_vectors, plans, rounds)
    return [
        model.with_leg(trees, settings)
        for (model, _), trees in zip(fits, segments, strict=True)
    ]


def _compute_packed_aucs(
    examples: TrainingExamples, stages: list[blocks.BoostingSteps]
) -> list[float | None]:
    if not (examples.n_positives and examples.n_negatives):
        return [None] * len(stages)
    scaled_counts = (
        examples.row_cost * count
        for count in (examples.n_vectors, examples.n_positives)
    )
    return blocks.compute_staged_aucs(examples.vectors, *scaled_counts, stages)


@lru_cache(maxsize=1)
def _scores_by_round(_: SparkContext) -> Column:
    """Build the per-round score expression. Cached per SparkContext because every segment of every fold uses it."""
    return posexplode_outer(cumulative_sums(col("_steps"), col("_log_odds"))).alias(
        "step", "score"
    )
