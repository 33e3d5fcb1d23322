"""Gradient boosting and AUC computation on examples packed into blocks, using one byte per feature and row.

A block is one row of a Spark DataFrame and holds examples of a single class: their bin indices (``codes``), their
duplicate counts (``copies``), the ``log_odds`` from completed segments and the running log-odds of the current segment
(``progress``). Each tree level is one aggregation over all blocks that returns only per-bin histograms. A ``sparse``
block stores its bin indices as :class:`SparseCodes`.
"""

from __future__ import annotations

import gc
import math
import os
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, product
from operator import add, itemgetter
from types import SimpleNamespace as Block

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, shiftleft, unwrap_udt

from clickmill.learning.bin_sums import DenseHistogram
from clickmill.learning.draws import BinomialSampler
from clickmill.learning.histogram_trees import (
    ROWS,
    MAX_SWEEP_LEVELS,
    TARGET,
    WEIGHT,
    TreeLevel,
    TreeRouter,
    SplitRules,
    Tree,
    grow_trees,
    growth,
)
from clickmill.learning.sparse_codes import (
    SPARSE_BLOCK_ROWS,
    SparseCodes,
    SparseHistogram,
)
from clickmill.session import (
    checkpointed,
    drop_materialized,
    map_concurrently,
    materialized,
    side_by_side,
)
from clickmill.sources.tables import LABEL

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2**16
# Every tree level launches new tasks, so a task needs about this many rows to justify the overhead.
MIN_TASK_ROWS = 700_000
# If each level already needs its own Spark job, shrink tasks by up to this factor to use idle cores.
IDLE_CORE_SPLIT = 3
MAX_TASK_ROWS = 4_000_000
# Limit task growth under concurrent fits to this factor, so a large fit that outlasts the others still uses all cores.
MAX_TASK_GROWTH = 6
# Maximum number of rows per class that one task ranks when computing AUC.
MAX_RANKED_ROWS = 1_000_000
# Materialize ``progress`` at this interval to limit recomputation after an executor is lost.
STORE_EVERY_ROUNDS = 32
# Maximum number of rounds fitted on one cached copy of the blocks. Each level applies any pending trees on the fly.
ROUNDS_PER_CACHE = 4
# Above this many partitions, use treeReduce to combine partial results on the executors first.
MAX_DIRECT_RESULTS = 64
# Upper bound on the size of one block's temporary arrays.
WORKING_MEMORY_BYTES = 30 * 2**20

_WORKER_PREPARED_ENV_VAR = "CLICKMILL_WORKER_PREPARED"
_BLOCK_SCHEMA = "label bigint, codes binary, copies binary, log_odds binary, progress binary, sparse boolean"

# Pairs of a tree and the factor that scales its contribution to the log-odds.
BoostingSteps = Sequence[tuple[Tree, float]]


@dataclass(frozen=True)
class SegmentPlan:
    """Training parameters for one segment. If ``follows`` is set, rows are weighted by the earlier segments' error."""

    rules: SplitRules
    rate: float
    row_share: float
    positive_weight: float
    follows: bool
    seed: int

    def factor(self, number: int) -> float:
        return 2 * (self.rate if number else 1.0)

    def steps(self, trees: Sequence[Tree], first_round: int) -> BoostingSteps:
        """Pair each of the ``trees`` with its scale factor, numbering the rounds from ``first_round``."""
        return [
            (tree, self.factor(number))
            for number, tree in enumerate(trees, first_round)
        ]

    def random(self, number: int, *salt: int) -> np.random.Generator:
        return np.random.default_rng([(self.seed + number) % 2**64, *salt])


def pack_bin_columns(bin_cols: Sequence[str]) -> dict[str, Column]:
    """Pack ``bin_cols``, which hold integers from 0 to 255, into 64-bit columns of eight values each.

    Spark's row format uses eight bytes even for a one-byte field, and hashes, compares and converts each column
    separately.
    """

    def pack_word(cols: Sequence[str]) -> Column:
        shifted = (
            shiftleft(col(name).cast("long"), 8 * byte_index)
            for byte_index, name in enumerate(cols)
        )
        return reduce(lambda low, high: low.bitwiseOR(high), shifted)

    return {
        f"_bins_from_{start}": pack_word(bin_cols[start : start + 8])
        for start in range(0, len(bin_cols), 8)
    }


def packed(
    rows: DataFrame, packed_cols: Sequence[str], n_features: int, copies: str
) -> DataFrame:
    """Materialize labeled rows as blocks, given the :func:`pack_bin_columns` output for ``n_features`` features.

    Dropping the returned DataFrame does not delete its files.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_blocks(buffered: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            labels, counts, *words = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            codes = _unpack_bin_codes(words, n_features)
            for label in np.unique(labels).tolist():
                class_counts = counts[labels == label]
                class_counts = class_counts.astype(
                    np.min_scalar_type(class_counts.max())
                )
                fields = {
                    "label": label,
                    "codes": codes[:, labels == label].tobytes(),
                    "copies": class_counts.tobytes(),
                }
                initial_scores = {
                    "log_odds": bytes(8 * len(class_counts)),
                    "progress": b"",
                }
                yield pa.RecordBatch.from_pylist(
                    [{**fields, **initial_scores, "sparse": False}]
                )

        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= BLOCK_ROWS:
                yield from build_blocks(buffered)
                buffered = []
        if buffered:
            yield from build_blocks(buffered)

    return _materialize_blocks(
        rows.select(LABEL, copies, *packed_cols).mapInArrow(
            pack_partition, _BLOCK_SCHEMA
        )
    ).select("*")


def pack_sparse_blocks(
    rows: DataFrame, vector_col: str, edges: np.ndarray, widths: np.ndarray
) -> DataFrame:
    """Like :func:`packed`, but for a sparse ``vector_col``, which is binned with :meth:`SparseCodes.binned`."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy()
            for label in np.unique(labels).tolist():
                for codes in _iter_sparse_blocks(
                    *batch.filter(labels == label).columns[1:], edges, widths
                ):
                    fields = {
                        "label": label,
                        "codes": codes.tobytes(),
                        "copies": b"\1" * codes.n_rows,
                    }
                    initial_scores = {
                        "log_odds": bytes(8 * codes.n_rows),
                        "progress": b"",
                    }
                    yield pa.RecordBatch.from_pylist(
                        [{**fields, **initial_scores, "sparse": True}]
                    )

    return _materialize_blocks(
        rows.select(LABEL, *_sparse_vector_fields(vector_col)).mapInArrow(
            pack_partition, _BLOCK_SCHEMA
        )
    ).select("*")


def apply_steps(
    blocks: DataFrame, steps: BoostingSteps, column: str = "log_odds"
) -> DataFrame:
    """Materialize a copy of the blocks with the steps' predictions added to ``column`` (log_odds or progress)."""

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        routers = _build_routers(steps)
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = _deserialize_block(row)
            updated = _after(routers, block.codes, getattr(block, column))
            yield pa.RecordBatch.from_pylist([{**row, column: updated.tobytes()}])

    return _materialize_blocks(blocks.mapInArrow(update_partition, _BLOCK_SCHEMA))


def predict_log_odds(steps: BoostingSteps, bin_cols: Sequence[str]) -> Column:
    """Return the log-odds predicted by ``steps`` for unpacked rows whose bin indices are in ``bin_cols``."""
    routers = _build_routers(steps)

    def predict_batch(*columns: pa.Array) -> pa.Array:
        prepare_worker()
        codes = _unpack_bin_codes(
            [column.to_numpy() for column in columns], len(bin_cols)
        )
        return pa.array(_after(routers, codes, np.zeros(codes.shape[1])))

    return arrow_udf(predict_batch, "double")(*pack_bin_columns(bin_cols).values())


def predict_sparse_log_odds(
    steps: BoostingSteps, vector_col: str, edges: np.ndarray, widths: np.ndarray
) -> Column:
    """Like :func:`predict_log_odds`, but for rows with a sparse ``vector_col``."""
    # Allocate bins only for features that at least one tree uses.
    is_used = np.zeros(len(widths), bool)
    for tree, _ in steps:
        is_used[tree.predictor] = True
    widths = np.where(is_used, widths, 1)

    def predict_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        chunks = _iter_sparse_blocks(indices, values, edges, widths)
        routers = _build_routers(steps)
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        _after(routers, codes, np.zeros(codes.n_rows))
                        for codes in chunks
                    ),
                ]
            )
        )

    return arrow_udf(predict_batch, "double")(*_sparse_vector_fields(vector_col))


def total_error_weight(blocks: DataFrame, positive_weight: float) -> float:
    """Return the total sample weight after reweighting each row by the earlier segments' error."""
    return (
        blocks.rdd.map(_deserialize_block)
        .map(lambda block: block.copies @ _sample_weights(block, positive_weight, True))
        .sum()
    )


def fit_boosted_segments(
    block_dfs: Sequence[DataFrame],
    n_vectors: int,
    plans: Sequence[SegmentPlan],
    rounds: int,
) -> list[list[Tree]]:
    """Fit one segment per DataFrame of blocks and return its trees. ``n_vectors`` is the total across ``block_dfs``.

    A segment's first tree fits the labels encoded as -1 and 1. Later trees fit the logistic loss's negative gradient.
    """
    spark = block_dfs[0].sparkSession
    segments = [[] for _ in plans]
    n_tasks = choose_task_count(block_dfs[0], n_vectors, MIN_TASK_ROWS)
    if n_tasks > 1:
        n_tasks = choose_task_count(
            block_dfs[0], n_vectors, math.ceil(MIN_TASK_ROWS / IDLE_CORE_SPLIT)
        )
    for first_round in range(0, rounds, STORE_EVERY_ROUNDS):
        round_range = range(first_round, min(first_round + STORE_EVERY_ROUNDS, rounds))
        if n_tasks == len(plans) == 1:
            blocks_rdd = (
                block_dfs[0]
                .coalesce(n_tasks)
                .rdd.mapPartitions(partial(_prepare_training_blocks, plans[0]))
            )
            grow_fn = partial(_grow_trees_in_task, plans[0], round_range, n_vectors)
            new_trees = [
                [
                    Tree(**fields)
                    for fields in blocks_rdd.mapPartitions(grow_fn).collect()
                ]
            ]
        else:
            task_rows = n_vectors // max(n_tasks, len(plans))
            new_trees = _grow_trees_distributed(
                spark,
                plans,
                round_range,
                task_rows,
                _union_blocks_by_fit(block_dfs, plans, n_tasks),
            )
        segments = list(map(add, segments, new_trees))
        previous_dfs = block_dfs
        if round_range.stop < rounds:
            steps = [
                plan.steps(trees, first_round)
                for plan, trees in zip(plans, new_trees, strict=True)
            ]
            block_dfs = map_concurrently(
                spark,
                lambda args: apply_steps(*args, "progress"),
                zip(previous_dfs, steps, strict=True),
            )
        for df in previous_dfs if first_round else ():
            drop_materialized(df)
    return segments


def compute_staged_aucs(
    blocks: DataFrame, n_vectors: int, n_positives: int, stages: Sequence[BoostingSteps]
) -> list[float]:
    """Compute the exact AUC after each cumulative stage, counting ties as half. Both classes must be present.

    Size-bounded partitions of positives, which are rare in click logs, are cross joined with those of negatives. Each
    task counts the pairs in which the positive scores higher, so scores are never shuffled or collected.
    """

    def get_class_partitions(label: int, n_partitions: int) -> RDD:
        return (
            blocks.where(col("label") == label)
            .coalesce(n_partitions)
            .rdd.glom()
            .filter(len)
        )

    positives = get_class_partitions(
        1, math.ceil(min(n_positives, n_vectors) / MAX_RANKED_ROWS)
    )
    negatives = get_class_partitions(
        0, choose_task_count(blocks, n_vectors, MIN_TASK_ROWS, MAX_RANKED_ROWS)
    )
    try:
        pair_counts = (
            positives.persist()
            .cartesian(negatives)
            .map(lambda pair: _count_doubled_wins(stages, *pair))
        )
        doubled_pairs, *doubled_wins = total(pair_counts)
    finally:
        positives.unpersist()
    return [wins / doubled_pairs for wins in doubled_wins]


def choose_task_count(
    table: DataFrame,
    n_rows: int,
    min_task_rows: int,
    max_task_rows: int = MAX_TASK_ROWS,
) -> int:
    """Target ``min_task_rows`` per task, using no more task waves than the ``max_task_rows`` limit requires.

    Concurrent fits get larger tasks, since small ones would only queue and add startup overhead.
    """
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    standalone_tasks = math.ceil(n_rows / min_task_rows)
    concurrent_tasks = max(
        math.ceil(standalone_tasks / min(side_by_side(), MAX_TASK_GROWTH)),
        math.ceil(n_rows / max_task_rows),
        2,
    )
    return min(
        standalone_tasks,
        concurrent_tasks,
        n_cores * math.ceil(n_rows / max_task_rows / n_cores),
    )


def total(sums: RDD, combine: Callable = add) -> np.ndarray | dict:
    return (
        sums.reduce(combine)
        if sums.getNumPartitions() <= MAX_DIRECT_RESULTS
        else sums.treeReduce(combine)
    )


def _materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Write the blocks to small files, so that Spark distributes them evenly and read batches stay small."""
    return materialized(blocks, rows_per_file=2)


def prepare_worker() -> None:
    """Tune GC and memory allocation once per Python worker, as their overhead would otherwise dominate short tasks."""
    if _WORKER_PREPARED_ENV_VAR not in os.environ:
        os.environ[_WORKER_PREPARED_ENV_VAR] = "1"
        # The worker runs garbage collection after every task. Exclude the loaded libraries from those scans.
        gc.freeze()
        # After freeing an allocation this large, glibc reuses the memory of temporary arrays instead of unmapping it.
        np.empty(WORKING_MEMORY_BYTES, np.uint8)


def _unpack_bin_codes(words: Sequence[np.ndarray], n_features: int) -> np.ndarray:
    """Unpack the 64-bit words from :func:`pack_bin_columns` into one row of bin indices per feature."""
    feature_codes = [
        codes
        for word in words
        for codes in np.asarray(word, "<i8").view(np.uint8).reshape(-1, 8).T
    ]
    return np.array(feature_codes[:n_features])


def _sparse_vector_fields(vector_col: str) -> list[Column]:
    return [
        unwrap_udt(vector_col)[field].alias(field) for field in ("indices", "values")
    ]


def _iter_sparse_blocks(
    indices: pa.Array, values: pa.Array, edges: np.ndarray, widths: np.ndarray
) -> Iterator[SparseCodes]:
    for start in range(0, len(indices), SPARSE_BLOCK_ROWS):
        yield SparseCodes.binned(
            *(array.slice(start, SPARSE_BLOCK_ROWS) for array in (indices, values)),
            edges,
            widths,
        )


def _deserialize_block(row: Row | dict) -> Block:
    log_odds = np.frombuffer(row["log_odds"])
    if row["sparse"]:
        codes = SparseCodes.from_bytes(row["codes"], len(log_odds))
    else:
        codes = np.frombuffer(row["codes"], np.uint8).reshape(-1, len(log_odds))
    return Block(
        label=row["label"],
        codes=codes,
        copies=np.frombuffer(row["copies"], f"u{len(row['copies']) // len(log_odds)}"),
        log_odds=log_odds,
        progress=(
            np.frombuffer(row["progress"])
            if row["progress"]
            else np.zeros(len(log_odds))
        ),
    )


def _build_routers(steps: BoostingSteps) -> list[TreeRouter]:
    return [TreeRouter(tree, factor) for tree, factor in steps]


def _after(
    routers: Sequence[TreeRouter], codes: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return ``log_odds`` plus each tree's predictions, rounding to the input dtype after every tree."""
    for router in routers:
        updated = router.predict(codes)
        updated += log_odds
        log_odds = updated.astype(log_odds.dtype, copy=False)
    return log_odds


def _absolute_error(label: int, log_odds: np.ndarray) -> np.ndarray:
    """Return ``|label - p|``, where ``p`` is the predicted probability."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(log_odds if label else -log_odds))


def _sample_weights(
    block: Block, positive_weight: float, weight_by_error: bool
) -> np.ndarray:
    errors = (
        _absolute_error(block.label, block.log_odds)
        if weight_by_error
        else np.ones(len(block.copies))
    )
    return errors * (positive_weight if block.label else 1.0)


def _order_negatives_first(rows: Iterable[Row]) -> Iterator[Row]:
    """Yield a partition's negative blocks before its positive ones, as runs of unit-weight rows are cheaper to sum."""
    positives = []
    for row in rows:
        if row["label"]:
            positives.append(row)
        else:
            yield row
    yield from positives


def _prepare_training_blocks(plan: SegmentPlan, rows: Iterable[Row]) -> Iterator[Block]:
    """Decode the block fields that each tree level needs.

    Single precision is enough for choosing splits. Histogram sums and scores use double precision.
    """
    for row in _order_negatives_first(rows):
        block = _deserialize_block(row)
        yield Block(
            label=block.label,
            codes=block.codes,
            copies=block.copies,
            weight=_sample_weights(block, plan.positive_weight, plan.follows).astype(
                np.float32
            ),
            progress=block.progress.astype(np.float32),
            salt=zlib.crc32(row["codes"], block.label),
            reached=None,
        )


def _rounds_per_cache(plan: SegmentPlan, task_rows: int) -> int:
    """Return the number of rounds to fit before re-caching the blocks.

    Re-caching delays a round's first job. Reapplying pending trees is cheaper only for shallow trees in small tasks.
    """
    return (
        ROUNDS_PER_CACHE
        if plan.rules.depth <= MAX_SWEEP_LEVELS and task_rows <= MIN_TASK_ROWS
        else 1
    )


def _advance_and_sample_blocks(
    plan: SegmentPlan,
    numbers: Sequence[int],
    steps: BoostingSteps,
    blocks: Iterable[Block],
) -> Iterator[Block]:
    """Apply ``steps`` to each block and attach its subsample counts (``drawn``) for each round in ``numbers``."""
    prepare_worker()
    routers = _build_routers(steps)
    sampler = BinomialSampler(plan.row_share)
    for block in blocks:
        sample_counts = {
            number: sampler.of(block.copies, plan.random(number, block.salt))
            for number in numbers
        }
        yield Block(
            **vars(block)
            | {
                "progress": _after(routers, block.codes, block.progress),
                "drawn": sample_counts,
            }
        )


def _compute_level_histograms(
    rules: SplitRules,
    n_rows: int,
    number: int,
    pending: BoostingSteps,
    tree: Tree,
    nodes: np.ndarray,
    blocks: Iterable[Block],
) -> list[np.ndarray]:
    """Build histograms of the sampled rows that reach ``nodes`` in round ``number``, for a task of about ``n_rows``.

    ``pending`` holds the steps not yet included in the blocks' ``progress``. Blocks that stay within one task cache
    their node assignments in ``reached`` between levels.
    """
    prepare_worker()
    histogram = (
        SparseHistogram(rules.widths, len(nodes))
        if rules.sparse
        else DenseHistogram(rules.widths, len(nodes), n_rows)
    )
    router = TreeRouter(tree)
    pending_routers = _build_routers(pending)
    node_to_slot = np.full(len(tree.left), -1, np.int32)
    node_to_slot[nodes] = np.arange(len(nodes))
    for block in blocks:
        codes, sample_counts, weight, progress = (
            block.codes,
            block.drawn[number],
            block.weight,
            block.progress,
        )
        row_indices = slots = None
        # Most rows are sampled, so at the root it is cheaper to add zeros for the rest than to filter them out.
        if tree.depth or rules.sparse:
            node_ids = block.reached = router.nodes_of(codes, block.reached)
            row_indices = np.flatnonzero(
                _node_mask(node_to_slot >= 0, node_ids) & (sample_counts > 0)
            )
            sample_counts, weight, progress = (
                array.take(row_indices, mode="wrap")
                for array in (sample_counts, weight, progress)
            )
            slots = node_to_slot.take(
                node_ids.take(row_indices, mode="wrap"), mode="wrap"
            )
            if not rules.sparse:
                codes, row_indices = codes.take(row_indices, axis=1, mode="wrap"), None
        if rules.sparse:
            progress = _after(pending_routers, codes, block.progress).take(row_indices)
        else:
            progress = _after(pending_routers, codes, progress)
        histogram.add(
            codes,
            row_indices,
            slots,
            _compute_histogram_contributions(
                number, block.label, sample_counts, weight, progress
            ),
        )
    return [histogram.result()]


def _node_mask(is_selected: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return ``is_selected[nodes]``. For uint8 ids, ``bytearray.translate`` is several times faster than indexing."""
    if nodes.dtype != np.uint8:
        return is_selected.take(nodes)
    return np.frombuffer(
        bytearray(nodes).translate(is_selected.tobytes().ljust(256)), bool
    )


def _compute_histogram_contributions(
    number: int, label: int, drawn: np.ndarray, weight: np.ndarray, progress: np.ndarray
) -> np.ndarray:
    """Return each example's contribution to the row count, weight and target sums in round ``number``."""
    sign = 1 if label else -1
    contributions = np.empty((3, len(drawn)))
    contributions[ROWS], contributions[WEIGHT] = drawn, weight
    contributions[TARGET] = (
        4 * sign * _absolute_error(label, progress) if number else sign
    )
    contributions[WEIGHT] *= contributions[ROWS]
    contributions[TARGET] *= contributions[WEIGHT]
    return contributions


def _union_blocks_by_fit(
    block_dfs: Sequence[DataFrame], plans: Sequence[SegmentPlan], n_tasks: int
) -> RDD:
    """Union the blocks of all fits into one RDD keyed by fit index."""
    union_df = reduce(
        DataFrame.union,
        (df.withColumn("fit", lit(fit_id)) for fit_id, df in enumerate(block_dfs)),
    )
    prepare_fns = {
        fit_id: partial(_prepare_training_blocks, plan)
        for fit_id, plan in enumerate(plans)
    }
    return _map_partitions_by_fit(
        union_df.coalesce(n_tasks).rdd.keyBy(itemgetter("fit")), prepare_fns
    )


def _map_partitions_by_fit(
    pooled: RDD, fns_by_fit: Mapping[int, Callable[[Iterable], Iterable]]
) -> RDD:
    """Like ``mapPartitions``, but with a separate function per fit. Fits missing from ``fns_by_fit`` are dropped."""

    def map_partition(pairs: Iterable[tuple]) -> Iterator[tuple]:
        for fit_id, group in groupby(pairs, itemgetter(0)):
            if fit_id in fns_by_fit:
                yield from (
                    (fit_id, result)
                    for result in fns_by_fit[fit_id](map(itemgetter(1), group))
                )

    return pooled.mapPartitions(map_partition)


def _merge_sums_by_fit(
    left: dict[int, np.ndarray], right: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return left | {
        fit_id: left[fit_id] + sums if fit_id in left else sums
        for fit_id, sums in right.items()
    }


def _grow_trees_distributed(
    spark: SparkSession,
    plans: Sequence[SegmentPlan],
    numbers: range,
    task_rows: int,
    blocks: RDD,
) -> list[list[Tree]]:
    """Grow the trees of all fits in lockstep, so each level takes one Spark job regardless of the number of fits."""
    segments = [[] for _ in plans]
    cache_interval = _rounds_per_cache(plans[0], task_rows)

    def get_steps_since(first_round: int, fit_id: int) -> BoostingSteps:
        return plans[fit_id].steps(
            segments[fit_id][first_round - numbers.start :], first_round
        )

    def aggregate_histograms(
        blocks: RDD, cached_round: int, number: int, levels: Mapping[int, TreeLevel]
    ) -> dict[int, np.ndarray]:
        histogram_fns = {
            fit_id: partial(
                _compute_level_histograms,
                plans[fit_id].rules,
                task_rows,
                number,
                get_steps_since(cached_round, fit_id),
                *level,
            )
            for fit_id, level in levels.items()
        }
        return total(
            _map_partitions_by_fit(blocks, histogram_fns).map(
                lambda pair: dict([pair])
            ),
            _merge_sums_by_fit,
        )

    with ExitStack() as stack:
        for first_round in numbers[::cache_interval]:
            round_range = range(
                first_round, min(first_round + cache_interval, numbers.stop)
            )
            cached_round = max(first_round - cache_interval, numbers.start)
            sample_fns = {
                fit_id: partial(
                    _advance_and_sample_blocks,
                    plan,
                    round_range,
                    get_steps_since(cached_round, fit_id),
                )
                for fit_id, plan in enumerate(plans)
            }
            previous_blocks, blocks = blocks, _map_partitions_by_fit(blocks, sample_fns)
            stack.callback(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist)
            if first_round == numbers.start and len(numbers) > ROUNDS_PER_CACHE:
                stack.enter_context(checkpointed(spark, blocks))
            for number in round_range:
                growers = [growth(plan.rules, plan.random(number)) for plan in plans]
                for segment, tree in zip(
                    segments,
                    grow_trees(
                        partial(aggregate_histograms, blocks, first_round, number),
                        growers,
                    ),
                    strict=True,
                ):
                    segment.append(tree)
                if number == first_round:
                    previous_blocks.unpersist()
    return segments


def _grow_trees_in_task(
    plan: SegmentPlan, numbers: range, n_rows: int, blocks: Iterable[Block]
) -> list[dict]:
    """Grow trees within a single task. With no histograms to merge across tasks, this saves a Spark job per level."""

    def compute_histograms(
        blocks: list[Block], number: int, levels: Mapping[int, TreeLevel]
    ) -> dict[int, np.ndarray]:
        return dict(
            enumerate(
                _compute_level_histograms(
                    plan.rules, n_rows, number, (), *levels[0], blocks
                )
            )
        )

    trees = []
    for number in numbers:
        blocks = list(
            _advance_and_sample_blocks(
                plan, [number], plan.steps(trees[-1:], number - 1), blocks
            )
        )
        trees += grow_trees(
            partial(compute_histograms, blocks, number),
            [growth(plan.rules, plan.random(number))],
        )
    return list(map(vars, trees))


def _count_doubled_wins(
    stages: Sequence[BoostingSteps], positives: list[Row], negatives: list[Row]
) -> np.ndarray:
    """Return twice the pair count, followed by twice the positives' wins (Mann-Whitney U) after each stage.

    The counts are Python integers to avoid overflow.
    """

    def score_stages(rows: list[Row]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        blocks = list(map(_deserialize_block, rows))

        def apply_stage(steps: BoostingSteps) -> np.ndarray:
            routers = _build_routers(steps)
            for block in blocks:
                block.log_odds = _after(routers, block.codes, block.log_odds)
            return np.concatenate([block.log_odds for block in blocks])

        return np.concatenate([block.copies.astype(np.int64) for block in blocks]), map(
            apply_stage, stages
        )

    prepare_worker()
    (pos_copies, pos_scores), (neg_copies, neg_scores) = score_stages(
        positives
    ), score_stages(negatives)
    wins = [
        sum(
            _count_doubled_wins_between(*pos_ranks, *neg_ranks)
            for pos_ranks, neg_ranks in product(*stage_ranks)
        )
        for stage_ranks in zip(
            _rank_staged_scores(pos_copies, pos_scores),
            _rank_staged_scores(neg_copies, neg_scores),
            strict=True,
        )
    ]
    return np.array([2 * int(pos_copies.sum()) * int(neg_copies.sum()), *wins], object)


def _rank_staged_scores(
    copies: np.ndarray, staged_scores: Iterable[np.ndarray]
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Yield two rankings per stage: one counting each example once, and one for the extra copies of duplicates.

    A ranking holds the sorted distinct scores and the number of rows below each, followed by the total. A plain sort
    is several times faster than an argsort, so only the extra copies are sorted together with their counts.
    """
    duplicate_indices = np.flatnonzero(copies > 1)
    extra_copies = copies.take(duplicate_indices) - 1
    for scores in staged_scores:
        duplicate_scores = scores.take(duplicate_indices, mode="wrap")
        order = duplicate_scores.argsort()
        scores.sort()
        distinct, starts = _find_runs(duplicate_scores.take(order, mode="wrap"))
        yield [
            _find_runs(scores),
            (
                distinct,
                np.append(0, extra_copies.take(order, mode="wrap").cumsum())[starts],
            ),
        ]


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the start offset of each run, with the array length as the final offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_boundary)
    return sorted_values[starts[:-1]], starts


def _count_doubled_wins_between(
    pos_scores: np.ndarray,
    pos_cum_counts: np.ndarray,
    neg_scores: np.ndarray,
    neg_cum_counts: np.ndarray,
) -> int:
    """Count 2 for each pair in which the positive scores higher and 1 for each tie.

    ``neg_scores`` are distinct, so one binary search finds both the lower and the tied scores.
    """
    if not (len(pos_scores) and len(neg_scores)):
        return 0
    indices = neg_scores.searchsorted(pos_scores)
    is_tied = neg_scores.take(indices, mode="clip") == pos_scores
    return int(
        np.diff(pos_cum_counts)
        @ (neg_cum_counts[indices] + neg_cum_counts[indices + is_tied])
    )
