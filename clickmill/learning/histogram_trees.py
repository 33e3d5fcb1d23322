"""Histogram-based regression trees, grown level by level using the same split rules as MLlib's boosted trees.

Each split maximizes the reduction in weighted variance. Numeric predictors are split at a bin threshold, and
categories are ordered by mean target first. The histograms (per-bin sums) are aggregated wherever the rows are
stored, and their size depends only on the tree, not on the row count.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Indices into the first axis of every histogram: row count, total weight and weighted target sum.
ROWS, WEIGHT, TARGET = range(3)
# Gains and fractions of the total weight below these thresholds are treated as floating-point error.
GAIN_EPSILON = 1e-14
WEIGHT_EPSILON = 1e-12
# Near the root, a vectorized byte comparison per node is cheaper than a lookup per row, unless there are few rows.
MAX_SWEEP_LEVELS = 5
MIN_SWEEP_ROWS = 8_192
# Deeper levels are traversed in batches of this size so that the rows' positions stay in the CPU cache.
TRAVERSAL_BATCH_ROWS = 16_384


@dataclass(frozen=True)
class SplitRules:
    """Split parameters. Each node samples ``tried`` predictors. The first ``n_categorical`` predictors are categorical.

    ``widths`` holds each predictor's bin count. With ``sparse``, predictors are numeric and each node's histogram is a
    flat array: the node totals first, followed by each predictor's bins starting at bin 1.
    """

    depth: int
    widths: np.ndarray
    n_categorical: int
    tried: int
    min_rows: int
    min_weight: float
    min_gain: float
    sparse: bool = False

    @property
    def bins(self) -> int:
        return max(2, int(self.widths.max()))


@dataclass(frozen=True, eq=False)
class Tree:
    """A tree stored as arrays indexed by node. Children are ``left`` and ``left + 1``; a leaf's ``left`` is itself.

    ``turns`` is a bitmask of the bins that go right, and ``gain`` is the split's reduction in weighted variance.
    """

    depth: int
    predictor: np.ndarray
    left: np.ndarray
    turns: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def nodes_of(self, bin_codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. ``bin_codes`` holds one array of bin indices per predictor."""
        return TreeRouter(self).nodes_of(bin_codes)

    def split(
        self,
        nodes: np.ndarray,
        predictor: np.ndarray,
        goes_right: np.ndarray,
        gain: np.ndarray,
        values: np.ndarray,
    ) -> Tree:
        """Return a tree one level deeper, with each leaf in ``nodes`` split into two children with ``values``."""
        children = len(self.left) + np.arange(2 * len(nodes))

        def extend_array(
            array: np.ndarray,
            parent_values: np.ndarray,
            child_values: np.ndarray | int = 0,
        ) -> np.ndarray:
            extended = np.concatenate(
                [
                    array,
                    np.full(
                        (len(children), *array.shape[1:]), child_values, array.dtype
                    ),
                ]
            )
            extended[nodes] = parent_values
            return extended

        return Tree(
            self.depth + 1,
            extend_array(self.predictor, predictor),
            extend_array(self.left, children[::2], children),
            extend_array(self.turns, np.packbits(goes_right, axis=1)),
            extend_array(self.gain, gain),
            np.append(self.value, values),
        )


class TreeRouter:
    """Routes blocks of rows through one tree, using lookup tables that are precomputed once."""

    def __init__(self, tree: Tree, scale: float = 1.0):
        goes_right = np.unpackbits(tree.turns, axis=1)
        self._depth = tree.depth
        self._values = scale * tree.value
        self._width = goes_right.shape[1]
        self._onward = (
            tree.left.astype(np.min_scalar_type(len(tree.left)))[:, None] + goes_right
        ).ravel()
        self._used, self._line = np.unique(tree.predictor, return_inverse=True)

        left, predictor, level_nodes, split_nodes = (
            tree.left.tolist(),
            tree.predictor.tolist(),
            [0],
            [],
        )
        for _ in range(min(tree.depth, MAX_SWEEP_LEVELS)):
            split_nodes += (
                parents := [node for node in level_nodes if left[node] != node]
            )
            level_nodes = [left[node] + side for node in parents for side in (0, 1)]
        self._upwards = [(node, left[node]) for node in reversed(split_nodes)]
        self._ranges = {}
        noncontiguous_splits = {}
        for node in split_nodes:
            right_bins = np.flatnonzero(goes_right[node]).tolist()
            if right_bins and right_bins[-1] - right_bins[0] < len(right_bins):
                self._ranges[node] = (
                    predictor[node],
                    right_bins[0],
                    right_bins[-1] - right_bins[0],
                )
            else:
                noncontiguous_splits.setdefault(predictor[node], []).append(node)
        # Pack splits with non-contiguous bins into one bit each, so a single lookup per row evaluates eight of them.
        self._lookups = [
            (
                predictor_idx,
                nodes[start : start + 8],
                np.packbits(goes_right[nodes[start : start + 8]], axis=0)
                .tobytes()
                .ljust(256),
            )
            for predictor_idx, nodes in noncontiguous_splits.items()
            for start in range(0, len(nodes), 8)
        ]

    def nodes_of(
        self, bin_codes: np.ndarray, previous_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's leaf index. ``bin_codes`` holds one array of bin indices per predictor.

        Pass the rows' nodes from before the last level was grown as ``previous_nodes`` to avoid re-traversing a deep tree.
        """
        if previous_nodes is not None and self._depth > MAX_SWEEP_LEVELS:
            return self._walked(bin_codes, previous_nodes, 1)
        if self._upwards and bin_codes.shape[1] >= MIN_SWEEP_ROWS:
            return self._walked(
                bin_codes, self._swept(bin_codes), self._depth - MAX_SWEEP_LEVELS
            )
        return self._walked(
            bin_codes, np.zeros(bin_codes.shape[1], np.uint8), self._depth
        )

    def predict(self, bin_codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf value, multiplied by the scale factor."""
        return self._values.take(self.nodes_of(bin_codes), mode="wrap")

    def _swept(self, bin_codes: np.ndarray) -> np.ndarray:
        """Return each row's node (uint8) after the top levels. Bottom-up, each split selects one child's result."""
        split_bits, subtree_results = {}, {}
        for predictor_idx, nodes, table in self._lookups:
            bits = np.frombuffer(
                bytearray(bin_codes[predictor_idx]).translate(table), np.uint8
            )
            split_bits |= {
                node: (bits, 128 >> bit_idx) for bit_idx, node in enumerate(nodes)
            }
        for node, left in self._upwards:
            if node in split_bits:
                result = (np.bitwise_and(*split_bits[node]) != 0).view(np.uint8)
            else:
                predictor_idx, first_bin, span = self._ranges[node]
                result = (bin_codes[predictor_idx] - first_bin <= span).view(np.uint8)
            has_grandchildren = left in subtree_results or left + 1 in subtree_results
            left_result = subtree_results.pop(left, left)
            right_result = subtree_results.pop(left + 1, left + 1)
            if has_grandchildren:
                result *= right_result - left_result
            result += left_result
            subtree_results[node] = result
        return subtree_results[0]

    def _walked(
        self, bin_codes: np.ndarray, nodes: np.ndarray, n_levels: int
    ) -> np.ndarray:
        """Return each row's node after descending ``n_levels`` from its entry in ``nodes``."""
        if n_levels <= 0:
            return nodes
        flat_codes = np.concatenate(
            [bin_codes[predictor_idx] for predictor_idx in self._used]
        )
        node_offsets = self._line * len(nodes)
        result = np.empty(len(nodes), self._onward.dtype)
        for start in range(0, len(nodes), TRAVERSAL_BATCH_ROWS):
            batch_nodes = nodes[start : start + TRAVERSAL_BATCH_ROWS]
            row_indices = np.arange(start, start + len(batch_nodes))
            for _ in range(n_levels):
                table_indices = batch_nodes.astype(np.intp)
                code_indices = node_offsets.take(table_indices, mode="wrap")
                code_indices += row_indices
                table_indices *= self._width
                table_indices += flat_codes.take(code_indices, mode="wrap")
                batch_nodes = self._onward.take(table_indices, mode="wrap")
            result[start : start + TRAVERSAL_BATCH_ROWS] = batch_nodes
        return result


# A partially grown tree and the leaves whose histograms are needed next.
TreeLevel = tuple[Tree, np.ndarray]
TreeGrower = Generator[TreeLevel, np.ndarray, Tree]


def grow_trees(
    compute_histograms: Callable[[Mapping[int, TreeLevel]], Mapping[int, np.ndarray]],
    growers: Sequence[TreeGrower],
) -> list[Tree]:
    """Grow trees in lockstep. One ``compute_histograms`` call per level covers all unfinished trees, keyed by index."""
    trees = {}
    histograms = dict.fromkeys(range(len(growers)))
    while True:
        levels = {}
        for tree_idx, histogram in histograms.items():
            try:
                levels[tree_idx] = growers[tree_idx].send(histogram)
            except StopIteration as stop:
                trees[tree_idx] = stop.value
        if not levels:
            return [trees[tree_idx] for tree_idx in range(len(growers))]
        histograms = compute_histograms(levels)


def growth(rules: SplitRules, random: np.random.Generator) -> TreeGrower:
    """Grow a tree as a generator that yields each level and receives the three sums per node, predictor and bin.

    Only the smaller child of each split is requested; its sibling's histogram is derived by subtraction from the parent.
    """
    nodes = np.zeros(1, np.intp)
    empty_bitmask = np.packbits(np.zeros((1, rules.bins), bool), axis=1)
    sums = yield Tree(0, nodes, nodes, empty_bitmask, np.zeros(1), np.zeros(1)), nodes
    root_totals = sums[:, :, 0] if rules.sparse else sums[:, :, 0].sum(axis=-1)
    find_splits = _find_best_sparse_splits if rules.sparse else _find_best_splits
    tree = Tree(
        0, nodes, nodes, empty_bitmask, np.zeros(1), _weighted_mean(root_totals)
    )
    min_weight = max(rules.min_weight, WEIGHT_EPSILON * root_totals[WEIGHT, 0])
    while tree.depth < rules.depth:
        predictor, goes_right, gain, child_sums = find_splits(
            sums, rules, min_weight, random
        )
        should_split = gain > 0
        if not should_split.any():
            break
        nodes = nodes[should_split]
        child_sums = child_sums[:, should_split]
        tree = tree.split(
            nodes,
            predictor[should_split],
            goes_right[should_split],
            gain[should_split],
            _weighted_mean(child_sums),
        )
        if tree.depth < rules.depth:
            right_is_smaller = child_sums[ROWS, :, 1] < child_sums[ROWS, :, 0]
            smaller = tree.left[nodes] + right_is_smaller
            larger = tree.left[nodes] + ~right_is_smaller
            smaller_sums = yield tree, smaller
            larger_sums = sums[:, should_split] - smaller_sums
            nodes = np.append(smaller, larger)
            sums = np.concatenate(
                [smaller_sums, larger_sums * (larger_sums[ROWS] > 0)], axis=1
            )
    return tree


def _weighted_mean(sums: np.ndarray, default: float = 0.0) -> np.ndarray:
    return np.divide(
        sums[TARGET],
        sums[WEIGHT],
        out=np.full(sums.shape[1:], default),
        where=sums[WEIGHT] > 0,
    )


def _find_best_splits(
    sums: np.ndarray, rules: SplitRules, min_weight: float, random: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return each node's best predictor, bins that go right, gain (0 if no split is allowed) and child sums."""
    _, n_nodes, n_predictors, n_bins = sums.shape
    node_indices = np.arange(n_nodes)
    candidates = np.sort(
        random.random((n_nodes, n_predictors)).argsort(axis=1)[:, : rules.tried], axis=1
    )
    sorted_sums = sums[:, node_indices[:, None], candidates]
    is_categorical = candidates < rules.n_categorical
    # Numeric bins are already ordered, so only categorical bins need sorting.
    bin_order = np.tile(np.arange(n_bins), (*candidates.shape, 1))
    category_sums = sorted_sums[:, is_categorical]
    bin_order[is_categorical] = order_by_mean = _weighted_mean(
        category_sums, np.inf
    ).argsort(axis=-1, kind="stable")
    sorted_sums[:, is_categorical] = np.take_along_axis(
        category_sums, order_by_mean[None], axis=-1
    )
    left = sorted_sums[..., :-1].cumsum(axis=-1)
    right = sorted_sums[..., :0:-1].cumsum(axis=-1)[..., ::-1]
    gain = _compute_split_gains(left, right, rules, min_weight)
    best_idx, threshold = np.divmod(
        gain.reshape(n_nodes, -1).argmax(axis=1), n_bins - 1
    )
    goes_right = bin_order[node_indices, best_idx].argsort(axis=1) > threshold[:, None]
    child_sums = np.stack(
        [side[:, node_indices, best_idx, threshold] for side in (left, right)], axis=-1
    )
    return (
        candidates[node_indices, best_idx],
        goes_right,
        gain[node_indices, best_idx, threshold],
        child_sums,
    )


def _find_best_sparse_splits(
    sums: np.ndarray, rules: SplitRules, min_weight: float, random: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sparse variant of :func:`_find_best_splits`. Bins at or above the threshold go right, and the rest go left."""
    n_predictors = len(rules.widths)
    end_offsets = np.cumsum(rules.widths - 1)
    predictor_by_cell = np.arange(n_predictors).repeat(rules.widths - 1)
    best_splits = []
    for node_totals, bin_sums in zip(
        sums[:, :, 0].T, sums[:, :, 1:].swapaxes(0, 1), strict=True
    ):
        is_candidate = random.permutation(n_predictors) < rules.tried
        cells = np.flatnonzero(
            (bin_sums[ROWS] > 0) & is_candidate.take(predictor_by_cell)
        )
        if not len(cells):
            best_splits.append((0, rules.bins, 0.0, np.zeros((3, 2))))
            continue
        bin_sums = bin_sums.take(cells, axis=1)
        predictors = predictor_by_cell.take(cells)
        cumulative = bin_sums.cumsum(axis=1)
        last_indices = np.bincount(predictors).cumsum().take(predictors) - 1
        right = cumulative.take(last_indices, axis=1) - cumulative + bin_sums
        left = node_totals[:, None] - right
        gain = _compute_split_gains(left, right, rules, min_weight)
        predictor = predictors[best_idx := gain.argmax()]
        threshold = rules.widths[predictor] - (end_offsets[predictor] - cells[best_idx])
        best_splits.append(
            (
                predictor,
                threshold,
                gain[best_idx],
                np.stack([left[:, best_idx], right[:, best_idx]], axis=-1),
            )
        )
    predictor, threshold, gain, child_sums = map(
        np.array, zip(*best_splits, strict=True)
    )
    return (
        predictor,
        np.arange(rules.bins) >= threshold[:, None],
        gain,
        child_sums.swapaxes(0, 1),
    )


def _compute_split_gains(
    left: np.ndarray, right: np.ndarray, rules: SplitRules, min_weight: float
) -> np.ndarray:
    """Return each split's weighted variance reduction from its left and right sums, or 0 if it violates ``rules``."""
    total_weight = left[WEIGHT] + right[WEIGHT]
    gain = (
        left[WEIGHT]
        * right[WEIGHT]
        * (_weighted_mean(left) - _weighted_mean(right)) ** 2
        / np.where(total_weight > 0, total_weight, 1)
    )
    is_valid = np.minimum(left[ROWS], right[ROWS]) >= rules.min_rows
    is_valid &= np.minimum(left[WEIGHT], right[WEIGHT]) >= min_weight
    return gain * (
        is_valid & (gain >= max(rules.min_gain, GAIN_EPSILON) * total_weight)
    )
