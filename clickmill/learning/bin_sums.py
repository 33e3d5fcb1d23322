"""Per-task histogram aggregation for one tree level: row counts, weights and weighted targets per node and bin."""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
from pyspark import cloudpickle

from clickmill.learning.histogram_trees import ROWS, TARGET, WEIGHT

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A joint histogram over several predictors should fit in the CPU cache and average several rows per cell.
MAX_JOINT_CELLS = 2**16
MIN_ROWS_PER_CELL = 8
# Each bincount allocates a new array, so buffer at least this many rows and at least twice the cell count.
MIN_COUNTED_ROWS = 2**15


class DenseHistogram:
    """Accumulates sums per node, predictor and bin, sized for about ``n_rows`` rows with ``widths`` bins per predictor.

    Adding a row to a cell is the expensive step, so each row is added once per group of predictors, to the group's
    joint histogram. The per-predictor sums are the marginals of that histogram.
    """

    def __init__(self, widths: np.ndarray, n_nodes: int, n_rows: int):
        self._widths = widths.tolist()
        self._n_nodes = n_nodes
        self._waiting = []
        self.groups = _group_predictors(
            self._widths, min(MAX_JOINT_CELLS, n_rows // MIN_ROWS_PER_CELL) // n_nodes
        )
        joint_bin_counts = (
            math.prod(self._widths[predictor] for predictor in group)
            for group in self.groups
        )
        self._tables = [np.zeros((3, n_nodes * n_bins)) for n_bins in joint_bin_counts]
        max_cells = max(histogram.shape[1] for histogram in self._tables)
        self._cell_type = np.uint16 if max_cells <= 2**16 else np.uint32
        self._counted_rows = max(MIN_COUNTED_ROWS, 2 * max_cells)

    def add(
        self,
        bin_codes: np.ndarray,
        row_indices: np.ndarray | None,
        node_ids: np.ndarray | None,
        row_stats: np.ndarray,
    ) -> None:
        """Add a block's selected rows (all if None), given each row's three statistics and, with multiple nodes, its node ID."""
        bin_codes = (
            bin_codes if row_indices is None else bin_codes.take(row_indices, axis=1)
        )
        cell_indices = np.empty((len(self.groups), bin_codes.shape[1]), self._cell_type)
        cell_indices[:] = node_ids.astype(self._cell_type) if self._n_nodes > 1 else 0
        for group_cells, group in zip(cell_indices, self.groups, strict=True):
            for predictor in group:
                group_cells *= self._widths[predictor]
                group_cells += bin_codes[predictor]
        self._waiting.append((cell_indices, row_stats))
        if (
            sum(cell_indices.shape[1] for cell_indices, _ in self._waiting)
            >= self._counted_rows
        ):
            self._count_waiting()

    def result(self) -> np.ndarray:
        if self._waiting:
            self._count_waiting()
        sums = np.zeros((3, self._n_nodes, len(self._widths), max(2, *self._widths)))
        for group, histogram in zip(self.groups, self._tables, strict=True):
            for predictor in group:
                histogram = histogram.reshape(
                    3, self._n_nodes, self._widths[predictor], -1
                )
                sums[:, :, predictor, : self._widths[predictor]], histogram = (
                    histogram.sum(axis=3),
                    histogram.sum(axis=2),
                )
        return sums

    def _count_waiting(self) -> None:
        buffered, self._waiting = zip(*self._waiting, strict=True), []
        cell_indices, row_stats = (
            np.concatenate(parts, axis=1) if len(parts) > 1 else parts[0]
            for parts in buffered
        )
        # With unit weights (e.g. negatives in the first training stage), weight sums equal row counts.
        is_weighted = not np.array_equal(row_stats[ROWS], row_stats[WEIGHT])
        for group_cells, histogram in zip(cell_indices, self._tables, strict=True):
            sum_by_cell = partial(
                np.bincount, group_cells.astype(np.intp), minlength=histogram.shape[1]
            )
            histogram[ROWS] += (row_counts := sum_by_cell(row_stats[ROWS]))
            histogram[WEIGHT] += (
                sum_by_cell(row_stats[WEIGHT]) if is_weighted else row_counts
            )
            histogram[TARGET] += sum_by_cell(row_stats[TARGET])


def _group_predictors(widths: list[int], max_cells: int) -> list[list[int]]:
    """Group predictors by first-fit decreasing bin count, merging only up to ``max_cells`` joint bins per group."""
    groups = []
    for predictor in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        for group in groups:
            if math.prod(widths[member] for member in (*group, predictor)) <= max_cells:
                group.append(predictor)
                break
        else:
            groups.append([predictor])
    return groups
