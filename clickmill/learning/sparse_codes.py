"""Sparse blocks for rows with thousands of predictors that are mostly in bin 0, such as word counts.

A *cell* is a nonzero bin of a predictor. Only the row indices of each cell are stored, so the cost scales with the
number of nonzero entries rather than the vocabulary size.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPARSE_BLOCK_ROWS = 2**12


@dataclass(frozen=True, eq=False)
class SparseCodes:
    """CSC-style bin matrix: predictor p's cells start at ``firsts[p]``, and cell c's ``rows`` at ``starts[c]``."""

    n_rows: int
    firsts: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def binned(
        cls, indices: pa.Array, values: pa.Array, edges: np.ndarray, widths: np.ndarray
    ) -> SparseCodes:
        """Bin a block of sparse vectors. A value's bin is the number of ``edges`` <= it, capped at the last bin."""
        predictor = indices.flatten().to_numpy()
        cell_offsets = np.append(0, np.cumsum(widths - 1))
        bins = np.minimum(
            edges.searchsorted(values.flatten().to_numpy(), "right"),
            widths.take(predictor) - 1,
        )
        row_indices = np.repeat(
            np.arange(len(indices), dtype=np.uint16), indices.value_lengths().to_numpy()
        )[bins > 0]
        cells = (cell_offsets.take(predictor) + bins - 1)[bins > 0].astype(
            np.min_scalar_type(cell_offsets[-1])
        )
        row_offsets = np.append(
            0, np.bincount(cells, minlength=cell_offsets[-1]).cumsum()
        )
        return cls(
            len(indices),
            cell_offsets,
            row_offsets,
            row_indices.take(cells.argsort(kind="stable")),
        )

    @classmethod
    def from_bytes(cls, data: bytes, n_rows: int) -> SparseCodes:
        n_cell_offsets, n_row_offsets = np.frombuffer(data, np.int32, 2).tolist()
        cell_offsets, row_offsets = np.split(
            np.frombuffer(data, np.int32, n_cell_offsets + n_row_offsets, 8),
            [n_cell_offsets],
        )
        return cls(
            n_rows,
            cell_offsets,
            row_offsets,
            np.frombuffer(
                data, np.uint16, offset=4 * (2 + n_cell_offsets + n_row_offsets)
            ),
        )

    def tobytes(self) -> bytes:
        header = np.concatenate(
            [[len(self.firsts), len(self.starts)], self.firsts, self.starts]
        )
        return header.astype(np.int32).tobytes() + self.rows.tobytes()

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.firsts) - 1, self.n_rows

    def __getitem__(self, predictor: int) -> np.ndarray:
        """Return one predictor's bin index for every row, as a dense array."""
        row_offsets = self.starts[
            self.firsts[predictor] : self.firsts[predictor + 1] + 1
        ]
        bins = np.zeros(self.n_rows, np.uint8)
        bins[self.rows[row_offsets[0] : row_offsets[-1]]] = np.arange(
            1, len(row_offsets)
        ).repeat(row_offsets[1:] - row_offsets[:-1])
        return bins


class SparseHistogram:
    """Per-node histogram of three statistics: the totals over all of the node's rows, then the sums per cell."""

    def __init__(self, widths: np.ndarray, n_nodes: int):
        self._sums = np.zeros((3, n_nodes, 1 + int(np.sum(widths - 1))))

    def add(
        self,
        codes: SparseCodes,
        row_indices: np.ndarray,
        nodes: np.ndarray,
        stats: np.ndarray,
    ) -> None:
        """Accumulate the selected rows of a block, given each row's node and three statistics."""
        _, n_nodes, n_cells = self._sums.shape
        positions = np.full(codes.n_rows, -1, np.int16)
        positions[row_indices] = np.arange(len(row_indices))
        positions = positions.take(codes.rows)
        selected = np.flatnonzero(positions >= 0)
        positions = positions.take(selected).astype(np.intp)
        cells = np.arange(1, n_cells).repeat(
            np.diff(selected.searchsorted(codes.starts))
        )
        if n_nodes > 1:
            cells += (nodes * n_cells).take(positions)
        for sums, stat in zip(self._sums, stats, strict=True):
            sums += np.bincount(cells, stat.take(positions), sums.size).reshape(
                sums.shape
            )
            sums[:, 0] += np.bincount(nodes, stat, n_nodes)

    def result(self) -> np.ndarray:
        return self._sums
