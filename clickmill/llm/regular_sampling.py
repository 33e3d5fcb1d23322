"""Compute exact global ranks using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

1. Each task sorts its rows into *runs* of bounded length, which are materialized to shared storage.
2. Every run is sampled at a regular stride, and keys at evenly spaced ranks of that sample become the splitters.
3. Every run is split at the splitters, and the segments are shuffled so that each partition gets one key range.
4. Each partition merges its segments, then adds the sizes of the preceding partitions to get global ranks.

Regardless of key skew or ties, no partition exceeds about twice the average size. The sample grows with the table,
so it is ranked recursively by the same sort, and only one splitter and one count per partition reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from clickmill.llm.batches import lengths_to_offsets, rebatch_by_size
from clickmill.operators.slicing import task_count
from clickmill.session import materialized

RUN_BYTES = 16 << 20
# Keeps each sample much smaller than its input, regardless of the number of runs.
MIN_STRIDE = 4

_SIGN_BIT = np.int64(-(2**63))


def with_global_rank(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Add a gapless, 1-based ``rank`` in ascending order of all columns, which must be non-null integers.

    Duplicate rows get consecutive ranks. ``n_partitions`` is the number of key ranges, and by default grows with the table.
    """
    # Append a unique tie-breaker so that a splitter can fall within a group of duplicate rows.
    keys = df.select(
        *(col(name).cast("long") for name in df.columns), monotonically_increasing_id()
    )
    key_columns = [f"key{index}" for index in range(len(keys.columns))]
    return (
        rank_in_partitions(keys.toDF(*key_columns), n_partitions)
        .select(*key_columns[:-1], "rank")
        .toDF(*df.columns, "rank")
    )


def rank_in_partitions(keys: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Add the global ``rank`` and range partition id ``part`` to ``keys``, which must be distinct rows of longs."""
    spark = keys.sparkSession
    key_columns = keys.columns
    key_type = _key_dtype(len(key_columns))

    def sort_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, RUN_BYTES):
            yield pa.record_batch(
                {
                    "n_keys": [len(batch)],
                    "keys": [np.sort(_encode_keys(batch)).tobytes()],
                }
            )

    runs = materialized(keys.mapInArrow(sort_locally, "n_keys long, keys binary"))
    n_runs, n_keys = runs.agg(count("*"), coalesce(F.sum("n_keys"), lit(0))).first()
    splitters = _choose_splitters(
        runs, key_columns, n_runs, n_keys, n_partitions or task_count(spark, n_keys)
    )

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_runs(batches, key_type):
            bounds = np.concatenate(
                [[0], np.searchsorted(run, splitters, "right"), [len(run)]]
            )
            non_empty_parts = np.flatnonzero(np.diff(bounds)).astype(np.int32)
            segments = [
                run[bounds[part] : bounds[part + 1]].tobytes()
                for part in non_empty_parts
            ]
            yield pa.record_batch(
                {
                    "part": non_empty_parts,
                    "n_keys": np.diff(bounds)[non_empty_parts],
                    "keys": segments,
                }
            )

    segments = runs.mapInArrow(split_runs, "part int, n_keys long, keys binary")
    partition_sizes = (
        dict(segments.groupBy("part").agg(F.sum("n_keys")).collect())
        if len(splitters)
        else {}
    )
    rank_offsets = lengths_to_offsets(
        [partition_sizes.get(part, 0) for part in range(len(splitters))]
    )

    def merge_segments(segments: pa.Table) -> pa.Table:
        part = segments["part"][0].as_py()
        # NumPy's stable sort detects already sorted runs in its input and only merges them.
        merged = np.sort(
            np.frombuffer(b"".join(segments["keys"].to_pylist()), key_type),
            kind="stable",
        )
        rank_columns = {
            "rank": rank_offsets[part] + np.arange(1, len(merged) + 1),
            "part": np.full(len(merged), part),
        }
        return pa.table(_decode_keys(merged, key_columns) | rank_columns)

    grouped = segments.repartitionById(len(splitters) + 1, "part").groupBy("part")
    return grouped.applyInArrow(
        merge_segments, _long_columns_schema([*key_columns, "rank", "part"])
    )


def _choose_splitters(
    runs: DataFrame, key_columns: list[str], n_runs: int, n_keys: int, n_partitions: int
) -> np.ndarray:
    """Return the inclusive upper bound of every partition except the last, in ascending order."""
    key_type = _key_dtype(len(key_columns))
    if n_partitions == 1 or n_keys == 0:
        return np.empty(0, key_type)
    stride = max(MIN_STRIDE, n_keys // (n_partitions * n_runs))

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _iter_runs(batches, key_type):
            yield pa.record_batch(_decode_keys(run[stride - 1 :: stride], key_columns))

    samples = rank_in_partitions(
        runs.mapInArrow(sample_runs, _long_columns_schema(key_columns))
    )
    splitters = samples.where(
        col("rank") % math.ceil(n_keys / (n_partitions * stride)) == 0
    )
    return np.sort(_encode_keys(splitters.select(*key_columns).toArrow()))


def _iter_runs(
    batches: Iterator[pa.RecordBatch], key_type: np.dtype
) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(keys.as_buffer(), key_type)
        for batch in batches
        for keys in batch["keys"]
    )


def _key_dtype(n_columns: int) -> np.dtype:
    return np.dtype((np.bytes_, 8 * n_columns))


def _encode_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Encode each row of longs as an order-preserving byte string."""
    matrix = np.column_stack([column.to_numpy() for column in rows.columns])
    return (matrix ^ _SIGN_BIT).astype(">i8").view(_key_dtype(rows.num_columns)).ravel()


def _decode_keys(keys: np.ndarray, key_columns: list[str]) -> dict[str, np.ndarray]:
    matrix = np.ascontiguousarray(keys).view(">i8").reshape(-1, len(key_columns))
    return {
        name: column ^ _SIGN_BIT
        for name, column in zip(key_columns, matrix.T, strict=True)
    }


def _long_columns_schema(column_names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in column_names)
