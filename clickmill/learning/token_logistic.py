"""MLlib-compatible logistic regression on hashed tokens, with the loss aggregated over cached blocks of rows.

MLlib hashes every token of every row in each of its two passes and caches twelve bytes per token. This module reads
the rows once. Each block hashes only its distinct tokens and stores each row as indices into the block's buckets.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Row

from clickmill.learning.blocks import prepare_worker, total
from clickmill.learning.gradients import cached, descended, dot, logistic
from clickmill.sources.tables import LABEL

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42

# A block's labels, its distinct hash buckets, and a matrix of indices into those buckets with one column per row.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_logistic_on_blocks(
    estimator: LogisticRegression, df: DataFrame, n_rows: int, width: int
) -> LogisticRegressionModel:
    """Fit on ``tokens`` hashed to ``width`` binary features, using the estimator's L2 penalty, tol and maxIter."""
    schema = "labels binary, buckets binary, places binary"
    with cached(
        df.select(LABEL, "tokens").mapInArrow(partial(_pack_blocks, width), schema),
        n_rows,
        _deserialize_block,
    ) as blocks:
        weights = _fit_coefficients(estimator, blocks, width)
    # PySpark has no public API for building this model from its coefficients.
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    coefficients = DenseVector(weights[:-1]), float(weights[-1])
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(java_class, estimator.uid, *coefficients)
    )


def hash_to_buckets(texts: pa.Array, width: int) -> np.ndarray:
    """Return each text's ``HashingTF`` bucket, computed from the 32-bit MurmurHash3 of its UTF-8 bytes."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (32 - bits)

    _, offsets, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = data.to_pybytes() + bytes(4)
    word_view = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    lengths = np.diff(starts)
    masks = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(5)], np.uint32)
    hashes = np.full(len(texts), HASH_SEED, np.uint32)
    for byte_offset in range(0, lengths.max(initial=0), 4):
        active = np.flatnonzero(lengths > byte_offset)
        n_bytes = np.minimum(lengths[active] - byte_offset, 4)
        word = word_view[starts[active] + byte_offset] & masks[n_bytes]
        mixed = hashes[active] ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593
        hashes[active] = np.where(
            n_bytes == 4, rotate_left(mixed, 13) * 5 + 0xE6546B64, mixed
        )
    hashes ^= lengths.astype(np.uint32)
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        hashes = (hashes ^ hashes >> bits) * factor
    hashes[texts.is_null().to_numpy(zero_copy_only=False)] = HASH_SEED
    return hashes.view(np.int32) % width


def _fit_coefficients(
    estimator: LogisticRegression, blocks: RDD, width: int
) -> np.ndarray:
    """Return the fitted weight of each bucket, followed by the intercept."""
    counts, [n_positives] = np.split(
        total(blocks.mapPartitions(partial(_count_bucket_rows, width))), [-1]
    )
    n_rows = counts[-1]
    positive_rate = n_positives / counts[-1]
    if positive_rate in (0, 1):
        return np.append(np.zeros(width), math.inf if positive_rate else -math.inf)
    penalty = np.append(np.full(width, estimator.getRegParam()), 0)
    means = np.append(counts[:-1] / n_rows, 0)
    # Centre the features and scale them halfway to equal curvature. Full scaling slows convergence on correlated tokens.
    curvature = (
        positive_rate * (1 - positive_rate) * counts / n_rows * (1 - means) + penalty
    )
    scale = np.where(curvature > 0, curvature, 1) ** -0.25

    def unscale_weights(scaled_weights: np.ndarray) -> np.ndarray:
        weights = scaled_weights * scale
        weights[-1] += math.log(positive_rate / (1 - positive_rate)) - dot(
            means, weights
        )
        return weights

    def evaluate_objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        broadcast_weights = blocks.context.broadcast(
            weights := unscale_weights(scaled_weights)
        )
        try:
            gradient, [loss] = np.split(
                total(
                    blocks.mapPartitions(
                        partial(_compute_gradient_and_loss, broadcast_weights)
                    )
                )
                / n_rows,
                [-1],
            )
        finally:
            broadcast_weights.destroy()
        return (
            loss + dot(penalty, weights**2) / 2,
            (gradient - means * gradient[-1] + penalty * weights) * scale,
        )

    return unscale_weights(
        descended(
            evaluate_objective,
            np.zeros(width + 1),
            estimator.getMaxIter(),
            estimator.getTol(),
        )
    )


def _pack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into a block. The sentinel index ``len(buckets)`` pads short rows and replaces duplicates."""
    for labels, token_lists in (batch.columns for batch in batches if len(batch)):
        lengths = token_lists.value_lengths().to_numpy()
        tokens = token_lists.flatten().dictionary_encode("encode")
        buckets, inverse = np.unique(
            hash_to_buckets(tokens.dictionary, width), return_inverse=True
        )
        indices = np.full((len(lengths), lengths.max()), len(buckets), np.int32)
        indices[np.arange(lengths.max()) < lengths[:, None]] = inverse.take(
            tokens.indices.to_numpy()
        )
        indices.sort(axis=1)
        indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = len(buckets)
        fields = {
            "labels": labels.to_numpy().astype(np.int8),
            "buckets": buckets.astype(np.int32),
            "places": indices.T.astype(np.min_scalar_type(len(buckets))),
        }
        yield pa.RecordBatch.from_pylist(
            [{name: values.tobytes() for name, values in fields.items()}]
        )


def _deserialize_block(row: Row) -> Block:
    labels = np.frombuffer(row.labels, np.int8)
    buckets = np.frombuffer(row.buckets, np.int32)
    return (
        labels,
        buckets,
        np.frombuffer(row.places, np.min_scalar_type(len(buckets))).reshape(
            -1, len(labels)
        ),
    )


def _count_bucket_rows(width: int, blocks: Iterable[Block]) -> list[np.ndarray]:
    """Return the row count of each bucket, followed by the total and positive row counts."""
    counts = np.zeros(width + 2)
    for labels, buckets, indices in blocks:
        counts[buckets] += np.bincount(indices.ravel(), minlength=len(buckets) + 1)[:-1]
        counts[-2:] += len(labels), labels.sum()
    return [counts]


def _compute_gradient_and_loss(
    shared: Broadcast, blocks: Iterable[Block]
) -> list[np.ndarray]:
    """Return the gradient of the summed log loss at the broadcast weights, followed by the loss itself."""
    prepare_worker()
    weights = shared.value
    sums = np.zeros(len(weights) + 1)
    for labels, buckets, indices in blocks:
        block_weights = np.append(weights.take(buckets), 0)
        indices = indices.astype(np.intp)
        log_odds = block_weights.take(indices).sum(axis=0) + weights[-1]
        errors = logistic(log_odds) - labels
        sums[buckets] += np.bincount(
            indices.ravel(), np.tile(errors, len(indices)), len(block_weights)
        )[:-1]
        sums[-2:] += (
            errors.sum(),
            np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum(),
        )
    return [sums]
