"""Compare sets by their symmetric differences from a shared centre set, one tile at a time.

The symmetric difference of two sets equals that of their symmetric differences from any third set. For comparisons
within its group, a near-duplicate is therefore fully described by its size and the few features it adds or lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from clickmill.llm.batches import concat_ranges, run_offsets
from clickmill.llm.components import union_edges

# Each tile is compared in chunks of about this many pairs.
PAIRS_AT_ONCE = 1_000_000
# Features in more than 1/N of the sets are counted by matrix multiplication, rarer ones from their posting lists.
COMMON_FEATURE_DIVISOR = 32


def jaccard_similarity(total_size: np.ndarray, n_different: np.ndarray) -> np.ndarray:
    """Compute the Jaccard similarity of two sets from their summed sizes and the size of their symmetric difference."""
    return (total_size - n_different) / np.maximum(total_size + n_different, 1)


def compare_tiles(tiles: pa.RecordBatch, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield each matched set in a ``tile`` with its component ``root`` and number of matching documents (``links``).

    Input rows have ``side``, ``set_id``, ``size``, ``copies`` and their ``difference`` from the group's centre.
    """
    for start, stop in pairwise(run_offsets(tiles["tile"].to_numpy())):
        tile = tiles[start:stop]
        ids, sides, sizes, copies = (
            tile[name].to_numpy() for name in ("set_id", "side", "size", "copies")
        )
        differences = tile["difference"]
        lengths = differences.value_lengths().to_numpy()
        near = np.flatnonzero(sides <= 0)
        far = np.flatnonzero(sides >= 0)
        if not (len(near) and len(far)):
            continue
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for chunk, n_shared in iter_intersection_sizes(
            differences.take(near), differences.take(far)
        ):
            near_chunk = near[chunk, None]
            is_match = (
                jaccard_similarity(
                    sizes[near_chunk] + sizes[far],
                    lengths[near_chunk] + lengths[far] - 2 * n_shared,
                )
                >= threshold
            )
            is_match &= (near_chunk < far) | (sides[near_chunk] != 0)
            link_counts[near[chunk]] += is_match @ copies[far]
            link_counts[far] += copies[near[chunk]] @ is_match
            left, right = np.nonzero(is_match & (roots[near_chunk] != roots[far]))
            roots = union_edges(roots, near_chunk[left, 0], far[right])
        yield pa.record_batch(
            {"set_id": ids, "root": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)


def iter_intersection_sizes(
    near: pa.ListArray, far: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """For each chunk of ``near`` sets, yield its slice and its matrix of intersection sizes with the ``far`` sets."""
    far_indices, far_features = _build_postings(far)
    order = np.argsort(far_features)
    far_indices = far_indices[order]
    vocabulary, starts, set_counts = np.unique(
        far_features[order], return_index=True, return_counts=True
    )
    is_common = set_counts * COMMON_FEATURE_DIVISOR > len(far)
    dense_indices = np.cumsum(is_common) - 1
    far_matrix = np.zeros((np.count_nonzero(is_common), len(far)), np.float32)
    far_matrix[
        np.repeat(dense_indices[is_common], set_counts[is_common]),
        far_indices[np.repeat(is_common, set_counts)],
    ] = 1

    costs = len(far) * (
        1 + near.value_lengths().to_numpy() / COMMON_FEATURE_DIVISOR
    ) + len(far_matrix)
    for start, stop in pairwise(run_offsets(np.cumsum(costs) // PAIRS_AT_ONCE)):
        near_indices, near_features = _build_postings(near[start:stop])
        feature_ids = np.searchsorted(vocabulary, near_features)
        in_vocabulary = (
            np.searchsorted(vocabulary, near_features, "right") > feature_ids
        )
        near_indices = near_indices[in_vocabulary]
        feature_ids = feature_ids[in_vocabulary]
        common_mask = is_common[feature_ids]
        rare_ids = feature_ids[~is_common[feature_ids]]
        near_matrix = np.zeros((stop - start, len(far_matrix)), np.float32)
        near_matrix[
            near_indices[common_mask], dense_indices[feature_ids[common_mask]]
        ] = 1
        pairs = (
            np.repeat(near_indices[~common_mask] * len(far), set_counts[rare_ids])
            + far_indices[concat_ranges(starts[rare_ids], set_counts[rare_ids])]
        )
        rare_counts = np.bincount(pairs, minlength=(stop - start) * len(far)).reshape(
            -1, len(far)
        )
        yield slice(start, stop), rare_counts + (near_matrix @ far_matrix).astype(
            np.int64
        )


def _build_postings(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``sets`` into parallel arrays of set indices and features."""
    return (
        np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()),
        sets.flatten().to_numpy(),
    )
