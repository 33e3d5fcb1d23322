"""Suffix array construction for a bounded shard by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading eight bytes, and each keeps a *pointer* to the start of its bucket in the
array. A bucket with a common prefix of ``k`` bytes is refined by sorting its suffixes on the pointers of the suffixes
``k`` bytes later, and the resulting sub-buckets are refined in turn. The input bytes are never reread. Pointers are
updated in place, so later buckets sort on keys that already represent long prefixes and need fewer iterations.
"""

from __future__ import annotations

import numpy as np

GRAM_BYTES = 8
# Complete buckets are refined in batches of about this many suffixes, which vectorizes well and fits the CPU cache.
WAVE = 1 << 14


def encode_byte_grams(data: np.ndarray) -> np.ndarray:
    """Encode the eight bytes at each offset of ``data`` as an order-preserving integer, zero-padding past the end."""
    padded = np.append(data, np.zeros(GRAM_BYTES, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of ``data`` in lexicographic order. Ties on the first ``depth`` bytes may stay unsorted."""
    size, grams = len(data), encode_byte_grams(data)
    order = np.argsort(grams)
    # Offsets past the end get decreasing negative sentinel pointers, so that shorter suffixes sort first.
    pointers = np.concatenate(
        [np.zeros(size, np.int32), -1 - np.arange(GRAM_BYTES, dtype=np.int32)]
    )
    prefix_lengths = np.full(size + GRAM_BYTES, GRAM_BYTES, np.int32)

    def split_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys at these array indices. Return the indices still unsorted."""
        suffixes = order[indices]
        is_bucket_start = np.append(True, keys[1:] != keys[:-1])
        pointers[suffixes] = np.maximum.accumulate(indices * is_bucket_start)
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        return indices[~is_singleton & (prefix_lengths[suffixes] < depth)]

    def refine_buckets(indices: np.ndarray) -> np.ndarray:
        suffixes = order[indices]
        shifted_suffixes = suffixes + prefix_lengths[suffixes]
        keys = (pointers[suffixes].astype(np.int64) << 32) + pointers[shifted_suffixes]
        prefix_lengths[suffixes] += prefix_lengths[shifted_suffixes]
        key_order = np.argsort(keys, kind="stable")
        order[indices] = suffixes[key_order]
        return split_buckets(indices, keys[key_order])

    unsorted = split_buckets(np.arange(size), grams[order]) if size else order
    batch_starts = np.searchsorted(unsorted, pointers[order[unsorted[WAVE::WAVE]]])
    for indices in np.split(unsorted, batch_starts):
        while len(indices):
            indices = refine_buckets(indices)
    return order


def first_occurrences(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of first occurrences among the substrings of ``length`` bytes at the ascending ``starts``."""
    is_first = np.zeros(len(starts), bool)
    if len(starts):
        index_by_offset = np.full(len(data), -1, np.int32)
        index_by_offset[starts] = np.arange(len(starts))
        sorted_indices = index_by_offset[suffix_array(data, length)]
        sorted_indices = sorted_indices[sorted_indices >= 0]
        substrings = np.ndarray(
            len(data) - length + 1, (np.void, length), data, strides=1
        )[starts[sorted_indices]]
        group_starts = np.flatnonzero(
            np.append(True, substrings[1:] != substrings[:-1])
        )
        is_first[np.minimum.reduceat(sorted_indices, group_starts)] = True
    return is_first
