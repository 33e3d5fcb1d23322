"""Executor-side helpers for Arrow batches: size-bounded slicing, word tokenization and list arrays."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clickmill.llm.rows import sanitize_text

# Texts are processed in slices of about this size to bound task memory. A single text is never split.
SLICE_BYTES = 2 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

TextBatchFn = Callable[[pa.Array], pa.Array]


def iter_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` indices of slices of about ``slice_bytes`` bytes, keeping each text whole."""
    return pairwise(
        run_offsets(
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
        )
    )


def apply_in_slices(
    func: TextBatchFn, texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func`` to size-bounded slices of ``texts`` and concatenate the results."""
    return pa.concat_arrays(
        [
            func(texts[start:stop])
            for start, stop in iter_slice_bounds(texts, slice_bytes)
        ]
    )


def map_texts(
    func: TextBatchFn, result_type: str, text: Column, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. Nulls are passed to it as empty strings."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = apply_in_slices(func, texts, slice_bytes)
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(compute_batch, result_type)(sanitize_text(text))


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code, using cloudpickle. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and each text's start offset followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into non-empty batches of about ``target_bytes`` bytes."""
    pending, n_bytes = [], 0
    for batch in batches:
        step = max(1, len(batch) * target_bytes // (4 * batch.nbytes + 1))
        for start in range(0, len(batch), step):
            pending.append(batch[start : start + step])
            n_bytes += pending[-1].nbytes
            if n_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that no group spans two batches. Groups must be of bounded size."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def list_array(lists: Sequence[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(items) for items in lists]), np.concatenate(lists)
    )


def to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    return [values[start:stop] for start, stop in pairwise(lists.offsets.to_numpy())]


def to_byte_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(values), -1)


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with the hash of its next item. The result is order-sensitive."""
    mixed = (hashes ^ next_hashes) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed only once.

    Attributes:
        vocabulary: the distinct words.
        codes: the ``vocabulary`` index of every word of every text, in order.
        bounds: offsets into ``codes``; text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize ``texts`` on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )
        return words.where(pc.binary_length(words.vocabulary).to_numpy() > 0)

    def where(self, vocab_mask: np.ndarray) -> EncodedWords:
        """Filter the words by a boolean mask over the vocabulary."""
        word_mask = vocab_mask[self.codes]
        dropped_before = np.searchsorted(np.flatnonzero(~word_mask), self.bounds)
        return EncodedWords(
            self.vocabulary, self.codes[word_mask], self.bounds - dropped_before
        )

    def joined(self, vocab_values: pa.Array) -> pa.Array:
        """Map each word to its bytes in ``vocab_values`` and concatenate them per text."""
        return pc.binary_join(
            pa.ListArray.from_arrays(self.bounds, vocab_values.take(self.codes)), b""
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def chains(self, length: int, step: int = 1) -> np.ndarray:
        """Hash the n-gram starting at each word: ``length`` words, ``step`` apart, truncated at the end of the text."""
        padding = (length - 1) * step
        positions = np.arange(len(self.codes)) + padding * self.owners()
        padded_hashes = np.zeros(
            len(self.codes) + padding * len(self.bounds), np.uint64
        )
        padded_hashes[positions] = self.hashes()
        ngram_hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
        for offset in range(0, padding + 1, step):
            ngram_hashes = combine_hashes(
                ngram_hashes, padded_hashes[offset : offset + len(ngram_hashes)]
            )
        return ngram_hashes[positions]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``numpy.unique`` on short arrays."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
