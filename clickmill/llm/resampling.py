"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Each text is represented as a bag of hashed unigrams and bigrams. Counting these over the full corpus and the full
target gives each bucket a log ratio of target to corpus probability. That fixed-size array scores each document
within its task, so features are never shuffled. Adding Gumbel noise and keeping the top scores then gives a
weighted sample without replacement, and :mod:`clickmill.llm.regular_sampling` computes the exact ranks.

Log ratios, weights and scores are fixed-point integers (thousandths), so results do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    log,
    sha2,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from clickmill.llm.batches import (
    EncodedWords,
    get_bytes_and_offsets,
    map_texts,
    iter_slice_bounds,
)
from clickmill.llm.regular_sampling import with_global_rank
from clickmill.llm.rows import expand_struct, sanitize_text, packed, unpack_rows
from clickmill.operators.lookups import attach_lookup
from clickmill.session import map_concurrently, materialized

NUM_BUCKETS = 10_000
FIXED_POINT_SCALE = 1_000

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_crc_shift_cache: dict[int, np.ndarray] = {}


def rank_by_importance(
    documents: DataFrame,
    target: DataFrame,
    fraction: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
    n_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``weight`` is the mean log ratio of the document's features, rounded down, and ``score`` adds noise that depends
    only on ``seed`` and ``doc_id``. Among documents with at least ``min_words`` words, the top ``fraction`` by score is
    selected and ranked from 1; all others have a null rank. Ties go to the smaller id, with null ids last.

    A text that is null or has no words has no features and weight 0. Long texts are never truncated. Duplicate rows
    are all counted and get consecutive ranks. If ``target`` is empty, the rarest features score highest. Empty
    ``documents`` produce an empty result, and other columns are ignored.
    """
    return _compute_ranks(documents, target, fraction, min_words, seed, n_buckets).drop(
        "digest"
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    fraction: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
    n_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return the full rows selected by :func:`rank_by_importance`, with ``weight`` and ``rank`` added or replaced.

    Rows with the same id and text are indistinguishable. If any is selected, all are kept and share the best rank.
    """
    selected = _compute_ranks(
        documents, target, fraction, min_words, seed, n_buckets
    ).dropna(subset="rank")
    selected = selected.groupBy("doc_id", "digest").agg(
        F.min("weight").alias("weight"), F.min("rank").alias("rank")
    )
    packed_df = packed(
        documents,
        doc_id=col("doc_id"),
        digest=_text_hash(),
        spread=spark_partition_id(),
    )
    joined = attach_lookup(packed_df, selected, ["doc_id", "digest"], ["spread"])
    return unpack_rows(joined.dropna(subset="rank"), "weight", "rank")


def count_features_by_bucket(
    texts: DataFrame, n_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Count the features of the ``text`` column per hash bucket. Each task emits one pre-aggregated batch."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for start, stop in iter_slice_bounds(batch["text"]):
                counts += HashedFeatures.of(
                    batch["text"][start:stop], n_buckets
                ).counts()
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select(sanitize_text(col("text")).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus probability, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


@dataclass(frozen=True)
class HashedFeatures:
    """Unigram and bigram features for a batch of texts, hashed into buckets with CRC-32.

    Attributes:
        singles: the unigram bucket of each word, concatenated across texts.
        pairs: the bucket of each word's space-joined bigram with the next; the sentinel ``buckets`` for a text's last word.
        bounds: word offsets; text ``i`` has the words ``bounds[i]:bounds[i + 1]``.
    """

    singles: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray
    buckets: int

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> HashedFeatures:
        data, offsets = get_bytes_and_offsets(texts)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE)),
        ]
        words = EncodedWords.of(
            pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        )
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        checksums = np.fromiter(
            map(zlib.crc32, vocab_bytes), np.uint32, len(vocab_bytes)
        )
        prefix_checksums = _shift_checksums(checksums, np.array([1]), 0) ^ np.uint32(
            zlib.crc32(b" ")
        )
        lengths, length_codes = np.unique(
            np.diff(get_bytes_and_offsets(words.vocabulary)[1]), return_inverse=True
        )

        unigrams = checksums[words.codes]
        bigrams = np.empty(len(words.codes), np.uint32)
        bigrams[:-1] = (
            _shift_checksums(
                prefix_checksums[words.codes[:-1]],
                lengths,
                length_codes[words.codes[1:]],
            )
            ^ unigrams[1:]
        )
        bigrams %= n_buckets
        bigrams[words.bounds[words.bounds > 0] - 1] = n_buckets
        return cls(unigrams % n_buckets, bigrams, words.bounds, n_buckets)

    def counts(self) -> np.ndarray:
        return sum(
            np.bincount(bucket_ids, minlength=self.buckets + 1)
            for bucket_ids in (self.singles, self.pairs)
        )[:-1]

    def totals(self, log_ratios: np.ndarray) -> np.ndarray:
        """Sum the ``log_ratios`` of each text's features."""
        log_ratios = np.append(log_ratios, 0)
        return np.diff(
            np.append(0, np.cumsum(log_ratios[self.singles] + log_ratios[self.pairs]))[
                self.bounds
            ]
        )


def _compute_ranks(
    documents: DataFrame,
    target: DataFrame,
    fraction: float,
    min_words: int,
    seed: int,
    n_buckets: int,
) -> DataFrame:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share to draw must lie between 0 and 1, not {fraction}")
    spark = documents.sparkSession
    log_ratios = compute_log_ratios(
        *map_concurrently(
            spark,
            lambda texts: count_features_by_bucket(texts, n_buckets),
            [documents, target],
        )
    )

    def compute_weights(texts: pa.Array) -> pa.Array:
        features = HashedFeatures.of(texts, n_buckets)
        n_words = np.diff(features.bounds).astype(np.int64)
        n_features = np.maximum(2 * n_words - 1, 0)
        weights = features.totals(log_ratios) // np.maximum(n_features, 1)
        return pa.StructArray.from_arrays(
            [n_words, n_features, weights], ["n_words", "n_features", "weight"]
        )

    text_stats = map_texts(
        compute_weights, "n_words long, n_features long, weight long", col("text")
    )
    weighted = documents.select(
        col("doc_id").cast("long"),
        _text_hash().alias("digest"),
        expand_struct(text_stats),
    )
    scored = materialized(weighted).withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    eligible = scored.where(col("n_words") >= min_words)
    sample_size = math.floor(Fraction(str(fraction)) * eligible.count())

    sort_keys = {
        "lowness": -col("score"),
        "lacks_id": isnull("doc_id"),
        "doc_id": coalesce("doc_id", lit(0)),
    }
    output_columns = {
        "score": -col("lowness"),
        "doc_id": when(col("lacks_id") == 0, col("doc_id")),
        "rank": when(col("rank") <= sample_size, col("rank")),
    }
    ranked = with_global_rank(
        eligible.withColumns(sort_keys).select(
            *sort_keys, "digest", "n_features", "weight"
        )
    ).withColumns(output_columns)
    combined = ranked.unionByName(
        scored.where(col("n_words") < min_words), allowMissingColumns=True
    )
    return combined.select("doc_id", "n_features", "weight", "score", "rank", "digest")


def _text_hash() -> Column:
    return xxhash64(sanitize_text(col("text")))


def _gumbel_noise(seed: int) -> Column:
    id_hash = conv(
        substring(sha2(concat_ws(":", lit(seed), "doc_id"), 256), 1, 8), 16, 10
    ).cast("long")
    return floor(-FIXED_POINT_SCALE * log(-log((id_hash + 0.5) / 2.0**32)))


def _shift_checksums(
    checksums: np.ndarray, lengths: np.ndarray, length_codes: np.ndarray | int
) -> np.ndarray:
    """Shift each CRC-32 checksum to account for ``lengths[length_codes]`` appended bytes.

    CRC-32 is linear, so ``crc(a + b)`` is the shifted ``crc(a)`` XOR ``crc(b)``. This avoids building bigram strings.
    """
    tables = np.array(
        [_crc_shift_table(length) for length in lengths.tolist()], np.uint32
    ).ravel()
    shifted = np.zeros_like(checksums)
    table_offsets = 1024 * length_codes
    for byte_idx, byte in enumerate(
        checksums.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    ):
        shifted ^= tables[256 * byte_idx :][table_offsets + byte]
    return shifted


def _crc_shift_table(length: int) -> np.ndarray:
    """Return the cached 4 x 256 lookup table of each checksum byte's contribution after ``length`` more bytes."""
    if length not in _crc_shift_cache:
        zeros = bytes(length)
        per_bit = np.array(
            [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
        ) ^ zlib.crc32(zeros)
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        _crc_shift_cache[length] = np.bitwise_xor.reduce(
            per_bit.reshape(4, 1, 8) * bits, axis=2
        ).astype(np.uint32)
    return _crc_shift_cache[length]
