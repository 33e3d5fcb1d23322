"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A *window* is the first ``length`` bytes of a suffix. A global suffix array would be many times the size of the
corpus, so Spark first partitions the suffixes into q-gram buckets and each task sorts its own buckets:

1. Bucket each window by its *anchor*, a q-gram selected by content hash (a minimizer; Roberts et al., 2004). Equal
   windows share a bucket. Consecutive windows with the same anchor form a *run*, shuffled as one small record.
2. Prune buckets with a single run, which cannot contain duplicates. This rules out most of a corpus without
   shuffling any text.
3. Shuffle the text of the remaining runs by bucket. Oversized buckets are first split by longer anchors, falling back
   to whole windows, and equal strings are deduplicated, so frequently repeated passages do not cause skew.
4. Sort shards of complete buckets by bucket-pointer refinement (:mod:`clickmill.llm.suffix_arrays`). Equal windows
   are then adjacent, and all but the first occurrence are duplicates.

Hashes only determine which suffixes are compared. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from clickmill.llm.batches import (
    combine_hashes,
    get_bytes_and_offsets,
    concat_ranges,
    rebatch_by_size,
    run_offsets,
    iter_slice_bounds,
    rebatch_by_key,
)
from clickmill.llm.rows import sanitize_text, packed, unpack_rows
from clickmill.llm.suffix_arrays import GRAM_BYTES, first_occurrences, encode_byte_grams
from clickmill.operators.lookups import Lookup
from clickmill.operators.slicing import task_count
from clickmill.session import (
    materialized,
    materialize_with_cleanup,
    materialize_with_count,
)

# Buckets with more runs than this are split before sorting.
MAX_BUCKET_RUNS = 256
# Anchors are computed in slices that fit the CPU cache; postings are built from larger batches of text.
SCAN_BYTES = 1 << 16
POSTING_BATCH_BYTES = 8 << 20

# Documents are keyed by id plus a digest of id and text, which distinguishes rows that share an id.
_DOCUMENT_KEY = ("doc_id", "digest")
_SEGMENT_SCHEMA = "doc_id long, digest long, start int, bytes binary"
_POSTING_DTYPES = {
    "tag": np.uint32,
    "digest": np.int64,
    "start": np.int32,
    "n_windows": np.uint16,
    "is_shared": np.bool_,
}


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 100,
    anchor_length: int | None = None,
    max_bucket: int = MAX_BUCKET_RUNS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that also occurs earlier in the input.

    Occurrences are ordered by ``doc_id``, then by start offset; substrings never span two texts. All rows are
    preserved, and these columns are added or replaced:

    * ``n_bytes``: the size of the original text.
    * ``removed``: the maximal removed spans (``start``, exclusive ``end``), totalling ``n_removed`` bytes.
    * ``kept``: the remaining bytes.
    * ``kept_text``: ``kept`` as a string, with U+FFFD where a span splits a character.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and long texts are never truncated.
    Null ids sort first, and different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and get the same result. Empty input produces empty output.

    ``anchor_length`` (default: two fifths of ``length``) and ``max_bucket`` only affect performance, not the result.
    """
    anchor_length = anchor_length or max(1, 2 * length // 5)
    if not 0 < anchor_length <= length < 2**16:
        raise ValueError(
            f"need 0 < anchor_length <= length < 65536, not {anchor_length} and {length}"
        )
    text = sanitize_text(col("text"))
    doc_id = col("doc_id").cast("long")
    packed_df = packed(
        documents,
        doc_id=doc_id,
        digest=xxhash64(doc_id, text),
        bytes=text.cast("binary"),
    )
    texts = packed_df.select(*_DOCUMENT_KEY, "bytes")
    spans = materialize_with_cleanup(
        partial(_find_duplicate_spans, texts, length, anchor_length, max_bucket)
    )

    joined_df = _attach_spans(packed_df, spans, _DOCUMENT_KEY)
    starts, ends = (coalesce(name, array()) for name in ("starts", "stops"))
    kept_segments = zip_with(
        array_prepend(ends, 0), array_append(starts, F.length("bytes")), _slice_bytes
    )
    result_columns = {
        "n_bytes": F.length("bytes").cast("long"),
        "removed": zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        ),
        "kept": array_join(kept_segments.cast("array<string>"), "").cast("binary"),
    }
    derived_columns = {
        "n_removed": col("n_bytes") - F.length("kept"),
        "kept_text": make_valid_utf8(col("kept").cast("string")),
    }
    return unpack_rows(
        joined_df.withColumns(result_columns).withColumns(derived_columns),
        *result_columns,
        *derived_columns,
    )


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor, for a batch of texts.

    Attributes:
        text: index of the text that contains each run.
        start: byte offset of the run's first window in that text.
        n_windows: number of windows in the run.
        bucket: 64-bit hash of the run's anchor.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int, anchor_length: int) -> AnchorRuns:
        chunks = []
        for start, stop in iter_slice_bounds(texts, SCAN_BYTES):
            text_indices, *other_fields = _scan_runs(
                *get_bytes_and_offsets(texts[start:stop]), length, anchor_length
            )
            chunks.append((start + text_indices, *other_fields))
        return cls(*map(np.concatenate, zip(*chunks, strict=True)))


def _scan_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Compute the fields of :class:`AnchorRuns` for a buffer of concatenated texts."""
    width = min(GRAM_BYTES, anchor_length)
    grams = encode_byte_grams(data) >> np.uint64(8 * (GRAM_BYTES - width))
    # Pack the hash into the high bits and the position into the low bits, so the minimum is the leftmost lowest hash.
    minimizers = (combine_hashes(np.uint64(1), grams) << np.uint64(32)) | np.arange(
        len(data), dtype=np.uint64
    )
    n_covered = 1
    n_candidates = length - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start[: len(minimizers)])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    n_windows = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[text_indices + 1] - length + 1
        )
        - starts
    )
    text_indices, starts, n_windows = (
        values[n_windows > 0] for values in (text_indices, starts, n_windows)
    )

    anchors = minimizers[starts].astype(np.uint32)
    buckets = np.zeros(len(starts), np.uint64)
    for gram_offset in (*range(0, anchor_length - width, width), anchor_length - width):
        buckets = combine_hashes(buckets, grams[anchors + gram_offset])
    return text_indices, starts - offsets[text_indices], n_windows, buckets


def _find_duplicate_spans(
    texts: DataFrame, length: int, anchor_length: int, max_bucket: int
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of the maximal duplicate spans for each document that has any."""
    candidate_spans = materialized(
        _union_spans(_find_candidate_runs(texts, length, anchor_length), ["digest"])
    )
    n_windows = F.length("bytes") - length + 1
    candidates = (
        _attach_spans(texts, candidate_spans, ["digest"])
        .select(
            *_DOCUMENT_KEY,
            "bytes",
            inline(arrays_zip("starts", "stops")).alias("start", "stop"),
        )
        .where(col("start") < n_windows)
        .withColumn("stop", least("stop", n_windows))
        .withColumn("bytes", _slice_bytes(col("start"), col("stop") + length - 1))
    )
    candidates = materialized(candidates)
    first_windows = _find_first_windows(
        *_bucket_runs(candidates, length, anchor_length, max_bucket), length
    )

    # First occurrences lie within the candidate ranges, so the symmetric difference of their edges bounds the duplicates.
    all_ranges = (
        candidates.select(*first_windows.columns).distinct().union(first_windows)
    )
    edges = all_ranges.select(
        *_DOCUMENT_KEY, explode(array("start", "stop")).alias("edge")
    )
    edges = edges.groupBy(*_DOCUMENT_KEY, "edge").count().where(col("count") % 2 == 1)
    duplicates = edges.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    starts = F.filter("edges", lambda _, i: i % 2 == 0)
    stops = transform(
        F.filter("edges", lambda _, i: i % 2 == 1), lambda stop: stop + length - 1
    )
    return _merge_overlapping_spans(
        duplicates.withColumns({"all_starts": starts, "all_stops": stops}),
        _DOCUMENT_KEY,
    )


def _find_candidate_runs(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the ``digest``, ``start`` and ``stop`` of every run that may share its bucket with another run."""
    n_bytes = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    n_partitions = task_count(
        texts.sparkSession, math.ceil(2 * n_bytes / (length - anchor_length + 2))
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, POSTING_BATCH_BYTES):
            runs = AnchorRuns.of(batch["bytes"], length, anchor_length)
            if len(runs.bucket):
                yield _build_postings(
                    runs, batch["digest"].to_numpy()[runs.text], n_partitions
                )

    def find_shared_runs(table: pa.Table) -> pa.Table:
        runs = {
            name: np.frombuffer(b"".join(table[name].to_pylist()), dtype)
            for name, dtype in _POSTING_DTYPES.items()
        }
        is_shared = runs["is_shared"] | _duplicate_masks(runs["tag"])[0]
        digest, start, n_windows = (
            runs[name][is_shared] for name in ("digest", "start", "n_windows")
        )
        return pa.table({"digest": digest, "start": start, "stop": start + n_windows})

    schema = ", ".join(["part int", *(f"{name} binary" for name in _POSTING_DTYPES)])
    postings = (
        texts.select("digest", "bytes")
        .mapInArrow(emit_postings, schema)
        .repartitionById(n_partitions, "part")
    )
    shared_runs = postings.groupBy("part").applyInArrow(
        find_shared_runs, "digest long, start int, stop int"
    )
    return shared_runs.repartition(n_partitions, "digest")


def _build_postings(
    runs: AnchorRuns, digests: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Build one row per target partition, with its runs packed into one binary value per field.

    When runs in this batch share a bucket, only one needs to go to that bucket's partition. The rest are already
    flagged as shared and are spread across partitions to avoid skew.
    """
    tags = runs.bucket.astype(np.uint32)
    partition_ids = (runs.bucket >> np.uint64(32)).astype(np.int64) % n_partitions
    is_shared, is_redundant = _duplicate_masks(runs.bucket)
    partition_ids[is_redundant] = (
        partition_ids[is_redundant] + np.flatnonzero(is_redundant)
    ) % n_partitions
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(n_partitions)), kind="stable"
    )
    offsets = run_offsets(partition_ids[order])
    columns = {"part": partition_ids[order[offsets[:-1]]].astype(np.int32)}
    fields = (tags, digests, runs.start, runs.n_windows, is_shared)
    for (name, dtype), values in zip(_POSTING_DTYPES.items(), fields, strict=True):
        sorted_values = values.astype(dtype)[order]
        columns[name] = [
            sorted_values[start:stop].tobytes() for start, stop in pairwise(offsets)
        ]
    return pa.record_batch(columns)


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    tie_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[tie_indices + 1]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[tie_indices]] = True
    return is_duplicated, is_redundant


def _bucket_runs(
    segments: DataFrame, length: int, anchor_length: int, max_bucket: int
) -> tuple[DataFrame, int]:
    """Split segments into runs in size-bounded buckets. Return the runs with their text and an approximate count."""
    bucketed_dfs, n_runs = [], 0
    for gram_length in sorted(
        {anchor_length, (anchor_length + 3 * length) // 4} - {length}
    ):
        runs, count = materialize_with_count(
            _split_into_runs(_deduplicate_segments(segments), length, gram_length)
        )
        bucket_sizes = runs.groupBy("bucket").agg(F.count("*").alias("crowd"))
        oversized_buckets, n_oversized = materialize_with_count(
            bucket_sizes.where(col("crowd") > max_bucket)
        )
        n_runs += count
        if not n_oversized:
            return reduce(DataFrame.union, bucketed_dfs, runs), n_runs
        runs = Lookup.prepare(runs, oversized_buckets, ["bucket"], n_oversized).attach(
            runs, ["digest", "start"]
        )
        bucketed_dfs.append(runs.where(isnull("crowd")).drop("crowd"))
        segments = runs.where(isnotnull("crowd"))
    windows, count = materialize_with_count(
        _deduplicate_segments(
            _split_into_runs(_deduplicate_segments(segments), length, length), "bucket"
        )
    )
    return reduce(DataFrame.unionByName, bucketed_dfs, windows), n_runs + count


def _deduplicate_segments(segments: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the earliest copy of each distinct segment, since later copies cannot contain a first occurrence."""
    first = F.min(struct(*_DOCUMENT_KEY, "start")).alias("first")
    return (
        segments.groupBy(*extra_keys, "bytes")
        .agg(first)
        .select(*extra_keys, "first.*", "bytes")
    )


def _split_into_runs(segments: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Split each segment into one segment per run, labelled with its ``bucket``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start, stop in iter_slice_bounds(input_batch["bytes"], SCAN_BYTES):
                batch = input_batch[start:stop]
                (data, offsets), runs = get_bytes_and_offsets(
                    batch["bytes"]
                ), AnchorRuns.of(batch["bytes"], length, anchor_length)
                content, starts = data.tobytes(), offsets[runs.text] + runs.start
                spans = map(
                    slice,
                    starts.tolist(),
                    (starts + runs.n_windows + length - 1).tolist(),
                )
                columns = {"bucket": runs.bucket.view(np.int64)}
                columns |= {name: batch[name].take(runs.text) for name in _DOCUMENT_KEY}
                columns["start"] = (
                    batch["start"].to_numpy()[runs.text] + runs.start
                ).astype(np.int32)
                yield pa.record_batch(
                    columns
                    | {
                        "bytes": pa.array(
                            [content[span] for span in spans], pa.binary()
                        )
                    }
                )

    return segments.mapInArrow(split_batches, f"bucket long, {_SEGMENT_SCHEMA}")


def _find_first_windows(runs: DataFrame, n_runs: int, length: int) -> DataFrame:
    """Return the ``[start, stop)`` ranges of windows that are first occurrences."""

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _first_windows_in_shard(shard, length)
            for shard in rebatch_by_key(batches, "bucket")
        )

    # For partition sizing, a run with its text counts as about four ordinary rows.
    partitioned_runs = runs.repartition(
        task_count(runs.sparkSession, 4 * n_runs), "bucket"
    )
    sorted_runs = partitioned_runs.sortWithinPartitions(
        "bucket", *_DOCUMENT_KEY, "start"
    )
    return sorted_runs.mapInArrow(
        process_shards, "doc_id long, digest long, start int, stop int"
    )


def _first_windows_in_shard(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Find first-occurrence window ranges in a shard of complete buckets, each with its runs in corpus order."""
    shard = shard.take(
        np.unique(
            shard["bytes"].dictionary_encode().indices.to_numpy(), return_index=True
        )[1]
    )
    n_windows = pc.binary_length(shard["bytes"]).to_numpy() - length + 1
    is_shared = _duplicate_masks(shard["bucket"].to_numpy())[0]
    data, offsets = get_bytes_and_offsets(shard["bytes"].filter(is_shared))
    is_first = np.ones(n_windows.sum(), bool)
    is_first[np.repeat(is_shared, n_windows)] = first_occurrences(
        data, concat_ranges(offsets[:-1], n_windows[is_shared]), length
    )

    run_ids = np.repeat(np.arange(len(shard)), n_windows)
    edges = run_offsets(2 * run_ids + is_first)
    range_starts, range_stops = (
        indices[is_first[edges[:-1]]] for indices in (edges[:-1], edges[1:])
    )
    window_starts = concat_ranges(shard["start"].to_numpy(), n_windows).astype(np.int32)
    key_columns = {
        name: shard[name].take(run_ids[range_starts]) for name in _DOCUMENT_KEY
    }
    return pa.record_batch(
        key_columns
        | {
            "start": window_starts[range_starts],
            "stop": window_starts[range_stops - 1] + 1,
        }
    )


def _union_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the spans of each key into sorted ``starts`` and ``stops``. Array size is bounded by one text's length."""
    endpoints = (
        sort_array(collect_list(name)).alias(f"all_{name}s")
        for name in ("start", "stop")
    )
    return _merge_overlapping_spans(
        spans.distinct().groupBy(*keys).agg(*endpoints), keys
    )


def _merge_overlapping_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping spans, given independently sorted ``all_starts`` and ``all_stops`` arrays."""
    starts = F.filter(
        "all_starts",
        lambda start, i: coalesce(start > get("all_stops", i - 1), lit(True)),
    )
    stops = F.filter(
        "all_stops",
        lambda stop, i: coalesce(stop < get("all_starts", i + 1), lit(True)),
    )
    return spans.select(*keys, starts.alias("starts"), stops.alias("stops"))


def _attach_spans(texts: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    salted_df = texts.withColumn("spread", spark_partition_id())
    return (
        Lookup.prepare(texts, spans, keys).attach(salted_df, ["spread"]).drop("spread")
    )


def _slice_bytes(start: Column, stop: Column) -> Column:
    return substring("bytes", start + 1, stop - start)
