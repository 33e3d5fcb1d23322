"""Exact Jaccard matching of document feature sets within candidate groups.

Documents with identical sets are deduplicated first, so a group of duplicates costs no more than a single text.
A candidate group that is too large for one task is hash-partitioned into blocks, and each pair of blocks forms a
tile. A tile is compared by matrix multiplication and returns one row per member, never one per pair.

A large group has a *core* whose members need not be compared with each other, so even a huge group of near-duplicates
takes linear work. When only clusters are needed, the core is the largest component found so far. When links (matching
pairs) are counted, it is the sets close enough to the group's centroid that the triangle inequality guarantees they
all match. For the remaining comparisons, members are shuffled as their symmetric differences from the centroid, and
only to the blocks in which they have a candidate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    pmod,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from clickmill.llm.batches import (
    TextBatchFn,
    apply_in_slices,
    list_array,
    to_numpy_arrays,
    map_texts,
    run_offsets,
    rebatch_by_key,
)
from clickmill.llm.components import (
    connected_components,
    union_edges,
    relabel_by_component,
)
from clickmill.llm.differences import compare_tiles, jaccard_similarity
from clickmill.llm.rows import expand_struct
from clickmill.operators.lookups import Lookup, attach_lookup
from clickmill.session import drop_materialized, materialized

# Target block size in sets or features, whichever limit is reached first. A tile is a pair of blocks.
BLOCK_SETS = 1_000
BLOCK_FEATURES = 500_000
# Groups with more blocks than this are treated as large.
LARGE_GROUP_BLOCKS = 3
# Target number of symmetric differences per block, subject to the feature limit.
BLOCK_DIFFERENCES = 16_000
# Candidates that span more blocks than this are assumed to be in every block.
MAX_LISTED_BLOCKS = 64
# Maximum number of cells per chunk when multiplying a tile's set-by-feature matrix.
MAX_CHUNK_CELLS = 4_000_000

SummaryFn = Callable[[Sequence[np.ndarray]], pa.Array]


@dataclass(frozen=True)
class DistinctSets:
    """The distinct feature sets of a corpus, each identified by the smallest ``doc_id`` with that set.

    Attributes:
        texts: ``doc_id`` and ``text``. The sets are too large to store, so they are recomputed for candidates only.
        to_sets: maps each text to a sorted list of distinct 64-bit features.
        members: ``doc_id``, ``set_id``, ``size``, ``copies`` (documents with that set) and ``n_rows`` (rows with that id).
        summaries: ``set_id``, ``size``, and the ``summary`` used for candidate generation.
    """

    texts: DataFrame
    to_sets: TextBatchFn
    members: DataFrame
    summaries: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        to_sets: TextBatchFn,
        summary_fn: SummaryFn,
        summary_type: str,
    ) -> DistinctSets:
        """Build the sets in one scan. Null ids are dropped; for duplicate ids, the row with the lowest text hash is used."""

        def compute_metadata(texts: pa.Array) -> pa.Array:
            sets = to_numpy_arrays(to_sets(texts))
            digests = pa.array(
                [xxhash.xxh3_128_digest(features) for features in sets], pa.binary()
            )
            sizes = pa.array(map(len, sets), pa.int64())
            return pa.StructArray.from_arrays(
                [digests, sizes, summary_fn(sets)], ["digest", "size", "summary"]
            )

        texts = documents.select(col("doc_id").cast("long"), "text").where(
            col("doc_id").isNotNull()
        )
        metadata_col = map_texts(
            compute_metadata,
            f"digest binary, size long, summary {summary_type}",
            col("text"),
        )
        metadata = materialized(
            texts.select(
                "doc_id", xxhash64("text").alias("version"), expand_struct(metadata_col)
            )
        )
        unique_docs = metadata.groupBy("doc_id").agg(
            *(min_by(name, "version").alias(name) for name in ("digest", "size")),
            count("*").alias("n_rows"),
        )
        digest_stats = unique_docs.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("copies")
        )
        set_lookup = Lookup.prepare(metadata, digest_stats, ["digest"])
        representatives = set_lookup.attach(metadata, ["doc_id"]).where(
            col("doc_id") == col("set_id")
        )
        members = materialized(
            set_lookup.attach(unique_docs, ["doc_id"]).drop("digest")
        )
        return cls(
            texts, to_sets, members, representatives.select("set_id", "size", "summary")
        )

    def classes(self, groups: DataFrame, threshold: float) -> DataFrame:
        """Return ``members`` with ``class_id``, the smallest ``doc_id`` in each document's connected component.

        ``groups`` holds distinct rows of ``group`` and ``set_id``, and every matching pair must share a group.
        """
        return self._labelled(
            find_connected_components(
                self._sized(groups), partial(self._verified, threshold=threshold)
            )
        )

    def classes_and_links(
        self, groups: DataFrame, buckets: DataFrame, threshold: float
    ) -> DataFrame:
        """Return :meth:`classes` with the exact match count ``n_links``. The groups must be disjoint.

        ``buckets`` holds distinct rows of ``meeting`` (the bucket key) and ``set_id``, and every matching pair must
        share a bucket.
        """
        matches = self._counted(self._sized(groups), buckets, threshold)
        link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
        classes = self._labelled(connected_components(matches.select("set_id", "root")))
        with_counts = Lookup.prepare(self.members, link_counts, ["set_id"]).attach(
            classes, ["doc_id"]
        )
        return with_counts.withColumn(
            "n_links", col("copies") - 1 + coalesce("links", lit(0))
        )

    def _labelled(self, components: DataFrame) -> DataFrame:
        labelled = attach_lookup(
            self.members, components.toDF("set_id", "class_id"), ["set_id"], ["doc_id"]
        )
        return labelled.withColumn("class_id", coalesce("class_id", "set_id"))

    def _sized(self, groups: DataFrame) -> DataFrame:
        representatives = self.members.where(col("doc_id") == col("set_id")).select(
            "set_id", "size", "copies"
        )
        groups = materialized(groups.join(representatives, "set_id"))
        blocks_needed = greatest(
            count("*") / BLOCK_SETS, F.sum("size") / BLOCK_FEATURES
        )
        return _with_group_totals(
            groups, least(ceil(blocks_needed), count("*")).alias("blocks")
        )

    def _counted(
        self, members: DataFrame, buckets: DataFrame, threshold: float
    ) -> DataFrame:
        """Count every link within a group exactly once per endpoint, using the output schema of :meth:`_verified`."""
        is_large = col("blocks") > LARGE_GROUP_BLOCKS
        all_blocks = sequence(lit(0), col("blocks") - 1)
        matches = self._verified(
            _assign_blocks(members.where(~is_large), all_blocks), threshold
        )
        if members.where(is_large).isEmpty():
            return matches
        large_groups = self._differences(members.where(is_large), threshold)
        return matches.union(_intra_core_links(large_groups)).union(
            _non_core_links(large_groups, buckets, threshold)
        )

    def _differences(self, members: DataFrame, threshold: float) -> DataFrame:
        """Return the members with their symmetric ``difference`` from the group centroid and an ``in_core`` flag.

        The core is the sets whose Jaccard distance from the centroid is under half the maximum distance for a match.
        The centroid is the features present in most sets of the first block. It affects performance only: results
        are exact for any centroid.
        """
        blocked = materialized(
            self._with_texts(members.withColumn("block", _hash_block(col("blocks")))),
            "zstd",
        )
        to_sets = self.to_sets

        def extract_sets(block: pa.Table) -> list[np.ndarray]:
            return [
                arr.view(np.int64)
                for arr in to_numpy_arrays(
                    apply_in_slices(to_sets, block["text"].combine_chunks())
                )
            ]

        def compute_centroid(block: pa.Table) -> pa.Table:
            features, counts = np.unique(
                np.concatenate(extract_sets(block)), return_counts=True
            )
            centroid = features[2 * counts > block.num_rows].tobytes()
            return block.select(["group", "blocks"])[:1].append_column(
                "centre", pa.array([centroid], pa.binary())
            )

        def compute_differences(block: pa.Table, centroids: pa.Table) -> pa.Table:
            centroid = np.frombuffer(
                b"".join(centroids["centre"].to_pylist()), np.int64
            )
            differences = pa.array([], pa.list_(pa.int64()))
            if block.num_rows:
                differences = list_array(
                    [
                        np.setxor1d(arr, centroid, assume_unique=True)
                        for arr in extract_sets(block)
                    ]
                )
            similarity = jaccard_similarity(
                block["size"].to_numpy() + len(centroid),
                differences.value_lengths().to_numpy(),
            )
            passthrough = {
                name: block[name]
                for name in ("group", "blocks", "set_id", "size", "copies")
            }
            return pa.table(
                passthrough
                | {
                    "difference": differences,
                    "in_core": similarity > (1 + threshold) / 2 + 1e-9,
                }
            )

        all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
        first_blocks = blocked.where(col("block") == 0).groupBy("group")
        centroids = first_blocks.applyInArrow(
            compute_centroid, "group long, blocks long, centre binary"
        )
        centroids = materialized(centroids).select("group", all_blocks, "centre")
        cogrouped = blocked.groupBy("group", "block").cogroup(
            centroids.groupBy("group", "block")
        )
        schema = "group long, blocks long, set_id long, size long, copies long, difference array<long>, in_core boolean"
        with_differences = materialized(
            cogrouped.applyInArrow(compute_differences, schema)
        )
        drop_materialized(blocked)
        return with_differences

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        required_ids = rows.select(col("set_id").alias("doc_id"), "set_id").distinct()
        texts = (
            attach_lookup(self.texts, required_ids, ["doc_id"], ["text"])
            .where(col("set_id").isNotNull())
            .groupBy("set_id")
            .agg(make_valid_utf8(min_by("text", xxhash64("text"))).alias("text"))
        )
        return rows.join(texts.hint("merge"), "set_id")

    def _verified(self, blocked: DataFrame, threshold: float) -> DataFrame:
        """Return one row per matched set and tile, with its component ``root`` and matching document count ``links``."""
        to_sets = self.to_sets

        def compare_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tiles in rebatch_by_key(batches, "tile"):
                yield _compare_tiles(
                    tiles,
                    to_numpy_arrays(apply_in_slices(to_sets, tiles["text"])),
                    threshold,
                )

        tiles = tiled(self._with_texts(blocked), "size", "set_id", "copies", "text")
        return materialized(
            tiles.mapInArrow(compare_partition, "set_id long, root long, links long")
        )


def find_connected_components(
    members: DataFrame, find_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the connected components of within-group links, given rows of ``group``, ``blocks`` and ``set_id``.

    ``find_edges`` takes such rows, prepared for :func:`tiled`, and returns edges from ``set_id`` to ``root``. The first
    pass compares each block with itself and its two neighbours in a ring, which connects most of a dense group. The
    second pass only needs to compare the members outside a group's largest component with the rest of the group.
    """
    n_blocks = col("blocks")
    ring_blocks = array_distinct(
        array(*(pmod(col("block") + offset, n_blocks) for offset in (-1, 0, 1)))
    )
    components = connected_components(
        find_edges(_assign_blocks(members, ring_blocks)).select("set_id", "root")
    )
    large_groups = members.where(n_blocks > LARGE_GROUP_BLOCKS)
    if large_groups.isEmpty():
        return components

    labelled = materialized(
        relabel_by_component(
            large_groups.withColumn("label", col("set_id")), "label", components
        )
    )
    largest_label = max_by("label", struct("count", "label")).alias("largest")
    cores = (
        labelled.groupBy("group", "label").count().groupBy("group").agg(largest_label)
    )
    blocked = _assign_blocks_by_core(
        attach_lookup(labelled, cores, ["group"], ["set_id"]),
        col("label") != col("largest"),
    )
    return connected_components(
        components.union(find_edges(blocked).select("set_id", "root"))
    )


def tiled(rows: DataFrame, order: str, *columns: str) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with each of ``others`` in its ``group``.

    The result is partitioned by ``tile`` and sorted by ``order`` within each tile. Two rows of a tile should be
    compared if their ``side`` values sum to 0, which holds in at most one tile for each pair in a group.
    """
    own_block = col("block")
    other_block = col("other")
    return (
        rows.withColumn("other", explode("others"))
        .select(
            xxhash64(
                "group", least(own_block, other_block), greatest(own_block, other_block)
            ).alias("tile"),
            signum(own_block - other_block).cast("byte").alias("side"),
            order,
            *columns,
        )
        .repartition("tile")
        .sortWithinPartitions("tile", order, "set_id")
    )


def passes_size_filter(
    left_sizes: np.ndarray, right_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether sets of these sizes can reach the threshold: Jaccard is at most the smaller size over the larger."""
    return (
        np.minimum(left_sizes, right_sizes)
        / np.maximum(np.maximum(left_sizes, right_sizes), 1)
        >= threshold
    )


def _hash_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("set_id"), n_blocks)


def _assign_blocks(members: DataFrame, others: Column) -> DataFrame:
    return members.withColumn("block", _hash_block(col("blocks"))).withColumn(
        "others", others
    )


def _with_group_totals(members: DataFrame, *aggregates: Column) -> DataFrame:
    return attach_lookup(
        members, members.groupBy("group").agg(*aggregates), ["group"], ["set_id"]
    )


def _assign_blocks_by_core(members: DataFrame, is_non_core: Column) -> DataFrame:
    """Assign blocks so that non-core members are compared with their whole group and core-to-core pairs are skipped."""
    non_core_fraction = col("stray_share")
    non_core_blocks, core_blocks = (
        ceil(col("blocks") * frac)
        for frac in (non_core_fraction, 1 - non_core_fraction)
    )
    own_block = when(is_non_core, _hash_block(non_core_blocks)).otherwise(
        non_core_blocks + _hash_block(core_blocks)
    )
    other_blocks = sequence(
        lit(0), non_core_blocks + when(is_non_core, core_blocks).otherwise(0) - 1
    )
    to_compare = _with_group_totals(
        members, avg(is_non_core.cast("int")).alias("stray_share")
    ).where(non_core_fraction > 0)
    return to_compare.withColumns({"block": own_block, "others": other_blocks})


def _intra_core_links(large_groups: DataFrame) -> DataFrame:
    """Count the links within each core. All core members match, so no comparison is needed."""
    cores = large_groups.where("in_core").select("group", "set_id", "copies")
    with_totals = _with_group_totals(
        cores, F.min("set_id").alias("root"), F.sum("copies").alias("documents")
    )
    return with_totals.select(
        "set_id", "root", (col("documents") - col("copies")).alias("links")
    )


def _non_core_links(
    large_groups: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Count the links that have at least one endpoint outside the core.

    Each additional block replicates every member once more, so a group is split into only enough blocks to give
    every task a tile, unless its differences need more blocks to fit in memory.
    """
    n_tasks = int(large_groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_blocks = least(F.max("blocks"), lit(math.isqrt(2 * n_tasks)))
    blocks_needed = greatest(
        min_blocks,
        count("*") / BLOCK_DIFFERENCES,
        F.sum(size("difference")) / BLOCK_FEATURES,
    )
    resized = _with_group_totals(
        large_groups, least(ceil(blocks_needed), count("*")).alias("needed")
    )
    blocked = _assign_blocks_by_core(
        resized.withColumn("blocks", col("needed")), ~col("in_core")
    )

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield from compare_tiles(tiles, threshold)

    tiles = tiled(
        _filter_candidate_blocks(blocked, buckets),
        "size",
        "set_id",
        "copies",
        "difference",
    )
    return materialized(
        tiles.mapInArrow(compare_partition, "set_id long, root long, links long")
    )


def _filter_candidate_blocks(blocked: DataFrame, buckets: DataFrame) -> DataFrame:
    """Prune each member's ``others``, a range of blocks starting at 0, to those holding a set it shares a bucket with."""
    blocked = blocked.withColumn("others", size("others").cast("long"))
    join_keys = ["group", "meeting"]
    bucket_members = materialized(
        blocked.select("group", "set_id", "block").join(buckets, "set_id")
    )
    blocks = collect_set("block")
    bucket_blocks = bucket_members.groupBy(*join_keys).agg(
        when(size(blocks) <= MAX_LISTED_BLOCKS, blocks).alias("listed")
    )
    merged_blocks = when(
        bool_and(isnotnull("listed")), array_distinct(flatten(collect_set("listed")))
    )
    candidate_blocks = (
        attach_lookup(bucket_members, bucket_blocks, join_keys, ["set_id"])
        .groupBy("set_id")
        .agg(merged_blocks.alias("listed"))
    )
    allowed_blocks = F.filter("listed", lambda block: block < col("others"))
    other_blocks = coalesce(allowed_blocks, sequence(lit(0), col("others") - 1))
    return blocked.join(candidate_blocks.hint("merge"), "set_id").withColumn(
        "others", other_blocks
    )


def _compare_tiles(
    tiles: pa.RecordBatch, sets: Sequence[np.ndarray], threshold: float
) -> pa.RecordBatch:
    ids, sides, copies = (
        tiles[name].to_numpy() for name in ("set_id", "side", "copies")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for start, stop in pairwise(run_offsets(tiles["tile"].to_numpy())):
        tile = slice(start, stop)
        left, right = _find_tile_links(sets[tile], sides[tile], threshold)
        link_counts[tile] = np.bincount(left, copies[tile][right], stop - start)
        roots[tile] = ids[tile][union_edges(np.arange(stop - start), left, right)]
    return pa.record_batch({"set_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_tile_links(
    sets: Sequence[np.ndarray], sides: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching pairs in one tile, in both directions.

    Features that occur in only one set are pruned, as are sets with too few remaining features to reach the threshold.
    """
    sizes = np.array([len(features) for features in sets])
    features = np.concatenate(sets)
    order = np.argsort(features)
    feature_counts = np.diff(run_offsets(features[order]))
    rows = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(feature_counts > 1, feature_counts)
    ]
    columns = np.repeat(
        np.arange(np.count_nonzero(feature_counts > 1)),
        feature_counts[feature_counts > 1],
    )
    candidates = np.flatnonzero(
        passes_size_filter(np.bincount(rows, minlength=len(sets)), sizes, threshold)
    )
    left_rows = candidates[sides[candidates] <= 0]
    right_rows = candidates[sides[candidates] >= 0]
    if not (len(left_rows) and len(right_rows)):
        return left_rows[:0], right_rows[:0]

    overlap = np.zeros((len(left_rows), len(right_rows)))
    chunk_width = min(MAX_CHUNK_CELLS // len(sets), columns[-1] + 1)
    for start, stop in pairwise(run_offsets(columns // chunk_width)):
        chunk = np.zeros((len(sets), chunk_width), np.float32)
        chunk[rows[start:stop], columns[start:stop] % chunk_width] = 1
        overlap += chunk[left_rows] @ chunk[right_rows].T
    left, right = np.nonzero(
        overlap / (sizes[left_rows, None] + sizes[right_rows] - overlap) >= threshold
    )
    left, right = left_rows[left], right_rows[right]
    is_unique = (left < right) | (sides[left] != 0)
    return np.concatenate([left[is_unique], right[is_unique]]), np.concatenate(
        [right[is_unique], left[is_unique]]
    )
