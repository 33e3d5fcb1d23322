"""Jaccard similarity self-join on word shingles using a MinHash LSH forest, based on Bawa et al., "LSH forest".

1. Compute a MinHash signature for each distinct shingle set. It defines one path in each trie of the forest.
2. For each set, shorten the required prefix match, one tree at a time, until even the least similar match
   possible for a set of that size is found with the target recall.
3. Partition by subtree and sort. Each set scans neighboring leaves while the common prefix is long enough,
   stopping early once its subtree is a single connected component. Colliding sets whose signatures agree
   closely enough are merged into one candidate group.
4. Verify every candidate group exactly, so there are no false positives. In a large group, a set is sent only
   to the blocks that contain other leaves of its subtrees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    min_by,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from clickmill.llm import set_matching
from clickmill.llm.batches import (
    EncodedWords,
    to_byte_matrix,
    combine_hashes,
    list_array,
    run_offsets,
    sorted_unique,
    rebatch_by_key,
)
from clickmill.llm.components import union_edges
from clickmill.llm.rows import packed, unpack_rows
from clickmill.llm.set_matching import (
    DistinctSets,
    find_connected_components,
    passes_size_filter,
    tiled,
)
from clickmill.operators.lookups import Lookup, attach_lookup
from clickmill.session import materialized

_SUMMARY_SCHEMA = "struct<signature: binary, shortenings: int, subtrees: array<long>>"
# Sets of at least this size are assumed to have possible matches exactly at the threshold.
_LARGE_SET_SIZE = 64
_SHINGLE_BATCH_SIZE = 512


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99999,
    trees: int = 32,
) -> DataFrame:
    """Match documents whose full-text shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id``, with ``class_id`` (the smallest id in its connected component), ``n_links``
    (the number of other documents it matches, including exact duplicates) and ``copy_of`` (the smallest id with
    an identical set). Each match is found with probability at least ``recall``; matches per document are not capped.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words is a single
    shingle. Null, empty and blank texts are duplicates of each other. Rows with a null id are dropped, and rows
    that share an id are treated as one document, using one of their texts. Empty input gives empty output.
    Other columns are ignored.
    """
    sets, leaves, candidate_groups = _search_forest(
        documents, LshForest(threshold, recall, trees), shingle_words
    )
    joined = sets.classes_and_links(
        candidate_groups,
        leaves.select(col("group").alias("meeting"), "set_id"),
        threshold,
    )
    return joined.select(
        "doc_id", "class_id", "n_links", col("set_id").alias("copy_of")
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99999,
    trees: int = 32,
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` cluster: the one with the smallest id, with all its columns.

    Rows with a null id belong to no cluster and are always kept.
    """
    sets, _, candidate_groups = _search_forest(
        documents, LshForest(threshold, recall, trees), shingle_words
    )
    # The lookup table only needs the ids to drop and the retained ids that have multiple rows.
    clusters = sets.classes(candidate_groups, threshold).withColumn(
        "stays", col("doc_id") == col("class_id")
    )
    duplicate_ids = clusters.where(~col("stays") | (col("n_rows") > 1)).select(
        "doc_id", "stays"
    )
    rows = packed(
        documents, doc_id=col("doc_id").cast("long"), version=xxhash64("text")
    )
    lookup = Lookup.prepare(rows, duplicate_ids, ["doc_id"])
    flagged_rows = lookup.attach(rows, ["version"])
    unique_rows = unpack_rows(flagged_rows.where(col("stays").isNull()))
    if lookup.table.where("stays").isEmpty():
        return unique_rows
    first_rows = (
        flagged_rows.where("stays")
        .groupBy("doc_id")
        .agg(min_by(struct("*"), "version").alias("first"))
    )
    return unique_rows.union(unpack_rows(first_rows.select("first.*")))


def shingle_sets(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the distinct shingles of each text as 64-bit hashes in ascending order."""
    words = EncodedWords.of(texts)
    shingles = EncodedWords(
        pc.utf8_lower(words.vocabulary), words.codes, words.bounds
    ).chains(shingle_words)
    return list_array(
        [
            sorted_unique(
                shingles[start : max(stop - shingle_words + 1, min(start + 1, stop))]
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]
    )


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters and prefix search. A signature has one byte (a label) per tree and level."""

    threshold: float
    recall: float
    trees: int
    depth: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        self.shortenings(self.threshold)

    def prefix_length(
        self, shortenings: np.ndarray | int, tree: np.ndarray
    ) -> np.ndarray:
        """Return a tree's prefix length after removing ``shortenings`` labels round-robin across the trees."""
        return self.depth - (shortenings + self.trees - 1 - tree) // self.trees

    def shortenings(self, similarity: float) -> int:
        """Return how many prefix labels must be removed for sets with this similarity to collide in some tree.

        The false negative budget is split evenly between prefix matching and the :attr:`min_agreement` filter.
        """
        for count in range(self.trees * (self.depth - 1) + 1):
            miss_probability = np.prod(
                1 - similarity ** self.prefix_length(count, np.arange(self.trees))
            )
            if miss_probability <= (1 - self.recall) / 2:
                return count
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at similarity {similarity}"
        )

    def weakest_link(self, size: int) -> float:
        """Return the lowest similarity at or above the threshold that a set of this size can have with another."""
        if size >= _LARGE_SET_SIZE:
            return self.threshold
        size_pairs = (
            (overlap, math.floor(overlap / self.threshold + 1e-9))
            for overlap in range(1, size + 1)
        )
        return min(
            (overlap / union for overlap, union in size_pairs if union >= size),
            default=1.0,
        )

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of equal signature labels for two sets to be a candidate pair."""
        n_labels = self.trees * self.depth
        binomial_pmf = np.ones(1)
        for _ in range(n_labels):
            binomial_pmf = np.convolve(
                binomial_pmf, [1 - self.threshold, self.threshold]
            )
        return int(np.searchsorted(np.cumsum(binomial_pmf), (1 - self.recall) / 2))

    @cached_property
    def _shortenings_by_size(self) -> np.ndarray:
        """The number of prefix labels to remove for each set size; -1 where only exact duplicates can match."""
        min_similarities = [
            self.weakest_link(size) for size in range(_LARGE_SET_SIZE + 1)
        ]
        by_similarity = {
            similarity: self.shortenings(similarity) if similarity < 1 else -1
            for similarity in set(min_similarities)
        }
        return np.array(
            [by_similarity[similarity] for similarity in min_similarities], np.int32
        )

    def summarise(self, sets: Sequence[np.ndarray]) -> pa.StructArray:
        """Compute each set's signature, number of prefix labels to remove, and subtree key in each tree.

        A subtree key hashes the shortest prefix that any set can require in that tree.
        """
        minhashes = _compute_minhashes(sets, self.trees * self.depth).reshape(
            len(sets), self.trees, self.depth
        )
        labels = combine_hashes(np.uint64(0), minhashes).astype(np.uint8)
        shortenings = self._shortenings_by_size[
            [min(len(shingles), _LARGE_SET_SIZE) for shingles in sets]
        ]
        min_prefix_lengths = self.prefix_length(
            self._shortenings_by_size[-1], np.arange(self.trees)
        )
        node_hashes = combine_hashes(
            np.zeros((len(sets), 1), np.uint64),
            np.arange(1, self.trees + 1, dtype=np.uint64),
        )
        for level in range(self.depth):
            node_hashes = np.where(
                level < min_prefix_lengths,
                combine_hashes(node_hashes, minhashes[:, :, level]),
                node_hashes,
            )
        subtrees = [
            row if shortenings[i] >= 0 else row[:0]
            for i, row in enumerate(node_hashes.view(np.int64))
        ]
        columns = [
            pa.array([row.tobytes() for row in labels], pa.binary()),
            shortenings,
            list_array(subtrees),
        ]
        return pa.StructArray.from_arrays(
            columns, ["signature", "shortenings", "subtrees"]
        )

    def climb(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Return spanning edges for the candidate groups in a batch of sorted subtrees.

        In a sorted trie, the longest common prefix (LCP) of two leaves is the minimum LCP of the adjacent pairs
        between them. Advancing one leaf can only shorten the match, so a scan stops once it is too short.
        """
        tiles, sides, ids, sizes, trees, shortenings = (
            leaves[name].to_numpy()
            for name in ("tile", "side", "set_id", "size", "tree", "shortenings")
        )
        paths = to_byte_matrix(leaves["path"])
        signatures = to_byte_matrix(leaves["signature"])
        required_lcp = self.prefix_length(shortenings, trees)
        adjacent_lcp = np.append(
            np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1)
            * (tiles[1:] == tiles[:-1]),
            0,
        )
        tile_offsets = run_offsets(tiles)
        tile_index = np.repeat(np.arange(len(tile_offsets) - 1), np.diff(tile_offsets))

        roots = query_idx = neighbor_idx = np.arange(len(ids))
        lcp = np.full(len(ids), self.depth)
        while len(query_idx):
            lcp = np.minimum(lcp, adjacent_lcp[neighbor_idx])
            is_tile_connected = (
                np.maximum.reduceat(roots, tile_offsets[:-1]) == tile_offsets[:-1]
            )
            is_active = (lcp >= required_lcp[query_idx]) & ~is_tile_connected[
                tile_index[query_idx]
            ]
            query_idx = query_idx[is_active]
            neighbor_idx = neighbor_idx[is_active] + 1
            lcp = lcp[is_active]
            is_candidate = (roots[query_idx] != roots[neighbor_idx]) & (
                sides[query_idx] + sides[neighbor_idx] == 0
            )
            is_candidate &= passes_size_filter(
                sizes[query_idx], sizes[neighbor_idx], self.threshold
            )
            left = query_idx[is_candidate]
            right = neighbor_idx[is_candidate]
            signatures_agree = (
                np.count_nonzero(signatures[left] == signatures[right], axis=1)
                >= self.min_agreement
            )
            roots = union_edges(roots, left[signatures_agree], right[signatures_agree])

        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return pa.record_batch({"set_id": ids, "root": min_ids[roots]}).filter(
            ids != min_ids[roots]
        )


def _compute_minhashes(sets: Sequence[np.ndarray], n_permutations: int) -> np.ndarray:
    """Compute ``n_permutations`` MinHash values per set.

    Shingles are already hashed, so multiplying by an odd number is a sufficient permutation, and it vectorizes well.
    """
    multipliers = (
        np.random.default_rng(0).integers(0, 2**32, n_permutations, np.uint32) | 1
    )
    minhashes = np.full((len(sets), n_permutations), 2**32 - 1, np.uint32)
    for row, shingles in zip(minhashes, sets, strict=True):
        odd_hashes = shingles.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                ).min(axis=0),
                out=row,
            )
    return minhashes.astype(np.uint64)


def _search_forest(
    documents: DataFrame, forest: LshForest, shingle_words: int
) -> tuple[DistinctSets, DataFrame, DataFrame]:
    sets = DistinctSets.of(
        documents,
        partial(shingle_sets, shingle_words=shingle_words),
        forest.summarise,
        _SUMMARY_SCHEMA,
    )
    leaves = _find_shared_leaves(sets.summaries)
    return sets, leaves, _build_candidate_groups(sets.summaries, leaves, forest)


def _find_shared_leaves(summaries: DataFrame) -> DataFrame:
    """Return the leaves of multi-leaf subtrees: ``set_id``, ``tree``, ``group`` (subtree key) and ``blocks`` (block count)."""
    # Most subtrees have a single leaf. Filter them out using only their keys, before shuffling any signatures.
    leaves = summaries.select(
        "set_id", posexplode("summary.subtrees").alias("tree", "group")
    )
    shared_subtrees = leaves.groupBy("group").count().where(col("count") > 1)
    shared_subtrees = shared_subtrees.select(
        "group", ceil(col("count") / set_matching.BLOCK_SETS).alias("blocks")
    )
    joined = attach_lookup(leaves, shared_subtrees, ["group"], ["set_id"])
    return materialized(joined.where(col("blocks").isNotNull()).distinct())


def _build_candidate_groups(
    summaries: DataFrame, leaves: DataFrame, forest: LshForest
) -> DataFrame:
    """Return disjoint candidate groups (``set_id``, ``group``) such that every matching pair is within one group."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(forest.climb, rebatch_by_key(batches, "tile"))

    def find_edges(assigned_leaves: DataFrame) -> DataFrame:
        with_signatures = (
            summaries.select(
                "set_id", "size", "summary.signature", "summary.shortenings"
            )
            .join(assigned_leaves.select("set_id").distinct(), "set_id")
            .dropDuplicates(["set_id"])
            .join(assigned_leaves, "set_id")
            .withColumn(
                "path",
                substring("signature", col("tree") * forest.depth + 1, forest.depth),
            )
        )
        tiled_leaves = tiled(
            with_signatures,
            "path",
            "set_id",
            "size",
            "tree",
            "shortenings",
            "signature",
        )
        return materialized(
            tiled_leaves.mapInArrow(
                search_partition, "set_id long, root long"
            ).distinct()
        )

    components = find_connected_components(leaves, find_edges).toDF("set_id", "group")
    return components.union(components.select("group", "group").distinct())
