"""Approximate nearest neighbour search by inner product, based on Amato and Savino's metric inverted file.

Each vector is represented by a permutation prefix (its nearest pivots, in order) and added to the inverted files
of the first few pivots. A query probes the files of its own nearest pivots. Within each file, entries are ranked
by the Spearman footrule distance between the two permutations, and the top candidates are reranked by exact inner
product. The number of files to probe and entries to rerank are tuned against brute force on a sample of queries.

Small files of neighbouring pivots are grouped into a shard (the ``shelf`` column). A vector or query is shuffled to
a shard once, however many of its files the shard holds, and a shard returns one result per query. A shard's entries
and queries are both split into blocks of bounded size, so a hot pivot is spread across many tasks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
)

from clickmill.functions.arrays import array_literal
from clickmill.functions.hashing import random_sort_key
from clickmill.llm.batches import lengths_to_offsets, list_array, run_offsets
from clickmill.session import materialized

logger = logging.getLogger("clickmill")

MAX_PIVOTS = 4_096
# Number of nearest pivots that represent a vector, and number of inverted files it is added to.
PERMUTATION_PREFIX_LENGTH = 48
FILES_PER_VECTOR = 4
# Approximate limits on postings and query probes per task, scaled down for vectors wider than BLOCK_WIDTH.
BLOCK_ENTRIES = 32_768
BLOCK_QUERIES = 32_768
BLOCK_WIDTH = 64

_MAX_CELLS_PER_CHUNK = 1_000_000
_RESULT_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    max_sample: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` rows of ``vectors`` by inner product for each of the ``queries``.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and the exact ``score`` in double precision; ties go to the smaller id. With
    ``k`` candidates or fewer, all are returned. The pivots are fitted on at most ``max_sample`` vectors, every
    vector is indexed, and the search is tuned until the measured recall reaches ``recall``.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Shorter vectors are zero-padded. Rows with the same id are treated as one candidate or query, using their
    best score. If either input is empty, so is the result. Other columns are ignored.
    """
    index = PermutationIndex.build(vectors, max_sample, seed)
    queries = materialized(filter_valid_vectors(queries))
    params = index.tune(queries, k, recall, seed=seed)
    logger.info("nearest neighbours with %d pivots: %s", len(index.pivots), params)
    return index.search(queries, k, params)


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return rows.where(is_valid).select(col("vec_id").cast("long"), "embedding")


@dataclass(frozen=True)
class SearchParams:
    """Number of inverted files to probe, fraction of each file to rerank, and the recall measured with these settings."""

    files: int
    rerank_share: float
    measured_recall: float | None = None

    def shortlist(self, k: int, file_size: np.ndarray | int) -> np.ndarray | int:
        """Return the number of entries to rerank in a file of the given size."""
        return np.maximum(
            2 * (k + 1), np.ceil(self.rerank_share * file_size).astype(int)
        )


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm ``pivots``, indexed ``entries`` (``vec_id``, ``embedding``, ``order``), and inverted file sizes."""

    pivots: np.ndarray
    entries: DataFrame
    file_sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, max_sample: int = 20_000, seed: int = 0
    ) -> PermutationIndex:
        vectors = filter_valid_vectors(vectors)
        count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        sample = _to_padded_matrix(
            _sample_rows(vectors, count, max_sample, seed)["embedding"], dim or 1
        )
        pivots = (
            _fit_pivots(_l2_normalize(sample), min(MAX_PIVOTS, 2 * math.isqrt(count)))
            if count
            else np.ones((1, 1))
        )
        entries = materialized(
            vectors.withColumn(
                "order", _nearest_pivots(pivots, PERMUTATION_PREFIX_LENGTH)
            )
        )
        return cls(
            pivots,
            entries,
            _count_rows_per_pivot(entries, FILES_PER_VECTOR, len(pivots)),
        )

    def search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Search for already validated ``queries`` using ``params``. Output matches :func:`find_nearest_neighbours`."""
        # Probe enough files that even the smallest ones together contain k vectors besides the query.
        min_files = (
            np.searchsorted(
                np.cumsum(np.sort(self.file_sizes)), FILES_PER_VECTOR * (k + 1)
            )
            + 1
        )
        files = int(max(params.files, min_files))
        encoded_queries = materialized(
            queries.withColumn(
                "order",
                _nearest_pivots(self.pivots, max(files, PERMUTATION_PREFIX_LENGTH)),
            )
        )
        n_pivots, dim = self.pivots.shape
        scale = min(1, BLOCK_WIDTH / dim)
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shard_ids = _shelves(
            self.file_sizes,
            min(scale * BLOCK_ENTRIES, self.file_sizes.sum() / n_partitions),
        )
        entry_blocks = _shard_block_count(
            shard_ids, self.file_sizes, scale * BLOCK_ENTRIES
        )
        query_blocks = _shard_block_count(
            shard_ids,
            _count_rows_per_pivot(encoded_queries, files, n_pivots),
            scale * BLOCK_QUERIES,
        )

        def search_block(entries: pa.Table, probes: pa.Table) -> pa.Table:
            entries = entries.combine_chunks()
            probes = probes.combine_chunks()
            entry_lists = _build_inverted_lists(entries)
            probe_lists = _build_inverted_lists(probes)
            results = []
            for pivot in entry_lists.keys() & probe_lists.keys():
                shortlist_size = params.shortlist(k, len(entry_lists[pivot]))
                pivot_entries = entries.take(entry_lists[pivot])
                pivot_probes = probes.take(probe_lists[pivot])
                results += _search_block(
                    pivot_entries, pivot_probes, k, shortlist_size, n_pivots, dim
                )
            return pa.table(_merge_partial_results(results, k))

        group_keys = ("shelf", "entry_block", "query_block")
        entries = _salt_and_replicate(
            _assign_shards(self.entries, FILES_PER_VECTOR, shard_ids),
            entry_blocks,
            query_blocks,
            *group_keys[1:],
        )
        probes = _salt_and_replicate(
            _assign_shards(encoded_queries, files, shard_ids),
            query_blocks,
            entry_blocks,
            *group_keys[:0:-1],
        )
        return _reduce_top_k(
            entries.groupBy(*group_keys)
            .cogroup(probes.groupBy(*group_keys))
            .applyInArrow(search_block, _RESULT_SCHEMA),
            k,
        )

    def brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact top ``k`` for a small set of queries, using one full scan of the vectors."""
        n_pivots, dim = self.pivots.shape

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_block(
                    pa.table(batch), queries, k, batch.num_rows, n_pivots, dim
                )

        return _reduce_top_k(
            self.entries.drop("order").mapInArrow(search_partition, _RESULT_SCHEMA), k
        )

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        max_queries: int = 200,
        seed: int = 0,
    ) -> SearchParams:
        """Find search parameters that reach the target ``recall`` on a sample of at most ``max_queries`` queries.

        Half of the allowed recall loss is budgeted to unprobed files. Shortlists start at about twice ``k``,
        regardless of file size, and are doubled until the target is met.
        A single pass ranks the true neighbours within their files, so no trial has to shuffle the index.
        """
        sample = _sample_rows(queries, queries.count(), max_queries, seed)
        ground_truth = (
            self.brute_force(sample, k).select("query_id", "vec_id").collect()
        )
        if not ground_truth:
            return SearchParams(len(self.pivots), 1.0)
        neighbours = self.entries.where(
            f"vec_id IN ({', '.join(str(neighbour) for _, neighbour in ground_truth)})"
        )
        permutation_by_id = dict(
            neighbours.groupBy("vec_id").agg(F.min("order")).collect()
        )
        row_by_query_id = {
            query_id: row for row, query_id in enumerate(sample["vec_id"].to_pylist())
        }
        query_rows, ids = np.array(
            [
                (row_by_query_id[query_id], neighbour)
                for query_id, neighbour in ground_truth
            ]
        ).T
        permutations = np.array(
            [permutation_by_id[neighbour] for neighbour in ids], np.int16
        )
        query_permutations = _compute_pivot_permutations(
            sample["embedding"], self.pivots, len(self.pivots)
        )

        probe_ranks = (
            np.argsort(query_permutations, axis=1)[
                query_rows[:, None], permutations[:, :FILES_PER_VECTOR]
            ]
            + 1
        )
        files = int(
            np.quantile(probe_ranks.min(axis=1), (1 + recall) / 2, method="higher")
        )
        pair_idx, pivot_pos = np.nonzero(probe_ranks <= files)
        shared_pivots = permutations[pair_idx, pivot_pos]
        footrule_ranks = self._entries_ahead(
            shared_pivots,
            query_permutations[query_rows[pair_idx], :PERMUTATION_PREFIX_LENGTH],
            permutations[pair_idx],
            ids[pair_idx],
        )
        params = SearchParams(files, 1 / 2 ** int(self.file_sizes.max()).bit_length())
        while True:
            hits = np.unique(
                pair_idx[
                    footrule_ranks < params.shortlist(k, self.file_sizes[shared_pivots])
                ]
            )
            if len(hits) / len(ground_truth) >= recall or params.rerank_share >= 1:
                return replace(params, measured_recall=len(hits) / len(ground_truth))
            params = replace(params, rerank_share=2 * params.rerank_share)

    def _entries_ahead(
        self,
        pivots: np.ndarray,
        query_permutations: np.ndarray,
        permutations: np.ndarray,
        ids: np.ndarray,
    ) -> np.ndarray:
        """For a small set of (pivot, query, entry) triples, count the entries in that file ranked higher by footrule."""
        n_pivots = len(self.pivots)
        chunks = _chunk_slices(len(ids), len(ids))
        pair_distances = np.concatenate(
            [
                footrule_distance(
                    permutations[chunk], query_permutations[chunk], n_pivots
                )
                .diagonal()
                .copy()
                for chunk in chunks
            ]
        )

        def count_closer_entries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(ids), np.int64)
            for batch in batches:
                entry_permutations = _to_padded_matrix(
                    batch["order"], permutations.shape[1], np.int16
                )
                entry_ids = batch["vec_id"].to_numpy()
                for pivot, rows in _build_inverted_lists(pa.table(batch)).items():
                    pair_idx = np.flatnonzero(pivots == pivot)
                    for chunk in (
                        pair_idx[part]
                        for part in _chunk_slices(
                            len(pair_idx), max(len(rows), n_pivots)
                        )
                    ):
                        margin = pair_distances[chunk, None] - footrule_distance(
                            entry_permutations[rows],
                            query_permutations[chunk],
                            n_pivots,
                        )
                        counts[chunk] += np.where(
                            margin == 0, entry_ids[rows] < ids[chunk, None], margin > 0
                        ).sum(axis=1)
            yield pa.record_batch({"meeting": np.arange(len(ids)), "ahead": counts})

        postings = self.entries.select(
            "vec_id", "order", F.slice("order", 1, FILES_PER_VECTOR).alias("pivots")
        )
        totals = (
            postings.mapInArrow(count_closer_entries, "meeting long, ahead long")
            .groupBy("meeting")
            .agg(F.sum("ahead"))
        )
        return np.array([total for _, total in sorted(totals.collect())])


def _sample_rows(rows: DataFrame, count: int, limit: int, seed: int) -> pa.Table:
    """Collect a seeded sample of up to ``limit`` of ``count`` rows, prefiltering to about twice that before the sort."""
    sort_key = random_sort_key("vec_id", seed)
    return (
        rows.where((sort_key / 2.0**64 + 0.5) * count <= 2 * limit + 20)
        .orderBy(sort_key)
        .limit(limit)
        .toArrow()
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list array to a matrix with ``width`` columns, zero-padding or truncating each row."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _chunk_slices(rows: int, cells_per_row: int) -> list[slice]:
    """Split ``rows`` into chunks that bound the size of temporary arrays. Always returns at least one slice."""
    step = max(1, _MAX_CELLS_PER_CHUNK // max(cells_per_row, 1))
    return [slice(start, start + step) for start in range(0, max(rows, 1), step)]


def _fit_pivots(sample: np.ndarray, count: int, n_iterations: int = 4) -> np.ndarray:
    """Fit pivots with spherical k-means, initialized from distinct sample vectors."""
    pivots = np.unique(sample[:count], axis=0)
    for _ in range(n_iterations):
        nearest = np.concatenate(
            [
                (sample[rows] @ pivots.T).argmax(axis=1)
                for rows in _chunk_slices(len(sample), count)
            ]
        )
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        pivots = _l2_normalize(np.where(sums.any(axis=1, keepdims=True), sums, pivots))
    return _sort_pivots_by_locality(pivots)


def _sort_pivots_by_locality(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots by recursive bisection along their first principal component."""
    if len(pivots) < 3:
        return pivots
    centred = pivots - pivots.mean(axis=0)
    principal_axis = np.linalg.svd(centred, full_matrices=False)[2][0]
    halves = np.array_split(pivots[np.argsort(centred @ principal_axis)], 2)
    return np.concatenate([_sort_pivots_by_locality(half) for half in halves])


def _compute_pivot_permutations(
    embeddings: pa.Array, pivots: np.ndarray, length: int
) -> np.ndarray:
    vectors = _to_padded_matrix(embeddings, pivots.shape[1])
    chunks = (
        np.argsort(-vectors[rows] @ pivots.T, axis=1)
        for rows in _chunk_slices(len(vectors), len(pivots))
    )
    return np.concatenate([chunk[:, :length].astype(np.int16) for chunk in chunks])


def _nearest_pivots(pivots: np.ndarray, length: int) -> Column:
    def rank_pivots(embeddings: pa.Array) -> pa.Array:
        return list_array(_compute_pivot_permutations(embeddings, pivots, length))

    return arrow_udf(rank_pivots, "array<short>")("embedding")


def _count_rows_per_pivot(rows: DataFrame, files: int, n_pivots: int) -> np.ndarray:
    """For each pivot, count the rows that have it among their ``files`` nearest pivots."""
    counts = dict(
        rows.select(explode(F.slice("order", 1, files)).alias("pivot"))
        .groupBy("pivot")
        .count()
        .collect()
    )
    return np.array([counts.get(pivot, 0) for pivot in range(n_pivots)])


def _shelves(file_sizes: np.ndarray, capacity: float) -> np.ndarray:
    """Return each inverted file's shard id, using next-fit bin packing. A file over ``capacity`` gets its own shard."""
    shard_ids, shard_id, shard_size = [], 0, 0
    for size in file_sizes:
        if shard_size and shard_size + size > capacity:
            shard_id, shard_size = shard_id + 1, 0
        shard_ids.append(shard_id)
        shard_size += size
    return np.array(shard_ids)


def _assign_shards(rows: DataFrame, files: int, shard_ids: np.ndarray) -> DataFrame:
    """Explode each row to one copy per shard holding any of its first ``files`` files, with those files' ``pivots``."""
    shard_lookup = array_literal(shard_ids.tolist(), "int")

    def get_shard(pivot: Column) -> Column:
        return get(shard_lookup, pivot.cast("int"))

    pivots = F.slice("order", 1, files)
    return rows.withColumn(
        "shelf", explode(array_distinct(transform(pivots, get_shard)))
    ).select(
        "shelf",
        "vec_id",
        "embedding",
        F.slice("order", 1, PERMUTATION_PREFIX_LENGTH).alias("order"),
        F.filter(pivots, lambda pivot: get_shard(pivot) == col("shelf")).alias(
            "pivots"
        ),
    )


def _build_inverted_lists(block: pa.Table) -> dict[int, np.ndarray]:
    """Map each pivot to the indices of the rows in ``block`` that reference it."""
    if not block.num_rows:
        return {}
    lists = block["pivots"].combine_chunks()
    pivots = lists.flatten().to_numpy()
    order = np.argsort(pivots, kind="stable")
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths())[order]
    return {
        pivots[order[start]]: rows[start:stop]
        for start, stop in pairwise(run_offsets(pivots[order]))
    }


def _shard_block_count(
    shard_ids: np.ndarray, rows_per_pivot: np.ndarray, block_size: float
) -> Column:
    """Return a column with the number of blocks in each row's shard."""
    counts = np.ceil(np.bincount(shard_ids, rows_per_pivot) / block_size).astype(int)
    return get(array_literal(counts.tolist(), "int"), "shelf")


def _salt_and_replicate(
    rows: DataFrame, own_blocks: Column, other_blocks: Column, own: str, other: str
) -> DataFrame:
    """Hash each row into one block on its own side of the cogroup, and replicate it to every block on the other side."""
    salted = rows.where(other_blocks > 0).withColumn(
        own, pmod(F.hash("vec_id"), own_blocks)
    )
    return salted.withColumn(other, explode(sequence(lit(0), other_blocks - 1)))


def footrule_distance(
    entry_permutations: np.ndarray, query_permutations: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Compute the Spearman footrule distance (sum of absolute rank differences) for every query and entry.

    A pivot missing from a permutation prefix is ranked just past its end.
    """
    length = query_permutations.shape[1]
    # Weights decrease to 0 past the prefix. Since |a - b| = a + b - 2 min(a, b), only shared pivots affect the result.
    weights = np.zeros((n_pivots, len(query_permutations)), np.int16)
    weights[query_permutations, np.arange(len(query_permutations))[:, None]] = (
        np.arange(length, 0, -1)
    )
    overlap = sum(
        np.minimum(weights[entry_permutations[:, pos]], length - pos)
        for pos in range(length)
    )
    return length * (length + 1) - 2 * overlap.T.astype(np.int64)


def _search_block(
    entries: pa.Table,
    queries: pa.Table,
    k: int,
    shortlist_size: int,
    n_pivots: int,
    dim: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` after reranking its footrule shortlist. Both stages break ties by smaller id."""
    entries = entries.sort_by("vec_id")
    ids = entries["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    vectors = _to_padded_matrix(entries["embedding"], dim)
    query_vectors = _to_padded_matrix(queries["embedding"], dim)
    shortlist_size = min(shortlist_size, len(ids))
    # Keep extra candidates, since the query's own id and each duplicate id may occupy a top-k slot.
    n_keep = k + 1 + np.count_nonzero(ids[1:] == ids[:-1])
    for rows, candidates in _iter_shortlists(
        entries, queries, shortlist_size, n_pivots
    ):
        scores = np.empty(candidates.shape)
        for chunk in _chunk_slices(len(candidates), shortlist_size * dim):
            # Unlike a matrix product, this sums every pair in the same order, so equal vectors get equal scores.
            scores[chunk] = np.einsum(
                "qed,qd->qe", vectors[candidates[chunk]], query_vectors[rows][chunk]
            )
        threshold = (
            -np.partition(-scores, n_keep - 1, axis=1)[:, [n_keep - 1]]
            if n_keep < shortlist_size
            else -np.inf
        )
        query_idx, entry_idx = np.nonzero(scores >= threshold)
        yield _select_top_k(
            query_ids[rows][query_idx],
            ids[candidates[query_idx, entry_idx]],
            scores[query_idx, entry_idx],
            k,
        )


def _iter_shortlists(
    entries: pa.Table, queries: pa.Table, length: int, n_pivots: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of queries with the indices of every query's ``length`` nearest entries by footrule distance."""
    n_entries = entries.num_rows
    chunks = _chunk_slices(queries.num_rows, max(n_entries, n_pivots))
    if length == n_entries:
        yield from (
            (rows, np.tile(np.arange(n_entries), (queries[rows].num_rows, 1)))
            for rows in chunks
        )
        return
    entry_permutations, query_permutations = (
        _to_padded_matrix(
            table["order"], min(PERMUTATION_PREFIX_LENGTH, n_pivots), np.int16
        )
        for table in (entries, queries)
    )
    for rows in chunks:
        distances = footrule_distance(
            entry_permutations, query_permutations[rows], n_pivots
        ) * n_entries + np.arange(n_entries)
        yield rows, np.sort(
            np.partition(distances, length - 1, axis=1)[:, :length] % n_entries, axis=1
        )


def _merge_partial_results(results: Sequence[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Merge any number of partial top-k results into one row per query."""
    if not results:
        return _select_top_k(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k
        )
    combined = pa.concat_batches(results)
    query_ids = np.repeat(
        combined["query_id"].to_numpy(), combined["vec_ids"].value_lengths()
    )
    return _select_top_k(
        query_ids,
        *(combined[name].flatten().to_numpy() for name in ("vec_ids", "scores")),
        k,
    )


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` distinct ids by descending score, excluding its own. Rows are sorted by query id."""
    order = np.lexsort((-scores, ids, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (ids[order[1:]] != ids[order[:-1]]) | (
        query_ids[order[1:]] != query_ids[order[:-1]]
    )
    order = order[is_first & (ids[order] != query_ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    queries, starts, counts = np.unique(
        query_ids[order], return_index=True, return_counts=True
    )
    order = order[np.arange(len(order)) - np.repeat(starts, counts) < k]
    lists = (
        pa.ListArray.from_arrays(
            lengths_to_offsets(np.minimum(counts, k)), values[order]
        )
        for values in (ids, scores)
    )
    return pa.record_batch([queries, *lists], ["query_id", "vec_ids", "scores"])


def _reduce_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial results in a streaming pass, carrying at most ``k`` neighbours between batches."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            results = _merge_partial_results([*pending, batch], k)
            yield results[:-1]
            pending = [results[-1:]]
        yield from pending

    merged = (
        partial_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _RESULT_SCHEMA)
    )
    return merged.select(
        "query_id", "scores", posexplode("vec_ids").alias("place", "vec_id")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "vec_id",
        get("scores", "place").alias("score"),
    )
