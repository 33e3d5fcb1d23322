import numpy as np
import pytest

from clickmill.llm import jobs, permutation_index
from clickmill.llm.permutation_index import (
    SearchParams,
    PermutationIndex,
    footrule_distance,
    find_nearest_neighbours,
)
from clickmill.session import materialized, create_small_df
from tests.helpers import frame, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def create_vectors_df(spark, matrix):
    return create_small_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)


def validate_and_get_recall(results, matrix):
    """Validate the scores and ranking for query ids 0, 20, 40, ..., and return the mean recall against brute force."""
    matrix = matrix.astype(np.float32).astype(np.float64)
    recalls = []
    assert set(results.query_id) == set(range(0, len(matrix), 20))
    for query_id, group in results.sort_values("rank").groupby("query_id"):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        assert (
            list(group["rank"]) == list(range(1, 21))
            and group.vec_id.is_unique
            and query_id not in set(group.vec_id)
        )
        assert list(group.score) == pytest.approx(scores[group.vec_id], rel=1e-12)
        assert list(group.vec_id) == [
            vec_id for _, vec_id in sorted(zip(-group.score, group.vec_id, strict=True))
        ]
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        recalls.append(group.vec_id.isin(ground_truth).mean())
    return np.mean(recalls)


def test_job_meets_target_recall(spark, small_dir):
    matrix = np.stack(table(small_dir, "embeddings").sort_values("vec_id").embedding)
    result_df = jobs.nearest_vectors(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert validate_and_get_recall(frame(result_df), matrix) >= 0.95


def test_meets_target_recall_with_varying_norms_and_heavily_duplicated_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(permutation_index, "BLOCK_ENTRIES", 200)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 25)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 16)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix[::3] = 3 * matrix[0]
    vectors_df = create_vectors_df(spark, matrix)
    assert (
        validate_and_get_recall(
            frame(
                find_nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"))
            ),
            matrix,
        )
        >= 0.95
    )


def test_clustered_vectors_probe_few_inverted_lists(spark):
    rng = np.random.default_rng(0)
    vectors_df = create_vectors_df(
        spark,
        rng.normal(size=(50, 32)).repeat(80, axis=0) + rng.normal(0, 0.3, (4000, 32)),
    )
    index = PermutationIndex.build(vectors_df, max_sample=1000)
    params = index.tune(vectors_df, 20, 0.95)
    assert index.entries.count() == 4000
    assert params.measured_recall >= 0.95 and params.files <= len(index.pivots) / 20


def test_candidates_per_query_grow_sublinearly_with_cluster_count(spark):
    def estimate_candidates_per_query(n_clusters):
        rng = np.random.default_rng(0)
        matrix = rng.normal(size=(n_clusters, 32)).repeat(40, axis=0) + rng.normal(
            0, 0.2, (40 * n_clusters, 32)
        )
        index = PermutationIndex.build(materialized(create_vectors_df(spark, matrix)))
        params = index.tune(index.entries.drop("order"), 20, 0.95)
        assert params.measured_recall >= 0.95
        return params.files * np.average(
            params.shortlist(20, index.file_sizes), weights=index.file_sizes
        )

    assert estimate_candidates_per_query(3_000) < 1.5 * estimate_candidates_per_query(
        300
    )


def test_grouping_inverted_lists_does_not_change_results(spark, monkeypatch):
    vectors_df = create_vectors_df(
        spark, np.random.default_rng(0).normal(size=(2000, 16))
    )
    index = PermutationIndex.build(vectors_df)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    params = SearchParams(8, 0.25)
    grouped_results = sorted(index.search(queries_df, 20, params).collect())
    monkeypatch.setattr(
        permutation_index, "_shelves", lambda file_sizes, _: np.arange(len(file_sizes))
    )
    assert len(grouped_results) == 100 * 20 and grouped_results == sorted(
        index.search(queries_df, 20, params).collect()
    )


def test_tuned_recall_matches_actual_search_recall(spark):
    matrix = np.random.default_rng(0).normal(size=(4000, 32))
    vectors_df = create_vectors_df(spark, matrix)
    index = PermutationIndex.build(vectors_df)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    params = index.tune(queries_df, 20, 0.9)
    assert 0.9 <= params.measured_recall < 1
    assert validate_and_get_recall(
        frame(index.search(queries_df, 20, params)), matrix
    ) == pytest.approx(params.measured_recall)


def test_footrule_distance_sums_pivot_rank_differences():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(9)])
    ranks = np.array(
        [
            [[*permutation, pivot].index(pivot) for pivot in range(12)]
            for permutation in permutations.tolist()
        ]
    )
    assert (
        footrule_distance(permutations, permutations[:4], 12)
        == np.abs(ranks[:4, None] - ranks).sum(axis=2)
    ).all()


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [1.0, 0.0]),
        (2, [1.0]),
        (2, [1.0]),
        (1, [-4.0, 0.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = create_small_df(
        spark,
        [*rows, *((20 * i + 20, vector) for i, vector in enumerate(invalid_vectors))],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS `order`", "1 AS pivot", "1 AS score")
    queries_df = vectors_df.where("vec_id % 20 = 0")
    assert sorted(find_nearest_neighbours(vectors_df, queries_df).collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -4.0),
    ]
    assert find_nearest_neighbours(queries_df, queries_df).collect() == []
    assert find_nearest_neighbours(vectors_df, queries_df.limit(0)).collect() == []
    assert find_nearest_neighbours(vectors_df.limit(0), queries_df).collect() == []
