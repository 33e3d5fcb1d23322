import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickmill.llm import differences, jobs, set_matching
from clickmill.llm.components import connected_components
from clickmill.llm.lsh_forest import LshForest, drop_near_duplicates, jaccard_join
from clickmill.session import materialized, create_small_df
from tests.helpers import table
from tests.llm.helpers import (
    brute_force_classes,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def assert_equals_brute_force(joined_df, texts, threshold=0.8):
    expected = brute_force_classes(
        {key: shingles(text) for key, text in texts.items()}, threshold
    )
    assert {
        key: (row["class_id"], row["n_links"])
        for key, row in collect_by_id(joined_df).items()
    } == expected


def test_job_matches_brute_force(spark, small_dir):
    texts = table(small_dir, "documents").set_index("doc_id").text.to_dict()
    assert_equals_brute_force(jobs.similar_documents(spark, small_dir), texts)


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_handles_large_clusters_chains_and_edge_cases_across_tiles(
    spark, monkeypatch, never_broadcast, uncoalesced, threshold
):
    monkeypatch.setattr(set_matching, "BLOCK_SETS", 16)
    words = generate_text(1, 900).split()
    shared_prefix = generate_text(2, 60)
    long_text = generate_text(3, 150_000)
    texts = [
        *(
            apply_random_edits(generate_text(0, 150), seed, seed % 5)
            for seed in range(120)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 800, 8)),
        *(f"{shared_prefix} {generate_text(100 + seed, seed)}" for seed in range(60)),
        *["the same five words again"] * 100,
        *(
            None,
            "",
            " \n",
            "one",
            "ONE",
            "one two",
            "a b c d e f g h",
            "a b c d e f g h i",
            long_text,
            apply_random_edits(long_text, 0, 99),
        ),
    ]
    random.Random(0).shuffle(texts)
    joined_df = jaccard_join(
        with_clashing_columns(documents(spark, texts)).repartition(5), threshold
    )
    assert_equals_brute_force(joined_df, dict(enumerate(texts)), threshold)


def test_counts_links_in_near_duplicate_cluster_with_linear_shuffle(spark, monkeypatch):
    monkeypatch.setattr(set_matching, "BLOCK_SETS", 10)
    original_tiled = set_matching.tiled
    shuffled_row_counts = []

    def tiled_spy(df, *columns):
        shuffled_row_counts.append(original_tiled(df, *columns).count())
        return original_tiled(df, *columns)

    monkeypatch.setattr(set_matching, "tiled", tiled_spy)
    near_duplicates = [
        apply_random_edits(generate_text(0, 300), seed, 1 + seed % 2)
        for seed in range(300)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:20],
        *(
            apply_random_edits(generate_text(0, 300), seed, seed)
            for seed in range(4, 10)
        ),
    ]
    assert_equals_brute_force(
        jaccard_join(documents(spark, texts)), dict(enumerate(texts))
    )
    assert 0 < sum(shuffled_row_counts) < 3 * len(texts)


@pytest.fixture
def differences_sent(monkeypatch):
    """Record the number of rows and features each join shuffles to verify its candidate clusters."""
    original_tiled = set_matching.tiled
    shuffle_stats = []

    def tiled_spy(df, *columns):
        if "difference" in columns:
            shuffle_stats.append(
                original_tiled(df, *columns)
                .agg(count("*"), F.sum(F.size("difference")))
                .first()
            )
        return original_tiled(df, *columns)

    monkeypatch.setattr(set_matching, "tiled", tiled_spy)
    return shuffle_stats


def test_loose_cluster_shuffles_small_differences_with_low_replication(
    spark, monkeypatch, differences_sent
):
    monkeypatch.setattr(set_matching, "BLOCK_SETS", 10)
    monkeypatch.setattr(set_matching, "MAX_LISTED_BLOCKS", 2)
    texts = [apply_random_edits(generate_text(0, 300), seed, 4) for seed in range(400)]
    texts += texts[:30]
    assert_equals_brute_force(
        jaccard_join(documents(spark, texts)), dict(enumerate(texts))
    )
    [(n_rows, n_features)] = differences_sent
    assert n_rows <= 5 * 400 and n_features <= 45 * n_rows


def test_long_chain_verifies_only_tiles_with_candidates(
    spark, monkeypatch, differences_sent
):
    monkeypatch.setattr(set_matching, "BLOCK_FEATURES", 400)
    words = generate_text(1, 4_100).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 4_000, 8)]
    assert_equals_brute_force(
        jaccard_join(documents(spark, texts)), dict(enumerate(texts))
    )
    [(n_rows, _)] = differences_sent
    assert n_rows < 15 * len(texts)


def test_intersection_sizes_include_common_and_rare_features(monkeypatch):
    monkeypatch.setattr(differences, "PAIRS_AT_ONCE", 500)
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(9), i % 5), *rng.sample(range(9, 900), i % 20)}
        for i in range(150)
    ]
    for left_sets, right_sets in [
        (sets[:50], sets[50:]),
        ([set()], sets),
        (sets, [set()]),
    ]:
        arrays = (
            pa.array(map(list, side), pa.list_(pa.int64()))
            for side in (left_sets, right_sets)
        )
        actual = np.concatenate(
            [sizes for _, sizes in differences.iter_intersection_sizes(*arrays)]
        )
        assert actual.tolist() == [
            [len(left & right) for right in right_sets] for left in left_sets
        ]


def test_pairs_at_threshold_collide_with_target_recall():
    forest = LshForest(threshold=0.8, recall=0.8, trees=4)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (3000, 100), np.uint64)
    sides = (unions[:, :90], unions[:, 10:])
    nodes = [
        np.array(forest.summarise(list(sets)).field("subtrees").to_pylist())
        for sets in sides
    ]
    assert 0.89 <= (nodes[0] == nodes[1]).any(axis=1).mean() <= 0.94


def test_prefixes_are_shortened_only_as_needed_for_recall():
    forest = LshForest(0.8, 0.999, 32)
    assert [forest.weakest_link(size) for size in (3, 4, 7, 1000)] == [
        1,
        0.8,
        6 / 7,
        0.8,
    ]
    assert (
        forest.shortenings(6 / 7)
        < forest.shortenings(0.8)
        < LshForest(0.8, 0.99999, 32).shortenings(0.8)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(0.1, 0.999, 4)


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text = generate_text(0, 200)
    texts = [
        text,
        apply_random_edits(text, 0, 1),
        text,
        "alone",
        "twice",
        "twice",
        "no id",
        "no id",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[5, -3, 9, 1, 2, 2, None, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.text, row.doc_id) for row in deduplicated_df.collect()
    ) == sorted(
        [(texts[1], -3), ("alone", 1), ("twice", 2), ("no id", None), ("no id", None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_dense_group_has_linear_shuffle_and_connects_low_degree_members(spark):
    members_df = spark.range(2_000).selectExpr(
        "0 AS group", "100L AS blocks", "id AS set_id"
    )
    shuffled_row_counts = []

    def find_links(assigned_df):
        """Link all ids from 10 up to each other. Each lower id has a single neighbour, except 0, which has none."""
        tiles_df = set_matching.tiled(assigned_df, "set_id")
        shuffled_row_counts.append(tiles_df.count())
        pairs_df = tiles_df.join(
            tiles_df.toDF("tile", "root_side", "root"), "tile"
        ).where("side + root_side = 0")
        links_df = pairs_df.where("least(set_id, root) >= 10 OR root = 200 * set_id")
        return materialized(
            links_df.groupBy("tile", "set_id").agg(F.min("root").alias("root"))
        )

    assert dict(
        set_matching.find_connected_components(members_df, find_links).collect()
    ) == dict.fromkeys(range(2, 2_000), 1)
    assert sum(shuffled_row_counts) < 5 * 2_000


def test_connected_components_of_long_shuffled_path(spark):
    path = random.Random(0).sample(range(200), 200)
    edges_df = create_small_df(
        spark,
        [*zip(path, path[1:], strict=False), (500, 501), (600, 600)],
        "a long, b long",
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 200), 0
    ) | {501: 500}
