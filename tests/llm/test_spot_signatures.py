import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from clickmill.llm import jobs, set_matching
from clickmill.llm.spot_signatures import (
    STOP_WORDS,
    SpotSignatureConfig,
    fingerprint,
    fingerprint_similarity,
    match_fingerprints,
)
from clickmill.operators import lookups
from clickmill.operators.slicing import slice_groups
from clickmill.session import create_small_df
from tests.helpers import table
from tests.llm.helpers import (
    brute_force_classes,
    collect_by_id,
    documents,
    apply_random_edits,
    jaccard,
    generate_text,
    with_clashing_columns,
)


def reference_spot_signatures(text, config):
    words = list(
        filter(
            None,
            (regex.sub(r"[^\pL\pM\pN]", "", word) for word in text.lower().split()),
        )
    )
    signatures = set()
    for i, word in enumerate(words):
        content_words = [token for token in words[i:] if token not in STOP_WORDS]
        if word in STOP_WORDS and (
            chain := content_words[config.distance - 1 :: config.distance][
                : config.chain_length
            ]
        ):
            signatures.add((word, *chain))
    return signatures


def compute_similarities(spark, pairs, config=SpotSignatureConfig(), floor=0.0):
    fingerprints = (fingerprint(col(name), config) for name in ("one", "other"))
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(*fingerprints, floor)
        ).collect()
    ]


def assert_equals_brute_force(matches_df, texts, threshold):
    signatures = (
        SpotSignatureConfig()
        .signatures(pa.array([text or "" for text in texts.values()]))
        .to_pylist()
    )
    expected = brute_force_classes(
        dict(zip(texts, map(set, signatures), strict=True)), threshold
    )
    assert {key: row["class_id"] for key, row in collect_by_id(matches_df).items()} == {
        key: expected[key][0] for key in texts
    }


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(chain_length=3, distance=2)]
)
def test_similarity_equals_jaccard_of_spot_signatures(spark, spots):
    pairs = [
        (
            f"{generate_text(seed, 80)} | The, end of",
            apply_random_edits(generate_text(seed, 80), seed, seed),
        )
        for seed in range(30)
    ]
    expected = [
        jaccard(
            reference_spot_signatures(left, spots),
            reference_spot_signatures(right, spots),
        )
        for left, right in pairs
    ]
    assert compute_similarities(spark, pairs, spots) == expected
    assert compute_similarities(spark, pairs, spots, floor=0.5) == [
        value * (value >= 0.5) for value in expected
    ]


def test_fingerprints_ignore_boilerplate_and_handle_edge_case_texts(spark):
    long_text = generate_text(0, 400_000)
    unspaced_text = generate_text(1, 500).replace(" ", "")
    pairs = [
        (
            "Home News Sport. It is a fine day today",
            "it is a FINE day today! Contact Imprint",
        ),
        (None, ""),
        ("the of", "the of"),
        ("...", ""),
        ("no anchors here", "quite different"),
        (long_text, long_text[: len(long_text) // 2]),
        (unspaced_text, unspaced_text[: len(unspaced_text) // 2]),
    ]
    assert compute_similarities(spark, pairs) == [
        1,
        1,
        1,
        0,
        0,
        pytest.approx(0.5, abs=0.01),
        pytest.approx(0.5, abs=0.1),
    ]


def test_job_matches_brute_force(spark, small_dir):
    texts = table(small_dir, "documents").set_index("doc_id").text.to_dict()
    assert_equals_brute_force(jobs.fingerprint_matches(spark, small_dir), texts, 0.8)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_matches_across_length_partitions_and_tiles(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(set_matching, "BLOCK_SETS", 16)
    full_texts = [generate_text(seed, 20 + 3 * seed) for seed in range(1, 80)]
    truncated_texts = [
        text[: int(len(text) * (threshold + 0.03))] for text in full_texts
    ]
    texts = [
        *full_texts,
        *truncated_texts,
        *(
            apply_random_edits(generate_text(0, 100), seed, seed % 9)
            for seed in range(60)
        ),
        None,
        "",
        "!",
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*texts, texts[0], "no id"], ids=[*range(len(texts)), 0, None])
    )
    assert_equals_brute_force(
        match_fingerprints(docs_df, threshold), dict(enumerate(texts)), threshold
    )


def test_skewed_signature_is_salted_without_losing_matches(
    spark, monkeypatch, always_slice, never_broadcast
):
    salted_keys = set()

    def slice_groups_spy(df, keys, order):
        slices = slice_groups(df, keys, order)
        salted_keys.update(keys if slices.hot_groups else ())
        return slices

    monkeypatch.setattr(lookups, "slice_groups", slice_groups_spy)
    texts = [f"the same footer of w{i // 2} one and w{i} two" for i in range(200)]
    assert_equals_brute_force(
        match_fingerprints(documents(spark, texts), 0.5), dict(enumerate(texts)), 0.5
    )
    assert "signature" in salted_keys


def test_empty_input_returns_no_rows(spark):
    assert match_fingerprints(documents(spark, [])).collect() == []
