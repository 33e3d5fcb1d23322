import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import jobs, substring_dedup, suffix_arrays
from clickmill.llm.sql import REPEATED_PASSAGES_SQL
from clickmill.llm.substring_dedup import AnchorRuns, remove_duplicate_substrings
from tests.helpers import assert_same_rows, run_sql
from tests.llm.helpers import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), max_size=40
).map(b"".join)


def brute_force(texts, length):
    """Return the removed spans and remaining bytes of each text, given texts in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def get_spans_and_kept_text(row):
    assert row["n_removed"] == sum(
        span["end"] - span["start"] for span in row["removed"]
    )
    assert row["n_bytes"] == len((row["text"] or "").encode())
    return [(span["start"], span["end"]) for span in row["removed"]], row["kept"]


def assert_matches_reference(spark, texts, length=100, **kwargs):
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(
            documents(spark, texts).repartition(3), length, **kwargs
        )
    )
    assert [
        get_spans_and_kept_text(rows_by_id[doc_id]) for doc_id in range(len(texts))
    ] == brute_force(texts, length)
    return rows_by_id


@given(REPETITIVE_BYTES, st.sampled_from([2, 7, 1_000]))
@settings(deadline=None)
def test_suffix_array_sorts_all_suffixes(data, batch_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_arrays, "WAVE", batch_size)
        order = suffix_arrays.suffix_array(np.frombuffer(data, np.uint8), len(data) + 9)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


@given(REPETITIVE_BYTES, st.integers(1, 30), st.integers(1, 3))
@settings(deadline=None)
def test_first_occurrences_for_subset_of_offsets(data, length, step):
    starts = np.arange(0, len(data) - length + 1, step)
    substrings = [data[start : start + length] for start in starts]
    is_first = suffix_arrays.first_occurrences(
        np.frombuffer(data, np.uint8), starts, length
    )
    assert is_first.tolist() == [
        substrings.index(substring) == i for i, substring in enumerate(substrings)
    ]


@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=4),
    st.integers(1, 20),
    st.integers(0, 20),
)
@settings(deadline=None)
def test_runs_partition_windows_and_duplicates_share_bucket_across_runs(
    texts, anchor_length, extra_length
):
    length = anchor_length + extra_length
    bucket_by_substring = {}
    windows = []
    runs = AnchorRuns.of(pa.array(texts, pa.binary()), length, anchor_length)
    for text_idx, start, n_windows, bucket in zip(
        runs.text, runs.start, runs.n_windows, runs.bucket, strict=True
    ):
        substrings = {
            texts[text_idx][offset : offset + length]
            for offset in range(start, start + n_windows)
        }
        assert len(substrings) == n_windows and all(
            bucket_by_substring.setdefault(s, bucket) == bucket for s in substrings
        )
        windows += [(text_idx, offset) for offset in range(start, start + n_windows)]
    assert windows == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_removes_duplicates_near_duplicates_and_repeated_passages_but_keeps_unique_text(
    spark,
):
    original = generate_text(0, 400)
    passage = generate_text(1, 60)
    texts = [
        original,
        generate_text(2, 300),
        original,
        apply_random_edits(original, 3, 5),
        f"{passage} | {passage}",
        "a" * 500,
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 99, 30)}"
        for seed in range(10, 30)
    ]
    rows_by_id = assert_matches_reference(
        spark, texts + [f"<{original[:99]}>", f"[{original[:100]}]"]
    )
    assert [rows_by_id[doc_id]["n_removed"] for doc_id in (0, 1, 2, 5, 26, 27)] == [
        0,
        0,
        len(original),
        499,
        0,
        100,
    ]


@pytest.mark.parametrize(("length", "anchor_length"), [(1, 1), (12, 3)])
def test_small_alphabet_with_all_buckets_oversized(
    spark, always_slice, never_broadcast, length, anchor_length
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aab\0é", k=rng.randrange(300))) for _ in range(60)]
    assert_matches_reference(
        spark, texts, length, anchor_length=anchor_length, max_bucket=3
    )


def test_bucket_size_is_bounded_for_frequent_passage(spark):
    passage = generate_text(1, 25)
    texts = [
        f"{generate_text(seed, 20)} {passage} {generate_text(seed + 999, 20)}"
        for seed in range(2, 300)
    ]
    chunks_df = documents(spark, texts).selectExpr(
        "doc_id", "doc_id AS digest", "0 AS start", "binary(text) AS bytes"
    )
    runs_df, _ = substring_dedup._bucket_runs(chunks_df, 100, 40, max_bucket=20)
    assert (
        max(row["count"] for row in runs_df.groupBy("bucket").count().collect()) <= 20
    )


def test_handles_edge_case_rows(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    long = generate_text(3, 40_000)
    texts = [
        first + "é",
        None,
        "",
        "short",
        f"{first}è {second}",
        f"{first}è {second}",
        long + second + long[:150],
    ]
    df = with_clashing_columns(
        documents(spark, texts, ids=[None, -(2**63), 0, 1, 5, 5, 2**63 - 1])
    )
    df = df.selectExpr("*", "1 AS bytes", "2 AS digest", "3 AS kept")
    actual = remove_duplicate_substrings(df).orderBy("doc_id").toArrow().to_pylist()
    expected = brute_force(texts[:5] + texts[6:], 100)
    assert [get_spans_and_kept_text(row) for row in actual] == expected[:5] + expected[
        4:
    ]
    assert actual[4]["kept_text"] == f"� {second}"
    assert {(row["bytes"], row["digest"], row["_row"]) for row in actual} == {
        (1, 2, "mine")
    }


def test_distinct_texts_with_same_id_keep_passage_once(spark):
    texts = [f"{prefix}{generate_text(1, 40)}" for prefix in "xyz"]
    kept_lengths = sorted(
        len(row.kept)
        for row in remove_duplicate_substrings(
            documents(spark, texts, ids=[1, 1, 1])
        ).collect()
    )
    assert kept_lengths == [1, 1, len(texts[0])]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="anchor_length"):
        remove_duplicate_substrings(documents(spark, []), 10, 11)


def test_job_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(tiny_dir, REPEATED_PASSAGES_SQL)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(jobs.repeated_passages(spark, tiny_dir).toArrow(), expected)
