import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickmill.llm import jobs, token_ids
from clickmill.llm.packing import bucket_sequences, pack_documents
from clickmill.llm.token_ids import CachingEncoder, resolve_tokenizer_path
from tests.helpers import frame, table
from tests.llm.helpers import documents, generate_text, with_clashing_columns

EDGE_CASE_STRINGS = [
    *"aJZßÉİΣς́̌'sSt.,!|<>1² \t\n\x0b\x1c\x85\xa0\x00😀字",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'re",
    "Word",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(
        Path(resolve_tokenizer_path(jobs.TOKENIZER_FILE)).read_text(encoding="utf-8"), 1
    )


def expected_id_bytes(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    assert encoder.goes_by_word
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        expected_id_bytes(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 20)
    for text in (generate_text(seed // 2, 100) for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            expected_id_bytes(tokenizer, text)
        ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_reassemble_into_original_documents(spark, name):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        generate_text(0, 30_000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    chunks = frame(
        pack_documents(docs_df, resolve_tokenizer_path(name), 1, max_length=64)
    ).sort_values("start")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert chunks.doc_id.nunique() == len(texts)
    for doc_id, group in chunks.groupby("doc_id"):
        assert b"".join(group.ids) == expected_id_bytes(tokenizer, texts[doc_id])
        assert list(group.start) == list(group.length.cumsum() - group.length) and set(
            group.doc_tokens
        ) == {group.length.sum()}
        assert (
            group.length.is_monotonic_decreasing
            and group.length[group.length < 64].is_unique
        )
    assert set(chunks.length) == {1, 2, 4, 8, 16, 32, 64} and list(
        chunks.ids.map(len)
    ) == list(4 * chunks.length)
    sorted_chunks = chunks.sort_values("sequence_id")
    assert (
        list(sorted_chunks.sequence_id) == list(range(len(chunks)))
        and sorted_chunks.length.is_monotonic_decreasing
    )


def test_job_checksums_are_correct_regardless_of_partitioning(
    spark, tiny_dir, tokenizer
):
    expected = {
        row.doc_id: expected_id_bytes(tokenizer, row.text)
        for row in table(tiny_dir, "documents").itertuples()
    }
    chunks = jobs.packed_sequences(spark, tiny_dir).collect()
    assert (
        sum(chunk.length for chunk in chunks) == sum(map(len, expected.values())) // 4
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            expected[chunk.doc_id][4 * chunk.start : 4 * (chunk.start + chunk.length)]
        )
        assert chunk.offset == 0 and chunk.length <= 2048
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert sorted(jobs.packed_sequences(other_session, tiny_dir).collect()) == sorted(
        chunks
    )


def test_handles_duplicate_and_null_ids_and_empty_input(spark):
    docs_df = documents(spark, ["a"] * 4, ids=[7, 7, 7, None])
    tokenizer_path = resolve_tokenizer_path(jobs.TOKENIZER_FILE)
    assert sorted(
        pack_documents(docs_df, tokenizer_path, 1)
        .select("sequence_id", "length")
        .collect()
    ) == [*enumerate([2] * 4)]
    assert pack_documents(docs_df.limit(0), tokenizer_path, 1).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs_df, tokenizer_path, 1, max_length=1000)


def test_bucketing_shuffles_document_copies_and_preserves_input_columns(spark):
    chunks_df = spark.range(900).selectExpr(
        "id div 3 AS doc_id", "0 AS start", "8 AS length", "'mine' AS bucket"
    )
    result = frame(
        bucket_sequences(
            chunks_df.selectExpr(
                "*", "bucket AS slot", "bucket AS draw", "bucket AS offset"
            )
        )
    )
    assert sorted(result.sequence_id) == list(range(900)) and set(result.offset) == {0}
    assert (result.sort_values("sequence_id").doc_id.diff() == 0).sum() < 10
    assert (result[["bucket", "slot", "draw"]] == "mine").all(axis=None)
