import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from clickmill.session import materialized, shared_folder
from tests.helpers import frame, table
from tests.llm.helpers import (
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def stage_outputs(spark, docs_df):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialized(stage(spark, docs_df, ""))
        results[name] = frame(docs_df)
    return results


def test_each_stage_applies_its_transformation(spark, tiny_dir):
    sample = table(tiny_dir, "documents")
    original = sample[sample.lang == "en"].sort_values("n_chars").text.iloc[-5]
    # The password is a dummy value.
    text_with_secret = f"{original[:300]} password=madeup1"
    injected_texts = [
        None,
        "",
        "1234",
        "Это совсем другой язык",
        original,
        apply_random_edits(original, 0, 1),
        text_with_secret,
    ]
    docs_df = documents(
        spark,
        [*sample.text, *injected_texts],
        ids=[*sample.doc_id, *range(1000, 1007)],
        langs=[*sample.lang, *[None] * 7],
        sources=[*sample.source, *[None] * 7],
    )
    docs_df = with_clashing_columns(docs_df.union(docs_df.where("doc_id = 1006")))
    filtered, deduplicated, redacted, mixed, sequences = stage_outputs(
        spark, docs_df
    ).values()

    assert all(
        list(output.columns) == docs_df.columns
        for output in (filtered, deduplicated, redacted, mixed)
    )
    assert sorted(filtered.doc_id[filtered.doc_id >= 1000]) == [1004, 1005, 1006, 1006]
    assert (filtered.doc_id < 1000).sum() >= 0.99 * len(sample)
    assert (
        list(deduplicated.doc_id[deduplicated.doc_id >= 1000]) == [1006]
        and deduplicated.text.is_unique
    )
    assert set(redacted.doc_id) == set(deduplicated.doc_id) and list(
        redacted.n_chars
    ) == list(redacted.text.map(len))
    assert not any(re.search("madeup1|[0-9a-f]{24}", text) for text in redacted.text)
    assert (
        set(mixed.text) < set(redacted.text) and mixed.doc_id.value_counts().max() == 3
    )
    assert len(" ".join(mixed.text).split()) == pytest.approx(
        len(" ".join(redacted.text).split()), rel=0.01
    )
    assert Counter(sequences.doc_id[sequences.start == 0]) == Counter(mixed.doc_id)


def test_very_long_text_is_not_truncated(spark):
    # The password is a dummy value.
    long_text = generate_text(0, 100_000)
    *_, mixed, sequences = stage_outputs(
        spark, documents(spark, [f"{long_text} password=madeup1"] * 2)
    ).values()
    assert (
        mixed.text.item().startswith(long_text) and "madeup1" not in mixed.text.item()
    )
    assert sequences.length.sum() == sequences.doc_tokens.max() > 100_000


def list_scratch_tables(spark):
    return set(Path(shared_folder(spark)).glob("clickmill-scratch-*/*"))


def test_empty_input_returns_no_sequences_and_leaves_one_scratch_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    tables_before = list_scratch_tables(spark)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert (
        len(list_scratch_tables(spark) ^ tables_before) == 1
        and (tmp_path / "documents.parquet").exists()
    )


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs_df = documents(spark, ["words", "1234", None], langs=[None] * 3)
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    ] == ["words"]
