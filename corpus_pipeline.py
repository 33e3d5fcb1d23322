"""Convert raw documents into training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns, regardless of name, and empty input produces empty output. No stage
truncates long texts.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from clickmill.llm.jobs import (
    EOS_TOKEN_ID,
    TOKENIZER_FILE,
    is_held_out,
    read_corpus_table,
    assign_cyclic_weights,
)
from clickmill.llm.language import fit_language_model, identify_languages
from clickmill.llm.lsh_forest import drop_near_duplicates
from clickmill.llm.mixing import mix_sources
from clickmill.llm.packing import pack_documents
from clickmill.llm.rows import packed, unpack_rows
from clickmill.llm.secret_scan import redact_secrets
from clickmill.llm.token_ids import resolve_tokenizer_path
from clickmill.session import build_session, drop_materialized, materialize_with_cleanup
from clickmill.sources.workspace import Workspace

# The executor and its Python worker hold several copies of each batch, so Spark's 64 MB default is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop the documents it rejects.

    Null texts and texts without letters are always dropped. If there are no training labels, nothing else is.
    Ties between languages are rejected as ambiguous, and duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    model = fit_language_model(docs.where(~is_held_out()))
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return unpack_rows(
        identify_languages(packed(docs, text=col("text")), model).where(
            ~col("rejected")
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact duplicates, near-duplicates and repeated rows, keeping one row per group (the smallest id)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that sources, including null, are weighted 5, 2, 1, 5, ... at the same total word count.

    If two totals are equally close to a target, the smaller is used. Ties between documents of equal length are
    broken by a hash of the id.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into sequences, each with a checksum of its token ids.

    Sequences of equal length are shuffled with a fixed seed, and copies of a document are kept apart.
    """
    limit_arrow_batch_size(spark)
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder.

    When a stage completes, its intermediate tables and the previous stage's output are deleted, so the folder holds
    at most two stage outputs at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        drop_materialized(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="the folder in which to publish the table 'sequences'"
    )
    args = parser.parse_args()
    spark = build_session()
    print(
        Workspace(spark, args.out_dir).publish(
            "sequences", run(spark, args.data_dir).write.parquet
        )
    )


if __name__ == "__main__":
    main()
