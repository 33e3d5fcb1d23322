"""Jobs that run each operator on a full table with production settings. Every job takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    get,
    isnull,
    sha2,
    size,
    transform,
)

from clickmill.functions.arrays import array_literal
from clickmill.llm.chat import rotate_perspectives
from clickmill.llm.html_text import extract_main_text
from clickmill.llm.language import fit_language_model, identify_languages
from clickmill.llm.licenses import distinct_labels, scan_licenses
from clickmill.llm.lsh_forest import jaccard_join
from clickmill.llm.mixing import plan_mix, word_count
from clickmill.llm.packing import split_into_binary_pieces, bucket_sequences
from clickmill.llm.permutation_index import find_nearest_neighbours
from clickmill.llm.resampling import rank_by_importance
from clickmill.llm.secret_scan import find_secrets
from clickmill.llm.spelling import group_spellings, word_occurrences
from clickmill.llm.spot_signatures import match_fingerprints
from clickmill.llm.substring_dedup import remove_duplicate_substrings
from clickmill.llm.token_ids import resolve_tokenizer_path
from clickmill.operators.ordering import with_position
from clickmill.session import materialized

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)

# License notices and secret types that the reports count separately, in addition to listing all findings.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
BASE_SECRETS = ("assign", "access", "hex")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def assign_cyclic_weights(
    documents_df: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, sorted by code point with nulls last."""
    sources_df = materialized(
        documents_df.select(isnull("source").alias("is_unnamed"), "source").distinct()
    )
    weight = get(
        array_literal(weights, "double"), (col("position") % len(weights)).cast("int")
    )
    return with_position(sources_df, ["is_unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def similar_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, using five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"), threshold)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with turn- and character-level loss masks."""
    turn_mask = transform(
        "messages.role", lambda role: (role == "assistant").cast("int").cast("string")
    )
    spans = transform(
        "loss_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return rotate_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    ).select(
        "conv_id",
        "perspective",
        "part",
        "text",
        array_join(turn_mask, "").alias("turn_mask"),
        array_join(spans, ",").alias("loss_spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in sequences of up to 2048 tokens, with a checksum of its token ids."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    chunks_df = split_into_binary_pieces(
        documents_df,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return bucket_sequences(
        chunks_df.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the words sampled per document for a corpus-sized data mix with source weights 5, 2, 1, 5, ..."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    sizes_df = materialized(
        documents_df.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    sampled_words = (col("size") * col("repeats")).alias("taken")
    plan_df = plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df), col("size"), seed=seed
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the resulting license category."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return scanned_df.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 80% training split."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        documents_df, fit_language_model(documents_df.where(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def fingerprint_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster, based on spot signature similarity."""
    return match_fingerprints(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document. Secret values are never included."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ),
        sha2(format_spans(filter_secrets(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.where(col("vec_id") % 20 == 0), k
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a candidate correction: a more frequent form at edit distance 1."""
    return group_spellings(
        word_occurrences(read_corpus_table(spark, data_dir, "documents"))
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a hash of the deduplicated text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), length
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_like_draw(
    spark: SparkSession, data_dir: str, share: float = 0.25
) -> DataFrame:
    """Score each document's similarity to the benchmark texts and rank those selected by importance resampling."""
    documents_df, benchmark_df = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return rank_by_importance(documents_df, benchmark_df, share)


JOBS = (
    page_texts,
    similar_documents,
    chat_examples,
    packed_sequences,
    source_mix,
    license_report,
    document_languages,
    fingerprint_matches,
    secret_report,
    nearest_vectors,
    spelling_variants,
    repeated_passages,
    benchmark_like_draw,
)
