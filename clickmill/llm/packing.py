"""Pack documents by power-of-two decomposition, based on Pouransari et al., "Dataset decomposition".

Each document is split into pieces of the maximum length, plus one piece for each set bit of the remaining
token count. Every piece is a complete sequence, so no sequence crosses a document boundary or needs padding.
Sequences of equal length form a bucket, from which a trainer samples fixed-shape batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    explode,
    inline,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    xxhash64,
)

from clickmill.functions.arrays import bind_once, array_literal
from clickmill.llm.rows import packed_column, packed, unpack_rows
from clickmill.llm.token_ids import ID_TYPE, token_ids
from clickmill.operators.ordering import with_position
from clickmill.session import materialized


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Split documents with :func:`split_into_binary_pieces` and assign sequence ids with :func:`bucket_sequences`."""
    return bucket_sequences(
        split_into_binary_pieces(documents, tokenizer_path, end_id, max_length), seed
    )


def split_into_binary_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces ``(doc_id, start, length, doc_tokens, ids)``.

    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit
    integers. Every token belongs to exactly one piece, regardless of text length. A null or empty text gives one
    piece containing only ``end_id``. Each row is treated as a document, even if its ``doc_id`` is null or
    duplicated (e.g. after mixing). Empty input gives empty output. Other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    powers_of_two = array_literal(
        [max_length >> shift for shift in range(1, max_length.bit_length())], "long"
    )

    def decompose(ids: Column) -> Column:
        n_tokens = (octet_length(ids) / ID_TYPE.itemsize).cast("long")

        def build_piece(start: Column, length: Column) -> Column:
            piece_ids = ids.substr(
                (start * ID_TYPE.itemsize + 1).cast("int"),
                (length * ID_TYPE.itemsize).cast("int"),
            )
            fields = {
                "start": start,
                "length": length,
                "doc_tokens": n_tokens,
                "ids": piece_ids,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        full_lengths = array_repeat(
            lit(max_length).cast("long"), (n_tokens / max_length).cast("int")
        )
        remainder_lengths = F.filter(
            powers_of_two, lambda length: n_tokens.bitwiseAND(length) != 0
        )
        return concat(
            transform(full_lengths, lambda length, i: build_piece(i * length, length)),
            transform(
                remainder_lengths,
                lambda length: build_piece(n_tokens - n_tokens % (2 * length), length),
            ),
        )

    ids = token_ids(documents.sparkSession, col("text"), tokenizer_path, end_id)
    tokenized = documents.select("doc_id", ids.alias("all_ids"))
    return tokenized.select("doc_id", inline(bind_once(col("all_ids"), decompose)))


def bucket_sequences(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Add a consecutive zero-based ``sequence_id`` and ``offset``, the piece's position in its sequence (always 0).

    Each length gets a contiguous range of ids, longest first. Within a range, pieces are in a seeded random order
    that does not depend on partitioning, and each copy of a repeated document is positioned independently. Empty
    input gives empty output. Other columns are preserved unless they share a name with an output column, which
    overwrites them.

    One bucket may hold most of the corpus, so ids are assigned in slices on a narrow table. They are then matched
    back to the pieces, which are shuffled only once.
    """
    random_key = xxhash64(lit(seed), "doc_id", "start")
    rows = packed(materialized(pieces, "zstd"), bucket=-col("length"), draw=random_key)
    copy_number = explode(sequence(lit(1), col("count").cast("int"))).alias("copy")
    sort_keys = (
        rows.groupBy("bucket", "draw").count().select("bucket", "draw", copy_number)
    )
    sort_keys = materialized(sort_keys).withColumn("place", xxhash64("draw", "copy"))
    sequence_ids = with_position(
        sort_keys, ["bucket", "place", "draw", "copy"], name="sequence_id"
    ).drop("place", "copy")

    key_window = Window.partitionBy("draw", "bucket")
    row_number = F.row_number().over(
        key_window.orderBy(
            "sequence_id", *(packed_column(name) for name in pieces.columns)
        )
    )
    # Each window partition holds n pieces followed by n ids, so the modulo pairs the k-th piece with the k-th id.
    paired = rows.unionByName(sequence_ids, allowMissingColumns=True).withColumn(
        "copy", 2 * row_number % count("*").over(key_window)
    )
    id_column = {
        "sequence_id": F.max("sequence_id").over(
            Window.partitionBy("draw", "bucket", "copy")
        )
    }
    numbered = paired.withColumns(
        id_column | {"is_piece": isnull("sequence_id"), "offset": lit(0).cast("long")}
    )
    return unpack_rows(numbered.where("is_piece"), "sequence_id", "offset")
