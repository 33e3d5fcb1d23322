"""Group the spelling variants of a word under its most frequent form, using an index of trie-node pairs.

The nodes of the words' trie and reversed trie are assigned ids, so a pair of integers uniquely identifies a prefix
and a suffix (Brodal and Gąsieniec, 1996). Each word is indexed once per letter that can be deleted and once per
position where one could be inserted. Distinct words share a key if and only if they are one edit apart, so no
verification or hashing is needed.

A key holds at most one word per letter of the alphabet. Its words are aggregated rather than expanded into pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    translate,
    when,
)

from clickmill.llm.components import compress_paths
from clickmill.llm.rows import sanitize_text
from clickmill.operators.ordering import with_position
from clickmill.operators.slicing import SLICE, slice_groups, task_count
from clickmill.session import materialized, materialize_with_count

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
# Each slice of the sorted words assigns trie node ids from its own range of this many bits.
NODE_BITS = 40
ENTRIES_PER_WORD = 16

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(documents: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match in each full text, with A-Z lower-cased. Null texts yield no rows."""
    lowercase_text = translate(
        sanitize_text(col("text")), _UPPER_CASE, _UPPER_CASE.lower()
    )
    return documents.select(
        "doc_id",
        explode(regexp_extract_all(lowercase_text, lit(pattern), 0)).alias("word"),
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    * ``n`` is its number of occurrences, including duplicate rows.
    * ``n_near`` is the number of words that differ from it by one inserted, deleted or substituted code point.
    * ``form`` is the most frequent of those and ``form_n`` its count, if that count is at least ``min_ratio`` times
      ``n``; otherwise both are null. Ties are broken by code-point order.
    * ``root`` is the word reached by following ``form`` transitively, or the word itself if it has no form.

    Null words are skipped, word length is unbounded, other columns are ignored, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"a form must be commoner than its variants, so the ratio must exceed 1, not {min_ratio}"
        )
    counts = (
        occurrences.where(length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    counts, n_words = materialize_with_count(counts.where(col("n") >= min_count))
    # Number the words by descending frequency, so the best candidate form is the one with the lowest number.
    words = materialized(
        with_position(
            counts.withColumn("rarity", -col("n")), ["rarity", "word"], name="word_no"
        )
    )
    words = words.select("word_no", "word", "n")

    neighbours = _aggregate_neighbours(
        build_deletion_index(words.select("word_no", "word"), n_words), n_words
    )
    neighbours = neighbours.join(
        words.toDF("form_no", "form", "form_n"), "form_no", "left"
    )
    is_variant = col("form_n") >= min_ratio * col("n")
    form_columns = {
        name: when(is_variant, col(name)) for name in ("form_no", "form", "form_n")
    }
    with_forms = materialized(
        words.join(neighbours, "word_no", "left").withColumns(form_columns)
    )

    roots = compress_paths(
        with_forms.dropna(subset="form")
        .select("word", "form")
        .toDF("node", "component")
    )
    return with_forms.join(roots.toDF("word", "root"), "word", "left").select(
        "word",
        "form",
        coalesce("root", "word").alias("root"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        "form_n",
    )


def build_deletion_index(words: DataFrame, n_words: int) -> DataFrame:
    """Index distinct words as rows of ``(prefix, suffix, word_no, skips, is_leftmost)``.

    The two nodes cover the whole word, or all but one letter if ``skips`` is true. Deleting any letter in a run of
    repeated letters gives the same shorter word, so only the ``is_leftmost`` entry links the two words. Nodes that
    belong to a single word cannot produce a match and are omitted.
    """
    paths = with_trie_paths(
        words.withColumn("spelling", col("word")), "prefixes", n_words
    )
    paths = with_trie_paths(
        materialized(paths).withColumn("spelling", reverse("word")), "suffixes", n_words
    )
    min_prefix_len = greatest(length("word") - size("suffixes"), lit(0))
    max_prefix_len = size("prefixes") - 1
    prefix_len = col("head")
    is_deletion = col("skips")
    entries = (
        paths.where(min_prefix_len <= max_prefix_len)
        .select(
            "word_no",
            "prefixes",
            "suffixes",
            _split_characters(),
            sequence(min_prefix_len, max_prefix_len).alias("heads"),
        )
        .withColumn("head", explode("heads"))
        .withColumn("skips", explode(lit([False, True])))
    )
    return entries.select(
        get("prefixes", prefix_len).alias("prefix"),
        get("suffixes", size("letters") - prefix_len - is_deletion.cast("int")).alias(
            "suffix"
        ),
        "word_no",
        is_deletion,
        (
            is_deletion
            & ~get("letters", prefix_len).eqNullSafe(get("letters", prefix_len - 1))
        ).alias("is_leftmost"),
    ).dropna(subset="suffix")


def with_trie_paths(words: DataFrame, output_col: str, n_words: int) -> DataFrame:
    """Replace each distinct ``spelling`` with its trie node ids, truncated to the prefix that other strings may share.

    The sorted strings are range-partitioned into slices. A node that spans two slices is a prefix of the boundary
    between them, so boundary nodes get their ids first, and each slice then numbers its other nodes independently.
    """
    slices = slice_groups(words, (), ["spelling"], n_words)
    boundaries = [
        "",
        *(json.loads(boundary)["spelling"] for boundary in slices.cuts),
        "",
    ]
    boundary_paths = [[0], *_numbered(boundaries, [0], count(1))]

    def assign_node_ids(table: pa.Table) -> pa.Table:
        table, slice_id = table.sort_by("spelling"), max(table[SLICE][0].as_py(), 1)
        spellings = table["spelling"].to_pylist()
        paths = _shared_prefix_paths(
            [boundaries[slice_id - 1], *spellings, boundaries[slice_id]],
            boundary_paths[slice_id - 1],
            boundary_paths[slice_id],
            slice_id << NODE_BITS,
        )
        return table.drop_columns([SLICE, "spelling"]).append_column(
            output_col, pa.array(paths, pa.list_(pa.int64()))
        )

    output_schema = (
        words.drop("spelling")
        .withColumn(output_col, lit(None).cast("array<long>"))
        .schema
    )
    partitioned = slices.assign(words).repartition(
        task_count(words.sparkSession, n_words * ENTRIES_PER_WORD), SLICE
    )
    return partitioned.groupBy(SLICE).applyInArrow(assign_node_ids, output_schema)


def _numbered(
    spellings: Iterable[str], path: list[int], node_ids: Iterator[int]
) -> Iterator[list[int]]:
    """Yield the trie path from the root for each sorted string after the first, whose ``path`` is given."""
    for previous, spelling in pairwise(spellings):
        prefix_len = _common_prefix_length(previous, spelling)
        path = [*path[: prefix_len + 1], *islice(node_ids, len(spelling) - prefix_len)]
        yield path


def _shared_prefix_paths(
    spellings: Sequence[str],
    first_path: list[int],
    last_path: list[int],
    first_node_id: int,
) -> list[list[int]]:
    """Return the paths of the sorted strings between two boundaries, truncated to the prefix shared with a neighbour."""
    prefix_lengths = [
        _common_prefix_length(*neighbours) for neighbours in pairwise(spellings)
    ]
    paths = _numbered(spellings[:-1], first_path, count(first_node_id))
    paths = [
        path[: max(prev_len, next_len) + 1]
        for path, (prev_len, next_len) in zip(
            paths, pairwise(prefix_lengths), strict=True
        )
    ]
    n_boundary_nodes = len(last_path)
    for path, next_len in zip(reversed(paths), reversed(prefix_lengths), strict=False):
        n_boundary_nodes = min(n_boundary_nodes, next_len + 1)
        path[:n_boundary_nodes] = last_path[:n_boundary_nodes]
    return paths


def _common_prefix_length(left: str, right: str) -> int:
    return len(commonprefix((left, right)))


def _aggregate_neighbours(entries: DataFrame, n_words: int) -> DataFrame:
    """For each word with neighbours, return their count ``n_near`` and ``form_no``, the lowest ``word_no`` including its own."""
    key_window = Window.partitionBy("prefix", "suffix")
    n_deletion_entries = count_if("skips").over(key_window)
    n_full_entries = count_if(~col("skips")).over(key_window)
    n_substituted_or_deleted = (
        n_deletion_entries - 1 + when(col("is_leftmost"), n_full_entries).otherwise(0)
    )
    n_neighbours = when(col("skips"), n_substituted_or_deleted).otherwise(
        count_if("is_leftmost").over(key_window)
    )
    return (
        entries.repartition(
            task_count(entries.sparkSession, n_words * ENTRIES_PER_WORD),
            "prefix",
            "suffix",
        )
        .select(
            "word_no",
            n_neighbours.alias("n_near"),
            F.min("word_no").over(key_window).alias("form_no"),
        )
        .where(col("n_near") > 0)
        .groupBy("word_no")
        .agg(F.sum("n_near").alias("n_near"), F.min("form_no").alias("form_no"))
    )


def _split_characters() -> Column:
    return regexp_extract_all("word", lit("(?s)."), 0).alias("letters")
