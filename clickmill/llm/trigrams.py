"""Trigram inverted index for prefiltering the texts that a regular expression may match.

Based on Cox, "Regular expression matching with a trigram index". A pattern is reduced to a Boolean query over
the trigrams that every match must contain, and the query is evaluated with AND and OR over posting bitmaps.
Trigrams are case-insensitive. Results may include false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode_outer,
    lit,
    lower,
    map_from_entries,
    octet_length,
    sequence,
    shiftright,
    struct,
    substring,
)

# A subpattern is expanded into its exact set of matching strings only up to this size.
MAX_EXACT_STRINGS = 12

# Patterns are analyzed in Python but executed in Java, and the two regex engines interpret this syntax differently.
_UNSUPPORTED_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\[v0]|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean query over ``parts`` (trigrams or subqueries): AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of texts in a block that satisfy the query, given a map from trigram to bitmap."""
        bitmaps = [
            (
                coalesce(postings[part], lit(0).cast("long"))
                if isinstance(part, str)
                else part.bitmap(postings)
            )
            for part in self.parts
        ]
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if self.needs_all else left.bitwiseOR(right)
            ),
            bitmaps,
        )


FULL_SCAN = TrigramQuery(True, ())


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching ``pattern`` satisfies, or :data:`FULL_SCAN` if no trigram is required."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return FULL_SCAN
    try:
        return _as_query(_analyze_sequence(regex_syntax.parse(pattern)))
    except re.error:
        return FULL_SCAN


def posting_block(text_id: Column) -> Column:
    """Return the block of a text id. Postings are stored as one 64-bit bitmap per block of 64 consecutive ids."""
    return shiftright(text_id, 6)


def posting_bit(text_id: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), text_id.bitwiseAND(63).cast("int")
    )


def build_trigram_index(
    df: DataFrame, text_id: Column, text: Column, allowlist: Iterable[str] | None = None
) -> DataFrame:
    """Build ``(trigram, block, bitmap)`` postings over the full text of each row.

    A complete index can be stored and reused for any pattern. For a one-off scan, pass the queried trigrams as
    ``allowlist``, which keeps the index to a tiny fraction of the input size.
    """
    # Queries contain only ASCII trigrams, so slice the raw bytes, which allows constant-time access by position.
    contents = df.select(
        text_id.alias("id"), lower(text).cast("binary").alias("content")
    )
    positions = explode_outer(sequence(lit(1), octet_length("content")))
    trigram = substring("content", col("place"), 3).cast("string")
    return (
        contents.withColumn("place", positions)
        .select("id", trigram.alias("trigram"))
        .where(
            col("trigram").rlike(r"\p{ASCII}{3}")
            if allowlist is None
            else col("trigram").isin(sorted(allowlist))
        )
        .groupBy("trigram", posting_block(col("id")).alias("block"))
        .agg(bit_or(posting_bit(col("id"))).alias("bitmap"))
    )


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return ``(block, candidates)`` for each block that contains a candidate, with one bitmap per query."""
    postings = map_from_entries(collect_list(struct("trigram", "bitmap")))
    return (
        index.where(
            col("trigram").isin(sorted(TrigramQuery(False, tuple(queries)).trigrams()))
        )
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select(
            "block",
            array(*(query.bitmap(col("postings")) for query in queries)).alias(
                "candidates"
            ),
        )
        .where(exists("candidates", lambda bitmap: bitmap != 0))
    )


def _combine_queries(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = list(dict.fromkeys(queries))
    if FULL_SCAN in parts and not needs_all:
        return FULL_SCAN
    parts = [part for part in parts if part != FULL_SCAN]
    return parts[0] if len(parts) == 1 else TrigramQuery(needs_all, tuple(parts))


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    subqueries = (
        TrigramQuery(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )
    return _combine_queries(False, subqueries)


def _analyze_sequence(elements: Iterable[tuple[Any, Any]]) -> set[str] | TrigramQuery:
    """Return the set of strings a subpattern can match if it is small, otherwise a query that all matches satisfy."""
    exact_strings, subqueries = {""}, []
    for opcode, operand in elements:
        result = _analyze_element(opcode.name, operand)
        if isinstance(result, TrigramQuery):
            subqueries += [_as_query(exact_strings), result]
            exact_strings = {""}
        elif len(exact_strings) * len(result) > MAX_EXACT_STRINGS:
            subqueries.append(_as_query(exact_strings))
            exact_strings = result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
    return (
        _combine_queries(True, [*subqueries, _as_query(exact_strings)])
        if subqueries
        else exact_strings
    )


def _analyze_element(opcode: str, operand: Any) -> set[str] | TrigramQuery:
    if opcode == "LITERAL" and operand < 128:
        return {chr(operand).lower()}
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if opcode == "SUBPATTERN":
        return _analyze_sequence(operand[-1])
    if opcode == "BRANCH":
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in operand[1]]
        )
    if opcode == "IN":
        return _analyze_alternation(
            [
                _analyze_element(member_opcode.name, value)
                for member_opcode, value in operand
            ]
        )
    if opcode in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        min_count, max_count, body = operand
        if max_count <= 3:
            return _analyze_alternation(
                [
                    _analyze_sequence(list(body) * count)
                    for count in range(min_count, max_count + 1)
                ]
            )
        return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return FULL_SCAN


def _analyze_alternation(
    branches: Sequence[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(exact_strings := set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _combine_queries(False, map(_as_query, branches))
