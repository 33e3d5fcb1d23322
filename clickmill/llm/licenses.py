"""Detect license notices and SPDX tags in one Aho-Corasick pass per text, regardless of the number of phrases."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import Any

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickmill.functions.arrays import array_literal
from clickmill.llm.batches import map_texts
from clickmill.llm.license_terms import (
    OPERATOR_PRECEDENCE,
    LICENSE_CATEGORIES,
    evaluate,
    get_license_category,
    to_postfix,
)
from clickmill.llm.rows import with_struct_fields

# Maps common license notice phrases to license labels.
NOTICE_LABELS = {
    "all rights reserved": "all-rights-reserved",
    "apache license 2 0": "apache-2",
    "apache license version 2": "apache-2",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "under the mit license": "mit",
}
SPDX_TAG = "spdx license identifier"

# Confidence that a text declares its license, by kind of finding.
_CONFIDENCE_BY_KIND = {"tag": 1.0, "notice": 0.9, "unknown tag": 0.6, "broken tag": 0.5}

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_WORD_PATTERN = re.compile(rb"[^ ]+")
_COLON_PATTERN = re.compile(rb"[\"']?[ \t]*:[ \t]*[\"']?")
_TOKEN_PATTERN = re.compile(
    rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)"
)
_FINDING_SCHEMA = "kind: string, phrase: string, word: long, labels: array<string>, terms: string, certainty: double"
_RESULT_SCHEMA = f"n_words long, findings array<struct<{_FINDING_SCHEMA}>>"


def scan_licenses(
    documents: DataFrame, text: str = "text", notices: Mapping[str, str] = NOTICE_LABELS
) -> DataFrame:
    """Scan the full text of each document and add license detection columns.

    A word is a run of digits, ASCII letters (case-insensitive) and non-ASCII characters. A phrase matches
    wherever its words appear consecutively, regardless of separators. The added columns are:

    - ``n_words``: the word count.
    - ``findings``: all notices and tags in text order, including overlapping matches, each with the index of its
      first word, its labels and its license category (``terms``). A tag must be followed by a colon. Tags with a
      malformed expression or no known license get ``unknown`` terms and a lower confidence.
    - ``labels``: the sorted distinct labels of all findings.
    - ``terms``: the most restrictive category found, since all of them apply; null if there are no findings.
    - ``score``: the highest confidence among the findings; 0 if there are none.

    Returns one row per input row, including duplicates; empty input gives empty output. Null text is treated
    as empty. Other columns are preserved unless they share a name with an output column, which overwrites them.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, SPDX_TAG: None}.items():
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        automaton.add_word(_join_padded(words), (phrase, len(words), label))
    automaton.make_automaton()
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _scan_document(content, automaton)
                for content in texts.cast(pa.binary()).to_pylist()
            ],
            result_type,
        )

    categories = array_literal(LICENSE_CATEGORIES, "string")
    strictest_rank = array_max(
        transform(
            "findings.terms", lambda category: array_position(categories, category)
        )
    )
    summary_columns = {
        "labels": distinct_labels(col("findings")),
        "terms": element_at(categories, strictest_rank.cast("int")),
        "score": coalesce(array_max("findings.certainty"), lit(0.0)),
    }
    return with_struct_fields(
        documents, map_texts(scan_batch, _RESULT_SCHEMA, col(text))
    ).withColumns(summary_columns)


def distinct_labels(findings: Column) -> Column:
    return sort_array(array_distinct(flatten(findings.getField("labels"))))


def _join_padded(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan_document(content: bytes, automaton: ahocorasick.Automaton) -> dict[str, Any]:
    normalized = content.translate(_NORMALIZATION_TABLE)
    words = normalized.split()
    padded_text = _join_padded(words)
    findings = []
    word_ends = None
    words_seen = 0
    prev_end = 0
    for end, (phrase, phrase_length, label) in automaton.iter(padded_text):
        words_seen += padded_text.count(" ", prev_end, end)
        prev_end = end
        if label is None:
            word_ends = word_ends or [
                word.end() for word in _WORD_PATTERN.finditer(normalized)
            ]
            colon_match = _COLON_PATTERN.match(content, word_ends[words_seen - 1])
            if colon_match is None:
                continue
            kind, labels, category = _parse_spdx_tag(content, colon_match.end())
        else:
            kind = "notice"
            labels = [label]
            category = get_license_category(label)
        findings.append(
            (
                kind,
                phrase,
                words_seen - phrase_length,
                labels,
                category,
                _CONFIDENCE_BY_KIND[kind],
            )
        )
    return {
        "n_words": len(words),
        "findings": sorted(findings, key=lambda finding: finding[2]),
    }


def _parse_spdx_tag(content: bytes, start: int) -> tuple[str, list[str], str]:
    try:
        labels, category = evaluate(to_postfix(_tokenize_expression(content, start)))
    except ValueError:
        return "broken tag", [], "unknown"
    return (
        (
            "tag"
            if any(get_license_category(label) != "unknown" for label in labels)
            else "unknown tag"
        ),
        labels,
        category,
    )


def _tokenize_expression(content: bytes, start: int) -> Iterator[str]:
    """Yield the lowercased tokens of an SPDX expression.

    A lowercase operator followed by an alphabetic word that is not a known license is treated as the start of
    prose and ends the expression.
    """
    while token := _TOKEN_PATTERN.match(content, start):
        if token[1].decode() in OPERATOR_PRECEDENCE and (
            next_token := _TOKEN_PATTERN.match(content, token.end())
        ):
            if (
                next_token[1].isalpha()
                and get_license_category(next_token[1].decode().lower()) == "unknown"
            ):
                return
        yield token[1].decode().lower()
        start = token.end()
