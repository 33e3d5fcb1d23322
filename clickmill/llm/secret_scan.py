"""Find and redact credentials using only built-in Spark functions.

A trigram index prefilters the texts, so each rule's regular expression runs only on its candidates. A rule
with no required trigram, such as a run of hexadecimal digits, falls back to a full scan.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickmill.functions.arrays import bind_once, prefix_scan
from clickmill.llm.rows import (
    packed_column,
    expand_struct,
    sanitize_text,
    packed,
    unpack_rows,
)
from clickmill.llm.trigrams import (
    FULL_SCAN,
    posting_bit,
    posting_block,
    find_candidate_blocks,
    build_trigram_index,
    trigram_query,
)
from clickmill.operators.lookups import attach_lookup


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        pattern: a Java regular expression that cannot match the empty string.
        value_group, min_length: a match is dropped if capture group ``value_group`` is shorter than
            ``min_length``. A dropped match still consumes its span of the text.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Generic secret patterns, followed by the published formats of widely used tokens.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("bearer", r"(?<!\w)Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("github", r"(?<!\w)(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("google", r"(?<!\w)AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<!\w)eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text_column: str = "text",
    id_column: str = "doc_id",
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: each rule's leftmost non-overlapping matches in the whole text, as ``(kind, start, end)``.

    Offsets are 0-based code point positions, and ``end`` is exclusive. Spans are sorted by start, then by rule
    order; spans from different rules may overlap. ``index`` is a stored result of :func:`index_documents` for the
    same documents; if omitted, an index is built for these rules only.

    Returns one row per input row. Null text is treated as empty. Null or duplicate ids can add candidates
    but never change the result. Other columns are preserved; an existing ``secrets`` column is replaced.
    """
    return unpack_rows(
        _scan_documents(documents, rules, text_column, id_column, index), "secrets"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text_column: str = "text",
    id_column: str = "doc_id",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span detected by :func:`find_secrets` with ``marker``, preserving all rows and columns.

    Overlapping or adjacent spans share one marker. Null texts and texts without secrets are left unchanged.
    """
    redacted = when(
        size("secrets") > 0,
        _redact_spans(
            sanitize_text(packed_column(text_column)), col("secrets"), marker
        ),
    )
    columns = {name: packed_column(name) for name in documents.columns} | {
        text_column: redacted.otherwise(packed_column(text_column))
    }
    scanned = _scan_documents(documents, rules, text_column, id_column, None)
    return scanned.select(*(value.alias(name) for name, value in columns.items()))


def index_documents(
    documents: DataFrame, text_column: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Build a full trigram index that can be stored and reused for new rules without reindexing the texts."""
    return build_trigram_index(documents, _to_long_id(col(id_column)), col(text_column))


def _to_long_id(value: Column) -> Column:
    return coalesce(value.try_cast("long"), xxhash64(value))


def _scan_documents(
    documents: DataFrame,
    rules: Sequence[SecretRule],
    text_column: str,
    id_column: str,
    index: DataFrame | None,
) -> DataFrame:
    """Return the packed rows with a ``secrets`` column added."""
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != FULL_SCAN
    }
    text_id = _to_long_id(col(id_column))
    packed_df = packed(
        documents,
        block=posting_block(text_id),
        bit=posting_bit(text_id),
        scatter=xxhash64(text_column, id_column),
    )
    if queries:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in queries.values())
            )
            index = build_trigram_index(
                documents, text_id, col(text_column), query_trigrams
            )
        packed_df = attach_lookup(
            packed_df,
            find_candidate_blocks(index, list(queries.values())),
            ["block"],
            ["scatter"],
        )
    is_candidate = {
        rule: col("candidates")[i].bitwiseAND(col("bit")) != 0
        for i, rule in enumerate(queries)
    }

    def apply_rules(text: Column) -> Column:
        spans_per_rule = [
            when(is_candidate.get(rule, lit(True)), _match_spans(text, rule, rule_idx))
            for rule_idx, rule in enumerate(rules)
        ]
        sorted_spans = sort_array(flatten(array_compact(array(*spans_per_rule))))
        return transform(sorted_spans, lambda span: span["span"])

    return packed_df.select(
        "*",
        expand_struct(
            struct(
                bind_once(sanitize_text(packed_column(text_column)), apply_rules).alias(
                    "secrets"
                )
            )
        ),
    )


def _match_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return a rule's spans prefixed with sort keys, or null. Spark gives no match offsets, so they are summed from lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        span = struct(
            lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end")
        )
        return struct(
            start.alias("start"), lit(rule_idx).alias("rule"), span.alias("span")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: (length(gap) + length(match)).cast("long")
        )
        spans = zip_with(matches, prefix_scan(offset_deltas, operator.add), build_span)
        if rule.min_length:
            values = regexp_extract_all(text, lit(rule.pattern), rule.value_group)
            spans = zip_with(
                spans,
                values,
                lambda span, value: when(length(value) >= rule.min_length, span),
            )
        return when(size(matches) > 0, array_compact(spans))

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Join the text between the spans with ``marker``. Slicing an array of characters keeps this linear in time."""
    gap_ends = array_append(spans.getField("start"), length(text).cast("long"))
    gap_starts = array_prepend(
        prefix_scan(spans.getField("end"), greatest), lit(0).cast("long")
    )
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda low, high: struct(low.alias("low"), high.alias("high")),
    )

    def join_segments(characters: Column) -> Column:
        valid_gaps = F.filter(
            gaps,
            lambda gap, i: (gap.low < gap.high)
            | (i == 0)
            | (gap.high == size(characters)),
        )
        segments = transform(
            valid_gaps,
            lambda gap: F.slice(
                characters, (gap.low + 1).cast("int"), (gap.high - gap.low).cast("int")
            ),
        )
        return array_join(
            transform(segments, lambda segment: array_join(segment, "")), marker
        )

    return bind_once(split(text, ""), join_segments)
