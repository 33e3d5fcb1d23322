"""Tests for secret scanning and redaction. All credentials in this file are dummy values."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import jobs
from clickmill.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    index_documents,
    redact_secrets,
)
from clickmill.llm.trigrams import FULL_SCAN, find_candidate_blocks, trigram_query
from tests.helpers import table
from tests.llm.helpers import (
    assert_native_plan,
    collect_by_id,
    documents,
    with_clashing_columns,
)

HEX = "0123456789abcdef" * 2
SAMPLES = {
    "assign": "API_Key\" : 'made.up/value'",
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": HEX,
    "bearer": "Bearer " + "madeup" * 4,
    "github": "ghp_" + "MadeUp" * 6,
    "google": "AIza" + "made-up" * 5,
    "jwt": "eyJ" + "madeupmadeup.eyJ" + "madeupmadeup.madeupmadeup",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nmadeup\n-----END TEST PRIVATE KEY-----",
    "slack": "xoxb-" + "made-up" * 2,
    "stripe": "sk_live_" + "madeup" * 3,
    "url_password": "db://user:madeup@host",
}


def reference_spans(text, rules=RULES):
    spans = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def make_fuzzed_texts():
    rng = random.Random(0)
    fragments = [*SAMPLES.values()]
    fragments += [
        "token",
        "PassWd",
        "to\u212aen",
        "=",
        ":",
        " ",
        "\n",
        "'",
        "😀",
        "é",
        "abc",
        "AKIA",
        HEX[:12],
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 12))) for _ in range(400)
    ]
    return [
        None,
        "",
        "token=token = abcdefg",
        f"😀 {HEX} " * 20_000,
        *SAMPLES.values(),
        *random_texts,
    ]


def matches_query(query, text):
    results = (
        part in text.lower() if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(results) if query.needs_all else any(results)


def test_report_matches_full_regex_scan(spark, small_dir, tmp_path):
    texts = [*make_fuzzed_texts(), *table(small_dir, "documents").text]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = jobs.secret_report(spark, str(tmp_path))
    assert_native_plan(report_df)
    base_rules = [
        RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
        SecretRule("hex", "[0-9a-f]+", 0, 24),
    ]
    rows_by_id = collect_by_id(report_df)
    for doc_id, text in enumerate(texts):
        base_spans, row = reference_spans(text, base_rules), rows_by_id[doc_id]
        assert row["spans"] == format_spans(reference_spans(text))
        assert (
            row["base_sha256"]
            == hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{rule.kind}"] == sum(span[0] == rule.kind for span in base_spans)
            for rule in base_rules
        )


def test_each_rule_matches_its_sample_and_only_hex_requires_full_scan():
    assert all(
        rule.kind in [span[0] for span in reference_spans(SAMPLES[rule.kind])]
        for rule in RULES
    )
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == FULL_SCAN
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [
        "ab",
        "abc|d",
        "(abc)?",
        "[^a]bc",
        r"\Qabc\E",
        "[a-z&&[^b]]cde",
        "(?iu)key",
        "(abc)*",
    ],
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == FULL_SCAN


REGEX_PATTERNS = st.recursive(
    st.sampled_from(["a", "ab", "Bca", "cab", "[ab]", "[^a]", "[a-c]", ".", "é"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,5}"]),
        ),
    ),
    max_leaves=5,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(REGEX_PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBé")),
    )


def test_prebuilt_index_prunes_candidates_for_new_rule(spark):
    docs_df = documents(
        spark, ["a PIN-1234", "spin-off", "pin 1234", None], ids=[-1, 63, 64, 2**62]
    )
    index = index_documents(docs_df)
    rule = SecretRule("pin", r"(?i)pin-\d{4}")
    candidates_df = find_candidate_blocks(index, [trigram_query(rule.pattern)])
    assert sorted(candidates_df.collect()) == [(-1, [-(2**63)]), (0, [-(2**63)])]
    matches_df = find_secrets(docs_df, [rule], index=index).where("size(secrets) > 0")
    assert matches_df.select("doc_id", "secrets").collect() == [(-1, [("pin", 2, 10)])]


def test_redaction_replaces_exactly_the_matched_spans(spark):
    texts = make_fuzzed_texts()
    rows_by_id = collect_by_id(redact_secrets(documents(spark, texts), marker="§"))
    for doc_id, text in enumerate(texts):
        secret_offsets = {
            i for _, start, end in reference_spans(text) for i in range(start, end)
        }
        masked = "".join(
            "§" if i in secret_offsets else char for i, char in enumerate(text or "")
        )
        assert rows_by_id[doc_id]["text"] == (text and re.sub("§+", "§", masked))


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_input(
    spark, never_broadcast
):
    texts = [SAMPLES["access"], "clean", SAMPLES["slack"], SAMPLES["slack"], "clean"]
    docs_df = with_clashing_columns(documents(spark, texts, ids=[None, None, 1, 1, 1]))
    actual = find_secrets(docs_df).select("text", "secrets", "block").collect()
    assert sorted(actual) == sorted(
        (text, reference_spans(text), "mine") for text in texts
    )
    assert redact_secrets(docs_df.limit(0)).collect() == []
