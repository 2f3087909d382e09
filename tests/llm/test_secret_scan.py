"""Test secret detection and redaction. All credentials here are fake and grant no access."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fetemart.llm.jobs import read_table, secret_report
from fetemart.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from fetemart.llm.trigram_index import build_postings, find_candidates
from fetemart.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, trigram_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_workers,
    sample_folder,
)

SAMPLE_SECRETS = {
    "github": "ghp_" + "Z" * 36,
    "slack": "xoxb-" + "Z" * 12,
    "stripe": "sk_live_" + "Z" * 20,
    "google": "AIza" + "Z" * 35,
    "jwt": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZ",
    "url_password": "db://user:not-real@host.example",
    "private_key": "-----BEGIN PRIVATE KEY-----\n"
    + "ZZZZ\n" * 10
    + "-----END PRIVATE KEY-----",
}
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apiKey",
        "toKen",
        "ſecret",
        "AKIA",
        "akia",
        "🎉",
        "İ",
        "é",
    ),
    *(
        " ",
        "\n",
        "=",
        " = ",
        ": ",
        '"',
        "'",
        "token=",
        "secret: '",
        "0123abcd",
        "deadbeef",
        "ZZZZZZZ",
        "x/+_.-",
    ),
    *SAMPLE_SECRETS.values(),
]


def brute_force_spans(text, rules=RULES, whole=()):
    spans = [
        (
            match.start(0 if rule.kind in whole else rule.group),
            rule_index,
            rule.kind,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def passes(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        passes(part, text) for part in query.parts
    )


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert trigram_query(r"(abc|xyz)+\d(key)?") == AnyOf(frozenset({"abc", "xyz"}))
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for pattern in (
        "ab",
        "abc|.",
        "(abc)*",
        r"\p{L}abc",
        "[a[b]cde]",
        "[a-z&&[^b]]xyz",
        "(?iu)sss",
    ):
        assert trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "C", "abc", "ca", "[ab]", "[^a]", ".", r"\b", "(?!ab)"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "({})+{}", "{}(?:{}){{2,3}}"]),
        inner,
        inner,
    ),
    max_leaves=6,
)


@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "b", "C", "abc", "ca", " "]), max_size=6),
        min_size=10,
    ),
)
@settings(database=None, deadline=None, max_examples=300)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    assert all(
        passes(trigram_query(pattern), text)
        for text in map("".join, texts)
        if re.search(pattern, text)
    )


def test_spans_match_brute_force_including_edge_case_rows(large_table_spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *SAMPLE_SECRETS.values(),
        "token=secret: ZZZZZZZZZZZZZZ",
        ("🎉 " + "f" * 16) * 5000,
    ]
    rows = [(i * 7 - 3000, text) for i, text in enumerate(texts)]
    rows += [
        (None, "AKIA" + "Z" * 14),
        (None, "AKIA" + "Z" * 13),
        (1, "clean"),
        *[(1, "passwd:" + "z" * 12)] * 2,
    ]
    actual = find_secrets(documents(large_table_spark, rows)).collect()
    expected = [(doc_id, brute_force_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert Counter((row.doc_id, tuple(row.secrets)) for row in actual) == Counter(
        expected
    )


def test_persisted_index_supports_new_rules_and_limits_scan_to_candidates(
    spark, tmp_path
):
    rows = [
        (1, "Ticket-123"),
        (2, "tick et-"),
        (3, "TICKET-9 ticket-"),
        (70, "ticket-77"),
    ]
    build_postings(documents(spark, rows[:3])).write.parquet(f"{tmp_path}/index")
    postings_df = spark.read.parquet(f"{tmp_path}/index")
    rule = Rule("ticket", r"(?i)ticket-(\d\d+)", group=1)
    assert find_candidates(postings_df, [trigram_query(rule.pattern)]).collect() == [
        (0, [0b1010])
    ]
    result_df = find_secrets(documents(spark, rows), [rule], postings_df)
    assert sorted(result_df.collect()) == [
        (1, [("ticket", 7, 10)]),
        (2, []),
        (3, []),
        (70, []),
    ]


def test_sample_corpus_report_has_expected_counts_and_digests(spark):
    report_df = secret_report(spark, sample_folder())
    base_kinds = ("assign", "access", "hex")
    assert not uses_python_workers(report_df)
    assert report_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string>"
    )

    def build_expected_row(doc):
        spans = brute_force_spans(doc.text, whole=base_kinds)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in base_kinds)
        return (
            doc.doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = sorted(
        map(
            build_expected_row,
            read_table(spark, sample_folder(), "documents").collect(),
        )
    )
    assert any(row[-1] for row in expected) and sorted(report_df.collect()) == expected


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    rows = [(1, f"🎉 Token = '{'a' * 16}'"), (2, "password = " + "z" * 11)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    serialized_spans = "assign:2:27,hex:11:27"
    assert sorted(secret_report(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_input = {
        f'🎉 token = "zz{"a" * 20}zz" and {"1" * 16}': '🎉 token = "[SECRET]" and [SECRET]',
        "AKIA" + "1" * 16 + "abcdef é": "[SECRET] é",
        ("f" * 16 + "\ufeffé ") * 100_000: "[SECRET]\ufeffé " * 100_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    input_df = documents(spark, enumerate(expected_by_input))
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected_by_input.values()
    )


@pytest.mark.parametrize("rules", [RULES, RULES[2:3]])
def test_empty_input_returns_no_rows(spark, rules):
    assert find_secrets(documents(spark, []), rules).collect() == []
