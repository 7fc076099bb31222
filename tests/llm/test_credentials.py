"""Tests for secret scanning and redaction. All keys, tokens and passwords are fake."""

import re
from operator import itemgetter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    summarize_spans,
    read_table_rows,
)
from tramlake.llm import queries
from tramlake.llm.credential_patterns import BASE_KINDS, find_candidates
from tramlake.llm.credentials import redact_live_secrets, scan_secrets

GENERATED_SECRET = "q7Zx2LpV9tRb4NkW8sYc3HdM6fJg"
OTHER_GENERATED_SECRET = "Tm5Qa8Xe1Ru4Ko7Wi2Ps9Dz3Lb6V"


def reference_secret_spans(text):
    text = text or ""
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(assign_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    return spans + [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=: '\"é",
                "Token",
                "toKen",
                "API_key",
                "abc",
                "0123456789ab",
                "AKIA",
                "Q7" * 4,
            ]
        )
    )
)
def test_base_candidates_match_reference_patterns(fragments):
    text = "".join(fragments)
    base_spans = [
        candidate[:3]
        for candidate in find_candidates(text)
        if candidate.kind in BASE_KINDS
    ]
    assert base_spans == sorted(
        reference_secret_spans(text),
        key=lambda span: (span[0], BASE_KINDS.index(span[2])),
    )


def test_extended_patterns_detect_secrets_but_ignore_long_identifiers():
    text = f"ghp_{GENERATED_SECRET} db://app:v3ry-l0ng@host {OTHER_GENERATED_SECRET} AbstractSingletonProxyFactoryBean2"
    assert [candidate.kind for candidate in find_candidates(text)] == [
        "provider",
        "url_password",
        "random",
    ]


def test_example_verdict_requires_multiple_distinct_owners():
    example_text = f"token = tut0rial-key {GENERATED_SECRET}"
    live_text = f"🙂 password: s3cr3t-pw {OTHER_GENERATED_SECRET}"
    input_rows = [(example_text, f"repo{i}", f"owner{i % 4}") for i in range(12)]
    input_rows += [(live_text, f"repo{i % 15}", "owner0") for i in range(40)]
    input_rows += [
        (live_text, None, None),
        ("api_key=your_key_here", "repo0", "owner1"),
    ]
    texts, repositories, owners = zip(*input_rows)
    scanned_df = scan_secrets(
        documents(texts, repo=repositories, who=owners, secrets=owners), "repo", "who"
    )

    summarize = itemgetter("kind", "repositories", "owners", "verdict")
    assert {
        row["text"]: list(map(summarize, row["secrets"])) for row in records(scanned_df)
    } == {
        example_text: [("assign", 12, 4, "example")],
        live_text: [("assign", 15, 1, "live"), ("random", 15, 1, "live")],
        "api_key=your_key_here": [("assign", 1, 1, "placeholder")],
    }
    expected_texts = [
        text.replace(live_text, "🙂 password: [REDACTED] [REDACTED]") for text in texts
    ]
    assert rows(redact_live_secrets(scanned_df), "doc_id", "text") == list(
        enumerate(expected_texts)
    )


def test_reports_findings_per_row_for_edge_case_texts_and_ids():
    texts = [
        *EDGE_CASE_TEXTS,
        "passwd=abc123xy",
        "passwd=abc123xy",
        "nothing",
        "secret: 9f8e7d6c",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None]
    scanned_df = scan_secrets(
        documents(texts, ids, source=["a"] * len(ids)), "doc_id", "source"
    )
    counts = [
        (doc_id, len(findings))
        for doc_id, _, findings in rows(scanned_df, "doc_id", "text", "secrets")
    ]
    assert counts == [
        (None, 1),
        *[(doc_id, 0) for doc_id in range(len(EDGE_CASE_TEXTS))],
        (50, 0),
        (50, 1),
        (50, 1),
    ]


def test_redaction_plan_scans_clean_documents_only_once(capsys):
    scanned_df = scan_secrets(
        documents(["passwd=abc123xy", "nothing"], source=["a", "b"]), "doc_id", "source"
    )
    redact_live_secrets(scanned_df).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 2


def test_secrets_query_matches_reference_patterns(spark, sample_dir):
    docs = sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, *summarize_spans(reference_secret_spans(text), BASE_KINDS))
        for doc_id, text in docs
    ]
    assert [row[:5] for row in rows(queries.secrets(spark, sample_dir))] == expected
