"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic test data."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    summarize_spans,
    read_table_rows,
)
from tramlake.llm import queries
from tramlake.llm.pii import (
    WINDOW,
    select_disjoint_spans,
    find_personal_data,
    redact_personal_data,
    tag_texts,
)
from tramlake.llm.pii_patterns import (
    PII_SPANS_SCHEMA,
    PII_TYPES,
    Span,
    find_standard_spans_batch,
)
from tramlake.llm.pii_training import fit_tagger, generate_weak_labels
from tramlake.llm.sequence_tagger import Tagger, init_tagger

FRAGMENTS = [
    *"a_.@-+ ()é1",
    "255",
    "256",
    "0001",
    "1.2.3",
    "b.c",
    "4111111111111111",
    "555 0100",
]
NONSTANDARD_PII = [
    ("email", "kari [at] senval [dot] com"),
    ("email", "tumo(at)joik(dot)net"),
    ("ip", "192[.]0[.]2[.]17"),
    ("card", "4111.1111.1111.1111"),
    ("phone", "(202) 555-0143"),
    ("phone", "202-555-0188"),
]


def is_luhn_valid(digits):
    return (
        sum(
            digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


@pytest.fixture(scope="module")
def tagger():
    pii_snippets = [
        "",
        "",
        "mail ri.ka@example.org now ",
        "call +1 (202) 555-0100 or ",
        "host 198.51.100.7 ",
    ]
    docs = documents(
        f"{generate_text(seed, 20)} {pii_snippets[seed % 5]}{generate_text(-seed, 20)}"
        for seed in range(1500)
    )
    return fit_tagger(generate_weak_labels(docs))


def small_tagger():
    rng = np.random.default_rng(0)
    params = [
        param + rng.normal(0, 0.7, param.shape)
        for param in init_tagger(4, 3, 2, 3, rng)
    ]
    return Tagger(*params), rng.integers(0, 4, (4, 40)), rng.integers(0, 3, (4, 40))


def path_scores(tagger, symbols):
    emissions = tagger.emissions(symbols)
    paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
    transition_scores = tagger.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    return (
        paths,
        emissions[np.arange(len(symbols)), paths].sum(axis=1)
        + transition_scores[:, None],
    )


@pytest.mark.parametrize("outside_bias", [-2, 0, 1, 9])
def test_decode_returns_highest_scoring_path(outside_bias):
    tagger, symbols, _ = small_tagger()
    tagger.tag_bias[0] = outside_bias
    paths, scores = path_scores(tagger, symbols)
    assert (
        tagger.decode(tagger.emissions(symbols)).T == paths[scores.argmax(axis=0)]
    ).all()


def test_gradients_match_finite_differences():
    tagger, symbols, tags = small_tagger()

    def compute_loss():
        _, scores = path_scores(tagger, symbols)
        true_path = np.ravel_multi_index(tags, [3] * len(tags))
        return (
            np.log(np.exp(scores).sum(axis=0))
            - scores[true_path, np.arange(tags.shape[1])]
        ).sum()

    for param, gradient in zip(tagger, tagger.gradients(symbols, tags)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )
            param[index] -= 1e-7


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_standard_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert sorted(find_standard_spans_batch(pa.array([text]))[0]) == sorted(
        reference_pii_spans(text)
    )


def test_long_near_matches_are_scanned_in_linear_time():
    text = " ".join(
        ["a" * 500_000, "1" * 500_000, "0" * 9000 + ".1.1.1", "x@example.org"]
    )
    assert [span.kind for span in find_standard_spans_batch(pa.array([text]))[0]] == [
        "ip",
        "email",
    ]


@pytest.mark.parametrize(("kind", "value"), NONSTANDARD_PII)
def test_tagger_detects_nonstandard_formats_across_window_boundaries(
    tagger, kind, value
):
    starts = range(WINDOW - 70, WINDOW + 10)
    texts = [
        f"{generate_text(('new', start), 80)[: start - 2]}a {value} {generate_text(start, 40).lower()}"
        for start in starts
    ]
    standard_spans, spans = tag_texts(tagger, pa.array(texts))
    assert not any(standard_spans)
    assert (
        np.mean(
            [
                detected == [(start, start + len(value), kind)]
                for start, detected in zip(starts, spans)
            ]
        )
        >= 0.9
    )


def test_tagger_learns_from_labelled_spans_and_ignores_incomplete_ones(spark):
    def make_example(seed):
        prefix = generate_text(seed, 6 + seed % 5)
        return f"{prefix} 020/555/0143 {generate_text(-seed, 8)}", [
            (len(prefix) + 1, len(prefix) + 13, "phone")
        ]

    incomplete = [(None, None), ("text", [None, (None, 3, "ip"), (0, 2, "name")])]
    train_df = spark.createDataFrame(
        [*map(make_example, range(100)), *incomplete],
        f"text string, spans {PII_SPANS_SCHEMA}",
    )
    texts, spans = zip(*map(make_example, range(100, 120)))
    assert tag_texts(fit_tagger(train_df, steps=150), pa.array(texts))[1] == list(spans)


def test_hard_negatives_are_not_tagged(tagger):
    hard_negatives = [
        "2024-01-15 10:30:00",
        "4111111111111112",
        "999.168.100.200",
        "1,234,567.89",
        "v1.2.3",
        "1736899200",
    ]
    assert not any(
        tag_texts(
            tagger,
            pa.array(
                [
                    f"{generate_text(1, 30)} {value} {generate_text(2, 3000)}"
                    for value in hard_negatives
                ]
            ),
        )[1]
    )


def test_disjoint_span_selection_maximizes_total_score():
    left = Span(0, 5, "ip")
    middle = Span(3, 8, "card")
    right = Span(5, 9, "phone")
    assert select_disjoint_spans({left: 2, middle: 3, right: 2}) == [left, right]
    assert select_disjoint_spans({left: 2, middle: 5, right: 2}) == [middle]


def test_redacts_regex_and_tagger_spans_and_preserves_edge_case_texts(tagger):
    texts = [*EDGE_CASE_TEXTS, *["🙂 ka a@example.org rimo (202) 555-0143 sen"] * 2]
    tagged_df = find_personal_data(
        documents(texts, personal_spans=range(len(texts))), tagger
    )
    expected = [*EDGE_CASE_TEXTS, *["🙂 ka [PERSONAL] rimo [PERSONAL] sen"] * 2]
    assert rows(redact_personal_data(tagged_df), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_query_reports_standard_spans_without_flagging_clean_documents(
    spark, sample_dir
):
    result = rows(queries.detect_personal_data(spark, sample_dir))
    docs = sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    assert [row[:-1] for row in result] == [
        (doc_id, *summarize_spans(reference_pii_spans(text), PII_TYPES))
        for doc_id, text in docs
    ]
    assert all(bool(row[-1]) == any(row[1:5]) for row in result)
