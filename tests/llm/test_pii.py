"""All names, addresses, numbers and passwords in these tests are synthetic."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.crf import Beliefs, Graph, Potentials
from hazecast.llm.pii import (
    find_spans,
    fit_tagger,
    detect_pii_spans,
    redact,
    fit_synthetic_tagger,
)
from hazecast.llm.pii_examples import generate_annotated_examples
from hazecast.llm.pii_patterns import find_pattern_spans
from hazecast.session import create_small_df
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, sort_rows

FRAGMENTS = [
    *"@.-+ ()aé_07\n",
    "255",
    "256",
    "0001",
    "x.y",
    "4111 1111",
    "11111111",
    "1.2",
    "@b.c",
]


@pytest.fixture(scope="module")
def tagger():
    return fit_synthetic_tagger()


def find_reference_spans(text):
    def reversed_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def is_valid_card(match):
        luhn_terms = [
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed_digits(match))
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(reversed_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii(text, tagger):
    return [
        (kind, text[start:end])
        for kind, start, end in find_spans(pa.array([text]), tagger)[0]
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_implementation(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_pattern_matching_avoids_quadratic_time_on_long_inputs():
    long_inputs = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "+1" + "(" * 300_000,
        "a@b" + ".c" * 99_999,
    ]
    assert [kind for kind, _, _ in find_pattern_spans(" ".join(long_inputs))] == [
        "email"
    ]


def test_name_tag_propagates_to_distant_mentions_in_same_document(tagger):
    body = f"{prose(3000, 1)}. Then Özdemir called, and we told Maria about Denver."
    assert detect_pii(body, tagger) == []
    names = ["Maria Özdemir", "Özdemir", "Maria"]
    assert detect_pii(f"Dear Maria Özdemir,\n{body}", tagger) == [
        ("name", name) for name in names
    ]
    assert find_spans(pa.array(["Dear Maria Özdemir,", body]), tagger)[1] == []


def test_tagger_adds_spans_and_preserves_pattern_spans(tagger):
    text = "🙂 She lives at 12 Maple Street.\npassword=hunter22 or a.1@b.org\nPassword: 10.0.0.1"
    assert detect_pii(text, tagger) == [
        ("email", "a.1@b.org"),
        ("ip", "10.0.0.1"),
        ("address", "12 Maple Street"),
        ("secret", "hunter22"),
    ]


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    texts, spans = generate_annotated_examples(300, seed=1)
    expected, predicted = (
        {
            (row, *span)
            for row, doc_spans in enumerate(spans_by_doc)
            for span in doc_spans
        }
        for spans_by_doc in (spans, tagger.tag(pa.array(texts)))
    )
    assert len(expected & predicted) >= 0.97 * len(predicted) and len(
        expected & predicted
    ) >= 0.85 * len(expected)


def test_fit_tagger_learns_from_annotated_rows(spark):
    names = [prose(1, seed).capitalize() + "x" for seed in range(80)]
    rows = [
        (
            f"skipper {name} left {town}",
            [{"kind": "name", "start": 8, "end": 8 + len(name)}],
        )
        for name, town in zip(names[:40], names[40:])
    ]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    custom_tagger = fit_tagger(
        create_small_df(spark, [*rows, (None, None), ("", None)], schema)
    )
    assert detect_pii("our skipper Quill left Oslo", custom_tagger) == [
        ("name", "Quill")
    ]


def test_redacts_pii_and_leaves_edge_case_rows_unchanged(spark, tagger):
    pii_row = (
        1,
        "Dear Ana Ruiz,\ncall +1 (555) 010-9999 or 4111111111111111@1.2.3.4 é",
    )
    docs = make_documents_df(spark, [*make_edge_case_rows(), pii_row])
    redacted = redact(docs, tagger)
    assert redacted.columns == docs.columns
    expected = [*make_edge_case_rows(), (1, "Dear [NAME],\ncall [PHONE] or [EMAIL] é")]
    assert sort_rows(redacted.select("doc_id", "text").collect()) == sort_rows(expected)
    spans = docs.select(detect_pii_spans(docs, tagger)).collect()
    kinds = [span.kind for [doc_spans] in spans for span in doc_spans]
    assert kinds == ["email", "ip", "card", "phone", "name"]
    assert redact(make_documents_df(spark, []), tagger).collect() == []


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    edges = [np.array([[0, 1, 2, 3], [1, 2, 3, 4]]), np.array([[0], [4]])]
    potentials = Potentials(rng.standard_normal((3, 6)), rng.normal(0, 0.6, (2, 3, 3)))
    exact = np.zeros((3, 5))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        score = potentials.unary[labels, np.arange(5)].sum()
        for pairwise, (src, dst) in zip(potentials.pairwise, edges):
            score += pairwise[labels[src], labels[dst]].sum()
        exact[labels, np.arange(5)] += np.exp(score)
    beliefs = Beliefs(Graph(np.arange(5)[None], edges), potentials)
    np.testing.assert_allclose(beliefs.of_nodes(), exact / exact.sum(axis=0), atol=0.01)
