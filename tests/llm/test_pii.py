import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm.pii import find_spans, fit_on_corpus, detect_pii_spans, redact_pii
from rosterlens.llm.pii_examples import inject_synthetic_mentions
from rosterlens.llm.pii_patterns import find_pattern_spans
from rosterlens.llm.skip_chain import Field, Graph
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset

# All names, addresses, numbers and credentials in this file are synthetic test data.
TEXT_FRAGMENTS = [
    *"a_@.-+ ()0129é",
    "255",
    "256",
    "a@b.c",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 555 010",
]


def reference_spans(text):
    """Find PII spans using naive reference regexes."""

    def passes_luhn(digits):
        values = [int(digit) * (1 + n % 2) for n, digit in enumerate(reversed(digits))]
        return sum(value - 9 * (value > 9) for value in values) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def found_in(model, text):
    [spans] = find_spans(model, pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@pytest.fixture(scope="module")
def model(spark):
    return fit_on_corpus(
        documents(
            spark, EDGE_CASE_ROWS + [(n, generate_text(n, 100)) for n in range(300)]
        )
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_non_matching_input_avoids_excessive_backtracking():
    assert find_pattern_spans("7" * 300_000 + "@ " + "9" * 5000 + ".1.1.1") == []


@pytest.mark.parametrize(("skips", "tolerance"), [([], 1e-5), ([(0, 3)], 0.01)])
def test_belief_propagation_is_exact_on_chains_and_approximate_on_loops(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    field = Field(rng.normal(size=(3, 4)), np.array([-0.6, -0.9]))
    edges = [[(0, 1), (1, 2), (2, 3)], skips]
    exact = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        pairwise_scores = (
            field.pairwise[k]
            for k in (0, 1)
            for a, b in edges[k]
            if labels[a] != labels[b]
        )
        exact[labels, range(4)] += np.exp(
            field.unary[labels, range(4)].sum() + sum(pairwise_scores)
        )
    endpoints = [tuple(np.array(pairs, int).reshape(-1, 2).T) for pairs in edges]
    marginals = field.marginals(Graph(np.arange(4)[None], endpoints))
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions(model):
    trailing_text = f"{generate_text(1000, 2000)} and Kowalski was there, about Kowalskis {generate_text(1001, 50)}"
    assert found_in(model, trailing_text) == []
    names = [("name", name) for name in ("Irena Kowalski", "Kowalski", "Kowalskis")]
    assert found_in(model, f"é Dr. Irena Kowalski spoke. {trailing_text}") == names

    chain_only_weights = model.field.pairwise * [1, 1, 0, 0]
    chain_only_model = model._replace(
        field=Field(model.field.unary, chain_only_weights)
    )
    assert (
        found_in(chain_only_model, f"é Dr. Irena Kowalski spoke. {trailing_text}")
        == names[:1]
    )


def test_span_precision_and_recall_on_held_out_texts(model):
    examples = [
        inject_synthetic_mentions(generate_text(n, 100), n) for n in range(5000, 5300)
    ]
    predictions = find_spans(model, pa.array([text for text, _ in examples]))
    true_positives = sum(
        len(set(predicted) & set(spans))
        for predicted, (_, spans) in zip(predictions, examples)
    )
    assert true_positives / sum(map(len, predictions)) > 0.85
    assert true_positives / sum(len(spans) for _, spans in examples) > 0.85


def test_redaction_replaces_spans_and_preserves_clean_texts(spark, model):
    pii_text = "😀 jo@example.com, +4111 1111 1111 116 at 10.0.0.1 password=9f8d3be313175c3ae3 ok"
    docs_df = documents(spark, [(1, pii_text), *EDGE_CASE_ROWS])
    redacted_text = "😀 [EMAIL], [PHONE] at [IP] password=[SECRET] ok"
    assert to_multiset(docs_df.select("doc_id", redact_pii(model))) == to_multiset(
        [(1, redacted_text), *EDGE_CASE_ROWS]
    )

    spans_by_doc = dict(docs_df.select("doc_id", detect_pii_spans(model)).collect())
    assert [span.kind for span in spans_by_doc.pop(1)] == [
        "email",
        "ip",
        "card",
        "phone",
        "secret",
    ]
    assert all(spans == [] for spans in spans_by_doc.values())


def test_fitting_on_empty_corpus_returns_usable_model(spark):
    empty_df = documents(spark, [])
    model = fit_on_corpus(empty_df, training_texts=300)
    assert found_in(model, "signed by Irena Kowalski today") == [
        ("name", "Irena Kowalski")
    ]
    assert empty_df.select(redact_pii(model)).collect() == []
