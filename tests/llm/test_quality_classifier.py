import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterlens.llm.learning import sample_labelled_docs, select_training_labels
from rosterlens.llm.quality_classifier import (
    _extract_features,
    _compute_margins,
    fit_quality,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_labels_df, generate_text
from tests.support import to_multiset


def held_out_accuracy(spark, docs_df, labels, **options):
    train_labels_df = select_training_labels(
        make_labels_df(spark, list(enumerate(labels))), "label"
    )
    scored_rows = docs_df.select(
        "doc_id", fit_quality(docs_df, train_labels_df, **options).score()
    ).collect()
    held_out_rows = [
        (doc_id, score)
        for doc_id, score in scored_rows
        if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    assert train_labels_df.count() + len(held_out_rows) == len(labels)
    return np.mean(
        [(score >= 0.5) == labels[doc_id] for doc_id, score in held_out_rows]
    )


def test_margins_match_explicit_pairwise_interactions():
    features = _extract_features(
        64,
        pa.array([generate_text(1, 30), "", generate_text(2, 5)]),
        pa.array([[1], [2], [-3]]),
    )
    parameters = np.random.default_rng(1).normal(size=(4, features.numbers.max() + 1))
    for row_index, margin in enumerate(_compute_margins(parameters, features)[0]):
        feature_indices, values, _ = features.take(np.array([row_index]))
        terms = parameters[:, feature_indices] * values
        pairwise_sum = sum(a @ b for a, b in combinations(terms[1:].T, 2))
        assert margin == pytest.approx(terms[0].sum() + pairwise_sum)


def test_separates_low_quality_text_from_prose(spark):
    # Synthetic low-quality text: all caps, symbols, repeated words and spam keywords.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: " ".join(word for word in text.split()[:30] for _ in range(4)),
        lambda text: f"casino bonus {text} casino jackpot bonus casino",
    ]
    labels = [int(n % 3 > 0) for n in range(900)]
    texts = [generate_text(n, 40 + n % 90) for n in range(900)]
    rows = [
        (n, text if labels[n] else corruptions[n % 4](text))
        for n, text in enumerate(texts)
    ]
    assert held_out_accuracy(spark, documents(spark, rows), labels) > 0.97


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    rows = [(n, ["recipe", "poem"][n % 2]) for n in range(400)]
    docs_df = documents(
        spark, rows, site=[["kitchen", None][n // 2 % 2] for n in range(400)]
    )
    labels = [int(n % 2 == n // 2 % 2) for n in range(400)]
    assert (
        held_out_accuracy(spark, docs_df, labels, metadata=(F.col("site"),), passes=6)
        == 1
    )


def test_edge_case_training_and_scoring_are_independent_of_partitioning(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(900, 910)])
    scores, repartitioned_scores = (
        to_multiset(df.select("doc_id", fit_quality(df, labels_df, passes=1).score()))
        for df in (docs_df, docs_df.repartition(3))
    )
    assert scores == repartitioned_scores and scores.total() == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)


def test_score_is_near_half_without_labels(spark):
    model = fit_quality(documents(spark, []), make_labels_df(spark, []))
    [[score]] = documents(spark, [(1, "any text")]).select(model.score()).collect()
    assert score == pytest.approx(0.5, abs=0.02)


def test_sample_is_bounded_and_deduplicated_by_doc_id(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (None, "f")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (99, 1)]
    )
    assert to_multiset(sample_labelled_docs(docs_df, labels_df, 2)) == to_multiset(
        [(1, "b", 1), (2, "c", 0)]
    )
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1
