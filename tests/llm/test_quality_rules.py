import random
import re
from collections import Counter

import numpy as np
import pytest

from rosterlens.llm.mcd import chi_square_quantile, with_robust_distances
from rosterlens.llm.quality_rules import evaluate_quality
from rosterlens.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, uses_python
from tests.support import to_multiset

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_text_statistics_match_reference(spark):
    rng = random.Random(2)
    parts = ["a ", "b ", "ab ", "A", "\n", "\r\n", "|", "😀", "\x85", "\t"]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(parts, k=n % 40))) for n in range(400)
    ]
    expected = to_multiset(
        (doc_id, *reference_statistics(text).values()) for doc_id, text in rows
    )
    assert (
        to_multiset(compute_text_statistics(documents(spark, rows), "doc_id"))
        == expected
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


@pytest.mark.parametrize("options", [{}, {"max_broadcast_groups": 0, "max_steps": 3}])
def test_robust_distances_resist_outlier_masking(spark, options):
    rng = np.random.default_rng(4)
    rows, expected = [], []
    for group_name, slope in (("rising", 0.9), (None, -0.9)):
        inliers = rng.multivariate_normal([5, 5], [[1, slope], [slope, 1]], 800)
        # The outliers make up 20% of the group and are not extreme on either axis alone.
        points = np.vstack(
            [inliers, rng.normal([7, 5 - 2 * np.sign(slope)], 0.4, (200, 2))]
        )
        centred = points - inliers.mean(axis=0)
        expected += list(
            (centred @ np.linalg.inv(np.cov(inliers.T)) * centred).sum(axis=1)
        )
        rows += [
            ([group_name, "rare" if n < 5 else "usual"], p)
            for n, p in enumerate(points.tolist())
        ]
    rows += [rows[-1]] * 3000
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    df = spark.createDataFrame(
        indexed_rows, "n int, path array<string>, vector array<double>"
    )

    actual = (
        with_robust_distances(df, [0.01, 0.01], **options)
        .orderBy("n")
        .limit(2000)
        .collect()
    )
    assert [row.distance for row in actual] == pytest.approx(
        expected, rel=0.25, abs=0.3
    )


def test_quality_is_evaluated_per_language_and_source(spark):
    def format_as_table(text):
        return text.replace(" ", "||| ")

    rows = [(n, generate_text(n, 80 + n)) for n in range(150)]
    rows += [
        (500, format_as_table(generate_text(500, 200))),
        (501, generate_text(501, 200).upper()),
    ]
    rows += [(502, generate_text(502, 49)), (503, "buy it now " * 30), *EDGE_CASE_ROWS]
    tabular_rows = [(n, format_as_table(generate_text(n, n))) for n in range(150, 300)]
    sources = ["news"] * len(rows) + [None] * len(tabular_rows)
    result_df = evaluate_quality(documents(spark, rows + tabular_rows, source=sources))

    result_rows = result_df.collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        n for n, _ in rows + tabular_rows
    )
    assert {row.doc_id for row in result_rows if row.base_failed} == {
        502,
        503,
        *range(900, 907),
    }
    outlier_ids = {
        row.doc_id for row in result_rows if not row.kept and not row.base_failed
    }
    assert outlier_ids == {500, 501}
    assert not uses_python(result_df)


def test_keeps_documents_when_sample_is_too_small_for_estimate(spark):
    [row] = evaluate_quality(documents(spark, [(1, generate_text(1, 50))])).collect()
    assert row.kept and row.distance is None
    assert evaluate_quality(documents(spark, [])).collect() == []
