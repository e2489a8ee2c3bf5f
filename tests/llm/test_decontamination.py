import random
import re

import pytest

from rosterlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_occurrences,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, uses_python
from tests.support import to_multiset

BENCHMARK_ITEMS = [
    (2, generate_text("item", 30)),
    (10, generate_text("item", 14)),
    (10, generate_text("item", 14)),
    (3, "Two, words!"),
    (4, "ONE"),
    (5, "Été indien"),
    (6, "... !"),
    (7, None),
    (None, generate_text("nameless item", 12)),
    (8, "la " * 12),
    (9, generate_text("two texts", 10)),
]
ROWS = EDGE_CASE_ROWS + [
    (1, f"{generate_text(1, 20)} {generate_text('item', 30)} {generate_text(2, 20)}"),
    (2, generate_text("item", 9)),
    (3, generate_text("item", 10).replace(" ", "_-\n")),
    (4, "été INDIEN"),
    (5, "Été INDIEN; one two-words one"),
    (6, "la " * 9 + "no " + "LA " * 25),
    (7, generate_text("nameless item", 11)),
    (None, generate_text("item", 12)),
]


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination(text, items, window_words=10):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(len(item), window_words)
        ngrams = {tuple(item[n : n + size]) for n in range(len(item) - size + 1)} - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


def benchmark(spark, items):
    df = spark.createDataFrame(items, "item_id bigint, text string")
    return df.selectExpr("*", "1 AS words", "2 AS phrase", "3 AS doc_id")


@pytest.mark.parametrize("search", [{}, {"shingle_words": 3, "block_bytes": 8000}])
def test_contamination_matches_brute_force_search(spark, search):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), **search
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *reference_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in ROWS
    )
    assert not uses_python(result_df)


def test_prefix_filter_keeps_all_partial_containment_matches(spark):
    rng = random.Random(3)
    items, rows = (
        [(n, " ".join(rng.choices("abc", [5, 2, 1], k=length))) for n in range(6)]
        for length in (9, 40)
    )
    expected = {
        (doc_id, str(item_id), start, start + 8)
        for doc_id, text in rows
        for item_id, item in items
        for item_start in range(2)
        for start in range(33)
        if sum(
            text.split()[start + n :][:2] == item.split()[item_start + n :][:2]
            for n in range(7)
        )
        >= 5
    }
    result_df = find_occurrences(
        documents(spark, rows), benchmark(spark, items), 8, containment=0.7
    )
    assert expected and to_multiset(result_df) == to_multiset(expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(spark, ROWS)
    clean_rows = [
        row
        for row in docs_df.collect()
        if not reference_contamination(row.text, BENCHMARK_ITEMS)[-1]
    ]
    assert to_multiset(
        drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    ) == to_multiset(clean_rows)


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    unmatched_df = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert to_multiset(unmatched_df) == to_multiset([(1, 2, 0, [], False)])
