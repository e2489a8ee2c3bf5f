"""Test the built-in queries on sample tables against Python references or held-out labels."""

import hashlib
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from rosterlens.llm import queries
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality_rules import reference_statistics
from tests.llm.test_simhash import reference_fingerprint, reference_components
from tests.support import to_multiset


def read_column_mapping(data_dir, table, key_column, value_column):
    columns = (
        pq.read_table(f"{data_dir}/{table}.parquet").sort_by(key_column).to_pydict()
    )
    return dict(zip(columns[key_column], columns[value_column]))


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_column_mapping(small_dir, "documents", "doc_id", "text")


def test_packed_sequences(spark, small_dir, texts, plain_ids):
    token_ids = {doc_id: plain_ids(text) for doc_id, text in texts.items()}
    chunks = queries.packed_sequences(spark, small_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    lengths = sequence_lengths(chunks)
    assert (
        sum(lengths) == sum(map(len, token_ids.values()))
        and 2032 <= lengths[1] <= lengths[-1] == 2048
    )


def test_token_files(spark, small_dir, texts, plain_ids):
    token_ids = [plain_ids(text, end_id=2) for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(crc32, token_ids),
    )
    assert to_multiset(queries.token_files(spark, small_dir)) == to_multiset(expected)


def test_token_counts(spark, small_dir, texts):
    counts = queries.token_counts(spark, small_dir).collect()
    assert sorted(row.doc_id for row in counts) == list(texts)
    assert all(row.n_words <= row.n_tokens <= len(texts[row.doc_id]) for row in counts)


def test_personal_data(spark, small_dir, texts):
    for row in queries.personal_data(spark, small_dir).collect():
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(serialized_spans) and row.spans.startswith(
            ",".join(serialized_spans)
        )
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)


def test_quality_outliers(spark, small_dir, texts):
    quality_labels = read_column_mapping(small_dir, "labels", "doc_id", "quality")
    for row in queries.quality_outliers(spark, small_dir).collect():
        expected_stats = reference_statistics(texts[row.doc_id])
        assert all(
            row[name] == expected_stats[name]
            for name in expected_stats.keys() & row.asDict()
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        if row.doc_id in quality_labels:
            assert row.kept == (quality_labels[row.doc_id] and not row.base_failed)


def test_benchmark_contamination(spark, small_dir, texts):
    benchmark_items = read_column_mapping(
        small_dir, "benchmark", "item_id", "text"
    ).items()
    expected = []
    for doc_id, text in texts.items():
        n_words, n_hit, item_ids, contaminated = reference_contamination(
            text, benchmark_items
        )
        expected.append(
            (doc_id, n_words, n_hit, len(item_ids), sha256(item_ids), contaminated)
        )
    assert to_multiset(
        queries.benchmark_contamination(spark, small_dir)
    ) == to_multiset(expected)


def test_near_duplicates(spark, small_dir, texts):
    components = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts.items()], 2
    )
    expected = (
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in components
    )
    assert to_multiset(queries.near_duplicates(spark, small_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_predicts_held_out_labels(spark, medium_dir, job, label, threshold):
    labels = read_column_mapping(medium_dir, "labels", "doc_id", label)
    rows = job(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) > 0.93 * len(is_correct)
