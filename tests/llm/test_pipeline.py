from collections import Counter

import pytest

import corpus_pipeline
from rosterlens.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

# The insult, email address and benchmark item are synthetic test data.
BENCHMARK_ITEM = generate_text("item", 25)
TOXIC_ROWS = [
    (n, f"{generate_text(n, 20)} grobnik {generate_text(-n, 20)} grobnik")
    for n in range(100, 130)
]
DUPLICATE_ROWS = [
    (200, generate_text("copied", 3000)),
    (201, generate_text("copied", 3000)),
    (202, generate_text("copied", 3001)),
]
ROWS = [
    *((n, generate_text(n, 90)) for n in range(100)),
    *TOXIC_ROWS,
    *DUPLICATE_ROWS,
    (300, f"{generate_text(300, 50)} {BENCHMARK_ITEM}"),
    (400, "write to jo@mail.example.com soon"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(n, int(n >= 100)) for n in range(125)]
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, BENCHMARK_ITEM)], ["item_id", "text"])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_expected_rows(spark, data_dir, plain_ids):
    docs_df = documents(spark, ROWS)
    columns, dropped_ids = docs_df.columns, {}
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        ids_before = Counter(row.doc_id for row in docs_df.collect())
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        dropped_ids[name] = sorted(
            (ids_before - Counter(row.doc_id for row in docs_df.collect())).elements()
        )

    assert dropped_ids == {
        "toxicity": [n for n, _ in TOXIC_ROWS],
        "near_duplicates": [201, 202, 901, 902, 908],
        "decontamination": [300],
        "personal_data": [],
    }
    cleaned_rows = docs_df.collect()
    modified_rows = [
        (row.text, row.n_chars)
        for row in cleaned_rows
        if (row.doc_id, row.text) not in ROWS
    ]
    assert modified_rows == [("write to [EMAIL] soon", 21)]
    packed_token_count = sum(
        chunk.length for chunk in packing_stage(spark, docs_df, data_dir).collect()
    )
    assert packed_token_count == sum(len(plain_ids(row.text)) for row in cleaned_rows)


def test_pipeline_handles_empty_corpus(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
