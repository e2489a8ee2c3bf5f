"""Predefined jobs that run each operator on a full stored table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.columns import evaluate_once
from rosterlens.llm.decontamination import find_contamination
from rosterlens.llm.documents import repartition_corpus
from rosterlens.llm.learning import held_out, select_training_labels
from rosterlens.llm.packing import pack_sequences
from rosterlens.llm.pii import fit_on_corpus, detect_pii_spans
from rosterlens.llm.pii_patterns import PATTERN_KINDS
from rosterlens.llm.quality_classifier import fit_quality
from rosterlens.llm.quality_rules import evaluate_quality
from rosterlens.llm.simhash import find_near_duplicate_groups
from rosterlens.llm.token_counts import Vocabulary, count_tokens
from rosterlens.llm.token_files import read_token_files, write_token_files
from rosterlens.llm.tokenizer import TextEncoder, resolve_tokenizer_path
from rosterlens.llm.toxicity import fit_toxicity
from rosterlens.llm.warc import (
    archive_pages,
    extract_header_field,
    parse_page_id,
    read_archive,
)
from rosterlens.sources.tables import table_path
from rosterlens.storage.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def web_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return metadata for each record."""
    path = f"{output_dir or new_scratch_path(spark, 'output')}/web_archive"
    archive_pages(read_table(spark, data_dir, "pages"), path, date)
    return read_archive(spark, path).select(
        parse_page_id(extract_header_field("header", "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        extract_header_field("header", "WARC-Type").alias("record_type"),
        parse_page_id(extract_header_field("header", "WARC-Refers-To")).alias(
            "refers_to"
        ),
        F.length("record").cast("bigint").alias("record_bytes"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    encoder = TextEncoder(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=1
    )
    tokens_df = encoder.encode(read_table(spark, data_dir, "documents"))
    return pack_sequences(tokens_df, encoder.id_type, capacity=2048).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        fields = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(fields, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    spans_df = repartition_corpus(docs).select(
        "doc_id", evaluate_once(detect_pii_spans(fit_on_corpus(docs))).alias("found")
    )
    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and the results of the base rules and per-source outlier check."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, select_training_labels(labels, "toxic"))
    return _build_predictions(
        repartition_corpus(docs), model.score(), TOXICITY_THRESHOLD
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to encoded files, read them back and return per-document metadata."""
    path = f"{output_dir or new_scratch_path(spark, 'output')}/token_files"
    encoder = TextEncoder(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=2
    )
    write_token_files(read_table(spark, data_dir, "documents"), encoder, path)
    return read_token_files(spark, path).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    size_bucket = F.floor(F.log2("n_chars"))
    model = fit_quality(
        docs, select_training_labels(labels, "quality"), metadata=(size_bucket,)
    )
    return _build_predictions(
        repartition_corpus(docs, F.col("n_chars")), model.score(), QUALITY_THRESHOLD
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark and a matched-item summary."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = find_near_duplicate_groups(docs, shingle_words=3, radius=2)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
