"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.decontamination import drop_contaminated
from rosterlens.llm.learning import select_training_labels
from rosterlens.llm.packing import pack_sequences
from rosterlens.llm.pii import fit_on_corpus, redact_pii
from rosterlens.llm.queries import BYTE_TOKENIZER, TOXICITY_THRESHOLD, read_table
from rosterlens.llm.simhash import drop_near_duplicates
from rosterlens.llm.tokenizer import TextEncoder, resolve_tokenizer_path
from rosterlens.llm.toxicity import fit_toxicity
from rosterlens.session import repartition_if_few_files
from rosterlens.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on ``labels``. Null and empty texts have no hits."""
    model = fit_toxicity(
        docs, select_training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    )
    return repartition_if_few_files(docs).filter(model.score() < TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the lowest ID. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    redacted_df = repartition_if_few_files(docs).withColumn(
        "text", redact_pii(fit_on_corpus(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning segments with their IDs.

    An empty text yields only the end-of-text token.
    """
    encoder = TextEncoder(resolve_tokenizer_path(BYTE_TOKENIZER), end_id=1)
    return pack_sequences(encoder.encode(docs), encoder.id_type, capacity=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
