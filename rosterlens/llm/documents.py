"""Document column helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import ColumnOrName, as_column
from rosterlens.session import repartition_if_few_files


def to_valid_utf8(text: ColumnOrName = "text") -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def repartition_corpus(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, repartitioning if needed to use all cores."""
    return repartition_if_few_files(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
        )
    )


def document_key() -> Column:
    """Build the composite ``document`` key from ``doc_id`` and a hash of the text.

    The hash distinguishes rows with different texts even when their IDs are null or duplicated.
    """
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash).alias(
        "document"
    )
