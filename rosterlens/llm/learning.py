"""Shared model training utilities: holdout split, bounded sampling and the sigmoid function."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.documents import repartition_corpus
from rosterlens.operators.ordering import get_latest_records
from rosterlens.storage.scratch import materialize

NUM_FOLDS = 5


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out for evaluation. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` using ``label_col``, excluding the ``held_out`` ids."""
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def sample_by_hash(df: DataFrame, hash_col: Column, target_rows: int) -> DataFrame:
    """Sample roughly ``target_rows`` rows with the lowest values of the 64-bit ``hash_col``.

    Smaller inputs are returned in full. A hash threshold is used because ``orderBy().limit()``
    alone would send that many rows from every partition to a single task.
    """
    fraction = min(1, target_rows / max(df.count(), 1))
    return df.filter(hash_col <= int(fraction * 2**64) - 2**63 - 1)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, *extra_cols: Column
) -> DataFrame:
    """Return ``(doc_id, text, *extra_cols, label)`` for up to ``max_rows`` ids, sampled by hash.

    Drops null ids and labels other than 0 and 1. Deduplicates by id, keeping the maximum label
    and the text that sorts last.
    """
    valid_labels = materialize(
        labels.selectExpr("BIGINT(doc_id) AS doc_id", "INT(label) AS label")
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.selectExpr("BIGINT(doc_id) AS doc_id").distinct(), "doc_id")
    )
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        sample_by_hash(valid_labels, id_hash, 2 * max_rows + 100)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    return get_latest_records(
        repartition_corpus(docs, *extra_cols).join(
            F.broadcast(sampled_labels), "doc_id"
        ),
        ["doc_id"],
        ["text"],
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
