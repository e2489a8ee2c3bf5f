"""Text quality classifier based on a second-order factorisation machine (Rendle, 2010).

Features are hashed words, structural text statistics and hashed metadata. Each feature has a linear
weight and a latent vector, and pairwise interactions are dot products of the latent vectors. The
sum over all pairs equals half the difference between the squared sum and the sum of squares, so
scoring is linear in the number of features.
"""

import math
import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import (
    buffers,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from rosterlens.llm.learning import sample_labelled_docs, sigmoid
from rosterlens.llm.words import (
    WHITE_SPACE,
    character_mask,
    ascii_lower,
    classify_bytes,
    find_words,
    hash_words,
)
from rosterlens.storage.scratch import materialize

# Character classes whose frequencies are used as features. Other bytes are letters or non-ASCII.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>=_~^@",
    "|\t",
    "\n",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
_ROWS_PER_SHARD = 2048
_ROWS_PER_STEP = 32
_STEPS_PER_PASS = 128
_LEARNING_RATES = 0.5, 0.05
_DECAY = 1e-3


class _Features(NamedTuple):
    """Sparse feature matrix in CSR format: row i spans ``bounds[i]`` to ``bounds[i + 1]``."""

    numbers: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "_Features":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return _Features(
            self.numbers[indices], self.values[indices], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted model. Row 0 of ``parameters`` holds linear weights; the rest hold latent factors."""

    parameters: np.ndarray
    metadata: tuple[Column, ...]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or empty texts are scored on metadata only."""
        predict = partial(_predict_scores, self.parameters)
        return apply_text_udf(predict, "double", text, _hash_metadata(self.metadata))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: tuple[Column, ...] = (),
    rank: int = 4,
    buckets: int = 1 << 16,
    passes: int = 3,
    max_training_rows: int = 16_384,
) -> QualityModel:
    """Train a quality model on at most ``max_training_rows`` of the ``(doc_id, label)`` rows.

    Each ``metadata`` expression over ``docs`` is a categorical feature, with null as its own
    category. Executors train on shards of the sample and their models are averaged after every pass
    (McDonald, Hall and Mann, 2010). If there are no labels, every text scores about 0.5.
    """
    sample_df = sample_labelled_docs(
        docs, labels, max_training_rows, _hash_metadata(metadata).alias("metadata")
    )
    feature_schema = "numbers array<int>, values array<float>"
    features = apply_text_udf(
        partial(_extract_feature_lists, buckets), feature_schema, "text", "metadata"
    )
    training_df = materialize(
        sample_df.select("doc_id", "label", features.alias("features"))
    )
    n_shards = math.ceil(training_df.count() / _ROWS_PER_SHARD)

    parameters = np.random.default_rng(0).normal(
        0, 0.01, (1 + rank, _NUM_STATISTICS + buckets)
    )
    parameters = parameters.astype(np.float32)
    parameters[0] = 0
    sharded_df = training_df.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    )
    for seed in range(passes if n_shards else 0):
        parameters = _train_and_average(sharded_df, parameters, seed)
    return QualityModel(parameters, tuple(metadata))


def _hash_metadata(metadata: tuple[Column, ...]) -> Column:
    hashes = (F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata))
    return F.array(*hashes).cast("array<bigint>")


def _extract_features(buckets: int, texts: pa.Array, metadata: pa.Array) -> _Features:
    data, offsets = buffers(texts)
    starts, ends = find_words(~character_mask(data, WHITE_SPACE), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    hashes = hash_words(ascii_lower(data), starts, ends)
    n_words = np.maximum(np.diff(word_offsets), 1)

    n_features = _NUM_STATISTICS + buckets
    row_starts = np.arange(len(texts) + 1) * n_features

    def to_flat_indices(rows: np.ndarray, feature_hashes: np.ndarray) -> np.ndarray:
        return (
            rows * n_features
            + _NUM_STATISTICS
            + ((feature_hashes >> 32) * buckets >> 32).view(np.int64)
        )

    word_indices, term_counts = np.unique(
        to_flat_indices(offsets_to_segment_ids(word_offsets), hashes),
        return_counts=True,
    )
    n_distinct = np.diff(np.searchsorted(word_indices, row_starts))
    categories = metadata.flatten().to_numpy().view(np.uint64).reshape(len(texts), -1)
    statistics = _compute_statistics(data, offsets, hashes, word_offsets, n_distinct)
    indices = np.concatenate(
        [
            word_indices,
            to_flat_indices(np.arange(len(texts))[:, None], categories).ravel(),
            (row_starts[:-1, None] + np.arange(_NUM_STATISTICS)).ravel(),
        ]
    )
    word_values = np.sqrt(term_counts / np.repeat(n_words, n_distinct))
    values = np.concatenate(
        [word_values, np.full(categories.size, 0.3), statistics.ravel()]
    )
    order = np.argsort(indices, kind="stable")
    indices = indices[order]
    return _Features(
        indices % n_features,
        values[order].astype(np.float32),
        indices.searchsorted(row_starts),
    )


def _compute_statistics(
    data: np.ndarray,
    offsets: np.ndarray,
    hashes: np.ndarray,
    word_offsets: np.ndarray,
    n_distinct: np.ndarray,
) -> np.ndarray:
    """Return a bias term and structural features for each text, normalised to about unit scale."""
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(word_offsets), 1)
    classes = classify_bytes(
        data, {chars: class_id for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)}
    )
    positions = np.flatnonzero(classes)
    class_masks = (
        classes[positions] == np.arange(1, len(_CHARACTER_CLASSES) + 1)[:, None]
    )
    class_ratios = segment_sums(class_masks, positions.searchsorted(offsets)) / (
        n_bytes + 50
    )

    prev_hashes = np.roll(hashes, 1)
    prev_hashes[word_offsets[word_offsets < len(hashes)]] = 0
    bigrams = np.sort(
        offsets_to_segment_ids(word_offsets) << 40
        | ((hashes * 3 + prev_hashes) >> 24).view(np.int64)
    )
    n_dup_bigrams = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 40, minlength=len(n_words)
    )
    return np.column_stack(
        [
            np.ones(len(n_words)),
            np.log(n_words) / 4 - 1,
            np.clip(2 * np.log((n_bytes + 60) / (n_words + 10) / 6), -2, 2),
            2 * n_distinct / n_words - 1,
            3 * segment_sums(hashes == prev_hashes, word_offsets) / (n_words + 10),
            3 * n_dup_bigrams / (n_words + 10),
            *(3 * np.sqrt(class_ratios)),
        ]
    )


def _compute_margins(
    parameters: np.ndarray, features: _Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's log odds, plus the per-factor terms and sums needed for the gradient."""
    terms = parameters.take(features.numbers, axis=1) * features.values
    sums = segment_sums(terms, features.bounds, np.float64)
    sum_of_squares = segment_sums(
        np.square(terms[1:]).sum(axis=0), features.bounds, np.float64
    )
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2, terms, sums


def _predict_scores(
    parameters: np.ndarray, texts: pa.Array, metadata: pa.Array
) -> pa.Array:
    features = _extract_features(parameters.shape[1] - _NUM_STATISTICS, texts, metadata)
    margins, _, _ = _compute_margins(parameters, features)
    return pa.array(sigmoid(margins))


def _extract_feature_lists(
    buckets: int, texts: pa.Array, metadata: pa.Array
) -> pa.StructArray:
    indices, values, offsets = _extract_features(buckets, texts, metadata)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, array)
        for array in (indices.astype(np.int32), values)
    )
    return pa.StructArray.from_arrays(list(list_arrays), ["numbers", "values"])


def _train_and_average(
    sharded_df: DataFrame, parameters: np.ndarray, seed: int
) -> np.ndarray:
    def train(shard: pa.Table) -> pa.Table:
        model = _train_shard(parameters, seed, shard)
        return pa.table({"shard": shard["shard"][:1], "model": [model.tobytes()]})

    model_rows = (
        sharded_df.groupBy("shard")
        .applyInArrow(train, "shard bigint, model binary")
        .collect()
    )
    models = [np.frombuffer(model, np.float32) for _, model in sorted(model_rows)]
    return np.mean(models, axis=0).reshape(parameters.shape)


def _train_shard(parameters: np.ndarray, seed: int, shard: pa.Table) -> np.ndarray:
    """Train on one shard using mini-batch AdaGrad with logistic loss."""
    shard = shard.sort_by("doc_id")
    indices, values = shard["features"].combine_chunks().flatten()
    offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
    examples = _Features(
        indices.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    labels = shard["label"].to_numpy()

    parameters, squared_gradients = parameters.copy(), np.ones_like(parameters)
    learning_rates = np.repeat(np.float32(_LEARNING_RATES), [1, len(parameters) - 1])[
        :, None
    ]
    shuffled_indices = np.random.default_rng(seed).permutation(len(labels))
    for batch_indices in np.resize(shuffled_indices, (_STEPS_PER_PASS, _ROWS_PER_STEP)):
        batch = examples.take(batch_indices)
        margins, terms, sums = _compute_margins(parameters, batch)
        row_ids = offsets_to_segment_ids(batch.bounds)
        term_gradients = sums[:, row_ids] - terms
        term_gradients[0] = 1
        term_gradients *= (sigmoid(margins) - labels[batch_indices])[
            row_ids
        ] * batch.values
        gradient = _DECAY * parameters
        for factor_gradient, term_gradient in zip(gradient, term_gradients):
            factor_gradient += np.bincount(
                batch.numbers, term_gradient, len(factor_gradient)
            )
        squared_gradients += np.square(gradient)
        parameters -= learning_rates * gradient / np.sqrt(squared_gradients)
    return parameters
