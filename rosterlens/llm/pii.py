"""Detect and redact PII using regex patterns, then a skip-chain CRF for names and secrets.

Skip edges propagate evidence between distant mentions, so a name identified once is detected
throughout the text. Each text is labelled within its partition, without a shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import ColumnOrName, as_column
from rosterlens.llm.batches import buffers, apply_text_udf, segment_sums
from rosterlens.llm.documents import to_valid_utf8
from rosterlens.llm.learning import sample_by_hash
from rosterlens.llm.pii_examples import inject_synthetic_mentions
from rosterlens.llm.pii_graph import (
    CUE_FEATURE_OFFSET,
    CandidateGraph,
    build_candidate_graph,
)
from rosterlens.llm.pii_patterns import (
    PATTERN_KINDS,
    TRIGGER_CHARS,
    Span,
    find_pattern_spans,
)
from rosterlens.llm.skip_chain import Field
from rosterlens.llm.words import character_mask

_LABELS = (None, "name", "secret")
KINDS = (*PATTERN_KINDS, *_LABELS[1:])

Example = tuple[str, Sequence[Span]]

_TEXTS_PER_STEP = 50
_MIN_CUE_COUNT = 5
_MIN_CUE_PRECISION = 0.75
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class EntityModel(NamedTuple):
    """A trained model: the context hashes that predict an entity (cues) and the CRF potentials."""

    cues: np.ndarray
    field: Field


def fit_on_corpus(
    docs: DataFrame, training_texts: int = 1000, max_bytes: int = 2500
) -> EntityModel:
    """Train the CRF on corpus texts with injected synthetic mentions.

    Samples about ``10 * training_texts`` rows by hash and keeps up to ``training_texts`` texts of
    at most ``max_bytes``. If none qualify, the model is trained on the synthetic phrases alone.
    """
    row_hash = F.xxhash64("doc_id", "text")
    sample = (
        sample_by_hash(docs, row_hash, 10 * training_texts)
        .groupBy(to_valid_utf8().alias("text"))
        .agg(F.min(row_hash).alias("lot"))
        .filter(F.octet_length("text").between(1, max_bytes))
        .orderBy("lot", "text")
        .limit(training_texts)
    )
    source_texts = islice(
        cycle([row["text"] for row in sample.collect()] or [""]), training_texts
    )
    return fit_on_examples(
        [
            inject_synthetic_mentions(text, seed)
            for seed, text in enumerate(source_texts)
        ]
    )


def fit_on_examples(examples: Sequence[Example], epochs: int = 10) -> EntityModel:
    """Train the CRF on texts fully annotated with ``name`` and ``secret`` spans."""
    labelled_batches = [
        _build_labelled_nodes(batch) for batch in batched(examples, _TEXTS_PER_STEP)
    ]
    cues = _select_cues(labelled_batches)
    num_labels = len(_LABELS)
    num_features = CUE_FEATURE_OFFSET + len(cues)
    num_edge_types = len(labelled_batches[0][0].edges)
    max_weights = np.full((num_labels, num_features), np.inf)
    max_weights[0] = max_weights[:, 0] = 0
    # Constrain cue weights to be non-negative, and edge weights to only penalize disagreement.
    lower_bounds = Field(
        np.where(np.arange(num_features) < CUE_FEATURE_OFFSET, -max_weights, 0),
        np.full(num_edge_types, -np.inf),
    )
    upper_bounds = Field(max_weights, np.zeros(num_edge_types))
    batches = [(nodes.graph(cues), labels) for nodes, labels in labelled_batches]
    return EntityModel(cues, Field.fit(batches, lower_bounds, upper_bounds, epochs))


def detect_pii_spans(model: EntityModel, text_col: ColumnOrName = "text") -> Column:
    """Return PII spans as ``(kind, start, end)`` in code points, ordered by ``KINDS``, then start.

    Pattern matches of different kinds may overlap; the CRF only adds spans outside them. Label
    ties resolve to non-PII. A null or empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(model, texts), _SPANS_TYPE)

    return apply_text_udf(
        detect_batch, "array<struct<kind: string, start: int, end: int>>", text_col
    )


def redact_pii(model: EntityModel, text_col: ColumnOrName = "text") -> Column:
    """Replace each PII span with a placeholder for its kind, e.g. ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and use the first span's placeholder.
    """
    redacted = apply_text_udf(partial(_redact, model), "string", text_col)
    return F.when(as_column(text_col).isNotNull(), redacted)


def find_spans(model: EntityModel, texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans of each text in an Arrow batch. See ``detect_pii_spans``."""
    data, offsets = buffers(texts)
    trigger_mask = segment_sums(character_mask(data, TRIGGER_CHARS), offsets, bool)
    spans = [
        find_pattern_spans(text.as_py()) if has_trigger else []
        for text, has_trigger in zip(texts, trigger_mask)
    ]
    for text_idx, span in list(_predict_entities(model, data, offsets, spans)):
        spans[text_idx].append(span)
    return spans


def _predict_entities(
    model: EntityModel,
    data: np.ndarray,
    offsets: np.ndarray,
    pattern_spans: list[list[Span]],
) -> Iterator[tuple[int, Span]]:
    """Yield ``(text_idx, span)`` for each CRF prediction outside ``pattern_spans``."""
    to_code_points = _make_code_point_mapper(data)
    text_offsets = to_code_points(offsets)
    pattern_mask = np.zeros(text_offsets[-1], bool)
    for offset, spans in zip(text_offsets, pattern_spans):
        for _, start, end in spans:
            pattern_mask[offset + start : offset + end] = True

    nodes = build_candidate_graph(data, offsets)
    starts = to_code_points(nodes.starts)
    ends = to_code_points(nodes.ends)
    labels = model.field.marginals(nodes.graph(model.cues)).argmax(axis=0)
    labels[pattern_mask[starts] | pattern_mask[ends - 1]] = 0

    left, right = nodes.edges[0]
    continues_span = np.zeros(len(labels) + 1, bool)
    continues_span[right] = labels[left] == labels[right]
    for label, kind in enumerate(_LABELS[1:], 1):
        first_nodes = np.flatnonzero((labels == label) & ~continues_span[:-1])
        last_nodes = np.flatnonzero((labels == label) & ~continues_span[1:])
        for text_idx, start, end in zip(
            nodes.text[first_nodes], starts[first_nodes], ends[last_nodes]
        ):
            yield text_idx, Span(
                kind,
                int(start - text_offsets[text_idx]),
                int(end - text_offsets[text_idx]),
            )


def _make_code_point_mapper(data: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that converts UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return lambda byte_offsets: byte_offsets - continuations.searchsorted(byte_offsets)


def _build_labelled_nodes(
    examples: Sequence[Example],
) -> tuple[CandidateGraph, np.ndarray]:
    data, offsets = buffers(pa.array([text for text, _ in examples], pa.string()))
    to_code_points = _make_code_point_mapper(data)
    char_labels = np.zeros(len(data), np.int64)
    for offset, (_, spans) in zip(to_code_points(offsets), examples):
        for kind, start, end in spans:
            char_labels[offset + start : offset + end] = _LABELS.index(kind)
    nodes = build_candidate_graph(data, offsets)
    return nodes, char_labels[to_code_points(nodes.starts)]


def _select_cues(
    labelled_batches: Sequence[tuple[CandidateGraph, np.ndarray]],
) -> np.ndarray:
    """Return the context hashes that meet the minimum entity count and smoothed precision."""
    contexts = np.hstack([nodes.contexts for nodes, _ in labelled_batches])
    is_entity = np.tile(
        np.concatenate([labels > 0 for _, labels in labelled_batches]), len(contexts)
    )
    unique_contexts, inverse, counts = np.unique(
        contexts.ravel(), return_inverse=True, return_counts=True
    )
    hits = np.bincount(inverse, is_entity, len(unique_contexts))
    return unique_contexts[
        (hits >= _MIN_CUE_COUNT) & (hits >= _MIN_CUE_PRECISION * (counts + 1))
    ]


def _redact(model: EntityModel, texts: pa.Array) -> pa.Array:
    def redact_text(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span.start):
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return pa.array(
        list(map(redact_text, texts.to_pylist(), find_spans(model, texts))), pa.string()
    )
