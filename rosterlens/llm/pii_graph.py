"""Build the skip-chain CRF graph for a text (Sutton and McCallum, 2004).

Nodes are candidate name or secret words: those containing an uppercase letter or a digit. All
other words are fixed as non-PII and only contribute context features. Edges link adjacent nodes,
each repeated word to its first occurrence in the text, and each word to its variants with a short
suffix. A word that occurs n times therefore has n - 1 skip edges rather than n squared.

Only the root of each group of linked words gets word-form features. Every member contributes its
context cues, whose weights are non-negative, so mentions without a cue cannot outweigh a single
mention with one, however many there are.
"""

import string
from typing import NamedTuple

import numpy as np

from rosterlens.llm.skip_chain import Graph
from rosterlens.llm.words import (
    alphanumeric_mask,
    ascii_lower,
    classify_bytes,
    find_words,
    leading_bytes,
    hash_integers,
    hash_words,
)

# Feature 0 means absent. Each word-form template hashes into its own range; cue features follow.
_FORM_BITS = 14
_FORM_RANGES = np.arange(1, 7)[:, None] << _FORM_BITS
CUE_FEATURE_OFFSET = (len(_FORM_RANGES) + 1) << _FORM_BITS

_LOWER, _UPPER, _DIGIT = 1, 2, 4
_CLASSES = {
    string.ascii_lowercase: _LOWER,
    string.ascii_uppercase: _UPPER,
    string.digits: _DIGIT,
}
# Uppercase lookup table for one- and two-byte UTF-8: Latin, Greek, Cyrillic and Armenian.
_IS_CAPITAL = np.array([chr(code).isupper() for code in range(1 << 11)])
_LENGTH_BINS = [2, 3, 4, 8, 12, 16, 24]
_MIN_KEY_BYTES = 16
_MIN_STEM_BYTES = 5
_SUFFIX_BYTES = (1, 2)
_JOINERS = list(b" -'")


class CandidateGraph(NamedTuple):
    """Candidate nodes for a batch of texts: text indices, byte spans, features and edges."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    contexts: np.ndarray
    edges: tuple[tuple[np.ndarray, np.ndarray], ...]

    def graph(self, cues: np.ndarray) -> Graph:
        """Build the CRF graph, keeping only the context features found in the sorted ``cues``."""
        cue_idx = cues.searchsorted(self.contexts)
        is_cue = np.append(cues, np.uint64(0))[cue_idx] == self.contexts
        return Graph(
            np.vstack([self.forms, (CUE_FEATURE_OFFSET + cue_idx) * is_cue]), self.edges
        )


def build_candidate_graph(data: np.ndarray, offsets: np.ndarray) -> CandidateGraph:
    """Build one graph for a batch of UTF-8 texts. No edge or feature crosses a text boundary."""
    all_starts, all_ends = find_words(alphanumeric_mask(data), offsets)
    first_class, rest_classes = _letter_classes(data, all_starts)
    nodes = np.flatnonzero((first_class | rest_classes) & (_UPPER | _DIGIT))
    starts, ends = all_starts[nodes], all_ends[nodes]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    text_starts = offsets[text_idx]
    text_ends = offsets[text_idx + 1]
    lowercased = ascii_lower(data)

    def get_neighbour_span(step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the span of the word ``step`` positions from each node, empty if out of bounds."""
        word_idx = nodes + step
        fallback = len(data) * (step > 0)
        in_bounds = (word_idx >= 0) & (word_idx < len(all_starts))
        return tuple(
            np.where(in_bounds, boundaries.take(word_idx, mode="clip"), fallback).clip(
                text_starts, text_ends
            )
            for boundaries in (all_starts, all_ends)
        )

    def get_prefix(
        span_starts: np.ndarray, span_ends: np.ndarray, max_bytes: int = 8
    ) -> np.ndarray:
        return leading_bytes(
            lowercased, span_starts, np.minimum(span_ends - span_starts, max_bytes)
        )

    left = get_neighbour_span(-1)
    right = get_neighbour_span(1)
    prev_word = get_prefix(*left)
    next_word = get_prefix(*right)
    prev2_word = get_prefix(*get_neighbour_span(-2))
    next2_word = get_prefix(*get_neighbour_span(2))
    sep_before = get_prefix(left[1], starts, 4)
    sep_after = get_prefix(ends, right[0], 2)
    word_hashes = hash_words(lowercased, starts, ends)
    shape = first_class[nodes] * 8 + rest_classes[nodes]
    # Run length separates names (short runs of nodes) from headings and all-caps text (long runs).
    has_prev_node = (np.diff(nodes, prepend=-2) == 1) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    run_ids = np.cumsum(~has_prev_node)
    has_next_node = np.roll(has_prev_node, -1)
    run_length = np.bincount(run_ids)[run_ids]
    forms = _hash_templates(
        (shape,),
        (shape, np.digitize(ends - starts, _LENGTH_BINS)),
        (shape, np.minimum(run_length, 6)),
        (shape, sep_before),
        (shape, sep_after),
        (word_hashes,),
    )
    forms = _FORM_RANGES + (forms >> (64 - _FORM_BITS)).view(np.int64)
    contexts = _hash_templates(
        (get_prefix(starts, ends, 4) * (ends - starts >= _MIN_KEY_BYTES),),
        (prev_word, sep_before),
        (prev_word, prev2_word),
        (next_word, sep_after),
        (next_word, next2_word),
        # These two templates skip over an adjacent first name or surname.
        (prev2_word * has_prev_node,),
        (next2_word * has_next_node,),
    )

    keys, first_nodes, group_ids = np.unique(
        hash_integers(text_idx, word_hashes), return_index=True, return_inverse=True
    )
    repeats = np.flatnonzero(first_nodes[group_ids] != np.arange(len(nodes)))
    stem_nodes = np.full(len(nodes), -1)
    for suffix_len in _SUFFIX_BYTES:
        eligible = first_nodes[
            (ends - starts)[first_nodes] >= _MIN_STEM_BYTES + suffix_len
        ]
        stem_keys = hash_integers(
            text_idx[eligible],
            hash_words(lowercased, starts[eligible], ends[eligible] - suffix_len),
        )
        key_idx = keys.searchsorted(stem_keys).clip(max=len(keys) - 1)
        stem_nodes[eligible] = np.where(
            keys[key_idx] == stem_keys, first_nodes[key_idx], stem_nodes[eligible]
        )
    inflected = np.flatnonzero(stem_nodes >= 0)
    forms[:, repeats] = forms[:, inflected] = 0

    # Two same-shape words mid-sentence are usually one name. Other adjacency is weaker evidence.
    is_joined = has_prev_node & np.isin(sep_before, _JOINERS)
    is_name_pair = (
        (shape == np.roll(shape, 1))
        & (run_length == 2)
        & (np.roll(sep_before, 1) == ord(" "))
    )
    pair_nodes = np.flatnonzero(is_joined & is_name_pair)
    adjacent_nodes = np.flatnonzero(is_joined)
    edges = (
        (adjacent_nodes - 1, adjacent_nodes),
        (pair_nodes - 1, pair_nodes),
        (first_nodes[group_ids[repeats]], repeats),
        (stem_nodes[inflected], inflected),
    )
    return CandidateGraph(text_idx, starts, ends, forms, contexts, edges)


def _hash_templates(*templates: tuple[np.ndarray, ...]) -> np.ndarray:
    return np.array(
        [hash_integers(idx, *parts) for idx, parts in enumerate(templates, 1)]
    )


def _letter_classes(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class of each word's first character and the bitwise OR of the other classes."""
    classes = classify_bytes(data, _CLASSES)
    lead_idx = np.flatnonzero(data - np.uint8(0xC3) <= 0xDF - 0xC3)
    code_points = (data[lead_idx].astype(np.int32) & 0x1F) << 6 | data[
        lead_idx + 1
    ] & 0x3F
    classes[lead_idx] = np.where(_IS_CAPITAL[code_points], _UPPER, _LOWER)
    first_class = classes[starts]
    classes[starts] = 0
    return first_class, np.bitwise_or.reduceat(classes, starts)
