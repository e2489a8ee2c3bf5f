"""Linear-time greedy WordPiece token counts, based on LinMaxMatch (Song et al., 2021).

Longest-match-first tokenisation backtracks whenever a match fails. Here the vocabulary trie has
failure links instead, each storing the number of pieces emitted when it is followed, so every word
is scanned once and the pieces themselves are never built.
"""

import string
from collections import deque
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rosterlens.llm.batches import buffers, apply_text_udf, segment_sums
from rosterlens.llm.documents import repartition_corpus
from rosterlens.llm.words import (
    WHITE_SPACE,
    character_mask,
    find_words,
    map_words_cached,
    substrings,
)

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1
_UNKNOWN = 0
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class Vocabulary(NamedTuple):
    """Subword vocabulary, split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of(cls, pieces: Iterable[str], prefix: str = "##") -> "Vocabulary":
        """Build a vocabulary from a WordPiece list, such as the lines of a ``vocab.txt``."""
        pieces = set(pieces) - {""}
        prefixed = {
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            frozenset(pieces - prefixed),
            frozenset(piece[len(prefix) :] for piece in prefixed),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece vocabulary. Single-character pieces may also start a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(model.get_piece_size()))
        reserved = zip(model.is_control(ids), model.is_unknown(ids), model.is_byte(ids))
        pieces = {
            piece
            for piece, flags in zip(model.id_to_piece(ids), reserved)
            if not any(flags)
        }
        continuing = {piece for piece in pieces if _SPACE_MARK not in piece}
        starting = {piece[1:] for piece in pieces if piece.rfind(_SPACE_MARK) == 0} - {
            ""
        }
        characters = {piece for piece in continuing if len(piece) == 1}
        return cls(frozenset(starting | characters), frozenset(continuing))


class Automaton(NamedTuple):
    """Vocabulary trie storing each node's children, failure link and number of failure pops."""

    children: list[dict[str, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def build(cls, vocabulary: Vocabulary) -> "Automaton":
        children, terminal_nodes = [{}, {}], set()
        for root, pieces in zip((_WORD_START, _INSIDE_WORD), vocabulary):
            for piece in sorted(pieces):
                node = root
                for character in piece:
                    node = children[node].setdefault(character, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        failure = [_NOWHERE] * len(children)
        popped = [0] * len(children)
        queue = deque((_WORD_START, _INSIDE_WORD))
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], popped[node] = _INSIDE_WORD, 1
                    continue
                target, n_pops = failure[parent], popped[parent]
                while target != _NOWHERE and character not in children[target]:
                    target, n_pops = failure[target], n_pops + popped[target]
                if target != _NOWHERE:
                    failure[node], popped[node] = children[target][character], n_pops
        return cls(children, failure, popped)

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or zero if greedy matching cannot tokenise it."""
        children, failure, popped = self
        node, n_pieces = _WORD_START, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                node, n_pieces = failure[node], n_pieces + popped[node]
                if node == _NOWHERE:
                    return _UNKNOWN
            node = child
        while node != _INSIDE_WORD:
            node, n_pieces = failure[node], n_pieces + popped[node]
            if node == _NOWHERE:
                return _UNKNOWN
        return n_pieces


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, n_words, n_tokens, n_unknown)`` for each row. Counting needs no shuffle.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. Case is
    preserved and word length is unlimited. A word that cannot be tokenised counts as one unknown
    token. All counts are zero for null or empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (tuple(Automaton.build(vocabulary)), {})
    )
    counts = apply_text_udf(
        partial(_count_batch_tokens, shared),
        " long, ".join(_COUNT_COLUMNS) + " long",
        "text",
    )
    return (
        repartition_corpus(docs)
        .select("doc_id", counts.alias("counts"))
        .select("doc_id", "counts.*")
    )


def _count_batch_tokens(shared: Broadcast, texts: pa.Array) -> pa.StructArray:
    trie, cache = shared.value
    data, offsets = buffers(texts)
    punct_positions = np.flatnonzero(character_mask(data, string.punctuation))
    boundaries = np.concatenate([offsets, punct_positions, punct_positions + 1])
    starts, ends = find_words(~character_mask(data, WHITE_SPACE), boundaries)
    count_pieces = partial(map, Automaton(*trie).count)
    piece_counts = map_words_cached(
        substrings(data, starts, ends), count_pieces, cache, pa.int64()
    ).to_numpy()

    word_offsets = np.searchsorted(starts, offsets)
    n_unknown = segment_sums(piece_counts == _UNKNOWN, word_offsets)
    counts = (
        np.diff(word_offsets),
        segment_sums(piece_counts, word_offsets) + n_unknown,
        n_unknown,
    )
    return pa.StructArray.from_arrays(counts, _COUNT_COLUMNS)
