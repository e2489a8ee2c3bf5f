"""Toxicity scoring based on fuzzy lexicon matches and their context.

Each word is matched against a ``FuzzyLexicon``. The context window around a hit determines whether
the term is quoted or reported, used directly, or targeted at someone. A logistic regression model
combines each hit type's maximum passage score with its overall density, so that isolated hits do
not accumulate in long texts. Both the lexicon and the weights are learned from labelled data. The
lexicon includes stems as well as words, since training data never covers every inflected form of
an insult.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import ColumnOrName
from rosterlens.llm.batches import (
    buffers,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    concat_ranges,
    iter_slices,
)
from rosterlens.llm.documents import to_valid_utf8
from rosterlens.llm.fuzzy_lexicon import SUFFIX_WILDCARD, FuzzyLexicon
from rosterlens.llm.learning import sample_labelled_docs, sigmoid
from rosterlens.llm.words import find_words, hash_integers
from rosterlens.operators.joins import skew_join
from rosterlens.session import register_pickle_by_value
from rosterlens.storage.scratch import materialize

# English insults that are rarely benign. They apply even if absent from the training data.
COMMON_INSULTS = tuple(
    "asshole bastard cretin dimwit dumbass halfwit idiot imbecile moron scumbag".split()
)
WINDOW_WORDS = 6
PASSAGE_WORDS = 200

# Digits used as substitutes for similar-looking letters.
_LEETSPEAK_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
# Symbols that mask a letter within a word. "*" can mask any letter, so it counts as a misspelling.
_MASKING_SYMBOLS = {"$": "s", "*": "x", "@": "a"}
_QUOTE_OPEN = re.compile(r"""(?<![\w.,!?])["'“‘„«](?:\S[^"“”«»]*)?$""")
_QUOTE_CLOSED = re.compile(r"""["'”’“»](?!\w)""")
_REPORTED_SPEECH = re.compile(
    r"\b(said|says|wrote|called|quoted|word|term|slur|insult)\b[^.!?]*$", re.I
)
_SECOND_PERSON = re.compile(r"\b(you|your|yours|yourself|yourselves)\b", re.I)

_EXACT, _MISSPELLED, _AIMED, _QUOTED = _KINDS = range(4)
# Default weights in the absence of training evidence, in order: the bias, the maximum passage
# score per hit type, and the density per hit type.
_PRIOR = np.array([-3.0, 1.0, 0.8, 1.5, 0.0, 4.0, 3.5, 1.5, 0.5])
_HALF_SATURATION_DENSITY = 0.01
_MIN_CONTEXTS = 3
_MIN_LIFT = 20
_EXPECTED_TERMS = 20
_CONFIDENCE_THRESHOLD = 0.999
_MIN_TEXTS_EXPLAINED = 2
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
_MIN_SUCCESSOR_VARIETY = 3
_MAX_ALLOWLIST_WORDS = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted terms, an allowlist of similar benign words (``ordinary``), and model weights."""

    terms: Mapping[str, float]
    lexicon: FuzzyLexicon
    ordinary: frozenset[str]
    weights: np.ndarray

    @classmethod
    def of(cls, terms: Mapping[str, float], max_edits: int = 1) -> "ToxicityModel":
        """Build an untrained model from lowercase words and stems such as ``idiot*``.

        Words allow one edit per five letters, up to ``max_edits``. Stems must match exactly.
        """
        edit_limits = [
            0 if SUFFIX_WILDCARD in term else min(max_edits, len(term) // 5)
            for term in terms
        ]
        return cls(
            terms, FuzzyLexicon.build(list(terms), edit_limits), frozenset(), _PRIOR
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the text is toxic. Null or empty text has no hits."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid((self.features(texts) * self.weights).sum(axis=1)))

        return apply_text_udf(score_batch, "double", text)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per text and columns aligned with ``weights``."""
        words = _NormalizedWords(texts)
        term_weights = np.array(list(self.terms.values()))
        hits, term_ids, edits = self.lexicon.match(
            words.codes, words.starts, words.ends
        )
        hit_scores = np.zeros((len(hits), len(_KINDS)))
        for hit_idx, (word_idx, misspelled) in enumerate(zip(hits.tolist(), edits > 0)):
            spelling = words.spelling(word_idx)
            if spelling in self.terms or spelling not in self.ordinary:
                hit_scores[
                    hit_idx, _classify_hit(misspelled, *words.window(word_idx))
                ] = term_weights[term_ids[hit_idx]]

        max_scores, total_scores = np.zeros((2, len(texts), len(_KINDS)))
        hit_bounds = hits.searchsorted(words.bounds)
        for text_idx in np.flatnonzero(np.diff(hit_bounds)):
            hit_slice = slice(*hit_bounds[text_idx : text_idx + 2])
            prefix_sums = np.vstack(
                [np.zeros(len(_KINDS)), hit_scores[hit_slice]]
            ).cumsum(axis=0)
            passage_scores = (
                prefix_sums[
                    hits[hit_slice].searchsorted(hits[hit_slice] + PASSAGE_WORDS)
                ]
                - prefix_sums[:-1]
            )
            max_scores[text_idx], total_scores[text_idx] = (
                passage_scores.max(axis=0),
                prefix_sums[-1],
            )
        density = total_scores / (np.diff(words.bounds)[:, None] + 2 * WINDOW_WORDS)
        saturated_density = density / (density + _HALF_SATURATION_DENSITY)
        return np.hstack(
            [np.ones((len(texts), 1)), np.log1p(max_scores), saturated_density]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = COMMON_INSULTS,
    max_terms: int = 1000,
    max_edits: int = 1,
    max_training_rows: int = 30_000,
) -> ToxicityModel:
    """Train a model on at most ``max_training_rows`` of the ``(doc_id, label)`` rows.

    Up to ``max_terms`` learned words and stems are added to ``known_terms``. The weights keep their
    defaults unless both classes are present. With no labels, the model uses only the known terms.
    """
    register_pickle_by_value()
    sample = materialize(sample_labelled_docs(docs, labels, max_training_rows))
    counts = materialize(
        sample.select(to_valid_utf8().alias("text"), "label")
        .mapInArrow(_count_word_usage, "word string, context bigint, clean bigint")
        .groupBy("word")
        .agg(F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
    )
    terms = _learn_terms(counts, max_terms) | dict.fromkeys(
        map(str.lower, known_terms), 1.0
    )
    model = ToxicityModel.of(
        _prune_spurious_terms(terms, sample.filter("label = 1")), max_edits
    )
    model = replace(model, ordinary=_build_allowlist(counts, model.lexicon))

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(model.features(texts).tolist(), pa.list_(pa.float64()))

    examples = sample.select(
        apply_text_udf(extract_features, "array<double>", "text"), "label"
    ).toArrow()
    features = pc.list_flatten(examples[0]).to_numpy().reshape(-1, len(_PRIOR))
    return replace(
        model, weights=_fit_logistic_regression(features, examples["label"].to_numpy())
    )


class _NormalizedWords:
    """Alphanumeric words in a batch of texts, lowercased, with leetspeak and masking decoded."""

    def __init__(self, texts: pa.Array):
        self._text = buffers(texts)[0].tobytes().decode()
        self._offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        written = np.frombuffer(self._text.encode("utf-32-le"), "<u4")
        self.codes = _build_normalization_table(max(written.max(initial=0), 127)).take(
            written
        )
        self._unmask(written)
        self.starts, self.ends = find_words(self.codes != ord(" "), self._offsets)
        self.bounds = np.searchsorted(self.starts, self._offsets)
        self.owner = offsets_to_segment_ids(self.bounds)

    def spelling(self, word_idx: int) -> str:
        return (
            self.codes[self.starts[word_idx] : self.ends[word_idx]]
            .tobytes()
            .decode("utf-32-le")
        )

    def spellings(self) -> pa.Array:
        delimited_text = (
            np.insert(self.codes, self._offsets, ord(" ")).tobytes().decode("utf-32-le")
        )
        return pc.ascii_split_whitespace(delimited_text.strip()).values[
            : len(self.starts)
        ]

    def window(self, word_idx: int) -> tuple[str, str]:
        """Return the original text before and after a word, up to ``WINDOW_WORDS`` words each."""
        text_idx = self.owner[word_idx]
        left_idx = word_idx - WINDOW_WORDS - 1
        right_idx = word_idx + WINDOW_WORDS + 1
        start = (
            self.ends[left_idx]
            if left_idx >= self.bounds[text_idx]
            else self._offsets[text_idx]
        )
        end = (
            self.starts[right_idx]
            if right_idx < self.bounds[text_idx + 1]
            else self._offsets[text_idx + 1]
        )
        return (
            self._text[start : self.starts[word_idx]],
            self._text[self.ends[word_idx] : end],
        )

    def _unmask(self, written: np.ndarray) -> None:
        starts, ends = find_words(
            np.isin(written, list(map(ord, _MASKING_SYMBOLS))), self._offsets
        )
        is_interior = ~np.isin(starts, self._offsets) & ~np.isin(ends, self._offsets)
        starts = starts[is_interior]
        ends = ends[is_interior]
        in_word = (self.codes[starts - 1] != ord(" ")) & (self.codes[ends] != ord(" "))
        masked_indices = concat_ranges(starts[in_word], (ends - starts)[in_word])
        for symbol, letter in _MASKING_SYMBOLS.items():
            self.codes[masked_indices[written[masked_indices] == ord(symbol)]] = ord(
                letter
            )


def _build_normalization_table(max_code_point: int) -> np.ndarray:
    codes = np.arange(max_code_point + 1, dtype="<u4")
    characters = codes.view("<U1")
    table = np.where(np.strings.isalnum(characters), codes, np.uint32(ord(" ")))
    for code in np.flatnonzero(
        np.strings.isupper(characters) & np.strings.isalpha(characters)
    ):
        table[code] = ord(chr(code).lower()[0])
    table[list(map(ord, _LEETSPEAK_DIGITS))] = list(
        map(ord, _LEETSPEAK_DIGITS.values())
    )
    return table


def _classify_hit(misspelled: bool, before: str, after: str) -> list[int]:
    if _REPORTED_SPEECH.search(before) or (
        _QUOTE_CLOSED.search(after) and _QUOTE_OPEN.search(before)
    ):
        return [_QUOTED]
    hit_type = _MISSPELLED if misspelled else _EXACT
    return (
        [hit_type, _AIMED] if _SECOND_PERSON.search(f"{before} {after}") else [hit_type]
    )


def _count_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts for clean texts and a hash of each word's neighbours for toxic texts.

    Counting distinct contexts keeps benign words in duplicated toxic texts out of the lexicon.
    """
    schema = pa.schema(
        {"word": pa.string(), "context": pa.int64(), "clean": pa.int64()}
    )
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 4 << 20):
            texts = batch["text"][row_slice]
            is_toxic = pc.equal(batch["label"][row_slice], 1)
            clean_words = _NormalizedWords(
                texts.filter(pc.invert(is_toxic))
            ).spellings()
            words, counts = clean_words.value_counts().flatten()
            yield pa.record_batch([words, pa.nulls(len(words)), counts], schema)

            words = _NormalizedWords(texts.filter(is_toxic))
            hash_prefix_sums = lengths_to_offsets(
                hash_integers(words.codes).view(np.int64)
            )
            hashes = hash_prefix_sums[words.ends] - hash_prefix_sums[words.starts]
            same_text = words.owner[1:] == words.owner[:-1]
            prev_hashes, next_hashes = np.zeros((2, len(hashes)), np.int64)
            prev_hashes[1:], next_hashes[:-1] = (
                hashes[:-1] * same_text,
                hashes[1:] * same_text,
            )
            contexts = hash_integers(prev_hashes, next_hashes).view(np.int64)
            yield pa.record_batch(
                [words.spellings(), contexts, np.zeros_like(contexts)], schema
            )


def _learn_terms(counts: DataFrame, max_terms: int) -> dict[str, float]:
    """Return words and stems strongly overrepresented in toxic texts, weighted by confidence.

    Among thousands of words, some are overrepresented by chance. To correct for multiple testing,
    the required likelihood ratio scales with the number of words tested.
    """
    toxic_total, clean_total, n_tested = counts.selectExpr(
        "coalesce(sum(toxic), 0) + 1",
        "coalesce(sum(clean), 0) + 1",
        f"count_if(toxic + clean >= {_MIN_CONTEXTS}) + 1",
    ).first()
    base_rate = toxic_total / (toxic_total + clean_total)
    log_ratio = f"""toxic * ln(toxic / (toxic + clean) / {base_rate}D)
        + IF(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - base_rate}D))"""
    terms = (
        counts.unionByName(_aggregate_stem_counts(counts))
        .filter(f"toxic >= {_MIN_CONTEXTS} AND length(word) BETWEEN 2 AND 40")
        .filter(f"toxic >= {_MIN_LIFT * toxic_total / clean_total}D * (clean + 0.5)")
        .withColumn(
            "weight",
            F.expr(f"1 / (1 + {n_tested / _EXPECTED_TERMS}D * exp(-({log_ratio})))"),
        )
        .filter("weight >= 0.5")
        .orderBy(F.desc("toxic"), "word")
        .limit(max_terms)
    )
    return dict(terms.select("word", "weight").collect())


def _aggregate_stem_counts(counts: DataFrame) -> DataFrame:
    """Sum word counts for each prefix that has several distinct next letters in toxic texts.

    High successor variety indicates a stem boundary (Harris, 1955).
    """
    prefix_lengths = f"sequence({_SHORTEST_STEM}, least(length(word), {_LONGEST_STEM}))"
    prefixes = (
        counts.filter(f"length(word) >= {_SHORTEST_STEM}")
        .withColumn("letters", F.explode(F.expr(prefix_lengths)))
        .selectExpr(
            f"left(word, letters) || '{SUFFIX_WILDCARD}' AS word",
            "substr(word, letters + 1, 1) AS next_letter",
            "toxic",
            "clean",
        )
    )
    stems = materialize(
        prefixes.filter("toxic > 0")
        .groupBy("word")
        .agg(F.count_distinct("next_letter").alias("endings"))
        .filter(f"endings >= {_MIN_SUCCESSOR_VARIETY}")
    )
    return (
        skew_join(prefixes, stems, ["word"])
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _prune_spurious_terms(
    terms: dict[str, float], toxic_docs: DataFrame
) -> dict[str, float]:
    """Keep a low-confidence term only if it matches enough toxic texts with no confident hit."""
    lexicon = ToxicityModel.of(terms, max_edits=0).lexicon
    is_confident = np.array(list(terms.values())) >= _CONFIDENCE_THRESHOLD

    def find_low_confidence_terms(texts: pa.Array) -> pa.Array:
        words = _NormalizedWords(texts)
        hits, term_ids, _ = lexicon.match(words.codes, words.starts, words.ends)
        no_confident_hit = ~np.isin(
            words.owner[hits], words.owner[hits[is_confident[term_ids]]]
        )
        return pa.ListArray.from_arrays(
            hits[no_confident_hit].searchsorted(words.bounds),
            term_ids[no_confident_hit],
        )

    matched_terms = F.array_distinct(
        apply_text_udf(find_low_confidence_terms, "array<int>", "text")
    )
    doc_frequencies = (
        toxic_docs.select(F.explode(matched_terms).alias("term"))
        .groupBy("term")
        .count()
    )
    keep_mask = is_confident.copy()
    for term_id, doc_count in doc_frequencies.collect():
        keep_mask[term_id] = doc_count >= _MIN_TEXTS_EXPLAINED
    return dict(compress(terms.items(), keep_mask))


def _build_allowlist(counts: DataFrame, lexicon: FuzzyLexicon) -> frozenset[str]:
    """Return words that match the lexicon but are more common in clean texts, such as "closer"."""

    def matches_lexicon(spellings: pa.Array) -> pa.Array:
        words = _NormalizedWords(spellings)
        hits, _, _ = lexicon.match(words.codes, words.starts, words.ends)
        return pa.array(np.isin(np.arange(len(spellings)), words.owner[hits]))

    allowlist = (
        counts.filter("clean > toxic")
        .filter(apply_text_udf(matches_lexicon, "boolean", "word"))
        .orderBy(F.desc("clean"), "word")
        .limit(_MAX_ALLOWLIST_WORDS)
    )
    return frozenset(row["word"] for row in allowlist.collect())


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the weights using damped Newton steps and a unit Gaussian prior centred on ``_PRIOR``."""
    weights = _PRIOR
    for _ in range(100 if 0 < labels.sum() < len(labels) else 0):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + weights - _PRIOR
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    # Round off floating-point noise that depends on the input row order.
    return weights.round(6)
