import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm.fuzzy_lexicon import FuzzyLexicon
from rosterlens.llm.toxicity import COMMON_INSULTS, ToxicityModel, fit_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_labels_df, generate_text

# The insults and abusive sentences in this file are synthetic test data.
INSULTS = ["grobnik", "snarfle", "wazzock"]
WORDS = st.text("abé", min_size=1, max_size=6)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def score_texts(spark, model, texts):
    scored_df = documents(spark, list(enumerate(texts))).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


def example(n):
    """Generate toxic text for every fifth ``n``; others may contain a benign word resembling an insult."""
    rng = random.Random(n)
    words = generate_text(n, 120).split(" ")
    for word in rng.choices(INSULTS, k=3) if n % 5 == 0 else ["snarfled"] * (n % 3):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    duplicate_rows = [(n, example(0) + " bystander") for n in range(1000, 1200, 5)]
    rows = [(n, example(n)) for n in range(300)] + duplicate_rows
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (0, 1),
        (900, 0),
        (901, None),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=5),
    st.text("abéx", min_size=1, max_size=8),
)
def test_lexicon_matches_nearest_term_within_max_edits(edit_limits, word):
    lexicon = FuzzyLexicon.build(list(edit_limits), list(edit_limits.values()))
    _, term_indices, edits = lexicon.match(
        np.array([*map(ord, word)]), np.array([0]), np.array([len(word)])
    )
    candidates = [(edit_distance(word, term), n) for n, term in enumerate(edit_limits)]
    matches = [
        candidate
        for candidate, limit in zip(candidates, edit_limits.values())
        if candidate[0] <= limit
    ]
    assert list(zip(edits, term_indices)) == sorted(matches)[:1]


@settings(max_examples=300, deadline=None)
@given(WORDS, WORDS, st.integers(0, 2), st.text("abéx", min_size=1, max_size=8))
def test_stem_matches_nearest_word_prefix(stem, full_term, max_edits, word):
    lexicon = FuzzyLexicon.build([f"{stem}*", full_term], [max_edits, 1])
    _, term_indices, edits = lexicon.match(
        np.array([*map(ord, word)]), np.array([0]), np.array([len(word)])
    )
    stem_distance = min(edit_distance(word[:end], stem) for end in range(len(word) + 1))
    candidates = [(stem_distance, 0), (edit_distance(word, full_term), 1)]
    matches = [
        candidate
        for candidate, limit in zip(candidates, (max_edits, 1))
        if candidate[0] <= limit
    ]
    assert list(zip(edits, term_indices)) == sorted(matches)[:1]


def test_stem_learned_from_rare_forms_matches_unseen_forms(spark):
    forms = [
        f"klorb{vowel}{suffix}" for vowel in "aeiou" for suffix in ("", "n", "st", "m")
    ]
    rows = [(n, f"{generate_text(n, 40)} {form}") for n, form in enumerate(forms)]
    rows += [(n, generate_text(n, 40)) for n in range(100, 300)] + [
        (300, "a klorbwurst recipe")
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 100)) for n, _ in rows])
    fitted_model = fit_toxicity(documents(spark, rows), labels_df, known_terms=())
    assert list(fitted_model.terms) == ["klorb*"]
    scores = score_texts(
        spark,
        fitted_model,
        ["such Klorbüchen", "some klorbwurst", "an unklorb", "klor"],
    )
    assert [score >= 0.5 for score in scores] == [True, False, False, False]


def test_keeps_low_confidence_term_only_with_independent_evidence(spark):
    suffixes = (
        ["grobnik"] * 17 + ["onlooker grobnik"] * 3 + ["wazzock"] * 3 + [""] * 400
    )
    rows = [
        (n, f"{generate_text(n, 30)} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    labels_df = make_labels_df(
        spark, [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)]
    )
    fitted_model = fit_toxicity(documents(spark, rows), labels_df, known_terms=())
    assert set(fitted_model.terms) == {"grobnik", "wazzock"}


def test_symbols_substitute_for_letters_only_inside_words(spark):
    texts = [
        "you a$$hole",
        "you b@stard",
        "you m*ron",
        "**moron**",
        "m",
        "*ron",
        "m*",
        "ron",
        "$",
    ]
    scores = score_texts(
        spark, ToxicityModel.of(dict.fromkeys(COMMON_INSULTS, 1.0)), texts
    )
    assert [score >= 0.5 for score in scores] == [True] * 4 + [False] * 5


def test_learns_lexicon_and_classifies_unseen_texts(spark, model):
    assert set(INSULTS) <= set(model.terms) and "bystander" not in model.terms
    assert "snarfled" in model.ordinary
    scores = score_texts(spark, model, [example(n) for n in range(400, 600)])
    assert [score >= 0.5 for score in scores] == [n % 5 == 0 for n in range(400, 600)]


def test_flags_misspellings_but_not_quotations(spark, model):
    toxic_texts = [
        "You GR0BN1K!",
        "what a grobnnik you are",
        "go away, you wazock",
        "“Fine.” You snarfle.",
    ]
    benign_texts = [
        'The sign read "grobnik" in red.',
        "She said that wazzock is rude.",
        "He snarfled.",
    ]
    assert (
        min(score_texts(spark, model, toxic_texts))
        >= 0.5
        > max(score_texts(spark, model, benign_texts))
    )


def test_targeted_insult_scores_higher(spark):
    texts = ["you are an idiot", "he is an idiot", "he is an 'idiot'", "he is an adult"]
    targeted, third_person, quoted, benign = score_texts(
        spark, ToxicityModel.of({"idiot": 1.0}), texts
    )
    assert targeted > third_person >= 0.5 > quoted > benign


def test_edge_cases_score_as_non_toxic_independently_of_batch(spark, model):
    texts = [text for _, text in EDGE_CASE_ROWS]
    scores = score_texts(spark, model, ["grob", "nik", *texts])
    assert all(0 <= score < 0.5 for score in scores)
    assert scores[2:] == score_texts(spark, model, texts[::-1])[::-1]


def test_flags_known_terms_without_labels(spark):
    untrained_model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert [
        score >= 0.5
        for score in score_texts(spark, untrained_model, ["you moron", None])
    ] == [True, False]
    assert documents(spark, []).select(untrained_model.score()).collect() == []
