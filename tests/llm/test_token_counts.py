import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm.queries import PIECE_TOKENIZER
from rosterlens.llm.token_counts import Automaton, Vocabulary, count_tokens
from rosterlens.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import to_multiset

ESCAPED_PUNCTUATION = re.escape(string.punctuation)
VOCABULARIES = st.frozensets(st.text("abc", min_size=1, max_size=4), max_size=12)


def count_greedy_subwords(word, vocabulary, max_length=16):
    """Count subwords by brute-force longest match; return 0 if the word cannot be tokenized."""
    start = count = 0
    while start < len(word):
        subwords = vocabulary.continuing if start else vocabulary.starting
        lengths = [
            n for n in range(1, max_length + 1) if word[start : start + n] in subwords
        ]
        if not lengths:
            return 0
        start, count = start + max(lengths), count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    VOCABULARIES, VOCABULARIES, st.booleans(), st.text("abc", min_size=1, max_size=14)
)
def test_automaton_count_matches_greedy_reference(
    starting, continuing, include_alphabet, word
):
    letters = frozenset("abc" * include_alphabet)
    vocabulary = Vocabulary(starting | letters, continuing | letters)
    assert Automaton.build(vocabulary).count(word) == count_greedy_subwords(
        word, vocabulary
    )


def test_failure_link_emits_multiple_subwords():
    automaton = Automaton.build(
        Vocabulary.of(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    )
    assert [automaton.count(word) for word in ("abcdz", "abcdx", "abcd", "b")] == [
        4,
        1,
        0,
        0,
    ]


def test_token_counts_match_reference_on_edge_cases(spark):
    vocabulary = Vocabulary.from_sentencepiece(resolve_tokenizer_path(PIECE_TOKENIZER))

    def reference_counts(text):
        words = re.findall(
            rf"[{ESCAPED_PUNCTUATION}]|[^{ESCAPED_PUNCTUATION} \t-\r]+", text or ""
        )
        subword_counts = [count_greedy_subwords(word, vocabulary) for word in words]
        return (
            len(words),
            sum(subword_counts) + subword_counts.count(0),
            subword_counts.count(0),
        )

    expected = to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        to_multiset(count_tokens(documents(spark, EDGE_CASE_ROWS), vocabulary))
        == expected
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
