"""Word, symbol and repetition counts for each text, computed with row-level Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_WORDS = 3

_SPACE = r"\x20\x09-\x0D"
_POSITION_BITS = (1 << 31) - 1


def compute_text_statistics(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols`` and the following counts for each row. Counts are zero for null text.

    * ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    * ``n_symbols``, ``n_capitals``: occurrences of the characters ``#*$%&|<>``, and of A to Z.
    * ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    all_words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return docs.select(
        *keep_cols,
        F.inline(F.zip_with(F.array(all_words), F.array(all_lines), build_counts)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are found cheaply by sorting on a hash, then verified by sorting on their text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(REPEAT_WORDS)]

    def pack_hash_and_position(start: Column) -> Column:
        return (
            F.xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_BITS).bitwiseOR(start)
        )

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(_POSITION_BITS).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS)
    candidates = _filter_duplicates(
        F.transform(starts, pack_hash_and_position), lambda item: F.shiftright(item, 31)
    )
    repeats = _filter_duplicates(
        F.transform(candidates, resolve_ngram), lambda item: item["run"]
    )
    covered_positions = F.transform(
        repeats["start"], lambda start: F.sequence(start, start + REPEAT_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(F.get(sorted_items, index - 1)))
            | (key(item) == key(F.get(sorted_items, index + 1))),
        )

    # Bind the sorted array to a lambda argument so it is evaluated once rather than on every access.
    return F.transform(F.array(F.sort_array(items)), keep_adjacent_duplicates)[0]
