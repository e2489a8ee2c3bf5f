"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008).

Each window of a benchmark item is represented as a set of word shingles with their offsets. With
the shingles sorted by ascending corpus frequency, any text span that meets the containment
threshold must contain one of the first few. Only this prefix is joined with the document shingles.
The offset then determines the candidate span, which is checked against the document's bounds and
verified by exact word comparison.

Only DataFrame expressions are used. Documents are scanned in place and never shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.columns import evaluate_once
from rosterlens.llm.documents import repartition_corpus, document_key
from rosterlens.operators.joins import salted_join
from rosterlens.storage.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BYTES_PER_ROW = 64


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, **search_options
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for each row of ``docs``.

    ``n_hit`` counts the words covered by any matching window, and ``item_ids`` lists the matching
    items' IDs as sorted strings. Items with a null ID count towards ``n_hit`` but are not listed.
    See ``find_occurrences`` for tokenization, windows and ``search_options``.
    """
    windows_df = _build_benchmark_windows(benchmark, window_words)
    matches_df = _match_windows(docs, windows_df, **search_options)
    position_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.greatest(
        F.lit(0), F.col("end") - F.greatest("start", prev_max_end)
    )
    hits_df = (
        matches_df.withColumn("newly_hit", new_hit_count)
        .groupBy("document", "phrase")
        .agg(F.sum("newly_hit").alias("newly_hit"))
    )
    phrase_items_df = windows_df.groupBy("phrase").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    contamination_df = (
        salted_join(hits_df, phrase_items_df, ["phrase"], ["document"])
        .select(
            "document",
            "newly_hit",
            F.posexplode_outer("item_ids").alias("nth", "item_id"),
        )
        .groupBy("document")
        .agg(
            F.expr("sum(IF(nth > 0, 0, newly_hit)) AS n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    word_counts_df = repartition_corpus(docs).select(
        document_key(), F.size(_split_words()).cast("bigint").alias("n_words")
    )
    return word_counts_df.join(contamination_df, "document", "left").selectExpr(
        "document.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, **search_options
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark window, preserving all columns."""
    matches_df = _match_windows(
        docs, _build_benchmark_windows(benchmark, window_words), **search_options
    )
    contaminated_df = materialize(matches_df.select("document").distinct())
    if contaminated_df.count() * _BYTES_PER_ROW <= MAX_BROADCAST_BYTES:
        contaminated_df = F.broadcast(contaminated_df)
    return docs.join(
        contaminated_df, document_key() == contaminated_df["document"], "left_anti"
    )


def find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, **search_options
) -> DataFrame:
    """Return ``(doc_id, item_id, start, end)`` for each window match, with zero-based word offsets.

    Text is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased. A window
    is ``window_words`` consecutive words of an ``(item_id, text)`` row, or the whole item if it is
    shorter. Items with null text or no words have no windows, and duplicate rows count once.

    Search options:

    * ``containment`` (1.0): minimum fraction of a window's shingles that must match by position.
    * ``shingle_words`` (2): number of words per shingle.
    * ``block_bytes``: larger benchmarks are searched sequentially in blocks of about this size.
    """
    windows_df = _build_benchmark_windows(benchmark, window_words)
    matches_df = salted_join(
        _match_windows(docs, windows_df, **search_options),
        windows_df,
        ["phrase"],
        ["document"],
    )
    return matches_df.select("document.doc_id", "item_id", "start", "end").distinct()


def _split_words() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]+"), "")


def _normalize_phrase(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), _UPPER, _UPPER.lower())


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct ``(item_id, phrase)`` rows, joining each window's words with spaces."""
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return materialize(
        benchmark.select(
            F.col("item_id").cast("string"),
            evaluate_once(_split_words()).alias("words"),
        )
        .filter("size(words) > 0")
        .withColumn("first", F.explode(start_positions))
        .select(
            "item_id",
            _normalize_phrase(F.slice("words", "first", window_words)).alias("phrase"),
        )
        .distinct()
    )


def _match_windows(
    docs: DataFrame,
    windows_df: DataFrame,
    containment: float = 1.0,
    shingle_words: int = 2,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the distinct ``(document, phrase, start, end)`` matches of the windows in ``docs``."""
    if not 0 < containment <= 1:
        raise ValueError("containment must lie above 0 and be at most 1")
    phrases_df = (
        windows_df.select("phrase")
        .distinct()
        .withColumn("size", F.size(F.split("phrase", " ")))
        .withColumn("width", F.least("size", F.lit(shingle_words)))
        .withColumn("shingles", F.expr("size - width + 1"))
        .withColumn(
            "needed", F.expr(f"ceil(shingles * CAST({containment} AS DECIMAL(10, 9)))")
        )
    )
    prefix_bytes_sql = (
        f"(shingles - needed + 1) * (octet_length(phrase) + {_BYTES_PER_ROW})"
    )
    total_bytes, widths = phrases_df.selectExpr(
        f"coalesce(sum(greatest({prefix_bytes_sql}, shingles * {_BYTES_PER_ROW})), 1)",
        "sort_array(collect_set(width))",
    ).first()
    num_blocks = math.ceil(total_bytes / block_bytes)

    # Use a generator so the key and word array are evaluated once per document, not once per word.
    tokenized_df = repartition_corpus(docs).select(
        F.inline(F.array(F.struct(document_key(), _split_words().alias("words"))))
    )
    shingles_df = _add_shingles(tokenized_df, widths or [shingle_words])
    block_id = F.pmod(F.xxhash64("phrase"), F.lit(num_blocks))
    block_matches = (
        materialize(
            _match_prefixes(
                shingles_df,
                _select_prefix_shingles(
                    phrases_df.filter(block_id == block), shingles_df, widths
                ),
            )
        )
        for block in range(num_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def _add_shingles(tokenized_df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``words`` into shingles of each width, adding ``position`` and a ``shingle`` hash.

    Hashing uses Spark's built-in ``lower``, which is cheaper than lowercasing only A-Z and can
    only produce extra candidates.
    """

    def hash_shingle(width: int) -> Column:
        words = (
            F.lower(F.get("words", F.col("position") + offset))
            for offset in range(width)
        )
        return F.xxhash64(F.lit(width), *words)

    hashes = [hash_shingle(width) for width in widths]
    exploded_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    ).drop("word")
    return exploded_df.withColumn(
        "shingle", F.explode(F.array(*hashes)) if hashes[1:] else hashes[0]
    )


def _select_prefix_shingles(
    phrases_df: DataFrame, corpus_shingles_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    phrase_shingles_df = materialize(
        reduce(
            DataFrame.union,
            (
                _add_shingles(
                    phrases_df.withColumn("words", F.split("phrase", " ")), [width]
                )
                .filter(f"width = {width} AND position < shingles")
                .drop("words")
                for width in widths or [1]
            ),
        ).withColumnRenamed("position", "offset")
    )
    frequencies_df = (
        corpus_shingles_df.select("shingle")
        .join(F.broadcast(phrase_shingles_df.select("shingle")), "shingle", "left_semi")
        .groupBy("shingle")
        .agg(F.count("*").alias("uses"))
    )
    frequency_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("uses"), "shingle", "offset"
    )
    # Materialize first, since the broadcast could time out waiting for a full corpus scan.
    return materialize(
        phrase_shingles_df.join(frequencies_df, "shingle", "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank <= shingles - needed + 1 AND uses > 0")
        .drop("rank", "uses")
    )


def _match_prefixes(corpus_shingles_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    candidate_phrase = _normalize_phrase(F.slice("words", F.col("start") + 1, "size"))
    overlap_sql = """size(filter(sequence(1, shingles), first ->
        slice(split(stretch, ' '), first, width) = slice(split(phrase, ' '), first, width)))"""
    return (
        corpus_shingles_df.join(F.broadcast(prefixes_df), "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start >= 0 AND start + size <= size(words)")
        .withColumn("stretch", evaluate_once(candidate_phrase))
        .drop("words")
        .filter(f"stretch = phrase OR (needed < shingles AND {overlap_sql} >= needed)")
        .selectExpr("document", "phrase", "start", "start + size AS end")
        .distinct()
    )
