"""Unsupervised quality filtering: two fixed rules, then robust multivariate outlier detection.

Uses only DataFrame expressions. Texts are scanned once, and later stages use only their counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import as_column
from rosterlens.llm.documents import repartition_corpus
from rosterlens.llm.mcd import chi_square_quantile, with_robust_distances
from rosterlens.llm.text_statistics import compute_text_statistics
from rosterlens.storage.scratch import materialize

# Maps each statistic, transformed to be approximately normal, to its minimum spread.
# All are ratios, so length alone never makes a text an outlier.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    # This ratio is noisy for texts with very few lines, so shrink it towards zero.
    "asin(sqrt(n_dup_lines / (n_lines + 3)))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail_probability: float = 1e-6,
    **estimator_kwargs,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each row.

    A text fails the base rules if it has too few words or too many repeated words; null and empty
    texts always fail. The rest are compared within their ``group_by`` group (null is a valid group
    key) and are kept unless their squared Mahalanobis ``distance`` exceeds the chi-square quantile
    at ``1 - tail_probability``. If there are too few texts for an estimate, none is treated as an
    outlier. ``estimator_kwargs`` are passed to ``with_robust_distances``.
    """
    group_path = F.array(*(as_column(name).cast("string") for name in group_by)).cast(
        "array<string>"
    )
    counts_df = materialize(
        compute_text_statistics(
            repartition_corpus(docs, group_path.alias("path")), "doc_id", "path"
        )
    )
    is_repetitive = f"100 * n_repeat_words > {max_repeat_percent} * n_words"
    fails_base_rules = f"n_words < {max(min_words, 1)} OR {is_repetitive}"
    vectors_df = counts_df.selectExpr(
        "*",
        f"{fails_base_rules} AS base_failed",
        f"IF({fails_base_rules}, NULL, array({', '.join(_STATISTICS)})) AS vector",
    )
    threshold = chi_square_quantile(1 - tail_probability, len(_STATISTICS))
    is_inlier = F.coalesce(F.col("distance") <= threshold, F.lit(True))
    return with_robust_distances(
        vectors_df, list(_STATISTICS.values()), **estimator_kwargs
    ).select(
        *counts_df.drop("path").columns,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        "distance",
    )
