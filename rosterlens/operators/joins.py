"""Skew-resistant joins for data dominated by a single course, department or teacher."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import as_column, all_not_null, quote_identifier
from rosterlens.session import estimated_bytes, shuffle_partitions
from rosterlens.storage.scratch import materialize

ROWS_PER_SALT = 64
MAX_LISTED_KEYS = 50
# Spark's default thresholds for broadcast joins and skewed partitions, respectively.
SMALL_LOOKUP_BYTES = 10 << 20
ONE_TASK_BYTES = 256 << 20


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    Spark skips skew optimisation when a join shares its shuffle with an upstream or downstream
    aggregation, as most audit joins would. Adding a hash of the join keys to the condition forces
    a separate shuffle without changing the result. A side that turns out small is still broadcast.
    """
    key_hash = f"hash({', '.join(map(quote_identifier, on))}) AS _key_hash"
    return (
        left.selectExpr("*", key_hash)
        .join(right.selectExpr("*", key_hash), [*on, "_key_hash"], how)
        .drop("_key_hash")
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the most frequent join keys, each with its number of salt buckets in ``_ways``.

    The result is capped at the number of shuffle partitions, so it can always be broadcast, and no
    key dropped by that cap has more rows than an average partition.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    keys = [as_column(name) for name in on]
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), *keys)
        .limit(num_partitions)
        .select(
            *keys,
            F.least(
                F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(num_partitions)
            ).alias("_ways"),
        )
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot and null keys with a hash of ``salt_columns``.

    Only the ``lookup`` rows for hot keys are replicated. Unlike ``skew_join``, this does not rely
    on AQE, but it costs an extra pass over the join keys of ``df``.
    """
    hot_keys = F.broadcast(find_hot_keys(df, on))
    num_salts = F.coalesce("_ways", F.lit(1))
    row_num_salts = F.when(all_not_null(*on), num_salts).otherwise(
        shuffle_partitions(df.sparkSession)
    )
    salt = F.pmod(F.xxhash64(*map(as_column, salt_columns)), row_num_salts)
    salted = df.join(hot_keys, list(on), "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*on, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting it if a hot key could overload a task.

    Salting and its extra pass are skipped if ``lookup`` is small enough to broadcast or ``df``
    fits in a single task. The result is the same either way.
    """
    if _needs_salting(df, lookup):
        return salted_join(df, lookup, on, salt_columns, how)
    return skew_join(df, lookup, on, how)


def _needs_salting(df: DataFrame, lookup: DataFrame) -> bool:
    return (
        estimated_bytes(lookup) > SMALL_LOOKUP_BYTES
        and estimated_bytes(df) > ONE_TASK_BYTES
    )


class ScanFilter:
    """Pushes filters down to the scans of tables that will be joined with ``keys``.

    A small key set becomes literal predicates that prune partitions and row groups. For a large
    key set, no predicates are added and the join does the filtering.
    """

    def __init__(self, keys: DataFrame, columns: Sequence[str]):
        self._keys = (
            keys.select(*columns).distinct().limit(MAX_LISTED_KEYS + 1).collect()
        )
        self.is_selective = len(self._keys) <= MAX_LISTED_KEYS

    def __call__(self, df: DataFrame, *columns: str) -> DataFrame:
        for name in columns if self.is_selective else ():
            df = df.filter(
                F.col(name).isin(sorted({key[name] for key in self._keys} - {None}))
            )
        return df


def anti_join_aggregated(
    groups: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the aggregated ``groups`` that have no match in the distinct ``keys``.

    Spark may push an anti join below the aggregation, where the data is still skewed. An outer
    join stays above the aggregation and reuses its shuffle.
    """
    marked_keys = keys.selectExpr(*map(quote_identifier, on), "true AS _matched")
    return (
        groups.join(marked_keys, list(on), "left")
        .filter("_matched IS NULL")
        .drop("_matched")
    )


def attach_teacher_names(
    df: DataFrame, teachers: DataFrame | None, id_column: str = "idno"
) -> DataFrame:
    """Add the teacher's name as ``jmena``. Rows with a null or unmatched ID get a null name."""
    if teachers is None:
        return df.withColumn("jmena", F.lit(None).cast("string"))
    names = teachers.selectExpr(
        f"ucit_idno AS {quote_identifier(id_column)}", "nazev AS jmena"
    )
    if _needs_salting(df, names):
        # Salting reads the input twice, which could otherwise recompute an entire audit.
        df = materialize(df)
    joined = lookup_join(df, names, [id_column], df.columns, "left")
    return joined.selectExpr(*map(quote_identifier, df.columns), "jmena")
