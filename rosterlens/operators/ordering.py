"""Latest-record, top-N, rank and row-number operators that avoid single-task sorts of a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.operators.joins import skew_join
from rosterlens.storage.scratch import checkpoint, materialize


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, nulls lowest; other columns break ties."""
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*key, *order_by)),
    ]
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(*sort_columns)).alias("_newest"))
        .selectExpr(
            *(name if name in key else f"_newest.{name}" for name in df.columns)
        )
    )


def filter_newer_records(
    df: DataFrame, existing: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep rows newer by ``order_by`` than all ``existing`` rows with the same key (null-safe)."""
    key_struct = F.struct(*key)
    version = F.struct(*order_by)
    existing_versions = existing.select(
        key_struct.alias("_key"), version.alias("_version")
    )
    is_stale = (key_struct == F.col("_key")) & (version <= F.col("_version"))
    return df.join(existing_versions, is_stale, "left_anti")


def top_n_per_group(
    df: DataFrame, group_by: str, order_by: Sequence[str], size: int
) -> DataFrame:
    """Return the first ``size`` rows per group (ascending, nulls first), numbered in ``row_no``.

    Spark applies the limit within each task, so only each task's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(F.col("row_no") <= size)


def rank_by_count(
    df: DataFrame, group_by: str, count_column: str, rank_column: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``count_column``; ties share a rank.

    Ranks are computed from a histogram. Counts that sum to n have fewer than sqrt(2n) distinct
    values, so the histogram stays small even for large inputs.
    """
    df = checkpoint(df)
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(group_by).orderBy(F.desc(count_column))
    )
    ranks = (
        df.groupBy(group_by, count_column)
        .agg(F.count("*").alias("_rows"))
        .select(
            group_by,
            count_column,
            (cumulative_count - F.col("_rows") + 1).alias(rank_column),
        )
    )
    return skew_join(df, ranks, [group_by, count_column]).select(
        *df.columns, rank_column
    )


def number_rows(
    df: DataFrame, group_by: str, order_by: Sequence[str], tasks: int
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, sorting large groups across multiple tasks.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus the
    group's row count in earlier partitions. Generated IDs are materialised before use because a
    task retry would produce different ones. The ``group_by`` column must not contain nulls.
    """
    sort_key = [group_by, *order_by, "_id"]
    with_ids = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
    partitioned = materialize(
        with_ids.repartitionByRange(tasks, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(group_by).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(group_by, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(group_by, "_range", (cumulative_count - F.col("_last")).alias("_shift"))
    )
    return skew_join(partitioned, offsets, [group_by, "_range"]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("row_no")
    )
