"""Change detection between consecutive pulls of a department's timetable."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_non_empty
from rosterlens.functions.lists import array_to_string, collect_sorted_set
from rosterlens.functions.numbers import parse_id_list
from rosterlens.operators.joins import skew_join
from rosterlens.schema import EVENT_TEACHERS

_PULL_KEY = ("katedra", "rok")


def pull_pairs(pulls: DataFrame) -> DataFrame:
    """Pair consecutive pulls as ``previous_id`` and ``later_id``.

    Each pair yields two rows, one per ``response_id``. Pulls are sorted in hourly buckets, and the
    first pull of a bucket is linked to the last of the previous one. This avoids a single-task
    sort even for a department that is polled constantly.
    """
    pulls = pulls.withColumn("hour", F.expr("left(CAST(fetched_at AS STRING), 13)"))
    hour_key = [*_PULL_KEY, "hour"]
    cross_hour_window = Window.partitionBy(*_PULL_KEY).orderBy("last")
    previous_hour_ids = (
        pulls.groupBy(*hour_key)
        .agg(F.expr("max(struct(fetched_at, response_id)) AS last"))
        .select(
            *hour_key,
            F.lag("last.response_id").over(cross_hour_window).alias("carried"),
        )
    )
    within_hour_window = Window.partitionBy(*hour_key).orderBy(
        "fetched_at", "response_id"
    )
    return (
        pulls.withColumn("previous_id", F.lag("response_id").over(within_hour_window))
        .transform(skew_join, previous_hour_ids, hour_key)
        .selectExpr(
            "coalesce(previous_id, carried) AS previous_id", "response_id AS later_id"
        )
        .filter("previous_id IS NOT NULL")
        .selectExpr("*", "explode(array(previous_id, later_id)) AS response_id")
    )


def _aggregate_teachers(id_column: str) -> Column:
    """Collect an event's teachers from one pull of a pair, or null if that pull lacks the event."""
    is_in_pull = F.col("response_id") == F.col(id_column)
    return F.when(
        F.bool_or(is_in_pull), collect_sorted_set(F.when(is_in_pull, F.col("idno")))
    )


def pull_changes(records: DataFrame) -> DataFrame:
    """Find ``added``, ``removed`` and ``restaffed`` events in the records of ``pull_pairs``."""
    id_columns = {"teachers_before": "previous_id", "teachers_after": "later_id"}
    change_kind = """CASE WHEN teachers_before IS NULL THEN 'added'
                     WHEN teachers_after IS NULL THEN 'removed' ELSE 'restaffed' END"""
    return (
        records.filter(all_non_empty("roak_idno"))
        .withColumn("idno", F.explode_outer(parse_id_list(EVENT_TEACHERS)))
        .groupBy("later_id", "previous_id", "roak_idno")
        .agg(
            *(
                _aggregate_teachers(id_column).alias(name)
                for name, id_column in id_columns.items()
            )
        )
        .filter("NOT teachers_before <=> teachers_after")
        .select(
            F.col("later_id").alias("response_id"),
            "previous_id",
            "roak_idno",
            F.expr(change_kind).alias("change_kind"),
            *(array_to_string(name).alias(name) for name in id_columns),
        )
    )
