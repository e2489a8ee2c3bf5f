"""Data quality profiles for checking that pulled data is complete and plausible."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import (
    all_non_empty,
    sql_literal,
    evaluate_once,
    all_not_null,
    quote_identifier,
)
from rosterlens.functions.numbers import parse_id_list, parse_integer
from rosterlens.operators.frames import text_columns, union_all
from rosterlens.schema import EVENT_TEACHERS, EVENT_TYPE, ROLES

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_COLUMNS_PER_PASS = 30


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls and empty strings in each column.

    Each column is read once. Spark disables code generation for very wide aggregations, so the
    columns are aggregated in parallel batches.
    """
    string_columns = text_columns(df)

    def build_counts_expr(name: str) -> str:
        column = quote_identifier(name)
        empty_count = (
            f"count(*) FILTER (WHERE {column} = '')" if name in string_columns else "0L"
        )
        return f"""struct({sql_literal(name)} AS column_name, count(*) AS total_rows,
                          count(*) - count({column}) AS null_rows, {empty_count} AS empty_rows)"""

    return union_all(
        df.selectExpr(f"array({', '.join(map(build_counts_expr, batch))}) AS counts")
        for batch in batched(df.columns, _COLUMNS_PER_PASS)
    ).selectExpr("inline(counts)")


def event_types(timetable: DataFrame) -> DataFrame:
    """Count rows and departments per raw event type, and flag the types the audit rules cover."""
    is_audited = (
        F.col(EVENT_TYPE).isin(*(role.event_type for role in ROLES)).eqNullSafe(True)
    )
    return (
        timetable.groupBy(EVENT_TYPE)
        .agg(
            F.count("*").alias("event_rows"),
            F.count_distinct("katedra").alias("departments"),
        )
        .withColumn("audited", is_audited)
    )


def approx_distinct_profile(timetable: DataFrame) -> DataFrame:
    """Estimate distinct events, courses and teachers per year; the total row has a null year."""
    sketch_keys = {
        "events": F.when(all_non_empty("roak_idno"), F.xxhash64("roak_idno")),
        "courses": F.when(
            all_not_null("katedra", "predmet"), F.xxhash64("katedra", "predmet")
        ),
        "teachers": F.col("idno"),
    }
    yearly = (
        timetable.filter(all_not_null("rok"))
        .withColumn("idno", F.explode_outer(parse_id_list(EVENT_TEACHERS)))
        .groupBy("rok")
        .agg(
            *(
                F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            )
        )
    )
    overall = yearly.agg(
        *(F.hll_union_agg(name, True).alias(name) for name in sketch_keys)
    )
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        "rok", *(F.hll_sketch_estimate(name).alias(name) for name in sketch_keys)
    )


def approx_occupancy_quantiles(timetable: DataFrame) -> DataFrame:
    """Estimate students-per-seat quantiles and count overfull events, per year and event type."""
    occupancy = F.expr("students / seats")
    quantiles = F.percentile_approx(occupancy, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        timetable.withColumn("students", evaluate_once(parse_integer("obsazeni")))
        .withColumn("seats", evaluate_once(parse_integer("kapacita_mistnosti")))
        .filter("students >= 0 AND seats > 0")
        .groupBy("rok", EVENT_TYPE)
        .agg(
            F.expr("count(*) AS event_rows"),
            F.expr("count_if(students > seats) AS overfull"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )
