"""Normalisation of the raw, string-typed catalogue and timetable into the schemas checks expect.

The ``scope`` parameter names extra key columns present in both tables, such as a request ID. Rows
with different scope values belong to separate audits and are never joined or grouped together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_non_empty, all_not_null
from rosterlens.functions.text import course_identifier
from rosterlens.operators.frames import parse_id_lists, require_columns
from rosterlens.operators.joins import skew_join
from rosterlens.schema import (
    COURSE_COLUMNS,
    COURSE_KEY,
    EVENT_COURSE_KEY,
    EVENT_SLOT_COLUMNS,
    EVENT_TEACHERS,
    EVENT_TYPE,
    QUANTITIES,
    STAFF_LISTS,
)

_COURSE_LIST_COLUMNS = (*STAFF_LISTS.values(), "hod_za_sem_komb_forma", *QUANTITIES)
_EVENT_LIST_COLUMNS = ("ucit_idno_ucitel", EVENT_TEACHERS)


def normalize_courses(courses: DataFrame) -> DataFrame:
    """Parse ID lists and quantities and add ``identifier``; other columns pass through.

    A quantity such as ``1,5`` holds two values. Each row is exploded into one record per
    combination of values in its three quantity columns.
    """
    require_columns(courses, (*COURSE_KEY, *_COURSE_LIST_COLUMNS), "courses")
    records = _parse_lists(courses, _COURSE_LIST_COLUMNS)
    return records.withColumn("identifier", course_identifier("katedra", "zkratka"))


def flag_records(courses: DataFrame, flags_expr: str) -> DataFrame:
    """Return each normalised record once per row that the SQL generator ``flags_expr`` yields.

    Few records are flagged, so list columns the generator does not reference are parsed after it.
    """
    require_columns(courses, (*COURSE_KEY, *_COURSE_LIST_COLUMNS), "courses")
    referenced = [name for name in _COURSE_LIST_COLUMNS if name in flags_expr]
    flagged = _parse_lists(courses, referenced).selectExpr("*", flags_expr)
    return _parse_lists(
        flagged, [name for name in _COURSE_LIST_COLUMNS if name not in referenced]
    )


def _parse_lists(courses: DataFrame, columns: Sequence[str]) -> DataFrame:
    records = parse_id_lists(courses, columns)
    for quantity in (name for name in columns if name in QUANTITIES):
        records = records.withColumn(quantity, F.explode_outer(quantity))
    return records


def normalize_timetable(timetable: DataFrame) -> DataFrame:
    """Parse teacher IDs, rename the course code, add ``identifier`` and drop ``semestr``."""
    require_columns(
        timetable, (*EVENT_COURSE_KEY, EVENT_TYPE, *_EVENT_LIST_COLUMNS), "timetable"
    )
    return (
        parse_id_lists(timetable.drop("semestr"), _EVENT_LIST_COLUMNS)
        .transform(rename_course_code)
        .withColumn("identifier", course_identifier("katedra", "zkratka"))
    )


def rename_course_code(timetable: DataFrame) -> DataFrame:
    """Rename the course code column to match the catalogue."""
    return timetable.withColumnRenamed("predmet", "zkratka")


def event_teachers(timetable: DataFrame) -> DataFrame:
    """Return one row per event and teacher. Unstaffed events are kept with a null ``idno``."""
    teacher_id = F.explode_outer(EVENT_TEACHERS).alias("idno")
    return normalize_timetable(timetable).select(
        "katedra",
        "zkratka",
        "identifier",
        teacher_id,
        EVENT_TYPE,
        "rok",
        *EVENT_SLOT_COLUMNS,
    )


def filter_dated_events(timetable: DataFrame) -> DataFrame:
    """Drop placeholder events that have no start date."""
    return timetable.filter(all_non_empty("datum_od"))


def course_keys(courses: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct course keys, excluding those with a null year, department or code."""
    return (
        courses.filter(all_not_null(*COURSE_KEY)).select(*scope, *COURSE_KEY).distinct()
    )


def scheduled_courses(
    records: DataFrame, timetable: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct records whose course has at least one event of any type."""
    join_key = [*scope, *COURSE_KEY]
    scheduled_keys = rename_course_code(timetable).select(*join_key).distinct()
    # Avoid a semi join: Spark would push it down to the raw records and shuffle them all.
    return skew_join(records.distinct(), scheduled_keys, join_key)


def deduplicate_courses(
    courses: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per course, with the raw ``columns`` of the record that sorts first.

    Records are compared column by column in schema order, nulls first, so the result does not
    depend on partitioning. Columns after the last requested one cannot affect it and are not read.
    """
    last_index = max(map(COURSE_COLUMNS.index, columns))
    sort_columns = [
        name for name in COURSE_COLUMNS[: last_index + 1] if name not in COURSE_KEY
    ]
    return (
        courses.filter(all_not_null(*COURSE_KEY))
        .groupBy(*scope, *COURSE_KEY)
        .agg(F.min(F.struct(*sort_columns)).alias("record"))
        .select(*scope, *COURSE_KEY, *(f"record.{name}" for name in columns))
    )
