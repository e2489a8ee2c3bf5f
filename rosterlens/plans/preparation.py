"""Jobs that parse, deduplicate and explode the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import normalize
from rosterlens.operators.frames import (
    digest,
    deduplicate_with_counts,
    drop_conflicting_keys,
)
from rosterlens.operators.joins import attach_teacher_names
from rosterlens.schema import (
    COURSE_KEY,
    COURSE_LONG_TEXT_COLUMNS,
    EVENT_COURSE_KEY,
    EVENT_TEACHERS,
    EVENT_TYPE,
    GUARANTORS,
    QUANTITIES,
    STAFF_LISTS,
)
from rosterlens.sources.tables import Tables


def normalize_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue records with ID arrays, numeric quantities and a course identifier."""
    courses = normalize.normalize_courses(Tables.stored(spark, data_dir).courses)
    parsed_columns = [*STAFF_LISTS.values(), "hod_za_sem_komb_forma", *QUANTITIES]
    return courses.select(*COURSE_KEY, "identifier", "semestr", *parsed_columns)


def normalize_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timetable rows with teacher ID arrays and the catalogue's key and identifier."""
    events = normalize.normalize_timetable(Tables.stored(spark, data_dir).timetable)
    return events.select(
        "roak_idno",
        *COURSE_KEY,
        "identifier",
        EVENT_TYPE,
        "ucit_idno_ucitel",
        EVENT_TEACHERS
    )


def event_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the timetable to one row per event and teacher, and join teacher names."""
    tables = Tables.stored(spark, data_dir)
    return attach_teacher_names(
        normalize.event_teachers(tables.timetable), tables.teachers
    )


def scheduled_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit's input: distinct catalogue records with at least one event."""
    tables = Tables.stored(spark, data_dir)
    courses = normalize.normalize_courses(
        digest(tables.courses, COURSE_LONG_TEXT_COLUMNS)
    )
    scheduled = normalize.scheduled_courses(courses, tables.timetable)
    return scheduled.select(*COURSE_KEY, "semestr", "nazev", *QUANTITIES)


def distinct_across_semesters(
    spark: SparkSession,
    data_dir: str,
    ignore: Sequence[str] = ("semestr", "fetched_at"),
) -> DataFrame:
    """Deduplicate timetable rows across semesters and pulls, counting occurrences of each row."""
    deduplicated = deduplicate_with_counts(
        Tables.stored(spark, data_dir).timetable, ignore
    )
    columns = [
        "roak_idno",
        *EVENT_COURSE_KEY,
        EVENT_TYPE,
        EVENT_TEACHERS,
        "mistnost",
        "obsazeni",
    ]
    return deduplicated.select(
        *(name for name in columns if name not in ignore), "copies"
    )


def unique_code_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue records uniquely identified by year and course code, ignoring semester."""
    courses = digest(
        Tables.stored(spark, data_dir).courses.drop("semestr"), COURSE_LONG_TEXT_COLUMNS
    )
    key = ["rok", "zkratka"]
    return drop_conflicting_keys(courses, key).select(
        *key, "katedra", "nazev", GUARANTORS
    )
