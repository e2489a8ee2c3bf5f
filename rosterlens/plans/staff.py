"""Jobs that compare declared staff with the timetable, supplementing the thirteen audit rules."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import staff
from rosterlens.operators.assignments import ASSIGNMENT_KEY
from rosterlens.operators.joins import attach_teacher_names
from rosterlens.sources.tables import Tables
from rosterlens.storage.scratch import checkpoint, new_scratch_path
from rosterlens.storage.table import StoredTable


def course_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared and scheduled teachers for each course and role."""
    tables = Tables.stored(spark, data_dir)
    return staff.course_staff(tables.courses, tables.timetable)


def staff_without_any_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared teachers with no event in their role, including roles with no events at all."""
    tables = Tables.stored(spark, data_dir)
    unscheduled_staff = staff.staff_without_any_events(tables.courses, tables.timetable)
    return attach_teacher_names(unscheduled_staff, tables.teachers, "ucitele_bez_hodin")


def staff_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each declared teacher ID with the name at the same position in the syllabus."""
    return staff.staff_pairs(Tables.stored(spark, data_dir).courses).drop(
        "nazev", "repeated"
    )


def misnamed_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared IDs paired with another person's name, which can misattribute findings."""
    tables = Tables.stored(spark, data_dir)
    return staff.misnamed_staff(tables.courses, tables.teachers)


def idle_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared teachers who have no teaching events that year and may have left."""
    tables = Tables.stored(spark, data_dir)
    return staff.idle_teachers(tables.courses, tables.timetable)


def staff_in_unused_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teachers declared for a role that has no teaching hours in their course."""
    tables = Tables.stored(spark, data_dir)
    return staff.staff_in_unused_role(tables.courses, tables.timetable)


def hours_against_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find course roles with syllabus hours but no timetable events, or vice versa."""
    tables = Tables.stored(spark, data_dir)
    return staff.hours_against_events(tables.courses, tables.timetable)


def teacher_duty_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and scheduled event types for each teacher and course."""
    tables = Tables.stored(spark, data_dir)
    return staff.duty_matrix(tables.courses, tables.timetable)


def guarantor_not_in_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guarantors with no event or no lecture in their course, regardless of the syllabus."""
    tables = Tables.stored(spark, data_dir)
    unscheduled_guarantors = staff.guarantors_not_in_timetable(
        tables.courses, tables.timetable
    )
    return attach_teacher_names(unscheduled_guarantors, tables.teachers)


def syllabus_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile declared staff with the timetable and merge the corrections into ``staff``.

    The table is initialized with the declared staff. Only the diff against the corrected staff is
    written, in a single merge, so reruns are idempotent. Returns the corrections.
    """
    output_dir = output_dir or new_scratch_path(spark, "syllabus_corrections")
    tables = Tables.stored(spark, data_dir)
    corrections = checkpoint(
        staff.syllabus_corrections(tables.courses, tables.timetable)
    )

    key = list(ASSIGNMENT_KEY)
    table = StoredTable(spark, f"{output_dir}/staff", key)
    if not table.exists():
        table.replace(corrections.filter("correction <> 'add'").select(key))
    current = table.read()
    desired = corrections.filter("correction <> 'remove'").select(key)
    table.merge(
        desired.join(current, key, "left_anti"), current.join(desired, key, "left_anti")
    )
    return corrections
