"""Timetable analysis jobs: clashes, teaching load, jointly taught courses and teacher groups."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators import groups, meetings
from rosterlens.operators.joins import attach_teacher_names
from rosterlens.sources.tables import Tables


def teacher_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a teacher is double-booked."""
    return meetings.teacher_clashes(Tables.stored(spark, data_dir).timetable)


def room_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping events booked in the same room."""
    return meetings.room_clashes(Tables.stored(spark, data_dir).timetable)


def teaching_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate teaching days and minutes per teacher and year, counting overlapping time once."""
    tables = Tables.stored(spark, data_dir)
    workload = attach_teacher_names(
        meetings.teaching_load(tables.timetable), tables.teachers
    )
    return workload.select("rok", "idno", "jmena", "teaching_days", "teaching_minutes")


def jointly_taught_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group course codes that are taught together and should therefore have matching syllabi."""
    return groups.jointly_taught_courses(Tables.stored(spark, data_dir).timetable)


def joint_syllabus_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of jointly taught courses whose syllabi declare different teachers."""
    tables = Tables.stored(spark, data_dir)
    return groups.joint_syllabus_conflicts(tables.courses, tables.timetable)


def shared_staff_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teachers connected by shared courses, so auditing a group covers all co-teachers."""
    return groups.shared_staff_groups(Tables.stored(spark, data_dir).timetable)
