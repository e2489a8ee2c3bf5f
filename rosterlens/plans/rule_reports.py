"""Jobs that build the report for each audit rule across all years."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators.joins import attach_teacher_names
from rosterlens.operators.ordering import top_n_per_group
from rosterlens.rules import names
from rosterlens.rules.audit import RULES, run_audit
from rosterlens.rules.staffing import NOT_IN_SYLLABUS
from rosterlens.schema import COURSE_KEY, EVENT_SLOT_COLUMNS, ROLES
from rosterlens.sources.tables import Tables

_ROLE_NAMES = [role.names for role in ROLES]


def _build_report(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    tables = Tables.stored(spark, data_dir)
    teachers = tables.teachers if "jmena" in RULES[rule].columns else None
    return run_audit(tables.courses, tables.timetable, teachers, [rule])[rule]


def no_guarantor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled courses with no guarantor."""
    return _build_report(spark, data_dir, "no_guarantor")


def multiple_guarantors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled courses with multiple guarantors, counting duplicate and malformed IDs."""
    return _build_report(spark, data_dir, "multiple_guarantors")


def missing_lecturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled courses that have lectures but declare no lecturer."""
    return _build_report(spark, data_dir, "missing_lecturer")


def missing_tutor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled courses that have tutorials but declare no tutor."""
    return _build_report(spark, data_dir, "missing_tutor")


def missing_seminar_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled courses that have seminars but declare no seminar leader."""
    return _build_report(spark, data_dir, "missing_seminar_leader")


def guarantor_not_teaching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly courses with a guarantor who is not declared in any teaching role."""
    return _build_report(spark, data_dir, "guarantor_not_teaching")


def guarantor_not_lecturing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report courses that have lectures and a guarantor who is not a declared lecturer."""
    return _build_report(spark, data_dir, "guarantor_not_lecturing")


def lecturer_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared lecturers who give none of the course's scheduled lectures."""
    return _build_report(spark, data_dir, "lecturer_without_events")


def tutor_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared tutors who lead none of the course's scheduled tutorials."""
    return _build_report(spark, data_dir, "tutor_without_events")


def seminar_leader_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared seminar leaders who lead none of the course's scheduled seminars."""
    return _build_report(spark, data_dir, "seminar_leader_without_events")


def lecturer_not_in_syllabus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lectures that are unstaffed or given by someone who is not a declared lecturer."""
    return _build_report(spark, data_dir, "lecturer_not_in_syllabus")


def tutor_not_in_syllabus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tutorials that are unstaffed or led by someone who is not a declared tutor."""
    return _build_report(spark, data_dir, "tutor_not_in_syllabus")


def seminar_leader_not_in_syllabus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seminars that are unstaffed or led by someone who is not a declared seminar leader."""
    return _build_report(spark, data_dir, "seminar_leader_not_in_syllabus")


def report_preview(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Return the first ``size`` rows of each report on teachers missing from the syllabus."""
    tables = Tables.stored(spark, data_dir)
    reports = run_audit(
        tables.courses, tables.timetable, rules=[r.name for r in NOT_IN_SYLLABUS]
    )
    order_by = ["zkratka", "katedra", "rok", "idno", *EVENT_SLOT_COLUMNS]
    preview = top_n_per_group(reports.united(*order_by), "rule", order_by, size).select(
        "rule", "row_no", *order_by
    )
    return attach_teacher_names(preview, tables.teachers)


def role_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report courses whose seminar leader names exactly match their lecturer or tutor names."""
    tables = Tables.stored(spark, data_dir)
    conflicts = names.role_conflict(tables.courses, tables.timetable)
    return conflicts.select(*COURSE_KEY, "semestr", "nazev", *_ROLE_NAMES)


def guarantor_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report courses whose guarantors do not teach or do not lecture, matching by name, not ID."""
    tables = Tables.stored(spark, data_dir)
    mismatches = names.guarantor_name_mismatch(tables.courses, tables.timetable)
    return mismatches.select(
        "check_name", *COURSE_KEY, "semestr", "garanti", *_ROLE_NAMES
    )
