"""Rules that compare teachers by name, for data with unreliable IDs.

Name lists are compared as whole strings, so order and whitespace matter. Nulls and empty strings
satisfy neither equality nor inequality checks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import (
    matching_labels,
    matching_labels_sql,
    all_not_null,
)
from rosterlens.functions.lists import null_to_empty_array
from rosterlens.functions.numbers import parse_id_list, parse_integer
from rosterlens.operators.frames import digest, empty_to_null, drop_conflicting_keys
from rosterlens.operators.joins import skew_join
from rosterlens.operators.normalize import (
    flag_records,
    rename_course_code,
    scheduled_courses,
)
from rosterlens.rules.records import is_taught
from rosterlens.schema import (
    COURSE_LONG_TEXT_COLUMNS,
    EVENT_TEACHERS,
    GUARANTORS,
    LECTURER,
    QUANTITIES,
    ROLES,
    SEMINAR_LEADER,
    Role,
)


def _guarantor_not_named_sql(*roles: Role) -> str:
    any_taught = " OR ".join(map(is_taught, roles))
    names_differ = " AND ".join(f"{role.names} NOT IN ('', garanti)" for role in roles)
    return f"({any_taught}) AND garanti <> '' AND {names_differ}"


_NOT_TEACHING = _guarantor_not_named_sql(*ROLES)
_NOT_LECTURING = _guarantor_not_named_sql(LECTURER)
_ROLE_CONFLICT = f"""{is_taught(LECTURER)} AND {is_taught(SEMINAR_LEADER)}
                     AND seminarici <> '' AND seminarici IN (prednasejici, cvicici)"""

EXPORT_RULES = {
    "no_guarantor": "garanti IS NULL",
    "multiple_guarantors": f"contains({GUARANTORS}, ', ')",
    **{
        f"missing_{role.name}": f"{is_taught(role)} AND {role.names} IS NULL"
        for role in ROLES
    },
    "role_conflict": _ROLE_CONFLICT,
    "guarantor_not_teaching": _NOT_TEACHING,
    "guarantor_not_lecturing": _NOT_LECTURING,
}


def _find_failing_records(
    courses: DataFrame, timetable: DataFrame, checks: Mapping[str, str]
) -> DataFrame:
    """Return one row per distinct scheduled record and ``check_name`` whose condition it meets."""
    failing = flag_records(
        courses, f"explode({matching_labels_sql(checks)}) AS check_name"
    )
    return scheduled_courses(digest(failing, COURSE_LONG_TEXT_COLUMNS), timetable).drop(
        *COURSE_LONG_TEXT_COLUMNS
    )


def role_conflict(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find records with lectures and seminars whose seminar leaders are the lecturers or tutors."""
    return _find_failing_records(courses, timetable, {"conflict": _ROLE_CONFLICT}).drop(
        "check_name"
    )


def guarantor_name_mismatch(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find records whose guarantors differ from all roles (``teach``) or lecturers (``lecture``)."""
    return _find_failing_records(
        courses, timetable, {"teach": _NOT_TEACHING, "lecture": _NOT_LECTURING}
    )


def audit_exports(
    courses: DataFrame, timetable: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Audit exports of one department and year each, returning one row per ``rule`` and code.

    Within an export, the code alone identifies a course. Scheduled courses are checked against
    ``EXPORT_RULES``. ``idle_teacher`` flags a course, scheduled or not, that has a single record
    and declares a teacher who does not appear in the timetable.
    """
    course_key = [*scope, "zkratka"]
    violations = (
        empty_to_null(courses, ["garanti", *(role.names for role in ROLES)])
        .withColumns({name: parse_integer(name) for name in QUANTITIES})
        .select(*course_key, F.explode(matching_labels(EXPORT_RULES)).alias("rule"))
        .distinct()
        .join(rename_course_code(timetable).select(*course_key).distinct(), course_key)
    )
    staff_ids = F.concat(
        *(null_to_empty_array(parse_id_list(role.ids)) for role in ROLES)
    )
    declared_staff = (
        drop_conflicting_keys(
            digest(courses.drop("semestr"), COURSE_LONG_TEXT_COLUMNS), course_key
        )
        .select(*course_key, F.explode(staff_ids).alias("idno"))
        .filter(all_not_null("idno"))
    )
    scheduled_staff = timetable.select(
        *scope, F.explode(parse_id_list(EVENT_TEACHERS)).alias("idno")
    ).distinct()
    idle_staff = skew_join(
        declared_staff, scheduled_staff, [*scope, "idno"], "left_anti"
    )
    return violations.unionByName(
        idle_staff.selectExpr(*course_key, "'idle_teacher' AS rule").distinct()
    )
