"""A less strict audit for draft timetables."""

from pyspark.sql import DataFrame

from rosterlens.operators.frames import union_all
from rosterlens.operators.normalize import filter_dated_events, scheduled_courses
from rosterlens.operators.staff import idle_teachers
from rosterlens.rules import records, staffing
from rosterlens.rules.audit import find_problems
from rosterlens.schema import COURSE_KEY, ROLES

_NOT_IN_SYLLABUS = [rule.name for rule in staffing.NOT_IN_SYLLABUS]

DATED_RULES = (
    *(rule.name for rule in records.RULES),
    *(f"idle_{role.name}" for role in ROLES),
    *_NOT_IN_SYLLABUS,
)


def dated_findings(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return the findings for ``DATED_RULES``.

    An undated event still marks its course as scheduled, but is ignored by the teacher checks. A
    declared teacher is reported only if they have no dated event in any course.
    """
    dated_events = filter_dated_events(timetable)
    idle_staff = idle_teachers(courses, dated_events)
    return union_all(
        [
            find_problems(courses, dated_events, _NOT_IN_SYLLABUS),
            scheduled_courses(
                records.find_violations(courses, records.RULES, scope=()), timetable
            ),
            idle_staff.selectExpr("'idle_' || role AS rule", *COURSE_KEY, "idno"),
        ]
    )
