"""The six rules that compare a role's declared teachers with the teachers of its events.

Events are first deduplicated to (teacher, course, role) assignments, so join sizes do not depend
on a course's event count. An invalid ID token is parsed as null and never matches a teacher.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import matching_labels, all_not_null, map_values
from rosterlens.functions.lists import is_member, array_to_string, null_to_empty_array
from rosterlens.operators.assignments import (
    compare_assignments,
    join_declared_and_scheduled,
    get_declared_assignments,
    get_event_assignments,
    get_syllabi,
    with_declared,
)
from rosterlens.operators.joins import attach_teacher_names, lookup_join, skew_join
from rosterlens.rules.rule import Rule
from rosterlens.schema import (
    COURSE_KEY,
    EVENT_SLOT_COLUMNS,
    EVENT_TYPE,
    LECTURER,
    ROLES,
    SEMINAR_LEADER,
    TUTOR,
    Role,
)


@dataclass(frozen=True)
class StaffingRule(Rule):
    """A rule violated by a ``role`` assignment found only on ``side`` (declared or scheduled)."""

    role: Role
    side: ClassVar[str]

    @property
    def premise(self) -> str:
        return self.role.name

    def sources(self) -> list[str]:
        source_by_column = {self.role.names: "names", self.role.ids: "declared"}
        return [source_by_column.get(name, name) for name in self.columns]


class WithoutEventsRule(StaffingRule):
    """Flags declared teachers who teach none of the role's events."""

    side = "declared"

    @classmethod
    def of(cls, role: Role, stem: str) -> "WithoutEventsRule":
        """Create the rule for a role, using ``stem`` as the report's file stem."""
        columns = (
            *COURSE_KEY,
            role.names,
            role.ids,
            "idno",
            "ucitele_bez_hodin",
            "jmena",
        )
        return cls(f"{role.name}_without_events", stem, columns, role)


class NotInSyllabusRule(StaffingRule):
    """Flags events that are unstaffed or whose teacher is not declared for the role."""

    side = "scheduled"

    @classmethod
    def of(cls, role: Role, stem: str) -> "NotInSyllabusRule":
        """Create the rule for a role, using ``stem`` as the report's file stem."""
        event_columns = (
            "katedra",
            "zkratka",
            "idno",
            EVENT_TYPE,
            "rok",
            *EVENT_SLOT_COLUMNS,
        )
        course_columns = ("katedra_right", "nazev", role.names, role.ids)
        return cls(
            f"{role.name}_not_in_syllabus",
            stem,
            (*event_columns, *course_columns, "jmena"),
            role,
        )

    @property
    def sorted_by(self) -> str:
        return "zkratka"


WITHOUT_EVENTS = (
    WithoutEventsRule.of(LECTURER, "prednasejici_bez_prednasek"),
    WithoutEventsRule.of(TUTOR, "cvicici_bez_cviceni"),
    WithoutEventsRule.of(SEMINAR_LEADER, "seminarici_bez_seminare"),
)
NOT_IN_SYLLABUS = (
    NotInSyllabusRule.of(LECTURER, "prednasky_bez_prednasejicich"),
    NotInSyllabusRule.of(TUTOR, "cviceni_bez_cvicich"),
    NotInSyllabusRule.of(SEMINAR_LEADER, "seminare_bez_seminaricich"),
)


def roles_of(rules: Sequence[StaffingRule]) -> list[Role]:
    """Return the distinct roles covered by the rules."""
    return [role for role in ROLES if any(rule.role == role for rule in rules)]


def rule_name_for_role(rules: Sequence[StaffingRule]) -> Column:
    """Map the ``role`` column to its rule's name. All ``rules`` must be of the same type."""
    return map_values("role", {rule.role.name: rule.name for rule in rules})


def offences(
    courses: DataFrame,
    timetable: DataFrame,
    rules: Sequence[StaffingRule],
    scope: Sequence[str],
) -> DataFrame:
    """Return one row per rule, course and violating teacher, ignoring the rule's ``premise``."""
    roles = roles_of(rules)
    conditions = {
        rule.name: f"role = '{rule.role.name}' AND {rule.side}" for rule in rules
    }
    return (
        get_declared_assignments(courses, roles, scope)
        .transform(compare_assignments, get_event_assignments(timetable, roles, scope))
        .filter("declared <> scheduled OR idno IS NULL")
        .select(
            *scope,
            F.explode(matching_labels(conditions)).alias("rule"),
            *COURSE_KEY,
            "idno",
        )
    )


def undeclared_teachers(
    assignments: DataFrame,
    course_syllabi: DataFrame,
    roles: Sequence[Role] = ROLES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return assignments missing from the syllabus, with their ``rule`` and role's declared staff.

    ``listed`` is null if the course is not in the catalogue.
    """
    listed_syllabi = course_syllabi.selectExpr("*", "true AS listed")
    return (
        lookup_join(
            assignments,
            listed_syllabi,
            [*scope, *COURSE_KEY],
            assignments.columns,
            "left",
        )
        .transform(with_declared, roles)
        .filter(~is_member("declared", "idno"))
        .withColumn("rule", rule_name_for_role(NOT_IN_SYLLABUS))
    )


def drop_misfiled(
    rows: DataFrame, courses: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop rows that are not ``listed`` but whose code another department offers that year.

    These events are recorded under the wrong department, which does not imply a staffing problem.
    """
    join_key = [*scope, "rok", "zkratka"]
    offered_codes = (
        courses.filter(all_not_null(*COURSE_KEY))
        .selectExpr(*join_key, "true AS offered")
        .distinct()
    )
    filtered = skew_join(rows, offered_codes, join_key, "left").filter(
        "listed OR offered IS NULL"
    )
    return filtered.drop("offered")


def without_events_rows(
    courses: DataFrame,
    timetable: DataFrame,
    teachers: DataFrame | None,
    rules: Sequence[WithoutEventsRule],
    scope: Sequence[str],
    include_unscheduled: bool,
) -> DataFrame:
    """Return one row per course, role and teacher without events; ``idno`` lists scheduled staff."""
    staff = join_declared_and_scheduled(courses, timetable, roles_of(rules), scope)
    scheduled_ids = (
        null_to_empty_array("scheduled") if include_unscheduled else "scheduled"
    )
    violations = staff.select(
        *scope,
        rule_name_for_role(rules).alias("rule"),
        *COURSE_KEY,
        "names",
        array_to_string("declared").alias("declared"),
        F.explode(F.array_except("declared", scheduled_ids)).alias("ucitele_bez_hodin"),
        F.coalesce(array_to_string("scheduled"), F.lit("")).alias("idno"),
    )
    return attach_teacher_names(violations, teachers, "ucitele_bez_hodin")


def not_in_syllabus_rows(
    courses: DataFrame,
    timetable: DataFrame,
    teachers: DataFrame | None,
    rules: Sequence[NotInSyllabusRule],
    scope: Sequence[str],
    exclude_misfiled: bool = True,
) -> DataFrame:
    """Return one row per course, role, undeclared teacher and distinct time slot.

    If ``exclude_misfiled`` is false, the caller must apply ``drop_misfiled`` afterwards.
    """
    roles = roles_of(rules)
    slots = get_event_assignments(
        timetable, roles, [*scope, EVENT_TYPE, *EVENT_SLOT_COLUMNS]
    ).distinct()
    violations = (
        undeclared_teachers(slots, get_syllabi(courses, roles, scope), roles, scope)
        .withColumn("declared", array_to_string("declared", ", "))
        .withColumn("katedra_right", F.expr("IF(listed, katedra, NULL)"))
    )
    return attach_teacher_names(
        drop_misfiled(violations, courses, scope) if exclude_misfiled else violations,
        teachers,
    )
