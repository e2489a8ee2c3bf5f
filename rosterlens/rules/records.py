"""The seven record-level catalogue rules, applied to scheduled courses.

Each rule is an expression over one normalised record, so all rules run in a single pass and only
violating records are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_not_null
from rosterlens.functions.lists import is_member_sql
from rosterlens.operators.frames import digest, flatten_arrays
from rosterlens.operators.normalize import flag_records, scheduled_courses
from rosterlens.rules.rule import Rule
from rosterlens.schema import (
    COURSE_KEY,
    COURSE_LONG_TEXT_COLUMNS,
    GUARANTORS,
    HOURS_PER_WEEK_UNIT,
    LECTURER,
    ROLES,
    Role,
)

_NULL_OFFENDERS = "array(CAST(NULL AS BIGINT))"


@dataclass(frozen=True)
class RecordRule(Rule):
    """A rule violated when ``condition`` is true and ``offenders`` is non-empty; both are SQL.

    ``offenders`` yields the violating teachers' IDs, or a single null if no teacher is responsible.
    """

    condition: str
    offenders: str = _NULL_OFFENDERS


def is_taught(role: Role) -> str:
    """Return SQL that tests whether a normalised record has hours for the role (null if unknown)."""
    return f"{role.quantity} <> 0"


def _guarantors_not_in_roles(*roles: Role) -> str:
    is_declared = " OR ".join(is_member_sql(role.ids, "idno") for role in roles)
    return f"filter({GUARANTORS}, idno -> idno IS NOT NULL AND NOT ({is_declared}))"


RULES = (
    RecordRule(
        "no_guarantor",
        "bez_garanta",
        (
            "katedra",
            "zkratka",
            "rok",
            "nazev",
            "nazev_dlouhy",
            "garanti",
            "garanti_s_podily",
        ),
        condition=f"{GUARANTORS} IS NULL",
    ),
    RecordRule(
        "multiple_guarantors",
        "vice_garantu",
        (*COURSE_KEY, GUARANTORS, "garanti", "pocet_garantu"),
        condition=f"size({GUARANTORS}) > 1",
    ),
    *(
        RecordRule(
            f"missing_{role.name}",
            f"chybi_{role.names}",
            (*COURSE_KEY, role.names, role.ids, role.quantity, role.unit),
            condition=f"{is_taught(role)} AND {role.ids} IS NULL",
        )
        for role in ROLES
    ),
    RecordRule(
        "guarantor_not_teaching",
        "predmety_kde_garant_neuci",
        (
            *COURSE_KEY,
            GUARANTORS,
            *(role.ids for role in ROLES),
            *(name for role in ROLES for name in (role.quantity, role.unit)),
        ),
        condition=" OR ".join(
            f"({is_taught(r)} AND {r.unit} = '{HOURS_PER_WEEK_UNIT}')" for r in ROLES
        ),
        offenders=_guarantors_not_in_roles(*ROLES),
    ),
    RecordRule(
        "guarantor_not_lecturing",
        "garant_neprednasi",
        (*COURSE_KEY, GUARANTORS, LECTURER.ids, LECTURER.quantity),
        condition=is_taught(LECTURER),
        offenders=_guarantors_not_in_roles(LECTURER),
    ),
)


def _flag_violations(courses: DataFrame, rules: Sequence[RecordRule]) -> DataFrame:
    """Return one row per normalised record and violated ``rule``, with its ``offenders``."""
    rule_results = ", ".join(
        f"struct('{rule.name}' AS rule, IF({rule.condition}, {rule.offenders}, NULL) AS offenders)"
        for rule in rules
    )
    violations_sql = (
        f"filter(array({rule_results}), verdict -> size(verdict.offenders) > 0)"
    )
    return flag_records(courses, f"inline({violations_sql})")


def find_violations(
    courses: DataFrame, rules: Sequence[RecordRule], scope: Sequence[str]
) -> DataFrame:
    """Return one row per rule, course and offender, including unscheduled courses."""
    violations = _flag_violations(courses.filter(all_not_null(*COURSE_KEY)), rules)
    return violations.selectExpr(
        *scope, "rule", *COURSE_KEY, "explode(offenders) AS idno"
    ).distinct()


def find_violating_records(
    courses: DataFrame, rules: Sequence[RecordRule] = RULES
) -> DataFrame:
    """Return one row per record and violated ``rule``, with long text columns hashed."""
    return digest(_flag_violations(courses, rules), COURSE_LONG_TEXT_COLUMNS)


def report_rows(
    courses: DataFrame,
    timetable: DataFrame,
    rules: Sequence[RecordRule],
    scope: Sequence[str],
) -> DataFrame:
    """Return one row per rule and distinct record. Rules that flag guarantors list only those."""
    records = scheduled_courses(
        find_violating_records(courses, rules), timetable, scope
    )
    report_columns = {
        "pocet_garantu": F.size(GUARANTORS).cast("bigint"),
        GUARANTORS: F.expr(
            f"IF(offenders = {_NULL_OFFENDERS}, {GUARANTORS}, offenders)"
        ),
    }
    return flatten_arrays(records.withColumns(report_columns).drop("offenders"))
