"""Compute report row counts without building the reports.

Both tables are aggregated together by teacher, course, code and year. This takes one timetable
scan and no joins, and each step partially aggregates hot keys before the shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_not_null, map_values
from rosterlens.functions.numbers import parse_id_list
from rosterlens.operators.assignments import (
    ASSIGNMENT_KEY,
    column_for_role,
    explode_roles,
    get_syllabi,
)
from rosterlens.operators.frames import require_columns
from rosterlens.operators.normalize import rename_course_code
from rosterlens.rules import records
from rosterlens.rules.audit import AUDITED_COURSE_COLUMNS, REPORTED_EVENT_COLUMNS, RULES
from rosterlens.rules.staffing import NOT_IN_SYLLABUS, WITHOUT_EVENTS
from rosterlens.schema import (
    COURSE_KEY,
    EVENT_SLOT_COLUMNS,
    EVENT_TEACHERS,
    EVENT_TYPE,
    ROLES,
)

MEASURES = (*RULES, "courses", "scheduled_courses")


def finding_counts(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Count each report's rows, all courses and scheduled courses per year, including zeros."""
    require_columns(courses, AUDITED_COURSE_COLUMNS, "courses")
    require_columns(timetable, REPORTED_EVENT_COLUMNS, "timetable")
    by_teacher = _aggregate_by(
        _build_facts(courses, timetable).filter(all_not_null("rok")),
        [*ASSIGNMENT_KEY, "rule"],
        [
            "count(slot) AS slots",
            "count(rule) AS records",
            "count(declared) > 0 AS listed",
            "count_if(declared) > 0 AS declared",
        ],
    )
    by_course = _aggregate_by(by_teacher, COURSE_KEY, _course_measures())

    # Events of a course missing from the catalogue count only if no department offers its code.
    exclude_misfiled_template = (
        "IF(sum(courses) > 0, sum(courses * {0}), sum({0})) AS {0}"
    )
    sum_exprs = {name: f"sum({name}) AS {name}" for name in MEASURES}
    code_exprs = sum_exprs | {
        rule.name: exclude_misfiled_template.format(rule.name)
        for rule in NOT_IN_SYLLABUS
    }
    by_code = _aggregate_by(by_course, ["rok", "zkratka"], code_exprs.values())
    return _aggregate_by(by_code, ["rok"], sum_exprs.values()).unpivot(
        "rok", MEASURES, "measure", "total"
    )


def _build_facts(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Union teacher time slots, declared teachers, rule violations and catalogue record years."""
    slots = rename_course_code(timetable).select(
        *COURSE_KEY,
        map_values(EVENT_TYPE, {role.event_type: role.name for role in ROLES}).alias(
            "role"
        ),
        F.explode_outer(parse_id_list(EVENT_TEACHERS)).alias("idno"),
        F.struct(*EVENT_SLOT_COLUMNS).alias("slot"),
    )
    declared = (
        explode_roles(get_syllabi(courses))
        .withColumn("ids", column_for_role(ROLES, "ids"))
        .select(
            *COURSE_KEY,
            "role",
            F.posexplode_outer(parse_id_list("ids")).alias("position", "idno"),
        )
        .selectExpr(*ASSIGNMENT_KEY, "position IS NOT NULL AS declared")
    )
    violations = (
        records.find_violating_records(courses).distinct().select(*COURSE_KEY, "rule")
    )
    facts = slots.distinct()
    for df in (declared, violations, courses.select("rok")):
        facts = facts.unionByName(df, allowMissingColumns=True)
    return facts


def _course_measures() -> Iterable[str]:
    is_scheduled = "bool_or(listed) AND sum(slots) > 0"
    yield "BIGINT(bool_or(listed)) AS courses"
    yield f"BIGINT({is_scheduled}) AS scheduled_courses"
    for rule in records.RULES:
        yield f"IF({is_scheduled}, sum(IF(rule = '{rule.name}', records, 0)), 0) AS {rule.name}"
    for no_events_rule, undeclared_rule in zip(WITHOUT_EVENTS, NOT_IN_SYLLABUS):
        in_role = f"role = '{no_events_rule.role.name}'"
        no_events_count = (
            f"count_if({in_role} AND declared AND (slots = 0 OR idno IS NULL))"
        )
        yield f"IF(bool_or({in_role} AND slots > 0), {no_events_count}, 0) AS {no_events_rule.name}"
        is_undeclared = f"{in_role} AND (NOT declared OR idno IS NULL)"
        yield f"sum(IF({is_undeclared}, slots, 0)) AS {undeclared_rule.name}"


def _aggregate_by(
    df: DataFrame, group_key: Sequence[str], agg_exprs: Iterable[str]
) -> DataFrame:
    return df.groupBy(*group_key).agg(*map(F.expr, agg_exprs))
