"""Teaching assignments as declared in the syllabus and as scheduled in the timetable.

An assignment is one teacher in one role of one course. Both sources can be converted to this grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import (
    choose,
    all_not_null,
    map_values,
    sql_string_array,
)
from rosterlens.functions.numbers import parse_id_list
from rosterlens.operators.normalize import rename_course_code, deduplicate_courses
from rosterlens.schema import COURSE_KEY, EVENT_TEACHERS, EVENT_TYPE, ROLES, Role

ROLE_KEY = (*COURSE_KEY, "role")
ASSIGNMENT_KEY = (*ROLE_KEY, "idno")


def column_for_role(roles: Sequence[Role], field_name: str) -> Column:
    """Select the column named by a ``Role`` field, such as ``ids``, for each row's ``role``."""
    return choose("role", {role.name: getattr(role, field_name) for role in roles})


def explode_roles(records: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Explode each record into one row per ``role``."""
    return records.selectExpr(
        "*", f"explode({sql_string_array(role.name for role in roles)}) AS role"
    )


def get_syllabi(
    courses: DataFrame, roles: Sequence[Role] = ROLES, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per course with its title and each role's raw teacher names and IDs."""
    columns = ["nazev", *(name for role in roles for name in (role.names, role.ids))]
    return deduplicate_courses(courses, columns, extra_keys)


def with_declared(rows: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Reduce the ``get_syllabi`` role columns to ``names`` and ``declared`` IDs for the row's role."""
    return (
        rows.withColumns(
            {
                "names": column_for_role(roles, "names"),
                "ids": column_for_role(roles, "ids"),
            }
        )
        .withColumn("declared", parse_id_list("ids"))
        .drop("ids", *(name for role in roles for name in (role.names, role.ids)))
    )


def get_declared_staff(courses: DataFrame) -> DataFrame:
    """Return one row per course and role with the title, raw ``names`` and ``declared`` IDs."""
    return with_declared(explode_roles(get_syllabi(courses)))


def get_declared_assignments(
    courses: DataFrame, roles: Sequence[Role] = ROLES, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per course, role and listed ID. ``idno`` is null for an invalid token."""
    return (
        explode_roles(get_syllabi(courses, roles, extra_keys), roles)
        .withColumn("ids", column_for_role(roles, "ids"))
        .select(*extra_keys, *ROLE_KEY, F.explode(parse_id_list("ids")).alias("idno"))
    )


def get_event_assignments(
    timetable: DataFrame, roles: Sequence[Role] = ROLES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per event and distinct teacher for ``roles``, retaining the ``keep`` columns.

    ``idno`` is null for an unstaffed event or an invalid token. Events without a year are dropped.
    """
    role_names = {role.event_type: role.name for role in roles}
    return (
        rename_course_code(timetable)
        .filter(F.col(EVENT_TYPE).isin(*role_names) & all_not_null("rok"))
        .select(
            *keep,
            *COURSE_KEY,
            map_values(EVENT_TYPE, role_names).alias("role"),
            F.explode_outer(F.array_distinct(parse_id_list(EVENT_TEACHERS))).alias(
                "idno"
            ),
        )
    )


def compare_assignments(declared: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Return the distinct assignments of both inputs with ``declared`` and ``scheduled`` flags.

    A union and aggregation avoids a join and distributes large courses across partitions by teacher.
    """
    return (
        declared.selectExpr("*", "true AS in_syllabus")
        .unionByName(scheduled.selectExpr("*", "false AS in_syllabus"))
        .groupBy(*declared.columns)
        .agg(
            F.expr("bool_or(in_syllabus) AS declared"),
            F.expr("bool_or(NOT in_syllabus) AS scheduled"),
        )
    )


def count_events(timetable: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count events per course key: the total in ``events``, plus a column named after each role."""
    count_exprs = (
        f"count_if({EVENT_TYPE} = '{role.event_type}') AS {role.name}" for role in ROLES
    )
    return (
        rename_course_code(timetable)
        .groupBy(*extra_keys, *COURSE_KEY)
        .agg(F.expr("count(*) AS events"), *map(F.expr, count_exprs))
    )


def join_declared_and_scheduled(
    courses: DataFrame,
    timetable: DataFrame,
    roles: Sequence[Role] = ROLES,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the ``get_declared_staff`` rows with each role's sorted ``scheduled`` teacher IDs.

    ``scheduled`` is null if the role has no events. Both sides are aggregated to one row per course
    before the join. Each set grows with the number of distinct teachers, not events, and is only
    collected for outputs that need it.
    """
    join_key = [*extra_keys, *COURSE_KEY]
    teacher_set_exprs = (f"""IF(bool_or(role = '{role.name}'),
               sort_array(collect_set(idno) FILTER (WHERE role = '{role.name}')),
               NULL) AS {role.name}""" for role in roles)
    scheduled = (
        get_event_assignments(timetable, roles, extra_keys)
        .groupBy(*join_key)
        .agg(*map(F.expr, teacher_set_exprs))
    )
    return (
        get_syllabi(courses, roles, extra_keys)
        .join(scheduled, join_key, "left")
        .transform(explode_roles, roles)
        .transform(with_declared, roles)
        .withColumn("scheduled", column_for_role(roles, "name"))
        .drop(*(role.name for role in roles))
    )
