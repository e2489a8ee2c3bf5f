"""Compare declared staff and hours with the timetable and the teacher directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import matching_labels, all_not_null
from rosterlens.functions.lists import (
    distinct_ids,
    array_to_string,
    null_to_empty_array,
)
from rosterlens.functions.numbers import parse_id_list
from rosterlens.functions.text import blank_to_null, parse_name_list, words
from rosterlens.operators.assignments import (
    ASSIGNMENT_KEY,
    ROLE_KEY,
    compare_assignments,
    join_declared_and_scheduled,
    get_declared_assignments,
    get_declared_staff,
    get_event_assignments,
    count_events,
    column_for_role,
    explode_roles,
)
from rosterlens.operators.joins import attach_teacher_names, skew_join
from rosterlens.operators.normalize import (
    course_keys,
    rename_course_code,
    deduplicate_courses,
    scheduled_courses,
)
from rosterlens.schema import (
    COURSE_KEY,
    EVENT_TEACHERS,
    EVENT_TYPE,
    GUARANTORS,
    LECTURER,
    QUANTITIES,
    ROLES,
)


def course_staff(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return each role's declared and scheduled teachers, and whether the two sets match."""
    same_teachers = distinct_ids("declared") == null_to_empty_array("scheduled")
    return join_declared_and_scheduled(courses, timetable).select(
        *ROLE_KEY, "declared", "scheduled", same_teachers.alias("same_teachers")
    )


def staff_without_any_events(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find declared teachers with no events in their role, including roles with no events at all.

    ``idno`` lists the role's scheduled teachers. It is empty if the role's events have no teachers,
    and null if the role has no events.
    """
    return join_declared_and_scheduled(courses, timetable).select(
        *ROLE_KEY,
        F.col("names").alias("declared_names"),
        array_to_string("declared").alias("declared_ids"),
        array_to_string("scheduled").alias("idno"),
        F.explode(F.array_except("declared", null_to_empty_array("scheduled"))).alias(
            "ucitele_bez_hodin"
        ),
    )


def staff_pairs(courses: DataFrame) -> DataFrame:
    """Pair each declared ID with the name at the same ``list_position`` in the role's name list.

    ``repeated`` flags an ID that already appeared earlier in the list.
    """
    position = F.col("index") + 1
    return (
        get_declared_staff(courses)
        .withColumn("names", parse_name_list("names"))
        .select("*", F.posexplode_outer("declared").alias("index", "idno"))
        .filter(all_not_null("idno"))
        .select(
            *ROLE_KEY,
            position.alias("list_position"),
            "idno",
            "nazev",
            blank_to_null(F.get("names", "index")).alias("jmena"),
            (F.array_position("declared", F.col("idno")) < position).alias("repeated"),
        )
    )


def misnamed_staff(courses: DataFrame, teachers: DataFrame) -> DataFrame:
    """Find ``staff_pairs`` rows whose name is missing a word from the directory name for that ID.

    The directory format is ``Surname Given, degrees``, so the comparison ignores word order and
    degrees. It also ignores case and treats precomposed and combining accents as equal.
    """
    pairs = staff_pairs(courses).withColumnRenamed("jmena", "syllabus_name")
    names = words(F.substring_index("jmena", ",", 1)), words("syllabus_name")
    missing_words = F.array_except(
        *(name.cast("array<string collate UNICODE_CI>") for name in names)
    )
    return (
        attach_teacher_names(pairs, teachers)
        .filter(F.size(missing_words) > 0)
        .selectExpr(
            *ROLE_KEY,
            "list_position",
            "idno",
            "syllabus_name",
            "jmena AS directory_name",
        )
    )


def idle_teachers(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find declared teachers with no events in any course that year, ignoring null event types."""
    scheduled_teachers = (
        timetable.filter(all_not_null(EVENT_TYPE))
        .select("rok", F.explode(parse_id_list(EVENT_TEACHERS)).alias("idno"))
        .distinct()
    )
    declared_teachers = staff_pairs(courses).filter("NOT repeated")
    return skew_join(
        declared_teachers, scheduled_teachers, ["rok", "idno"], "left_anti"
    ).select(*ASSIGNMENT_KEY, "nazev", "jmena")


def staff_in_unused_role(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find teachers declared for a role with zero hours in any record of a scheduled course."""
    zero_hour_assignments = (
        explode_roles(courses)
        .withColumns(
            {field: column_for_role(ROLES, field) for field in ("ids", "quantity")}
        )
        .filter(distinct_ids(parse_id_list("quantity")) == F.expr("array(0L)"))
        .select(*ROLE_KEY, F.explode(parse_id_list("ids")).alias("idno"))
        .filter(all_not_null("idno"))
    )
    return scheduled_courses(zero_hour_assignments, timetable)


def hours_against_events(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find roles in scheduled courses that have hours but ``no_events``, or events but ``no_hours``.

    Roles whose hours cannot be parsed are not reported.
    """
    scheduled = deduplicate_courses(courses, QUANTITIES).join(
        count_events(timetable), list(COURSE_KEY)
    )
    problem_conditions = {
        "no_events": "event_rows = 0 AND size(hours) > 0 AND hours <> array(0L)",
        "no_hours": "event_rows > 0 AND hours = array(0L)",
    }
    return (
        explode_roles(scheduled)
        .withColumns(
            {
                "quantity": column_for_role(ROLES, "quantity"),
                "event_rows": column_for_role(ROLES, "name"),
            }
        )
        .withColumn("hours", distinct_ids(parse_id_list("quantity")))
        .withColumn("problem", F.explode(matching_labels(problem_conditions)))
        .select(*ROLE_KEY, "problem", "quantity", "event_rows")
    )


def duty_matrix(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Flag the required and scheduled event types for each course and declared teacher."""
    required_flags = {
        f"needs_{role.activity}": f"role = '{role.name}' AND needed" for role in ROLES
    }
    scheduled_flags = {
        f"has_{role.activity}": f"role = '{role.name}' AND NOT needed" for role in ROLES
    }
    unmet_condition = " OR ".join(
        f"({required} AND NOT {scheduled})"
        for required, scheduled in zip(required_flags, scheduled_flags)
    )
    return (
        get_declared_assignments(courses)
        .selectExpr("*", "true AS needed")
        .unionByName(
            get_event_assignments(timetable).selectExpr("*", "false AS needed")
        )
        .filter(all_not_null("idno"))
        .groupBy(*COURSE_KEY, "idno")
        .agg(
            *(
                F.expr(f"bool_or({flag}) AS {name}")
                for name, flag in (required_flags | scheduled_flags).items()
            )
        )
        .filter(" OR ".join(required_flags))
        .withColumn("unmet", F.expr(unmet_condition))
    )


def syllabus_corrections(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Label each assignment ``add``, ``remove`` or ``keep`` to reconcile syllabi with the timetable.

    Teachers are never removed from a role that has no teachers in the timetable.
    """
    compared = compare_assignments(
        get_declared_assignments(courses), get_event_assignments(timetable)
    )
    staffed_roles = (
        get_event_assignments(timetable)
        .filter(all_not_null("idno"))
        .groupBy(*COURSE_KEY)
        .agg(
            *(F.expr(f"bool_or(role = '{role.name}') AS {role.name}") for role in ROLES)
        )
    )
    catalogue_courses = course_keys(courses).join(
        staffed_roles, list(COURSE_KEY), "left"
    )
    correction = (
        F.when(~F.col("declared"), "add")
        .when(column_for_role(ROLES, "name") & ~F.col("scheduled"), "remove")
        .otherwise("keep")
    )
    return skew_join(
        compared.filter(all_not_null("idno")), catalogue_courses, COURSE_KEY
    ).select(*ASSIGNMENT_KEY, correction.alias("correction"))


def guarantors_not_in_timetable(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find guarantors who teach none of their course's events, or give none of its lectures."""
    scheduled_teachers = (
        rename_course_code(timetable)
        .withColumn("idno", F.explode(parse_id_list(EVENT_TEACHERS)))
        .groupBy(*COURSE_KEY, "idno")
        .agg(F.expr(f"bool_or({EVENT_TYPE} <=> '{LECTURER.event_type}') AS lectures"))
    )
    problem_conditions = {
        "not_teaching": "lectures IS NULL",
        "not_lecturing": f"{LECTURER.name} > 0 AND lectures IS NOT TRUE",
    }
    return (
        deduplicate_courses(courses, [GUARANTORS])
        .join(count_events(timetable), list(COURSE_KEY))
        .withColumn("idno", F.explode(distinct_ids(parse_id_list(GUARANTORS))))
        .join(scheduled_teachers, [*COURSE_KEY, "idno"], "left")
        .select(
            *COURSE_KEY,
            "idno",
            F.explode(matching_labels(problem_conditions)).alias("problem"),
        )
    )
