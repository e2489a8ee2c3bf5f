"""Groups the timetable's courses and teachers into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_non_empty, all_not_null
from rosterlens.functions.lists import distinct_ids
from rosterlens.functions.numbers import parse_id_list
from rosterlens.operators.assignments import explode_roles, get_syllabi, with_declared
from rosterlens.operators.graphs import connected_components
from rosterlens.operators.normalize import rename_course_code
from rosterlens.schema import COURSE_KEY, EVENT_COURSE_KEY, EVENT_TEACHERS


def jointly_taught_courses(timetable: DataFrame) -> DataFrame:
    """Group courses that share events in a year, labelling each group by its smallest course key."""
    memberships = timetable.filter(
        all_non_empty(*EVENT_COURSE_KEY, "grup_idno")
    ).selectExpr(
        "struct(rok, katedra, predmet) AS member", "struct(rok, grup_idno) AS tie"
    )
    return (
        connected_components(memberships)
        .filter("group_size > 1")
        .selectExpr(
            "member.*",
            "leader.katedra AS lead_katedra",
            "leader.predmet AS lead_predmet",
            "group_size",
        )
    )


def joint_syllabus_conflicts(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find roles for which jointly taught courses declare different sets of teachers.

    In the output, ``courses`` counts the group's courses that declare any teacher for the role,
    ``variants`` the distinct teacher sets, and ``agreeing`` the courses with the most common set.
    """
    group_role_key = ["rok", "lead_katedra", "lead_predmet", "role"]
    return (
        rename_course_code(jointly_taught_courses(timetable))
        .join(get_syllabi(courses), list(COURSE_KEY))
        .transform(explode_roles)
        .transform(with_declared)
        .groupBy(*group_role_key, distinct_ids("declared").alias("staff"))
        .count()
        .filter("size(staff) > 0")
        .groupBy(*group_role_key)
        .agg(
            F.sum("count").alias("courses"),
            F.count("*").alias("variants"),
            F.max("count").alias("agreeing"),
        )
        .filter("variants > 1")
    )


def shared_staff_groups(timetable: DataFrame) -> DataFrame:
    """Group each year's teachers by shared courses, using the lowest teacher ID as ``group_id``."""
    memberships = (
        timetable.filter(all_non_empty(*EVENT_COURSE_KEY))
        .withColumn("idno", F.explode(parse_id_list(EVENT_TEACHERS)))
        .filter(all_not_null("idno"))
        .selectExpr(
            "struct(rok, idno) AS member", "struct(rok, katedra, predmet) AS tie"
        )
    )
    return connected_components(memberships).selectExpr(
        "member.*", "leader.idno AS group_id", "group_size"
    )
