"""Scope selection for audit requests by department, faculty, teacher or study programme.

Requests use the submitted-form schema and are processed in one batch. Each selected row is emitted
once per matching request, tagged with the request ID. Duplicate source rows are preserved, but
duplicate requests, targets and links never cause join fan-out.

The requested keys are materialised before they are joined to a large table. This gives Spark
accurate size statistics, so for a few requests it filters the table without shuffling it. For a
few requests, the years and departments are also pushed down to the scans as literal predicates.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_not_null
from rosterlens.functions.numbers import parse_id_list
from rosterlens.operators.frames import union_all
from rosterlens.operators.joins import ScanFilter, lookup_join, skew_join
from rosterlens.operators.requests import numeric_targets, request_targets
from rosterlens.operators.workplaces import DEPARTMENT_KIND, list_workplaces
from rosterlens.schema import (
    AUDITED_CATEGORY,
    COURSE_KEY,
    DEPARTMENT,
    EVENT_COURSE_KEY,
    EVENT_SLOT_COLUMNS,
    EVENT_TEACHERS,
    FACULTY,
    PROGRAMME,
    SEARCH_TYPES,
    TEACHER,
)
from rosterlens.session import run_concurrently
from rosterlens.sources.tables import Tables
from rosterlens.storage.scratch import materialize, materialize_all

SCOPE_KEY = ("request_id",)

# Columns that distinguish the events of one department or teacher, even within a single course.
_EVENT_SALT_COLUMNS = ("predmet", EVENT_TEACHERS, *EVENT_SLOT_COLUMNS)


class ScopedTables(NamedTuple):
    """Catalogue and timetable rows selected by a batch of requests, tagged with ``request_id``."""

    courses: DataFrame
    timetable: DataFrame


def select_scopes(
    requests: DataFrame, search_types: Sequence[str], tables: Tables
) -> ScopedTables:
    """Select the rows covered by requests of ``search_types``, reading only the tables needed."""
    if not search_types or not set(search_types) <= set(SEARCH_TYPES):
        raise ValueError(
            f"Cannot select {search_types}; choose one or more of {SEARCH_TYPES}"
        )
    selectors = []
    if DEPARTMENT in search_types or FACULTY in search_types:
        departments = requested_departments(requests, search_types, tables)
        selectors.append(partial(scope_departments, departments, tables.courses))
    if TEACHER in search_types:
        selectors.append(
            partial(scope_teachers, requests, tables.teacher_courses, tables.courses)
        )
    if PROGRAMME in search_types:
        plans = tables.branch_courses
        selectors.append(partial(scope_programmes, requests, tables.branches, plans))
    results = run_concurrently(
        requests.sparkSession,
        [partial(selector, tables.timetable) for selector in selectors],
    )
    return ScopedTables(*map(union_all, zip(*results)))


def requested_departments(
    requests: DataFrame, search_types: Sequence[str], tables: Tables
) -> DataFrame:
    """Return each request's distinct departments, expanding faculties to their direct children."""
    department_dfs = []
    if DEPARTMENT in search_types:
        department_dfs.append(request_targets(requests, DEPARTMENT, "katedra"))
    if FACULTY in search_types:
        faculties = request_targets(requests, FACULTY, "fakulta")
        faculty_departments = list_workplaces(tables.workplaces, DEPARTMENT_KIND).toDF(
            "katedra", "fakulta"
        )
        department_dfs.append(
            skew_join(faculties, faculty_departments, ["fakulta"]).drop("fakulta")
        )
    return materialize(union_all(department_dfs).distinct())


def scope_departments(
    departments: DataFrame, courses: DataFrame, timetable: DataFrame
) -> ScopedTables:
    """Select the courses and events of the ``requested_departments``."""
    join_key = ["rok", "katedra"]
    scan_filter = ScanFilter(departments, join_key)
    courses = scan_filter(courses, *join_key)
    timetable = scan_filter(timetable, *join_key)
    return ScopedTables(
        lookup_join(courses, departments, join_key, ["zkratka"]),
        lookup_join(timetable, departments, join_key, _EVENT_SALT_COLUMNS),
    )


def scope_teachers(
    requests: DataFrame,
    teacher_courses: DataFrame,
    courses: DataFrame,
    timetable: DataFrame,
) -> ScopedTables:
    """Select the full records of the requested teachers' courses, but only their own events."""
    teacher_key = ["rok", "ucit_idno"]
    teachers = numeric_targets(requests, TEACHER, "ucit_idno")
    scan_filter = ScanFilter(teachers, teacher_key)
    teacher_courses = scan_filter(teacher_courses, *teacher_key)
    courses = scan_filter(courses, "rok")
    timetable = scan_filter(timetable, "rok")
    # Join on the whole teacher list so an event shared by two requested teachers is not duplicated.
    teacher_list_key = ["rok", EVENT_TEACHERS]
    list_members = (
        timetable.select(*teacher_list_key)
        .distinct()
        .withColumn("ucit_idno", F.explode(parse_id_list(EVENT_TEACHERS)))
    )
    matched_courses, matched_lists = materialize_all(
        skew_join(teacher_courses, teachers, teacher_key)
        .select(*SCOPE_KEY, *COURSE_KEY)
        .distinct(),
        skew_join(list_members, teachers, teacher_key)
        .select(*SCOPE_KEY, *teacher_list_key)
        .distinct(),
    )
    return ScopedTables(
        skew_join(courses, matched_courses, COURSE_KEY),
        lookup_join(timetable, matched_lists, teacher_list_key, _EVENT_SALT_COLUMNS),
    )


def _common_codes(branches: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the course codes planned by every branch of a programme in a given year.

    Each row includes the programme's lowest ``obor_idno``.
    """
    programmes = branches.groupBy("stpr_idno").agg(
        F.count("*").alias("branches"), F.min("obor_idno").alias("obor_idno")
    )
    planned_codes = plans.select("obor_idno", "rok", "zkratka").distinct()
    return (
        skew_join(planned_codes, branches, ["obor_idno"])
        .groupBy("stpr_idno", "rok", "zkratka")
        .agg(F.count("*").alias("branches"))
        .transform(skew_join, programmes, ["stpr_idno", "branches"])
        .drop("branches")
    )


def _audited_plans(branch_courses: DataFrame) -> DataFrame:
    is_audited = F.col("vyznam_predmetu") == AUDITED_CATEGORY
    return branch_courses.filter(is_audited & all_not_null("rok", "zkratka"))


def common_courses(branches: DataFrame, branch_courses: DataFrame) -> DataFrame:
    """Return the category B courses shared by all branches of a programme, from its first branch.

    This is a relational division, implemented by counting branches to avoid a self-join.
    """
    plans = _audited_plans(branch_courses)
    return skew_join(
        plans, _common_codes(branches, plans), ["obor_idno", "rok", "zkratka"]
    )


def scope_programmes(
    requests: DataFrame,
    branches: DataFrame,
    branch_courses: DataFrame,
    timetable: DataFrame,
) -> ScopedTables:
    """Select the requested programmes' ``common_courses`` and the matching events.

    An event matches if its department and its code each appear among the request's courses.
    """
    programmes = numeric_targets(requests, PROGRAMME, "stpr_idno")
    scan_filter = ScanFilter(programmes, ["rok", "stpr_idno"])
    branches = scan_filter(branches, "stpr_idno").join(
        programmes, "stpr_idno", "left_semi"
    )
    plans = _audited_plans(scan_filter(branch_courses, "rok"))
    codes = skew_join(_common_codes(branches, plans), programmes, ["rok", "stpr_idno"])
    courses = materialize(
        skew_join(plans, codes, ["obor_idno", "rok", "zkratka"]).drop(
            "stpr_idno", "obor_idno", "vyznam_predmetu"
        )
    )
    timetable = ScanFilter(courses, ["rok", "katedra"])(
        scan_filter(timetable, "rok"), "katedra"
    )
    candidate_keys = _candidate_course_keys(courses, timetable)
    if scan_filter.is_selective:
        candidate_keys = materialize(candidate_keys)
    return ScopedTables(
        courses,
        lookup_join(timetable, candidate_keys, EVENT_COURSE_KEY, _EVENT_SALT_COLUMNS),
    )


def _candidate_course_keys(courses: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return each request's candidate (department, code) pairs, a superset of those with events.

    Pairing every code with every department in the request is quadratic for a large programme, and
    pairing it with every department that schedules it is quadratic for a common code. Each code is
    therefore joined to the smaller of the two department sets.
    """
    departments = (
        courses.filter(all_not_null("katedra")).select(*SCOPE_KEY, "katedra").distinct()
    )
    scheduled_keys = (
        timetable.filter(all_not_null(*EVENT_COURSE_KEY))
        .select(*EVENT_COURSE_KEY)
        .distinct()
    )
    counts_by_request = departments.groupBy(*SCOPE_KEY).agg(
        F.count("*").alias("in_request")
    )
    counts_by_code = scheduled_keys.groupBy("rok", "predmet").agg(
        F.count("*").alias("in_timetable")
    )
    codes = (
        courses.selectExpr(*SCOPE_KEY, "rok", "zkratka AS predmet")
        .distinct()
        .transform(skew_join, counts_by_request, SCOPE_KEY)
        .transform(skew_join, counts_by_code, ["rok", "predmet"])
    )
    request_pairs = skew_join(
        codes.filter("in_request <= in_timetable"), departments, SCOPE_KEY
    )
    timetable_pairs = (
        codes.filter("in_request > in_timetable")
        .transform(skew_join, scheduled_keys, ["rok", "predmet"])
        .transform(skew_join, departments, [*SCOPE_KEY, "katedra"])
    )
    return request_pairs.unionByName(timetable_pairs).select(
        *SCOPE_KEY, *EVENT_COURSE_KEY
    )
