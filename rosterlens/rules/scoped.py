"""Run the rules for a batch of audit requests, each restricted to the rows in its own scope."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rosterlens.operators.frames import digest, require_columns, union_all
from rosterlens.operators.joins import skew_join
from rosterlens.operators.normalize import course_keys
from rosterlens.operators.scopes import (
    SCOPE_KEY,
    ScopedTables,
    requested_departments,
    scope_departments,
    select_scopes,
)
from rosterlens.rules import audit
from rosterlens.schema import COURSE_LONG_TEXT_COLUMNS, DEPARTMENT, FACULTY
from rosterlens.session import run_concurrently
from rosterlens.sources.tables import Tables
from rosterlens.storage.scratch import TEXT_COMPRESSION, materialize_all

# Requests for whole departments share one audit ID. Every other request gets its own.
_AUDIT_ID_EXPR = "coalesce(STRING(request_id), 'departments') AS audit"


def request_findings(
    requests: DataFrame, search_type: str, tables: Tables
) -> DataFrame:
    """Return the findings for every request of the search type, tagged with ``request_id``."""
    if search_type in (DEPARTMENT, FACULTY):
        return _department_findings(
            requested_departments(requests, [search_type], tables), tables
        )
    scoped = select_scopes(requests, [search_type], tables)
    courses, timetable = materialize_all(
        _project_audit_rows(scoped.courses, audit.AUDITED_COURSE_COLUMNS, "courses"),
        _project_audit_rows(scoped.timetable, audit.AUDITED_EVENT_COLUMNS, "timetable"),
    )
    return audit.find_problems(courses, timetable, scope=SCOPE_KEY)


def request_reports(
    requests: DataFrame, search_types: Sequence[str], tables: Tables
) -> audit.Reports:
    """Build the thirteen reports for every request of the search types, tagged with ``request_id``.

    Each department is audited once, regardless of how many requests cover it or its faculty.
    """
    other_types = [kind for kind in search_types if kind not in (DEPARTMENT, FACULTY)]
    if len(other_types) == len(search_types):
        return pulled_reports(
            select_scopes(requests, other_types, tables), tables.teachers
        )

    def select_shared_scope() -> tuple[DataFrame, ScopedTables]:
        requested = requested_departments(requests, search_types, tables)
        department_keys = requested.selectExpr(
            "rok", "katedra", "BIGINT(NULL) AS request_id"
        ).distinct()
        return requested, scope_departments(
            department_keys, tables.courses, tables.timetable
        )

    other_actions = (
        [partial(select_scopes, requests, other_types, tables)] if other_types else []
    )
    (departments, shared_scope), *other_scopes = run_concurrently(
        requests.sparkSession, [select_shared_scope, *other_actions]
    )
    table_parts = zip(shared_scope, *other_scopes)
    scoped = ScopedTables(
        *(
            union_all(dfs).selectExpr("* EXCEPT (request_id)", _AUDIT_ID_EXPR)
            for dfs in table_parts
        )
    )
    courses, timetable = _materialize_audit_inputs(scoped, ["audit"])

    def fan_out_to_requests(df: DataFrame) -> DataFrame:
        department_requests = departments.selectExpr("*", "'departments' AS audit")
        return skew_join(
            df, department_requests, ["audit", "rok", "katedra"], "left"
        ).selectExpr(
            "* EXCEPT (audit, request_id)",
            "coalesce(request_id, BIGINT(audit)) AS request_id",
        )

    reports = audit.run_audit(
        courses, timetable, tables.teachers, scope=["audit"], settled=False
    )
    return reports.shared_out(fan_out_to_requests, courses, SCOPE_KEY)


def pulled_reports(scoped: ScopedTables, teachers: DataFrame) -> audit.Reports:
    """Build the thirteen reports per ``request_id`` from tables already scoped by request.

    The rules already ignore duplicates, so the inputs are materialized without a shuffle.
    """
    require_columns(scoped.courses, audit.AUDITED_COURSE_COLUMNS, "courses")
    require_columns(scoped.timetable, audit.REPORTED_EVENT_COLUMNS, "timetable")
    courses, timetable = materialize_all(
        digest(
            scoped.courses.drop("response_id", "record_no"), COURSE_LONG_TEXT_COLUMNS
        ),
        scoped.timetable.select(*SCOPE_KEY, *audit.REPORTED_EVENT_COLUMNS),
        compression=TEXT_COMPRESSION,
    )
    return audit.run_audit(courses, timetable, teachers, scope=SCOPE_KEY)


def _materialize_audit_inputs(
    scoped: ScopedTables, scope: Sequence[str]
) -> list[DataFrame]:
    require_columns(scoped.courses, audit.AUDITED_COURSE_COLUMNS, "courses")
    return materialize_all(
        digest(scoped.courses, COURSE_LONG_TEXT_COLUMNS).distinct(),
        _project_audit_rows(
            scoped.timetable, audit.REPORTED_EVENT_COLUMNS, "timetable", scope
        ),
    )


def _department_findings(departments: DataFrame, tables: Tables) -> DataFrame:
    """Audit each requested department once, regardless of how many requests cover it."""
    join_key = ["rok", "katedra"]
    department_keys = departments.select(*join_key).distinct()
    problems = audit.course_level_problems(
        *scope_departments(department_keys, tables.courses, tables.timetable)
    )
    offered_courses = skew_join(course_keys(tables.courses), departments, join_key)
    return audit.resolve_findings(
        skew_join(problems, departments, join_key), offered_courses, SCOPE_KEY
    )


def _project_audit_rows(
    df: DataFrame,
    columns: Sequence[str],
    table_name: str,
    scope: Sequence[str] = SCOPE_KEY,
) -> DataFrame:
    """Select the columns used by the rules and deduplicate the rows within each scope."""
    require_columns(df, columns, table_name)
    return df.selectExpr(*scope, *columns).distinct()
