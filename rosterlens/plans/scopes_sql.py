"""DuckDB SQL for the jobs in ``scopes``."""

from rosterlens.plans.catalogue_sql import COMMON_COURSE_CLAUSES
from rosterlens.plans.common_sql import (
    COURSES_AND_EVENTS,
    KEY,
    academic_year,
    id_list,
    parse_integer,
    query,
    teacher_name,
)
from rosterlens.plans.rule_reports_sql import RULE_CLAUSES
from rosterlens.schema import DEPARTMENT, FACULTY, PROGRAMME, TEACHER


def scoped_tables(request_filter: str) -> str:
    """Build the ``audit_courses`` and ``audit_events`` CTEs for requests matching an SQL filter."""
    return f"""
    {COMMON_COURSE_CLAUSES},
    target AS (
        SELECT request_id AS audit, search_type, unnest(search_target) AS target,
               CAST(coalesce(rok, {academic_year("requested_at")}) AS VARCHAR) AS rok
        FROM audit_requests WHERE {request_filter}),
    chosen_department AS (
        SELECT audit, rok, target AS katedra FROM target WHERE search_type = '{DEPARTMENT}'
        UNION
        SELECT audit, rok, zkratka FROM target JOIN workplaces ON nadrazene_pracoviste = target
        WHERE search_type = '{FACULTY}' AND typ_pracoviste = 'K'),
    chosen_teacher AS (
        SELECT audit, rok, {parse_integer("target")} AS ucit_idno
        FROM target WHERE search_type = '{TEACHER}'),
    numbered_event AS MATERIALIZED (SELECT *, row_number() OVER () AS event_no FROM timetable),
    programme_course AS (
        SELECT audit, c.* EXCLUDE (stpr_idno, obor_idno, vyznam_predmetu)
        FROM common_course c
        JOIN (SELECT DISTINCT audit, rok, {parse_integer("target")} AS stpr_idno
              FROM target WHERE search_type = '{PROGRAMME}') USING (rok, stpr_idno)),
    audit_courses AS (
        SELECT audit, c.* FROM courses c JOIN chosen_department USING (rok, katedra)
        UNION ALL
        SELECT audit, c.* FROM courses c
        JOIN (SELECT DISTINCT audit, {KEY}
              FROM teacher_courses JOIN chosen_teacher USING (rok, ucit_idno)) USING ({KEY})
        UNION ALL
        FROM programme_course),
    audit_events AS (
        SELECT audit, t.* FROM timetable t JOIN chosen_department USING (rok, katedra)
        UNION ALL
        SELECT audit, t.* EXCLUDE (event_no) FROM numbered_event t
        JOIN (SELECT DISTINCT audit, event_no
              FROM (SELECT event_no, rok,
                           unnest({id_list("vsichni_ucitele_ucit_idno")}) AS ucit_idno
                    FROM numbered_event)
              JOIN chosen_teacher USING (rok, ucit_idno)) USING (event_no)
        UNION ALL
        SELECT audit, t.* FROM timetable t
        JOIN (SELECT DISTINCT audit, rok, katedra FROM programme_course) USING (rok, katedra)
        JOIN (SELECT DISTINCT audit, zkratka AS predmet FROM programme_course)
             USING (audit, predmet))
    """


def _scoped_rows_sql(search_type: str) -> str:
    return query(
        scoped_tables(f"search_type = '{search_type}'"),
        f"""
        SELECT audit AS request_id, 'courses' AS source_table, {KEY}, semestr, nazev,
               NULL AS roak_idno
        FROM audit_courses
        UNION ALL
        SELECT audit, 'timetable', rok, katedra, predmet, semestr, nazev, roak_idno
        FROM audit_events
        """,
    )


def _findings_sql(search_type: str) -> str:
    return query(
        scoped_tables(f"search_type = '{search_type}'"),
        COURSES_AND_EVENTS,
        RULE_CLAUSES,
        f"""SELECT audit AS request_id, rule, katedra, zkratka, idno,
                   {teacher_name("idno")} AS jmena
            FROM finding""",
    )


SCOPE_DEPARTMENT = _scoped_rows_sql(DEPARTMENT)
SCOPE_FACULTY = _scoped_rows_sql(FACULTY)
SCOPE_TEACHER = _scoped_rows_sql(TEACHER)
SCOPE_PROGRAMME = _scoped_rows_sql(PROGRAMME)

AUDIT_BY_DEPARTMENT = _findings_sql(DEPARTMENT)
AUDIT_BY_FACULTY = _findings_sql(FACULTY)
AUDIT_BY_TEACHER = _findings_sql(TEACHER)
AUDIT_BY_PROGRAMME = _findings_sql(PROGRAMME)
