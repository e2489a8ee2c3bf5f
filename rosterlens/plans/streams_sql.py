"""DuckDB SQL that computes the final results of the jobs in ``streams`` in a single batch."""

from rosterlens.plans.common_sql import COURSES_AND_EVENTS, KEY, full_table_query, query
from rosterlens.plans.ingestion_sql import RESPONSE_CLAUSES
from rosterlens.plans.rule_reports_sql import RULE_CLAUSES

_VERSION = """fetched_at, rok, katedra, predmet, typ_akce_zkr, vsichni_ucitele_ucit_idno,
              budova, mistnost, obsazeni"""

STREAM_TIMETABLE_UPSERT = f"""
    SELECT roak_idno, {_VERSION} FROM timetable WHERE roak_idno <> ''
    QUALIFY row_number() OVER (
        PARTITION BY roak_idno
        ORDER BY {_VERSION.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1
"""

STREAM_NOT_IN_SYLLABUS = full_table_query(
    RULE_CLAUSES,
    f"""raising AS (
        SELECT DISTINCT event_no, fetched_at, {KEY}, unnest(coalesce(staff, [NULL])) AS idno,
               MAP {{'Př': 'lecturer', 'Cv': 'tutor', 'Se': 'seminar_leader'}}[typ_akce_zkr]
               || '_not_in_syllabus' AS rule
        FROM (SELECT *, row_number() OVER () AS event_no FROM event))""",
    """
    SELECT f.* EXCLUDE (audit), count(*) AS event_rows, min(fetched_at) AS first_seen
    FROM finding f
    JOIN raising r ON f.rule = r.rule AND f.rok = r.rok AND f.idno IS NOT DISTINCT FROM r.idno
         AND f.katedra IS NOT DISTINCT FROM r.katedra AND f.zkratka IS NOT DISTINCT FROM r.zkratka
    GROUP BY ALL
    """,
)

STREAM_STAFF_WITHOUT_EVENTS = full_table_query(
    RULE_CLAUSES,
    f"SELECT rule, {KEY}, idno FROM finding WHERE rule LIKE '%without_events'",
)

_AS_ASKED = """[asked_katedra, asked_rok] AS audit,
               * REPLACE (asked_katedra AS katedra, asked_rok AS rok)"""
STREAM_DEPARTMENT_AUDIT = query(
    RESPONSE_CLAUSES,
    f"""
    audit_courses AS (SELECT {_AS_ASKED} FROM pulled_course WHERE is_current),
    audit_events AS (SELECT {_AS_ASKED} FROM pulled_event WHERE is_current)
    """,
    COURSES_AND_EVENTS,
    RULE_CLAUSES,
    f"""
    SELECT rule, {KEY}, idno FROM finding
    SEMI JOIN (FROM usable WHERE service = 'predmety') USING (katedra, rok)
    SEMI JOIN (FROM usable WHERE service = 'rozvrhy') USING (katedra, rok)
    """,
)

STREAM_PULL_HEALTH = query(
    RESPONSE_CLAUSES,
    """
    SELECT time_bucket(INTERVAL 6 HOURS, fetched_at) AS window_start, service,
           count(*) AS responses,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_errors,
           count(*) FILTER (http_status = 200 AND verdict <> 'ok') AS silent_failures
    FROM checked GROUP BY ALL
    """,
)
