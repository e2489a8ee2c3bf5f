"""DuckDB SQL for the jobs in ``ingestion``."""

from rosterlens.plans.common_sql import (
    COURSES_AND_EVENTS,
    KEY,
    id_list,
    id_set,
    parse_integer,
    join_ids,
    query,
    teacher_name,
)
from rosterlens.plans.rule_reports_sql import RULE_CLAUSES
from rosterlens.schema import (
    COURSE_SERVICE,
    SERVICE_HEADERS,
    TIMETABLE_SERVICE,
    column_name,
)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^";\r\n]*)'
_LATEST_RESPONSE_WINDOW = (
    "PARTITION BY service, katedra, rok ORDER BY fetched_at DESC, response_id DESC"
)


def _records_sql(service: str) -> str:
    select_list = ", ".join(
        f"fields[list_position(header, '{header}')] AS {column_name(header)}"
        for header in SERVICE_HEADERS[service]
    )
    return f"""
        SELECT response_id, record_no, is_current, a.katedra AS asked_katedra, a.rok AS asked_rok,
               {select_list}
        FROM (SELECT * EXCLUDE (body, lines), lines[1] AS header, unnest(lines[2:]) AS fields,
                     generate_subscripts(lines[2:], 1) AS record_no
              FROM usable WHERE service = '{service}') a
    """


RESPONSE_CLAUSES = rf"""
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+'),
            lambda line: list_transform(
                regexp_extract_all(line || ';', '({_CSV_FIELD_PATTERN});', 1),
                lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"')
                                   ELSE nullif(field, '') END)) AS lines
        FROM (SELECT * REPLACE (regexp_replace(body, '^\x{{FEFF}}', '') AS body) FROM responses)),
    checked AS MATERIALIZED (
        SELECT *, CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN regexp_full_match(coalesce(body, ''), '(\r?\n)*') THEN 'empty'
            WHEN NOT regexp_full_match(body, '{_CSV_FIELD_PATTERN}((;|\r?\n){_CSV_FIELD_PATTERN})*')
              OR list_unique(list_transform(lines, lambda line: len(line))) > 1
              OR list_unique(list_transform(lines[1], lambda h: coalesce(h, ''))) < len(lines[1])
            THEN 'malformed'
            WHEN NOT list_has_all(lines[1], ['katedra', 'rok']) THEN 'missing_columns'
            ELSE 'ok' END AS verdict
        FROM split),
    usable AS (
        SELECT *, row_number() OVER ({_LATEST_RESPONSE_WINDOW}) = 1 AS is_current,
               lead(response_id) OVER ({_LATEST_RESPONSE_WINDOW}) AS previous_id
        FROM checked WHERE verdict = 'ok'),
    pulled_course AS ({_records_sql(COURSE_SERVICE)}),
    pulled_event AS ({_records_sql(TIMETABLE_SERVICE)})
"""

_RECORD_COUNT = "CASE WHEN verdict = 'ok' THEN len(lines) - 1 END AS records"

SERVICE_SCAN = query(
    RESPONSE_CLAUSES,
    f"""
    SELECT service, katedra, response_id,
           CASE WHEN verdict = 'ok' THEN 'ok' WHEN verdict IS NULL THEN 'no_answer'
                ELSE 'failed' END AS outcome,
           {_RECORD_COUNT}
    FROM (SELECT DISTINCT unnest(['rozvrhy', 'predmety']) AS service, zkratka AS katedra
          FROM workplaces WHERE typ_pracoviste = 'K')
    LEFT JOIN (FROM checked WHERE rok = '2025' QUALIFY row_number() OVER ({_LATEST_RESPONSE_WINDOW}) = 1)
         USING (service, katedra)
    """,
)

RESPONSE_VALIDATION = query(
    RESPONSE_CLAUSES,
    f"""
    SELECT response_id, verdict, {_RECORD_COUNT},
           response_id IN (SELECT response_id FROM usable WHERE usable.is_current) AS is_current
    FROM checked
    """,
)

LOAD_TIMETABLE_RESPONSES = query(
    RESPONSE_CLAUSES,
    """
    SELECT response_id, record_no, roak_idno, rok, katedra, predmet, nazev, typ_akce_zkr,
           ucit_idno_ucitel, vsichni_ucitele_ucit_idno, poznamka_rozvrhare
    FROM pulled_event WHERE is_current
    """,
)

MERGE_COURSE_RESPONSES = query(
    RESPONSE_CLAUSES,
    f"""
    SELECT {KEY}, semestr, nazev, garanti_ucit_idno, NULL AS response_id
    FROM courses ANTI JOIN (FROM usable WHERE service = 'predmety') USING (katedra, rok)
    UNION ALL
    SELECT asked_rok, asked_katedra, zkratka, semestr, nazev, garanti_ucit_idno, response_id
    FROM pulled_course WHERE is_current
    """,
)

_NUMERIC_COLUMNS = (
    "roak_idno",
    "rok",
    "kapacita_mistnosti",
    "plan_obsazeni",
    "obsazeni",
)
_HAS_VALID_NUMBERS = " AND ".join(
    f"(coalesce({c}, '') = '' OR {parse_integer(c)} IS NOT NULL)"
    for c in _NUMERIC_COLUMNS
)
UNION_TYPED_BATCHES = query(
    RESPONSE_CLAUSES,
    f"""
    SELECT * REPLACE ({", ".join(f"{parse_integer(name)} AS {name}" for name in _NUMERIC_COLUMNS)})
    FROM (SELECT response_id, roak_idno, rok, katedra, predmet,
                 kapacita_mistnosti, plan_obsazeni, obsazeni
          FROM (FROM timetable UNION ALL BY NAME FROM pulled_event WHERE is_current)
          WHERE {_HAS_VALID_NUMBERS})
    """,
)

AUDIT_FROM_RESPONSES = query(
    RESPONSE_CLAUSES,
    """
    audit_courses AS (SELECT 0 AS audit, * FROM pulled_course WHERE is_current),
    audit_events AS (SELECT 0 AS audit, * FROM pulled_event WHERE is_current)
    """,
    COURSES_AND_EVENTS,
    RULE_CLAUSES,
    f"SELECT rule, {KEY}, idno, {teacher_name('idno')} AS jmena FROM finding",
)

PULL_CHANGES = query(
    RESPONSE_CLAUSES,
    f"""
    staffed AS (
        SELECT response_id AS seen_in, roak_idno,
               {id_set(f"flatten(list({id_list('vsichni_ucitele_ucit_idno')}))")} AS staff
        FROM pulled_event WHERE roak_idno <> '' GROUP BY ALL),
    pair AS (SELECT response_id, previous_id FROM usable WHERE previous_id IS NOT NULL)
    """,
    f"""
    SELECT response_id, previous_id, roak_idno,
           CASE WHEN a.staff IS NULL THEN 'added' WHEN b.staff IS NULL THEN 'removed'
                ELSE 'restaffed' END AS change_kind,
           {join_ids("a.staff")} AS teachers_before, {join_ids("b.staff")} AS teachers_after
    FROM (FROM pair JOIN staffed ON seen_in = previous_id) a
    FULL JOIN (FROM pair JOIN staffed ON seen_in = response_id) b
         USING (response_id, previous_id, roak_idno)
    WHERE a.staff IS DISTINCT FROM b.staff
    """,
)
