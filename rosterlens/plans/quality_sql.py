"""DuckDB SQL for the non-approximate jobs in ``quality``."""

from string import ascii_lowercase, ascii_uppercase

from rosterlens.plans.common_sql import (
    academic_year,
    parse_date,
    parse_integer,
    full_table_query,
    union_all,
)
from rosterlens.schema import COURSE_COLUMNS, STAFF_LISTS, TIMETABLE_COLUMNS

NULL_PROFILE = union_all(
    f"""SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({column} IS NULL) AS null_rows,
               count(*) FILTER (CAST({column} AS VARCHAR) = '') AS empty_rows
        FROM {table}"""
    for table, columns in [
        ("courses", COURSE_COLUMNS),
        ("timetable", (*TIMETABLE_COLUMNS, "fetched_at")),
    ]
    for column in columns
)

EVENT_TYPES = """
    SELECT typ_akce_zkr, count(*) AS event_rows, count(DISTINCT katedra) AS departments,
           coalesce(typ_akce_zkr IN ('Př', 'Cv', 'Se'), false) AS audited
    FROM timetable GROUP BY typ_akce_zkr
"""


def _normalize_code(code: str) -> str:
    return f"translate(trim({code}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


def _to_single_byte_chars(code: str) -> str:
    """Map each character to a single byte, because DuckDB's ``levenshtein`` counts bytes."""
    characters = f"regexp_extract_all({code}, '(?s).')"
    encoded = f"list_transform({characters}, lambda c: chr(CAST(instr(a || b, c) AS INTEGER)))"
    return f"coalesce(list_aggregate({encoded}, 'string_agg', ''), '')"


ORPHAN_EVENTS = full_table_query(
    f"""
    orphan AS (
        SELECT rok, katedra, predmet, count(*) AS event_rows
        FROM event ANTI JOIN least_record USING (rok, katedra, zkratka) GROUP BY ALL),
    compared AS (
        SELECT *, levenshtein({_to_single_byte_chars("a")}, {_to_single_byte_chars("b")}) AS distance
        FROM (SELECT orphan.*, zkratka, {_normalize_code("predmet")} AS a, {_normalize_code("zkratka")} AS b
              FROM orphan JOIN least_record USING (rok, katedra)))
    """,
    """
    SELECT rok, katedra, predmet, event_rows,
           CASE WHEN rok IS NULL OR katedra IS NULL OR predmet IS NULL THEN 'missing_key'
                WHEN EXISTS (FROM least_record c WHERE c.rok = o.rok AND c.zkratka = o.predmet)
                THEN 'other_department' ELSE 'unknown_code' END AS reason,
           suggestion
    FROM orphan o
    LEFT JOIN (SELECT rok, katedra, predmet, first(zkratka ORDER BY distance, zkratka) AS suggestion
               FROM compared WHERE distance <= 1 GROUP BY ALL) USING (rok, katedra, predmet)
    """,
)

MISFILED_EVENTS = full_table_query(
    """vote AS (
        SELECT rok, e.katedra, predmet, typ_akce_zkr, idno, min(s.katedra) AS suggested_katedra
        FROM (FROM event_teacher ANTI JOIN least_record USING (rok, katedra, zkratka)) e
        JOIN syllabus s USING (rok, zkratka, typ_akce_zkr)
        WHERE list_contains(declared, idno) GROUP BY ALL HAVING count(DISTINCT s.katedra) = 1)""",
    """
    SELECT rok, katedra, predmet, suggested_katedra, count(DISTINCT idno) AS votes
    FROM vote GROUP BY rok, katedra, predmet, suggested_katedra
    QUALIFY row_number() OVER (
        PARTITION BY rok, katedra, predmet ORDER BY votes DESC, suggested_katedra) = 1
    """,
)

UNKNOWN_TEACHERS = full_table_query(f"""
    SELECT idno, count(*) FILTER (source = 'courses') AS course_rows,
           count(*) FILTER (source = 'timetable') AS event_rows
    FROM (SELECT 'courses' AS source,
                 unnest(list_distinct(list_concat({", ".join(STAFF_LISTS.values())}))) AS idno
          FROM parsed
          UNION ALL SELECT 'timetable', unnest(list_distinct(staff)) FROM event)
    WHERE idno NOT IN (SELECT ucit_idno FROM teachers) GROUP BY idno
""")

_DATES = union_all(
    f"""SELECT roak_idno, rok, katedra, predmet, '{column}' AS date_column,
               {parse_date(column)} AS event_date
        FROM timetable""" for column in ("datum_od", "datum_do")
)
EVENTS_OUTSIDE_ACADEMIC_YEAR = f"""
    SELECT DISTINCT *, {academic_year("event_date")} AS academic_year,
           academic_year || '/' || (academic_year + 1) AS year_label
    FROM ({_DATES}) WHERE academic_year <> {parse_integer("rok")}
"""
