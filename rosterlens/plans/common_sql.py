"""Shared SQL expressions and CTEs for building the DuckDB reference queries."""

from collections.abc import Iterable

from rosterlens.schema import COURSE_COLUMNS, QUANTITIES, ROLES, STAFF_LISTS

KEY = "rok, katedra, zkratka"
HAS_KEY = "rok IS NOT NULL AND katedra IS NOT NULL AND zkratka IS NOT NULL"
RECORD_ORDER = ", ".join(f"{name} NULLS FIRST" for name in COURSE_COLUMNS)
WHITE_SPACE = r"[\s\x0B\x85\p{Z}]"


def query(*parts: str) -> str:
    """Build a query from CTE definitions followed by a final ``SELECT``."""
    *ctes, select = parts
    return f"WITH {', '.join(ctes)} {select}"


def union_all(selects: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({select})" for select in selects)


def parse_integer(text: str) -> str:
    digits = f"regexp_extract({text}, '^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*$', 1)"
    return f"try_cast({digits} AS BIGINT)"


def id_list(text: str) -> str:
    tokens = f"list_transform(string_split({text}, ','), lambda token: {parse_integer('token')})"
    return f"CASE WHEN list_count({tokens}) > 0 THEN {tokens} END"


def id_set(ids: str) -> str:
    return f"list_sort(list_distinct(coalesce({ids}, [])))"


def contains_id(ids: str, idno: str) -> str:
    return f"coalesce(list_contains({ids}, {idno}), false)"


def join_ids(ids: str, separator: str = ",") -> str:
    text = f"coalesce(list_aggregate({ids}, 'string_agg', '{separator}'), '')"
    return f"CASE WHEN {ids} IS NOT NULL THEN {text} END"


def parse_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}')
                      AND {text} NOT LIKE '%0000'
                     THEN CAST(try_strptime({text}, '%d.%m.%Y') AS DATE) END"""


def academic_year(date: str) -> str:
    return (
        f"CAST(year({date}) - CASE WHEN month({date}) < 8 THEN 1 ELSE 0 END AS INTEGER)"
    )


def teacher_name(idno: str) -> str:
    return f"(SELECT directory.nazev FROM teachers directory WHERE directory.ucit_idno = {idno})"


# Rules read from audit_courses and audit_events, where the "audit" column identifies each audit.
WHOLE_TABLES = """
    audit_courses AS (SELECT 0 AS audit, * FROM courses),
    audit_events AS (SELECT 0 AS audit, * FROM timetable)
"""

_PARSED_COLUMNS = (*STAFF_LISTS.values(), "hod_za_sem_komb_forma", *QUANTITIES)
_QUANTITY_VALUES = ", ".join(
    f"unnest(coalesce(parsed.{name}, [NULL])) AS each_{name}(value)"
    for name in QUANTITIES
)
_SYLLABI = union_all(
    f"""SELECT audit, {KEY}, nazev, '{role.name}' AS role, '{role.event_type}' AS typ_akce_zkr,
               {role.names} AS names, {id_list(role.ids)} AS declared
        FROM least_record"""
    for role in ROLES
)

COURSES_AND_EVENTS = f"""
    parsed AS (
        SELECT * REPLACE ({", ".join(f"{id_list(name)} AS {name}" for name in _PARSED_COLUMNS)})
        FROM audit_courses),
    record AS (
        SELECT parsed.* REPLACE ({", ".join(f"each_{n}.value AS {n}" for n in QUANTITIES)})
        FROM parsed, {_QUANTITY_VALUES}),
    event AS (
        SELECT *, predmet AS zkratka, {id_list("vsichni_ucitele_ucit_idno")} AS staff
        FROM audit_events),
    event_teacher AS (SELECT *, unnest(coalesce(staff, [NULL])) AS idno FROM event),
    scheduled_record AS (SELECT DISTINCT * FROM record SEMI JOIN event USING (audit, {KEY})),
    least_record AS (
        SELECT * FROM audit_courses WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY audit, {KEY} ORDER BY {RECORD_ORDER}) = 1),
    syllabus AS ({_SYLLABI})
"""

YEAR_PAIRS = """
    catalogue_year AS (SELECT DISTINCT rok FROM courses WHERE regexp_full_match(rok, '[0-9]{4}')),
    year_pair AS (
        SELECT a.rok AS earlier, b.rok AS later
        FROM catalogue_year a
        JOIN catalogue_year b ON try_cast(a.rok AS INTEGER) + 1 = try_cast(b.rok AS INTEGER))
"""


def full_table_query(*parts: str) -> str:
    """Build a query with the ``COURSES_AND_EVENTS`` CTEs over the full catalogue and timetable."""
    return query(WHOLE_TABLES, COURSES_AND_EVENTS, *parts)
