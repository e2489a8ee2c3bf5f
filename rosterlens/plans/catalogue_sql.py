"""DuckDB reference queries for the jobs in ``catalogue``."""

from collections.abc import Iterable

from rosterlens.plans.common_sql import (
    HAS_KEY,
    KEY,
    RECORD_ORDER,
    YEAR_PAIRS,
    id_list,
    id_set,
    join_ids,
    full_table_query,
    query,
    union_all,
)
from rosterlens.schema import COURSE_COLUMNS, QUANTITIES, ROLES, STAFF_LISTS


def _column_differs_sql(name: str) -> str | None:
    if name in (*STAFF_LISTS.values(), *QUANTITIES):
        return f"{id_set(id_list(f'a.{name}'))} <> {id_set(id_list(f'b.{name}'))}"
    if name in ("nazev", *(role.unit for role in ROLES)):
        return f"a.{name} IS DISTINCT FROM b.{name}"
    return None


def _changed_columns_sql(columns: Iterable[str]) -> str:
    """Build a SQL expression listing the ``columns`` that differ between records ``a`` and ``b``.

    Columns with no comparison defined in ``_column_differs_sql`` are skipped.
    """
    labels = (
        f"CASE WHEN {_column_differs_sql(name)} THEN '{name}' END"
        for name in columns
        if _column_differs_sql(name)
    )
    return f"concat_ws(',', {', '.join(labels)})"


COURSE_REVISIONS = full_table_query(
    YEAR_PAIRS,
    f"""
    SELECT later AS rok, katedra, zkratka,
           CASE WHEN a.rok IS NULL THEN 'added' WHEN b.rok IS NULL THEN 'removed'
                ELSE 'changed' END AS revision,
           CASE WHEN a.rok < b.rok THEN {_changed_columns_sql(COURSE_COLUMNS)} END AS changed_columns
    FROM (FROM least_record JOIN year_pair ON rok = earlier) a
    FULL JOIN (FROM least_record JOIN year_pair ON rok = later) b USING (later, katedra, zkratka)
    WHERE changed_columns IS DISTINCT FROM ''
    """,
)

_NON_STAFF_COLUMNS = [
    name for name in COURSE_COLUMNS if name not in (role.ids for role in ROLES)
]

ACCREDITATION_CHANGES = full_table_query(
    f"""
    plan_record AS (
        SELECT *, min(vyznam_predmetu) OVER (PARTITION BY obor_idno, {KEY}) AS category,
               min(rok) OVER (PARTITION BY obor_idno) AS accredited_rok,
               (SELECT max(rok) FROM least_record
                WHERE regexp_full_match(rok, '[0-9]{{4}}')) AS newest_rok
        FROM branch_courses WHERE {HAS_KEY} AND regexp_full_match(rok, '[0-9]{{4}}')
        QUALIFY row_number() OVER (PARTITION BY obor_idno, {KEY} ORDER BY {RECORD_ORDER}) = 1),
    compared AS (
        SELECT obor_idno, accredited_rok, newest_rok AS rok, katedra, zkratka,
               a.rok IS NOT NULL AS accredited, newest.rok IS NOT NULL AS planned,
               b.rok IS NOT NULL AS offered, a.category AS accredited_category, newest.category,
               {_changed_columns_sql(_NON_STAFF_COLUMNS)} AS changed
        FROM (FROM plan_record WHERE rok = accredited_rok) a
        FULL JOIN (FROM plan_record WHERE rok = newest_rok) newest
             USING (obor_idno, accredited_rok, newest_rok, katedra, zkratka)
        LEFT JOIN (SELECT *, rok AS newest_rok FROM least_record) b
             USING (newest_rok, katedra, zkratka)
        WHERE accredited_rok < newest_rok),
    drifted AS (
        SELECT *, 'added' AS drift FROM compared WHERE NOT accredited
        UNION ALL SELECT *, 'withdrawn' FROM compared WHERE accredited AND NOT offered
        UNION ALL SELECT *, 'dropped' FROM compared WHERE offered AND NOT planned
        UNION ALL SELECT *, 'recategorised' FROM compared
                  WHERE upper(accredited_category) <> upper(category)
        UNION ALL SELECT *, 'revised' FROM compared
                  WHERE accredited AND planned AND offered AND changed <> '')
    """,
    f"""
    SELECT stpr_idno, kod, nazev AS programme, fakulta, obor_idno, accredited_rok, {KEY}, drift,
           accredited_category, category,
           CASE WHEN drift = 'revised' THEN changed END AS changed_columns
    FROM drifted JOIN branches USING (obor_idno) LEFT JOIN programmes USING (stpr_idno)
    """,
)

COMMON_COURSE_CLAUSES = """
    planned AS (
        FROM branch_courses
        WHERE vyznam_predmetu = 'B' AND rok IS NOT NULL AND zkratka IS NOT NULL),
    common_course AS (
        SELECT own.stpr_idno, p.* FROM planned p JOIN branches own USING (obor_idno)
        WHERE NOT EXISTS (
            FROM branches other
            WHERE other.stpr_idno = own.stpr_idno
              AND (other.obor_idno < own.obor_idno OR NOT EXISTS (
                FROM planned q
                WHERE q.obor_idno = other.obor_idno AND q.rok = p.rok AND q.zkratka = p.zkratka))))
"""

COMMON_COURSES = query(
    COMMON_COURSE_CLAUSES,
    f"SELECT stpr_idno, obor_idno, {KEY}, semestr, nazev FROM common_course",
)

_STAFF = union_all(
    f"SELECT {KEY}, '{role}' AS role, {id_set(ids)} AS staff FROM parsed WHERE {HAS_KEY}"
    for role, ids in STAFF_LISTS.items()
)

CONFLICTING_COURSE_RECORDS = full_table_query(
    f"variant AS (SELECT {KEY}, role, list(DISTINCT staff) AS sets FROM ({_STAFF}) GROUP BY ALL)",
    f"""
    SELECT {KEY}, role, len(sets) AS variants, {join_ids("disputed")} AS disputed
    FROM (SELECT *, list_filter({id_set("flatten(sets)")}, lambda idno: NOT list_bool_and(
                        list_transform(sets, lambda staff: list_contains(staff, idno)))) AS disputed
          FROM variant)
    WHERE len(sets) > 1
    """,
)

_FLAGGED_STAFF = union_all(
    f"SELECT {KEY}, '{role}', ucit_idno FROM teacher_courses WHERE {flag} = 'ANO' AND {HAS_KEY}"
    for role, flag in zip(
        STAFF_LISTS, ("garant", "prednasejici", "cvicici", "seminarici")
    )
)
TEACHER_COURSES_RECONCILIATION = full_table_query(
    f"listed AS (SELECT {KEY}, role, unnest(staff) AS idno FROM ({_STAFF}))",
    f"flagged AS ({_FLAGGED_STAFF})",
    """
    SELECT *, 'courses' AS only_in FROM (FROM listed EXCEPT FROM flagged)
    UNION ALL SELECT *, 'teacher_courses' FROM (FROM flagged EXCEPT FROM listed)
    """,
)
