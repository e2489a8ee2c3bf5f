"""DuckDB SQL for the jobs in ``rule_reports``, plus rule CTEs reused by other queries."""

from rosterlens.plans.common_sql import (
    KEY,
    contains_id,
    join_ids,
    full_table_query,
    teacher_name,
    union_all,
)
from rosterlens.schema import LECTURER, ROLES, Role

_SLOT_COLUMNS = "datum_od, datum_do, hodina_skut_od, hodina_skut_do"


def _lists_as_text(*columns: str) -> str:
    return ", ".join(f"{join_ids(name)} AS {name}" for name in columns)


def _guarantors_not_in_roles(*roles: Role) -> str:
    is_declared = " OR ".join(contains_id(role.ids, "g") for role in roles)
    undeclared = f"list_filter(garanti_ucit_idno, lambda g: g IS NOT NULL AND NOT ({is_declared}))"
    return (
        f"(SELECT * REPLACE ({undeclared} AS garanti_ucit_idno) FROM scheduled_record)"
    )


def _missing_staff_sql(role: Role) -> str:
    return f"""
        SELECT audit, {KEY}, {role.names}, {_lists_as_text(role.ids)}, {role.quantity}, {role.unit}
        FROM scheduled_record r WHERE {role.quantity} <> 0 AND r.{role.ids} IS NULL
    """


def _without_events(role: Role) -> str:
    return f"""
        SELECT DISTINCT audit, {KEY}, names AS {role.names}, {join_ids("declared")} AS {role.ids},
               {join_ids("scheduled")} AS idno, absent AS ucitele_bez_hodin,
               {teacher_name("absent")} AS jmena
        FROM (SELECT *, unnest(declared) AS absent FROM syllabus WHERE role = '{role.name}')
        JOIN (SELECT audit, {KEY}, list_sort(list(DISTINCT idno)) AS scheduled
              FROM event_teacher WHERE typ_akce_zkr = '{role.event_type}' GROUP BY ALL)
             USING (audit, {KEY})
        WHERE NOT {contains_id("scheduled", "absent")}
    """


def _not_in_syllabus(role: Role) -> str:
    return f"""
        SELECT DISTINCT audit, e.katedra, zkratka, idno, e.typ_akce_zkr, rok, {_SLOT_COLUMNS},
               s.katedra AS katedra_right, s.nazev, names AS {role.names},
               {join_ids("declared", ", ")} AS {role.ids}, {teacher_name("idno")} AS jmena
        FROM event_teacher e
        LEFT JOIN (FROM syllabus WHERE role = '{role.name}') s USING (audit, rok, zkratka)
        WHERE e.typ_akce_zkr = '{role.event_type}' AND rok IS NOT NULL
          AND (s.katedra IS NULL OR s.katedra = e.katedra) AND NOT {contains_id("declared", "idno")}
    """


_NULL_ID = "CAST(NULL AS BIGINT)"
_UNNEST_GUARANTORS = "unnest(CAST(string_split(garanti_ucit_idno, ',') AS BIGINT[]))"

# Maps each rule to its report query and an expression that extracts the flagged teacher's ID.
_REPORTS = {
    "no_guarantor": (
        """SELECT audit, katedra, zkratka, rok, nazev, nazev_dlouhy, garanti, garanti_s_podily
           FROM scheduled_record WHERE garanti_ucit_idno IS NULL""",
        _NULL_ID,
    ),
    "multiple_guarantors": (
        f"""SELECT audit, {KEY}, {_lists_as_text("garanti_ucit_idno")}, garanti,
                   len(r.garanti_ucit_idno) AS pocet_garantu
            FROM scheduled_record r WHERE pocet_garantu > 1""",
        _NULL_ID,
    ),
    **{f"missing_{role.name}": (_missing_staff_sql(role), _NULL_ID) for role in ROLES},
    "guarantor_not_teaching": (
        f"""SELECT audit, {KEY}, {_lists_as_text("garanti_ucit_idno", *(role.ids for role in ROLES))},
                   {", ".join(f"{role.quantity}, {role.unit}" for role in ROLES)}
            FROM {_guarantors_not_in_roles(*ROLES)} r
            WHERE len(r.garanti_ucit_idno) > 0
              AND ({" OR ".join(f"{r.quantity} <> 0 AND {r.unit} = 'HOD/TYD'" for r in ROLES)})""",
        _UNNEST_GUARANTORS,
    ),
    "guarantor_not_lecturing": (
        f"""SELECT audit, {KEY}, {_lists_as_text("garanti_ucit_idno", LECTURER.ids)}, jednotek_prednasek
            FROM {_guarantors_not_in_roles(LECTURER)} r
            WHERE len(r.garanti_ucit_idno) > 0 AND jednotek_prednasek <> 0""",
        _UNNEST_GUARANTORS,
    ),
    **{
        f"{r.name}_without_events": (_without_events(r), "ucitele_bez_hodin")
        for r in ROLES
    },
    **{f"{r.name}_not_in_syllabus": (_not_in_syllabus(r), "idno") for r in ROLES},
}

_REPORT_ROWS = union_all(
    f"SELECT audit, '{rule}' AS rule, {KEY}, concat(*COLUMNS(*)) AS all_text FROM {rule}"
    for rule in _REPORTS
)
_VIOLATIONS = union_all(
    f"SELECT audit, '{rule}' AS rule, {KEY}, {teacher_id_expr} AS idno FROM {rule}"
    for rule, (_, teacher_id_expr) in _REPORTS.items()
)

# One CTE per rule, plus CTEs for all report rows, distinct findings and report file name stems.
RULE_CLAUSES = f"""
    {", ".join(f"{rule} AS ({sql})" for rule, (sql, _) in _REPORTS.items())},
    report_row AS ({_REPORT_ROWS}),
    finding AS (SELECT DISTINCT * FROM ({_VIOLATIONS})),
    report(rule, stem) AS (VALUES
        ('no_guarantor', 'bez_garanta'),
        ('multiple_guarantors', 'vice_garantu'),
        ('missing_lecturer', 'chybi_prednasejici'),
        ('missing_tutor', 'chybi_cvicici'),
        ('missing_seminar_leader', 'chybi_seminarici'),
        ('guarantor_not_teaching', 'predmety_kde_garant_neuci'),
        ('guarantor_not_lecturing', 'garant_neprednasi'),
        ('lecturer_without_events', 'prednasejici_bez_prednasek'),
        ('tutor_without_events', 'cvicici_bez_cviceni'),
        ('seminar_leader_without_events', 'seminarici_bez_seminare'),
        ('lecturer_not_in_syllabus', 'prednasky_bez_prednasejicich'),
        ('tutor_not_in_syllabus', 'cviceni_bez_cvicich'),
        ('seminar_leader_not_in_syllabus', 'seminare_bez_seminaricich'))
"""


def _report_sql(rule: str) -> str:
    sql, _ = _REPORTS[rule]
    return full_table_query(f"SELECT * EXCLUDE (audit) FROM ({sql})")


NO_GUARANTOR = _report_sql("no_guarantor")
MULTIPLE_GUARANTORS = _report_sql("multiple_guarantors")
MISSING_LECTURER = _report_sql("missing_lecturer")
MISSING_TUTOR = _report_sql("missing_tutor")
MISSING_SEMINAR_LEADER = _report_sql("missing_seminar_leader")
GUARANTOR_NOT_TEACHING = _report_sql("guarantor_not_teaching")
GUARANTOR_NOT_LECTURING = _report_sql("guarantor_not_lecturing")
LECTURER_WITHOUT_EVENTS = _report_sql("lecturer_without_events")
TUTOR_WITHOUT_EVENTS = _report_sql("tutor_without_events")
SEMINAR_LEADER_WITHOUT_EVENTS = _report_sql("seminar_leader_without_events")
LECTURER_NOT_IN_SYLLABUS = _report_sql("lecturer_not_in_syllabus")
TUTOR_NOT_IN_SYLLABUS = _report_sql("tutor_not_in_syllabus")
SEMINAR_LEADER_NOT_IN_SYLLABUS = _report_sql("seminar_leader_not_in_syllabus")

_PREVIEW_ORDER = f"zkratka, katedra, rok, idno, {_SLOT_COLUMNS}"
REPORT_PREVIEW = full_table_query(
    RULE_CLAUSES,
    union_all(f"""SELECT '{role.name}_not_in_syllabus' AS rule,
                   CAST(row_number() OVER (
                       ORDER BY {_PREVIEW_ORDER.replace(",", " NULLS FIRST,")} NULLS FIRST
                   ) AS INTEGER) AS row_no,
                   {_PREVIEW_ORDER}, jmena
            FROM {role.name}_not_in_syllabus QUALIFY row_no <= 15""" for role in ROLES),
)

ROLE_CONFLICT = full_table_query(f"""
    SELECT {KEY}, semestr, nazev, prednasejici, cvicici, seminarici
    FROM scheduled_record
    WHERE jednotek_prednasek <> 0 AND jednotek_seminare <> 0
      AND (nullif(seminarici, '') = prednasejici OR nullif(seminarici, '') = cvicici)
""")

GUARANTOR_NAME_MISMATCH = full_table_query(f"""
    SELECT 'teach' AS check_name, {KEY}, semestr, garanti, prednasejici, cvicici, seminarici
    FROM scheduled_record
    WHERE (jednotek_prednasek <> 0 OR jednotek_cviceni <> 0 OR jednotek_seminare <> 0)
      AND nullif(garanti, '') <> nullif(prednasejici, '')
      AND garanti <> nullif(cvicici, '') AND garanti <> nullif(seminarici, '')
    UNION ALL
    SELECT 'lecture', {KEY}, semestr, garanti, prednasejici, cvicici, seminarici
    FROM scheduled_record
    WHERE jednotek_prednasek <> 0 AND nullif(garanti, '') <> nullif(prednasejici, '')
""")
