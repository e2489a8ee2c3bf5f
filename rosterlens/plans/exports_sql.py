"""DuckDB reference queries for the jobs in ``exports``."""

from rosterlens.plans.common_sql import KEY, full_table_query, union_all
from rosterlens.plans.rule_reports_sql import RULE_CLAUSES
from rosterlens.plans.staff_sql import STAFF_PAIR_CLAUSE, idle_teachers_sql
from rosterlens.schema import ROLES

_WINDOWS_1250 = "".join(
    rf"\x{{{ord(c):x}}}" for c in bytes(range(256)).decode("cp1250", "ignore")
)

FULL_AUDIT_CSV = full_table_query(
    RULE_CLAUSES,
    f"""
    SELECT rule, stem AS report, count(*) FILTER (fits) AS rows_written,
           count(*) FILTER (NOT fits) AS rows_quarantined
    FROM report
    LEFT JOIN (SELECT rule, regexp_full_match(all_text, '[{_WINDOWS_1250}]*') AS fits
               FROM report_row) USING (rule)
    GROUP BY ALL
    """,
)

# Covers every full_audit_xlsx column except the path, which differs between runs.
DEPARTMENT_REPORT_SIZES = full_table_query(
    RULE_CLAUSES,
    """
    SELECT rule, katedra, count(*) AS rows_written,
           CAST(ceil(count(*) / 1048575) AS BIGINT) AS workbooks
    FROM report_row GROUP BY ALL
    """,
)

_DATED_EVENT_FINDINGS = union_all(
    f"SELECT '{rule}', {KEY} FROM {rule} WHERE datum_od <> ''"
    for rule in (f"{role.name}_not_in_syllabus" for role in ROLES)
)
DATED_AUDIT_WITH_CLEAN_LIST = full_table_query(
    RULE_CLAUSES,
    STAFF_PAIR_CLAUSE,
    f"""broken AS (
        SELECT rule, {KEY} FROM finding
        WHERE rule NOT LIKE '%without_events' AND rule NOT LIKE '%not_in_syllabus'
        UNION ALL {_DATED_EVENT_FINDINGS}
        UNION ALL SELECT 'idle_' || role, {KEY} FROM ({idle_teachers_sql("datum_od <> ''")}))""",
    f"""
    SELECT {KEY}, nazev, coalesce(string_agg(DISTINCT rule, ',' ORDER BY rule), '') AS broken_rules,
           count(rule) = 0 AS clean
    FROM least_record LEFT JOIN broken USING ({KEY}) GROUP BY ALL
    """,
)

SNAPSHOT_CSV = """
    SELECT 'courses' AS source_table, rok, katedra, zkratka, nazev,
           garanti_ucit_idno AS teacher_ids, prehled_latky AS long_text
    FROM courses
    UNION ALL
    SELECT 'timetable', rok, katedra, predmet, nazev, vsichni_ucitele_ucit_idno, poznamka_rozvrhare
    FROM timetable
"""
