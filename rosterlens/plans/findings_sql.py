"""DuckDB reference queries for the jobs in ``findings``."""

from rosterlens.plans.common_sql import KEY, YEAR_PAIRS, full_table_query, teacher_name
from rosterlens.plans.rule_reports_sql import RULE_CLAUSES

ALL_FINDINGS = full_table_query(RULE_CLAUSES, f"SELECT rule, {KEY}, idno FROM finding")

FINDING_COUNTS = full_table_query(
    RULE_CLAUSES,
    """year AS (
        FROM (SELECT rok FROM courses UNION SELECT rok FROM timetable) WHERE rok IS NOT NULL)""",
    """
    SELECT rok, rule AS measure,
           (SELECT count(*) FROM report_row r WHERE r.rok = y.rok AND r.rule = report.rule) AS total
    FROM year y, report
    UNION ALL
    SELECT rok, 'courses', (SELECT count(*) FROM least_record r WHERE r.rok = y.rok) FROM year y
    UNION ALL
    SELECT rok, 'scheduled_courses',
           (SELECT count(DISTINCT (katedra, zkratka)) FROM scheduled_record r WHERE r.rok = y.rok)
    FROM year y
    """,
)

CLEAN_COURSES = full_table_query(
    RULE_CLAUSES,
    f"""SELECT {KEY}, nazev, katedra || '/' || zkratka AS identifier
        FROM least_record ANTI JOIN finding USING ({KEY})""",
)

FACULTY_SCORECARD = full_table_query(
    RULE_CLAUSES,
    f"""scored AS (
        SELECT rok, katedra, count(rule) AS found,
               (SELECT min(nadrazene_pracoviste) FROM workplaces w
                WHERE w.zkratka = katedra AND typ_pracoviste = 'K' AND nadrazene_pracoviste IN (
                    SELECT zkratka FROM workplaces WHERE typ_pracoviste = 'F')) AS fakulta
        FROM least_record LEFT JOIN finding USING ({KEY}) GROUP BY {KEY})""",
    """
    SELECT grain, rok, fakulta, katedra, count(*) AS courses,
           count(*) FILTER (found > 0) AS flagged, CAST(sum(found) AS BIGINT) AS findings,
           flagged / count(*) AS flagged_share
    FROM (SELECT 'department' AS grain, rok, fakulta, katedra, found FROM scored
          UNION ALL SELECT 'faculty', rok, fakulta, NULL, found FROM scored
          UNION ALL SELECT 'year', rok, NULL, NULL, found FROM scored)
    GROUP BY grain, rok, fakulta, katedra
    """,
)

TEACHER_WORKLIST = full_table_query(
    RULE_CLAUSES,
    f"""
    SELECT rok, idno, {teacher_name("idno")} AS jmena, count(*) AS findings,
           count(DISTINCT [katedra, zkratka]) AS courses,
           string_agg(DISTINCT rule, ',' ORDER BY rule) AS broken_rules,
           rank() OVER (PARTITION BY rok ORDER BY count(*) DESC) AS year_rank
    FROM finding WHERE idno IS NOT NULL GROUP BY rok, idno
    """,
)

FINDINGS_YEAR_OVER_YEAR = full_table_query(
    RULE_CLAUSES,
    YEAR_PAIRS,
    """
    this_year AS (SELECT later, finding.* EXCLUDE (rok) FROM finding JOIN year_pair ON rok = later),
    last_year AS (
        SELECT later, finding.* EXCLUDE (rok) FROM finding JOIN year_pair ON rok = earlier)
    """,
    """
    SELECT later AS rok, katedra, rule, count(*) FILTER (fate = 'new') AS new_findings,
           count(*) FILTER (fate = 'kept') AS persisting,
           count(*) FILTER (fate = 'gone') AS resolved
    FROM (SELECT *, 'new' AS fate FROM (FROM this_year EXCEPT FROM last_year)
          UNION ALL SELECT *, 'kept' FROM (FROM this_year INTERSECT FROM last_year)
          UNION ALL SELECT *, 'gone' FROM (FROM last_year EXCEPT FROM this_year))
    GROUP BY ALL
    """,
)

WORKPLACE_TREE_FINDINGS = full_table_query(
    RULE_CLAUSES,
    """member AS (
        WITH RECURSIVE walk(top, path) AS (
            SELECT DISTINCT zkratka, [zkratka] FROM workplaces
            UNION
            SELECT top, list_append(path, zkratka)
            FROM walk JOIN workplaces ON nadrazene_pracoviste = path[-1]
            WHERE NOT list_contains(path, zkratka))
        SELECT top, path[-1] AS katedra, min(len(path)) - 1 AS steps FROM walk GROUP BY ALL)""",
    """
    SELECT top AS zkratka, count(DISTINCT katedra) AS units, CAST(max(steps) AS INTEGER) AS depth,
           count(rule) AS findings
    FROM member LEFT JOIN finding USING (katedra) GROUP BY top
    """,
)
