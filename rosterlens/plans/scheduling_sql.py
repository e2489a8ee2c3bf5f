"""DuckDB SQL for the jobs in ``scheduling``. Expands events by meeting day and compares all pairs."""

from rosterlens.plans.common_sql import (
    parse_date,
    id_set,
    full_table_query,
    teacher_name,
)


def _minute_of_day(time_expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({time_expr}, '([01][0-9]|2[0-3]):[0-5][0-9]')
                    THEN CAST({time_expr}[1:2] AS INTEGER) * 60 + CAST({time_expr}[4:5] AS INTEGER) END"""


MEETING_CLAUSES = f"""
    timed AS (
        SELECT roak_idno, rok, katedra, zkratka, typ_akce_zkr, budova, mistnost, grup_idno, staff,
               {parse_date("datum_od")} AS first_day, {parse_date("datum_do")} AS last_day,
               {_minute_of_day("hodina_skut_od")} AS starts, {_minute_of_day("hodina_skut_do")} AS ends,
               CASE WHEN tyden_zkr IN ('L', 'S') THEN 14 ELSE 7 END AS step
        FROM event),
    meeting AS (
        SELECT *, first_day + CAST(unnest(range(0, last_day - first_day + 1, step)) AS INT) AS day
        FROM timed WHERE starts < ends AND last_day - first_day BETWEEN 0 AND 366),
    teacher_meeting AS (SELECT *, unnest(list_distinct(staff)) AS idno FROM meeting)
"""

TEACHER_CLASHES = full_table_query(
    MEETING_CLAUSES,
    "booking AS (SELECT DISTINCT idno, day, starts, ends, budova, mistnost FROM teacher_meeting)",
    """
    SELECT idno, day AS meeting_day, count(*) AS bookings, max(running) AS peak
    FROM (SELECT a.*, count(*) AS running FROM booking a JOIN booking b USING (idno, day)
          WHERE b.starts <= a.starts AND a.starts < b.ends GROUP BY ALL)
    GROUP BY ALL HAVING peak > 1
    """,
)

ROOM_CLASHES = full_table_query(
    MEETING_CLAUSES,
    "booking AS (FROM meeting WHERE roak_idno <> '' AND budova <> '' AND mistnost <> '')",
    """
    SELECT budova, mistnost, a.roak_idno AS event_a, b.roak_idno AS event_b,
           count(DISTINCT day) AS clash_days, min(day) AS first_day
    FROM booking a JOIN booking b USING (budova, mistnost, day)
    WHERE a.roak_idno < b.roak_idno AND a.starts < b.ends AND b.starts < a.ends
      AND NOT coalesce(nullif(a.grup_idno, '') = b.grup_idno, false)
    GROUP BY ALL
    """,
)

TEACHING_LOAD = full_table_query(
    MEETING_CLAUSES,
    f"""
    SELECT rok, idno, {teacher_name("idno")} AS jmena, count(*) AS teaching_days,
           CAST(sum(minutes) AS BIGINT) AS teaching_minutes
    FROM (SELECT rok, idno, day, list_unique(flatten(list(DISTINCT range(starts, ends)))) AS minutes
          FROM teacher_meeting WHERE typ_akce_zkr IN ('Př', 'Cv', 'Se') AND rok IS NOT NULL
          GROUP BY ALL)
    GROUP BY rok, idno
    """,
)


def _connected_components_cte(vertex: str, link_key: str, condition: str) -> str:
    """Build a CTE that maps each vertex (``member``) to its component's ``leader`` and size.

    Vertices that share a ``link_key`` are connected. The leader is the component's smallest vertex,
    so the traversal starts only from vertices with no smaller neighbour.
    """
    return f"""grouped AS (
        WITH RECURSIVE
            tied AS (
                SELECT DISTINCT rok, {vertex} AS member,
                       min({vertex}) OVER (PARTITION BY rok, {link_key}) AS next
                FROM event_teacher
                WHERE rok <> '' AND katedra <> '' AND predmet <> '' AND {condition}),
            link AS (FROM tied UNION SELECT rok, next, member FROM tied),
            walk AS (
                SELECT rok, member AS origin, member FROM link
                GROUP BY rok, member HAVING min(next) = member
                UNION SELECT rok, origin, next FROM walk JOIN link USING (rok, member))
        SELECT *, count(*) OVER (PARTITION BY rok, leader) AS group_size
        FROM (SELECT rok, member, min(origin) AS leader FROM walk GROUP BY ALL))"""


JOINTLY_TAUGHT_COURSES = full_table_query(
    _connected_components_cte("[katedra, predmet]", "grup_idno", "grup_idno <> ''"),
    """
    SELECT rok, member[1] AS katedra, member[2] AS predmet, leader[1] AS lead_katedra,
           leader[2] AS lead_predmet, group_size
    FROM grouped WHERE group_size > 1
    """,
)

JOINT_SYLLABUS_CONFLICTS = full_table_query(
    f"""variant AS (
        SELECT rok, lead_katedra, lead_predmet, role, {id_set("declared")}, count(*) AS copies
        FROM (SELECT *, predmet AS zkratka FROM ({JOINTLY_TAUGHT_COURSES}))
        JOIN syllabus USING (rok, katedra, zkratka) WHERE declared IS NOT NULL GROUP BY ALL)""",
    """
    SELECT rok, lead_katedra, lead_predmet, role, CAST(sum(copies) AS BIGINT) AS courses,
           count(*) AS variants, max(copies) AS agreeing
    FROM variant GROUP BY ALL HAVING variants > 1
    """,
)

SHARED_STAFF_GROUPS = full_table_query(
    _connected_components_cte("idno", "[katedra, predmet]", "idno IS NOT NULL"),
    "SELECT rok, member AS idno, leader AS group_id, group_size FROM grouped",
)
