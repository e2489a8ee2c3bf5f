"""DuckDB SQL for the jobs in ``staff``."""

from rosterlens.plans.common_sql import (
    KEY,
    contains_id,
    id_list,
    id_set,
    full_table_query,
    teacher_name,
    union_all,
)
from rosterlens.schema import ROLES

_STAFFING = f"""staffing AS (
    SELECT {KEY}, role, declared, scheduled
    FROM syllabus
    LEFT JOIN (SELECT {KEY}, typ_akce_zkr, {id_set("list(idno)")} AS scheduled
               FROM event_teacher GROUP BY ALL) USING ({KEY}, typ_akce_zkr))"""

STAFF_PAIR_CLAUSE = f"""staff_pair AS (
    SELECT {KEY}, role, CAST(place AS INTEGER) AS list_position, declared[place] AS idno, nazev,
           nullif(string_split(trim(trim(names, ' '), ''''), ''', ''')[place], '') AS jmena
    FROM (SELECT *, generate_subscripts(declared, 1) AS place FROM syllabus)
    WHERE idno IS NOT NULL)"""


def idle_teachers_sql(event_filter: str) -> str:
    """Build the idle teachers query, counting only events that match an SQL filter."""
    return f"""
        SELECT {KEY}, role, idno, nazev, first(jmena ORDER BY list_position) AS jmena
        FROM staff_pair
        ANTI JOIN (FROM event_teacher WHERE typ_akce_zkr IS NOT NULL AND {event_filter}) USING (rok, idno)
        GROUP BY ALL
    """


COURSE_STAFF = full_table_query(
    _STAFFING,
    f"SELECT *, {id_set('declared')} = {id_set('scheduled')} AS same_teachers FROM staffing",
)

STAFF_WITHOUT_ANY_EVENTS = full_table_query(
    _STAFFING,
    f"""
    SELECT DISTINCT {KEY}, role, names AS declared_names,
           array_to_string(declared, ',') AS declared_ids,
           CASE WHEN scheduled = [] THEN '' ELSE array_to_string(scheduled, ',') END AS idno,
           absentee AS ucitele_bez_hodin, t.nazev AS jmena
    FROM (SELECT *, unnest(declared) AS absentee
          FROM staffing JOIN (SELECT {KEY}, role, names FROM syllabus) USING ({KEY}, role))
    LEFT JOIN teachers t ON t.ucit_idno = absentee
    WHERE NOT coalesce(list_contains(scheduled, absentee), false)
    """,
)

STAFF_PAIRS = full_table_query(
    STAFF_PAIR_CLAUSE, "SELECT * EXCLUDE (nazev) FROM staff_pair"
)

MISNAMED_STAFF = full_table_query(
    STAFF_PAIR_CLAUSE,
    rf"""
    SELECT {KEY}, role, list_position, idno, jmena AS syllabus_name, t.nazev AS directory_name
    FROM staff_pair JOIN teachers t ON t.ucit_idno = idno
    WHERE NOT list_has_all(
        regexp_extract_all(nfc_normalize(lower(jmena)), '[\pL\pM]+'),
        regexp_extract_all(nfc_normalize(lower(split_part(t.nazev, ',', 1))), '[\pL\pM]+'))
    """,
)

IDLE_TEACHERS = full_table_query(STAFF_PAIR_CLAUSE, idle_teachers_sql("true"))

_UNUSED_ROLE_STAFF = union_all(
    f"""SELECT {KEY}, '{role.name}' AS role, unnest({role.ids}) AS idno FROM parsed
        WHERE list_min({role.quantity}) = 0 AND list_max({role.quantity}) = 0"""
    for role in ROLES
)
STAFF_IN_UNUSED_ROLE = full_table_query(
    f"SELECT DISTINCT * FROM ({_UNUSED_ROLE_STAFF}) SEMI JOIN event USING ({KEY}) WHERE idno IS NOT NULL"
)

_HOURS = union_all(f"""SELECT {KEY}, '{role.name}' AS role, {role.quantity} AS quantity,
               count(*) FILTER (typ_akce_zkr = '{role.event_type}') AS event_rows
        FROM least_record JOIN event USING ({KEY}) GROUP BY ALL""" for role in ROLES)
HOURS_AGAINST_EVENTS = full_table_query(f"""
    SELECT {KEY}, role, CASE WHEN event_rows = 0 THEN 'no_events' ELSE 'no_hours' END AS problem,
           quantity, event_rows
    FROM (SELECT *, {id_list("quantity")} AS hours FROM ({_HOURS}))
    WHERE (list_min(hours) = 0 AND list_max(hours) = 0) = (event_rows > 0)
""")

_DUTIES = ", ".join(
    f"bool_or(role = '{role.name}' AND {contains_id(staff_column, 'idno')}) AS {prefix}_{role.activity}"
    for prefix, staff_column in {"needs": "declared", "has": "scheduled"}.items()
    for role in ROLES
)
TEACHER_DUTY_MATRIX = full_table_query(
    _STAFFING,
    f"""
    SELECT {KEY}, idno, {_DUTIES},
           bool_or({contains_id("declared", "idno")} AND NOT {contains_id("scheduled", "idno")}) AS unmet
    FROM (SELECT {KEY}, unnest(declared) AS idno FROM syllabus) JOIN staffing USING ({KEY})
    WHERE idno IS NOT NULL GROUP BY ALL
    """,
)

GUARANTOR_NOT_IN_TIMETABLE = full_table_query(
    f"""guaranteed AS (
        SELECT {KEY}, idno, typ_akce_zkr, {contains_id("staff", "idno")} AS own
        FROM (SELECT {KEY}, unnest({id_list("garanti_ucit_idno")}) AS idno FROM least_record)
        JOIN event USING ({KEY}) WHERE idno IS NOT NULL)""",
    f"""
    SELECT *, {teacher_name("idno")} AS jmena FROM (
        SELECT {KEY}, idno, 'not_teaching' AS problem FROM guaranteed
        GROUP BY ALL HAVING NOT bool_or(own)
        UNION ALL
        SELECT {KEY}, idno, 'not_lecturing' FROM guaranteed WHERE typ_akce_zkr = 'Př'
        GROUP BY ALL HAVING NOT bool_or(own))
    """,
)

SYLLABUS_CORRECTIONS = full_table_query(
    _STAFFING,
    f"""
    SELECT {KEY}, role, idno,
           CASE WHEN NOT {contains_id("declared", "idno")} THEN 'add'
                WHEN len(scheduled) > 0 AND NOT {contains_id("scheduled", "idno")} THEN 'remove'
                ELSE 'keep' END AS correction
    FROM (SELECT *, unnest(list_distinct(list_concat(declared, scheduled))) AS idno FROM staffing)
    """,
)
