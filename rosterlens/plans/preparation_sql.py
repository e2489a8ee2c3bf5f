"""DuckDB SQL for the jobs in ``preparation``."""

from rosterlens.plans.common_sql import KEY, id_list, full_table_query, teacher_name

_IDENTIFIER = "katedra || '/' || zkratka AS identifier"

NORMALIZE_COURSES = full_table_query(f"""
    SELECT {KEY}, {_IDENTIFIER}, semestr, garanti_ucit_idno, prednasejici_ucit_idno,
           cvicici_ucit_idno, seminarici_ucit_idno, hod_za_sem_komb_forma,
           jednotek_prednasek, jednotek_cviceni, jednotek_seminare
    FROM record
""")

NORMALIZE_TIMETABLE = full_table_query(f"""
    SELECT roak_idno, {KEY}, {_IDENTIFIER}, typ_akce_zkr,
           {id_list("ucit_idno_ucitel")} AS ucit_idno_ucitel, staff AS vsichni_ucitele_ucit_idno
    FROM event
""")

EVENT_TEACHERS = full_table_query(f"""
    SELECT katedra, zkratka, {_IDENTIFIER}, idno, typ_akce_zkr, rok, datum_od, datum_do,
           hodina_skut_od, hodina_skut_do, {teacher_name("idno")} AS jmena
    FROM event_teacher
""")

SCHEDULED_COURSES = full_table_query(f"""
    SELECT {KEY}, semestr, nazev, jednotek_prednasek, jednotek_cviceni, jednotek_seminare
    FROM scheduled_record
""")

DISTINCT_ACROSS_SEMESTERS = """
    SELECT roak_idno, rok, katedra, predmet, typ_akce_zkr, vsichni_ucitele_ucit_idno, mistnost,
           obsazeni, copies
    FROM (SELECT * EXCLUDE (semestr, fetched_at), count(*) AS copies FROM timetable GROUP BY ALL)
"""

UNIQUE_CODE_COURSES = """
    SELECT rok, zkratka, katedra, nazev, garanti_ucit_idno
    FROM (SELECT DISTINCT * EXCLUDE (semestr) FROM courses)
    WHERE rok IS NOT NULL AND zkratka IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY rok, zkratka) = 1
"""
