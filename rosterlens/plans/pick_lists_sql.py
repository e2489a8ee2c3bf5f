"""DuckDB SQL for the jobs in ``pick_lists``."""

TEACHER_DIRECTORY_REFRESH = """
    SELECT ucit_idno AS idno, nazev AS jmena, nazev || ' (' || ucit_idno || ')' AS label
    FROM teachers
"""

PROGRAMME_PICK_LIST = """
    SELECT stpr_idno,
           CASE WHEN nazev_an <> '' THEN nazev_an ELSE nazev END
           || ' - ' || typ[1] || ',' || forma[1] || ',' || fakulta || ',' || kod AS label
    FROM programmes WHERE typ = 'Bakalářský' AND forma = 'Prezenční'
"""

WORKPLACE_PICK_LIST = """
    SELECT DISTINCT typ_pracoviste, zkratka,
           CASE WHEN typ_pracoviste = 'F' THEN (
               SELECT coalesce(string_agg(DISTINCT d.zkratka, ',' ORDER BY d.zkratka), '')
               FROM workplaces d
               WHERE d.typ_pracoviste = 'K' AND d.nadrazene_pracoviste = w.zkratka)
           END AS departments
    FROM workplaces w WHERE typ_pracoviste IN ('F', 'K')
"""
