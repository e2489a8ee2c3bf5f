"""Test jobs on a small synthetic campus dataset against manually computed results.

The course ``good`` passes every check, while ``bad`` fails nearly all of them.
"""

import unicodedata
from datetime import date

import pytest

from rosterlens.plans.registry import JOBS
from rosterlens.storage.table import StoredTable
from tests.support import at, to_multiset, course, event, response, write_tables


def names(*staff_names):
    columns = ("garanti", "prednasejici", "cvicici", "seminarici")
    return {column: f"'{name}'" for column, name in zip(columns, staff_names)}


def make_scheduled_event(
    event_id, katedra, code, kind, teachers, start, end, day="23.9.2024", **overrides
):
    times = {
        "datum_od": day,
        "datum_do": day,
        "hodina_skut_od": start,
        "hodina_skut_do": end,
    }
    return event(
        katedra,
        code,
        kind,
        teachers,
        roak_idno=str(event_id),
        rok=day[-4:],
        **times,
        **overrides,
    )


def unit(code, workplace_type, parent):
    return {
        "zkratka": code,
        "typ_pracoviste": workplace_type,
        "nadrazene_pracoviste": parent,
    }


BOB = unicodedata.normalize("NFD", "Bob Bříza, CSc.")
VALID_COURSE = course(
    "KA", "good", "1", "1/2/", "2/2/0", **names("Ann Alder", "Ann Alder", BOB, "-")
)
INVALID_COURSE = course(
    "KA", "bad", "3", "4/x,2/4", "2/0/1", **names("Cy Cedar", "Eve Elm", BOB, "Eve Elm")
)
EVENTS = [
    make_scheduled_event(
        1, "KA", "good", "Př", "1", "09:00", "10:50", grup_idno="5", mistnost="A"
    ),
    make_scheduled_event(2, "KA", "good", "Cv", "2", "09:00", "10:50"),
    make_scheduled_event(
        3, "KA", "bad", "Př", "1,9", "10:00", "11:00", grup_idno="5", mistnost="B"
    ),
    make_scheduled_event(4, "KB", "good", "Cv", "2", "10:50", "11:50"),
    make_scheduled_event(5, "KA", "goof", "Zk", "1", "15:00", "16:00"),
    make_scheduled_event(6, "KA", "bad", "Př", "1", "09:00", "10:00", "25.9.2023"),
]
INPUT_TABLES = {
    "teachers": [
        {"ucit_idno": idno, "nazev": name}
        for idno, name in enumerate(
            ["Alder Ann, Ph.D.", "BŘÍZA BOB, CSC.", "Cedar Cy", "Doe Dee"], 1
        )
    ],
    "courses": [
        VALID_COURSE,
        VALID_COURSE | {"garanti_ucit_idno": "1 "},
        INVALID_COURSE,
        course("KB", "unscheduled", "2"),
        course("KB", "unscheduled", "2,3"),
        course("KA", "bad", "", "4/2/4", "2/0/1", rok="2023"),
        VALID_COURSE | {"rok": "2023"},
    ],
    "timetable": EVENTS,
    "workplaces": [
        unit("F", "F", None),
        unit("KA", "K", "F"),
        unit("G", "F", "F"),
        unit("KB", "K", "G"),
    ],
    "teacher_courses": [
        {
            "ucit_idno": idno,
            "rok": "2024",
            "katedra": "KA",
            "zkratka": code,
            "prednasejici": "ANO",
        }
        for idno, code in [(1, "good"), (9, "bad")]
    ],
    "branches": [{"obor_idno": branch, "stpr_idno": 5} for branch in (50, 51)],
    "branch_courses": [
        {"obor_idno": branch, "vyznam_predmetu": "B", **record}
        for branch, record in [
            (50, INVALID_COURSE),
            (51, INVALID_COURSE),
            (50, course("KA", "good")),
        ]
    ],
    "audit_requests": [
        {
            "request_id": request_id,
            "requested_at": at(0),
            "search_type": search_type,
            "search_target": [target],
        }
        for request_id, (search_type, target) in enumerate(
            [("Fakulta", "G"), ("Učitel", "9"), ("Studijní program", "5")]
        )
    ],
    "responses": [
        response(1, "predmety", "KA", [VALID_COURSE]),
        response(2, "rozvrhy", "KA", EVENTS[:3]),
        response(
            3,
            "rozvrhy",
            "KA",
            [EVENTS[0], EVENTS[1] | {"vsichni_ucitele_ucit_idno": "3"}],
            hour=1,
        ),
        response(4, "rozvrhy", "KA", [], hour=2, http_status=500),
    ],
}
INVALID_COURSE_FINDINGS = [
    ("guarantor_not_teaching", "bad", 3),
    ("guarantor_not_lecturing", "bad", 3),
    ("lecturer_without_events", "bad", 4),
    ("lecturer_not_in_syllabus", "bad", 1),
    ("lecturer_not_in_syllabus", "bad", 9),
]
CURRENT_YEAR_FILTER = "rok = '2024'"

# Job name -> (row filter, columns to compare, exact expected rows).
CASES = {
    "misnamed_staff": (
        "true",
        "role idno syllabus_name",
        [("lecturer", 4, "Eve Elm"), ("seminar_leader", 4, "Eve Elm")],
    ),
    "hours_against_events": (
        CURRENT_YEAR_FILTER,
        "zkratka role problem",
        [("bad", "seminar_leader", "no_events")],
    ),
    "misfiled_events": (
        "true",
        "katedra predmet suggested_katedra votes",
        [("KB", "good", "KA", 1)],
    ),
    "joint_syllabus_conflicts": ("true", "role courses variants", [("lecturer", 2, 2)]),
    "staff_without_any_events": (
        CURRENT_YEAR_FILTER,
        "zkratka role idno ucitele_bez_hodin",
        [
            ("bad", "lecturer", "1,9", 4),
            ("bad", "tutor", None, None),
            ("bad", "tutor", None, 2),
            ("bad", "seminar_leader", None, 4),
        ],
    ),
    "idle_teachers": (
        CURRENT_YEAR_FILTER,
        "role idno",
        [("lecturer", 4), ("seminar_leader", 4)],
    ),
    "role_conflict": ("true", "rok zkratka", [("2024", "bad")]),
    "guarantor_name_mismatch": (
        "true",
        "check_name zkratka",
        [("teach", "bad"), ("lecture", "bad")],
    ),
    "report_preview": (
        "true",
        "row_no rok idno",
        [(1, "2023", 1), (2, "2024", 1), (3, "2024", 9)],
    ),
    "finding_counts": (
        f"{CURRENT_YEAR_FILTER} AND total > 0",
        "measure total",
        [
            *((rule, 1) for rule, _, _ in INVALID_COURSE_FINDINGS[:3]),
            ("lecturer_not_in_syllabus", 2),
            ("courses", 3),
            ("scheduled_courses", 2),
        ],
    ),
    "faculty_scorecard": (
        f"{CURRENT_YEAR_FILTER} AND grain <> 'department'",
        "fakulta courses flagged findings",
        [("F", 2, 1, 5), ("G", 1, 0, 0), (None, 3, 1, 5)],
    ),
    "teacher_worklist": (
        CURRENT_YEAR_FILTER,
        "idno findings year_rank",
        [(3, 2, 1), (1, 1, 2), (4, 1, 2), (9, 1, 2)],
    ),
    "findings_year_over_year": (
        "true",
        "rule new_findings persisting resolved",
        [
            ("no_guarantor", 0, 0, 1),
            ("guarantor_not_teaching", 1, 0, 0),
            ("guarantor_not_lecturing", 1, 0, 0),
            ("lecturer_without_events", 0, 1, 0),
            ("lecturer_not_in_syllabus", 1, 1, 0),
        ],
    ),
    "workplace_tree_findings": (
        "true",
        "zkratka units depth findings",
        [("F", 4, 2, 8), ("KA", 1, 0, 8), ("G", 2, 1, 0), ("KB", 1, 0, 0)],
    ),
    "audit_by_faculty": (
        "true",
        "rule zkratka idno",
        [("tutor_not_in_syllabus", "good", 2)],
    ),
    "audit_by_teacher": ("true", "rule zkratka idno", INVALID_COURSE_FINDINGS),
    "audit_by_programme": ("true", "rule zkratka idno", INVALID_COURSE_FINDINGS),
    "audit_from_responses": (
        "true",
        "rule idno",
        [("tutor_without_events", 2), ("tutor_not_in_syllabus", 3)],
    ),
    "pull_changes": (
        "true",
        "roak_idno change_kind teachers_before teachers_after",
        [("2", "restaffed", "2", "3"), ("3", "removed", "1,9", None)],
    ),
    "course_staff": (
        f"{CURRENT_YEAR_FILTER} AND NOT same_teachers",
        "zkratka declared scheduled",
        [("bad", [4], [1, 9]), ("bad", [None, 2], None), ("bad", [4], None)],
    ),
    "staff_pairs": (
        f"{CURRENT_YEAR_FILTER} AND role = 'tutor'",
        "zkratka list_position jmena",
        [("good", 1, BOB), ("bad", 2, None)],
    ),
    "staff_in_unused_role": (
        CURRENT_YEAR_FILTER,
        "zkratka role idno",
        [("bad", "tutor", 2)],
    ),
    "teacher_duty_matrix": (
        CURRENT_YEAR_FILTER,
        "zkratka idno unmet",
        [("good", 1, False), ("good", 2, False), ("bad", 2, True), ("bad", 4, True)],
    ),
    "guarantor_not_in_timetable": (
        "true",
        "idno problem",
        [(3, "not_teaching"), (3, "not_lecturing")],
    ),
    "syllabus_corrections": (
        f"{CURRENT_YEAR_FILTER} AND correction <> 'keep'",
        "role idno correction",
        [("lecturer", 1, "add"), ("lecturer", 9, "add"), ("lecturer", 4, "remove")],
    ),
    "course_revisions": (
        "true",
        "zkratka revision changed_columns",
        [("unscheduled", "added", None), ("bad", "changed", "garanti_ucit_idno")],
    ),
    "conflicting_course_records": (
        "true",
        "zkratka role disputed",
        [("unscheduled", "guarantor", "3")],
    ),
    "teacher_courses_reconciliation": (
        f"{CURRENT_YEAR_FILTER} AND role = 'lecturer'",
        "zkratka idno only_in",
        [("bad", 4, "courses"), ("bad", 9, "teacher_courses")],
    ),
    "orphan_events": (
        "true",
        "katedra predmet reason suggestion",
        [
            ("KB", "good", "other_department", None),
            ("KA", "goof", "unknown_code", "good"),
        ],
    ),
    "unknown_teachers": ("true", "idno course_rows event_rows", [(9, 0, 1)]),
    "teacher_clashes": (
        "true",
        "idno meeting_day bookings peak",
        [(1, date(2024, 9, 23), 3, 2)],
    ),
    "teaching_load": (
        CURRENT_YEAR_FILTER,
        "idno teaching_days teaching_minutes",
        [(1, 1, 120), (2, 1, 170), (9, 1, 60)],
    ),
}


@pytest.fixture(scope="module")
def campus_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("campus"), **INPUT_TABLES)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, campus_dir, name):
    condition, columns, expected = CASES[name]
    assert to_multiset(
        JOBS[name](spark, campus_dir).filter(condition).select(columns.split())
    ) == to_multiset(expected)


def test_syllabus_corrections_update_staff_table_idempotently(
    spark, campus_dir, tmp_path
):
    staff_table = StoredTable(spark, f"{tmp_path}/staff")
    expected = [("lecturer", 1), ("lecturer", 9), ("tutor", 2), ("seminar_leader", 4)]
    for _ in range(2):
        JOBS["syllabus_corrections"](spark, campus_dir, str(tmp_path))
        course_staff_df = staff_table.read().filter(
            f"{CURRENT_YEAR_FILTER} AND zkratka = 'bad'"
        )
        assert to_multiset(course_staff_df.select("role", "idno")) == to_multiset(
            expected
        )
    assert staff_table.last_change().isEmpty()
