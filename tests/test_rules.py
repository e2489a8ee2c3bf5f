"""Tests for the thirteen audit rules, using a catalogue small enough to verify by hand."""

import pytest

from rosterlens.operators.frames import MissingColumnsError
from rosterlens.rules import summaries
from rosterlens.rules.audit import RULES, find_problems, run_audit
from tests.support import to_multiset, course, event, make_df

COURSES = [
    course("KA", "0101", "1", "1/2/", "2/2/0"),
    course("KA", "NOG", "", "1//", "2/0/0"),
    course("KA", "TWO", "1, 3", "1//", "2/0/0"),
    course("KA", "NIL", "1", "//", "1/1/0"),
    course("KA", "SEM", "3", "1//", "4/0/0", "HOD/SEM"),
    course("KA", "DUP", "1", "1//", "2/0/8", "HOD/SEM", semestr="ZS"),
    course("KA", "DUP", "1", "1//", "2/0/8", "HOD/SEM", semestr="LS"),
    course("KA", "GAP", "1", "1, 2/2/3", "2/2/1"),
    course("KA", "OFF", "", "9//", "2/0/0"),
    course("KB", "0101", "2", "/2, x/", "0/2/0"),
]
EVENTS = [
    event("KA", "0101", "Př", "1"),
    event("KA", "0101", "Cv", "2"),
    *(
        event("KA", code, "Př", "1")
        for code in ["NOG", "TWO", "NIL", "NIL", "SEM", "DUP", "GAP"]
    ),
    event("KA", "GAP", "Se", ""),
    event("KB", "0101", "Cv", "2, 4"),
    event("KC", "0101", "Př", "5"),
    event("KC", "ZZZ", "Př", "5"),
]
EXPECTED_FINDINGS = [
    ("no_guarantor", "KA", "NOG", None),
    ("multiple_guarantors", "KA", "TWO", None),
    ("missing_lecturer", "KA", "NIL", None),
    ("missing_tutor", "KA", "NIL", None),
    ("missing_seminar_leader", "KA", "DUP", None),
    ("guarantor_not_teaching", "KA", "NIL", 1),
    ("guarantor_not_teaching", "KA", "TWO", 3),
    ("guarantor_not_lecturing", "KA", "NIL", 1),
    ("guarantor_not_lecturing", "KA", "SEM", 3),
    ("guarantor_not_lecturing", "KA", "TWO", 3),
    ("lecturer_without_events", "KA", "GAP", 2),
    ("tutor_without_events", "KB", "0101", None),
    ("seminar_leader_without_events", "KA", "GAP", 3),
    ("lecturer_not_in_syllabus", "KA", "NIL", 1),
    ("lecturer_not_in_syllabus", "KC", "ZZZ", 5),
    ("tutor_not_in_syllabus", "KB", "0101", 4),
    ("seminar_leader_not_in_syllabus", "KA", "GAP", None),
]


@pytest.fixture(scope="module")
def courses(spark):
    return make_df(spark, "courses", COURSES)


@pytest.fixture(scope="module")
def timetable(spark):
    return make_df(spark, "timetable", EVENTS)


def test_all_rules_return_expected_findings(courses, timetable):
    assert to_multiset(find_problems(courses, timetable).drop("rok")) == to_multiset(
        EXPECTED_FINDINGS
    )


def test_findings_are_unaffected_by_duplicates_row_order_and_other_years(spark):
    prior_year_courses = [course("KC", "ZZZ", "5", "5//", "2/0/0", rok="2023")]
    prior_year_events = [
        event("KA", code, "Př", "2", rok="2023") for code in ("GAP", "OFF")
    ]
    courses = make_df(spark, "courses", [*COURSES[::-1], *prior_year_courses, *COURSES])
    timetable = make_df(
        spark, "timetable", [*EVENTS[::-1], *prior_year_events, *EVENTS]
    )
    findings = find_problems(courses.repartition(3), timetable.repartition(5))
    assert to_multiset(findings.filter("rok = '2024'").drop("rok")) == to_multiset(
        EXPECTED_FINDINGS
    )


def test_runs_only_selected_rules(courses, timetable):
    selected_rules = [
        "missing_tutor",
        "tutor_without_events",
        "lecturer_not_in_syllabus",
    ]
    expected = [
        finding for finding in EXPECTED_FINDINGS if finding[0] in selected_rules
    ]
    assert to_multiset(
        find_problems(courses, timetable, selected_rules).drop("rok")
    ) == to_multiset(expected)
    assert list(run_audit(courses, timetable, rules=selected_rules)) == selected_rules


@pytest.mark.parametrize("chosen", [[], ["no_guarantor", "no_such_rule"]])
def test_invalid_rule_selection_raises(courses, timetable, chosen):
    with pytest.raises(ValueError, match="choose one or more"):
        find_problems(courses, timetable, chosen)


def test_report_columns_match_rule_definitions(courses, timetable):
    columns_by_rule = {
        name: tuple(df.columns) for name, df in run_audit(courses, timetable).items()
    }
    assert columns_by_rule == {name: rule.columns for name, rule in RULES.items()}


def test_report_keeps_records_differing_only_in_unreported_columns(courses, timetable):
    report = run_audit(courses, timetable)["missing_seminar_leader"]
    assert to_multiset(report) == {("2024", "KA", "DUP", None, None, 8, "HOD/SEM"): 2}


def test_report_lists_only_offending_guarantors(courses, timetable):
    report = run_audit(courses, timetable)["guarantor_not_teaching"]
    assert to_multiset(report.select("zkratka", "garanti_ucit_idno")) == to_multiset(
        [("NIL", "1"), ("TWO", "3")]
    )


def test_include_unscheduled_reports_roles_without_events(courses, timetable):
    rules = ["lecturer_without_events", "tutor_without_events"]
    reports = run_audit(courses, timetable, rules=rules, include_unscheduled=True)
    assert to_multiset(
        reports.united("zkratka", "ucitele_bez_hodin", "idno")
    ) == to_multiset(
        [
            ("lecturer_without_events", "GAP", 2, "1"),
            ("lecturer_without_events", "OFF", 9, ""),
            ("tutor_without_events", "0101", None, "2,4"),
            ("tutor_without_events", "GAP", 2, ""),
        ]
    )


def test_unflagged_courses_are_clean_even_if_unscheduled(courses, timetable):
    clean_df = summaries.clean_courses(courses, find_problems(courses, timetable))
    assert to_multiset(clean_df.select("identifier")) == to_multiset(
        [("KA/0101",), ("KA/OFF",)]
    )


def test_missing_columns_fail_fast_with_column_names(courses, timetable):
    with pytest.raises(
        MissingColumnsError, match="courses lacks the columns: garanti, cvicici"
    ):
        run_audit(courses.drop("garanti", "cvicici"), timetable)
    with pytest.raises(
        MissingColumnsError, match="timetable lacks the columns: typ_akce_zkr"
    ):
        find_problems(courses, timetable.drop("typ_akce_zkr"))
