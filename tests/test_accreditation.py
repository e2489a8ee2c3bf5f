"""Tests for drift from the accredited study plan, using small, manually verifiable inputs."""

from rosterlens.plans.catalogue import accreditation_changes
from tests.support import to_multiset, course, write_tables


def planned(code, year, category="A", branch=10):
    record = course("KA", code, "1, 2", hours="2/0/0", rok=year)
    return {"obor_idno": branch, "vyznam_predmetu": category, **record}


def test_reports_each_drift_type_once(spark, tmp_path):
    accredited_plan = [
        planned(code, "2021") for code in ["same", "moved", "edited", "left", "gone"]
    ]
    latest_plan = [
        planned("same", "2024", "a"),
        planned("moved", "2024", "C"),
        planned("edited", "2024"),
        planned("new", "2024"),
    ]
    ignored_rows = [
        planned("passing", "2022"),
        planned("junk year", "x"),
        planned(None, "2024"),
        planned("one year only", "2024", branch=11),
        *(planned(year, year, branch=99) for year in ("2021", "2024")),
    ]
    catalogue = [
        *(
            course("KA", code, "2,1,x", "5//", "2/0/0")
            for code in ["same", "moved", "left", "new"]
        ),
        course("KA", "edited", "3", hours="2/1/0"),
    ]
    data_dir = write_tables(
        tmp_path,
        programmes=[{"stpr_idno": 1, "kod": "B01"}],
        branches=[{"obor_idno": 10, "stpr_idno": 1}, {"obor_idno": 11, "stpr_idno": 1}],
        branch_courses=[*accredited_plan, *latest_plan, *ignored_rows] * 2,
        courses=catalogue * 2,
    )
    columns = ["kod", "accredited_rok", "zkratka", "drift", "changed_columns"]
    assert to_multiset(
        accreditation_changes(spark, data_dir).select(columns)
    ) == to_multiset(
        [
            ("B01", "2021", "new", "added", None),
            ("B01", "2021", "gone", "withdrawn", None),
            ("B01", "2021", "left", "dropped", None),
            ("B01", "2021", "moved", "recategorised", None),
            ("B01", "2021", "edited", "revised", "garanti_ucit_idno,jednotek_cviceni"),
        ]
    )


def test_reports_removed_courses_when_branch_has_no_current_plan(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        branches=[{"obor_idno": 10, "stpr_idno": 1}],
        branch_courses=[planned("only", "2021")],
        courses=[course("KA", "only", rok="2022"), course("KA", "other", rok="2024")],
    )
    columns = ["rok", "zkratka", "drift"]
    assert to_multiset(
        accreditation_changes(spark, data_dir).select(columns)
    ) == to_multiset([("2024", "only", "withdrawn")])
    assert to_multiset(
        accreditation_changes(spark, data_dir, 2022).select(columns)
    ) == to_multiset([("2022", "only", "dropped")])
