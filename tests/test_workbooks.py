"""Tests for reading and auditing XLSX exports against a pure-Python reference over the source cells."""

from collections import Counter

import pytest

from rosterlens.plans.workbooks import workbook_audit, workbook_scan
from rosterlens.schema import ROLES, column_name
from rosterlens.sources.xlsx import read_first_sheet
from rosterlens.storage.table import StoredTable
from rosterlens.storage.versions import VersionedFolder
from tests.support import (
    to_multiset,
    local,
    make_raw_workbook,
    reference_id_set,
    reference_integer,
    make_workbook,
)


def read_data_rows(export):
    """Return the non-empty rows below the header as ``{row number: {column: string value}}``."""
    columns = [column_name(header) for header in export["sheet"][1]]
    rows = {
        row_no: {
            name: str(v) for name, v in zip(columns, values) if v not in (None, "")
        }
        for row_no, values in export["sheet"].items()
    }
    return {row_no: row for row_no, row in rows.items() if row and row_no > 1}


def broken_rules(row):
    guarantors = row.get("garanti")
    lecturers, tutors, leaders = role_staff = [row.get(role.names) for role in ROLES]
    lectures, _, seminars = role_hours = [
        reference_integer(row.get(role.quantity)) for role in ROLES
    ]
    checks = {
        "no_guarantor": not guarantors,
        "multiple_guarantors": ", " in row.get("garanti_ucit_idno", ""),
        **{
            f"missing_{r.name}": hours and not staff
            for r, hours, staff in zip(ROLES, role_hours, role_staff)
        },
        "role_conflict": lectures
        and seminars
        and leaders
        and leaders in (lecturers, tutors),
    }
    if guarantors:
        checks["guarantor_not_teaching"] = (
            any(role_hours) and all(role_staff) and guarantors not in role_staff
        )
        checks["guarantor_not_lecturing"] = (
            lectures and lecturers and guarantors != lecturers
        )
    return [rule for rule, is_violated in checks.items() if is_violated]


def reference_audit(courses, events):
    courses = [row for row in courses if "zkratka" in row]
    scheduled_courses = [
        row for row in courses if row["zkratka"] in {e.get("predmet") for e in events}
    ]
    findings = {
        (rule, row["zkratka"])
        for row in scheduled_courses
        for rule in broken_rules(row)
    }

    scheduled_teachers = {
        idno
        for row in events
        for idno in reference_id_set(row.get("vsichni_ucitele_ucit_idno"))
    }
    distinct_courses = [
        dict(items)
        for items in {frozenset((r | {"semestr": ""}).items()) for r in courses}
    ]
    code_counts = Counter(row["zkratka"] for row in distinct_courses)
    return findings | {
        ("idle_teacher", row["zkratka"])
        for row in distinct_courses
        if code_counts[row["zkratka"]] == 1
        and any(reference_id_set(row.get(r.ids)) - scheduled_teachers for r in ROLES)
    }


def test_scan_reads_all_non_empty_rows_from_readable_workbooks(
    spark, messy, messy_dir, tmp_path
):
    code_columns = {"rozvrhy": "predmet", "predmety": "zkratka"}
    expected = [
        (
            file["workbook_id"],
            row_no,
            *map(row.get, ["katedra", code_column, "nazev"]),
            len(row),
        )
        for file in messy["workbooks"]
        if file["sheet"] and (code_column := code_columns[file["service"]])
        for row_no, row in read_data_rows(file).items()
    ]
    assert to_multiset(workbook_scan(spark, messy_dir, str(tmp_path))) == to_multiset(
        expected
    )

    stored_dfs = {
        name: StoredTable(spark, f"{tmp_path}/{name}").read() for name in code_columns
    }
    assert sum(df.count() for df in stored_dfs.values()) == len(expected)
    rejected_df = (
        StoredTable(spark, f"{tmp_path}/rejected_workbooks")
        .read()
        .select("workbook_id")
    )
    assert to_multiset(rejected_df) == to_multiset(
        [f["workbook_id"]] for f in messy["workbooks"] if not f["sheet"]
    )


def test_audit_uses_latest_exports_per_department(spark, messy, messy_dir, tmp_path):
    files = sorted(
        messy["workbooks"], key=lambda file: (file["exported_at"], file["workbook_id"])
    )
    latest_exports = {
        (f["katedra"], f["service"]): read_data_rows(f).values()
        for f in files
        if f["sheet"]
    }
    expected = [
        (department, *finding)
        for (department, service), courses in latest_exports.items()
        if service == "predmety" and (department, "rozvrhy") in latest_exports
        for finding in reference_audit(courses, latest_exports[department, "rozvrhy"])
    ]
    assert to_multiset(workbook_audit(spark, messy_dir, str(tmp_path))) == to_multiset(
        expected
    )

    folder = local(VersionedFolder(spark, f"{tmp_path}/workbook_findings").current())
    assert len(list(folder.glob("*/*.xlsx"))) == len(
        {finding[:2] for finding in expected}
    )


def test_scan_reads_workbooks_from_directory(spark, tmp_path):
    (folder := tmp_path / "exports/KA").mkdir(parents=True)
    content = make_workbook({1: ["zkratka", "extra"], 3: ["0101", 7]})
    (folder / "predmety 2020.xlsx").write_bytes(content)
    # Truncate this file to simulate a corrupt workbook.
    (folder / "rozvrhy.xlsx").write_bytes(content[:100])
    scanned_df = workbook_scan(
        spark, "", f"{tmp_path}/out", workbook_dir=f"{tmp_path}/exports"
    )
    assert to_multiset(scanned_df.drop("workbook_id")) == to_multiset(
        [(3, None, "0101", None, 2)]
    )
    stored_row = StoredTable(spark, f"{tmp_path}/out/predmety").read().first()
    assert (stored_row.department, stored_row.other_cells) == ("KA", [["extra", "7"]])


@pytest.mark.parametrize("job", [workbook_scan, workbook_audit])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_reads_rich_text_and_cells_without_references():
    shared_strings = (
        "<si><r><t>Al</t></r><r><t>gebra</t></r><rPh><t>hint</t></rPh></si>"
    )
    cells = '<c t="s"><v>0</v></c><c/><c><v>7</v></c><c r="AA1"><f>1+1</f><v>2</v></c>'
    content = make_raw_workbook(f"<row>{cells}</row><row/>", shared_strings)
    assert list(read_first_sheet(content)) == [
        (1, {1: "Algebra", 3: "7", 27: "2"}),
        (2, {}),
    ]
