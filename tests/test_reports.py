"""Byte-level and cell-level tests for CSV and XLSX report files."""

import csv
import io
import zipfile
from xml.etree import ElementTree

import pytest

from rosterlens.plans.exports import (
    dated_audit_with_clean_list,
    full_audit_csv,
    full_audit_xlsx,
    snapshot_csv,
)
from rosterlens.plans.exports_sql import DEPARTMENT_REPORT_SIZES
from rosterlens.plans.rule_reports_sql import TUTOR_NOT_IN_SYLLABUS
from rosterlens.rules.audit import RULES
from rosterlens.rules.dated import DATED_RULES
from rosterlens.sinks import csv_files, named_files
from rosterlens.sinks.csv_files import write_csv, write_windows_csv
from rosterlens.sinks.lines import record_sql
from rosterlens.sinks.named_files import write_files, write_workbooks
from rosterlens.sinks.reports import write_report
from rosterlens.sinks.xlsx import MAX_PLAIN_ZIP_BYTES, write_sheet
from rosterlens.sources.csv_files import (
    read_service_csv,
    read_text_csv,
    read_typed_csv,
    read_windows_csv,
)
from rosterlens.sources.xlsx import read_first_sheet, count_rows
from rosterlens.storage.versions import VersionedFolder
from tests.support import (
    assert_matches_sql,
    to_multiset,
    course,
    local,
    run_sql,
    write_tables,
)

EDGE_CASE_TEXTS = [
    "",
    None,
    " 007 ",
    'a "b"; c,',
    '"',
    '""',
    "\\",
    '\\"',
    "x\ny",
    "x\r\ny\r",
    "#",
    "Žluť",
]
FOREIGN_CHARACTERS = ["λ", "e\u0301", "𝛑"]


def read_csv_rows(folder, encoding="cp1250", delimiter=";"):
    """Return the header and the records of all CSV files in the folder, in filename order."""
    texts = [
        file.read_bytes().decode(encoding) for file in sorted(folder.glob("*.csv"))
    ]
    parsed_files = [
        list(csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
        for text in texts
    ]
    return parsed_files[0][0], [record for rows in parsed_files for record in rows[1:]]


def read_sheet_rows(path):
    return [cells for _, cells in read_first_sheet(path.read_bytes())]


def make_numbered_df(spark, texts):
    rows = [(f"{index:02}", text) for index, text in enumerate(texts)]
    return spark.createDataFrame(rows, "n string, text string")


def test_utf8_csv_round_trip_preserves_values(spark, tmp_path):
    df = make_numbered_df(spark, [*EDGE_CASE_TEXTS, *FOREIGN_CHARACTERS, "x" * 100_000])
    write_csv(df, f"{tmp_path}/out")
    assert to_multiset(read_text_csv(spark, f"{tmp_path}/out")) == to_multiset(df)


def test_windows_csv_preserves_values_and_quarantines_unencodable_rows(spark, tmp_path):
    df = make_numbered_df(spark, [*EDGE_CASE_TEXTS, *FOREIGN_CHARACTERS])
    write_windows_csv(df, f"{tmp_path}/out", f"{tmp_path}/aside", sorted_by="n")
    written_df = read_windows_csv(spark, f"{tmp_path}/out", df.columns)
    assert to_multiset(written_df) == to_multiset(
        make_numbered_df(spark, EDGE_CASE_TEXTS)
    )
    assert [text for _, text in read_csv_rows(tmp_path / "out")[1]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert {text for _, text in read_csv_rows(tmp_path / "aside", "utf-8")[1]} == set(
        FOREIGN_CHARACTERS
    )


def test_windows_csv_matches_expected_bytes(spark, tmp_path):
    schema = "a string, b string, c string, d array<int>"
    df = spark.createDataFrame([('Ž"€', "", None, [1, None, 2])], schema)
    folder = write_report(df.coalesce(1), f"{tmp_path}/report", ".CSV")
    [file] = (local(folder) / "report").glob("*.csv")
    assert file.read_bytes() == b'a;b;c;d\n"\x8e""\x80";"";;1,2\n'


def test_unknown_report_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="Cannot write 'pdf'"):
        write_report(spark.range(1), f"{tmp_path}/report", "pdf")


def test_saved_service_responses_are_read_as_strings_or_typed_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"ucitIdno.ucitel";"predmet"\n"7";"0101"\n')
    assert read_service_csv(spark, str(tmp_path)).first().asDict() == {
        "ucit_idno_ucitel": "7",
        "predmet": "0101",
    }
    assert to_multiset(read_typed_csv(spark, str(tmp_path), ";")) == to_multiset(
        [(7, 101)]
    )


def test_xlsx_preserves_text_as_inline_strings(spark, tmp_path):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *FOREIGN_CHARACTERS,
        "=1+1",
        "<&>",
        "\x01",
        "_x000D_",
        "a\x00\x02_\uffff",
    ]
    df = spark.createDataFrame(
        [(None, text, 2**62) for text in texts], "a int, b string, c long"
    )
    write_workbooks(df, str(tmp_path), "sheet", sorted_by="b")
    buffer, texts = io.BytesIO((tmp_path / "sheet.xlsx").read_bytes()), sorted(texts)
    expected = [{2: text, 3: str(2**62)} for text in texts]
    assert [cells for _, cells in read_first_sheet(buffer.getvalue())][1:] == expected
    assert count_rows(buffer.getvalue()) == 1 + len(texts)
    with zipfile.ZipFile(buffer) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    cells = parts["xl/worksheets/sheet1.xml"].findall(".//{*}c")
    assert {cell.get("t") for cell in cells} == {"inlineStr"}


def test_xlsx_writes_numbers_and_booleans_as_typed_cells(spark, tmp_path):
    write_workbooks(
        spark.sql("SELECT -7 AS a, 0.5D AS b, true AS c"), str(tmp_path), "sheet"
    )
    with zipfile.ZipFile(tmp_path / "sheet.xlsx") as archive:
        _, row = ElementTree.fromstring(
            archive.read("xl/worksheets/sheet1.xml")
        ).iterfind(".//{*}row")
    cells = [(cell.get("r"), cell.get("t"), cell.findtext("{*}v")) for cell in row]
    assert cells == [("A2", None, "-7"), ("B2", None, "0.5"), ("C2", "b", "1")]


@pytest.mark.parametrize("size", [MAX_PLAIN_ZIP_BYTES, MAX_PLAIN_ZIP_BYTES + 1])
def test_workbook_uses_zip64_only_above_size_limit(size):
    buffer = io.BytesIO()
    write_sheet(buffer, [b'<row r="1"><c r="A1"><v>7</v></c></row>'], size)
    assert list(read_first_sheet(buffer.getvalue())) == [(1, {1: "7"})]
    with zipfile.ZipFile(buffer) as archive:
        version = archive.getinfo("xl/worksheets/sheet1.xml").extract_version
    assert (version >= zipfile.ZIP64_VERSION) == (size > MAX_PLAIN_ZIP_BYTES)


def test_named_csv_report_is_not_split_by_sheet_or_batch_limits(spark, tmp_path):
    metadata_exprs = [
        "'long' AS file",
        "'csv' AS extension",
        "'' AS layout",
        "id AS sort_key",
    ]
    lines_df = spark.range(25_000).selectExpr(
        *metadata_exprs, f"{record_sql(['id'])} AS record"
    )
    [written_file] = write_files(
        lines_df, str(tmp_path), {"": ["id"]}, max_rows=10
    ).collect()
    assert local(written_file.path).read_text().split() == [
        "id",
        *map(str, range(25_000)),
    ]


def test_report_over_row_limit_is_split_across_workbooks(spark, tmp_path):
    df = spark.range(25).selectExpr("lpad(string(id * 7 % 25), 2, '0') AS code")
    manifest_df = write_workbooks(
        df, str(tmp_path), "long", sorted_by="code", max_rows=10
    )
    assert sorted(row.rows for row in manifest_df.collect()) == [5, 10, 10]
    assert manifest_df.rdd.getNumPartitions() == min(
        3, spark.sparkContext.defaultParallelism
    )
    sheets = [
        read_sheet_rows(tmp_path / f"long{suffix}.xlsx")
        for suffix in ("", ".part2", ".part3")
    ]
    assert [sheet[0] for sheet in sheets] == [{1: "code"}] * 3
    assert [row[1] for sheet in sheets for row in sheet[1:]] == [
        f"{n:02}" for n in range(25)
    ]


def test_empty_workbook_includes_header(spark, tmp_path):
    folder = write_report(spark.range(0), f"{tmp_path}/none.xlsx", "xlsx")
    assert read_sheet_rows(local(folder) / "none.xlsx") == [{1: "id"}]


def test_rerun_replaces_csv_reports(spark, messy_dir, empty_dir, tmp_path):
    reports = VersionedFolder(spark, f"{tmp_path}/csv_reports")
    full_audit_csv(spark, messy_dir, str(tmp_path))
    folder = local(reports.current())
    header, written_rows = read_csv_rows(folder / "cviceni_bez_cvicich")
    _, quarantined_rows = read_csv_rows(
        folder / "quarantine/cviceni_bez_cvicich", "utf-8"
    )
    columns, expected = run_sql(TUTOR_NOT_IN_SYLLABUS, messy_dir)
    assert header == columns
    assert to_multiset(written_rows + quarantined_rows) == to_multiset(
        ["" if v is None else str(v) for v in r] for r in expected
    )
    codes = [row[header.index("zkratka")] for row in written_rows]
    assert codes == sorted(codes)

    full_audit_csv(spark, empty_dir, str(tmp_path))
    for rule in RULES.values():
        assert read_csv_rows(local(reports.current()) / rule.stem) == (
            list(rule.columns),
            [],
        )


def test_each_department_gets_its_own_sorted_workbooks(spark, messy_dir, tmp_path):
    manifest_df = full_audit_xlsx(spark, messy_dir, f"{tmp_path}/with space")
    assert_matches_sql(manifest_df.drop("path"), DEPARTMENT_REPORT_SIZES, messy_dir)

    columns, expected_rows = run_sql(TUTOR_NOT_IN_SYLLABUS, messy_dir)
    for workbook in manifest_df.filter("rule = 'tutor_not_in_syllabus'").collect():
        header, *rows = read_sheet_rows(local(workbook.path))
        department_rows = [row for row in expected_rows if row[0] == workbook.katedra]
        expected_cells = [
            {
                column_no: str(v)
                for column_no, v in enumerate(row, 1)
                if v not in ("", None)
            }
            for row in department_rows
        ]
        assert list(header.values()) == columns
        assert to_multiset(row.items() for row in rows) == to_multiset(
            row.items() for row in expected_cells
        )
        codes = [row.get(2, "") for row in rows]
        assert codes == sorted(codes)


def test_dated_audit_writes_findings_and_clean_list(spark, small_dir, tmp_path):
    clean_count = (
        dated_audit_with_clean_list(spark, small_dir, str(tmp_path))
        .filter("clean")
        .count()
    )
    folder = local(VersionedFolder(spark, f"{tmp_path}/dated_audit").current())
    assert all((folder / rule).is_dir() for rule in DATED_RULES)
    assert (
        len(read_csv_rows(folder / "bez_problemu", "utf-8", ",")[1]) == clean_count > 0
    )
    assert len(read_sheet_rows(folder / "bez_problemu.xlsx")) == clean_count + 1


def test_sheet_xml_is_neither_sorted_nor_buffered(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(named_files, "checkpoint", lambda df: df)
    monkeypatch.setattr(named_files, "_BUFFER_BYTES", 4096)
    manifest_df = write_workbooks(
        spark.range(12_000), str(tmp_path), "long", sorted_by="id"
    )
    manifest_df.explain()
    plan_after_formatting, explode_node, _ = capsys.readouterr().out.partition(
        "Generate explode"
    )
    assert (
        explode_node
        and "Sort" not in plan_after_formatting
        and "Window" not in plan_after_formatting
    )
    assert [file.rows for file in manifest_df.collect()] == [12_000]
    cells = [row[1] for row in read_sheet_rows(tmp_path / "long.xlsx")]
    assert cells == ["id", *map(str, range(12_000))]


def test_snapshot_of_wide_rows_is_split_into_files_by_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "FILE_BYTES", 50_000)
    outline = "ž\n" * 3000
    courses = [course("KA", f"{code:02}", prehled_latky=outline) for code in range(40)]
    data_dir = write_tables(tmp_path / "data", courses=courses)
    snapshot_df = snapshot_csv(spark, data_dir, f"{tmp_path}/out")
    expected = [(record["zkratka"], outline) for record in courses]
    assert to_multiset(snapshot_df.select("zkratka", "long_text")) == to_multiset(
        expected
    )
    sizes = [
        file.stat().st_size for file in tmp_path.glob("out/snapshot/*/courses/*.csv")
    ]
    assert len(sizes) == 8 and max(sizes) <= 50_000
