"""End-to-end tests for processing audit requests into per-user report files."""

import pytest

from rosterlens.plans.requests import audit, run_audit_requests
from rosterlens.plans.scopes import audit_by_department
from rosterlens.rules.audit import RULES
from rosterlens.sinks import deliveries
from rosterlens.sinks.deliveries import Deliveries
from rosterlens.sources.tables import Tables
from rosterlens.sources.xlsx import read_first_sheet
from rosterlens.storage.table import StoredTable
from tests.support import (
    at,
    to_multiset,
    course,
    event,
    local,
    encode_sign_in,
    write_tables,
)

INPUT_TABLES = {
    "courses": [
        course("KA", "01", nazev='Účty; "úvod"', garanti=""),
        course("KA", "02", nazev="λ-kalkul"),
        course("KB", "03"),
    ],
    "timetable": [
        event("KA", "01", "Zk"),
        event("KA", "02", "Zk"),
        event("KB", "03", "Zk"),
    ],
}


def request(request_id, user, department, file_format="csv"):
    return {
        "request_id": request_id,
        "requested_at": at(request_id),
        "search_type": "Katedra",
        "search_target": [department],
        "file_format": file_format,
        "user_info": encode_sign_in(user),
    }


def test_pending_requests_complete_after_interruption(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")
    delivery_store = Deliveries(spark, output_dir)
    initial_requests = [
        request(1, "ann", "KB"),
        request(2, "ann", "KA"),
        request(3, "bob", "KA", "pdf"),
    ]
    run_audit_requests(
        spark,
        write_tables(tmp_path / "a", audit_requests=initial_requests, **INPUT_TABLES),
        output_dir,
    )
    initial_deliveries = to_multiset(delivery_store.current())

    rejected_df = StoredTable(spark, f"{output_dir}/rejected_requests").read()
    assert to_multiset(rejected_df.select("request_id", "problem")) == to_multiset(
        [(3, "file_format")]
    )
    paths_by_rule = {
        row.rule: list(map(local, row.paths))
        for row in delivery_store.current().collect()
    }
    report_path, quarantine_path = paths_by_rule.pop("no_guarantor")
    assert report_path.name == "bez_garanta_ann.csv"
    assert report_path.read_text("cp1250").splitlines()[1:] == [
        'KA;01;2024;"Účty; ""úvod""";;"";'
    ]
    assert quarantine_path.read_text("utf-8").splitlines()[1:] == [
        "KA;02;2024;λ-kalkul;;;"
    ]
    for rule, [empty_report_path] in paths_by_rule.items():
        assert empty_report_path.read_text() == ";".join(RULES[rule].columns) + "\n"

    def write_then_interrupt(*args):
        original_write_files(*args)
        raise InterruptedError

    requests = [*initial_requests, request(4, "bob", "KB", "xlsx")]
    data_dir = write_tables(tmp_path / "b", audit_requests=requests, **INPUT_TABLES)
    original_write_files = deliveries.write_files
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "write_files", write_then_interrupt)
        run_audit_requests(spark, data_dir, output_dir)
    assert to_multiset(delivery_store.current()) == initial_deliveries

    assert run_audit_requests(spark, data_dir, output_dir).count() == 2 * len(RULES)
    assert (
        to_multiset(delivery_store.current().filter("user_name = 'ann'"))
        == initial_deliveries
    )


def test_report_files_exist_and_are_replaced_by_newer_request(spark, tmp_path):
    users = ["jan.novák", "x" * 150]
    for start_id, department in ((1, "KA"), (5, "KB")):
        requests = [
            request(start_id + n, user, department) for n, user in enumerate(users)
        ]
        data_dir = write_tables(
            tmp_path / department, audit_requests=requests, **INPUT_TABLES
        )
        reports_df = run_audit_requests(spark, data_dir, f"{tmp_path}/out")
    report_files = tmp_path.glob("out/user_reports/version=*/*/*")
    assert sorted(file.name for file in report_files) == sorted(
        row.file_name for row in reports_df.collect()
    )


def test_single_scope_is_audited_on_demand(spark, tmp_path):
    tables = Tables.stored(spark, write_tables(tmp_path / "data", **INPUT_TABLES))
    reports_df = audit(
        spark,
        tables,
        f"{tmp_path}/out",
        "Katedra",
        "KB",
        "../eve",
        2024,
        "XLSX",
        ["no_guarantor"],
    )
    assert reports_df.count() == len(RULES)
    [shown_report] = reports_df.filter("shown").collect()
    [path] = map(local, shown_report.paths)
    assert path.resolve().is_relative_to(tmp_path / "out")
    assert dict(read_first_sheet(path.read_bytes()))[2] == {1: "KB", 2: "03", 3: "2024"}


@pytest.mark.parametrize(
    ("search_type", "targets", "user", "problem"),
    [
        ("Budova", ["A"], "ann", "search_type"),
        ("Katedra", [], "ann", "search_target"),
        ("Katedra", ["KA"], "", "user"),
    ],
)
def test_invalid_request_is_rejected(
    spark, tmp_path, search_type, targets, user, problem
):
    with pytest.raises(ValueError, match=problem):
        audit(spark, Tables.of(), str(tmp_path), search_type, targets, user)


def test_rerun_with_no_findings_deletes_stale_request_findings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", audit_requests=[request(1, "ann", "KB")], **INPUT_TABLES
    )
    output_dir = str(tmp_path / "out")
    findings_table = StoredTable(spark, f"{output_dir}/request_findings")
    assert audit_by_department(spark, data_dir, output_dir).count() == 1
    assert audit_by_department(spark, data_dir, output_dir, ["KA"], 2024).count() == 2
    assert findings_table.read().count() == 3
    assert audit_by_department(spark, data_dir, output_dir, ["KA"], 1999).count() == 0
    assert to_multiset(
        findings_table.read().select("request_id", "zkratka")
    ) == to_multiset([(1, "03")])
