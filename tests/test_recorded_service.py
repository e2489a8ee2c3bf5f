"""Tests for service jobs on recorded responses: parity with a Python reference, and reruns."""

import re
from collections import defaultdict
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from rosterlens.operators.scopes import ScopedTables
from rosterlens.plans import service
from rosterlens.plans.requests import request_validation
from rosterlens.sinks import deliveries
from rosterlens.sources import service as pulls
from rosterlens.sources.endpoints import ENDPOINTS
from rosterlens.storage.saved_scopes import SavedScopes
from rosterlens.storage.table import StoredTable
from tests.support import (
    at,
    to_multiset,
    course,
    make_csv_body,
    event,
    make_df,
    reference_integer,
    encode_sign_in,
    write_tables,
)

CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*+)"|([^";\r\n]*))(;|(?:\r?\n)+|\Z)')


class CallFailedError(Exception):
    pass


def parse(body, required_headers):
    """Parse a CSV body into records. Return None if it is malformed or lacks a required header."""
    text = (body or "").removeprefix("﻿").lstrip("\r\n")
    rows = []
    row = []
    offset = 0
    while offset < len(text) or row:
        if not (field := CSV_FIELD_PATTERN.match(text, offset)):
            return None
        row.append(
            field[2] or None if field[1] is None else field[1].replace('""', '"')
        )
        if field[3] != ";":
            rows, row = [*rows, row], []
        offset = field.end()
    header, *records = rows or [[]]
    is_well_formed = len(set(header)) == len(header) and all(
        len(record) == len(header) for record in records
    )
    return (
        [dict(zip(header, record)) for record in records]
        if is_well_formed and {*required_headers} <= {*header}
        else None
    )


class ReferenceService:
    """Pure-Python reference implementation that replays recorded responses one call at a time."""

    def __init__(self, data_dir):
        self.rows = defaultdict(list)
        for row in pq.read_table(f"{data_dir}/service_answers.parquet").to_pylist():
            self.rows[row["endpoint"], row["subject"], row["rok"], row["lang"]].append(
                row
            )

    def call(self, endpoint, subject, year, lang):
        rows = self.rows.get(
            (
                endpoint,
                subject,
                *((year, lang) if ENDPOINTS[endpoint].yearly else (None, None)),
            ),
            [],
        )
        for row in sorted(
            rows, key=lambda row: (row["fetched_at"], row["answer_id"]), reverse=True
        ):
            records = parse(row["body"], ENDPOINTS[endpoint].required)
            if row["http_status"] == 200 and records is not None:
                lineage = {name: row[name] for name in ("fetched_at", "answer_id")}
                return [
                    record | lineage | {"no": record_no}
                    for record_no, record in enumerate(records, 1)
                ]
        if rows:
            raise CallFailedError
        return []

    def scope(self, search_type, targets, year, lang):
        def fetch_records(endpoint, subjects):
            return [
                record
                for subject in set(subjects)
                for record in self.call(endpoint, subject, year, lang)
            ]

        target_ids = [str(reference_integer(target)) for target in targets]
        if search_type == "Katedra":
            return fetch_records("courses_by_department", targets), fetch_records(
                "timetable_by_department", targets
            )
        if search_type == "Fakulta":
            departments = [
                record["zkratka"]
                for record in fetch_records("departments_by_faculty", targets)
            ]
            return fetch_records("courses_by_faculty", targets), fetch_records(
                "timetable_by_department", departments
            )
        if search_type == "Učitel":
            course_keys = {
                (record["katedra"], record["zkratka"])
                for record in fetch_records("courses_by_teacher", target_ids)
            }
            courses = [
                record
                for department in {department for department, _ in course_keys}
                for record in fetch_records("courses_by_department", [department])
                if record["zkratka"] is not None
                and (department, record["zkratka"]) in course_keys
            ]
            return courses, fetch_records("timetable_by_teacher", target_ids)
        courses = []
        for programme_id in target_ids:
            branches = fetch_records("branches_by_programme", [programme_id])
            study_plans = [
                fetch_records("courses_by_branch", [branch["oborIdno"]])
                for branch in branches
            ] or [[]]
            common_codes = set.intersection(
                *({record["zkratka"] for record in plan} for plan in study_plans)
            )
            courses += [
                record
                for record in study_plans[0]
                if record["zkratka"] in common_codes - {None}
            ]
        events = fetch_records(
            "timetable_by_department", [record["katedra"] for record in courses]
        )
        codes = {record["zkratka"] for record in courses}
        return courses, [record for record in events if record["predmet"] in codes]


def make_response(answer_id, endpoint, subject, records, **overrides):
    yearly_params = {"rok": "2024", "lang": "cs"} if ENDPOINTS[endpoint].yearly else {}
    call_params = {"endpoint": endpoint, "subject": subject, **yearly_params}
    body = make_csv_body(ENDPOINTS[endpoint].headers, records)
    return (
        {
            "answer_id": answer_id,
            "fetched_at": at(answer_id),
            "http_status": 200,
            "body": body,
        }
        | call_params
        | overrides
    )


def request(request_id, user, department):
    scope = {"search_type": "Katedra", "search_target": [department]}
    return {
        "request_id": request_id,
        "requested_at": at(request_id),
        "user_info": encode_sign_in(user),
        **scope,
    }


RESPONSES = [
    make_response(
        1,
        "courses_by_department",
        "KA",
        [course("KA", "1"), course("KA", "1"), course("KA", "2", nazev="λ")],
    ),
    make_response(
        2,
        "timetable_by_department",
        "KA",
        [event("KA", "1", "Zk"), event("KA", "2", "Zk")],
    ),
    make_response(3, "courses_by_department", "KB", [course("KB", "3")]),
    make_response(
        4, "timetable_by_department", "KB", [event("KB", "3", "Zk")], http_status=503
    ),
]
CORRECTED_RESPONSE = make_response(
    5, "timetable_by_department", "KB", [event("KB", "3", "Zk")]
)


def test_pulled_scopes_match_reference_implementation(spark, small_dir):
    reference = ReferenceService(small_dir)
    expected = set()
    requests_by_id = {
        row["request_id"]: row
        for row in pq.read_table(f"{small_dir}/audit_requests.parquet").to_pylist()
    }
    for valid_request in (
        request_validation(spark, small_dir).filter("problem IS NULL").collect()
    ):
        raw_request = requests_by_id[valid_request.request_id]
        lang = "cs" if raw_request["lang"] is None else raw_request["lang"]
        try:
            scope = reference.scope(
                raw_request["search_type"],
                raw_request["search_target"],
                str(valid_request.rok),
                lang,
            )
        except CallFailedError:
            continue
        for table, code_column, records in zip(
            ("courses", "timetable"), ("zkratka", "predmet"), scope
        ):
            expected |= {
                (
                    valid_request.request_id,
                    r["answer_id"],
                    r["no"],
                    table,
                    *map(r.get, ("rok", "katedra", code_column, "nazev")),
                )
                for r in records
            }
    assert expected and to_multiset(
        service.pull_scopes_from_service(spark, small_dir)
    ) == to_multiset(expected)


def test_rerun_replaces_saved_records_per_request(spark, tmp_path):
    saved_scopes = SavedScopes(spark, str(tmp_path))
    schema = "request_id long, response_id long, record_no long, nazev string"
    for request_ids, rows in (
        ([1, 2, 3], [(1, 7, 1, "old"), (2, 7, 1, ""), (3, 7, 1, "x")]),
        ([1, 3], [(1, 8, 1, 'a,"\n')]),
    ):
        records_df = spark.createDataFrame(rows, schema)
        saved_scopes.save(
            spark.createDataFrame(zip(request_ids), "request_id long"),
            ScopedTables(records_df, records_df),
        )
    assert to_multiset(saved_scopes.read().courses) == to_multiset(
        [(1, 8, 1, 'a,"\n'), (2, 7, 1, "")]
    )


def test_requests_recover_from_interruption_and_failed_call(
    spark, tmp_path, monkeypatch
):
    requests = [
        request(1, "ann", "KA"),
        request(2, "ann", "KB"),
        request(3, "bob", "unknown"),
        request(4, "", "KA"),
    ]
    output_dir = str(tmp_path / "out")

    def run_requests(responses):
        data_dir = write_tables(
            tmp_path / "data", audit_requests=requests, service_answers=responses
        )
        result_df = service.requests_from_service(spark, data_dir, output_dir)
        return to_multiset(
            result_df.filter("rule = 'no_guarantor'").drop("rule", "shown")
        )

    def interrupt(*_):
        raise InterruptedError

    expected_bob_row = (3, "served", 0, "bez_garanta_bob.csv")
    assert run_requests(RESPONSES) == to_multiset(
        [
            (1, "served", 2, "bez_garanta_ann.csv"),
            (2, "failed", None, None),
            expected_bob_row,
        ]
    )
    failed_calls_df = StoredTable(spark, f"{output_dir}/failed_calls").read()
    assert to_multiset(
        failed_calls_df.select("request_id", "service", "http_status")
    ) == to_multiset([(2, "timetable_by_department", 503)])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "write_files", interrupt)
        run_requests([*RESPONSES, CORRECTED_RESPONSE])
    # The first request was already served, so its responses are no longer needed.
    assert run_requests([RESPONSES[2], CORRECTED_RESPONSE]) == to_multiset(
        [
            (1, "served", 2, None),
            (2, "served", 1, "bez_garanta_ann.csv"),
            expected_bob_row,
        ]
    )


def test_pick_lists_use_latest_entries_and_retain_existing_on_failed_calls(
    spark, tmp_path
):
    def refresh_pick_lists(*responses):
        data_dir = write_tables(tmp_path / "data", service_answers=responses)
        return to_multiset(
            service.pick_lists_from_service(spark, data_dir, f"{tmp_path}/out")
        )

    def make_teachers_response(answer_id, university, *entries, **overrides):
        records = [{"key": key, "nazev": name} for key, name in entries]
        return make_response(
            answer_id, "all_teachers", university, records, **overrides
        )

    workplaces = [
        {"zkratka": code, "typ_pracoviste": workplace_type}
        for code, workplace_type in [("F ", "F"), ("", "K"), ("O", "O")]
    ]
    programme = {
        "stpr_idno": "05",
        "nazev": "Law",
        "typ": "Bc",
        "forma": "Day",
        "fakulta": "F",
        "kod": "B1",
    }
    assert refresh_pick_lists(
        make_teachers_response(1, "U", ("7", "Old"), ("8", "Only U"), ("x", "Junk")),
        make_teachers_response(2, "V", (" 7", "First"), ("7", "Last"), ("9", None)),
        make_response(3, "all_workplaces", "U", workplaces),
        make_response(4, "all_programmes", "U", [programme]),
        make_response(
            5, "all_programmes", "U", [programme | {"stpr_idno": "6"}], lang="en"
        ),
    ) == to_multiset(
        [
            ("teacher", "7", "Last (7)", 2),
            ("teacher", "8", "Only U (8)", 1),
            ("teacher", "9", None, 2),
            ("faculty", "F ", "F ", 3),
            ("programme", "5", "Law - B,D,F,B1", 4),
        ]
    )
    assert refresh_pick_lists(
        make_teachers_response(6, "U", http_status=500),
        make_teachers_response(7, "V", ("7", "New")),
    ) == to_multiset(
        [("teacher", "7", "New (7)", 7), ("teacher", "8", "Only U (8)", 1)]
    )
    files = tmp_path.glob("out/directory/version=*/teachers/*.csv")
    assert sorted(
        line for file in files for line in file.read_text().splitlines()[1:]
    ) == ["7,New", "8,Only U"]


def make_timetable_calls(spark, departments, users):
    calls = [
        ("timetable_by_department", department, "2024", "cs", user)
        for department in departments
        for user in users
    ]
    return spark.createDataFrame(
        calls, ", ".join(f"{name} string" for name in pulls.REQUEST)
    )


@pytest.mark.parametrize("one_task_bytes", [10**6, 2000])
def test_claimed_records_are_shuffled_only_for_large_responses(
    spark, monkeypatch, capsys, one_task_bytes
):
    monkeypatch.setattr(pulls, "ONE_TASK_CLAIMED_BYTES", one_task_bytes)
    transport = pulls.RecordedResponseTransport(
        make_df(spark, "service_answers", [*RESPONSES, CORRECTED_RESPONSE])
    )
    pull = pulls.Pull(
        make_timetable_calls(spark, ["KA", "KB"], ["ann", "bob"]), transport
    )
    claims_df = spark.createDataFrame(
        [
            (1, 2, None),
            (2, 2, "2"),
            (2, 2, "9"),
            (3, 2, None),
            (3, 5, None),
            (4, None, None),
        ],
        "request_id long, response_id long, wanted string",
    )
    code_column = "predmet"
    records_df = pull.claimed_records(
        claims_df, code_column, "timetable_by_department", columns=[code_column]
    )
    records_df.explain()
    plan_after_parsing = capsys.readouterr().out.partition("posexplode")[0]
    assert "Exchange" not in plan_after_parsing
    assert ("Union" in plan_after_parsing) == (one_task_bytes == 2000)
    unfiltered_rows = [
        (request_id, 2, record_no, str(record_no))
        for request_id in (1, 3)
        for record_no in (1, 2)
    ]
    assert to_multiset(records_df) == to_multiset(
        [*unfiltered_rows, (2, 2, 2, "2"), (3, 5, 1, "3")]
    )


def test_response_shared_by_users_is_deduplicated_and_validated_once(
    spark, monkeypatch
):
    transport = pulls.RecordedResponseTransport(
        make_df(spark, "service_answers", RESPONSES)
    )
    calls_df = make_timetable_calls(
        spark, ["KA", "KB", "unknown"], ["ann", "bob", "cyd"]
    )
    assert transport(calls_df).filter("target = 'KA' AND body IS NOT NULL").count() == 1

    validation_spy = Mock(wraps=pulls.with_verdicts)
    monkeypatch.setattr(pulls, "with_verdicts", validation_spy)
    pull = pulls.Pull(calls_df, transport)
    assert validation_spy.call_count == 1
    assert to_multiset(
        pull.outcomes().select("target", "verdict", "records")
    ) == to_multiset(
        [("KA", "ok", 2), ("KB", "http_error", None), ("unknown", "ok", 0)] * 3
    )
    assert to_multiset(
        pull.records("timetable_by_department").select("predmet")
    ) == to_multiset([("1",), ("2",)])
