"""Tests for HTTP pulls, using stub handlers instead of the network. All credentials are fake."""

import io
import json
import time
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from rosterlens.plans.requests import audit, pull_scope
from rosterlens.plans.service import pick_lists_from_service, pull_scopes_from_service
from rosterlens.schema import SEARCH_TYPES
from rosterlens.sources.endpoints import ENDPOINTS
from rosterlens.sources.service import HttpTransport, Pull, PullFailedError
from tests.support import (
    at,
    to_multiset,
    course,
    make_csv_body,
    event,
    local,
    encode_sign_in,
    write_tables,
)


def transport(handler, **options):
    """Build a stub transport whose response bodies come from ``handler(path, query, request)``."""

    def open_url(request, timeout):
        url = urlsplit(request.full_url)
        body = handler(url.path, dict(parse_qsl(url.query)), request)
        return addinfourl(io.BytesIO(body.encode()), {}, request.full_url, 200)

    return HttpTransport(
        "https://service.invalid/", pause_seconds=0, open_url=open_url, **options
    )


def make_catalogue_requests(spark, departments):
    rows = [("predmety", department, "2024") for department in departments]
    return spark.createDataFrame(rows, "service string, target string, rok string")


def test_request_includes_credentials_and_query_parameters(spark):
    def echo_request(path, query, request):
        payload = json.dumps({**query, **dict(request.header_items())}).replace(
            '"', '""'
        )
        return f'katedra;rok;nazev\n;;"{payload}"'

    credentials = {
        "cookies": {"ticket": "t"},
        "basic_auth": ("a", "b"),
        "parameters": {"who": "c"},
    }
    auth_transport = transport(echo_request, lang="en", **credentials)
    records = Pull(make_catalogue_requests(spark, ["KČ &"]), auth_transport).records(
        "predmety"
    )
    expected = {
        "katedra": "KČ &",
        "rok": "2024",
        "lang": "en",
        "outputFormat": "CSV",
        "who": "c",
    }
    expected |= {"Cookie": "ticket=t", "Authorization": "Basic YTpi"}
    assert json.loads(records.first().nazev).items() >= expected.items()
    assert "ticket" not in repr(auth_transport)


def test_retries_transient_errors_and_isolates_failed_requests(spark, tmp_path):
    def flaky_handler(path, query, request):
        department = query["katedra"]
        with open(tmp_path / department, "a") as attempt_log:
            attempt_log.write("x")
            is_first_attempt = attempt_log.tell() == 1
        if department == "down":
            raise URLError("no route")
        if department == "denied" or (department == "busy" and is_first_attempt):
            raise HTTPError(
                request.full_url, 403 if department == "denied" else 503, "", {}, None
            )
        return "<html>" if department == "page" else "katedra;rok\nK;2024"

    departments = ["fine", "fine", "busy", "denied", "down", "page"]
    pull = Pull(make_catalogue_requests(spark, departments), transport(flaky_handler))
    assert to_multiset(pull.records("predmety").select("target")) == to_multiset(
        [("fine",), ("busy",)]
    )
    assert to_multiset(
        pull.failures().select("target", "outcome", "http_status")
    ) == to_multiset(
        [
            ("denied", "failed", 403),
            ("down", "no_answer", None),
            ("page", "failed", 200),
        ]
    )
    with pytest.raises(PullFailedError):
        pull.require_complete()
    attempt_counts = {file.name: len(file.read_text()) for file in tmp_path.iterdir()}
    assert attempt_counts == {"fine": 1, "busy": 2, "denied": 1, "down": 3, "page": 1}


def test_pull_respects_concurrency_limit(spark):
    def slow_handler(path, query, request):
        start_time = time.time()
        time.sleep(0.05)
        return f"katedra;rok\n{start_time};{time.time()}"

    pull = Pull(
        make_catalogue_requests(spark, map(str, range(16))),
        transport(slow_handler),
        max_concurrent=2,
    )
    intervals = [
        (float(row.katedra), float(row.rok))
        for row in pull.records("predmety").collect()
    ]
    assert len(intervals) == 16
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def make_logging_transport(records, log_path, **options):
    """Build a stub transport that serves and logs only the ``(endpoint, target)`` keys in ``records``."""
    endpoint_names = {(ENDPOINTS[name].path, target): name for name, target in records}
    target_params = {
        endpoint.path: endpoint.target
        for endpoint in ENDPOINTS.values()
        if endpoint.target
    }
    bodies = {
        key: make_csv_body(ENDPOINTS[key[0]].headers, rows)
        for key, rows in records.items()
    }

    def handle_request(path, query, request):
        target = query.get(target_params.get(path), "%")
        if (name := endpoint_names.get((path, target))) is None:
            raise HTTPError(request.full_url, 404, "", {}, None)
        with open(log_path, "a") as log_file:
            log_file.write(
                json.dumps([name, target, *map(query.get, ("rok", "lang", "who"))])
                + "\n"
            )
        return bodies[name, target]

    return transport(handle_request, user_parameter="who", **options)


def test_each_search_type_pulls_only_in_scope_records(spark, tmp_path):
    shared_course = course("KC", "c1")
    optional_course = course("KC", "c2")
    records = {
        ("courses_by_department", "KA"): [course("KA", "a1"), course("KA", "a2")],
        ("timetable_by_department", "KA"): [event("KA", "a1")],
        ("departments_by_faculty", "F"): [{"zkratka": "KB"}],
        ("courses_by_faculty", "F"): [course("KB", "b1")],
        ("timetable_by_department", "KB"): [event("KB", "b1")],
        ("courses_by_teacher", "7"): [course("KD", "d1"), course("KA", "a2")],
        ("timetable_by_teacher", "7"): [event("KE", "e1", teachers="7, 8")],
        ("courses_by_department", "KD"): [course("KD", "d1"), course("KD", "a2")],
        ("branches_by_programme", "5"): [{"obor_idno": "50"}, {"obor_idno": "51"}],
        ("courses_by_branch", "50"): [shared_course, optional_course],
        ("courses_by_branch", "51"): [shared_course],
        ("timetable_by_department", "KC"): [event("KC", "c1"), event("KC", "c2")],
    }
    common_fields = {
        "requested_at": at(0),
        "rok": 2023,
        "lang": "en",
        "user_info": encode_sign_in("ann"),
    }
    requests = [
        {
            "request_id": request_id,
            "search_type": search_type,
            "search_target": [target],
            **common_fields,
        }
        for request_id, (search_type, target) in enumerate(
            zip(SEARCH_TYPES, ["KA", "F", " 07", "5"])
        )
    ]
    data_dir = write_tables(tmp_path / "data", audit_requests=requests)
    log_path = tmp_path / "calls"
    pulled_df = pull_scopes_from_service(
        spark, data_dir, transport=make_logging_transport(records, log_path)
    )

    assert to_multiset(
        pulled_df.filter("source_table = 'courses'").select("request_id", "zkratka")
    ) == to_multiset([(0, "a1"), (0, "a2"), (1, "b1"), (2, "d1"), (2, "a2"), (3, "c1")])
    assert to_multiset(
        pulled_df.filter("source_table = 'timetable'").select("request_id", "zkratka")
    ) == to_multiset([(0, "a1"), (1, "b1"), (2, "e1"), (3, "c1")])

    def make_expected_call(name, target):
        year_and_language = (
            [None, None] if name == "departments_by_faculty" else ["2023", "en"]
        )
        return (
            name,
            target,
            *year_and_language,
            "ann" if name.startswith("timetable") else None,
        )

    assert to_multiset(
        map(json.loads, log_path.read_text().splitlines())
    ) == to_multiset(make_expected_call(*key) for key in records)


def test_single_scope_pull_and_audit_are_all_or_nothing(spark, tmp_path):
    records = {
        ("courses_by_department", "KA"): [course("KA", "1")],
        ("timetable_by_department", "KA"): [event("KA", "1", teachers="7")],
        ("courses_by_department", "KB"): [course("KB", "1")],
        ("all_teachers", "%"): [{"key": "7", "nazev": "Seven"}],
    }
    stub_transport = make_logging_transport(records, tmp_path / "calls")
    reports = audit(spark, stub_transport, str(tmp_path), "Katedra", "KA", "ann", 2024)
    [path] = reports.filter("rule = 'lecturer_not_in_syllabus'").first().paths
    assert local(path).read_text("cp1250").endswith(";Seven\n")
    with pytest.raises(PullFailedError, match="timetable_by_department"):
        pull_scope(
            spark, stub_transport, str(tmp_path), "Katedra", ["KA", "KB"], "ann", 2024
        )


def test_programme_pick_list_uses_requested_year(spark, tmp_path):
    records = {("all_programmes", "%"): [{"stpr_idno": "5"}]}
    log_path = tmp_path / "calls"
    stub_transport = make_logging_transport(records, log_path)
    pick_lists = pick_lists_from_service(
        spark, "", transport=stub_transport, universities=["U"], year=2022
    )
    assert to_multiset(pick_lists.select("pick_list", "code")) == to_multiset(
        [("programme", "5")]
    )
    assert json.loads(log_path.read_text()) == [
        "all_programmes",
        "%",
        "2022",
        "cs",
        None,
    ]
