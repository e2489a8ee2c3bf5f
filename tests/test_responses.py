"""Tests for validating and loading service responses. The malformed bodies are synthetic."""

from random import Random

from rosterlens.plans import ingestion
from rosterlens.sources import responses
from rosterlens.sources.responses import ValidatedResponses, parse_bodies, with_verdicts
from rosterlens.storage.pulled import PulledTable
from rosterlens.storage.table import StoredTable
from rosterlens.storage.versions import VersionedFolder
from tests.support import (
    to_multiset,
    course,
    make_csv_body,
    event,
    make_df,
    response,
    write_tables,
)

EXPECTED_VERDICTS = {
    "katedra;rok": ("ok", 0),
    '\ufeff\r\n"rok";"katedra"\r\n\r\n1;"a\n;""b"\n;\n': ("ok", 2),
    "\ufeff\r\n\n": ("empty", None),
    None: ("empty", None),
    'katedra;rok\n"KA";"20': ("malformed", None),
    "katedra;rok\nKA": ("malformed", None),
    "katedra;rok\nKA;1;2": ("malformed", None),
    'katedra;rok\n"K"A;1': ("malformed", None),
    'katedra;rok\nK"A";1': ("malformed", None),
    'katedra;rok;"rok"': ("malformed", None),
    "<html>Sign in</html>": ("missing_columns", None),
    "Katedra;rok": ("missing_columns", None),
}


def test_validation_assigns_verdicts_and_record_counts(spark):
    response_rows = [(200, body) for body in EXPECTED_VERDICTS] + [
        (503, "katedra;rok"),
        (None, "katedra;rok"),
    ]
    validated_df = with_verdicts(
        spark.createDataFrame(response_rows, "http_status int, body string")
    )
    verdicts = [(row.verdict, row.records) for row in validated_df.collect()]
    assert verdicts == [
        *EXPECTED_VERDICTS.values(),
        ("http_error", None),
        ("http_error", None),
    ]


def test_csv_body_round_trip_preserves_arbitrary_text(spark):
    rng = Random(1)
    headers = ["katedra", "rok", "nazev"]
    texts = [None, *("".join(rng.choices('a;"\r\n \\ž𝛑', k=n % 5)) for n in range(60))]
    records = [{header: rng.choice(texts) for header in headers} for _ in range(3_000)]
    body_df = spark.createDataFrame(
        [(make_csv_body(headers[::-1], records, "\r\n"),)], "body string"
    )
    parsed_df = parse_bodies(body_df, [*headers, "missing"]).filter("record_no > 0")
    assert to_multiset(parsed_df) == to_multiset(
        (n, *row.values(), None) for n, row in enumerate(records, 1)
    )


def test_repartitioning_long_body_preserves_record_numbers(spark, monkeypatch):
    monkeypatch.setattr(responses, "LONG_BODY_RECORDS", 10)
    events = [event("KA", "1", roak_idno=str(n)) for n in range(1, 501)]
    validated_responses = ValidatedResponses(
        make_df(spark, "responses", [response(1, "rozvrhy", "KA", events)])
    )
    records_df = validated_responses.current_records("rozvrhy").select(
        "record_no", "roak_idno"
    )
    assert to_multiset(records_df) == to_multiset((n, str(n)) for n in range(1, 501))


def test_late_arriving_responses_do_not_undo_newer_updates_or_deletes(spark, tmp_path):
    newer_batch = [
        response(3, "predmety", "KA", [course("typo", "new")], hour=2),
        response(4, "predmety", "KB", [], hour=2),
    ]
    older_batch = [
        response(1, "predmety", "KA", [course("KA", "stale")]),
        response(2, "predmety", "KB", [course("KB", "stale")]),
        response(5, "predmety", "KD", [course("KD", "first")]),
    ]
    existing_courses = [
        course(department, "old") for department in ("KA", "KB", "KC", None)
    ]
    courses_table = PulledTable(spark, str(tmp_path), "predmety", rekey=True)
    courses_table.start_from(make_df(spark, "courses", existing_courses))
    for batch in (newer_batch, older_batch):
        courses_table.merge(ValidatedResponses(make_df(spark, "responses", batch)))
    expected = [
        ("KA", "new", 3),
        ("KD", "first", 5),
        ("KC", "old", None),
        (None, "old", None),
    ]
    assert to_multiset(
        courses_table.read().select("katedra", "zkratka", "response_id")
    ) == to_multiset(expected)


def test_loading_responses_is_idempotent(spark, tmp_path):
    response_rows = [
        response(1, "rozvrhy", "KA", [event("KA", "1")]),
        response(2, "rozvrhy", "KA", [], hour=1, body='"katedra";"ro'),
    ]
    data_dir = write_tables(tmp_path / "data", responses=response_rows)
    output_dir = f"{tmp_path}/out"
    versions = VersionedFolder(spark, f"{output_dir}/timetable")
    loaded_rows = to_multiset(
        ingestion.load_timetable_responses(spark, data_dir, output_dir)
    )
    initial_version = versions.current()
    assert (
        to_multiset(ingestion.load_timetable_responses(spark, data_dir, output_dir))
        == loaded_rows
    )
    assert (len(loaded_rows), versions.current()) == (1, initial_version)
    rejected_df = StoredTable(spark, f"{output_dir}/rejected_responses").read()
    assert to_multiset(rejected_df.select("verdict", "body")) == to_multiset(
        [("malformed", '"katedra";"ro')]
    )


def test_rows_with_unparseable_numbers_are_quarantined(spark, tmp_path):
    timetable_response = response(1, "rozvrhy", "KA", [event("KA", "3", obsazeni=" ")])
    existing_events = [
        event("KA", "1", obsazeni="7"),
        event("KA", "2", roak_idno="x", obsazeni="7+"),
    ]
    data_dir = write_tables(
        tmp_path / "data", timetable=existing_events, responses=[timetable_response]
    )
    assert (
        ingestion.union_typed_batches(spark, data_dir, f"{tmp_path}/out").count() == 1
    )
    rejected_df = StoredTable(spark, f"{tmp_path}/out/rejected_rows").read()
    expected = [("7+", ["roak_idno", "obsazeni"]), (" ", ["obsazeni"])]
    assert to_multiset(rejected_df.select("obsazeni", "unreadable")) == to_multiset(
        expected
    )
