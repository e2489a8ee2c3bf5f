"""Tests that streaming results are independent of interruptions and input arrival order."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterlens.plans import streams_sql
from rosterlens.plans.findings import all_findings
from rosterlens.plans.registry import JOBS
from rosterlens.rules.rule import FINDING_KEY
from rosterlens.sources.tables import Tables
from rosterlens.storage.table import StoredTable
from rosterlens.streaming.job import read_table_stream
from rosterlens.streaming.responses import DepartmentAudits, PullHealth
from rosterlens.streaming.timetable import (
    AbsentTeachers,
    LatestEvents,
    UndeclaredTeachers,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    course,
    event,
    make_df,
    response,
    run_sql,
    write_tables,
)


class LandingFolder:
    """A streaming file source for a raw table that reads each delivered file as one micro-batch."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / "inbox", table
        self.folder.mkdir()
        reader = spark.readStream.schema(make_df(spark, table, []).schema)
        self.stream = reader.option("maxFilesPerTrigger", 1).parquet(str(self.folder))

    def deliver(self, rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), self.folder / file_name)
        return self.stream


def fail_once_after(patch, target, method_name):
    """Patch a method to raise ``InterruptedError`` right after the original call completes."""
    original_method = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        original_method(*args, **kwargs)
        raise InterruptedError

    patch.setattr(target, method_name, call_then_raise)


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (LatestEvents, "timetable", streams_sql.STREAM_TIMETABLE_UPSERT),
        (UndeclaredTeachers, "timetable", streams_sql.STREAM_NOT_IN_SYLLABUS),
        (AbsentTeachers, "timetable", streams_sql.STREAM_STAFF_WITHOUT_EVENTS),
        (DepartmentAudits, "responses", streams_sql.STREAM_DEPARTMENT_AUDIT),
        (PullHealth, "responses", streams_sql.STREAM_PULL_HEALTH),
    ],
    ids=["latest_events", "undeclared", "absent", "department_audits", "pull_health"],
)
def test_batch_replay_is_idempotent(
    spark, messy, messy_dir, tmp_path, monkeypatch, job_type, table, sql
):
    needs_catalogue = job_type in (UndeclaredTeachers, AbsentTeachers)
    catalogue_args = (
        [Tables.stored(spark, messy_dir).courses] if needs_catalogue else []
    )
    job = job_type(spark, str(tmp_path), *catalogue_args)
    rows = Random(2).sample(messy[table], len(messy[table]))
    landing = LandingFolder(spark, tmp_path, table)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_once_after(patch, job, "store")
        job.catch_up(landing.deliver(rows[::2]))
    assert_matches_sql(job.catch_up(landing.deliver(rows[1::2])), sql, messy_dir)

    if job_type is LatestEvents:
        assert job.quarantine.read().count() == sum(
            not row["roak_idno"] for row in rows
        )
    if job_type is DepartmentAudits:
        _, windows = run_sql(streams_sql.STREAM_PULL_HEALTH, messy_dir)
        assert job.quarantine.read().count() == sum(
            errors + silent_failures for *_, errors, silent_failures in windows
        )


def test_finding_is_permanently_retracted_when_matching_event_arrives(spark, tmp_path):
    courses = make_df(spark, "courses", [course("KA", "1", staff="1, 2//")])
    job = AbsentTeachers(spark, str(tmp_path), courses)
    landing = LandingFolder(spark, tmp_path, "timetable")
    absent_ids_per_batch = [
        [
            row.idno
            for row in job.catch_up(
                landing.deliver([event("KA", "1", "Př", teacher_id)])
            ).collect()
        ]
        for teacher_id in ("1", "2", "1")
    ]
    assert absent_ids_per_batch == [[2], [], []]


def test_reaudits_only_changed_department(spark, tmp_path, monkeypatch):
    job = DepartmentAudits(spark, str(tmp_path))
    landing = LandingFolder(spark, tmp_path, "responses")
    initial_responses = [
        response(1, "predmety", "KA", [course("KA", "1")]),
        response(2, "rozvrhy", "KA", [event("KA", "1", "Zk")]),
        response(3, "predmety", "KB", [course("KB", "1")]),
        response(4, "rozvrhy", "KB", [event("KB", "1", "Zk")]),
    ]
    assert job.catch_up(landing.deliver(initial_responses)).count() == 2

    landing.deliver([response(5, "predmety", "KA", [course("KA", "1", "7")], hour=1)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_once_after(patch, job.pulls, "merge_newer")
        job.catch_up(landing.stream)
    assert [row.katedra for row in job.catch_up(landing.stream).collect()] == ["KB"]
    assert job.findings.last_change().isEmpty()


def test_batch_reads_response_bodies_only_for_its_departments(spark, tmp_path):
    job = DepartmentAudits(spark, str(tmp_path))
    landing = LandingFolder(spark, tmp_path, "responses")
    job.catch_up(landing.deliver([response(1, "predmety", "KB", [course("KB", "1")])]))
    # Corrupt the other department's file so that any attempt to read it fails.
    [other_body_file] = tmp_path.glob("bodies/*/*.parquet")
    other_body_file.write_bytes(b"not a Parquet file")
    responses = [
        response(2, "predmety", "KA", [course("KA", "1")]),
        response(3, "rozvrhy", "KA", [event("KA", "1", "Zk")]),
    ]
    assert job.catch_up(landing.deliver(responses)).count() == 1


@pytest.mark.parametrize(
    ("name", "table", "first_files"),
    [
        ("stream_timetable_upsert", "timetable", 2),
        ("stream_not_in_syllabus", "timetable", 1),
        ("stream_staff_without_events", "timetable", 2),
        ("stream_department_audit", "responses", 1),
        *(("stream_pull_health", "responses", num_files) for num_files in (1, 2, 3)),
    ],
)
def test_rerun_ingests_new_files(
    spark, messy, messy_dir, tmp_path, name, table, first_files
):
    pq.write_table(
        make_arrow_table("courses", messy["courses"]), tmp_path / "courses.parquet"
    )
    folder = tmp_path / f"{table}.parquet"
    num_files = first_files + 1
    folder.mkdir()
    for file_index in range(num_files):
        pq.write_table(
            make_arrow_table(table, messy[table][file_index::num_files]),
            folder / f"{file_index}.parquet",
        )
        if file_index + 1 >= first_files:
            result = JOBS[name](spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(result, getattr(streams_sql, name.upper()), messy_dir)


def test_rerun_ingests_rows_added_to_single_file_source(
    spark, messy, messy_dir, tmp_path
):
    for rows in (messy["responses"][::2], messy["responses"]):
        data_dir = write_tables(tmp_path / "data", responses=rows)
        result = JOBS["stream_pull_health"](
            spark, data_dir, f"{tmp_path}/out", batches=1
        )
    assert_matches_sql(result, streams_sql.STREAM_PULL_HEALTH, messy_dir)


@pytest.mark.parametrize(
    ("name", "rules"),
    [
        ("stream_not_in_syllabus", "%syllabus"),
        ("stream_staff_without_events", "%without_events"),
    ],
)
def test_restart_applies_catalogue_changes(spark, tmp_path, name, rules):
    events = [event("KA", code, "Př", "1") for code in ("corrected", "spoilt")]
    for flagged_code, clean_code in (("corrected", "spoilt"), ("spoilt", "corrected")):
        courses = [
            course("KA", flagged_code, staff="2//"),
            course("KA", clean_code, staff="1//"),
        ]
        data_dir = write_tables(tmp_path / "data", courses=courses, timetable=events)
        findings = JOBS[name](spark, data_dir, f"{tmp_path}/out", batches=1).select(
            *FINDING_KEY
        )
        assert [row.zkratka for row in findings.collect()] == [flagged_code]
    assert to_multiset(findings) == to_multiset(
        all_findings(spark, data_dir).filter(f"rule LIKE '{rules}'")
    )


@pytest.mark.parametrize("files", [1, 6])
def test_read_table_stream_splits_table_into_micro_batches(spark, tmp_path, files):
    spark.range(60).repartition(files).write.parquet(f"{tmp_path}/table")
    source = (
        next(tmp_path.glob("table/*.parquet")) if files == 1 else tmp_path / "table"
    )
    stream = read_table_stream(
        spark, str(source), ["id"], f"{tmp_path}/landing", batches=3
    )
    sink = StoredTable(spark, f"{tmp_path}/seen")
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: sink.merge(
            batch_df.selectExpr("id", f"{batch_id} AS batch_id")
        )
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    assert to_multiset(sink.read().select("id")) == to_multiset(spark.range(60))
    assert sink.read().select("batch_id").distinct().count() == 3
