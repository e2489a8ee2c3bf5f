"""Streaming jobs that consume a stored table in micro-batches until the backlog is processed."""

from pyspark.sql import DataFrame, SparkSession

from rosterlens.sources.tables import Tables, table_path
from rosterlens.storage.scratch import new_scratch_path
from rosterlens.streaming.job import StreamJob, read_table_stream
from rosterlens.streaming.responses import DepartmentAudits, PullHealth
from rosterlens.streaming.timetable import (
    AbsentTeachers,
    LatestEvents,
    UndeclaredTeachers,
)

BATCHES = 3


def _process_backlog(
    job: StreamJob, data_dir: str, table_name: str, batches: int
) -> DataFrame:
    source_path = table_path(data_dir, table_name)
    landing_dir = f"{job.folder}/landing"
    return job.catch_up(
        read_table_stream(job.spark, source_path, job.columns, landing_dir, batches)
    )


def _resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


def stream_timetable_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the latest version of each event, handling late and duplicate timetable rows."""
    job = LatestEvents(
        spark, _resolve_output_folder(spark, output_dir, "latest_events")
    )
    return _process_backlog(job, data_dir, "timetable", batches)


def stream_not_in_syllabus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Find teachers of incoming events who are not declared in the stored catalogue."""
    courses = Tables.stored(spark, data_dir).courses
    job = UndeclaredTeachers(
        spark, _resolve_output_folder(spark, output_dir, "undeclared_teachers"), courses
    )
    return _process_backlog(job, data_dir, "timetable", batches)


def stream_staff_without_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Find declared teachers with no events, retracting a finding when a matching event arrives."""
    courses = Tables.stored(spark, data_dir).courses
    job = AbsentTeachers(
        spark, _resolve_output_folder(spark, output_dir, "absent_teachers"), courses
    )
    return _process_backlog(job, data_dir, "timetable", batches)


def stream_department_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Recompute each department's findings whenever a newer pull of its data arrives."""
    job = DepartmentAudits(
        spark, _resolve_output_folder(spark, output_dir, "department_audits")
    )
    return _process_backlog(job, data_dir, "responses", batches)


def stream_pull_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count responses and failures per service in six-hour windows."""
    job = PullHealth(spark, _resolve_output_folder(spark, output_dir, "pull_health"))
    return _process_backlog(job, data_dir, "responses", batches)
