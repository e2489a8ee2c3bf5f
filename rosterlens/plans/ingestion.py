"""Jobs that ingest web service responses into stored tables and findings.

Jobs that load responses write the invalid ones, with their verdict, to ``rejected_responses``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators import pulls
from rosterlens.operators.frames import union_batches
from rosterlens.operators.joins import attach_teacher_names
from rosterlens.operators.workplaces import DEPARTMENT_KIND, list_workplaces
from rosterlens.rules.audit import (
    AUDITED_COURSE_COLUMNS,
    AUDITED_EVENT_COLUMNS,
    find_problems,
)
from rosterlens.schema import (
    COURSE_KEY,
    COURSE_SERVICE,
    EVENT_COURSE_KEY,
    EVENT_TEACHERS,
    EVENT_TYPE,
    GUARANTORS,
    SERVICE_HEADERS,
    TIMETABLE_SERVICE,
    service_headers,
)
from rosterlens.session import run_concurrently
from rosterlens.sources.responses import ValidatedResponses
from rosterlens.sources.service import (
    MAX_CONCURRENT_REQUESTS,
    Pull,
    StoredResponseTransport,
    Transport,
)
from rosterlens.sources.tables import Tables
from rosterlens.storage.pulled import PulledTable
from rosterlens.storage.scratch import (
    checkpoint,
    new_scratch_path,
    materialize,
    materialize_all,
)
from rosterlens.storage.table import StoredTable, replace_tables

_HEADCOUNTS = ("kapacita_mistnosti", "plan_obsazeni", "obsazeni")
TIMETABLE_TYPES = dict.fromkeys(("roak_idno", "rok", *_HEADCOUNTS), "bigint")


def _validate_responses(tables: Tables, output_dir: str) -> ValidatedResponses:
    responses = ValidatedResponses(tables.responses)
    replace_tables(output_dir, rejected_responses=responses.rejected())
    return responses


def service_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch every department's timetable and catalogue, and return the outcome of each request.

    Writes each service's records to a table named after it, and failures to ``failed_requests``.
    If no ``transport`` is given, stored responses are replayed instead of calling the service.
    """
    output_dir = output_dir or new_scratch_path(spark, "service_scan")
    tables = Tables.stored(spark, data_dir)
    requests = list_workplaces(tables.workplaces, DEPARTMENT_KIND).select(
        F.explode(F.lit(list(SERVICE_HEADERS))).alias("service"),
        F.col("zkratka").alias("target"),
        F.lit(str(year)).alias("rok"),
    )
    pull = Pull(
        requests, transport or StoredResponseTransport(tables.responses), max_concurrent
    )
    records = {service: pull.records(service) for service in SERVICE_HEADERS}
    replace_tables(output_dir, failed_requests=pull.failures(), **records)
    return pull.outcomes().selectExpr(
        "service", "target AS katedra", "response_id", "outcome", "records"
    )


def response_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every response so that error pages and truncated bodies are never loaded as data."""
    output_dir = output_dir or new_scratch_path(spark, "response_validation")
    responses = _validate_responses(Tables.stored(spark, data_dir), output_dir)
    return responses.verdicts().select(
        "response_id", "verdict", "records", "is_current"
    )


def load_timetable_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest timetable response per department and year into ``timetable`` as strings."""
    output_dir = output_dir or new_scratch_path(spark, "load_timetable_responses")
    timetable = PulledTable(spark, f"{output_dir}/timetable", TIMETABLE_SERVICE)
    timetable.merge(_validate_responses(Tables.stored(spark, data_dir), output_dir))
    detail_columns = [
        "nazev",
        EVENT_TYPE,
        "ucit_idno_ucitel",
        EVENT_TEACHERS,
        "poznamka_rozvrhare",
    ]
    return timetable.read().select(
        "response_id", "record_no", "roak_idno", *EVENT_COURSE_KEY, *detail_columns
    )


def merge_course_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge course responses into ``catalogue``, replacing all rows for their department and year."""
    output_dir = output_dir or new_scratch_path(spark, "merge_course_responses")
    tables = Tables.stored(spark, data_dir)
    catalogue = PulledTable(
        spark, f"{output_dir}/catalogue", COURSE_SERVICE, rekey=True
    )
    validate = partial(_validate_responses, tables, output_dir)
    responses, _ = run_concurrently(
        spark, [validate, partial(catalogue.start_from, tables.courses)]
    )
    catalogue.merge(responses)
    return catalogue.read().select(
        *COURSE_KEY, "semestr", "nazev", GUARANTORS, "response_id"
    )


def union_typed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the timetable with new pulls, cast numeric columns and write ``typed_timetable``.

    Rows with a value that fails the cast are written to ``rejected_rows``.
    """
    output_dir = output_dir or new_scratch_path(spark, "union_typed_batches")
    tables = Tables.stored(spark, data_dir)
    new_records = _validate_responses(tables, output_dir).current_records(
        TIMETABLE_SERVICE
    )
    batches = [tables.timetable, checkpoint(new_records.drop("record_no"))]
    typed, rejected = union_batches(batches, TIMETABLE_TYPES)
    stored, _ = replace_tables(
        output_dir, typed_timetable=typed, rejected_rows=rejected
    )
    return stored.select("response_id", "roak_idno", *EVENT_COURSE_KEY, *_HEADCOUNTS)


def audit_from_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the latest valid responses without loading them into tables, and write ``findings``."""
    output_dir = output_dir or new_scratch_path(spark, "audit_from_responses")
    tables = Tables.stored(spark, data_dir)
    responses = _validate_responses(tables, output_dir)
    courses, timetable = materialize_all(
        responses.current_records(COURSE_SERVICE, AUDITED_COURSE_COLUMNS),
        responses.current_records(TIMETABLE_SERVICE, AUDITED_EVENT_COLUMNS),
    )
    findings = attach_teacher_names(find_problems(courses, timetable), tables.teachers)
    return StoredTable(spark, f"{output_dir}/findings", by_year=True).replace(findings)


def pull_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events added, removed or with changed teachers between consecutive timetable pulls."""
    raw_responses = Tables.stored(spark, data_dir).responses
    responses = ValidatedResponses(
        raw_responses.filter(F.col("service") == TIMETABLE_SERVICE)
    )
    headers = service_headers(TIMETABLE_SERVICE, ["roak_idno", EVENT_TEACHERS])
    pairs = materialize(pulls.pull_pairs(responses.usable()))
    return pulls.pull_changes(responses.parse(TIMETABLE_SERVICE, pairs, headers))
