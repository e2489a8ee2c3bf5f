"""Jobs that read directly from the web service.

Each takes a ``transport`` that holds the caller's credentials. If it is omitted, responses are
replayed from ``service_answers``. Calls without a usable response are stored in ``failed_calls``
and do not abort the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.joins import skew_join
from rosterlens.operators.normalize import rename_course_code
from rosterlens.operators.requests import latest_requests
from rosterlens.plans.pick_lists import publish_directory
from rosterlens.plans.requests import accept_requests
from rosterlens.rules.audit import REPORTED_EVENT_COLUMNS
from rosterlens.rules.scoped import pulled_reports
from rosterlens.schema import COURSE_KEY
from rosterlens.sinks.deliveries import REPORT_KEY, Deliveries, expand_requested_reports
from rosterlens.sources.endpoints import DEFAULT_LANG, LIST_ENDPOINTS
from rosterlens.sources.live import (
    ScopePull,
    list_entries,
    get_teacher_directory,
    get_latest_entries,
)
from rosterlens.sources.service import (
    MAX_CONCURRENT_REQUESTS,
    Pull,
    RecordedResponseTransport,
    Transport,
)
from rosterlens.sources.tables import Tables
from rosterlens.storage.saved_scopes import SavedScopes
from rosterlens.storage.scratch import new_scratch_path, materialize
from rosterlens.storage.table import StoredTable, replace_tables


def pull_scopes_from_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Fetch each valid request's scope, save it as CSV and return the records read back from it.

    A request whose pull fails returns no rows, and any data saved by an earlier run is preserved.
    """
    output_dir = output_dir or new_scratch_path(spark, "pull_scopes_from_service")
    tables = Tables.stored(spark, data_dir)
    requests = accept_requests(tables.audit_requests, output_dir)
    pull = ScopePull(
        requests,
        transport or RecordedResponseTransport(tables.service_answers),
        max_concurrent,
    )
    successful_requests = _drop_failed_requests(requests, pull, output_dir)
    saved_scopes = SavedScopes(spark, output_dir)
    saved_scopes.save(successful_requests, pull.records())

    def select_output_columns(table_name: str, df: DataFrame) -> DataFrame:
        lineage_columns = [
            "request_id",
            "response_id AS answer_id",
            "record_no",
            f"'{table_name}' AS source_table",
        ]
        return df.selectExpr(*lineage_columns, *COURSE_KEY, "nazev")

    courses, timetable = saved_scopes.read()
    records = select_output_columns("courses", courses).union(
        select_output_columns("timetable", rename_course_code(timetable))
    )
    return skew_join(records, successful_requests.select("request_id"), ["request_id"])


def requests_from_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    max_concurrent: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Fetch and audit each valid request's scope, then deliver each user's latest reports.

    A rerun fetches only new, failed or interrupted requests.
    """
    output_dir = output_dir or new_scratch_path(spark, "requests_from_service")
    tables = Tables.stored(spark, data_dir)
    requests = accept_requests(tables.audit_requests, output_dir)
    report_sizes = StoredTable(spark, f"{output_dir}/report_sizes", ["request_id"])
    pending_requests = requests
    if report_sizes.exists():
        pending_requests = requests.join(report_sizes.read(), "request_id", "left_anti")

    transport = transport or RecordedResponseTransport(tables.service_answers)
    pull = ScopePull(
        pending_requests, transport, max_concurrent, REPORTED_EVENT_COLUMNS
    )
    successful_requests = _drop_failed_requests(pending_requests, pull, output_dir)
    reports = pulled_reports(pull.records(), tables.teachers).materialized()
    deliveries = Deliveries(spark, output_dir)
    deliveries.serve(latest_requests(successful_requests), lambda _: reports)
    report_rows = reports.united("request_id")
    counts = report_rows.groupBy(*REPORT_KEY).agg(F.count("*").alias("report_rows"))
    report_sizes.merge(
        expand_requested_reports(successful_requests)
        .select(*REPORT_KEY)
        .join(counts, REPORT_KEY, "left")
        .fillna(0)
    )

    outcome = "IF(report_rows IS NULL, 'failed', 'served') AS outcome"
    return (
        expand_requested_reports(requests)
        .select(*REPORT_KEY, "shown")
        .join(report_sizes.read(), REPORT_KEY, "left")
        .join(deliveries.current().select(*REPORT_KEY, "file_name"), REPORT_KEY, "left")
        .selectExpr(*REPORT_KEY, outcome, "report_rows", "file_name", "shown")
    )


def pick_lists_from_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    universities: Sequence[str] = (),
    year: int = 2024,
    faculties: Sequence[str] = (),
    levels: Sequence[str] = (),
    forms: Sequence[str] = (),
) -> DataFrame:
    """Refresh the faculty, department, teacher and programme lists, and the teacher directory.

    Queries the given ``universities`` (default: all with a recorded response). If a call fails,
    its previously stored entries are retained.
    """
    output_dir = output_dir or new_scratch_path(spark, "pick_lists_from_service")
    tables = Tables.stored(spark, data_dir)
    if universities:
        pairs = [(service, code) for service in LIST_ENDPOINTS for code in universities]
        calls = spark.createDataFrame(pairs, "service string, target string")
    else:
        calls = tables.service_answers.selectExpr(
            "endpoint AS service", "subject AS target"
        )
    calls = calls.filter(F.col("service").isin(*LIST_ENDPOINTS)).withColumns(
        {"rok": F.lit(str(year)), "lang": F.lit(DEFAULT_LANG)}
    )
    pull = Pull(calls, transport or RecordedResponseTransport(tables.service_answers))

    entries = list_entries(pull, faculties, levels, forms)
    entries_table = StoredTable(spark, f"{output_dir}/list_entries")
    if entries_table.exists():
        fallback_entries = entries_table.read().join(
            pull.failures(), ["service", "target"], "left_semi"
        )
        entries = entries.unionByName(fallback_entries)
    latest_entries = get_latest_entries(entries_table.replace(entries))
    pick_lists, _ = replace_tables(
        output_dir, pick_lists=latest_entries, failed_calls=pull.failures()
    )
    publish_directory(get_teacher_directory(pick_lists), output_dir)
    return pick_lists.selectExpr(
        "pick_list", "code", "label", "response_id AS answer_id"
    )


def _drop_failed_requests(
    requests: DataFrame, pull: ScopePull, output_dir: str
) -> DataFrame:
    [failures] = replace_tables(output_dir, failed_calls=pull.failures)
    return materialize(requests.join(failures, "request_id", "left_anti"))
