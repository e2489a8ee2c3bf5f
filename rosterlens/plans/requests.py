"""Jobs that validate audit requests and generate users' report files."""

import time
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.requests import (
    latest_requests,
    new_request,
    validate_requests,
    with_user_name,
)
from rosterlens.operators.scopes import ScopedTables
from rosterlens.rules.scoped import pulled_reports, request_reports
from rosterlens.schema import SEARCH_TYPES
from rosterlens.session import run_concurrently
from rosterlens.sinks.deliveries import Deliveries
from rosterlens.sources.live import (
    ScopePull,
    list_entries,
    get_teacher_directory,
    get_latest_entries,
)
from rosterlens.sources.service import Pull, Transport, raise_first_failure
from rosterlens.sources.tables import Tables
from rosterlens.storage.saved_scopes import SavedScopes
from rosterlens.storage.scratch import new_scratch_path, materialize
from rosterlens.storage.table import StoredTable

Targets = str | int | Iterable[str | int]


def accept_requests(raw_requests: DataFrame, output_dir: str) -> DataFrame:
    """Return valid requests and write invalid ones, with their error, to ``rejected_requests``."""
    requests = validate_requests(with_user_name(raw_requests))
    rejected_table = StoredTable(
        raw_requests.sparkSession, f"{output_dir}/rejected_requests"
    )
    materialize_valid = partial(materialize, requests.filter("problem IS NULL"))
    write_rejected = partial(
        rejected_table.replace, requests.filter("problem IS NOT NULL")
    )
    return run_concurrently(
        raw_requests.sparkSession, [materialize_valid, write_rejected]
    )[0]


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, format, user and first validation error of each submitted request."""
    requests = validate_requests(
        with_user_name(Tables.stored(spark, data_dir).audit_requests)
    )
    return requests.select(
        "request_id", "rok", "year_label", "report_format", "user_name", "problem"
    )


def run_audit_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate all thirteen reports for the latest valid request per user and format.

    Invalid requests are written to ``rejected_requests`` with their validation error.
    """
    output_dir = output_dir or new_scratch_path(spark, "run_audit_requests")
    tables = Tables.stored(spark, data_dir)
    requests = latest_requests(accept_requests(tables.audit_requests, output_dir))
    deliveries = Deliveries(spark, output_dir)
    deliveries.serve(
        requests, partial(request_reports, search_types=SEARCH_TYPES, tables=tables)
    )
    return deliveries.current().select(
        "request_id", "rule", "file_name", "report_rows", "shown"
    )


def audit(
    spark: SparkSession,
    source: Tables | Transport,
    output_dir: str,
    search_type: str,
    targets: Targets,
    user_name: str,
    year: int | None = None,
    file_format: str = "csv",
    wishes: Sequence[str] | None = None,
    lang: str | None = None,
) -> DataFrame:
    """Audit one scope on demand, write the user's thirteen reports and return their paths.

    ``source`` is either the stored tables or a transport used to pull the scope from the service.
    Raises ``ValueError`` if the request is invalid.
    """
    request_id = time.time_ns() // 1_000
    raw_request = new_request(
        spark, search_type, targets, year, file_format, wishes, request_id, lang
    )
    request = _attach_user_name(raw_request, user_name)
    if isinstance(source, Tables):
        reports = request_reports(request, [search_type], source)
    else:
        api_call = spark.range(1, numPartitions=1).selectExpr(
            "'all_teachers' AS service", "'' AS target"
        )
        directory = get_latest_entries(
            list_entries(Pull(api_call, source).require_complete())
        )
        reports = pulled_reports(
            _pull_all_records(request, source), get_teacher_directory(directory)
        )

    deliveries = Deliveries(spark, output_dir)
    deliveries.serve(request, lambda _: reports)
    delivered = deliveries.current().filter(F.col("request_id") == request_id)
    return delivered.select("rule", "file_name", "report_rows", "shown", "paths")


def pull_scope(
    spark: SparkSession,
    transport: Transport,
    output_dir: str,
    search_type: str,
    targets: Targets,
    user_name: str,
    year: int | None = None,
    lang: str | None = None,
    request_id: int = 0,
) -> ScopedTables:
    """Pull and return one scope, saving it as CSV and overwriting the request's previous records.

    Raises ``ValueError`` if the request is invalid, and ``PullFailedError`` if an API call fails.
    """
    raw_request = new_request(
        spark, search_type, targets, year, request_id=request_id, lang=lang
    )
    request = _attach_user_name(raw_request, user_name)
    records = _pull_all_records(request, transport)
    SavedScopes(spark, output_dir).save(request, records)
    return records


def _attach_user_name(raw_request: DataFrame, user_name: str) -> DataFrame:
    request = validate_requests(
        raw_request.withColumn("user_name", F.lit(user_name).cast("string"))
    )
    if invalid_field := request.first()["problem"]:
        raise ValueError(f"The request has no valid {invalid_field}")
    return request


def _pull_all_records(request: DataFrame, transport: Transport) -> ScopedTables:
    pull = ScopePull(request, transport)
    raise_first_failure(pull.failures)
    return pull.records()
