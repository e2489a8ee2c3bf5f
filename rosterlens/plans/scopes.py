"""Jobs that resolve the scope of each submitted audit request and run the rules on it.

The ``audit_by_*`` jobs write to ``request_findings``, replacing earlier findings for the same
requests. If ``targets`` is given, a job processes those targets for ``year`` (default: the current
year) under request ID 0 instead of the submitted requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.joins import attach_teacher_names
from rosterlens.operators.normalize import rename_course_code
from rosterlens.operators.requests import new_request
from rosterlens.operators.scopes import SCOPE_KEY, select_scopes
from rosterlens.rules.scoped import request_findings
from rosterlens.schema import COURSE_KEY, DEPARTMENT, FACULTY, PROGRAMME, TEACHER
from rosterlens.sources.tables import Tables
from rosterlens.storage.scratch import new_scratch_path
from rosterlens.storage.table import StoredTable


def _build_requests(
    spark: SparkSession,
    tables: Tables,
    search_type: str,
    targets: Sequence[str] | None,
    year: int | None,
) -> DataFrame:
    if targets is None:
        return tables.audit_requests
    return new_request(spark, search_type, targets, year)


def _select_scoped_rows(
    spark: SparkSession,
    data_dir: str,
    search_type: str,
    targets: Sequence[str] | None,
    year: int | None,
) -> DataFrame:
    tables = Tables.stored(spark, data_dir)
    requests = _build_requests(spark, tables, search_type, targets, year)
    scoped = select_scopes(requests, [search_type], tables)
    output_columns = [*COURSE_KEY, "semestr", "nazev"]
    courses = scoped.courses.selectExpr(
        *SCOPE_KEY, "'courses' AS source_table", *output_columns
    )
    events = rename_course_code(scoped.timetable).selectExpr(
        *SCOPE_KEY, "'timetable' AS source_table", *output_columns, "roak_idno"
    )
    return courses.unionByName(events, allowMissingColumns=True)


def _audit(
    spark: SparkSession,
    data_dir: str,
    search_type: str,
    output_dir: str | None,
    targets: Sequence[str] | None,
    year: int | None,
) -> DataFrame:
    output_dir = output_dir or new_scratch_path(spark, "request_findings")
    tables = Tables.stored(spark, data_dir)
    requests = _build_requests(spark, tables, search_type, targets, year)
    findings = request_findings(requests, search_type, tables)
    audited_keys = (
        requests.filter(F.col("search_type") == search_type)
        .select(*SCOPE_KEY)
        .distinct()
    )

    table = StoredTable(spark, f"{output_dir}/request_findings", SCOPE_KEY)
    table.merge(
        attach_teacher_names(findings.drop("rok"), tables.teachers),
        cleared=audited_keys,
    )
    return table.last_change()


def scope_department(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return catalogue and timetable rows for each request's departments."""
    return _select_scoped_rows(spark, data_dir, DEPARTMENT, targets, year)


def scope_faculty(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return catalogue and timetable rows for departments directly under each requested faculty."""
    return _select_scoped_rows(spark, data_dir, FACULTY, targets, year)


def scope_teacher(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the courses of each request's teachers and the events they teach."""
    return _select_scoped_rows(spark, data_dir, TEACHER, targets, year)


def scope_programme(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the courses common to all branches of each request's programmes, and their events."""
    return _select_scoped_rows(spark, data_dir, PROGRAMME, targets, year)


def audit_by_department(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Audit each request's departments."""
    return _audit(spark, data_dir, DEPARTMENT, output_dir, targets, year)


def audit_by_faculty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Audit the departments directly under each request's faculties."""
    return _audit(spark, data_dir, FACULTY, output_dir, targets, year)


def audit_by_teacher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Audit the courses of each request's teachers, using only those teachers' events."""
    return _audit(spark, data_dir, TEACHER, output_dir, targets, year)


def audit_by_programme(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Audit the courses common to all branches of each request's programmes."""
    return _audit(spark, data_dir, PROGRAMME, output_dir, targets, year)
