"""Jobs that read and audit archived XLSX exports.

Both jobs read the ``workbooks`` table, or the files under ``workbook_dir`` if given. Unreadable
files are recorded in ``rejected_workbooks`` with the rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.text import to_unique_file_label
from rosterlens.rules.names import audit_exports
from rosterlens.schema import COURSE_SERVICE, SERVICE_HEADERS, TIMETABLE_SERVICE
from rosterlens.sinks.named_files import write_workbooks
from rosterlens.sources.tables import Tables
from rosterlens.sources.workbooks import DepartmentExports, workbook_files
from rosterlens.storage.scratch import checkpoint, new_scratch_path
from rosterlens.storage.table import replace_tables
from rosterlens.storage.versions import VersionedFolder


def _load_exports(
    spark: SparkSession, data_dir: str, workbook_dir: str | None
) -> DepartmentExports:
    if workbook_dir:
        return DepartmentExports(workbook_files(spark, workbook_dir))
    return DepartmentExports(Tables.stored(spark, data_dir).workbooks)


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Return the rows of all readable workbooks and store the full sheets in per-service tables."""
    output_dir = output_dir or new_scratch_path(spark, "workbook_scan")
    exports = _load_exports(spark, data_dir, workbook_dir)
    sheets = {service: exports.sheets(service) for service in SERVICE_HEADERS}
    replace_tables(output_dir, rejected_workbooks=exports.unreadable(), **sheets)
    course_code = f"IF(service = '{TIMETABLE_SERVICE}', predmet, zkratka) AS zkratka"
    return exports.rows().selectExpr(
        "workbook_id", "row_no", "katedra", course_code, "nazev", "filled_cells"
    )


def workbook_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Audit each department's latest exports by teacher name and publish one workbook per rule."""
    output_dir = output_dir or new_scratch_path(spark, "workbook_audit")
    exports = _load_exports(spark, data_dir, workbook_dir)
    replace_tables(output_dir, rejected_workbooks=exports.unreadable())
    sheets = exports.newest_sheets()
    raw_findings = audit_exports(
        sheets[COURSE_SERVICE], sheets[TIMETABLE_SERVICE], ["department"]
    )
    findings = checkpoint(
        raw_findings.selectExpr("department AS katedra", "rule", "zkratka")
    )
    with VersionedFolder(spark, f"{output_dir}/workbook_findings").publish() as folder:
        file_path = F.concat_ws("/", "rule", to_unique_file_label("katedra"))
        write_workbooks(findings, folder, file_path, sorted_by="zkratka")
    return findings
