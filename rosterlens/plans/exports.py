"""Jobs that export full audits and table snapshots as CSV and XLSX files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.requests import new_request
from rosterlens.operators.scopes import select_scopes
from rosterlens.rules.audit import run_audit
from rosterlens.rules.dated import DATED_RULES, dated_findings
from rosterlens.rules.rule import FINDING_KEY
from rosterlens.rules.summaries import course_verdicts
from rosterlens.schema import DEPARTMENT, EVENT_TEACHERS, GUARANTORS
from rosterlens.session import run_concurrently
from rosterlens.sinks.csv_files import mean_row_bytes, write_csv
from rosterlens.sinks.named_files import write_workbooks
from rosterlens.sinks.reports import write_csv_reports, write_department_workbooks
from rosterlens.sources.csv_files import read_text_csv
from rosterlens.sources.tables import Tables
from rosterlens.storage.scratch import checkpoint, new_scratch_path, materialize
from rosterlens.storage.versions import VersionedFolder, published_path

CSV_REPORTS = "csv_reports"

# File stem for the list of courses without findings.
CLEAN_LIST = "bez_problemu"


def full_audit_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include_unscheduled: bool = False,
) -> DataFrame:
    """Publish a windows-1250 CSV report per rule and return row counts from the written files."""
    output_dir = output_dir or new_scratch_path(spark, "full_audit_csv")
    tables = Tables.stored(spark, data_dir)
    reports = run_audit(
        tables.courses,
        tables.timetable,
        tables.teachers,
        include_unscheduled=include_unscheduled,
    )
    with VersionedFolder(spark, f"{output_dir}/{CSV_REPORTS}").publish() as folder:
        return write_csv_reports(reports, folder)


def full_audit_xlsx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    include_unscheduled: bool = False,
) -> DataFrame:
    """Publish a workbook per rule and department and return row counts from the written files."""
    output_dir = output_dir or new_scratch_path(spark, "full_audit_xlsx")
    tables = Tables.stored(spark, data_dir)
    reports = run_audit(
        tables.courses,
        tables.timetable,
        tables.teachers,
        include_unscheduled=include_unscheduled,
    )
    with VersionedFolder(spark, f"{output_dir}/xlsx_reports").publish() as folder:
        manifest = write_department_workbooks(reports, folder)
    return manifest.withColumn(
        "path", F.concat(F.lit(f"{published_path(folder)}/"), "path")
    )


def dated_audit_with_clean_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the audit, ignoring undated events in teacher checks, and return a verdict per course.

    Publishes each rule's findings as CSV, and the courses without findings as both CSV and XLSX.
    """
    output_dir = output_dir or new_scratch_path(spark, "dated_audit")
    tables = Tables.stored(spark, data_dir)
    findings = materialize(
        dated_findings(tables.courses, tables.timetable), partition_by="rule"
    )
    verdicts = checkpoint(course_verdicts(tables.courses, findings))
    clean_courses = verdicts.filter("clean").drop("broken_rules", "clean")

    with VersionedFolder(spark, f"{output_dir}/dated_audit").publish() as folder:
        finding_keys = findings.select(*FINDING_KEY)
        csv_reports = {
            rule: finding_keys.filter(F.col("rule") == rule) for rule in DATED_RULES
        }
        csv_reports[CLEAN_LIST] = clean_courses
        csv_tasks = (
            partial(write_csv, df, f"{folder}/{name}")
            for name, df in csv_reports.items()
        )
        xlsx_task = partial(write_workbooks, clean_courses, folder, CLEAN_LIST)
        run_concurrently(spark, [xlsx_task, *csv_tasks])
    return verdicts


def snapshot_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] | None = None,
    year: int | None = None,
    search_type: str = DEPARTMENT,
) -> DataFrame:
    """Publish lossless UTF-8 CSV snapshots of the raw courses and timetable, then read them back.

    ``targets`` restricts the snapshots to that scope. ``year`` on its own filters them by year.
    """
    output_dir = output_dir or new_scratch_path(spark, "snapshot_csv")
    tables = Tables.stored(spark, data_dir)
    raw = {"courses": tables.courses, "timetable": tables.timetable}
    if targets is not None:
        scoped = select_scopes(
            new_request(spark, search_type, targets, year), [search_type], tables
        )
        raw = {
            name: df.select(raw[name].columns) for name, df in scoped._asdict().items()
        }
    elif year is not None:
        raw = {name: df.filter(F.col("rok") == str(year)) for name, df in raw.items()}

    def write_snapshot(df: DataFrame, path: str) -> None:
        write_csv(df, path, row_bytes=mean_row_bytes(df))

    with VersionedFolder(spark, f"{output_dir}/snapshot").publish() as folder:
        run_concurrently(
            spark,
            (partial(write_snapshot, raw[name], f"{folder}/{name}") for name in raw),
        )

    def read_snapshot(
        name: str, code_column: str, teacher_ids_column: str, long_text_column: str
    ) -> DataFrame:
        path = f"{published_path(folder)}/{name}"
        return read_text_csv(spark, path, columns=raw[name].columns).selectExpr(
            f"'{name}' AS source_table",
            "rok",
            "katedra",
            f"{code_column} AS zkratka",
            "nazev",
            f"{teacher_ids_column} AS teacher_ids",
            f"{long_text_column} AS long_text",
        )

    courses = read_snapshot("courses", "zkratka", GUARANTORS, "prehled_latky")
    return courses.union(
        read_snapshot("timetable", "predmet", EVENT_TEACHERS, "poznamka_rozvrhare")
    )
