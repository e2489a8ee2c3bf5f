"""Publishes audit reports as CSV or XLSX, and verifies them by reading them back."""

import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import map_values
from rosterlens.functions.text import to_unique_file_label
from rosterlens.operators.frames import flatten_arrays
from rosterlens.rules.audit import RULES, Reports
from rosterlens.rules.rule import Rule
from rosterlens.schema import REPORT_FORMATS
from rosterlens.session import run_concurrently
from rosterlens.sinks.csv_files import write_windows_csv
from rosterlens.sinks.lines import record_sql
from rosterlens.sinks.named_files import XLSX, write_files, write_workbooks
from rosterlens.sinks.xlsx import MAX_SHEET_ROWS
from rosterlens.sources.csv_files import count_csv_rows
from rosterlens.sources.workbooks import count_sheet_rows
from rosterlens.storage.scratch import checkpoint, materialize
from rosterlens.storage.versions import VersionedFolder, published_path

REPORT_HEADERS = {name: rule.columns for name, rule in RULES.items()}


def write_report(
    df: DataFrame, path: str, file_format: str, sorted_by: str | None = None
) -> str:
    """Publish a DataFrame as a report in ``<path>.csv`` or ``<path>.xlsx`` and return its folder.

    ``file_format`` ignores case and leading or trailing dots. Array columns are joined into strings.
    """
    extension = file_format.lower().strip(".")
    if extension not in REPORT_FORMATS:
        raise ValueError(
            f"Cannot write {file_format!r}; choose one of {REPORT_FORMATS}"
        )
    path = path.removesuffix(f".{extension}")
    name = posixpath.basename(path)
    flat_df = checkpoint(flatten_arrays(df))
    with VersionedFolder(df.sparkSession, f"{path}.{extension}").publish() as folder:
        if extension == XLSX:
            write_workbooks(flat_df, folder, name, sorted_by)
        else:
            write_windows_csv(
                flat_df, f"{folder}/{name}", f"{folder}/quarantine/{name}", sorted_by
            )
    return published_path(folder)


def report_stem() -> Column:
    """Map each row's ``rule`` to the file stem of its report."""
    return map_values("rule", {name: rule.stem for name, rule in RULES.items()})


def report_lines(reports: Reports, *columns: str) -> DataFrame:
    """Union all reports into lines for ``write_files``. Callers add ``file`` and ``extension``."""
    return reports.united(
        *columns,
        sort_key=lambda rule: rule.sorted_by or "''",
        record=lambda rule: record_sql(rule.sources()),
    ).withColumn("layout", F.col("rule"))


def write_csv_reports(reports: Reports, folder: str) -> DataFrame:
    """Write a windows-1250 CSV folder per rule and return written and quarantined row counts."""

    def write_rule_report(rule: Rule) -> None:
        path = f"{folder}/{rule.stem}"
        quarantine_path = f"{folder}/quarantine/{rule.stem}"
        write_windows_csv(
            materialized[rule.name], path, quarantine_path, rule.sorted_by
        )

    materialized = reports.materialized()
    run_concurrently(
        materialized.spark,
        (partial(write_rule_report, RULES[name]) for name in materialized),
    )

    is_quarantined = "split_part(path, '/', -3) = 'quarantine'"
    rule = map_values("report", {rule.stem: name for name, rule in RULES.items()})
    return checkpoint(
        count_csv_rows(materialized.spark, folder, ";")
        .groupBy(F.expr("split_part(path, '/', -2) AS report"))
        .agg(
            F.expr(f"sum(IF({is_quarantined}, 0, rows)) AS rows_written"),
            F.expr(f"sum(IF({is_quarantined}, rows, 0)) AS rows_quarantined"),
        )
        .select(rule.alias("rule"), "*")
    )


def write_department_workbooks(
    reports: Reports, folder: str, max_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Write ``<stem>/<department>.xlsx`` and return each group's row and workbook counts.

    The returned ``path`` is that of the group's first workbook, relative to ``folder``.
    """
    file = F.concat_ws("/", report_stem(), to_unique_file_label("katedra"))
    lines = report_lines(reports, "katedra").withColumns(
        {"file": file, "extension": F.lit(XLSX)}
    )
    return checkpoint(
        write_files(materialize(lines), folder, REPORT_HEADERS, max_rows=max_rows)
        .withColumn("found", count_sheet_rows("path"))
        .groupBy("rule", "katedra", "file")
        .agg(F.sum("found").alias("rows_written"), F.count("*").alias("workbooks"))
        .withColumn("path", F.concat("file", F.lit(f".{XLSX}")))
        .drop("file")
    )
