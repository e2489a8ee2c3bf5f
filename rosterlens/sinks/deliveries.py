"""Deliver each user's reports and track which requests have been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.text import sanitize_user_name
from rosterlens.functions.windows1250 import is_encodable
from rosterlens.operators.joins import skew_join
from rosterlens.operators.ordering import filter_newer_records
from rosterlens.operators.requests import DELIVERY_KEY, REQUEST_ORDER
from rosterlens.rules.audit import RULES, Reports
from rosterlens.sinks.named_files import UTF8_CSV, WINDOWS_CSV, write_files
from rosterlens.sinks.reports import REPORT_HEADERS, report_lines, report_stem
from rosterlens.storage.scratch import TEXT_COMPRESSION, materialize
from rosterlens.storage.table import StoredTable
from rosterlens.storage.versions import VersionedFolder, published_path

REPORT_KEY = ["request_id", "rule"]


class Deliveries:
    """Manages report files and a ledger of the current reports for each user and format.

    The ledger is updated only after all files of a run are written. If a run is interrupted, its
    requests stay pending and the next run retries them; completed requests are not reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = StoredTable(spark, f"{folder}/deliveries", DELIVERY_KEY)
        self._files = VersionedFolder(spark, f"{folder}/user_reports")

    def current(self) -> DataFrame:
        """Return ``file_name``, ``report_rows``, ``shown`` and ``paths`` per delivery and rule."""
        return self._ledger.read()

    def serve(
        self, requests: DataFrame, audit_fn: Callable[[DataFrame], Reports]
    ) -> None:
        """Writes the ``audit``'s reports for the ``latest_requests`` newer than the user's own."""
        ledger_exists = self._ledger.exists()
        if ledger_exists:
            requests = filter_newer_records(
                requests, self.current(), DELIVERY_KEY, REQUEST_ORDER
            )
        requests = materialize(requests)
        if ledger_exists and requests.isEmpty():
            return

        pending_reports = expand_requested_reports(requests)
        files = pending_reports.selectExpr(
            *REPORT_KEY, "file", "report_format AS extension"
        )
        lines = report_lines(audit_fn(requests), "request_id")
        lines = _quarantine_unencodable(skew_join(lines, files, REPORT_KEY))
        lines = materialize(lines, compression=TEXT_COMPRESSION)
        with self._files.publish(adds=True) as folder:
            required_files = files.withColumn("layout", F.col("rule"))
            written_files = write_files(lines, folder, REPORT_HEADERS, required_files)

        path = F.replace("path", F.lit(folder), F.lit(published_path(folder)))
        delivered = written_files.groupBy(*REPORT_KEY).agg(
            F.sum("rows").alias("report_rows"),
            F.sort_array(F.collect_list(path)).alias("paths"),
        )
        self._ledger.merge(pending_reports.drop("file").join(delivered, REPORT_KEY))
        if ledger_exists:
            # Collect the folder names of the runs that still have a current report.
            active_runs = self.current().selectExpr(
                "collect_set(split_part(paths[0], '/', -3))"
            )
            self._files.show_only(active_runs.first()[0])


def expand_requested_reports(requests: DataFrame) -> DataFrame:
    """Return one row per request and rule. All rules run; ``wishes`` only determines ``shown``."""
    stem = report_stem()
    return requests.withColumn("rule", F.explode(F.lit(list(RULES)))).select(
        *DELIVERY_KEY,
        *REQUEST_ORDER,
        "rule",
        F.format_string("%s_%s.%s", stem, "user_name", "report_format").alias(
            "file_name"
        ),
        F.format_string(
            "%s/%s_%s", "request_id", stem, sanitize_user_name("user_name")
        ).alias("file"),
        F.expr("wishes IS NULL OR array_contains(wishes, rule) IS TRUE").alias("shown"),
    )


def _quarantine_unencodable(lines: DataFrame) -> DataFrame:
    """Route CSV lines that windows-1250 cannot encode to a UTF-8 file next to their report."""
    is_unencodable = (F.col("extension") == WINDOWS_CSV) & ~is_encodable("record")
    return lines.withColumns(
        {
            "file": F.concat_ws(".", "file", F.when(is_unencodable, "quarantine")),
            "extension": F.when(is_unencodable, UTF8_CSV).otherwise(F.col("extension")),
        }
    )
