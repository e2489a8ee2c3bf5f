"""Persist the catalogue and timetable pulled for each audit request as lossless CSV."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.joins import skew_join
from rosterlens.operators.scopes import ScopedTables
from rosterlens.session import run_concurrently
from rosterlens.sinks.csv_files import write_csv
from rosterlens.sources.csv_files import read_text_csv
from rosterlens.storage.table import StoredTable
from rosterlens.storage.versions import VersionedFolder

_NUMERIC_COLUMNS = ("request_id", "response_id", "record_no")


class SavedScopes:
    """CSV files appended per run, with a ledger table mapping each request to its current run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = VersionedFolder(spark, f"{folder}/pulled_scopes")
        self._ledger = StoredTable(spark, f"{folder}/pulled_requests", ["request_id"])

    def save(self, requests: DataFrame, records: ScopedTables) -> None:
        """Atomically replace the saved records for the given requests."""
        tables = records._asdict()
        columns = {name: df.columns for name, df in tables.items()}
        with self._files.publish(adds=True, columns=columns) as folder:
            writes = (
                partial(write_csv, df, f"{folder}/{name}")
                for name, df in tables.items()
            )
            run_concurrently(self._spark, writes)
        run_col = F.lit(posixpath.basename(folder)).alias("run")
        self._ledger.merge(requests.select("request_id", run_col))
        self._files.show_only(self._runs())

    def read(self) -> ScopedTables:
        """Read the current records for every saved request."""
        runs = self._runs()
        columns = self._files.current_record()["columns"]

        def read_current_records(name: str) -> DataFrame:
            paths = [f"{self._files.path}/{run}/{name}" for run in runs]
            df = read_text_csv(self._spark, paths, columns=columns[name]).withColumns(
                {"run": F.expr("split_part(_metadata.file_path, '/', -3)")}
                | {column: F.col(column).cast("bigint") for column in _NUMERIC_COLUMNS}
            )
            return skew_join(df, self._ledger.read(), ["request_id", "run"]).drop("run")

        return ScopedTables(*map(read_current_records, ScopedTables._fields))

    def _runs(self) -> set[str]:
        referenced_runs = self._ledger.read().agg(F.collect_set("run")).first()[0]
        return {*referenced_runs, self._files.current_record()["folder"]}
