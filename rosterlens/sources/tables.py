"""Raw input tables for the jobs."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in the data directory."""
    return f"{data_dir}/{name}.parquet"


class Tables:
    """Raw tables by name, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = load_table

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> "Tables":
        """Read each table from the file or directory ``<name>.parquet`` in ``data_dir``."""
        return cls(lambda name: spark.read.parquet(table_path(data_dir, name)))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Tables":
        """Wrap DataFrames from other sources, such as CSV files or the web service."""
        return cls(tables.__getitem__)

    @cached_property
    def courses(self) -> DataFrame:
        """Catalogue records. A course may have multiple records."""
        return self._open("courses")

    @cached_property
    def timetable(self) -> DataFrame:
        """Raw timetable events. An event may have duplicates or multiple versions."""
        return self._open("timetable")

    @cached_property
    def teachers(self) -> DataFrame:
        """Teacher lookup table, with one display name per teacher ID."""
        return self._open("teachers")

    @cached_property
    def workplaces(self) -> DataFrame:
        """Faculties, departments and other units, each with a reference to its parent."""
        return self._open("workplaces")

    @cached_property
    def programmes(self) -> DataFrame:
        """Study programmes."""
        return self._open("programmes")

    @cached_property
    def branches(self) -> DataFrame:
        """The branches of each programme."""
        return self._open("branches")

    @cached_property
    def branch_courses(self) -> DataFrame:
        """The catalogue records in each branch's study plan, with their category."""
        return self._open("branch_courses")

    @cached_property
    def teacher_courses(self) -> DataFrame:
        """Each teacher's courses, as reported by the web service."""
        return self._open("teacher_courses")

    @cached_property
    def audit_requests(self) -> DataFrame:
        """Submitted audit forms."""
        return self._open("audit_requests")

    @cached_property
    def responses(self) -> DataFrame:
        """Web service responses that have not been ingested yet."""
        return self._open("responses")

    @cached_property
    def workbooks(self) -> DataFrame:
        """Archived XLSX exports, one per row."""
        return self._open("workbooks")

    @cached_property
    def service_answers(self) -> DataFrame:
        """Recorded responses from all endpoints, for replay in place of the live web service."""
        return self._open("service_answers")
