"""Streaming jobs that process raw timetable rows."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_non_empty
from rosterlens.operators.assignments import (
    ASSIGNMENT_KEY,
    ROLE_KEY,
    get_declared_assignments,
    get_event_assignments,
    get_syllabi,
)
from rosterlens.operators.joins import skew_join
from rosterlens.rules import staffing
from rosterlens.rules.audit import AUDITED_EVENT_COLUMNS
from rosterlens.rules.rule import FINDING_KEY
from rosterlens.schema import EVENT_COURSE_KEY, EVENT_TEACHERS, EVENT_TYPE
from rosterlens.session import run_concurrently
from rosterlens.storage.scratch import materialize, materialize_temporarily
from rosterlens.storage.table import StoredTable
from rosterlens.streaming.job import StreamJob

# Order versions by fetch time. The other columns break ties independently of arrival order.
EVENT_VERSION_COLUMNS = (
    "fetched_at",
    *EVENT_COURSE_KEY,
    EVENT_TYPE,
    EVENT_TEACHERS,
    "budova",
    "mistnost",
    "obsazeni",
)


class LatestEvents(StreamJob):
    """Keep the latest version of each event and quarantine rows without an event ID.

    The state store holds the latest versions, so a batch never reads the events table. Both tables
    contain the event ID, ``EVENT_VERSION_COLUMNS`` and any ``extra_columns``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
    ):
        super().__init__(
            spark, folder, ["roak_idno", *EVENT_VERSION_COLUMNS, *extra_columns]
        )
        self.events = StoredTable(spark, f"{folder}/events", ["roak_idno"])
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", self.columns)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        version = F.struct(*self.columns[1:])
        quarantine_key = F.when(~all_non_empty("roak_idno"), version).alias("stray")
        return stream_df.groupBy("roak_idno", quarantine_key).agg(
            F.max(version).alias("version"), F.count("*").alias("copies")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialize_temporarily(self.spark, batch_df) as [changed_df]:
            missing_id_df = changed_df.filter("stray IS NOT NULL").selectExpr(
                "*", "explode(sequence(1, copies))"
            )
            updates_by_table = {
                self.events: changed_df.filter("stray IS NULL"),
                self.quarantine: missing_id_df,
            }
            run_concurrently(
                self.spark,
                (
                    partial(
                        table.merge,
                        df.select("roak_idno", "version.*"),
                        batch_id=batch_id,
                    )
                    for table, df in updates_by_table.items()
                ),
            )

    def result(self) -> DataFrame:
        return self.events.read()


class CatalogueCheck(StreamJob):
    """Validate observed timetable assignments against a catalogue snapshot taken at startup.

    Observed assignments (``seen``) are stored separately from ``findings`` and revalidated on every
    start. Fixing a syllabus therefore retracts its findings, and introducing errors adds new ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str],
        catalogue_df: DataFrame,
    ):
        super().__init__(spark, folder, columns)
        self.catalogue = materialize(catalogue_df)
        self.seen = StoredTable(spark, f"{folder}/seen", ASSIGNMENT_KEY)
        self.findings = StoredTable(spark, f"{folder}/findings", FINDING_KEY)
        if self.seen.exists():
            self.findings.replace(self.found_in(self.seen.read()))

    @abstractmethod
    def found_in(self, observed_df: DataFrame) -> DataFrame:
        """Return the findings for the prepared rows."""

    def withdrawn_by(self, observed_df: DataFrame) -> DataFrame | None:
        """Return the keys of earlier findings that the prepared rows resolve."""
        return None

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream's own session disables AQE, and therefore skew join handling.
        with materialize_temporarily(self.spark, batch_df) as [observed_df]:
            run_concurrently(
                self.spark,
                [
                    partial(self.seen.merge, observed_df, batch_id=batch_id),
                    partial(
                        self.findings.merge,
                        self.found_in(observed_df),
                        self.withdrawn_by(observed_df),
                        batch_id,
                    ),
                ],
            )

    def result(self) -> DataFrame:
        return self.findings.read()


class UndeclaredTeachers(CatalogueCheck):
    """Track teachers missing from the syllabus, with event row counts and first-seen times.

    The state store holds running totals per course, role and teacher, and each batch validates
    only the totals it updates.
    """

    def __init__(self, spark: SparkSession, folder: str, courses: DataFrame):
        super().__init__(
            spark, folder, [*AUDITED_EVENT_COLUMNS, "fetched_at"], get_syllabi(courses)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_event_assignments(stream_df, keep=["fetched_at"])
            .groupBy(*ASSIGNMENT_KEY)
            .agg(
                F.count("*").alias("event_rows"),
                F.min("fetched_at").alias("first_seen"),
            )
        )

    def found_in(self, observed_df: DataFrame) -> DataFrame:
        return (
            staffing.undeclared_teachers(observed_df, self.catalogue)
            .transform(staffing.drop_misfiled, self.catalogue)
            .selectExpr(*FINDING_KEY, "event_rows", "first_seen")
        )


class AbsentTeachers(CatalogueCheck):
    """Track declared teachers who have no events yet in a role that does have events.

    Stateful deduplication emits one row per role with events, marked by a null teacher, and one per
    teacher in that role. The former opens findings and the latter permanently resolves one, so a
    batch never needs to read earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str, courses: DataFrame):
        super().__init__(
            spark,
            folder,
            AUDITED_EVENT_COLUMNS,
            get_declared_assignments(courses).distinct(),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        observed_df = get_event_assignments(stream_df).selectExpr(
            *ROLE_KEY, "explode(array(idno, NULL)) AS idno"
        )
        return observed_df.dropDuplicates()

    def found_in(self, observed_df: DataFrame) -> DataFrame:
        candidates_df = skew_join(
            self.catalogue, observed_df.filter("idno IS NULL").drop("idno"), ROLE_KEY
        )
        return self._as_findings(
            skew_join(candidates_df, observed_df, ASSIGNMENT_KEY, "left_anti")
        )

    def withdrawn_by(self, observed_df: DataFrame) -> DataFrame:
        return self._as_findings(observed_df.filter("idno IS NOT NULL"))

    @staticmethod
    def _as_findings(assignments_df: DataFrame) -> DataFrame:
        rule = staffing.rule_name_for_role(staffing.WITHOUT_EVENTS)
        return assignments_df.withColumn("rule", rule).select(*FINDING_KEY)
