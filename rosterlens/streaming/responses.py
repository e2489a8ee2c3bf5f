"""Streaming jobs that process web service responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.operators.ordering import get_latest_records
from rosterlens.rules.audit import (
    AUDITED_COURSE_COLUMNS,
    AUDITED_EVENT_COLUMNS,
    find_problems,
)
from rosterlens.schema import (
    COURSE_SERVICE,
    SERVICE_HEADERS,
    TIMETABLE_SERVICE,
    service_headers,
)
from rosterlens.session import run_concurrently
from rosterlens.sources.responses import (
    PULL_KEY,
    PULL_ORDER,
    RESPONSE_COLUMNS,
    parse_bodies,
    with_verdicts,
)
from rosterlens.storage.scratch import materialize_temporarily
from rosterlens.storage.table import StoredTable
from rosterlens.streaming.job import StreamJob

_DEPARTMENT_YEAR = ["katedra", "rok"]
_AUDITED_COLUMNS_BY_SERVICE = {
    COURSE_SERVICE: AUDITED_COURSE_COLUMNS,
    TIMETABLE_SERVICE: AUDITED_EVENT_COLUMNS,
}


class PullHealth(StreamJob):
    """Count responses and failures per service in tumbling windows over ``fetched_at``.

    A silent failure has status 200 but no usable body. State grows by only a few rows per day.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_duration: str = "6 hours"
    ):
        super().__init__(spark, folder, RESPONSE_COLUMNS)
        self.window = window_duration
        self.counts = StoredTable(
            spark, f"{folder}/window_counts", ["window_start", "service"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_verdicts(stream_df)
            .groupBy(F.window("fetched_at", self.window), "service")
            .agg(
                F.expr("count(*) AS responses"),
                F.expr("count_if(verdict = 'http_error') AS http_errors"),
                F.expr(
                    "count_if(verdict NOT IN ('http_error', 'ok')) AS silent_failures"
                ),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class DepartmentAudits(StreamJob):
    """Re-audit a department-year whenever a newer valid pull arrives for it.

    A table tracks each service's latest pull so it can be paired with the other service's next one.
    Response bodies are stored separately, hashed into ``buckets`` by department and year, so a
    batch reads only the affected buckets. The bucket count must not change for an existing folder.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32):
        super().__init__(spark, folder, RESPONSE_COLUMNS)
        self._bucket = F.pmod(F.hash(*_DEPARTMENT_YEAR), F.lit(buckets)).alias("bucket")
        self._bodies = f"{folder}/bodies"
        self.pulls = StoredTable(spark, f"{folder}/pulls", PULL_KEY)
        self.findings = StoredTable(spark, f"{folder}/findings", _DEPARTMENT_YEAR)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialize_temporarily(
            self.spark, with_verdicts(batch_df).drop("records")
        ) as [classified_df]:
            self._keep(classified_df, batch_id)
        with materialize_temporarily(self.spark, self._due_pulls()) as [pending_df]:
            self._audit(pending_df, batch_id)

    def result(self) -> DataFrame:
        return self.findings.read()

    def _keep(self, classified_df: DataFrame, batch_id: int) -> None:
        rejected_df = classified_df.filter("verdict <> 'ok'")
        valid_df = classified_df.filter(
            (F.col("verdict") == "ok") & F.col("service").isin(*SERVICE_HEADERS)
        )
        latest_df = get_latest_records(
            valid_df.select(*PULL_KEY, *PULL_ORDER), PULL_KEY, PULL_ORDER
        )
        bodies_df = valid_df.select("response_id", "body", self._bucket).hint(
            "rebalance", "bucket"
        )
        run_concurrently(
            self.spark,
            [
                partial(self.quarantine.merge, rejected_df, batch_id=batch_id),
                partial(bodies_df.write.parquet, self._bodies, "append", "bucket"),
                partial(self.pulls.merge_newer, latest_df, PULL_ORDER, batch_id),
            ],
        )

    def _due_pulls(self) -> DataFrame:
        """Return both services' pulls for each changed department-year that has both.

        A replayed batch is not merged again, so its changes are still the table's latest. Its
        bodies are appended again, so they must be deduplicated.
        """
        changed_df = self.pulls.last_change().select(*_DEPARTMENT_YEAR)
        service_count = F.count("*").over(Window.partitionBy(*_DEPARTMENT_YEAR))
        pending_df = (
            self.pulls.read()
            .join(changed_df, _DEPARTMENT_YEAR, "left_semi")
            .withColumn("services", service_count)
            .filter(F.col("services") == len(_AUDITED_COLUMNS_BY_SERVICE))
        )
        affected_buckets = changed_df.agg(F.collect_set(self._bucket)).first()[0]
        reader = self.spark.read.schema("response_id bigint, body string, bucket int")
        bodies_df = reader.parquet(self._bodies).filter(
            F.col("bucket").isin(affected_buckets)
        )
        return pending_df.join(bodies_df.hint("merge"), "response_id").dropDuplicates(
            ["response_id"]
        )

    def _audit(self, pulls_df: DataFrame, batch_id: int) -> None:
        def parse_records(service: str) -> DataFrame:
            fields = [
                name
                for name in _AUDITED_COLUMNS_BY_SERVICE[service]
                if name not in _DEPARTMENT_YEAR
            ]
            bodies_df = pulls_df.filter(F.col("service") == service).selectExpr(
                *_DEPARTMENT_YEAR, "katedra AS department", "body"
            )
            return parse_bodies(
                bodies_df, service_headers(service, fields), rebalance=True
            )

        with materialize_temporarily(
            self.spark, *map(parse_records, _AUDITED_COLUMNS_BY_SERVICE)
        ) as [courses_df, timetable_df]:
            findings_df = find_problems(
                courses_df, timetable_df, scope=["department"]
            ).drop("department")
            self.findings.merge(findings_df, cleared=pulls_df, batch_id=batch_id)
