"""Validates web service responses and parses the valid ones into records."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions import csv_text
from rosterlens.functions.columns import evaluate_once
from rosterlens.operators.frames import require_columns
from rosterlens.operators.ordering import get_latest_records
from rosterlens.schema import REQUIRED_HEADERS, column_name, service_headers
from rosterlens.session import repartition_if_few_files
from rosterlens.storage.scratch import materialize

# The key that identifies a call, and the columns that order its responses by recency.
PULL_KEY = ("service", "katedra", "rok")
PULL_ORDER = ("fetched_at", "response_id")
RESPONSE_COLUMNS = (*PULL_KEY, *PULL_ORDER, "http_status", "body")

# If a body exceeds this many records, they are rebalanced across tasks before field parsing.
LONG_BODY_RECORDS = 50_000


def with_verdicts(responses: DataFrame, required: Column | None = None) -> DataFrame:
    """Validate each ``http_status`` and ``body``, adding a ``verdict`` and a ``records`` count.

    The service also returns error pages and truncated bodies with status 200, so the verdict is one
    of ``http_error``, ``empty``, ``malformed``, ``missing_columns`` and ``ok``. ``required`` is an
    array of header names, ``REQUIRED_HEADERS`` by default. Supports streaming DataFrames.
    """
    required = F.lit(list(REQUIRED_HEADERS)) if required is None else required
    verdict = (
        F.when(F.expr("NOT http_status <=> 200"), "http_error")
        .when(csv_text.is_blank("body"), "empty")
        .when(~csv_text.is_well_formed("body", "_names"), "malformed")
        .when(F.size(F.array_except(required, "_names")) > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        responses.withColumn("_names", csv_text.header_names("body"))
        .withColumn("verdict", verdict)
        .withColumn("records", record_count())
        .drop("_names")
    )


def record_count() -> Column:
    """Return the number of records in ``body`` if ``verdict`` is ``ok``, otherwise null."""
    num_records = F.size(csv_text.split_records("body")) - 1
    return F.when(F.col("verdict") == "ok", num_records).cast("bigint")


def parse_bodies(
    responses: DataFrame, headers: Sequence[str], rebalance: bool = False
) -> DataFrame:
    """Explode each well-formed ``body`` into records with ``record_no`` and a column per header.

    Fields are matched by header name and kept as raw strings; missing fields are null. The header
    line produces a row of nulls with ``record_no`` 0, so responses without records are not dropped.
    """
    passthrough_columns = [name for name in responses.columns if name != "body"]
    records = (
        responses.withColumn("_names", evaluate_once(csv_text.header_names("body")))
        .withColumns(
            {
                "_positions": csv_text.field_positions("_names", headers),
                "_width": F.size("_names"),
            }
        )
        .select(
            *passthrough_columns,
            "_positions",
            "_width",
            F.posexplode(csv_text.split_records("body")).alias("record_no", "_record"),
        )
    )
    values = F.when(
        F.col("record_no") > 0, csv_text.field_values("_fields", "_positions")
    )
    return (
        (records.hint("rebalance") if rebalance else records)
        .withColumn("_fields", csv_text.split_fields("_record", "_width"))
        .withColumn("_values", evaluate_once(values))
        .selectExpr(
            *passthrough_columns,
            "bigint(record_no) AS record_no",
            *(
                f"_values[{i}] AS {column_name(header)}"
                for i, header in enumerate(headers)
            ),
        )
    )


class ValidatedResponses:
    """Stored responses, validated once. Selecting responses does not shuffle their bodies."""

    def __init__(self, responses: DataFrame):
        require_columns(responses, RESPONSE_COLUMNS, "responses")
        self._bodies = responses.filter("http_status = 200").select(
            "service", "response_id", "body"
        )
        self._verdicts = materialize(
            with_verdicts(repartition_if_few_files(responses)).withColumn(
                "body", F.expr("IF(verdict = 'ok', NULL, body)")
            )
        )

    def verdicts(self) -> DataFrame:
        """Return all responses without their bodies, adding an ``is_current`` flag."""
        current = self.current().selectExpr("response_id", "true AS is_current")
        return (
            self._verdicts.drop("body")
            .join(current, "response_id", "left")
            .fillna({"is_current": False})
        )

    def rejected(self) -> DataFrame:
        """Return the invalid responses with their body and verdict."""
        return self._verdicts.filter("verdict <> 'ok'").drop("records")

    def usable(self, service: str | None = None) -> DataFrame:
        """Return the key and ordering columns of valid responses, optionally for one service."""
        valid_df = self._verdicts.filter("verdict = 'ok'").selectExpr(
            *PULL_KEY, *PULL_ORDER
        )
        return valid_df.filter(F.col("service") == service) if service else valid_df

    def current(self, service: str | None = None) -> DataFrame:
        """Return the latest ``usable`` response for each service, department and year."""
        return get_latest_records(self.usable(service), PULL_KEY, PULL_ORDER)

    def parse(
        self, service: str, selected_df: DataFrame, headers: Sequence[str]
    ) -> DataFrame:
        """Run ``parse_bodies`` on a service's valid responses whose IDs are in ``selected_df``."""
        bodies = self._bodies.filter(F.col("service") == service).drop("service")
        responses = repartition_if_few_files(bodies).join(selected_df, "response_id")
        return parse_bodies(responses, headers, rebalance=self._has_long_bodies)

    def current_records(
        self, service: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse a service's ``current`` responses into records, optionally limiting the columns."""
        headers = service_headers(service, columns)
        current_df = self.current(service).select(*PULL_ORDER)
        return self.parse(service, current_df, headers).filter("record_no > 0")

    @cached_property
    def _has_long_bodies(self) -> bool:
        return not self._verdicts.filter(F.col("records") > LONG_BODY_RECORDS).isEmpty()
