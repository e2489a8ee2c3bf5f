"""Fetch data from the university's web service, distributing requests across executors.

Requests are a DataFrame of ``(service, target, rok)``: the endpoint, the entity to query (such as
a department or teacher), and the year. The ``lang`` and ``user_name`` columns are optional. A
transport appends the response columns.
"""

import base64
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.columns import choose, all_not_null, sql_string_array
from rosterlens.operators.frames import union_all
from rosterlens.operators.joins import skew_join
from rosterlens.operators.ordering import get_latest_records
from rosterlens.schema import column_name
from rosterlens.session import register_pickle_by_value, repartition_if_few_files
from rosterlens.sources.endpoints import DEFAULT_LANG, ENDPOINTS
from rosterlens.sources.responses import (
    PULL_KEY,
    PULL_ORDER,
    parse_bodies,
    record_count,
    with_verdicts,
)
from rosterlens.storage.scratch import TEXT_COMPRESSION, materialize

_SUBJECT = ("service", "target", "rok", "lang")
REQUEST = (*_SUBJECT, "user_name")
MAX_CONCURRENT_REQUESTS = 8

# Skew threshold: a single task processes a response if body size * claim count is within this limit.
ONE_TASK_CLAIMED_BYTES = 4 << 20

# Appends response_id, fetched_at, http_status and body to requests, sending one request at a time
# per partition. The ID, status and body are null when there is no response.
# A transport that validates its responses also appends verdict and records. It then only needs to
# include the body on one of the requests that share a response_id.
Transport = Callable[[DataFrame], DataFrame]


class StoredResponseTransport:
    """Transport that replays the latest stored response for each request, even if it is invalid."""

    def __init__(self, responses: DataFrame):
        self._responses = responses

    def __call__(self, requests: DataFrame) -> DataFrame:
        latest = get_latest_records(
            self._responses.select(*PULL_KEY, *PULL_ORDER), PULL_KEY, PULL_ORDER
        )
        responses = self._responses.join(latest, "response_id", "left_semi").selectExpr(
            "service", "katedra AS target", "rok", *PULL_ORDER, "http_status", "body"
        )
        # Force a sort-merge join: Spark underestimates long strings and could broadcast the bodies.
        return requests.join(
            responses.hint("merge"), ["service", "target", "rok"], "left"
        )


class RecordedResponseTransport:
    """Transport that replays the latest valid response in ``service_answers`` for each request.

    A request fails if all of its responses are invalid. A request with no recorded response gets
    an empty result, matching the service's behavior for an unknown subject. Each response is
    validated once and its body is returned once, regardless of how many users request it.
    """

    def __init__(self, recorded_responses: DataFrame):
        self._answers = recorded_responses.withColumnsRenamed(
            {"endpoint": "service", "subject": "target", "answer_id": "response_id"}
        )

    def __call__(self, requests: DataFrame) -> DataFrame:
        subject_key = F.struct(*_SUBJECT).alias("subject")
        matched = self._answers.select("*", subject_key).join(
            requests.select(subject_key), "subject", "left_semi"
        )
        validated = with_verdicts(
            repartition_if_few_files(matched), _required_headers()
        ).selectExpr(
            "subject",
            "verdict = 'ok' AS usable",
            *PULL_ORDER,
            "http_status",
            "body",
            "verdict",
        )
        latest = get_latest_records(validated, ["subject"], ["usable", *PULL_ORDER])
        latest = latest.withColumn("records", record_count())
        is_first = (
            F.row_number().over(Window.partitionBy("subject").orderBy("subject")) == 1
        )
        empty_response = {
            "http_status": F.lit(200),
            "body": F.array_join(_required_headers(), ";"),
            "verdict": F.lit("ok"),
            "records": F.lit(0),
        }
        columns_with_defaults = {
            name: F.when(F.isnull("response_id"), default).otherwise(F.col(name))
            for name, default in empty_response.items()
        }
        return (
            requests.select("*", subject_key)
            .withColumn("is_first", is_first)
            .join(latest.hint("merge"), "subject", "left")
            .withColumn("body", F.when(F.col("is_first"), F.col("body")))
            .withColumns(columns_with_defaults)
            .drop("subject", "usable", "is_first")
        )


@dataclass(frozen=True)
class HttpTransport:
    """Transport that sends GET requests from the executors.

    ``cookies``, ``basic_auth`` and extra query ``parameters`` carry the caller's credentials.
    ``user_parameter`` names the query parameter for the user, and ``lang`` is the default language.
    ``universities`` maps each university to its base URL for university-wide list endpoints.
    Server errors, rate limiting and connection failures are retried with exponential backoff.
    """

    base_url: str
    lang: str = DEFAULT_LANG
    user_parameter: str = "user"
    universities: Mapping[str, str] = field(default_factory=dict)
    cookies: Mapping[str, str] = field(default_factory=dict, repr=False)
    basic_auth: tuple[str, str] | None = field(default=None, repr=False)
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    attempts: int = 3
    pause_seconds: float = 1.0
    timeout_seconds: float = 300.0
    open_url: Callable = urllib.request.urlopen

    def __call__(self, requests: DataFrame) -> DataFrame:
        register_pickle_by_value()
        request_schema = ", ".join(f"{name} string" for name in REQUEST)
        responses = (
            requests.select(*REQUEST)
            .mapInArrow(self._answer, f"{request_schema}, http_status int, body string")
            .withColumn("fetched_at", F.localtimestamp())
        )
        response_id = F.xxhash64(*REQUEST, F.lit(time.time_ns()))
        return responses.withColumn(
            "response_id", F.when(F.isnotnull("http_status"), response_id)
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, request_row in enumerate(batch.to_pylist()):
                status, body = self._get(self._request(**request_row))
                yield (
                    batch.slice(index, 1)
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

    def _request(
        self,
        service: str,
        target: str,
        rok: str | None,
        lang: str | None,
        user_name: str | None,
    ) -> urllib.request.Request:
        endpoint = ENDPOINTS[service]
        user_params = {self.user_parameter: user_name} if user_name else {}
        params = {
            **endpoint.query(target, rok, lang or self.lang),
            **self.parameters,
            **user_params,
        }
        query = urllib.parse.urlencode(params)
        base_url = (
            self.base_url
            if endpoint.target
            else self.universities.get(target, self.base_url)
        )
        request = urllib.request.Request(
            f"{base_url.rstrip('/')}{endpoint.path}?{query}"
        )
        # Use unredirected headers so that a redirect cannot leak credentials to another host.
        if self.cookies:
            cookies = "; ".join(
                f"{name}={value}" for name, value in self.cookies.items()
            )
            request.add_unredirected_header("Cookie", cookies)
        if self.basic_auth:
            token = base64.b64encode(":".join(self.basic_auth).encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        return request

    def _get(self, request: urllib.request.Request) -> tuple[int | None, str | None]:
        status = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                with self.open_url(request, timeout=self.timeout_seconds) as response:
                    status = response.status
                    return status, response.read().decode()
            except urllib.error.HTTPError as error:
                status = error.code
                if status < 500 and status != http.client.TOO_MANY_REQUESTS:
                    break
            except (OSError, http.client.HTTPException, UnicodeDecodeError):
                continue
        return status, None


class PullFailedError(RuntimeError):
    """Raised when a request has no valid response."""


class Pull:
    """Responses to a set of requests, materialized so that reuse does not call the service again.

    Requests are split into ``max_concurrent`` partitions to limit concurrency. A failed request
    does not abort the others. Setting ``count_records=False`` omits the ``records`` count from
    ``outcomes``, which saves a pass over every response body.
    """

    def __init__(
        self,
        requests: DataFrame,
        transport: Transport,
        max_concurrent: int = MAX_CONCURRENT_REQUESTS,
        count_records: bool = True,
    ):
        distinct_requests = (
            requests.select(_request_key(requests)).select("call.*").distinct()
        )
        responses = transport(distinct_requests.repartition(max_concurrent))
        if "verdict" not in responses.columns:
            responses = with_verdicts(responses, _required_headers())
        if not count_records:
            responses = responses.drop("records")
        self._answers = materialize(
            responses.withColumn("bytes", F.octet_length("body")),
            compression=TEXT_COMPRESSION,
        )

    def outcomes(self) -> DataFrame:
        """Return each request's outcome (``ok``, ``failed`` or ``no_answer``) and the reason."""
        outcome_expr = """CASE WHEN verdict = 'ok' THEN 'ok'
                          WHEN response_id IS NULL THEN 'no_answer' ELSE 'failed' END AS outcome"""
        return self._answers.drop("body", "bytes").selectExpr("*", outcome_expr)

    def answered(self, requests: DataFrame) -> DataFrame:
        """Join ``response_id``, ``http_status`` and ``verdict`` onto requests from this pull."""
        responses = self._answers.select(
            _request_key(self._answers), "response_id", "http_status", "verdict"
        )
        return skew_join(
            requests.select("*", _request_key(requests)), responses, ["call"]
        ).drop("call")

    def failures(self) -> DataFrame:
        """Return the requests with no valid response, ready to be retried."""
        return self.outcomes().filter("outcome <> 'ok'").drop("records")

    def require_complete(self) -> "Pull":
        """Raise if any request failed, since partial data produces false findings."""
        raise_first_failure(self.failures())
        return self

    def records(
        self, service: str, *other_services: str, columns: Collection[str] = ()
    ) -> DataFrame:
        """Parse the services' valid responses into string columns, with the request's ``target``.

        Pass ``columns`` to parse only those columns.
        """
        bodies = self._usable(service, *other_services).select(
            "target", "response_id", "body"
        )
        return _parse_records(
            _deduplicate_responses(bodies, service), service, columns, rebalance=True
        )

    def claimed_records(
        self,
        claims: DataFrame,
        code: str,
        service: str,
        *other_services: str,
        columns: Collection[str] = (),
    ) -> DataFrame:
        """Return the records matching each of the distinct ``claims``, with its ``request_id``.

        A claim matches the records of its ``response_id`` whose ``code`` column equals ``wanted``,
        or all of them if ``wanted`` is null. Claims are joined to responses before parsing to avoid
        shuffling the records. Only records from skewed responses (large bodies or many claims) are
        redistributed across tasks.
        """
        join_keys = ["response_id"]
        valid_responses = self._usable(service, *other_services)
        bodies = valid_responses.select(*join_keys, "body")
        skewed_ids = materialize(
            claims.groupBy(*join_keys)
            .count()
            .join(
                valid_responses.groupBy(*join_keys).agg(F.max("bytes").alias("bytes")),
                join_keys,
            )
            .filter(F.col("count") * F.col("bytes") > ONE_TASK_CLAIMED_BYTES)
            .select(*join_keys)
        )
        grouped_claims = (
            claims.filter(all_not_null(*join_keys))
            .join(skewed_ids, join_keys, "left_anti")
            .groupBy(*join_keys)
            .agg(F.collect_list(F.struct("request_id", "wanted")).alias("claims"))
        )
        # Force a shuffle hash join: Spark underestimates long strings and could broadcast the bodies.
        unskewed_bodies = _deduplicate_responses(bodies, service).join(
            grouped_claims.hint("shuffle_hash"), join_keys
        )
        matching_claims = (
            f"filter(claims, claim -> claim.wanted IS NULL OR claim.wanted = {code})"
        )
        unskewed_matches = _parse_records(
            unskewed_bodies, service, columns, rebalance=False
        ).selectExpr(
            f"explode({matching_claims}.request_id) AS request_id", "* EXCEPT (claims)"
        )
        if skewed_ids.isEmpty():
            return unskewed_matches

        skewed_bodies = _deduplicate_responses(
            bodies.join(skewed_ids, join_keys, "left_semi"), service
        )
        skewed_records = materialize(
            _parse_records(skewed_bodies, service, columns, rebalance=True)
        )
        claims = claims.join(skewed_ids, join_keys, "left_semi").withColumnRenamed(
            "wanted", code
        )
        wildcard_matches = skew_join(
            claims.filter(~all_not_null(code)).drop(code), skewed_records, join_keys
        )
        return union_all(
            [
                unskewed_matches,
                wildcard_matches,
                skew_join(claims, skewed_records, [*join_keys, code]),
            ]
        )

    def _usable(self, *services: str) -> DataFrame:
        responses = self._answers.filter(F.col("service").isin(*services))
        return responses.filter("verdict = 'ok' AND bytes IS NOT NULL")


def _deduplicate_responses(bodies: DataFrame, service: str) -> DataFrame:
    """Deduplicate by ``response_id`` for per-user endpoints, where users may share a response."""
    return (
        bodies.dropDuplicates(["response_id"])
        if ENDPOINTS[service].personal
        else bodies
    )


def _parse_records(
    bodies: DataFrame, service: str, columns: Collection[str], rebalance: bool
) -> DataFrame:
    all_headers = ENDPOINTS[service].headers
    headers = [
        header
        for header in all_headers
        if not columns or column_name(header) in columns
    ]
    return parse_bodies(bodies, headers, rebalance).filter("record_no > 0")


def raise_first_failure(failures: DataFrame) -> None:
    """Raise ``PullFailedError`` for the first failed request, if any."""
    if (failure := failures.first()) is not None:
        raise PullFailedError(f"No usable answer to {failure.asDict()}")


def _required_headers() -> Column:
    return choose(
        "service",
        {
            name: sql_string_array(endpoint.required)
            for name, endpoint in ENDPOINTS.items()
        },
    )


def _request_key(requests: DataFrame) -> Column:
    """Build a struct of the ``REQUEST`` columns, nulling those the endpoint does not support."""

    def null_if_unsupported(name: str, flag: str) -> Column:
        services = [
            service
            for service, endpoint in ENDPOINTS.items()
            if getattr(endpoint, flag)
        ]
        value = F.col(name) if name in requests.columns else F.lit(None)
        return F.when(F.col("service").isin(services), value.cast("string")).alias(name)

    flags_by_column = {"rok": "yearly", "lang": "yearly", "user_name": "personal"}
    return F.struct(
        "service",
        "target",
        *map(null_if_unsupported, flags_by_column, flags_by_column.values()),
    ).alias("call")
