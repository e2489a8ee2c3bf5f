"""Creation, validation and deduplication of audit requests, and extraction of their targets."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.columns import all_non_empty, evaluate_once, all_not_null
from rosterlens.functions.dates import academic_year, year_label
from rosterlens.functions.identity import (
    extract_first_user_name,
    decode_sign_in_payload,
)
from rosterlens.functions.numbers import parse_integer
from rosterlens.operators.ordering import get_latest_records
from rosterlens.schema import REPORT_FORMATS, SEARCH_TYPES

# Reports are named by user and format, so a later request overwrites the earlier one's files.
DELIVERY_KEY = ("user_name", "report_format")
REQUEST_ORDER = ("requested_at", "request_id")


def new_request(
    spark: SparkSession,
    search_type: str,
    targets: str | int | Iterable[str | int],
    year: int | None = None,
    file_format: str | None = None,
    wishes: Sequence[str] | None = None,
    request_id: int = 0,
    lang: str | None = None,
) -> DataFrame:
    """Create a request in the submitted-form schema, timestamped with the current time.

    ``targets`` may be a single value or an iterable.
    """
    targets = [targets] if isinstance(targets, str | int) else targets
    return spark.range(1, numPartitions=1).select(
        F.lit(request_id).cast("bigint").alias("request_id"),
        F.lit(datetime.now().isoformat()).cast("timestamp_ntz").alias("requested_at"),
        F.lit(search_type).cast("string").alias("search_type"),
        F.lit([str(target) for target in targets])
        .cast("array<string>")
        .alias("search_target"),
        F.lit(year).cast("int").alias("rok"),
        F.lit(lang).cast("string").alias("lang"),
        F.lit(file_format).cast("string").alias("file_format"),
        F.lit(None if wishes is None else list(wishes))
        .cast("array<string>")
        .alias("wishes"),
    )


def with_default_year(requests: DataFrame) -> DataFrame:
    """Fill a null ``rok`` with the academic year in which the request was made."""
    return requests.withColumn("rok", F.coalesce("rok", academic_year("requested_at")))


def with_user_name(requests: DataFrame) -> DataFrame:
    """Extract ``user_name`` from each submitted form's sign-in payload and drop the payload."""
    decoded = requests.withColumn(
        "user_info", evaluate_once(decode_sign_in_payload("user_info"))
    )
    return decoded.withColumn(
        "user_name", evaluate_once(extract_first_user_name("user_info"))
    ).drop("user_info")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and validate requests, resolving their year and ``report_format``.

    ``problem`` names the first failed validation, or is null if the request is valid.
    """
    validation_error = (
        F.when(
            ~F.col("search_type").isin(*SEARCH_TYPES).eqNullSafe(True), "search_type"
        )
        .when(F.concat_ws("", "search_target") == "", "search_target")
        .when(~F.col("report_format").isin(*REPORT_FORMATS), "file_format")
        .when(~all_non_empty("user_name"), "user")
    )
    return (
        with_default_year(requests.distinct())
        .withColumn("year_label", year_label("rok"))
        .withColumn(
            "report_format", F.expr("coalesce(btrim(lower(file_format), '.'), 'csv')")
        )
        .withColumn("problem", validation_error)
    )


def latest_requests(validated: DataFrame) -> DataFrame:
    """Return the latest valid request for each user and report format."""
    return get_latest_records(
        validated.filter("problem IS NULL"), DELIVERY_KEY, REQUEST_ORDER
    )


def request_targets(
    requests: DataFrame, search_type: str, target_column: str
) -> DataFrame:
    """Explode the search type's request targets into ``target_column``, with the year as text."""
    return with_default_year(
        requests.filter(F.col("search_type") == search_type)
    ).selectExpr(
        "request_id",
        "CAST(rok AS STRING) AS rok",
        f"explode(search_target) AS {target_column}",
    )


def numeric_targets(
    requests: DataFrame, search_type: str, target_column: str
) -> DataFrame:
    """Return the distinct ``request_targets`` as integers, dropping those that fail to parse."""
    targets = request_targets(requests, search_type, target_column)
    return (
        targets.withColumn(target_column, parse_integer(target_column))
        .filter(all_not_null(target_column))
        .distinct()
    )
