"""A content-addressed web archive that stores deduplicated payloads apart from verbatim headers.

A record consists of its ``header`` (all bytes before the payload, including HTTP headers), its
payload and two CRLFs. A published archive contains two tables:

* ``headers``: ``header``, the SHA-256 ``digest`` of the payload that the record references, and
  ``has_payload``, which is false for revisit records.
* ``payloads``: ``digest`` and ``payload``, bucketed by digest. Payloads are shuffled once, on
  write; reads shuffle only the headers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.columns import ColumnOrName, as_column, sql_literal
from rosterlens.operators.joins import find_hot_keys, salted_join
from rosterlens.session import run_concurrently, shuffle_partitions
from rosterlens.storage.scratch import materialize
from rosterlens.storage.versions import VersionedFolder

RECORD_END = b"\r\n\r\n"

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_BUCKETS = 100_000


def archive_records(records: DataFrame, path: str) -> None:
    """Publish ``(header, payload)`` rows, such as the output of ``read_warc_files``, as an archive.

    Nulls are treated as empty bytes, and duplicate records are preserved.
    """
    header, payload = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("header", "payload")
    )
    headers = records.select(header, _digest(payload), F.lit(True).alias("has_payload"))
    _publish(headers, records.select(payload), path)


def archive_pages(
    pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 1000
) -> None:
    """Publish an archive with one WARC 1.1 record per ``(page_id, url, html)`` row.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, the one with the highest id becomes the response record and the
    rest become revisit records. Null ids sort lowest, and duplicates of the response row are also
    responses. URL characters that would break the header are percent-encoded, and a missing URL
    defaults to ``about:blank``. ``date`` is the capture time of all records, such as
    ``2025-01-31T12:00:00Z``.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    captures = materialize(
        pages.select(
            F.col("page_id").cast("bigint"),
            _sanitize_uri(F.col("url").cast("string")).alias("uri"),
            _digest(payload),
            F.length(payload).alias("size"),
        )
    )
    responses = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "uri")).alias("response"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = F.expr("response IS NOT NULL AND NOT page_id <=> response.page_id")
    headers = salted_join(
        captures, responses, ["digest"], ["page_id", "uri"], "left"
    ).select(
        _build_page_header(is_revisit, date).alias("header"),
        "digest",
        (~is_revisit).alias("has_payload"),
    )
    _publish(headers, pages.select(payload.alias("payload")), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct all records in an archive as ``(header, digest, payload, record)``.

    ``record`` holds the original bytes. ``payload`` is the full payload, even for revisit records.
    Each payload is verified against its digest, and the read fails if one is corrupt or missing.
    """
    published = VersionedFolder(spark, path)
    folder = published.current()
    n_buckets = published.current_record()["buckets"]
    headers = spark.read.parquet(f"{folder}/headers")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} (digest STRING, payload BINARY) USING parquet "
            f"CLUSTERED BY (digest) INTO {n_buckets} BUCKETS LOCATION {sql_literal(f'{folder}/payloads')}"
        )
        payloads = spark.table(table_name)

    # Digests shared by many records would skew the bucketed join, so use a salted join for them.
    hot_keys = F.broadcast(find_hot_keys(headers, ["digest"]).select("digest"))
    bucketed_records = headers.join(hot_keys, "digest", "left_anti").join(
        payloads.hint("merge"), "digest", "left"
    )
    hot_headers, hot_payloads = (
        df.join(hot_keys, "digest") for df in (headers, payloads)
    )
    hot_records = salted_join(hot_headers, hot_payloads, ["digest"], ["header"], "left")

    integrity_error = F.raise_error(
        F.concat(F.lit("Damaged or missing payload "), "digest")
    )
    payload = F.when(
        F.sha2("payload", 256) == F.col("digest"), F.col("payload")
    ).otherwise(integrity_error)
    body = F.when(F.col("has_payload"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat("header", body, F.lit(RECORD_END))
    return (
        bucketed_records.unionByName(hot_records)
        .withColumn("payload", payload)
        .select("header", "digest", "payload", record.alias("record"))
    )


def extract_header_field(header: ColumnOrName, name: str) -> Column:
    """Return the value of a WARC field from a header or full record, or null if it is absent."""
    fields = F.substring_index(as_column(header).cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(fields, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def parse_page_id(record_id: Column) -> Column:
    """Return the page id from a record id generated by ``archive_pages``, or null for other ids."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def _publish(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    spark = headers.sparkSession
    # Match the deduplication shuffle's partition count so that each bucket is a single file.
    n_buckets = min(shuffle_partitions(spark), _MAX_BUCKETS)
    unique_payloads = payloads.select(
        _digest(F.col("payload")), "payload"
    ).dropDuplicates(["digest"])
    archive = VersionedFolder(spark, path)
    with archive.publish(buckets=n_buckets) as folder, _temporary_table_name(
        spark
    ) as table_name:
        writer = unique_payloads.write.format("parquet").bucketBy(n_buckets, "digest")
        run_concurrently(
            spark,
            [
                lambda: writer.saveAsTable(
                    table_name, path=f"{folder}/payloads", compression="zstd"
                ),
                lambda: headers.write.parquet(f"{folder}/headers", compression="zstd"),
            ],
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"warc_payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _digest(payload: Column) -> Column:
    return F.sha2(payload, 256).alias("digest")


def _sanitize_uri(url: Column) -> Column:
    for character in " \t\r\n<>":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _build_page_header(is_revisit: Column, date: str) -> Column:
    def format_record_id(page_id_col: str) -> Column:
        return F.format_string(
            "<urn:page:%s:%s>", page_id_col, F.substring("digest", 1, 16)
        )

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        field_lines = (
            F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
        )
        return F.concat_ws("\r\n", F.lit(start_line), *field_lines, F.lit("\r\n"))

    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    warc_header = format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": format_record_id("page_id"),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, format_record_id("response.page_id")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("response.uri")),
            "WARC-Refers-To-Date": F.when(is_revisit, date),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("size")),
        },
    )
    return F.concat(warc_header, http_header).cast("binary")
