import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rosterlens.llm.queries import web_archive
from rosterlens.llm.warc import (
    archive_pages,
    archive_records,
    extract_header_field,
    read_archive,
)
from rosterlens.llm.warc_files import read_warc_files, write_warc_files
from rosterlens.storage.versions import VersionedFolder
from tests.support import to_multiset, local

DATE = "2025-01-31T12:00:00Z"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages. One URL attempts header injection, and one body mimics a WARC record.
PAGES = [
    *((n, f"http://example.com/{n}", LARGE) for n in range(200)),
    (300, "http://example.com/a\r\nWARC-Type: revisit", SMALL),
    (301, None, SMALL),
    (302, "", None),
    (303, "http://example.com/empty", ""),
    (
        304,
        "http://example.com/ž",
        "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:page:1:>\r\n\r\n\x00",
    ),
    (-5, "http://example.com/long", "long " * 200_000),
    (-5, "http://example.com/long", "long " * 200_000),
    (-7, "http://example.com/long", "long " * 200_000),
    (None, "http://example.com/unnumbered", LARGE),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "1 AS digest", "2 AS size", "3 AS payload", "4 AS header")


def list_payload_files(spark, path):
    return sorted(
        local(VersionedFolder(spark, str(path)).current()).glob("payloads/part-*")
    )


def test_archives_pages_as_response_and_revisit_records(spark, tmp_path):
    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        canonical_id = max(
            n for n, _, other_html in PAGES if other_html == html and n is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    pages(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = web_archive(spark, str(tmp_path), str(tmp_path)).drop("record_bytes")
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(page_id, html) for page_id, _, html in PAGES
    )
    files = list_payload_files(spark, tmp_path / "web_archive")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 5


def test_warc_file_round_trip_preserves_record_bytes(spark, tmp_path):
    archive_pages(pages(spark, PAGES), f"{tmp_path}/first", DATE)
    records_df = read_archive(spark, f"{tmp_path}/first")
    write_warc_files(records_df, f"{tmp_path}/files")
    archive_records(read_warc_files(spark, f"{tmp_path}/files"), f"{tmp_path}/second")
    restored_df = read_archive(spark, f"{tmp_path}/second")
    assert to_multiset(restored_df.select("record")) == to_multiset(
        records_df.select("record")
    )


def test_external_records_preserve_headers_and_share_payload(spark, tmp_path):
    payload = b"\xff\x00\r\n\r\nbinary"
    http_headers = b"HTTP/1.0 200 OK\r\nServer:  odd \r\n\r\n"
    records = [
        b"WARC/1.0\r\nwarc-type:\tresource\r\ncontent-length: 12\r\n\r\n%s\r\n\r\n"
        % payload,
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(http_headers + payload), http_headers + payload),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_records(
        read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/archive"
    )
    restored_df = read_archive(spark, f"{tmp_path}/archive")
    assert to_multiset(
        restored_df.select(
            "record", "payload", extract_header_field("record", "WARC-Type")
        )
    ) == to_multiset(
        [(records[0], payload, "resource"), (records[1], payload, "response")]
    )

    # Write a deliberately truncated file.
    (tmp_path / "cut.warc").write_bytes(records[0][:-6])
    with pytest.raises(PySparkException, match="cut off"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_read_fails_on_payload_digest_mismatch(spark, tmp_path):
    archive_pages(pages(spark, [(1, None, "original")]), str(tmp_path), DATE)
    for file in list_payload_files(spark, tmp_path):
        table = pq.read_table(file)
        # Deliberately corrupt the stored payloads.
        corrupt_payloads = pa.array([b"forged"] * len(table), pa.binary())
        pq.write_table(table.set_column(1, "payload", corrupt_payloads), file)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(PySparkException, match="Damaged or missing payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path), DATE)
    assert read_archive(spark, str(tmp_path)).collect() == []
