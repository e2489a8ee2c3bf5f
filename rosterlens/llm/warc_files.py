"""Import and export standard WARC files for the content-addressed archive."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlens.llm.batches import SLICE_BYTES
from rosterlens.llm.warc import RECORD_END
from rosterlens.session import register_pickle_by_value

_RECORD_SCHEMA = pa.schema({"header": pa.binary(), "payload": pa.binary()})
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_GZIP_MAGIC = b"\x1f\x8b"


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or gzipped WARC files into one ``(header, payload)`` row per record.

    Each file is parsed by a single task. The read fails if a file is truncated or not valid WARC.
    """
    register_pickle_by_value()
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new folder, as one uncompressed WARC file per task."""
    # The text writer outputs string bytes verbatim and appends the line separator to each row.
    content = (
        f"CAST(substring(record, 1, length(record) - {len(RECORD_END)}) AS STRING)"
    )
    records.selectExpr(content).write.text(path, lineSep=RECORD_END.decode())


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            content = content.as_py()
            raw_stream = io.BytesIO(content)
            stream = (
                gzip.open(raw_stream) if content.startswith(_GZIP_MAGIC) else raw_stream
            )
            for header, payload in _parse_records(stream, path.as_py()):
                rows.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while warc_header := stream.readline():
        while warc_header.startswith(b"WARC/") and not warc_header.endswith(RECORD_END):
            warc_header += stream.readline() or RECORD_END
        length_match = _CONTENT_LENGTH.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"{path} is cut off or is not a WARC file")
        http_header, separator, payload = block.partition(RECORD_END)
        yield (
            (warc_header + http_header + separator, payload)
            if _HTTP_CONTENT_TYPE.search(warc_header)
            else (warc_header, block)
        )
