"""Writes rows into files whose names come from the data, such as a workbook per department.

Spark's built-in writers choose their file names and cannot write XLSX. Here Spark shuffles, sorts
and formats the rows by file, and each task streams the formatted text to storage batch by batch.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rosterlens.functions.columns import choose, quote_identifier
from rosterlens.operators.joins import skew_join
from rosterlens.operators.ordering import number_rows
from rosterlens.session import register_pickle_by_value
from rosterlens.sinks.lines import csv_line, header_sql, record_sql, sheet_row
from rosterlens.sinks.xlsx import MAX_SHEET_ROWS, write_sheet
from rosterlens.storage.files import get_arrow_filesystem, qualify_path
from rosterlens.storage.scratch import checkpoint

XLSX = "xlsx"
WINDOWS_CSV = "csv"
UTF8_CSV = "utf8.csv"

_LINE_ORDER = ("sort_key", "record")
_ROWS_PER_TASK = 500_000
_FILES_PER_TASK = 2_000
_BUFFER_BYTES = 16 << 20


def write_files(
    lines: DataFrame,
    folder: str,
    headers: Mapping[str, Sequence[str]],
    always: DataFrame | None = None,
    max_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write each line's ``record`` to ``<folder>/<file>.<extension>``, ordered by ``sort_key``.

    ``extension`` selects the format and ``layout`` the header. Other columns are file metadata and
    must be constant within a file. Files in ``always`` are written with a header even if they have
    no lines. CSV files are never split. Workbook rows beyond ``max_rows`` roll over to
    ``<file>.part2.xlsx`` and so on, written by other tasks.

    ``lines`` is read more than once. Returns the metadata, ``path`` and ``rows`` of each file.
    """
    if always is not None:
        lines = lines.unionByName(always, allowMissingColumns=True)
    file_sizes = (
        lines.groupBy("file", "extension")
        .agg(F.expr("count(record) AS rows"))
        .withColumn(
            "parts",
            F.expr(f"IF(extension = '{XLSX}', (rows - 1) DIV {max_rows}, 0) + 1"),
        )
    )
    totals = file_sizes.selectExpr("sum(parts)", "sum(rows)", "max(parts)")
    num_files, num_rows, max_parts = (total or 0 for total in totals.first())
    cores = lines.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        min(cores, num_files),
        num_files // _FILES_PER_TASK,
        num_rows // _ROWS_PER_TASK + 1,
    )
    if max_parts > 1:
        lines_with_part = _assign_file_parts(
            skew_join(lines, file_sizes.select("file", "parts"), ["file"]),
            max_rows,
            tasks,
        )
    else:
        lines_with_part = lines.selectExpr("*", "1L AS part")

    output_schema = (
        lines.drop(*_LINE_ORDER).selectExpr("*", "'' AS path", "0L AS rows").schema
    )
    write = partial(
        _write_partition,
        folder=qualify_path(lines.sparkSession, folder),
        written=to_arrow_schema(output_schema),
    )
    register_pickle_by_value()
    formatted = _format_lines(
        lines_with_part.repartition(tasks, "file", "part"), headers
    )
    return checkpoint(formatted.mapInArrow(write, output_schema))


def _assign_file_parts(lines: DataFrame, max_rows: int, tasks: int) -> DataFrame:
    """Replace the per-file ``parts`` count with each line's ``part`` number."""
    needs_split = (F.col("parts") > 1) & F.isnotnull("record")
    numbered = number_rows(lines.where(needs_split), "file", _LINE_ORDER, tasks)
    return (
        numbered.selectExpr(*lines.columns, f"(row_no - 1) DIV {max_rows} + 1 AS part")
        .unionByName(lines.where(~needs_split).selectExpr("*", "1L AS part"))
        .drop("parts")
    )


def _format_lines(lines: DataFrame, headers: Mapping[str, Sequence[str]]) -> DataFrame:
    """Serialize each file's lines to ``text``, ordered by ``line_no`` with the header first.

    The text is several times the size of its records, so it is never sorted or buffered.
    """
    header = choose(
        "layout", {layout: header_sql(names) for layout, names in headers.items()}
    )
    line_no_sql = "IF(record IS NULL, array(), array(before + 2))"
    xml = sheet_row("record", "line_no", max(map(len, headers.values())))
    file_window = Window.partitionBy("file", "part").orderBy(*_LINE_ORDER)
    return (
        lines.withColumns(
            {
                "opens": F.row_number().over(file_window) == 1,
                "before": F.count("record").over(
                    file_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .withColumn(
            "line_no",
            F.expr(f"explode(IF(opens, array(1L), array()) || {line_no_sql})"),
        )
        .withColumn(
            "record", F.when(F.col("line_no") == 1, header).otherwise(F.col("record"))
        )
        .withColumn(
            "text",
            F.when(F.col("extension") == XLSX, xml).otherwise(csv_line("record")),
        )
        .drop("opens", "before", *_LINE_ORDER)
    )


def write_workbooks(
    rows: DataFrame,
    folder: str,
    file: Column | str,
    sorted_by: str | None = None,
    max_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write a DataFrame as XLSX, under one ``file`` name or partitioned by a file name column."""
    file_cols = [
        F.lit(file).alias("file"),
        F.lit(XLSX).alias("extension"),
        F.lit("").alias("layout"),
    ]
    lines = rows.select(
        *file_cols,
        F.expr(quote_identifier(sorted_by) if sorted_by else "''").alias("sort_key"),
        F.expr(record_sql(map(quote_identifier, rows.columns))).alias("record"),
    )
    required_files = (
        rows.sparkSession.range(1).select(*file_cols) if isinstance(file, str) else None
    )
    return write_files(lines, folder, {"": rows.columns}, required_files, max_rows)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, written: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and rename it when complete. Retries are idempotent."""
    filesystem, root = get_arrow_filesystem(folder)
    written_files = []
    for file, file_chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
        metadata = dict(file)
        chunks = _track_row_count(file_chunks, metadata)
        part_suffix = f".part{file['part']}" if file["part"] > 1 else ""
        name = f"{file['file']}{part_suffix}.{file['extension']}"
        parent = posixpath.dirname(f"{root}/{name}")
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            if file["extension"] == XLSX:
                _write_workbook(stream, chunks)
            elif file["extension"] == WINDOWS_CSV:
                stream.writelines(chunk.decode().encode("cp1250") for chunk in chunks)
            else:
                stream.writelines(chunks)
        filesystem.move(temp_path, f"{root}/{name}")
        written_files.append({**metadata, "path": f"{folder}/{name}"})
    yield pa.RecordBatch.from_pylist(written_files, written)


def _track_row_count(
    chunks: Iterator[tuple[dict, bytes, int]], file: dict
) -> Iterator[bytes]:
    """Yield each chunk's text, updating ``file["rows"]`` with the running row count."""
    for _, text, last_line_no in chunks:
        file["rows"] = last_line_no - 1
        yield text


def _write_workbook(stream: BinaryIO, chunks: Iterator[bytes]) -> None:
    """Write a workbook. The sheet size is needed before zipping, so large sheets spill to disk."""
    with tempfile.SpooledTemporaryFile(_BUFFER_BYTES) as sheet:
        for chunk in chunks:
            sheet.write(chunk)
        size = sheet.tell()
        sheet.seek(0)
        write_sheet(stream, iter(partial(sheet.read, _BUFFER_BYTES), b""), size)


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, bytes, int]]:
    """Yield the metadata, concatenated text and last ``line_no`` of each file in each batch."""
    for batch in batches:
        is_chunk_start = batch["line_no"].to_numpy() == 1
        is_chunk_start[:1] = True
        offsets = np.append(np.flatnonzero(is_chunk_start), len(batch)).astype(np.int32)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.binary())), b""
        )
        metadata = batch.drop_columns(["line_no", "text"]).take(offsets[:-1])
        last_line_numbers = batch["line_no"].take(offsets[1:] - 1)
        yield from zip(
            metadata.to_pylist(), texts.to_pylist(), last_line_numbers.to_pylist()
        )
