"""Read XLSX workbooks from a binary column or a directory, parsing them on the executors."""

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from rosterlens.operators.frames import require_columns
from rosterlens.operators.joins import skew_join
from rosterlens.operators.ordering import get_latest_records
from rosterlens.schema import (
    COURSE_HEADERS,
    SERVICE_HEADERS,
    TIMETABLE_HEADERS,
    column_name,
)
from rosterlens.session import register_pickle_by_value, repartition_if_few_files
from rosterlens.sources.xlsx import READ_ERRORS, read_first_sheet, count_rows
from rosterlens.storage.files import get_arrow_filesystem
from rosterlens.storage.scratch import materialize

_ROWS_PER_BATCH = 10_000
_EXPORT_HEADERS = tuple(dict.fromkeys((*TIMETABLE_HEADERS, *COURSE_HEADERS)))


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively load a directory's ``.xlsx`` files in the layout of the ``workbooks`` table.

    The department and service are inferred from the path: ``<katedra>/<service>*.xlsx``.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files.select(
        "path",
        F.xxhash64("path").alias("workbook_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"),
        F.regexp_extract("path", f"/({'|'.join(SERVICE_HEADERS)})[^/]*$", 1).alias(
            "service"
        ),
        F.regexp_extract("path", "([^/]*)/[^/]*$", 1).alias("katedra"),
        F.col("content").alias("file_bytes"),
    )


def count_sheet_rows(path_col: str) -> Column:
    """Count the rows, excluding the header, of the workbook at the qualified path in ``path_col``.

    Tasks open the files directly, which avoids listing a directory of millions of workbooks.
    """

    @F.arrow_udf("bigint")
    def count_rows_udf(paths: pa.Array) -> pa.Array:
        get_cached_filesystem = cache(get_arrow_filesystem)

        def count_data_rows(file_path: str) -> int:
            folder, _, name = file_path.rpartition("/")
            filesystem, root = get_cached_filesystem(folder)
            with filesystem.open_input_stream(f"{root}/{name}") as stream:
                return count_rows(stream.read()) - 1

        return pa.array(map(count_data_rows, paths.to_pylist()), pa.int64())

    register_pickle_by_value()
    return count_rows_udf(path_col)


def scan_workbooks(files: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Expand each workbook's ``file_bytes`` into the data rows of its first sheet.

    Each row has ``row_no``, ``filled_cells``, a string column per requested header, and the other
    cells as (header, text) pairs in ``other_cells``. Each file also emits one status row with a null
    ``row_no``. An unreadable file emits only its status row, with the error in ``problem``.
    """
    parsed_schema = StructType(
        [
            StructField("row_no", LongType()),
            StructField("filled_cells", LongType()),
            StructField("problem", StringType()),
            *(StructField(column_name(header), StringType()) for header in headers),
            StructField("other_cells", ArrayType(ArrayType(StringType()))),
        ]
    )
    columns = {header: column_name(header) for header in headers}
    decode = partial(
        _decode_batches, columns=columns, added=to_arrow_schema(parsed_schema)
    )
    register_pickle_by_value()
    return files.mapInArrow(
        decode, StructType([*files.drop("file_bytes").schema, *parsed_schema])
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], columns: dict[str, str], added: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_metadata = batch.drop_columns("file_bytes")
        for index, content in enumerate(batch["file_bytes"]):
            try:
                chunks = batched(
                    _read_workbook_records(content.as_py(), columns), _ROWS_PER_BATCH
                )
                decoded = [
                    pa.RecordBatch.from_pylist(list(chunk), added) for chunk in chunks
                ]
            except READ_ERRORS as error:
                error_message = f"{type(error).__name__}: {error}"
                decoded = [
                    pa.RecordBatch.from_pylist([{"problem": error_message}], added)
                ]
            for row_batch in decoded:
                metadata_batch = file_metadata.take([index] * len(row_batch))
                names = metadata_batch.column_names + row_batch.column_names
                yield pa.record_batch(metadata_batch.columns + row_batch.columns, names)


def _read_workbook_records(content: bytes, columns: dict[str, str]) -> Iterator[dict]:
    """Yield the file's status row, then its data rows. Duplicate headers resolve to the first."""
    yield {}
    headers, columns_by_index = {}, {}
    for row_no, cells in read_first_sheet(content):
        if row_no == 1:
            headers = cells
            indices = {header: index for index, header in reversed(cells.items())}
            columns_by_index = {
                indices[header]: name
                for header, name in columns.items()
                if header in indices
            }
        else:
            record = {"row_no": row_no, "filled_cells": len(cells), "other_cells": []}
            for index, text in cells.items():
                if index in columns_by_index:
                    record[columns_by_index[index]] = text
                else:
                    record["other_cells"].append(
                        [headers.get(index, f"#{index}"), text]
                    )
            yield record


class DepartmentExports:
    """Department catalogue and timetable exports, parsed once and materialized.

    The exporting department is aliased to ``department``, as the sheets have their own ``katedra``.
    """

    def __init__(self, workbooks: DataFrame):
        metadata_columns = ("workbook_id", "exported_at", "service")
        require_columns(
            workbooks, (*metadata_columns, "katedra", "file_bytes"), "workbooks"
        )
        files = workbooks.selectExpr(
            *metadata_columns, "katedra AS department", "file_bytes"
        )
        self._workbooks = workbooks
        self._scanned = materialize(
            scan_workbooks(repartition_if_few_files(files), _EXPORT_HEADERS)
        )
        self._files = self._scanned.where("row_no IS NULL").select(
            *metadata_columns, "department", "problem"
        )

    def unreadable(self) -> DataFrame:
        """Return the files that could not be parsed, with the error in ``problem``."""
        errors = self._files.where("problem IS NOT NULL").select(
            "workbook_id", "problem"
        )
        return self._workbooks.join(errors, "workbook_id")

    def rows(self) -> DataFrame:
        """Return all non-empty sheet rows, with the columns of both services."""
        return self._scanned.where("filled_cells > 0").drop("problem")

    def sheets(self, service: str) -> DataFrame:
        """Return the rows of one service's workbooks, with its columns and ``other_cells``."""
        columns = map(column_name, SERVICE_HEADERS[service])
        service_rows = self.rows().where(F.col("service") == service)
        return service_rows.selectExpr(
            "workbook_id", "department", "row_no", *columns, "other_cells"
        )

    def newest_sheets(self) -> dict[str, DataFrame]:
        """Return each department's latest readable sheet by service, if it has both services."""
        readable = self._files.where(
            F.isnull("problem") & F.col("service").isin(*SERVICE_HEADERS)
        )
        latest_ids = materialize(
            get_latest_records(
                readable, ["department", "service"], ["exported_at", "workbook_id"]
            )
            .groupBy("department")
            .agg(F.collect_list("workbook_id").alias("one_per_service"))
            .where(F.size("one_per_service") == len(SERVICE_HEADERS))
            .select(F.explode("one_per_service").alias("workbook_id"))
        )
        join_keys = ["workbook_id"]
        return {
            service: skew_join(self.sheets(service), latest_ids, join_keys).drop(
                *join_keys, "row_no"
            )
            for service in SERVICE_HEADERS
        }
