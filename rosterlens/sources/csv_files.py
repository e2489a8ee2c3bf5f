"""CSV readers that preserve values exactly as they were written."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterlens.functions.columns import quote_identifier
from rosterlens.functions.windows1250 import CARRIER_ENCODING, from_carrier
from rosterlens.schema import column_name

# RFC 4180 quoting. Spark's default escapes quotes with a backslash instead of doubling them.
DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

Paths = str | list[str]


def _reader(spark: SparkSession, separator: str) -> DataFrameReader:
    # With a unique null sentinel, "" stays an empty string and only unquoted empty fields are null.
    return spark.read.options(
        **DIALECT,
        sep=separator,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_text_csv(
    spark: SparkSession,
    paths: Paths,
    separator: str = ",",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read UTF-8 files with the same header as string columns, preserving leading zeros in codes.

    Passing ``columns`` avoids reading the first file to determine the schema.
    """
    schema = _string_schema(columns) if columns else None
    return _reader(spark, separator).csv(paths, schema=schema, enforceSchema=False)


def read_typed_csv(
    spark: SparkSession,
    paths: Paths,
    separator: str = ",",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read UTF-8 files with a given or inferred schema. Inference reads code ``0101`` as 101."""
    return _reader(spark, separator).csv(
        paths, schema=schema, inferSchema=schema is None, enforceSchema=False
    )


def read_service_csv(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read saved web service responses, renaming columns to match the stored tables."""
    df = read_text_csv(spark, paths, ";")
    return df.selectExpr(
        *(
            f"{quote_identifier(h)} AS {quote_identifier(column_name(h))}"
            for h in df.columns
        )
    )


def read_windows_csv(
    spark: SparkSession, paths: Paths, columns: Sequence[str]
) -> DataFrame:
    """Read semicolon-separated windows-1250 reports with all columns as strings."""
    df = _reader(spark, ";").csv(
        paths, schema=_string_schema(columns), encoding=CARRIER_ENCODING
    )
    return df.withColumns({name: from_carrier(name) for name in columns})


def count_csv_rows(spark: SparkSession, folder: str, separator: str) -> DataFrame:
    """Return the ``path`` and number of non-header ``rows`` of each CSV file under a folder."""
    records = _reader(spark, separator).csv(
        folder,
        schema="first_field string",
        header=False,
        mode="PERMISSIVE",
        encoding=CARRIER_ENCODING,
        recursiveFileLookup=True,
    )
    path = F.expr("_metadata.file_path AS path")
    return records.groupBy(path).agg(F.expr("count(*) - 1 AS rows"))
