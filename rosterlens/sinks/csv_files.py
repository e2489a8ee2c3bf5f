"""Lossless CSV writers. Null is written as an unquoted empty field, an empty string as ``""``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.columns import quote_identifier
from rosterlens.functions.windows1250 import CARRIER_ENCODING, is_encodable, to_carrier
from rosterlens.operators.frames import text_columns
from rosterlens.sources.csv_files import DIALECT

# A multiline CSV file is not splittable and is read by a single task, so limit the file size.
FILE_BYTES = 64 << 20
TYPICAL_FIELD_BYTES = 16


def mean_row_bytes(rows: DataFrame) -> int | None:
    """Return the largest per-partition mean size of a row as text. Requires a full scan."""
    fields = (f"ifnull(STRING({quote_identifier(name)}), '')" for name in rows.columns)
    size_sql = f"octet_length(concat_ws(',', {', '.join(fields)})) + 1"
    return (
        rows.selectExpr("spark_partition_id() AS part", f"{size_sql} AS size")
        .groupBy("part")
        .agg(F.avg("size").alias("size"))
        .agg(F.ceil(F.max("size")))
        .first()[0]
    )


def write_csv(
    rows: DataFrame,
    path: str,
    separator: str = ",",
    encoding: str = "UTF-8",
    row_bytes: int | None = None,
) -> None:
    """Write a new folder of CSV files, each with a header, even if the table is empty.

    Files target ``FILE_BYTES``, estimated from ``row_bytes`` or else from the column count.
    """
    row_bytes = row_bytes or TYPICAL_FIELD_BYTES * len(rows.columns)
    rows.write.options(
        **DIALECT,
        sep=separator,
        encoding=encoding,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=max(1, FILE_BYTES // row_bytes),
    ).csv(path)


def write_windows_csv(
    rows: DataFrame, path: str, quarantine_path: str, sorted_by: str | None = None
) -> None:
    """Write semicolon-separated windows-1250 CSV, globally sorted if ``sorted_by`` is given.

    The encoder would silently replace unsupported characters with ``?``, so rows containing them
    are written to ``quarantine_path`` instead, in the same layout but in UTF-8.
    """
    string_columns = text_columns(rows)
    can_encode = is_encodable(*string_columns)
    encodable_rows = rows.filter(can_encode)
    if sorted_by:
        # Sorting by the other columns too lets Spark split a skewed key across range partitions.
        encodable_rows = encodable_rows.orderBy(
            *map(quote_identifier, dict.fromkeys([sorted_by, *rows.columns]))
        )
    encoded = encodable_rows.withColumns(
        {name: to_carrier(name) for name in string_columns}
    )
    write_csv(encoded, path, ";", CARRIER_ENCODING)
    write_csv(rows.filter(~can_encode), quarantine_path, ";")
