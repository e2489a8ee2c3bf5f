"""Parse semicolon-delimited RFC 4180 documents stored in a string column.

Spark's ``from_csv`` parses a single record with a fixed column order and tolerates malformed
quoting, so it could accept a truncated response as valid data. These patterns are strict. All
quantifiers are possessive, so matching takes linear time and constant stack space on any input.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import (
    as_column,
    sql_literal,
    quote_identifier,
    sql_string_array,
)

_START = r"\A\x{FEFF}?+(?:\r?\n)*+"
_FIELD = r'(?:(?:"[^"]*+")++|[^";\r\n]*+)'
_RECORD = r'((?:[^"\r\n]++|"[^"]*+")++)'


def is_blank(csv_col: str) -> Column:
    """Check whether the document is null or empty, ignoring a byte order mark and line endings."""
    return F.isnull(csv_col) | as_column(csv_col).rlike(rf"{_START}\z")


def header_names(csv_col: str) -> Column:
    """Extract the unquoted column names from the first record."""
    header_sql = (
        f"regexp_extract({quote_identifier(csv_col)}, {sql_literal(_START + _RECORD)})"
    )
    return F.expr(f"transform({_fields(header_sql)}, name -> {_unquote_sql('name')})")


def is_well_formed(csv_col: str, headers_col: str) -> Column:
    """Check for valid quoting, unique ``header_names`` and one field per header in each record."""
    field_count = F.size(headers_col)
    csv_pattern = F.concat(
        F.lit(rf"{_START}(?:{_FIELD}(?:;{_FIELD}){{"),
        F.greatest(field_count - 1, F.lit(0)).cast("string"),
        F.lit(r"}+(?:(?:\r?\n)++|\z))++\z"),
    )
    return (F.size(F.array_distinct(headers_col)) == field_count) & F.rlike(
        csv_col, csv_pattern
    )


def split_records(csv_col: str) -> Column:
    """Split a well-formed document into records, header first, skipping blank lines."""
    return F.regexp_extract_all(csv_col, F.lit(rf"(?!\A\x{{FEFF}}){_RECORD}"))


def field_positions(headers_col: str, requested_headers: Iterable[str]) -> Column:
    """Return each requested header's zero-based index in ``header_names``, or -1 if missing."""
    position_sql = f"int(array_position({quote_identifier(headers_col)}, header)) - 1"
    return F.expr(
        f"transform({sql_string_array(requested_headers)}, header -> {position_sql})"
    )


def split_fields(record_col: str, field_count_col: str) -> Column:
    """Split a record into the expected number of fields, preserving their quotes.

    Tries a plain split first and falls back to a regex if quoted semicolons produce extra fields.
    """
    split_sql = f"array(split({quote_identifier(record_col)}, ';'))"
    fields_sql = f"IF(size(pieces) = {quote_identifier(field_count_col)}, pieces, {_fields(quote_identifier(record_col))})"
    return F.expr(f"transform({split_sql}, pieces -> {fields_sql})[0]")


def field_values(fields_col: str, positions_col: str) -> Column:
    """Select and unquote the values from ``split_fields`` at the given ``field_positions``.

    A missing or unquoted empty field becomes null, and ``""`` becomes an empty string.
    """
    selected_sql = f"transform({quote_identifier(positions_col)}, at -> get({quote_identifier(fields_col)}, at))"
    return F.expr(
        f"transform({selected_sql}, field -> IF(field <> '', {_unquote_sql('field')}, NULL))"
    )


def _fields(record_sql: str) -> str:
    pattern = sql_literal(rf"\G({_FIELD});")
    return f"regexp_extract_all({record_sql} || ';', {pattern})"


def _unquote_sql(field_sql: str) -> str:
    inner_sql = f"substr({field_sql}, 2, length({field_sql}) - 2)"
    return f"""IF(startswith({field_sql}, '"'), replace({inner_sql}, '""', '"'), {field_sql})"""
