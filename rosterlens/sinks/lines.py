"""Spark expressions that serialize report rows as CSV lines and spreadsheet XML.

Rows with different schemas share a ``record`` format: an array of cell strings, each prefixed with
a type tag of ``n`` for numbers, ``b`` for booleans or ``s`` for anything else.
"""

from collections.abc import Iterable
from itertools import count, islice, product
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import sql_literal, sql_string_array

_NUMBER_TYPES = "^(tinyint|smallint|int|bigint|float|double|decimal.*)$"

# Spreadsheets have 15 digits of precision, so longer numbers are stored as text.
_MAX_EXACT_NUMBER = 1e15

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Matches characters that are invalid in XML, and underscores that would start an escape sequence.
_XML_ESCAPE_PATTERN = (
    r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]|_(?=x[0-9a-fA-F]{4})"
)


def record_sql(columns: Iterable[str]) -> str:
    """Return SQL that packs columns or expressions into a ``record``."""
    cells = (
        f"""CASE WHEN typeof({column}) RLIKE '{_NUMBER_TYPES}' THEN 'n'
                 WHEN typeof({column}) = 'boolean' THEN 'b' ELSE 's' END || STRING({column})"""
        for column in columns
    )
    return f"array({', '.join(cells)})"


def header_sql(names: Iterable[str]) -> str:
    """Return SQL that builds a header ``record``."""
    return sql_string_array(f"s{name}" for name in names)


def csv_line(record: str) -> Column:
    """Format a record as a newline-terminated line in the ``write_windows_csv`` dialect."""
    field = r"""CASE WHEN cell IS NULL THEN ''
        WHEN cell RLIKE '[";\r\n]|\\As\\z' THEN '"' || replace(substr(cell, 2), '"', '""') || '"'
        ELSE substr(cell, 2) END"""
    return F.expr(rf"array_join(transform({record}, cell -> {field}), ';') || '\n'")


def sheet_row(record: str, row_number: str, num_columns: int) -> Column:
    """Format a record of up to ``num_columns`` cells as worksheet XML for row ``row_number``.

    Text is always written as a string cell, never a formula or a number. Null cells are omitted.
    """
    text = "substr(cell, 2)"
    content = f"""CASE
        WHEN startswith(cell, 'b') THEN ' t="b"><v>' || IF(cell = 'btrue', '1', '0') || '</v>'
        WHEN startswith(cell, 'n') AND abs(try_cast({text} AS DOUBLE)) < {_MAX_EXACT_NUMBER}D
            THEN '><v>' || {text} || '</v>'
        ELSE ' t="inlineStr"><is><t xml:space="preserve">' || {_escape_xml_sql(text)} || '</t></is>'
        END"""
    address = f"{sql_string_array(_column_letters(num_columns))}[at] || {row_number}"
    xml = f"""'<c r="' || {address} || '"' || {content} || '</c>'"""
    cells = f"transform({record}, (cell, at) -> {xml})"
    return F.expr(
        f"""'<row r="' || {row_number} || '">' || array_join({cells}, '') || '</row>'"""
    )


def _escape_xml_sql(text: str) -> str:
    escaped = f"""array_join(transform(split({text}, {sql_literal(f"(?={_XML_ESCAPE_PATTERN})")}), part ->
        IF(part RLIKE {sql_literal(f"^(?:{_XML_ESCAPE_PATTERN})")},
           format_string('_x%04X_%s', ascii(part), substr(part, 2)), part)), '')"""
    for character, entity in _XML_ENTITIES.items():
        escaped = f"replace({escaped}, '{character}', '{entity}')"
    special_char_pattern = sql_literal(r"[&<>_\x00-\x1F\x{FFFE}\x{FFFF}]")
    return f"IF({text} RLIKE {special_char_pattern}, {escaped}, {text})"


def _column_letters(num_columns: int) -> Iterable[str]:
    names = (
        name for length in count(1) for name in product(ascii_uppercase, repeat=length)
    )
    return map("".join, islice(names, num_columns))
