"""String expressions for identifiers, names and file labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import ColumnOrName, as_column

# Accented Czech letters and their ASCII equivalents.
_ACCENTED = "áčďéěíňóřšťúůýžÁČĎÉĚÍŇÓŘŠŤÚŮÝŽ"
_UNACCENTED = "acdeeinorstuuyzACDEEINORSTUUYZ"

_MAX_FILE_LABEL = 100
# File names are limited to 255 bytes, of which a report's stem and suffixes use up to 50.
_MAX_NAME_BYTES = 205


def course_identifier(department: ColumnOrName, code: ColumnOrName) -> Column:
    """Format a course as ``department/code``, or null if either part is null.

    For display only; joins use the two columns as a composite key.
    """
    return F.concat(department, F.lit("/"), code)


def normalize_course_code(code: ColumnOrName) -> Column:
    """Trim surrounding spaces from a course code and uppercase its ASCII letters."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def parse_name_list(names: ColumnOrName) -> Column:
    """Split ``'Name One, Ph.D.', 'Name Two'``, preserving commas and apostrophes within names."""
    return F.split(F.btrim(F.trim(names), F.lit("'")), "', '")


def words(text: ColumnOrName) -> Column:
    """Extract words as sequences of Unicode letters and combining marks."""
    return F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)"))


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace is preserved."""
    return F.nullif(as_column(text), F.lit(""))


def sanitize_user_name(name: ColumnOrName) -> Column:
    """Sanitize a user name for use in a file name, leaving valid names unchanged.

    Forbidden characters become ``_``. Names that are too long use ``to_unique_file_label``.
    """
    sanitized = F.regexp_replace(name, r'[\x00-\x1F/\\:*?"<>|]', "_")
    return F.when(F.octet_length(name) <= _MAX_NAME_BYTES, sanitized).otherwise(
        to_unique_file_label(name)
    )


def to_file_label(text: ColumnOrName) -> Column:
    """Convert a string to a label that is safe within a file name on any file system."""
    unaccented = F.translate(F.coalesce(text, F.lit("")), _ACCENTED, _UNACCENTED)
    return F.regexp_replace(unaccented, "[^A-Za-z0-9_-]", "_").substr(
        1, _MAX_FILE_LABEL
    )


def to_unique_file_label(text: ColumnOrName) -> Column:
    """Append a hash to ``to_file_label`` so that distinct values get distinct labels.

    The hash is case-sensitive and distinguishes null from an empty string.
    """
    digest = F.sha2(F.to_json(F.array(text)), 256).substr(1, 20)
    return F.concat_ws("-", to_file_label(text), digest)
