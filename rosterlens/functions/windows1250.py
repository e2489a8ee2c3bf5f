"""Support for windows-1250, the CSV encoding that Czech editions of Excel expect.

Spark only supports this charset through a session-wide legacy setting. ISO-8859-1 is always
supported and maps each byte to the same code point, so text is translated to those characters on
write and translated back on read. The resulting files are valid windows-1250.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import sql_literal, quote_identifier

CARRIER_ENCODING = "ISO-8859-1"

_NON_ASCII_CHARS = bytes(range(128, 256)).decode("cp1250", errors="ignore")
_CHARACTERS = sql_literal(_NON_ASCII_CHARS)
_CARRIERS = sql_literal(_NON_ASCII_CHARS.encode("cp1250").decode(CARRIER_ENCODING))
_UNENCODABLE_PATTERN = sql_literal(rf"[^\x00-\x7F](?<![{_NON_ASCII_CHARS}])")


def is_encodable(*names: str) -> Column:
    """Check that all string columns can be encoded as windows-1250. The result is never null."""
    concat_args = ", ".join(["''", *map(quote_identifier, names)])
    return F.expr(f"concat_ws({concat_args}) NOT RLIKE {_UNENCODABLE_PATTERN}")


def to_carrier(name: str) -> Column:
    """Translate a column so that writing it as ``CARRIER_ENCODING`` produces windows-1250 bytes."""
    return F.expr(f"translate({quote_identifier(name)}, {_CHARACTERS}, {_CARRIERS})")


def from_carrier(name: str) -> Column:
    """Recover the original text from windows-1250 bytes that were read as ``CARRIER_ENCODING``."""
    return F.expr(f"translate({quote_identifier(name)}, {_CARRIERS}, {_CHARACTERS})")
