"""Decode and parse the sign-in payload of an audit request."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import ColumnOrName
from rosterlens.functions.text import blank_to_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_sign_in_payload(payload: ColumnOrName) -> Column:
    """Decode a base64 payload to a UTF-8 string, ignoring whitespace. Invalid input yields null."""
    stripped = F.regexp_replace(payload, r"\p{IsWhite_Space}+", "")
    decoded = F.when(
        F.length(stripped) % 4 == 0, F.try_to_binary(stripped, F.lit("base64"))
    )
    return F.try_validate_utf8(decoded.cast("string"))


def extract_first_user_name(json_text: ColumnOrName) -> Column:
    """Extract the ``userName`` of the first role from the JSON ``{"userInfo": [...]}``.

    Returns null unless the JSON is valid and the name is a non-empty string.
    """
    role = F.from_json(
        F.get_json_object(json_text, "$.userInfo[0]"), "userName variant"
    )
    has_user_name = F.get_json_object(json_text, "$.userInfo[0].userName").isNotNull()
    is_string = F.schema_of_variant(role["userName"]) == "STRING"
    is_valid = _is_single_json_value(json_text) & has_user_name & is_string
    return blank_to_null(F.when(is_valid, role["userName"].cast("string")))


def _is_single_json_value(json_text: ColumnOrName) -> Column:
    """Check that the string contains exactly one JSON value.

    Spark's parsers stop after the first value, so the input is wrapped in an array. Only a single
    value parses to an array of length one, and of length two when another element is appended.
    """

    def parsed_array_size(suffix: str) -> Column:
        json_array = F.concat(F.lit("["), json_text, F.lit(suffix))
        return F.size(F.from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS))

    return (parsed_array_size("]") == 1) & (parsed_array_size(",0]") == 2)
