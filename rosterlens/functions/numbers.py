"""Lenient parsing of the integers and integer lists that the service returns as strings.

All validation uses regexes, followed by a single cast. This keeps the generated code small: a
catalogue record has eight lists, and the JVM does not JIT-compile methods over 8,000 bytes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import sql_literal, quote_identifier


def _build_range_pattern(upper_bound: int) -> str:
    """Build a regex matching the integers from 0 to ``upper_bound``, inclusive.

    A match has fewer digits than the bound, is lower at the first differing digit, or equals it.
    """
    digits = str(upper_bound)
    lower_patterns = (
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return "|".join([rf"\d{{1,{len(digits) - 1}}}", *lower_patterns, digits])


_PADDING = r"\p{IsWhite_Space}*+"
_PADDED_INTEGER = rf"{_PADDING}([+-]?\d++){_PADDING}"
_BIGINT = rf"(?:[+-]?0*(?:{_build_range_pattern(2**63 - 1)})|-0*{2**63})"

_DIGITS = sql_literal(r"\A\d++\z")
_INTEGER = sql_literal(rf"\A{_PADDED_INTEGER}\z")
_CLEAN_LIST = sql_literal(r"\A\d{1,18}+(?:, ?\d{1,18}+)*+\z")
_BIGINT_TOKEN = sql_literal(rf"(?<![^,]){_PADDING}{_BIGINT}{_PADDING}(?![^,])")
_TOKEN = sql_literal(rf"(?<![^,])(?:{_PADDED_INTEGER}(?![^,])|[^,]++)")


def parse_integer(name: str) -> Column:
    """Parse a 64-bit integer, returning null for invalid or out-of-range input.

    Accepts ASCII digits with an optional sign and surrounding whitespace.
    """
    quoted_name = quote_identifier(name)
    digits_sql = f"""CASE WHEN {quoted_name} RLIKE {_DIGITS} THEN {quoted_name}
                      WHEN {quoted_name} RLIKE {_INTEGER} THEN regexp_extract({quoted_name}, {_INTEGER}) END"""
    return F.expr(f"try_cast({digits_sql} AS BIGINT)")


def parse_headcount(name: str) -> Column:
    """Parse a student or seat count, returning null unless it is a non-negative integer."""
    value = parse_integer(name)
    return F.when(value >= 0, value)


def parse_id_list(name: str) -> Column:
    """Parse comma-separated integers into an array, preserving order and duplicates.

    An invalid token becomes a null element, so ``7, x`` yields ``[7, null]``. A list with no valid
    integer yields null. Nearly all lists are well-formed and skip the per-token cleanup.
    """
    return F.expr(parse_id_list_sql(quote_identifier(name)))


def parse_id_list_sql(text_sql: str) -> str:
    """Build the SQL equivalent of ``parse_id_list`` for a string expression."""
    cleaned_sql = f"regexp_replace({text_sql}, {_TOKEN}, '$1')"
    tokens_sql = f"""CASE WHEN {text_sql} RLIKE {_CLEAN_LIST} THEN {text_sql}
                      WHEN {text_sql} RLIKE {_BIGINT_TOKEN} THEN {cleaned_sql} END"""
    return f"try_cast(split({tokens_sql}, ',') AS ARRAY<BIGINT>)"
