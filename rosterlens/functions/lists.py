"""Helpers for parsed ID arrays, where both the array and its elements are nullable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import ColumnOrName, sql_literal, quote_identifier


def is_member_sql(array_col: str, id_col: str) -> str:
    """Build a null-safe SQL predicate that checks whether the array contains the ID.

    ``array_contains`` returns null for a null array, a null ID or no match in an array with a null
    element, so negating it would drop exactly the rows an audit should flag. This predicate
    returns false in those cases.
    """
    return f"(array_contains({quote_identifier(array_col)}, {quote_identifier(id_col)}) IS TRUE)"


def is_member(array_col: str, id_col: str) -> Column:
    """Check whether the array contains the ID. The result is never null."""
    return F.expr(is_member_sql(array_col, id_col))


def null_to_empty_array(ids: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(ids, F.expr("array()"))


def distinct_ids(ids: ColumnOrName) -> Column:
    """Return the distinct non-null IDs in ascending order, or an empty array for null input."""
    return F.sort_array(F.array_except(null_to_empty_array(ids), F.expr("array(NULL)")))


def distinct_ids_sql(array_sql: str) -> str:
    """Build the SQL equivalent of ``distinct_ids`` for an array expression."""
    return f"sort_array(array_except(coalesce({array_sql}, array()), array(NULL)))"


def array_to_string(name: str, separator: str = ",") -> Column:
    """Join the non-null elements of an array into a string. A null array yields null."""
    return F.expr(
        f"array_join(CAST({quote_identifier(name)} AS ARRAY<STRING>), {sql_literal(separator)})"
    )


def collect_sorted_set(value: ColumnOrName) -> Column:
    """Aggregate a group's distinct non-null values into an array in ascending order."""
    return F.sort_array(F.collect_set(value))
