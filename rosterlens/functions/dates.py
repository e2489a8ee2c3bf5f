"""Column expressions for dates, times of day and academic years."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.columns import (
    ColumnOrName,
    as_column,
    sql_literal,
    quote_identifier,
)

AUGUST = 8

_DATE = sql_literal(r"\A([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z")
_TIME = sql_literal(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z")


def parse_date(name: str) -> Column:
    """Parse a ``d.M.yyyy`` date. Invalid dates or any surrounding characters yield null."""
    quoted_name = quote_identifier(name)
    iso_date_sql = f"regexp_replace({quoted_name}, {_DATE}, '$3-$2-$1')"
    return F.expr(
        f"IF({quoted_name} RLIKE {_DATE}, try_cast({iso_date_sql} AS DATE), NULL)"
    )


def parse_minute_of_day(name: str) -> Column:
    """Parse a time from ``00:00`` to ``23:59`` into minutes since midnight, or null if invalid."""
    quoted_name = quote_identifier(name)
    minutes_sql = f"try_cast(left({quoted_name}, 2) AS INT) * 60 + try_cast(substr({quoted_name}, 4) AS INT)"
    return F.expr(f"IF({quoted_name} RLIKE {_TIME}, {minutes_sql}, NULL)")


def academic_year(day: ColumnOrName, first_month: int = AUGUST) -> Column:
    """Return the start year of the academic year that contains a date or timestamp."""
    return F.year(day) - (F.month(day) < first_month).cast("int")


def is_year(text: ColumnOrName) -> Column:
    """Check whether the string is exactly four ASCII digits."""
    return as_column(text).rlike(r"\A[0-9]{4}\z")


def year_label(name: str) -> Column:
    """Format an academic year for display, e.g. ``2023/2024``."""
    return F.expr(
        f"CAST({quote_identifier(name)} AS STRING) || '/' || CAST({quote_identifier(name)} + 1L AS STRING)"
    )
