"""Small building blocks for column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """A column name as SQL, safe for headers with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_string_array(texts: Iterable[str]) -> str:
    """Texts as an SQL array."""
    return f"array({', '.join(map(sql_literal, texts))})"


def as_column(value: ColumnOrName) -> Column:
    """The column itself, or the one of that exact name; a dot is part of the name."""
    return F.expr(quote_identifier(value)) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """True where none of the columns is null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in map(quote_identifier, names))
    )


def all_non_empty(*names: str) -> Column:
    """True where none of the text columns is null or empty; never null itself."""
    tests = (
        f"{name} IS NOT NULL AND {name} <> ''" for name in map(quote_identifier, names)
    )
    return F.expr(" AND ".join(tests))


def evaluate_once(value: Column) -> Column:
    """The value as a generator's output, which is computed once per row.

    The optimizer copies an ordinary expression into every filter and lambda that uses it.
    """
    return F.explode(F.array(value))


def choose(selector: str, choices: Mapping[str, str]) -> Column:
    """The SQL expression filed under the value of the ``selector`` column; else null."""
    cases = " ".join(
        f"WHEN {sql_literal(value)} THEN {sql}" for value, sql in choices.items()
    )
    return F.expr(f"CASE {quote_identifier(selector)} {cases} END")


def map_values(name: str, codes: Mapping[str, str]) -> Column:
    """The text filed under the value of the column; else null."""
    return choose(name, {value: sql_literal(code) for value, code in codes.items()})


def matching_labels(conditions: Mapping[str, str]) -> Column:
    """The labels whose SQL condition is true, in the given order."""
    return F.expr(matching_labels_sql(conditions))


def matching_labels_sql(conditions: Mapping[str, str]) -> str:
    """``labels_where`` as SQL."""
    labels = (
        f"IF({sql}, array({sql_literal(label)}), array())"
        for label, sql in conditions.items()
    )
    return f"concat({', '.join(['CAST(array() AS ARRAY<STRING>)', *labels])})"
