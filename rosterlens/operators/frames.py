"""Schema-agnostic DataFrame validation, type conversion and deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from rosterlens.functions.columns import (
    as_column,
    matching_labels,
    sql_literal,
    evaluate_once,
    all_not_null,
    quote_identifier,
)
from rosterlens.functions.lists import array_to_string
from rosterlens.functions.numbers import parse_id_list, parse_integer
from rosterlens.functions.text import blank_to_null


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``MissingColumnsError`` listing any missing required columns."""
    available = set(df.columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns: {', '.join(missing)}"
        )


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def empty_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings with null. Non-string columns are unchanged."""
    string_columns = text_columns(df)
    return df.withColumns(
        {name: blank_to_null(name) for name in columns if name in string_columns}
    )


def wrap_as_arrays(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Wrap non-string, non-array columns in single-element arrays, preserving nulls."""
    skipped = {*text_columns(df), *array_columns(df)}
    scalar_columns = [name for name in columns or df.columns if name not in skipped]
    return df.withColumns(
        {
            name: F.when(all_not_null(name), F.array(as_column(name)))
            for name in scalar_columns
        }
    )


def parse_id_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert string, numeric or array columns to ``array<bigint>``."""
    string_columns = text_columns(df)
    if not set(columns) <= set(string_columns):
        df = wrap_as_arrays(df, columns)
    return df.withColumns(
        {
            name: (
                parse_id_list(name)
                if name in string_columns
                else as_column(name).try_cast("array<bigint>")
            )
            for name in columns
        }
    )


def flatten_arrays(df: DataFrame, separator: str = ",") -> DataFrame:
    """Convert arrays to delimited strings and drop ``identifier`` for CSV or XLSX export."""
    flattened = {name: array_to_string(name, separator) for name in array_columns(df)}
    return df.withColumns(flattened).drop("identifier")


def digest(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace long, comparison-only strings with their SHA-256 hash to reduce shuffle size."""
    string_columns = text_columns(df)
    return df.withColumns(
        {name: F.unhex(F.sha2(name, 256)) for name in columns if name in string_columns}
    )


def align_types(
    batch: DataFrame, target_types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Cast columns to the given SQL types, such as ``dict(other.dtypes)``.

    Empty strings are cast to null. Returns the converted rows and the rejected rows. Rejected rows
    keep their original values and list the columns that failed to cast in ``unreadable``.
    """
    mismatched = {
        name: dtype
        for name, dtype in batch.dtypes
        if target_types.get(name, dtype) != dtype
    }
    casts = (
        _try_cast_column(name, dtype, target_types[name]).alias(name)
        for name, dtype in mismatched.items()
    )
    cast_df = batch.withColumn("_typed", evaluate_once(F.struct(*casts)))
    typed_fields = {name: f"_typed.{quote_identifier(name)}" for name in mismatched}
    failed_columns = matching_labels(
        {
            name: f"{sql} IS NULL AND string({quote_identifier(name)}) <> ''"
            for name, sql in typed_fields.items()
        }
    )
    is_valid = F.size(failed_columns) == 0
    return (
        cast_df.filter(is_valid).selectExpr(
            *(typed_fields.get(c, quote_identifier(c)) for c in batch.columns)
        ),
        cast_df.filter(~is_valid)
        .withColumn("unreadable", failed_columns)
        .drop("_typed"),
    )


def _try_cast_column(name: str, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("string", "bigint"):
        return parse_integer(name)
    return (
        blank_to_null(name) if source_type == "string" else as_column(name)
    ).try_cast(target_type)


def union_batches(
    batches: Iterable[DataFrame], target_types: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Cast and union the batches, returning converted and rejected rows as in ``align_types``."""
    converted, rejected = zip(*(align_types(batch, target_types) for batch in batches))
    rejected_as_strings = (
        df.withColumns(
            {c: as_column(c).cast("string") for c in df.columns if c in target_types}
        )
        for df in rejected
    )
    return union_all(converted), union_all(rejected_as_strings)


def deduplicate_with_counts(df: DataFrame, ignore: Iterable[str] = ()) -> DataFrame:
    """Drop the ``ignore`` columns and deduplicate, counting each row's occurrences in ``copies``.

    String columns are compared by a single SHA-256 hash, so only those used downstream are held in
    memory and shuffled. Duplicates are still partially aggregated before the shuffle.
    """
    compared_df = df.drop(*ignore)
    columns = list(map(quote_identifier, compared_df.columns))
    string_columns = [
        quote_identifier(name)
        for name, dtype in compared_df.dtypes
        if dtype == "string"
    ]
    # Length-prefix each string so that nulls and field boundaries are unambiguous.
    fields = (
        f"STRING(ifnull(octet_length({name}), -1)), {name}" for name in string_columns
    )
    hash_input = f"concat_ws({', '.join([sql_literal(':'), *fields])})"
    return (
        compared_df.selectExpr("*", f"unhex(sha2({hash_input}, 256)) AS _texts")
        .groupBy("_texts", *(name for name in columns if name not in string_columns))
        .agg(
            F.count("*").alias("copies"),
            *(F.expr(f"first({name}) AS {name}") for name in string_columns),
        )
        .select(*columns, "copies")
    )


def drop_conflicting_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate rows and drop keys that are null or have more than one distinct row.

    A key has one distinct row if and only if its minimum and maximum rows are equal. Both are
    partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    row_struct = F.struct(*map(quote_identifier, df.columns))
    return (
        df.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest"))
        .filter(F.col("least") == F.col("greatest"))
        .select("least.*")
    )
