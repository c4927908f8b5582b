"""Operators that convert raw feeds into typed, consistently named columns. None of them triggers a shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from chokepoint.functions.dates import (
    YEAR_FIRST_PADDED,
    DatePattern,
    parse_date,
    parse_timestamp,
)
from chokepoint.functions.names import apply_aliases, slug_to_title
from chokepoint.functions.numbers import parse_decimal, read_number, read_whole


def conform_to_schema(
    df: DataFrame,
    schema_ddl: str,
    source_columns: Mapping[str, str] | None = None,
    dates: Sequence[DatePattern] = (YEAR_FIRST_PADDED,),
    strict: bool = False,
) -> DataFrame:
    """Select, rename and cast columns to match `schema_ddl`.

    Each column is read from the input column of the same name, unless `source_columns` maps it to another.
    Strings are parsed as the target type, using the patterns in `dates` for dates. Invalid values become null,
    or fail the job if `strict` is set.
    """
    input_types = dict(df.dtypes)
    selected = []
    for field in StructType.fromDDL(schema_ddl):
        source = (source_columns or {}).get(field.name, field.name)
        dtype = field.dataType.simpleString()
        value = raw = col(f"`{source}`")
        if input_types[source] != dtype:
            value = (
                _parse_string(raw, dtype, dates)
                if input_types[source] == "string"
                else raw.try_cast(dtype)
            )
            value = _raise_if_unparsed(value, source) if strict else value
        selected.append(
            value if value is raw and source == field.name else value.alias(field.name)
        )
    return df.select(selected)


def parse_dates(
    df: DataFrame,
    column: str,
    patterns: Sequence[DatePattern],
    output: str | None = None,
    required: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Parse a string column as a date using the first matching pattern, in place or into `output`.

    Invalid values become null, or fail the job if `strict` is set. With `required`, rows with a null date are dropped.
    """
    output = output or column
    parsed_date = parse_date(col(column), *patterns)
    if strict:
        parsed_date = _raise_if_unparsed(parsed_date, column)
    return (
        with_non_null_column(df, output, parsed_date)
        if required
        else df.withColumn(output, parsed_date)
    )


def parse_numbers(
    df: DataFrame,
    columns: Sequence[str],
    thousands: str | None = ",",
    strict: bool = False,
) -> DataFrame:
    """Parse string columns as doubles, ignoring the `thousands` separator."""
    numbers = {column: read_number(col(column), thousands) for column in columns}
    if strict:
        numbers = {
            column: _raise_if_unparsed(number, column)
            for column, number in numbers.items()
        }
    return df.withColumns(numbers)


def canonicalize_names(
    df: DataFrame,
    column: str,
    aliases: Mapping[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Convert slugs to title-case names, then apply `aliases`."""
    return df.withColumn(
        output or column, apply_aliases(slug_to_title(col(column)), aliases or {})
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and drop the rows where it is null, evaluating it only once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it, but not a generator's output.
    """
    return df.withColumn(name, explode(array(value))).filter(col(name).isNotNull())


def _parse_string(text: Column, dtype: str, dates: Sequence[DatePattern]) -> Column:
    if dtype == "date":
        return parse_date(text, *dates)
    if dtype == "timestamp_ntz":
        return parse_timestamp(text, *dates)
    if dtype == "double":
        return read_number(text)
    if dtype == "bigint":
        return read_whole(text)
    if dtype.startswith("decimal"):
        return parse_decimal(text, dtype)
    return text.try_cast(dtype)


def _raise_if_unparsed(parsed: Column, source: str) -> Column:
    raw = col(f"`{source}`")
    message = concat(lit(f"unreadable {source}: "), raw.cast("string"))
    return coalesce(parsed, when(raw.isNotNull(), raise_error(message)))
