"""Numeric parsing and arithmetic helpers that return null instead of raising errors."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, from_json, lit, replace, try_divide, when

# Spark's casts also accept strings such as 'NaN', '1d' or '0x1p3', so validate the format first.
_NUMBER_REGEX = r"^ *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *\z"
_INTEGER_REGEX = r"^ *[+-]?\d+ *\z"


def read_number(text: Column, thousands: str | None = None) -> Column:
    """Parse a finite double after removing the optional `thousands` separator. Return null if invalid."""
    if thousands:
        text = replace(text, lit(thousands))
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_REGEX) & (F.abs(number) < float("inf")), number)


def is_integer(text: Column) -> Column:
    """Check whether the string is an integer literal, with no fractional part or exponent."""
    return text.rlike(_INTEGER_REGEX)


def read_whole(text: Column) -> Column:
    """Parse a bigint. Return null if invalid."""
    return when(is_integer(text), text.try_cast("bigint"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal of the given type. Return null if invalid or on overflow."""
    return when(text.rlike(_NUMBER_REGEX), text.try_cast(decimal_type))


def is_finite_positive(column: str) -> Column:
    """Check whether a column is finite and positive. `> 0` alone is not enough, as Spark orders NaN above zero."""
    return (col(column) > 0) & (col(column) < float("inf"))


def nearest_whole(number: Column) -> Column:
    """Round to the nearest bigint, with ties away from zero. Return null on overflow."""
    return F.round(number).try_cast("bigint")


def percent_change(
    current: Column, previous: Column, cap: Column | float | None = None
) -> Column:
    """Return the percent change from `previous`, or null if `previous` is zero or the magnitude exceeds `cap`."""
    change = try_divide(current - previous, previous) * 100
    return change if cap is None else when(F.abs(change) <= cap, change)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to a range. Null values stay null, and null bounds are ignored."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clamped_mean(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the mean clamped to [min, max], so identical values average to exactly that value."""
    aggregates = avg(value), F.min(value), F.max(value)
    return clamp(*(agg if window is None else agg.over(window) for agg in aggregates))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, whereas `lit` makes one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
