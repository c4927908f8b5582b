"""Time-series operators.

Those that use a window expect one row per series and period. The calendar then bounds a series, however
many raw rows its key had, because the aggregation before them combines rows on the map side.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    dense_rank,
    explode,
    lag,
    lead,
    least,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
)

from chokepoint.functions.numbers import percent_change, clamped_mean


def resample_ohlc(
    bars: DataFrame,
    keys: Sequence[str],
    day: str,
    unit: Literal["week", "month", "quarter", "year"],
    open_from: Literal["first", "last"] = "last",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Daily bars to one bar per `<unit>_start`, with `last_day`, the four prices and any `extra` aggregates.

    `close` comes from the latest day's row (ties: the greatest close, then open). `open` comes from that same
    row, or with `open_from="first"` is the greatest open of the earliest day. Undated rows form a period of
    their own, without open and close.
    """
    dated = col(day).isNotNull()
    closing = F.max(F.when(dated, struct(day, "close", "open")))
    opening = F.max(F.when(dated, struct(-unix_date(day), "open")))
    return bars.groupBy(*keys, trunc(day, unit).alias(f"{unit}_start")).agg(
        closing[day].alias("last_day"),
        {"first": opening, "last": closing}[open_from]["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        closing["close"].alias("close"),
        *extra,
    )


def with_period_change(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    *,
    previous: str = "previous",
    change: str = "pct_change",
    adjacent: Callable[[Column], Column] | None = None,
    default: float | None = None,
    positive_base: bool = False,
    cap: float | None = None,
) -> DataFrame:
    """Add the value of the `previous` period and the percent `change` from it.

    The previous period is the previous observed one, unless `adjacent` maps a period to the calendar period
    before it. The change is `default` where the base is missing or zero (with `positive_base`, also negative),
    and null where its magnitude exceeds `cap`.
    """
    series = Window.partitionBy(*keys).orderBy(period)
    before = lag(value).over(series)
    if adjacent:
        before = F.when(lag(period).over(series) == adjacent(col(period)), before)
    base = col(previous)
    percent = F.when(
        base > 0 if positive_base else base != 0, percent_change(col(value), base, cap)
    )
    return df.withColumn(previous, before).withColumn(
        change, percent.otherwise(default)
    )


def with_trailing_baseline(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    periods: int,
    floor: float | None = None,
) -> DataFrame:
    """Add `baseline`, the mean of up to `periods` preceding rows, and `deviation` from it in percent.

    The deviation is null where the baseline is missing, zero or below `floor`.
    """
    preceding = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-periods, -1)
    baseline = col("baseline")
    deviation = try_divide((col(value) - baseline) * 100, baseline)
    if floor is not None:
        deviation = F.when(baseline >= floor, deviation)
    return df.withColumn("baseline", clamped_mean(value, preceding)).withColumn(
        "deviation", deviation
    )


def compare_windows(
    df: DataFrame,
    keys: Sequence[str | Column],
    day: str,
    as_of: date,
    days: int,
    measures: Mapping[str, Callable[[Column], Column]],
    overall: Sequence[Column] = (),
    bounded: bool = False,
) -> DataFrame:
    """Aggregate the latest `days` and the `days` before them side by side, in one pass.

    Each measure maps "this row is in the window" to an aggregate, and yields `last_<name>` and `prior_<name>`.
    The last window runs from `as_of - days` onward, or with `bounded` through `as_of`. Keys without rows in
    either window drop, unless there are `overall` aggregates, which see older and undated rows too.
    """
    when = col(day)
    last_start = as_of - timedelta(days)
    prior_start = as_of - timedelta(2 * days)
    windows = {
        "last": when >= last_start,
        "prior": (when >= prior_start) & (when < last_start),
    }
    if bounded:
        df = df.filter(when.isNull() | (when <= as_of))
    if not overall:
        df = df.filter(when >= prior_start)
    aggregates = [
        measure(inside).alias(f"{window}_{name}")
        for window, inside in windows.items()
        for name, measure in measures.items()
    ]
    return df.groupBy(*keys).agg(*aggregates, *overall)


def rank_periods(
    df: DataFrame, keys: Sequence[str], period: str, output: str
) -> DataFrame:
    """Number each series' distinct periods from 1, newest first and undated last.

    Counting back from the oldest lets this share its sort with the operators that look at earlier rows.
    """
    series = Window.partitionBy(*keys)
    from_oldest = df.withColumn(
        output, dense_rank().over(series.orderBy(period)).cast("bigint")
    )
    return from_oldest.withColumn(output, F.max(output).over(series) - col(output) + 1)


def drop_latest_period(df: DataFrame, period: str) -> DataFrame:
    """Drop the greatest period of the whole table as unfinished. The table is read twice, so it should be stored."""
    return df.filter(col(period) < df.agg(F.max(period)).scalar())


def forward_fill(
    df: DataFrame, keys: Sequence[str], day: str, max_age: int, output: str
) -> DataFrame:
    """Repeat each row for every `output` day on which it is its series' latest, up to `max_age` days old.

    This turns an as-of join with a tolerance into an equi-join, at a cost of at most one row per calendar day.
    """
    next_day = lead(day).over(Window.partitionBy(*keys).orderBy(day))
    spans = df.withColumn(
        "_until", least(date_add(day, max_age), date_sub(next_day, 1))
    )
    return spans.withColumn(output, explode(sequence(day, "_until"))).drop("_until")


def latest_versions(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """One row per key: the greatest by the `precedence` columns in turn, nulls least. Other columns drop.

    As an aggregate rather than a window, it reduces a much-repeated key before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*precedence)).alias("_latest"))
        .select(*keys, "_latest.*")
    )
