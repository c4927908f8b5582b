"""Shared helpers for reading daily price bars and deriving closing price series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, trunc

from chokepoint.functions.dates import DAY_FIRST, YEAR_FIRST
from chokepoint.functions.numbers import is_finite_positive
from chokepoint.operators.cleaning import parse_dates
from chokepoint.operators.series import with_period_change
from chokepoint.sources.raw import filter_feeds

DAILY_FEEDS = ("commodity", "digital")
BAR_DATE_FORMATS = (DAY_FIRST, YEAR_FIRST)
PRICE_COLUMNS = ("open", "high", "low", "close")
SYMBOL_KEY = ("feed", "symbol")
BAR_COLUMNS = "symbol string, date date, open double, high double, low double, close double, commodity string"


def get_daily_bars(
    price_bars: DataFrame, feeds: Sequence[str] = DAILY_FEEDS, dated: bool = True
) -> DataFrame:
    """Return the daily feeds' bars with a parsed `day`. Bars without a valid date are dropped if `dated` is true."""
    return parse_dates(
        filter_feeds(price_bars, *feeds),
        "date",
        BAR_DATE_FORMATS,
        output="day",
        required=dated,
    )


def get_bars_with_valid_close(
    price_bars: DataFrame, feeds: Sequence[str] = DAILY_FEEDS
) -> DataFrame:
    """Filter to bars usable for computing returns: those with a valid date, a symbol and a finite, positive close."""
    return get_daily_bars(
        price_bars.filter(col("symbol").isNotNull() & is_finite_positive("close")),
        feeds,
    )


def aggregate_daily_closes(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Return the maximum `close` per series and day."""
    return bars.groupBy(*keys, "day").agg(F.max("close").alias("close"))


def aggregate_weekly_closes(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Return the latest day's maximum `close` per series and `week` (starting Monday).

    Taking a maximum per weekday allows hash aggregation; the maximum of a (day, close) struct would force a sort.
    """
    daily_bars = bars.withColumns(
        {"week": trunc("day", "week"), "weekday": F.weekday("day")}
    )
    closes_latest_first = (
        expr(f"max(close) FILTER (WHERE weekday = {weekday})")
        for weekday in reversed(range(7))
    )
    return daily_bars.groupBy(*keys, "week").agg(
        coalesce(*closes_latest_first).alias("close")
    )


def compute_weekly_returns(
    weekly_df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the percent change from the previous calendar week, dropping weeks where it is undefined."""
    changes = with_period_change(
        weekly_df,
        keys,
        "week",
        value_column,
        change=output_column,
        adjacent=lambda week: week - 7,
    )
    return changes.filter(col(output_column).isNotNull()).select(
        *keys, "week", output_column
    )
