"""Price movement metrics: latest prices, daily shocks, alert episodes and return correlations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from chokepoint.functions.numbers import percent_change
from chokepoint.operators.correlation import correlation_matrix
from chokepoint.operators.series import with_period_change
from chokepoint.plans.prices.bars import (
    SYMBOL_KEY,
    get_bars_with_valid_close,
    aggregate_daily_closes,
    aggregate_weekly_closes,
    compute_weekly_returns,
)
from chokepoint.settings import AS_OF
from chokepoint.sources.raw import read_table


def get_prices_as_of(price_bars: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each symbol's latest close on or before `as_of` and its 7- and 30-day changes, in one aggregation."""

    def latest_close(days_back: int) -> Column:
        return F.max(
            when(col("day") <= as_of - timedelta(days_back), struct("day", "close"))
        )

    latest = latest_close(0)
    return (
        get_bars_with_valid_close(price_bars)
        .filter(col("day") <= as_of)
        .groupBy(*SYMBOL_KEY)
        .agg(
            latest["day"].alias("last_day"),
            latest["close"].alias("close"),
            datediff(lit(as_of), latest["day"]).cast("bigint").alias("days_stale"),
            percent_change(latest["close"], latest_close(7)["close"]).alias(
                "change_7d_pct"
            ),
            percent_change(latest["close"], latest_close(30)["close"]).alias(
                "change_30d_pct"
            ),
        )
    )


def compute_daily_shocks(price_bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each daily return, the standard deviation of the preceding `window_size` returns, and their ratio."""
    closes = aggregate_daily_closes(get_bars_with_valid_close(price_bars))
    trailing_window = (
        Window.partitionBy(*SYMBOL_KEY).orderBy("day").rowsBetween(-window_size, -1)
    )
    volatility = when(
        count("return_pct").over(trailing_window) == window_size,
        stddev_samp("return_pct").over(trailing_window),
    )
    return (
        with_period_change(closes, SYMBOL_KEY, "day", "close", change="return_pct")
        .select(
            *SYMBOL_KEY,
            col("day").alias("date"),
            "close",
            "return_pct",
            volatility.alias("volatility")
        )
        .withColumn("shock", try_divide("return_pct", "volatility"))
    )


def find_alert_episodes(price_bars: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Find runs of consecutive observed weeks in which a symbol's close rose by at least `threshold` percent."""
    weekly_changes = with_period_change(
        aggregate_weekly_closes(get_bars_with_valid_close(price_bars)),
        SYMBOL_KEY,
        "week",
        "close",
    )
    symbol_window = Window.partitionBy(*SYMBOL_KEY).orderBy("week")
    is_alert = coalesce(col("pct_change") >= threshold, lit(False))
    # Gaps and islands: weeks in the same episode share the same running count of non-alert weeks.
    episode_columns = {
        "calm_weeks": count_if(~is_alert).over(symbol_window),
        "newest": lead("week").over(symbol_window).isNull(),
    }
    return (
        weekly_changes.withColumns(episode_columns)
        .filter(is_alert)
        .groupBy(*SYMBOL_KEY, "calm_weeks")
        .agg(
            F.min("week").alias("start_week"),
            F.max("week").alias("end_week"),
            count("*").alias("weeks"),
            F.max("pct_change").alias("peak_change"),
            percent_change(max_by("close", "week"), min_by("previous", "week")).alias(
                "total_change"
            ),
            bool_or("newest").alias("is_open"),
        )
        .drop("calm_weeks")
    )


def correlate_commodities(price_bars: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Compute pairwise correlations of weekly commodity returns, averaging returns across each commodity's symbols."""
    series_keys = ["commodity", "symbol"]
    bars = get_bars_with_valid_close(
        price_bars.filter("commodity IS NOT NULL")
    ).withColumn("commodity", lower("commodity"))
    returns = compute_weekly_returns(
        aggregate_weekly_closes(bars, series_keys), series_keys, "close", "return_pct"
    )
    mean_returns = returns.groupBy("commodity", "week").agg(
        avg("return_pct").alias("return_pct")
    )
    correlations = correlation_matrix(
        mean_returns, "commodity", "week", "return_pct", min_weeks
    )
    return correlations.toDF("commodity_a", "commodity_b", "weeks", "correlation")


def latest_prices(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each symbol's latest close, its age in days, and its 7- and 30-day changes."""
    return get_prices_as_of(read_table(spark, input_dir, "price_bars"), as_of)


def price_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize each daily return by the series' rolling volatility to distinguish shocks from noise."""
    return compute_daily_shocks(read_table(spark, input_dir, "price_bars"))


def price_alert_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group consecutive weeks in the Red bands into episodes, so that a sustained price rise triggers one alert."""
    return find_alert_episodes(read_table(spark, input_dir, "price_bars"))


def price_return_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute return correlations between commodities. Highly correlated ones are poor substitutes for each other."""
    return correlate_commodities(read_table(spark, input_dir, "price_bars"))
