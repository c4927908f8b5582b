"""Price sensitivity to freight rates, used as evidence for the manually configured exposure weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    regr_intercept,
    regr_r2,
    regr_slope,
    trunc,
    when,
)

from chokepoint.functions.numbers import clamped_mean
from chokepoint.operators.cleaning import with_non_null_column
from chokepoint.plans.freight.quotes import DRY_BULK, get_index_values
from chokepoint.plans.prices.bars import (
    get_bars_with_valid_close,
    aggregate_weekly_closes,
    compute_weekly_returns,
)
from chokepoint.sources.raw import read_tables


def fit_sensitivity(
    price_bars: DataFrame,
    freight_quotes: DataFrame,
    index_name: str = DRY_BULK,
    min_weeks: int = 4,
) -> DataFrame:
    """Fit a least-squares regression of each symbol's weekly return `y` on one index's weekly return `x`."""
    quotes = get_index_values(freight_quotes).filter(
        (col("index_name") == index_name) & (col("index_value") > 0)
    )
    quotes_with_week = with_non_null_column(quotes, "week", trunc("date", "week"))
    weekly_levels = quotes_with_week.groupBy("index_name", "week").agg(
        clamped_mean("index_value").alias("level")
    )
    # Safe to broadcast: at most one row per calendar week, regardless of feed size.
    freight_returns = broadcast(
        compute_weekly_returns(weekly_levels, ["index_name"], "level", "x").drop(
            "index_name"
        )
    )
    weekly_closes = aggregate_weekly_closes(
        get_bars_with_valid_close(price_bars, ["commodity"]), ["symbol"]
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    return (
        compute_weekly_returns(weekly_closes, ["symbol"], "close", "y")
        .join(freight_returns, "week")
        .groupBy("symbol")
        .agg(
            count("*").alias("weeks"),
            when(x_varies, regr_slope("y", "x")).alias("slope"),
            when(x_varies, regr_intercept("y", "x")).alias("intercept"),
            when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
        )
        .filter(col("weeks") >= min_weeks)
    )


def freight_price_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress each commodity series' weekly return on the weekly return of the dry bulk freight index."""
    return fit_sensitivity(
        *read_tables(spark, input_dir, "price_bars", "freight_quotes")
    )
