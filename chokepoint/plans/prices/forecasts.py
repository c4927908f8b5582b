"""Unpivot forecast sheets (four horizons per row) to long format and measure forecast accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_sub,
    explode,
    sequence,
)

from chokepoint.functions.dates import DAY_FIRST
from chokepoint.functions.numbers import percent_change
from chokepoint.operators.cleaning import parse_dates
from chokepoint.operators.joins import attach
from chokepoint.operators.reshape import unpivot_groups
from chokepoint.operators.series import latest_versions
from chokepoint.plans.prices.bars import (
    DAILY_FEEDS,
    SYMBOL_KEY,
    get_bars_with_valid_close,
)
from chokepoint.settings import AS_OF
from chokepoint.sources.datasets import Dataset, publish_concurrently
from chokepoint.sources.raw import filter_feeds, read_table, read_tables

HORIZONS = {
    f"forecast{horizon}": {
        "forecast_value": f"forecast{horizon}",
        "forecast_change": f"forecast{horizon}_perc_change",
        "forecast_date": f"forecastdate{horizon}",
    }
    for horizon in range(1, 5)
}

_COMMON_COLUMNS = "last double, unit string, url string, importance bigint, forecast_type string, forecast_value double"

PRICE_FORECASTS = Dataset(
    "price_forecasts",
    f"symbol string, commodity string, {_COMMON_COLUMNS}, forecast_change double, forecast_date date",
)
FREIGHT_FORECASTS = Dataset(
    "freight_forecasts",
    f"symbol string, index_name string, {_COMMON_COLUMNS}, forecast_change double, forecast_date date",
)
DIGITAL_FORECASTS = Dataset(
    "digital_forecasts",
    f"symbol string, name string, {_COMMON_COLUMNS}, forecast_change double, forecast_date string",
)
DIGITAL_FORECASTS_LEGACY = Dataset(
    "digital_forecasts_legacy",
    f"symbol string, name string, {_COMMON_COLUMNS}, forecast_date string",
)


def unpivot_forecast_horizons(
    sheets: DataFrame, name_alias: str = "name", typed_dates: bool = True
) -> DataFrame:
    """Unpivot each sheet into four rows, including empty horizons, and rename the `name` column to `name_alias`."""
    forecasts = unpivot_groups(
        sheets,
        ["symbol", "name", "last", "unit", "url", "importance"],
        HORIZONS,
        "forecast_type",
    )
    forecasts = forecasts.withColumnRenamed("name", name_alias)
    return (
        parse_dates(forecasts, "forecast_date", [DAY_FIRST])
        if typed_dates
        else forecasts
    )


def evaluate_forecasts(
    forecast_sheets: DataFrame,
    price_bars: DataFrame,
    as_of: date = AS_OF,
    lookback_days: int = 7,
) -> DataFrame:
    """Compute mean errors of forecasts due by `as_of`, against the latest close up to `lookback_days` before each target.

    `naive_error_pct` is the baseline: the error of assuming no change from the price at issue. There are few distinct
    target dates, so only the bars in their lookback windows are shuffled.
    """
    forecasts = unpivot_groups(
        filter_feeds(forecast_sheets, *DAILY_FEEDS),
        [*SYMBOL_KEY, "last"],
        HORIZONS,
        "forecast_type",
    )
    forecasts = parse_dates(
        forecasts.filter("forecast_value IS NOT NULL"),
        "forecast_date",
        [DAY_FIRST],
        required=True,
    )
    due_forecasts = forecasts.filter(col("forecast_date") <= as_of)
    # Safe to broadcast: at most a few rows per calendar day, regardless of the number of sheets.
    lookback_range = sequence(date_sub("forecast_date", lookback_days), "forecast_date")
    candidate_dates = broadcast(
        due_forecasts.select("forecast_date")
        .distinct()
        .withColumn("day", explode(lookback_range))
    )
    actuals = latest_versions(
        get_bars_with_valid_close(price_bars).join(candidate_dates, "day"),
        [*SYMBOL_KEY, "forecast_date"],
        ["day", "close"],
    )
    error = percent_change(col("forecast_value"), col("close"))
    return (
        attach(due_forecasts, actuals, [*SYMBOL_KEY, "forecast_date"], "inner")
        .groupBy(*SYMBOL_KEY, "forecast_type")
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("bias_pct"),
            avg(F.abs(error)).alias("abs_error_pct"),
            avg(F.abs(percent_change(col("last"), col("close")))).alias(
                "naive_error_pct"
            ),
        )
    )


def price_forecasts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish commodity price forecasts with one row per horizon and a parsed target date."""
    sheets = filter_feeds(read_table(spark, input_dir, "forecast_sheets"), "commodity")
    return PRICE_FORECASTS.publish(
        unpivot_forecast_horizons(sheets, "commodity"), output_dir
    )


def freight_forecasts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish freight index forecasts with one row per horizon and a parsed target date."""
    sheets = filter_feeds(read_table(spark, input_dir, "forecast_sheets"), "freight")
    return FREIGHT_FORECASTS.publish(
        unpivot_forecast_horizons(sheets, "index_name"), output_dir
    )


def digital_forecasts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish digital-metal forecasts with one row per horizon and the target date as a string.

    A legacy dataset without `forecast_change` is also published for older charts.
    """
    forecasts = unpivot_forecast_horizons(
        filter_feeds(read_table(spark, input_dir, "forecast_sheets"), "digital"),
        typed_dates=False,
    )
    outputs = [
        (DIGITAL_FORECASTS, forecasts),
        (DIGITAL_FORECASTS_LEGACY, forecasts.drop("forecast_change")),
    ]
    return publish_concurrently(outputs, output_dir)[DIGITAL_FORECASTS.name]


def forecast_accuracy(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure the error of past price forecasts against actual prices, per symbol and horizon."""
    return evaluate_forecasts(
        *read_tables(spark, input_dir, "forecast_sheets", "price_bars"), as_of
    )
