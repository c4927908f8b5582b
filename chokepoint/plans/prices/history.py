"""Typed price histories for charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc_nulls_last,
    expr,
    lit,
    substring,
    when,
)

from chokepoint.functions.dates import DAY_FIRST, DAY_FIRST_PADDED, YEAR_MONTH
from chokepoint.operators.cleaning import conform_to_schema
from chokepoint.operators.joins import link_dimension
from chokepoint.operators.series import resample_ohlc
from chokepoint.plans.dimensions.crosswalk import JOIN_COLUMNS, read_crosswalk
from chokepoint.plans.prices.bars import BAR_COLUMNS, PRICE_COLUMNS, get_daily_bars
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import filter_feeds, read_table

# The market area used as the benchmark for fuel spot prices.
SPOT_AREA = "RGC"

PRICE_HISTORY = Dataset("price_history", BAR_COLUMNS)
DIGITAL_PRICES = Dataset("digital_prices", BAR_COLUMNS)
ENRICHED_PRICES = Dataset(
    "enriched_prices",
    """symbol string, date date, open double, high double, low double, close double, commodities string,
    sub_commodity string, mapped_commodity_name string, hs_name string, hs_code bigint, news_commodity string""",
)


def combine_prices(
    price_bars: DataFrame, area: str = SPOT_AREA, ties: Sequence[str] = ()
) -> DataFrame:
    """Combine daily commodity bars with one area's monthly spot prices, sorted by date descending.

    Spot prices become bars with equal OHLC values, dated the first of the month. The input columns in `ties` break
    ties within a date and symbol, which lets the sort split a skewed key across partitions.
    """
    is_spot = col("feed") == "spot"
    month = concat(substring("period", 1, 4), lit("-"), substring("period", 6, 2))
    spot_column_map = {
        "symbol": "product",
        "commodity": "product_name",
        **dict.fromkeys(PRICE_COLUMNS, "value"),
    }
    bar_exprs = {
        name: when(is_spot, col(source)).otherwise(col(name))
        for name, source in spot_column_map.items()
    }
    parsed_date = when(is_spot, YEAR_MONTH.read(month)).otherwise(
        DAY_FIRST.read(col("date"))
    )
    return (
        filter_feeds(price_bars, "commodity", "spot")
        .filter(~is_spot | (col("duoarea") == area))
        .withColumns(bar_exprs | {"date": parsed_date})
        .orderBy(desc_nulls_last("date"), asc_nulls_last("symbol"), *ties)
        .select("symbol", "date", *PRICE_COLUMNS, "commodity")
    )


def enrich_prices(price_bars: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Full outer join commodity bars to the crosswalk on commodity name."""
    bars = conform_to_schema(
        filter_feeds(price_bars, "commodity"), BAR_COLUMNS, dates=[DAY_FIRST_PADDED]
    )
    dimension = crosswalk.select(*JOIN_COLUMNS, "news_commodity", "price_commodity")
    joined = link_dimension(bars, dimension, "commodity", "price_commodity")
    return joined.withColumnRenamed("commodity", "commodities").drop("price_commodity")


def digital_bars(price_bars: DataFrame) -> DataFrame:
    """Return digital-metal bars with parsed dates."""
    return conform_to_schema(
        filter_feeds(price_bars, "digital"), BAR_COLUMNS, dates=[DAY_FIRST]
    )


def resample_monthly(price_bars: DataFrame) -> DataFrame:
    """Resample to one bar per series and month, using the first trading day's open and the last one's close."""
    keys = ["feed", "symbol", "commodity"]
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    trading_days = expr(
        "bigint(bit_count(bit_or(shiftleft(1L, dayofmonth(day))))) AS trading_days"
    )
    extra_aggs = [F.min("day").alias("first_day"), trading_days]
    monthly_bars = resample_ohlc(
        get_daily_bars(price_bars), keys, "day", "month", "first", extra_aggs
    )
    return monthly_bars.select(
        *keys, "month_start", "first_day", "last_day", "trading_days", *PRICE_COLUMNS
    )


def price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish daily commodity bars and monthly spot prices as one live view, newest first."""
    bars = read_table(spark, input_dir, "price_bars").withColumn(
        "place", col("_metadata.row_index")
    )
    return PRICE_HISTORY.publish_view(combine_prices(bars, ties=["place"]))


def enriched_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Publish commodity bars joined to the crosswalk, so that charts can filter by any feed's commodity names."""
    bars = read_table(spark, input_dir, "price_bars")
    return ENRICHED_PRICES.publish(
        enrich_prices(bars, crosswalk or read_crosswalk(spark, input_dir)), output_dir
    )


def digital_prices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily digital-metal bars with parsed dates. Only the day-first date format is supported."""
    return DIGITAL_PRICES.publish(
        digital_bars(read_table(spark, input_dir, "price_bars")), output_dir
    )


def monthly_price_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample daily bars to monthly bars for long-range charts."""
    return resample_monthly(read_table(spark, input_dir, "price_bars"))
