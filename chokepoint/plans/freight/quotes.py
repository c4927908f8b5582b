"""Normalize the two tanker feeds and the general index feed to a common quote schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from chokepoint.functions.dates import DAY_FIRST
from chokepoint.functions.names import apply_aliases
from chokepoint.functions.numbers import read_number
from chokepoint.operators.cleaning import (
    parse_numbers,
    with_non_null_column,
    parse_dates,
)
from chokepoint.operators.scoring import minmax_normalize
from chokepoint.plans.prices.bars import BAR_COLUMNS, PRICE_COLUMNS
from chokepoint.sources.datasets import Dataset
from chokepoint.sources.raw import filter_feeds, read_table

FREIGHT_FEEDS = ("dirty", "clean", "index")

# Tanker rows have no symbol or index name, so both are derived from the feed name.
TANKER_SYMBOLS = {"dirty": "BAID", "clean": "BCTI"}
TANKER_NAMES = {"dirty": "Baltic Dirty Tanker", "clean": "Baltic Clean Tanker"}

# Names of the dry bulk and container indices in the index feed.
DRY_BULK = "baltic"
CONTAINER = "contain"

FREIGHT_HISTORY = Dataset("freight_history", BAR_COLUMNS)


def freight_bars(freight_quotes: DataFrame, strict: bool = False) -> DataFrame:
    """Convert quotes to typed OHLC bars. Tanker quotes use their price as high, low and close, with a null open."""
    quotes = parse_dates(
        filter_feeds(freight_quotes, *FREIGHT_FEEDS), "date", [DAY_FIRST], strict=strict
    )
    quotes = parse_numbers(
        parse_numbers(quotes, PRICE_COLUMNS, strict=strict),
        ["price"],
        thousands=None,
        strict=strict,
    )
    return quotes.select(
        _index_or_tanker_value("symbol", apply_aliases(col("feed"), TANKER_SYMBOLS)),
        "date",
        _index_or_tanker_value("open", lit(None)),
        *(
            _index_or_tanker_value(column, col("price"))
            for column in ("high", "low", "close")
        ),
        _index_or_tanker_value("commodity", apply_aliases(col("feed"), TANKER_NAMES)),
    )


def get_index_values(
    freight_quotes: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the quotes with a non-null `index_name` and `index_value`.

    Tanker feeds use the price as the value. The index feed uses the open, falling back to the close.
    """
    quotes = filter_feeds(freight_quotes, *FREIGHT_FEEDS)
    named_quotes = quotes.withColumn(
        "index_name",
        _index_or_tanker_value("commodity", apply_aliases(col("feed"), TANKER_NAMES)),
    )
    bar_value = coalesce(read_number(col("open"), ","), read_number(col("close"), ","))
    index_value = when(col("feed") == "index", bar_value).otherwise(
        read_number(col("price"))
    )
    valid_quotes = with_non_null_column(
        named_quotes.filter("index_name IS NOT NULL"), "index_value", index_value
    )
    return parse_dates(valid_quotes, "date", [DAY_FIRST]).select(
        "index_name", "symbol", "date", "index_value", *extra_columns
    )


def freight_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the tanker and index quotes as a single history of typed OHLC bars."""
    return FREIGHT_HISTORY.publish(
        freight_bars(read_table(spark, input_dir, "freight_quotes"), strict), output_dir
    )


def freight_index_normalized(spark: SparkSession, input_dir: str) -> DataFrame:
    """Min-max normalize each index to [0, 1] over its full history, so that indices can be charted together."""
    index_values = get_index_values(read_table(spark, input_dir, "freight_quotes"))
    return minmax_normalize(
        index_values, ["index_name"], "index_value", "normalized_value"
    )


def _index_or_tanker_value(column: str, tanker_value: Column) -> Column:
    return (
        when(col("feed") == "index", col(column)).otherwise(tanker_value).alias(column)
    )
