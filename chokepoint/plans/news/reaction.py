"""Analysis of price reactions to bad news."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, unix_date

from chokepoint.functions.numbers import percent_change
from chokepoint.operators.joins import prepare_join_side
from chokepoint.operators.series import forward_fill
from chokepoint.plans.dimensions.crosswalk import read_crosswalk
from chokepoint.plans.news.stories import get_stories_with_commodity
from chokepoint.plans.prices.bars import (
    get_bars_with_valid_close,
    aggregate_daily_closes,
)
from chokepoint.sources.raw import read_tables


def compute_price_reactions(
    news_stories: DataFrame,
    price_bars: DataFrame,
    crosswalk: DataFrame,
    window_days: int = 7,
) -> DataFrame:
    """Compare the latest closes in the `window_days` days before and after each bad-news day, per linked symbol.

    Both closes are precomputed for every calendar day of a series, so news days can be matched with an equi-join.
    """
    series_keys = ["commodity", "symbol"]
    commodity_mapping = (
        crosswalk.selectExpr("price_commodity", "news_commodity AS commodity")
        .dropna()
        .distinct()
    )
    bars = get_bars_with_valid_close(price_bars, ["commodity"]).withColumnRenamed(
        "commodity", "price_commodity"
    )
    daily_closes = aggregate_daily_closes(
        bars.join(prepare_join_side(commodity_mapping), "price_commodity"), series_keys
    )

    # The forward-filled close is `close_before` at news_day - 1 and `close_after` at news_day + window_days.
    lookahead_window = (
        Window.partitionBy(*series_keys)
        .orderBy(unix_date("eve"))
        .rangeBetween(window_days + 1, window_days + 1)
    )
    close_pairs = forward_fill(
        daily_closes, series_keys, "day", window_days - 1, "eve"
    ).select(
        *series_keys,
        date_add("eve", 1).alias("news_day"),
        col("close").alias("close_before"),
        F.max("close").over(lookahead_window).alias("close_after"),
    )
    bad_news_counts = (
        get_stories_with_commodity(news_stories)
        .filter("bad")
        .groupBy("commodity", col("day").alias("news_day"))
        .agg(count("*").alias("bad_stories"))
    )
    reaction_pct = percent_change(col("close_after"), col("close_before")).alias(
        "reaction_pct"
    )
    matched = close_pairs.filter("close_after IS NOT NULL").join(
        prepare_join_side(bad_news_counts), ["commodity", "news_day"]
    )
    return matched.select(
        "commodity",
        "news_day",
        "symbol",
        "bad_stories",
        "close_before",
        "close_after",
        reaction_pct,
    )


def news_price_reaction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how each price series moved in the week after a day of bad news about its commodity."""
    tables = read_tables(spark, input_dir, "news_stories", "price_bars")
    return compute_price_reactions(*tables, read_crosswalk(spark, input_dir))
