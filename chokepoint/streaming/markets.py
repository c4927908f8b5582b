"""Streaming jobs for market data: price bars, news and freight quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, least, lit, sequence, trunc

from chokepoint.functions.dates import DAY_FIRST
from chokepoint.functions.numbers import sum_columns
from chokepoint.operators.series import resample_ohlc
from chokepoint.plans.freight.quotes import freight_bars
from chokepoint.plans.news.score import WINDOW_DAYS
from chokepoint.plans.news.stories import (
    count_daily_stories,
    get_stories_with_commodity,
)
from chokepoint.plans.prices.bars import BAR_COLUMNS, PRICE_COLUMNS, get_daily_bars
from chokepoint.settings import FILES_PER_BATCH
from chokepoint.sources.raw import stream_table
from chokepoint.sources.schemas import RAW_SCHEMAS
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.runner import merge_stream_into, run_stream


def stream_weekly_price_bars(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str = "",
) -> DataFrame:
    """Incrementally resample daily bars into a table of weekly OHLC bars.

    Each stored weekly bar is treated as a single bar on its last day and resampled with the new daily bars.
    """
    ddl = """feed string, symbol string, commodity string, week_start date, last_day date, open double,
        high double, low double, close double, bar_count bigint, quarter date"""
    table = StoredTable.declare(
        spark,
        resolve_output_dir(spark, output_dir),
        "weekly_price_bars",
        ddl,
        "quarter",
    )
    keys = ["feed", "symbol", "commodity"]
    bars_df = get_daily_bars(
        stream_table(spark, input_dir, "price_bars", files_per_batch)
    ).selectExpr(
        *keys,
        *PRICE_COLUMNS,
        "day AS last_day",
        "1L AS bar_count",
        "trunc(trunc(day, 'week'), 'quarter') AS quarter",
    )

    def resample_weekly(df: DataFrame) -> DataFrame:
        return resample_ohlc(
            df, [*keys, "quarter"], "last_day", "week", extra=sum_columns("bar_count")
        )

    return merge_stream_into(bars_df, table, resample_weekly, every).drop("quarter")


def stream_news_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str = "",
) -> DataFrame:
    """Incrementally update each commodity's rolling negative news percentage, over each day and the preceding 30."""
    ddl = "commodity string, as_of date, total bigint, bad_news bigint, bad_percent double, quarter date"
    table = StoredTable.declare(
        spark, resolve_output_dir(spark, output_dir), "news_windows", ddl, "quarter"
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("commodity", "as_of", "quarter").agg(
            *sum_columns("total", "bad_news")
        )
        return counts_df.withColumn("bad_percent", col("bad_news") / col("total") * 100)

    def write_batch(stories_df: DataFrame, label: str) -> None:
        # Pre-aggregate by day to explode a few daily counts across the windows instead of every story.
        as_of_dates = sequence(
            "day", least(date_add("day", WINDOW_DAYS), lit(date.max))
        )
        windows_df = count_daily_stories(stories_df).withColumn(
            "as_of", explode(as_of_dates)
        )
        table.merge(
            windows_df.withColumn("quarter", trunc("as_of", "quarter")),
            aggregate_windows,
            label,
        )

    run_stream(
        get_stories_with_commodity(
            stream_table(spark, input_dir, "news_stories", files_per_batch)
        ),
        table,
        write_batch,
        every,
    )
    return table.read().drop("quarter")


def stream_freight_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str = "",
) -> DataFrame:
    """Append freight quotes to a typed history table, dropping duplicates no matter how late they arrive.

    Quotes with a missing or unparseable date are written unchanged to a quarantine table.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    history = StoredTable.declare(
        spark,
        target_dir,
        "freight_quote_history",
        f"{BAR_COLUMNS}, quarter date",
        "quarter",
    )
    quarantine = StoredTable.declare(
        spark, target_dir, "undated_freight_quotes", RAW_SCHEMAS["freight_quotes"]
    )

    def write_batch(quotes_df: DataFrame, label: str) -> None:
        has_valid_date = DAY_FIRST.read(col("date")).isNotNull()
        quarantine.append(quotes_df.filter(~has_valid_date), label)
        bars_df = freight_bars(quotes_df.filter(has_valid_date))
        history.append_distinct(
            bars_df.withColumn("quarter", trunc("date", "quarter")), label
        )

    run_stream(
        stream_table(spark, input_dir, "freight_quotes", files_per_batch),
        history,
        write_batch,
        every,
    )
    return history.read().drop("quarter")
