"""Daily bar maintenance: validate bars, quarantine invalid ones and upsert corrections."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, least, trunc, when

from chokepoint.operators.joins import attach
from chokepoint.operators.series import latest_versions
from chokepoint.plans.prices.bars import DAILY_FEEDS, PRICE_COLUMNS, get_daily_bars
from chokepoint.sources.datasets import Dataset, publish_concurrently
from chokepoint.sources.raw import filter_feeds, read_table, stream_table
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.deliveries import process_batches_by_cutoff

BAR_KEY = ("feed", "symbol", "commodity", "day")

# Default cutoff that ends the first batch of bars.
BAR_CUTOFFS = (datetime(2025, 6, 1),)

_TYPED_BAR_COLUMNS = """feed string, symbol string, commodity string, date date, open double, high double, low double,
    close double, loaded_at timestamp_ntz"""

ACCEPTED_BARS = Dataset("accepted_price_bars", _TYPED_BAR_COLUMNS)
REJECTED_BARS = Dataset(
    "price_bar_quarantine",
    """feed string, symbol string, date string, open double, high double, low double, close double,
    commodity string, loaded_at timestamp_ntz, reason string""",
)


def add_rejection_reason(price_bars: DataFrame) -> DataFrame:
    """Return every daily bar with its parsed `day` and its first failed check as `reason` (null for valid bars).

    Bars that pass the row-level checks are marked as conflicts if they have different closes for the same key.
    """
    validation_error = (
        when(col("symbol").isNull() | col("commodity").isNull(), "missing_key")
        .when(col("day").isNull(), "bad_date")
        .when(col("close").isNull(), "missing_close")
        .when(least(*PRICE_COLUMNS) <= 0, "not_positive")
        .when(col("high") < col("low"), "high_below_low")
    )
    bars = get_daily_bars(price_bars, dated=False).withColumn("flaw", validation_error)
    conflict_flags = bars.groupBy(*BAR_KEY).agg(
        expr(
            "min(close) FILTER (WHERE flaw IS NULL) != max(close) FILTER (WHERE flaw IS NULL) AS disputed"
        )
    )
    reason = coalesce("flaw", when(col("disputed"), "conflict")).alias("reason")
    return attach(bars, conflict_flags.filter("disputed"), BAR_KEY).select(
        *BAR_KEY, "date", *PRICE_COLUMNS, "loaded_at", reason
    )


def current_bars_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of current bars, partitioned by quarter."""
    return StoredTable.declare(
        spark,
        output_dir,
        "current_price_bars",
        f"{_TYPED_BAR_COLUMNS}, quarter date",
        "quarter",
    )


def merge_bars(table: StoredTable, delivery: DataFrame, label: str) -> None:
    """Upsert raw bars into the table, keeping the entire most recently loaded row per key regardless of merge order."""
    bars = get_daily_bars(delivery).withColumns(
        {"date": col("day"), "quarter": trunc("day", "quarter")}
    )
    merge_keys = ["quarter", "feed", "symbol", "commodity", "date"]
    order_by = ["loaded_at", "close", "open", "high", "low"]
    table.merge(
        bars.select(*merge_keys, *order_by),
        lambda df: latest_versions(df, merge_keys, order_by),
        label,
    )


def price_bar_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid daily bars with parsed dates; quarantine the rest and return them with their rejection reasons."""
    bars = add_rejection_reason(read_table(spark, input_dir, "price_bars"))
    accepted = (
        bars.filter("reason IS NULL")
        .drop("date", "reason")
        .withColumnRenamed("day", "date")
    )
    rejected = bars.filter("reason IS NOT NULL").drop("day")
    return publish_concurrently(
        [(ACCEPTED_BARS, accepted), (REJECTED_BARS, rejected)], output_dir
    )[REJECTED_BARS.name]


def price_bar_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = BAR_CUTOFFS,
) -> DataFrame:
    """Upsert all unprocessed batches into the table of current daily bars."""
    raw_stream = filter_feeds(
        stream_table(spark, input_dir, "price_bars"), *DAILY_FEEDS
    ).select(ACCEPTED_BARS.schema().names)
    table = current_bars_table(spark, resolve_output_dir(spark, output_dir))
    process_batches_by_cutoff(raw_stream, table, cutoffs, partial(merge_bars, table))
    return table.read().drop("quarter")
