"""Match negative news with corroborating coded events. Either stream may lag behind the other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    sequence,
    trunc,
    when,
)

from chokepoint.functions.dates import DAY_FIRST, DAY_FIRST_DATETIME
from chokepoint.functions.numbers import sum_columns
from chokepoint.operators.cleaning import parse_dates, union_feeds
from chokepoint.plans.events.tables import get_dated_events
from chokepoint.plans.news.stories import NEUTRAL
from chokepoint.settings import FILES_PER_BATCH
from chokepoint.sources.raw import stream_table
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.runner import run_stream

# An event corroborates stories dated up to this many days before or after it.
MATCH_DAYS = 3

_JOIN_KEYS = ["country", "category", "news_day", "quarter"]


def count_daily_reports(reports_df: DataFrame) -> DataFrame:
    """Count stories on their own date, and events (null tag) on every `news_day` that they can corroborate."""
    window_days = when(col("tag").isNull(), MATCH_DAYS).otherwise(0)
    min_date = expr("DATE '0001-01-01'")
    max_date = expr("DATE '9999-12-31'")
    days = sequence(
        greatest(col("day") - window_days, min_date),
        least(col("day") + window_days, max_date),
    )
    counts_df = reports_df.groupBy("country", "category", "tag", "day").agg(
        count("*").alias("reports")
    )
    return counts_df.withColumn("news_day", explode(days)).withColumn(
        "quarter", trunc("news_day", "quarter")
    )


def match_daily_counts(counts_df: DataFrame) -> DataFrame:
    """Left join daily story counts to the count and earliest date of their matching events."""
    events_df = counts_df.filter("tag IS NULL").selectExpr(
        *_JOIN_KEYS, "reports AS events", "day AS first_event_day"
    )
    stories_df = counts_df.filter("tag IS NOT NULL").withColumnRenamed(
        "reports", "stories"
    )
    return stories_df.join(events_df, _JOIN_KEYS, "left").fillna(0, "events")


def stream_news_corroboration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str = "",
) -> DataFrame:
    """Incrementally count negative news and corroborating events by country, tag and day.

    Both streams are merged into one table of counts, and the join is recomputed for the quarters each batch affects.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    counts_ddl = "country string, category string, tag string, news_day date, reports bigint, day date, quarter date"
    counts = StoredTable.declare(
        spark, target_dir, "trouble_tallies", counts_ddl, "quarter"
    )
    result_ddl = "country string, tag string, news_day date, stories bigint, events bigint, first_event_day date"
    table = StoredTable.declare(
        spark,
        target_dir,
        "news_corroboration",
        f"{result_ddl}, quarter date",
        "quarter",
    )

    stories_df = stream_table(spark, input_dir, "news_stories", files_per_batch).filter(
        col("tag") != NEUTRAL
    )
    stories_df = parse_dates(
        stories_df, "date", [DAY_FIRST, DAY_FIRST_DATETIME], "day", required=True
    )
    events_df = get_dated_events(
        stream_table(spark, input_dir, "geo_events", files_per_batch)
    )
    reports_df = union_feeds(
        stories_df.selectExpr(
            "country", "replace(lower(tag), '_', ' ') AS category", "tag", "day"
        ),
        events_df.selectExpr("location_country_name AS country", "category", "day"),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_JOIN_KEYS, "tag").agg(
            *sum_columns("reports"), F.min("day").alias("day")
        )

    def write_batch(df: DataFrame, label: str) -> None:
        table.replace_partitions(
            match_daily_counts(
                counts.merge(count_daily_reports(df), sum_counts, label)
            ),
            label,
        )

    run_stream(
        reports_df.filter("country != '' AND category IS NOT NULL"),
        table,
        write_batch,
        every,
    )
    return table.read().drop("quarter")
