"""Story tables for the news panels, and an audit of commodity name variants across feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc_nulls_last, lit, when

from chokepoint.functions.dates import DAY_FIRST
from chokepoint.functions.names import apply_aliases, slug_to_title
from chokepoint.functions.numbers import nearest_whole, read_number
from chokepoint.operators.cleaning import (
    canonicalize_names,
    conform_to_schema,
    union_feeds,
)
from chokepoint.operators.joins import broadcast_if_small
from chokepoint.operators.ordering import assign_ids
from chokepoint.plans.dimensions.crosswalk import read_crosswalk
from chokepoint.plans.news.stories import (
    NEWS_ALIASES,
    parse_market_date,
    filter_market_rows,
)
from chokepoint.sources.datasets import COUNTRY, Dataset
from chokepoint.sources.raw import filter_feeds, read_table

# Recent stories have no source ID, so they get surrogate IDs starting well above the historic feed's range.
FIRST_RECENT_ID = 900_000_001

NEWS_FEED = Dataset(
    "news_feed",
    """id bigint, title string, date date, description string, country string, category string, symbol string,
    url string, importance bigint, tag string, tag_confidence double, commodity string""",
    roles={"country": COUNTRY},
)
MINING_NEWS = Dataset(
    "mining_news",
    """id bigint, title string, link string, description string, date date, article_text string,
    commodity string, tag string, tag_confidence double""",
)


def conform_news(news_stories: DataFrame) -> DataFrame:
    """Parse values and canonicalize commodity names for historic and recent stories with a non-empty date string."""
    stories = canonicalize_names(
        filter_market_rows(news_stories).filter("date != ''"), "commodity", NEWS_ALIASES
    )
    return stories.withColumns(
        {
            "date": parse_market_date(),
            "importance": nearest_whole(read_number(col("importance"))),
        }
    )


def combine_news(news_stories: DataFrame) -> DataFrame:
    """Map the output of `conform_news` to the published schema, assigning IDs to the recent stories."""
    stories = conform_news(news_stories)
    recent_stories = filter_feeds(stories, "recent").withColumns(
        {"category": lit("Commodity"), "symbol": lit(None)}
    )
    column_mapping = {"tag_confidence": "confidence"}
    return union_feeds(
        conform_to_schema(
            filter_feeds(stories, "historic"), NEWS_FEED.columns, column_mapping
        ),
        assign_ids(
            conform_to_schema(recent_stories, NEWS_FEED.columns, column_mapping),
            "id",
            start=FIRST_RECENT_ID,
        ),
    )


def number_mining_news(news_stories: DataFrame) -> DataFrame:
    """Conform all mining stories to the schema, assigning IDs from 1 in descending order of the raw date string."""
    columns = [
        "title",
        "url",
        "description",
        "date",
        "article_text",
        "commodity",
        "tag",
        "confidence",
    ]
    stories_with_ids = assign_ids(
        filter_feeds(news_stories, "mining").select(columns),
        "id",
        [desc_nulls_last("date")],
    )
    return conform_to_schema(
        stories_with_ids,
        MINING_NEWS.columns,
        {"link": "url", "tag_confidence": "confidence"},
        dates=[DAY_FIRST],
    )


def audit_names(news_stories: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """List each feed's raw commodity names with their canonical name and its number of distinct spellings."""
    name_counts = (
        news_stories.filter("commodity IS NOT NULL")
        .groupBy("feed", col("commodity").alias("raw_name"))
        .agg(count("*").alias("story_count"))
    )
    title_cased = slug_to_title(col("raw_name"))
    canonical_name = when(col("feed") == "mining", title_cased).otherwise(
        apply_aliases(title_cased, NEWS_ALIASES)
    )
    name_window = Window.partitionBy("canonical_name")
    crosswalk_names = crosswalk.selectExpr(
        "news_commodity AS canonical_name", "true AS known"
    ).distinct()
    return (
        name_counts.withColumn("canonical_name", canonical_name)
        .withColumn("spelling", dense_rank().over(name_window.orderBy("raw_name")))
        .withColumn("spellings", F.max("spelling").over(name_window).cast("bigint"))
        .join(broadcast_if_small(crosswalk_names), "canonical_name", "left")
        .selectExpr(
            "feed",
            "raw_name",
            "canonical_name",
            "story_count",
            "spellings",
            "known IS TRUE AS in_crosswalk",
        )
    )


def news_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the historic and recent news to one table with typed values, canonical names and IDs."""
    return NEWS_FEED.publish(
        combine_news(read_table(spark, input_dir, "news_stories")), output_dir
    )


def mining_news(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mining news with full article text, parsed dates and consecutive IDs."""
    return MINING_NEWS.publish(
        number_mining_news(read_table(spark, input_dir, "news_stories")), output_dir
    )


def commodity_name_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each commodity's name variants in the news feeds and flag names missing from the crosswalk."""
    return audit_names(
        read_table(spark, input_dir, "news_stories"), read_crosswalk(spark, input_dir)
    )
