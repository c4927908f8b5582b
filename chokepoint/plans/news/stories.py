"""Shared story preparation: filtering, commodity name normalization, date parsing and bad-news labeling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when

from chokepoint.functions.dates import DAY_FIRST, DAY_FIRST_DATETIME
from chokepoint.operators.cleaning import (
    canonicalize_names,
    with_non_null_column,
    parse_dates,
)
from chokepoint.sources.raw import filter_feeds

# Commodities whose dashboard name is not the title case of their slug.
NEWS_ALIASES = {"Lpg": "LPG", "Rapeseed Oil": "Rapeseed", "Brent Crude Oil": "Brent"}

# Tanker indices that the recent feed lists as commodities.
TANKER_SLUGS = ("BAID", "BCTI")

NEUTRAL = "NEUTRAL"


def is_bad_news() -> Column:
    """Return a predicate that is true for any tag other than NEUTRAL, including null."""
    return ~col("tag").eqNullSafe(NEUTRAL)


def filter_market_rows(news_stories: DataFrame) -> DataFrame:
    """Keep all historic feed rows, plus recent feed rows that have a title and a non-tanker commodity."""
    is_valid = col("title").isNotNull() & ~col("commodity").isin(*TANKER_SLUGS)
    return filter_feeds(news_stories, "historic", "recent").filter(
        (col("feed") == "historic") | is_valid
    )


def parse_market_date() -> Column:
    """Parse the date of a historic or recent story. Only the recent feed may include a time component."""
    raw_date = col("date")
    return coalesce(
        DAY_FIRST.read(raw_date),
        when(col("feed") == "recent", DAY_FIRST_DATETIME.read(raw_date)),
    )


def get_market_stories(
    news_stories: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `commodity`, `day`, `bad` and `extra_cols` for historic and recent stories with a valid date."""
    stories = with_non_null_column(
        filter_market_rows(news_stories), "day", parse_market_date()
    )
    return canonicalize_names(stories, "commodity", NEWS_ALIASES).select(
        "commodity", "day", is_bad_news().alias("bad"), *extra_cols
    )


def get_mining_stories(news_stories: DataFrame) -> DataFrame:
    """Return `commodity`, `day` and `bad` for mining stories with a title and a valid date."""
    titled_stories = filter_feeds(news_stories, "mining").filter("title IS NOT NULL")
    stories = parse_dates(
        titled_stories, "date", [DAY_FIRST], output="day", required=True
    )
    return canonicalize_names(stories, "commodity").select(
        "commodity", "day", is_bad_news().alias("bad")
    )


def get_stories_with_commodity(news_stories: DataFrame) -> DataFrame:
    """Return the market stories with a non-null commodity."""
    return get_market_stories(news_stories.filter("commodity IS NOT NULL"))


def count_daily_stories(
    stories: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `total` and `bad_news` story counts, grouped by commodity, day and `extra_keys`."""
    grouped = stories.groupBy(*extra_keys, "commodity", "day")
    return grouped.agg(count("*").alias("total"), count_if("bad").alias("bad_news"))
