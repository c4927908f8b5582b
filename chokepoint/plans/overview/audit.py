"""Data quality audits of the raw feeds for issues that silently skew results: bad dates, stale feeds and duplicates."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from chokepoint.functions import dates
from chokepoint.functions.numbers import array_literal, percent_change
from chokepoint.operators.cleaning import union_feeds
from chokepoint.operators.series import compare_windows
from chokepoint.settings import AS_OF
from chokepoint.sources.raw import read_table

DATED_TABLES = (
    "price_bars",
    "freight_quotes",
    "supply_reports",
    "news_stories",
    "market_notes",
    "geo_events",
)

# Tables with a load timestamp, mapped to their expected feeds.
LANDED_TABLES = {
    "price_bars": ("commodity", "digital", "spot"),
    "freight_quotes": ("dirty", "clean", "index"),
    "supply_reports": ("agri", "oil", "industrial"),
    "news_stories": ("historic", "recent", "mining"),
    "geo_events": ("live", "archive"),
    "customs_lines": (None,),
    "trade_exports": (None,),
}

# Order matters: a date string is classified by the first pattern that parses it.
KNOWN_PATTERNS = (
    dates.YEAR_FIRST,
    dates.DAY_FIRST,
    dates.MONTH_FIRST,
    dates.DAY_FIRST_DATETIME,
    dates.YEAR_FIRST_DATETIME,
    dates.YEAR_MONTH,
)


def audit_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, ambiguous date count and date range per table, feed and `date` pattern.

    A date is ambiguous if day-first and month-first parsing disagree. Rows are grouped by date string before
    parsing to avoid parsing the same value for every row.
    """
    date_str = col("date")
    pattern = coalesce(
        when(date_str.isNull() | (date_str == ""), "missing"),
        *(
            when(candidate.read(date_str).isNotNull(), candidate.layout)
            for candidate in KNOWN_PATTERNS
        ),
        lit("unreadable"),
    )
    parsed_cols = {
        "pattern": pattern,
        "day": dates.parse_date(date_str, *KNOWN_PATTERNS),
        "ambiguous": dates.DAY_FIRST.read(date_str) != dates.MONTH_FIRST.read(date_str),
    }
    date_counts = (
        _union_tables(tables)
        .groupBy("table_name", "feed", "date")
        .count()
        .withColumns(parsed_cols)
    )
    return date_counts.groupBy("table_name", "feed", "pattern").agg(
        F.sum("count").alias("row_count"),
        expr("sum(if(ambiguous, count, 0)) AS ambiguous_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def audit_freshness(
    tables: Mapping[str, DataFrame], as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return the latest load date up to `as_of` and the change in daily load rate per table and feed.

    The last `days` days are compared with the preceding window. Expected feeds with no data are included with a
    null `last_landed`.
    """
    feeds = [
        {"table_name": name, "feed": feed}
        for name in tables
        for feed in LANDED_TABLES.get(name, ())
    ]
    one_row = next(iter(tables.values())).sparkSession.range(1, numPartitions=1)
    expected_feeds = one_row.select(
        inline(array_literal(feeds, "struct<table_name: string, feed: string>"))
    )
    loads = union_feeds(_union_tables(tables), expected_feeds).withColumn(
        "landed", to_date("loaded_at")
    )
    keys = ["table_name", "feed"]
    extra_aggs = [F.max("landed").alias("last_landed")]
    counts = compare_windows(
        loads, keys, "landed", as_of, days, {"rows": count_if}, extra_aggs, bounded=True
    )
    # The latest window includes both endpoints, so it spans one extra day.
    last_rate = col("last_rows") / (days + 1)
    prior_rate = col("prior_rows") / days
    return counts.withColumns(
        {
            "days_silent": datediff(lit(as_of), "last_landed").cast("bigint"),
            "rate_change_pct": percent_change(last_rate, prior_rate),
        }
    )


def audit_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows per table and feed, comparing all columns except `loaded_at`.

    Rows are hashed first to avoid shuffling long text columns.
    """
    hashed_tables = {
        name: table.withColumn(
            "digest", unhex(sha2(to_json(struct(table.drop("loaded_at").columns)), 256))
        )
        for name, table in tables.items()
    }
    hash_counts = (
        _union_tables(hashed_tables).groupBy("table_name", "feed", "digest").count()
    )
    return hash_counts.groupBy("table_name", "feed").agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        F.max("count").alias("most_copies"),
    )


def date_format_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each feed's date patterns, and how many of its dates are missing, unparseable or ambiguous."""
    tables = _read(spark, input_dir, DATED_TABLES)
    # Spot prices use their period instead of the `date` column.
    tables["price_bars"] = tables["price_bars"].filter("feed != 'spot'")
    return audit_dates(tables)


def feed_freshness(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each feed's freshness and load rate, because a stale feed can be mistaken for a stable market."""
    return audit_freshness(_read(spark, input_dir, LANDED_TABLES), as_of)


def repeated_row_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate row counts per feed, because the scores do not deduplicate their inputs."""
    return audit_duplicates(_read(spark, input_dir, LANDED_TABLES))


def _read(
    spark: SparkSession, input_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, input_dir, name) for name in table_names}


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the audited columns of all tables, adding `table_name` and filling missing columns with null."""
    audit_cols = ("feed", "date", "loaded_at", "digest")
    return union_feeds(
        *(
            table.select(
                lit(name).alias("table_name"),
                *(column for column in audit_cols if column in table.columns),
            )
            for name, table in tables.items()
        )
    )
