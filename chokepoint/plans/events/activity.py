"""Event activity by location and its change over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    grouping,
    lit,
    trunc,
    try_divide,
)

from chokepoint.functions.numbers import percent_change, read_number
from chokepoint.operators.cleaning import with_non_null_column
from chokepoint.operators.joins import attach
from chokepoint.operators.series import compare_windows
from chokepoint.plans.events.tables import get_dated_events, report_count
from chokepoint.session import checkpoint
from chokepoint.settings import AS_OF
from chokepoint.sources.raw import read_table


def compare_activity(
    geo_events: DataFrame, as_of: date = AS_OF, window_days: int = 30
) -> DataFrame:
    """Compare event counts in the last `window_days` days with the prior window, per country and category.

    Growth from zero is reported as 100%.
    """
    keys = ["location_country", "category"]
    counts = checkpoint(
        compare_windows(
            get_dated_events(geo_events),
            keys,
            "day",
            as_of,
            window_days,
            {"events": count_if},
        )
    )
    recent_count = col("last_events")
    country_totals = counts.groupBy("location_country").agg(
        F.sum(recent_count).alias("country_events")
    )
    return attach(counts, country_totals, ["location_country"]).select(
        *counts.columns,
        coalesce(percent_change(recent_count, col("prior_events")), lit(100.0)).alias(
            "percent_change"
        ),
        (try_divide(recent_count, "country_events") * 100).alias("last_share_pct"),
    )


def aggregate_map_cells(geo_events: DataFrame) -> DataFrame:
    """Count events, reports and distinct stories, and find the top category, per month and one-degree grid cell.

    Cells are pre-aggregated by category and by story in a single shuffle, which reduces skew by splitting a hot
    cell across its stories. `reports` is null if the sum overflows a bigint.
    """
    events = get_dated_events(geo_events)
    for coordinate, limit in {"loc_lat": 90, "loc_lon": 180}.items():
        events = with_non_null_column(
            events, coordinate, read_number(col(coordinate))
        ).filter(F.abs(coordinate) <= limit)
    binned_events = events.select(
        trunc("day", "month").alias("month_start"),
        floor("loc_lat").alias("lat_cell"),
        floor("loc_lon").alias("lon_cell"),
        "category",
        "cluster_all",
        report_count().alias("reports"),
    )
    keys = ["month_start", "lat_cell", "lon_cell"]
    counts = binned_events.groupingSets(
        [[*keys, "category"], [*keys, "cluster_all"]], *keys, "category", "cluster_all"
    ).agg(
        (grouping("category") == 0).alias("by_category"),
        count("*").alias("events"),
        F.sum("reports").alias("reports"),
    )
    return counts.groupBy(keys).agg(
        expr("sum(events) FILTER (WHERE by_category) AS events"),
        expr("try_cast(sum(reports) FILTER (WHERE by_category) AS bigint) AS reports"),
        count("cluster_all").alias("stories"),
        expr("min(struct(-events, category)) FILTER (WHERE category IS NOT NULL)")[
            "category"
        ].alias("top_category"),
    )


def event_activity_change(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the change in event counts between the last two 30-day windows, by country and category."""
    return compare_activity(read_table(spark, input_dir, "geo_events"), as_of)


def event_map_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate events into monthly one-degree grid cells, keeping the output small enough for a heat map."""
    return aggregate_map_cells(read_table(spark, input_dir, "geo_events"))
