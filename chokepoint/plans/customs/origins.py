"""Import analysis by country of origin: totals, concentration and exposure to geopolitical events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    struct,
    trunc,
    try_divide,
)

from chokepoint.functions.numbers import read_number, read_whole
from chokepoint.operators.cleaning import with_non_null_column
from chokepoint.plans.customs.lines import (
    get_dated_lines,
    line_quantity,
    with_commodity,
    with_country,
    year_and_month,
)
from chokepoint.plans.events.tables import get_dated_events
from chokepoint.sources.raw import read_tables


def roll_up_imports(customs_lines_df: DataFrame, code_maps_df: DataFrame) -> DataFrame:
    """Roll up imports by year, commodity and country. `depth` counts the grouped dimensions (0 is the grand total).

    Lines are pre-aggregated at the finest grain so that the lookups and rollup expansion process fewer rows.
    """
    year = read_whole(col("year")).alias("year")
    aggregated_df = customs_lines_df.groupBy(
        year, "category", "customsitem_8_digits", "origin_country"
    ).agg(
        count("*").alias("lines"),
        F.sum(line_quantity()).alias("quantity"),
        F.sum(read_number(col("vat"))).alias("vat"),
    )
    dimensions = ["year", "commodity", "country"]
    totals_df = (
        with_country(with_commodity(aggregated_df, code_maps_df), code_maps_df)
        .rollup(dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).cast("bigint").alias("depth"),
            F.sum("lines").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("vat").alias("total_vat"),
            count_distinct("customsitem_8_digits").alias("goods_codes"),
        )
    )
    return totals_df.select(
        "depth", *dimensions, "line_count", "total_quantity", "total_vat", "goods_codes"
    )


def compute_origin_concentration(
    customs_lines_df: DataFrame, code_maps_df: DataFrame
) -> DataFrame:
    """Compute the top origin and the Herfindahl-Hirschman index (sum of squared shares) per commodity and year."""
    lines_df = with_non_null_column(
        customs_lines_df.filter("origin_country IS NOT NULL"),
        "year",
        read_whole(col("year")),
    )
    total = F.sum("quantity")
    return (
        _aggregate_origin_quantities(lines_df, code_maps_df, "year")
        .groupBy("commodity", "year")
        .agg(
            total.alias("total_quantity"),
            count("*").alias("origins"),
            F.min(struct(-col("quantity"), "origin_country"))["origin_country"].alias(
                "top_origin"
            ),
            (F.max("quantity") / total).alias("top_share"),
            try_divide(F.sum(col("quantity") ** 2), total**2).alias("concentration"),
        )
    )


def compute_event_exposure(
    customs_lines_df: DataFrame, geo_events_df: DataFrame, code_maps_df: DataFrame
) -> DataFrame:
    """Compute the quantity-weighted event count and the share from origins with events, per commodity and month.

    Both sides are aggregated by country and month (imports also by commodity) before the join.
    """
    grouped_events = get_dated_events(
        geo_events_df.filter("location_country != ''")
    ).groupBy(
        col("location_country").alias("origin_country"),
        trunc("day", "month").alias("report_date"),
    )
    origins_df = _aggregate_origin_quantities(
        get_dated_lines(customs_lines_df), code_maps_df, "report_date"
    )
    joined_df = origins_df.join(
        grouped_events.agg(count("*").alias("events")),
        ["origin_country", "report_date"],
        "left",
    )
    return joined_df.groupBy("commodity", *year_and_month()).agg(
        F.sum("quantity").alias("total_quantity"),
        expr("sum(quantity * coalesce(events, 0)) / sum(quantity) AS exposure"),
        expr("sum(if(events > 0, quantity, 0)) / sum(quantity) AS exposed_share"),
    )


def customs_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate imports at each dashboard drill-down level: grand total, year, commodity and country."""
    return roll_up_imports(*read_tables(spark, input_dir, "customs_lines", "code_maps"))


def import_origin_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how concentrated each commodity's annual imports are by country of origin."""
    return compute_origin_concentration(
        *read_tables(spark, input_dir, "customs_lines", "code_maps")
    )


def import_event_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each commodity's monthly import exposure to countries with coded events."""
    return compute_event_exposure(
        *read_tables(spark, input_dir, "customs_lines", "geo_events", "code_maps")
    )


def _aggregate_origin_quantities(
    lines_df: DataFrame, code_maps_df: DataFrame, period: str
) -> DataFrame:
    """Sum the positive quantities of mapped lines by commodity, period and origin."""
    mapped_df = with_commodity(lines_df, code_maps_df).filter("commodity IS NOT NULL")
    positive_df = with_non_null_column(mapped_df, "quantity", line_quantity()).filter(
        "quantity > 0"
    )
    return positive_df.groupBy("commodity", period, "origin_country").agg(
        F.sum("quantity").alias("quantity")
    )
