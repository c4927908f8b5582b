"""Data quality checks for trade data issues that silently distort the import and export scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from chokepoint.functions.dates import COMPACT_MONTH
from chokepoint.functions.names import zero_pad
from chokepoint.operators.cleaning import with_non_null_column, parse_dates, union_feeds
from chokepoint.operators.joins import attach, broadcast_if_small, prepare_join_side
from chokepoint.operators.lookups import get_code_map, map_codes
from chokepoint.operators.quantiles import exact_median
from chokepoint.operators.reshape import complete_grid
from chokepoint.plans.customs.lines import line_quantity, with_commodity
from chokepoint.plans.trade.flows import with_unit_value
from chokepoint.session import checkpoint
from chokepoint.sources.raw import read_table, read_tables


def find_reporting_gaps(
    trade_exports: DataFrame, trade_releases: DataFrame
) -> DataFrame:
    """Return the reporter-month pairs that are missing export rows, a release or both."""
    filings = union_feeds(
        trade_exports.selectExpr("reportercode", "period", "true AS is_export"),
        trade_releases.selectExpr("reportercode", "period", "false AS is_export"),
    )
    # Each month has only one string representation, so periods can be parsed after aggregation.
    counts = (
        filings.filter("reportercode IS NOT NULL")
        .groupBy("reportercode", col("period").alias("period_date"))
        .agg(
            count_if("is_export").alias("export_rows"),
            count_if(~col("is_export")).alias("release_rows"),
        )
    )
    monthly_counts = checkpoint(
        parse_dates(counts, "period_date", [COMPACT_MONTH], required=True)
    )
    reporters = monthly_counts.select("reportercode").distinct()
    grid = complete_grid(
        monthly_counts,
        reporters,
        monthly_counts.select("period_date"),
        fill={"export_rows": 0, "release_rows": 0},
    )
    has_exports = col("export_rows") > 0
    has_release = col("release_rows") > 0
    prior_months_window = (
        Window.partitionBy("reportercode")
        .orderBy("period_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return grid.withColumns(
        {
            "gap": when(~has_exports & ~has_release, "both")
            .when(~has_exports, "no_exports")
            .when(~has_release, "no_release"),
            "last_export_month": F.max(when(has_exports, col("period_date"))).over(
                prior_months_window
            ),
        }
    ).filter("gap IS NOT NULL")


def find_unmapped_codes(
    customs_lines: DataFrame, trade_exports: DataFrame, code_maps: DataFrame
) -> DataFrame:
    """Return row counts and amounts per unmapped HS code, with the commodity it would match if zero-padded."""

    def summarize_unmapped(
        source: str,
        df: DataFrame,
        code_col: str,
        amount: Column,
        map_name: str,
        width: int,
    ) -> DataFrame:
        commodity_map = get_code_map(code_maps, map_name)
        totals = df.groupBy(code_col).agg(
            count("*").alias("row_count"), F.sum(amount).alias("total_amount")
        )
        totals = totals.withColumn("code", col(code_col).cast("string"))
        totals = totals.join(broadcast_if_small(commodity_map), "code", "left_anti")
        remapped = map_codes(
            totals, zero_pad(col("code"), width), commodity_map, "padded_commodity"
        )
        return remapped.select(
            lit(source).alias("source"),
            "code",
            "row_count",
            "total_amount",
            "padded_commodity",
        )

    categories = prepare_join_side(get_code_map(code_maps, "category"))
    uncategorised = customs_lines.join(
        categories, col("category") == col("code"), "left_anti"
    )
    return union_feeds(
        summarize_unmapped(
            "customs", uncategorised, "customsitem_8_digits", line_quantity(), "hs8", 8
        ),
        summarize_unmapped(
            "exports", trade_exports, "cmdcode", col("netwgt"), "hs6", 6
        ),
    )


def find_unit_value_outliers(
    trade_exports: DataFrame, factor: float = 10.0, min_rows: int = 5
) -> DataFrame:
    """Return rows whose value per kilogram is over `factor` times higher or lower than the HS code's yearly median."""
    group_keys = ["cmdcode", "refyear"]
    exports = with_unit_value(trade_exports.filter("cmdcode IS NOT NULL")).select(
        "reportercode",
        "partnercode",
        *group_keys,
        "period",
        "netwgt",
        "primaryvalue",
        "unit_value"
    )
    medians = exact_median(exports, group_keys, "unit_value").filter(
        col("values") >= min_rows
    )
    with_medians = attach(
        exports,
        medians.selectExpr(*group_keys, "median AS median_unit_value"),
        group_keys,
        "inner",
    )
    ratios = with_medians.withColumn(
        "ratio", try_divide("unit_value", "median_unit_value")
    )
    return ratios.filter(~col("ratio").between(1 / factor, factor))


def find_mixed_units(customs_lines: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Return the line count, quantity and quantity share per unit for commodities declared in multiple units."""
    lines = with_commodity(customs_lines, code_maps).filter("commodity IS NOT NULL")
    unit_totals = (
        with_non_null_column(lines, "quantity", line_quantity())
        .groupBy("commodity", col("quantity_measurementunitname").alias("unit"))
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("total_quantity"))
    )
    commodity_window = Window.partitionBy("commodity")
    unit_metrics = {
        "share_pct": try_divide(
            "total_quantity", F.sum("total_quantity").over(commodity_window)
        )
        * 100,
        "units": count("*").over(commodity_window),
    }
    return unit_totals.withColumns(unit_metrics).filter("units > 1")


def reporting_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the months for which a reporter's exports or release are missing, which would look like lost supply."""
    return find_reporting_gaps(
        *read_tables(spark, input_dir, "trade_exports", "trade_releases")
    )


def unmapped_trade_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the unmapped HS codes excluded from the import and export scores, to help keep the lookups complete."""
    return find_unmapped_codes(
        *read_tables(spark, input_dir, "customs_lines", "trade_exports", "code_maps")
    )


def export_unit_value_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the export records with an implausible value per kilogram, usually due to a weight in the wrong unit."""
    return find_unit_value_outliers(read_table(spark, input_dir, "trade_exports"))


def import_unit_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show where the import score sums incompatible units, such as tonnes and litres, and each unit's share."""
    return find_mixed_units(
        *read_tables(spark, input_dir, "customs_lines", "code_maps")
    )
