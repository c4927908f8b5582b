"""Individual supply reports in a common long format, each with its previous report and the change from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, when, year

from chokepoint.functions.dates import (
    DAY_FIRST,
    YEAR_FIRST_DATETIME,
    YEAR_FIRST_TRIMMED,
)
from chokepoint.functions.numbers import percent_change
from chokepoint.operators.cleaning import conform_to_schema, union_feeds
from chokepoint.operators.joins import link_dimension
from chokepoint.operators.lookups import get_code_map, map_codes
from chokepoint.operators.ordering import with_adjacent_rows, slice_long_series
from chokepoint.plans.dimensions.crosswalk import read_crosswalk
from chokepoint.plans.supply.reports import (
    AGRI_CHANGE_CAP,
    CHANGE_CAP,
    IMPORTS,
    OIL_UNIT_NAME,
    REFINERY_OUTPUT,
    DEFAULT_START_DATE,
    STOCK_CHANGE,
    WELL_OUTPUT,
    get_industrial_production,
    get_oil_flows,
)
from chokepoint.session import stage
from chokepoint.settings import TASK_ROWS
from chokepoint.sources.datasets import COUNTRY, Dataset
from chokepoint.sources.raw import filter_feeds, read_table, read_tables

# Unlike the scoring jobs, these tables parse ambiguous agricultural dates as day-first.
AGRI_DATE_FORMATS = (DAY_FIRST, YEAR_FIRST_DATETIME, YEAR_FIRST_TRIMMED)

# Oil flows summed to derive total supply, for both crude and refined products.
SUPPLY_FLOWS = (REFINERY_OUTPUT, WELL_OUTPUT, IMPORTS, STOCK_CHANGE)
TOTAL_SUPPLY_FLOW = {
    "attribute_id": "TOTSUPPLY",
    "attribute_description": "Total Supply",
}

# Unit and attribute for all industrial reports, since the feed does not provide them.
INDUSTRIAL_MEASURE = {
    "unit_id": "TE_UNIT",
    "unit_description": "Thousand Metric Tons",
    "attribute_id": "PRODUCTION",
    "attribute_description": "Production",
}

_REPORT_COLUMNS = """commodity_code string, country_code string, sub_commodity string, country string, unit_id string,
    unit_description string, attribute_id string, attribute_description string, month bigint,
    calendar_year bigint, current_value double, report_date date"""
_FEED_REPORT_COLUMNS = f"feed string, {_REPORT_COLUMNS}, commodity string"
_CHANGE_COLUMNS = f"{_REPORT_COLUMNS}, prev_date date, previous_value double, change double, pct_change double, commodity string"

SUPPLY_DETAIL = Dataset(
    "supply_detail",
    f"""{_CHANGE_COLUMNS}, crosswalk_sub_commodity string, mapped_commodity_name string, hs_name string, hs_code bigint,
    news_commodity string, price_commodity string""",
    roles={"country_code": COUNTRY, "country": COUNTRY},
)


def conform_agri_reports(supply_reports: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Conform agricultural reports to the common schema; crops not in the agri_group map get commodity 'Unknown'."""
    crop = col("commodity_description")
    group_map_df = get_code_map(code_maps, "agri_group")
    agri_df = map_codes(
        filter_feeds(supply_reports, "agri"),
        crop,
        group_map_df,
        "commodity",
        default=lit("Unknown"),
    )
    source_columns = {
        "sub_commodity": "commodity_description",
        "country": "country_name",
        "current_value": "value",
        "report_date": "date",
    }
    return conform_to_schema(
        agri_df, _FEED_REPORT_COLUMNS, source_columns, dates=AGRI_DATE_FORMATS
    )


def conform_oil_reports(
    supply_reports: DataFrame, code_maps: DataFrame, since: date = DEFAULT_START_DATE
) -> DataFrame:
    """Conform flows of mapped oil products to the common schema; unmapped areas and flows fall back to their code."""
    area = col("ref_area")
    flow = col("flow_breakdown")
    oil_df = get_oil_flows(supply_reports).filter(col("report_date") >= since)
    oil_df = map_codes(
        oil_df,
        col("energy_product"),
        get_code_map(code_maps, "oil_product"),
        "commodity",
    )
    oil_df = map_codes(
        oil_df.filter("commodity IS NOT NULL"),
        area,
        get_code_map(code_maps, "country"),
        "country",
        default=area,
    )
    oil_df = map_codes(
        oil_df,
        flow,
        get_code_map(code_maps, "oil_flow"),
        "attribute_description",
        default=flow,
    )
    source_columns = {
        "commodity_code": "energy_product",
        "country_code": "ref_area",
        "sub_commodity": "commodity",
        "unit_id": "unit_measure",
        "attribute_id": "flow_breakdown",
        "current_value": "value",
    }
    return conform_to_schema(
        _add_period_and_constants(oil_df, unit_description=OIL_UNIT_NAME),
        _FEED_REPORT_COLUMNS,
        source_columns,
    )


def aggregate_oil_supply(oil_df: DataFrame) -> DataFrame:
    """Aggregate the output of `conform_oil_reports` to one total supply row per product, area and date."""
    supply_value = when(
        col("attribute_id").isin(*SUPPLY_FLOWS), col("current_value")
    ).otherwise(0.0)
    group_cols = oil_df.drop("current_value", *TOTAL_SUPPLY_FLOW).columns
    totals_df = oil_df.groupBy(group_cols).agg(
        F.sum(supply_value).alias("current_value")
    )
    return totals_df.withColumns(
        {column: lit(value) for column, value in TOTAL_SUPPLY_FLOW.items()}
    )


def conform_industrial_reports(supply_reports: DataFrame) -> DataFrame:
    """Cement and steel production in the common layout."""
    source_columns = {
        "commodity_code": "symbol",
        "country_code": "country_name",
        "country": "country_name",
        "current_value": "value",
        "commodity": "sub_commodity",
    }
    return conform_to_schema(
        _add_period_and_constants(
            get_industrial_production(supply_reports), **INDUSTRIAL_MEASURE
        ),
        _FEED_REPORT_COLUMNS,
        source_columns,
    )


def compute_report_changes(
    reports_df: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Add the previous date, previous value and change within its series to each report and derived oil total.

    Corrections and duplicates remain separate rows, so the date range does not bound the size of a series. Long
    series are processed in slices. `reports_df` is read several times and should be staged.
    """
    is_agri = col("feed") == "agri"
    # Only agricultural series are keyed by attribute description, and only their unit IDs are numeric.
    combined_df = union_feeds(
        reports_df, aggregate_oil_supply(filter_feeds(reports_df, "oil"))
    ).withColumns(
        {
            "wording": when(is_agri, col("attribute_description")),
            "unit": when(is_agri, col("unit_id").try_cast("bigint")),
        }
    )
    series_keys = [
        "commodity_code",
        "country_code",
        "attribute_id",
        "feed",
        "sub_commodity",
        "country",
        "wording",
    ]
    order_cols = [
        "report_date",
        "current_value",
        "calendar_year",
        "month",
        "unit",
        "unit_description",
    ]
    combined_df = slice_long_series(
        combined_df,
        series_keys,
        order_cols,
        reports_df.select(series_keys[:-1]),
        task_rows,
    )
    current = col("current_value")
    previous = col("before.current_value")
    cap = when(is_agri, AGRI_CHANGE_CAP).otherwise(CHANGE_CAP)
    changes_df = with_adjacent_rows(
        combined_df, series_keys, order_cols, ["report_date", "current_value"]
    ).withColumns(
        {
            "prev_date": col("before.report_date"),
            "previous_value": previous,
            "change": current - previous,
            "pct_change": percent_change(current, previous, cap),
        }
    )
    return conform_to_schema(changes_df, _CHANGE_COLUMNS)


def detail_supply(
    supply_reports: DataFrame, code_maps: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute report changes for all three feeds and full outer join them to the crosswalk on commodity."""
    feed_dfs = conform_agri_reports(supply_reports, code_maps), conform_oil_reports(
        supply_reports, code_maps
    )
    reports_df = stage(
        union_feeds(*feed_dfs, conform_industrial_reports(supply_reports))
    )
    changes_df = compute_report_changes(reports_df)
    dimension_df = crosswalk.drop("supply_sub_commodity").withColumnRenamed(
        "sub_commodity", "crosswalk_sub_commodity"
    )
    return link_dimension(
        changes_df, dimension_df, "commodity", "supply_commodity", keys_from=reports_df
    ).drop("supply_commodity")


def agri_supply_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the change in each agricultural value since the previous report."""
    reports_df = stage(
        conform_agri_reports(
            *read_tables(spark, input_dir, "supply_reports", "code_maps")
        )
    )
    return compute_report_changes(reports_df)


def oil_supply_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the change in each oil flow, and in derived total supply, since the previous report."""
    reports_df = stage(
        conform_oil_reports(
            *read_tables(spark, input_dir, "supply_reports", "code_maps")
        )
    )
    return compute_report_changes(reports_df)


def industrial_supply_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how each country's cement and steel production changed from the report before."""
    reports_df = stage(
        conform_industrial_reports(read_table(spark, input_dir, "supply_reports"))
    )
    return compute_report_changes(reports_df)


def supply_detail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Publish agricultural, oil and industrial reports with their changes as one table joined to the crosswalk."""
    tables = read_tables(spark, input_dir, "supply_reports", "code_maps")
    return SUPPLY_DETAIL.publish(
        detail_supply(*tables, crosswalk or read_crosswalk(spark, input_dir)),
        output_dir,
    )


def _add_period_and_constants(rows: DataFrame, **constants: str) -> DataFrame:
    """Derive the month and year from `report_date`, and add feed-level constants as literal columns."""
    period_columns = {
        "month": month("report_date"),
        "calendar_year": year("report_date"),
    }
    return rows.withColumns(
        period_columns | {column: lit(value) for column, value in constants.items()}
    )
