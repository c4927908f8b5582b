"""Tables built from the agricultural feed: raw reports, balance sheets and full revision history."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, trunc, try_divide, when

from chokepoint.functions.dates import month_start
from chokepoint.operators.cleaning import conform_to_schema, union_feeds
from chokepoint.operators.ordering import with_adjacent_rows, slice_long_series
from chokepoint.settings import TASK_ROWS
from chokepoint.sources.datasets import COUNTRY, Dataset
from chokepoint.sources.raw import filter_feeds, read_table, stream_table
from chokepoint.sources.stored import StoredTable, resolve_output_dir
from chokepoint.streaming.deliveries import process_batches_by_cutoff

# Maps each balance sheet column to its source attribute.
BALANCE_SHEET_ATTRIBUTES = {
    "production": "Production",
    "imports": "Imports",
    "exports": "Exports",
    "domestic_consumption": "Domestic Consumption",
    "total_supply": "Total Supply",
    "ending_stocks": "Ending Stocks",
}

FIGURE_KEY = (
    "commodity_code",
    "country_code",
    "attribute_id",
    "calendar_year",
    "month",
)

# Default cutoff that ends the first batch of reports; callers can override it.
REPORT_CUTOFFS = (datetime(2025, 4, 1),)

AGRI_BALANCE = Dataset(
    "agri_balance",
    """commodity_code bigint, country_code string, commodity_description string, country_name string,
    unit_id bigint, unit_description string, attribute_id bigint, attribute_description string, month bigint,
    calendar_year bigint, value double, curr_date string, converted_value double""",
    roles={"country_code": COUNTRY, "country_name": COUNTRY},
)


def filed_reports(supply_reports: DataFrame) -> DataFrame:
    """Return the raw agricultural reports conformed to the `AGRI_BALANCE` schema."""
    return conform_to_schema(
        filter_feeds(supply_reports, "agri"),
        AGRI_BALANCE.columns,
        {"curr_date": "date"},
    )


def build_balance_sheets(supply_reports: DataFrame) -> DataFrame:
    """Pivot attributes to one row per crop, country and month, and add the surplus and stocks-to-use percentage."""
    attribute = col("attribute_description")
    pivoted_df = (
        filter_feeds(supply_reports, "agri")
        .filter(attribute.isin(*BALANCE_SHEET_ATTRIBUTES.values()))
        .groupBy("commodity_description", "country_name", "calendar_year", "month")
        .agg(
            *(
                F.sum(when(attribute == name, col("value"))).alias(column)
                for column, name in BALANCE_SHEET_ATTRIBUTES.items()
            )
        )
    )
    return pivoted_df.withColumns(
        {
            "supply_consumption": col("total_supply") - col("domestic_consumption"),
            "stocks_to_use_pct": try_divide("ending_stocks", "domestic_consumption")
            * 100,
        }
    )


def number_versions(loads: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Build SCD Type 2 history with one row per key and load time. Value changes get a `version` and a `valid_to`.

    Loads with an unchanged value are retained with a null version: if an older correction arrives out of order,
    they are needed to detect that the value reverted.
    """
    keys = ["quarter", *FIGURE_KEY]
    order_cols = ["valid_from"]
    values_df = loads.groupBy(*keys, *order_cols).agg(F.max("value").alias("value"))
    values_df = with_adjacent_rows(
        slice_long_series(values_df, keys, order_cols, loads.select(keys), task_rows),
        keys,
        order_cols,
        ["value"],
    )
    is_changed = col("before").isNull() | ~col("value").eqNullSafe(col("before.value"))
    versions_df = with_adjacent_rows(
        values_df.filter(is_changed), keys, order_cols, order_cols
    ).select(
        *keys,
        *order_cols,
        "value",
        col("position").alias("version"),
        col("after.valid_from").alias("valid_to")
    )
    return union_feeds(
        versions_df, values_df.filter(~is_changed).select(*keys, *order_cols, "value")
    )


def revisions_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Declare the table that stores `number_versions` output, partitioned by the quarter of the reporting period."""
    schema_ddl = """commodity_code bigint, country_code string, attribute_id bigint, calendar_year bigint, month bigint,
        version bigint, value double, valid_from timestamp_ntz, valid_to timestamp_ntz, quarter date"""
    return StoredTable.declare(
        spark, output_dir, "supply_revisions", schema_ddl, "quarter"
    )


def merge_revisions(table: StoredTable, delivery: DataFrame, label: str) -> None:
    """Merge a batch of raw agricultural reports into the history table, closing superseded versions."""
    quarter = trunc(month_start(col("calendar_year"), col("month")), "quarter").alias(
        "quarter"
    )
    loads_df = filter_feeds(delivery, "agri").select(
        *FIGURE_KEY, "value", col("loaded_at").alias("valid_from"), quarter
    )
    table.merge(loads_df, number_versions, label)


def read_versions(table: StoredTable) -> DataFrame:
    """Read the versioned rows from the history table, flagging the latest version of each key as `is_current`."""
    return (
        table.read()
        .filter("version IS NOT NULL")
        .drop("quarter")
        .withColumn("is_current", isnull("valid_to"))
    )


def agri_balance(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw agricultural reports, with the country columns tagged for map visualizations."""
    return AGRI_BALANCE.publish(
        filed_reports(read_table(spark, input_dir, "supply_reports")), output_dir
    )


def agri_balance_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build monthly balance sheets per crop and country, including the surplus and stocks-to-use percentage."""
    return build_balance_sheets(read_table(spark, input_dir, "supply_reports"))


def supply_revision_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = REPORT_CUTOFFS,
) -> DataFrame:
    """Maintain every version of each agricultural value with its validity interval, so past scores can be explained."""
    stream_df = filter_feeds(
        stream_table(spark, input_dir, "supply_reports"), "agri"
    ).select("feed", *FIGURE_KEY, "value", "loaded_at")
    table = revisions_table(spark, resolve_output_dir(spark, output_dir))
    process_batches_by_cutoff(
        stream_df, table, cutoffs, partial(merge_revisions, table)
    )
    return read_versions(table)
